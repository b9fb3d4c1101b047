"""A user's page models, run over all pages and decoded into boxes and tokens.

There are three kinds of models, told apart by what they answer for a page:

* ``layout``: ``response``, text with ``[x1,y1,x2,y2] label`` items, and
  ``prompt`` where the response repeats it;
* ``detector``: ``slots``, each with its class ``logits`` and its ``box``
  (cx, cy, w, h) as fractions of the page;
* ``ocr``: ``words``, each with its ``polygon``, ``text`` and ``confidence``.

Models run once over each page.  Their answers are stored before they are
decoded, as a model costs far more than reading its answers again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import layout, ocr, slots
from .pixels import run_model

#: The columns that each kind of model answers with.
ANSWERS = {
    "layout": "prompt string, response string",
    "detector": "slots array<struct<logits:array<float>,box:array<float>>>",
    "ocr": "words array<struct<polygon:array<array<double>>,text:string,confidence:double>>",
}
#: The table that the answers of each kind are decoded into.
DECODED = {"layout": "layout_boxes", "detector": "detector_boxes", "ocr": "tokens"}


def decode_answers(kind: str, answers: DataFrame, pages: DataFrame, model_classes: DataFrame) -> DataFrame:
    """Boxes or tokens of one model's answers, read as stored outputs of such models are.

    Pages without an answer have no rows; neither have boxes on pages without a size.
    """
    now = F.current_timestamp()
    if kind == "layout":
        replies = answers.select("image_id", F.lit(0).alias("reply_id"), F.coalesce("prompt", F.lit("")).alias("prompt"), "response",
                                 now.alias("received_at"))
        return layout.layout_table_boxes(layout.parse_replies(replies), pages.select("image_id", "width", "height"))
    if kind == "detector":
        found = answers.select("image_id", "error", F.posexplode("slots").alias("query_idx", "s"), now.alias("scored_at"))
        return slots.decode_detection_slots(found.select("*", "s.*"), pages, model_classes)
    found = answers.select("image_id", F.posexplode("words").alias("word_idx", "w"), now.alias("ocr_at"))
    return ocr.page_tokens(found.select("*", "w.*"))


def run_page_models(pages: DataFrame, models: dict[str, tuple[Callable, list[str]]], model_classes: DataFrame, folder: str) -> DataFrame:
    """Run ``models`` over ``pages``, store what they find below ``folder``, and report on every page.

    ``pages`` has ``image_id`` (unique), ``width``, ``height`` and what the
    models read.  ``models`` gives for each kind a factory, called once in a
    worker, whose result takes a dict of the listed columns.  ``folder`` must
    be new and shared by all executors.

    The report has one row per page: the number of rows in ``layout_boxes``,
    ``detector_boxes`` and ``tokens``, and the error of each model.  A model
    that fails on a page leaves the page's other answers as they are.
    """
    spark = pages.sparkSession
    report = pages.select("image_id")
    for kind, (factory, inputs) in models.items():
        run_model(pages, factory, ANSWERS[kind], ["image_id"], inputs).write.parquet(f"{folder}/answers/{kind}")
        answers = spark.read.parquet(f"{folder}/answers/{kind}")
        decode_answers(kind, answers, pages, model_classes).write.parquet(f"{folder}/{DECODED[kind]}")
        counts = spark.read.parquet(f"{folder}/{DECODED[kind]}").groupBy("image_id").agg(F.count("*").alias("n"))
        report = (report.join(counts, "image_id", "left").withColumn(DECODED[kind], F.coalesce("n", F.lit(0))).drop("n")
                  .join(answers.select("image_id", F.col("error").alias(f"{kind}_error")), "image_id", "left"))
    return report
