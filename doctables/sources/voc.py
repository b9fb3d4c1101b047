"""Pascal-VOC annotation files to one row per annotated object."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import base_name, strip
from .xmlparse import parse_voc_udf


def parsed_voc(voc: DataFrame) -> DataFrame:
    """Each file with its stem, split and parse result ``p``."""
    stem = F.regexp_replace(base_name(F.col("xml_path")), r"\.xml$", "")
    return voc.select(stem.alias("stem"), "split", "xml_path", parse_voc_udf("xml").alias("p"))


def voc_parse_failures(voc: DataFrame) -> DataFrame:
    """Files that are not well-formed XML, with the parser's message."""
    return (parsed_voc(voc).where(~F.col("p.ok"))
            .select("xml_path", "stem", "split", F.col("p.error").alias("error")))


def voc_objects(voc: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Every object of every well-formed file: (xml_path, stem, split, obj_idx, name, int_name, has_box, box).

    ``parsed`` may pass an already parsed (and stored) :func:`parsed_voc` result.
    """
    objs = ((parsed if parsed is not None else parsed_voc(voc)).where(F.col("p.ok"))
            .select("xml_path", "stem", "split", F.posexplode("p.objects").alias("obj_idx", "o")))
    name = strip(F.col("o.name"))
    return objs.select(
        "xml_path", "stem", "split", F.col("obj_idx").cast("int"), name.alias("name"),
        F.when(name.rlike(r"^[+-]?[0-9]+$"), name.try_cast("int")).alias("int_name"),
        F.col("o.has_box").alias("has_box"),
        F.col("o.xmin").alias("x1"), F.col("o.ymin").alias("y1"),
        F.col("o.xmax").alias("x2"), F.col("o.ymax").alias("y2"))


def classed_objects(voc: DataFrame, model_classes: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """(xml_path, stem, split, obj_idx, class_idx, x1, y1, x2, y2) per annotated object.

    An integer name is the class index; any other name is looked up among the
    structure model's labels.  Unknown names and objects without a box are
    dropped; ``obj_idx`` keeps the position among all of the file's objects.
    """
    from ..functions.lookup import bounded_broadcast
    labels = bounded_broadcast(model_classes.where(F.col("model") == "structure")
                               .select(F.col("label").alias("name"), F.col("class_idx").alias("_looked_up"))
                               .dropDuplicates(["name"]))
    joined = voc_objects(voc, parsed).join(labels, "name", "left")
    return (joined.select("xml_path", "stem", "split", "obj_idx",
                          F.coalesce("int_name", "_looked_up").alias("class_idx"),
                          "has_box", "x1", "y1", "x2", "y2")
            .where(F.col("class_idx").isNotNull() & F.col("has_box"))
            .drop("has_box"))


def read_voc_annotations(voc: DataFrame, model_classes: DataFrame,
                         parsed: DataFrame | None = None) -> DataFrame:
    """(stem, split, obj_idx, class_idx, x1, y1, x2, y2) per annotated object, as :func:`classed_objects` reads them."""
    return classed_objects(voc, model_classes, parsed).drop("xml_path")


#: Object names that mark whole tables, with their detection class index.
DETECTION_TABLE_NAMES = {"table": 0, "table rotated": 1}


def table_annotations(voc: DataFrame) -> DataFrame:
    """Annotated whole-table objects: named 'table' (class 0) or 'table rotated' (class 1)."""
    name_class = F.when(F.col("name") == "table", F.lit(0)) \
        .when(F.col("name") == "table rotated", F.lit(1))
    return (voc_objects(voc).where(F.col("has_box"))
            .select("stem", "split", "obj_idx", name_class.alias("class_idx"), "x1", "y1", "x2", "y2")
            .where(F.col("class_idx").isNotNull()))
