"""Layout elements to Markdown, as column expressions over element rows.

A layout parse gives each page a list of elements (label, box, text,
reading order).  Every element is rendered by its label -- headings, list
items, figures, tables, algorithms, formulas, plain text -- with built-in
string expressions, so rendering stays inside whole-stage code generation.
Page and document texts are ordered ``array_join``s per page or document.

Text handling rules:

* *reflow*: hyphenated line ends are joined, wrapped lines merge with a
  space (nothing between two CJK ideographs), blank lines stay paragraph
  breaks;
* *math*: text with bare LaTeX markers is wrapped in ``$`` (a bare
  ``array`` environment in ``$$``); inside ``$$ $$``, ``\\[ \\]``, ``$ $``
  and ``\\( \\)`` (in that order) a newline becomes `` \\\\ ``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip

_CJK = "\u4e00-\u9fff"

#: Heading marks by layout label.
HEADING_LEVELS = {"title": "#", "sec": "##", "sub_sec": "###"}

#: Labels with their own rendering; every other label is plain text, except
#: 'reference', which is left out of the Markdown.
SPECIAL_LABELS = ("tab", "fig", "title", "sec", "sub_sec", "list", "formula", "reference", "alg")

#: Formula delimiters, processed in this order (Java regex, DOTALL, lazy body).
MATH_DELIMITERS = (r"\$\$", r"\$\$"), (r"\\\[", r"\\\]"), (r"\$", r"\$"), (r"\\\(", r"\\\)")


def _map_matches(text: Column, pattern: str, fn) -> Column:
    """Apply ``fn`` to each non-overlapping match of ``pattern``, keeping the text between.

    ``split`` with the same pattern gives the n+1 pieces around n matches,
    so the result interleaves pieces and rewritten matches.
    """
    matches = F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)
    pieces = F.split(text, pattern, -1)
    return F.array_join(F.transform(pieces, lambda p, i: F.concat(
        p, F.coalesce(fn(F.try_element_at(matches, (i + 1).cast("int"))), F.lit("")))), "")


def math_newlines(text: Column) -> Column:
    """Inside each formula, a newline becomes `` \\\\ ``."""
    for start, end in MATH_DELIMITERS:
        text = _map_matches(text, f"(?s){start}.*?{end}",
                            lambda m: F.replace(m, F.lit("\n"), F.lit(" \\\\ ")))
    return text


def wrap_bare_math(text: Column) -> Column:
    """``$$``-wrap a bare array environment, ``$``-wrap other bare LaTeX."""
    s = strip(text)
    is_array = s.startswith(r"\begin{array}") & s.endswith(r"\end{array}")
    has_marker = (text.contains("_{") | text.contains("^{") | text.contains("\\")
                  | text.contains("_ {") | text.contains("^ {"))
    bare = has_marker & ~text.contains("$") & ~text.contains(r"\begin")
    return (F.when(is_array, F.concat(F.lit("$$"), text, F.lit("$$")))
            .when(bare, F.concat(F.lit("$"), text, F.lit("$")))
            .otherwise(text))


def reflow(text: Column) -> Column:
    """Join hyphenated words, merge wrapped lines, keep blank-line paragraph breaks."""
    lines = F.split(F.replace(strip(text), F.lit("-\n"), F.lit("")), "\n", -1)
    n = F.size(lines)

    def piece(line, i):
        s, t = strip(line), strip(F.element_at(lines, i + 2))
        both_cjk = s.rlike(f"[{_CJK}]$") & t.rlike(f"^[{_CJK}]")
        return (F.when(s == "", F.lit("\n"))
                .when(t == "", F.concat(s, F.lit("\n")))
                .when(both_cjk, s)
                .otherwise(F.concat(s, F.lit(" "))))

    body = F.array_join(F.transform(F.slice(lines, 1, n - 1), piece), "")
    last = strip(F.element_at(lines, -1))
    return F.concat(body, F.when(n > 0, last).otherwise(F.lit("")))


def handle_text(text: Column) -> Column:
    """Plain-text rendering: math wrapping, formula newlines, then reflow."""
    return F.when(text.isNull() | (text == ""), F.lit("")).otherwise(reflow(math_newlines(wrap_bare_math(text))))


def normalize_formula_text(text: Column) -> Column:
    """Text with bare LaTeX wrapped in math delimiters and newlines inside math made line breaks."""
    return math_newlines(wrap_bare_math(text))


def render_formula(text: Column) -> Column:
    """A formula block: newlines inside math made line breaks, ``$$``-wrapped when it has no block delimiter."""
    t = math_newlines(text)
    block = t.contains("$$") | t.contains(r"\[")
    return F.concat(F.when(block, t).otherwise(F.concat(F.lit("$$"), t, F.lit("$$"))), F.lit("\n\n"))


def render_heading(text: Column, label: Column) -> Column:
    level = F.coalesce(*[F.when(label == k, F.lit(v)) for k, v in HEADING_LEVELS.items()], F.lit("#"))
    s = strip(text)
    one_line = F.when(s.rlike(f"[{_CJK}]"), F.replace(s, F.lit("\n"), F.lit(""))) \
        .otherwise(F.replace(s, F.lit("\n"), F.lit(" ")))
    return F.concat(level, F.lit(" "), handle_text(one_line), F.lit("\n\n"))


def render_list_item(text: Column) -> Column:
    return F.concat(F.lit("- "), strip(text), F.lit("\n"))


def render_figure(text: Column, position: Column) -> Column:
    """A figure link from a path under figures/, an existing link, a data URI or raw base64."""
    def link(target):
        return F.concat(F.lit("![Figure "), position.cast("string"), F.lit("]("), target, F.lit(")\n\n"))
    return (F.when(text.startswith("figures/"), link(F.concat(F.lit("../"), text)))
            .when(text.startswith("!["), F.concat(text, F.lit("\n\n")))
            .when(text.startswith("data:image/") | (text.contains(";") & text.contains(",")), link(text))
            .otherwise(link(F.concat(F.lit("data:image/png;base64,"), text))))


_TABLE_FRAGMENT = r"(?s)<table.*?>.*?</table>"
_SPACE_RUN = r"(?U)[\s\p{Z}\x1c-\x1f]+"


def table_markdown(text: Column) -> Column:
    """HTML tables kept (opening tag reduced to ``<table>``), else a pipe table from white-space columns."""
    fragments = F.regexp_extract_all(text, F.lit(f"({_TABLE_FRAGMENT})"), 1)
    html = F.array_join(F.transform(fragments, lambda f: F.regexp_replace(f, "^<table[^>]*>", "<table>")), "\n")
    lines = F.filter(F.split(text, "\n", -1), lambda line: strip(line) != "")
    rows = F.transform(lines, lambda line: F.split(strip(line), _SPACE_RUN, -1))
    n = F.aggregate(rows, F.lit(0), lambda acc, r: F.greatest(acc, F.size(r)))

    def pipe(cells):
        padded = F.concat(cells, F.array_repeat(F.lit(""), n - F.size(cells)))
        return F.concat(F.lit("| "), F.array_join(padded, " | "), F.lit(" |"))

    rendered = F.transform(rows, pipe)
    sep = F.concat(F.lit("| "), F.array_join(F.array_repeat(F.lit("---"), n), " | "), F.lit(" |"))
    pipe_table = F.array_join(F.concat(F.slice(rendered, 1, 1), F.array(sep), F.slice(rendered, 2, F.size(rendered))), "\n")
    return F.when(F.size(fragments) > 0, html).otherwise(pipe_table)


def render_table(text: Column) -> Column:
    return F.concat(table_markdown(text), F.lit("\n\n"))


def render_algorithm(text: Column) -> Column:
    """Environment tags and label lines removed, the last caption bold, the body fenced."""
    t = F.regexp_replace(text, r"(?s)\\begin\{algorithm\}(.*?)\\end\{algorithm\}", "$1")
    for tag in (r"\begin{algorithm}", r"\end{algorithm}", r"\begin{algorithmic}", r"\end{algorithmic}"):
        t = F.replace(t, F.lit(tag), F.lit(""))
    lines = F.split(strip(t), "\n", -1)
    caption_re = r"\\caption\{(.*?)\}"
    captions = F.filter(lines, lambda line: line.contains(r"\caption") & line.rlike(caption_re))
    last = F.try_element_at(captions, F.lit(-1))
    caption = F.when(F.size(captions) > 0, F.concat(F.lit("**"), F.regexp_extract(last, caption_re, 1), F.lit("**\n\n"))) \
        .otherwise(F.lit(""))
    body = F.filter(lines, lambda line: ~line.contains(r"\caption") & ~line.contains(r"\label"))
    return F.concat(caption, F.lit("```\n"), F.array_join(body, "\n"), F.lit("\n```\n\n"))


def render_element(label: Column, text: Column, position: Column) -> Column:
    """Markdown of one element; null for blank text and 'reference' elements."""
    s = strip(text)
    return (F.when(text.isNull() | (s == ""), F.lit(None).cast("string"))
            .when(label.isin("title", "sec", "sub_sec"), render_heading(s, label))
            .when(label == "list", render_list_item(s))
            .when(label == "fig", render_figure(s, position))
            .when(label == "tab", render_table(s))
            .when(label == "alg", render_algorithm(s))
            .when(label == "formula", render_formula(s))
            .when(~label.isin(*SPECIAL_LABELS), F.concat(handle_text(s), F.lit("\n\n"))))


_AUTHOR = r"(?s)\\author\{.*?\}"


def _after_author(md: Column) -> Column:
    """Document-level fixes after author blocks: abstract, equation tags, display-math ends, spacing."""
    md = F.regexp_replace(md, r"(?s)\\begin\{abstract\}(.*?)\\end\{abstract\}", r"**Abstract** $1")
    md = F.replace(md, F.lit(r"\begin{abstract}"), F.lit("**Abstract**"))
    md = F.regexp_replace(md, r"\\eqno\{\((.*?)\)\}", r"\\tag{$1}")
    md = F.replace(md, F.lit("\\[ \\\\"), F.lit("$$ \\\\"))
    md = F.replace(md, F.lit("\\\\ \\]"), F.lit("\\\\ $$"))
    md = F.replace(md, F.lit("_ {"), F.lit("_{"))
    md = F.replace(md, F.lit("^ {"), F.lit("^{"))
    return F.regexp_replace(md, "\n{3,}", "\n\n")


def _math_pass(pattern: str):
    def one(x):
        return _map_matches(x, pattern, lambda m: F.replace(m, F.lit("\n"), F.lit(" \\\\ ")))
    return one


def post_process(df: DataFrame, col: str) -> DataFrame:
    """Rewrite ``col``: author blocks become their processed text, then the document-level fixes.

    The author contents are an array column processed by staged
    projections (wrap, four formula passes, reflow), then interleaved back
    with the text between them.
    """
    df = df.withColumn("_pieces", F.split(F.col(col), _AUTHOR, -1)) \
        .withColumn("_auth", F.transform(F.regexp_extract_all(F.col(col), F.lit(f"({_AUTHOR})"), 1),
                                         lambda m: F.regexp_extract(m, r"(?s)^\\author\{(.*)\}$", 1)))
    df = df.withColumn("_raw", F.col("_auth"))
    df = df.withColumn("_auth", F.transform("_auth", wrap_bare_math))
    for start, end in MATH_DELIMITERS:
        df = df.withColumn("_auth", F.transform("_auth", _math_pass(f"(?s){start}.*?{end}")))
    df = df.withColumn("_auth", F.transform(F.arrays_zip("_raw", "_auth"), lambda z: F.when(
        z["_raw"] == "", F.lit("")).otherwise(reflow(z["_auth"]))))
    joined = F.array_join(F.transform("_pieces", lambda p, i: F.concat(
        p, F.coalesce(F.try_element_at("_auth", (i + 1).cast("int")), F.lit("")))), "")
    return df.withColumn(col, _after_author(joined)).drop("_pieces", "_auth", "_raw")


# -- element tables ------------------------------------------------------------------


def distinct_elements(elements: DataFrame) -> DataFrame:
    """Layout elements with repeated identical rows once."""
    return elements.select("image_id", "reading_order", "label", "bbox", "text").dropDuplicates()


def with_position(elements: DataFrame) -> DataFrame:
    """Adds ``position``: the element's 0-based place in its page's reading order."""
    w = Window.partitionBy("image_id").orderBy("reading_order", "label", "text")
    return elements.withColumn("position", F.row_number().over(w) - 1)


def reflow_paragraphs(elements: DataFrame) -> DataFrame:
    paras = distinct_elements(elements).where((F.col("label") == "para") & F.col("text").isNotNull())
    return paras.select("image_id", "reading_order", reflow(F.col("text")).alias("text"))


def layout_tables_to_markdown(elements: DataFrame) -> DataFrame:
    tabs = distinct_elements(elements).where((F.col("label") == "tab") & (strip(F.col("text")) != ""))
    return tabs.select("image_id", "reading_order", table_markdown(F.col("text")).alias("markdown"))


def normalize_formulas(elements: DataFrame) -> DataFrame:
    """Formula and plain-text elements with math delimiters normalised."""
    rows = distinct_elements(elements).where(F.col("text").isNotNull()
                                             & (F.col("label").isin("formula") | ~F.col("label").isin(*SPECIAL_LABELS)))
    text = F.when(F.col("label") == "formula", render_formula(F.col("text"))) \
        .otherwise(normalize_formula_text(F.col("text")))
    return rows.select("image_id", "reading_order", "label", text.alias("text"))


def render_blocks(elements: DataFrame) -> DataFrame:
    """Headings, list items and figures rendered as Markdown blocks."""
    rows = rendered_elements(elements).where(F.col("label").isin("title", "sec", "sub_sec", "list", "fig"))
    return rows.select("image_id", "reading_order", "label", F.col("md").alias("markdown")) \
        .where(F.col("markdown").isNotNull())


def render_algorithms(elements: DataFrame) -> DataFrame:
    rows = distinct_elements(elements).where((F.col("label") == "alg") & (strip(F.col("text")) != ""))
    return rows.select("image_id", "reading_order", render_algorithm(strip(F.col("text"))).alias("markdown"))


def _math_passes(df: DataFrame, col: str) -> DataFrame:
    """Formula newline passes, one projection each, so every pass reads its input once."""
    for start, end in MATH_DELIMITERS:
        df = df.withColumn(col, _map_matches(F.col(col), f"(?s){start}.*?{end}",
                                             lambda m: F.replace(m, F.lit("\n"), F.lit(" \\\\ "))))
    return df


def rendered_elements(elements: DataFrame) -> DataFrame:
    """(image_id, position, md): every element's Markdown, null for skipped elements.

    The text pipeline (math wrapping, four formula passes, reflow) is staged
    as separate projections: each stage refers to its input several times,
    and nesting them as one expression would copy every earlier stage into
    each reference.
    """
    rows = with_position(distinct_elements(elements)).withColumn("_s", strip(F.col("text")))
    label, s = F.col("label"), F.col("_s")
    heading = label.isin("title", "sec", "sub_sec")
    one_line = F.when(s.rlike(f"[{_CJK}]"), F.replace(s, F.lit("\n"), F.lit(""))) \
        .otherwise(F.replace(s, F.lit("\n"), F.lit(" ")))
    rows = rows.withColumn("_in", F.when(heading, one_line).otherwise(s))
    rows = rows.withColumn("_t", wrap_bare_math(F.col("_in")))
    rows = _math_passes(rows, "_t")
    rows = rows.withColumn("_t", F.when(F.col("_in").isNull() | (F.col("_in") == ""), F.lit(""))
                           .otherwise(reflow(F.col("_t"))))
    rows = _math_passes(rows.withColumn("_f", s), "_f")
    level = F.coalesce(*[F.when(label == k, F.lit(v)) for k, v in HEADING_LEVELS.items()], F.lit("#"))
    block = F.col("_f").contains("$$") | F.col("_f").contains(r"\[")
    formula = F.concat(F.when(block, F.col("_f")).otherwise(F.concat(F.lit("$$"), F.col("_f"), F.lit("$$"))),
                       F.lit("\n\n"))
    md = (F.when(F.col("text").isNull() | (s == ""), F.lit(None).cast("string"))
          .when(heading, F.concat(level, F.lit(" "), F.col("_t"), F.lit("\n\n")))
          .when(label == "list", render_list_item(s))
          .when(label == "fig", render_figure(s, F.col("position")))
          .when(label == "tab", render_table(s))
          .when(label == "alg", render_algorithm(s))
          .when(label == "formula", formula)
          .when(~label.isin(*SPECIAL_LABELS), F.concat(F.col("_t"), F.lit("\n\n"))))
    return rows.select("image_id", "position", "reading_order", "label", md.alias("md"))


def page_markdown(elements: DataFrame) -> DataFrame:
    """(image_id, markdown): each page's elements rendered in reading order and post-processed.

    A page's elements are gathered into one ordered array, bounded by the
    page; pages spread over tasks by the shuffle on ``image_id``.
    """
    rendered = rendered_elements(elements)
    per_page = rendered.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct("position", F.coalesce("md", F.lit("")).alias("md")))).alias("parts"))
    pages = per_page.select("image_id", F.array_join(F.col("parts.md"), "").alias("markdown"))
    return post_process(pages, "markdown")


#: Separator element placed between the pages of a document.
PAGE_SEPARATOR = "---"


def document_markdown(page_md: DataFrame, pages: DataFrame) -> DataFrame:
    """(source_file, pages, markdown): non-empty page texts in page order joined by a separator.

    ``pages`` is the registered page table (image_id, source_file, page_num).
    The joined text is one value per document by definition; the page
    texts are ordered by (page_num, image_id) inside the aggregate.
    """
    md = page_md.where(strip(F.col("markdown")) != "").join(
        pages.select("image_id", "source_file", "page_num"), "image_id")
    per_doc = md.groupBy("source_file").agg(
        F.array_sort(F.collect_list(F.struct("page_num", "image_id", "markdown"))).alias("p"))
    joined = F.array_join(F.col("p.markdown"), f"\n\n{PAGE_SEPARATOR}\n\n")
    return per_doc.select("source_file", F.size("p").alias("pages"),
                          F.regexp_replace(joined, "\n{3,}", "\n\n").alias("markdown"))


def bundle_pages(elements: DataFrame, pages: DataFrame) -> DataFrame:
    """One record per source document: page count and its pages' ordered element lists."""
    el = distinct_elements(elements)
    per_page = el.groupBy("image_id").agg(F.array_sort(F.collect_list(F.struct(
        "reading_order", "label", "bbox", "text"))).alias("e"))
    per_page = per_page.join(pages.select("image_id", "source_file", "page_num"), "image_id")
    page_struct = F.struct("page_num", "image_id", F.transform("e", lambda x: F.struct(
        x["label"].alias("label"), x["bbox"].alias("bbox"), x["text"].alias("text"),
        x["reading_order"].alias("reading_order"))).alias("elements"))
    per_doc = per_page.groupBy("source_file").agg(F.array_sort(F.collect_list(page_struct)).alias("p"))
    return per_doc.select(
        "source_file", F.size("p").cast("int").alias("total_pages"),
        F.transform("p", lambda x: F.struct(x["page_num"].alias("page_num"),
                                            x["elements"].alias("elements"))).alias("pages"))
