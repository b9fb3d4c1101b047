"""Document fingerprints from chains of content words that follow common words.

Common words are spread evenly over prose and rare in menus, lists and other
page furniture, so the content words behind them tell what a text says.  A
signature is a common word with the next two content words, and a fingerprint
is the set of a text's signatures.  Two fingerprints are as alike as the share
of signatures that they have in common.

Everything here is a column expression, so fingerprints are computed where
rows are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The most common words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "a an and are as at be but by for from had has have he her his i in is it its not of on or she that the they this to was we were "
    "which with you "
    "als am auf aus bei das dem den der des die ein eine er es für hat ich im ist mit nicht sich sie sind und von war wie zu "
    "au aux ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que qui se sur un une vous "
    "al como con del el ella era las lo los no o para pero por su sus también una y"
).split()

#: One in so many other words is an anchor too, chosen by hash, so that texts without common words have signatures.
OTHER_ANCHORS = 8


def with_signatures(frame: DataFrame, text: str, name: str) -> DataFrame:
    """``frame`` with the signatures of the column ``text`` as the column ``name``, a sorted array of distinct integers.

    Letter case and punctuation don't count.  A text too short for a signature
    has its whole sequence of words as the only one; a text without words, or
    null, has none.  Columns named ``spot_words`` and ``spot_content`` are lost.
    """
    common = lambda word: word.isin(COMMON_WORDS)
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    before = lambda i: F.get("spot_words", i - 1)
    content = F.filter(F.transform("spot_words", lambda w, i: F.struct(w.alias("word"), F.when(common(before(i)), before(i)).alias("anchor"))),
                       lambda x: ~common(x.word))
    follows = lambda i: F.get("spot_content", i + 1)["word"]
    chosen = lambda x: x.anchor.isNotNull() | (F.pmod(F.hash(x.word), F.lit(OTHER_ANCHORS)) == 0)
    chains = F.transform("spot_content", lambda x, i: F.when(chosen(x) & follows(i).isNotNull(), F.hash(x.anchor, x.word, follows(i))))
    whole = F.when(F.size("spot_words") > 0, F.array(F.hash("spot_words"))).otherwise(F.array().cast("array<int>"))
    own = F.array_sort(F.array_distinct(F.array_compact(chains)))
    # One projection for each step, as each uses the column before it several times.
    for column, step in (("spot_words", words), ("spot_content", content), (name, own), (name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))):
        frame = frame.withColumn(column, step)
    return frame.drop("spot_words", "spot_content")


def written(signatures: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each signature."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Share of all signatures of two texts that both have, from 0 to 1; two texts without any are alike.

    Texts whose numbers of signatures are too far apart for a likeness of
    ``least`` fall in different length classes; they count as 0 and are not
    compared.
    """
    fewer, more = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    common = F.size(F.array_intersect(a, b))
    return F.when(more == 0, F.lit(1.0)).when(fewer < least * more, F.lit(0.0)).otherwise(common / (fewer + more - common))
