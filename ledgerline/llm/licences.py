"""Licence scans: whole texts and notices looked up by canonical digest.

A text is brought to a canonical form in which case, punctuation, white space,
copyright lines and equivalent spellings no longer matter, and the digest of
that form is joined with the digests of known licences.  Three kinds of text
are looked up as a whole: a document, a paragraph (between blank lines) and a
line, so a licence is found both as a file of its own and as a notice within
a document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.licence_texts import LICENCE_TEXTS

# Spellings that mean the same, as they read once only lower-case words are left.
EQUIVALENT_WORDS = [
    ("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("noncommercial", "non commercial"), ("organisation", "organization"), ("merchantibility", "merchantability"),
    ("copyright holder", "copyright owner"), ("copyright holders", "copyright owners"),
    ("creative commons attribution noncommercial", "cc by nc"), ("creative commons attribution", "cc by"),
    ("gnu general public license", "gpl"), ("gnu gpl", "gpl"), ("https", "http"),
    ("released under", "licensed under"), ("distributed under", "licensed under"), ("and or", "or"),
    ("version 1 0", "v1"), ("version 2 0", "v2"), ("version 3 0", "v3"), ("version 4 0", "v4"),
    ("version 1", "v1"), ("version 2", "v2"), ("version 3", "v3"), ("version 4", "v4"),
    ("v2 0", "v2"), ("v3 0", "v3"), ("v4 0", "v4"),
]
# A line that names a holder or year, not one of a licence's terms that happens to start with the word.
COPYRIGHT_LINE = (r"(?im)^[^\p{L}\n(]*(?:copyright\s*(?:\(c\)|\x{A9}|[0-9]{4}|by\b)|\(c\)|\x{A9})[^\n]*$"
                  r"|^\W*all rights reserved\W*$")


def plain_words(text: Column) -> Column:
    """Lower-case words of ``text`` between single blanks, copyright lines dropped."""
    # Only texts that hold such a line pay for the search of its bounds.
    marked = text.rlike(r"(?i)copyright|\(c\)|\x{A9}|all rights reserved")
    text = F.when(marked, F.regexp_replace(text, COPYRIGHT_LINE, " ")).otherwise(text)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))


def unified(words: Column) -> Column:
    """``words`` with equivalent spellings replaced by one."""
    unify = words
    for word, same in EQUIVALENT_WORDS:
        unify = F.replace(unify, F.lit(f" {word} "), F.lit(f" {same} "))
    # One look for any of these spellings spares most texts the search for each.
    return F.when(words.rlike(f" (?:{'|'.join(word for word, _ in EQUIVALENT_WORDS)}) "), unify).otherwise(words)


def digests(texts: Column) -> Column:
    """Digests of the canonical forms of an array of texts.

    Worked out inside ``transform``, where each step is evaluated once; as plain
    columns the steps would be merged into one expression too large to compile.
    """
    return F.transform(F.transform(texts, plain_words), lambda words: F.sha2(unified(words), 256))


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] = LICENCE_TEXTS) -> DataFrame:
    """Digests of known licences: rows (digest, licence_id), one per distinct canonical text."""
    rows = spark.createDataFrame(texts, "licence_id string, text string")
    return (rows.select("licence_id", F.explode(digests(F.array("text"))).alias("digest"))
            .groupBy("digest").agg(F.min("licence_id").alias("licence_id")))


def scan_licences(documents: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences of every document.

    Returns ``doc_id, licence_id`` (of the whole text, else null), ``notices``
    (sorted distinct ids of licences found as a paragraph or line), and
    ``n_notices`` (how many paragraphs and lines matched).  Null and empty
    texts have none, and repeated documents are each reported.  ``known`` has
    rows (digest, licence_id) with unique digests and defaults to the texts
    that come with this module; it is a hand-kept list, small enough to be
    sent to every executor.
    """
    known = F.broadcast(known if known is not None else known_licences(documents.sparkSession))
    lines = F.split(F.col("text"), r"\R")
    paragraphs = F.filter(F.split(F.col("text"), r"\R[ \t]*\R\s*"), lambda part: part.rlike(r"\S\s*\R"))
    whole = digests(F.array("text"))
    parts = digests(F.concat(lines, paragraphs))
    looked_up = documents.select("doc_id", F.explode(F.array(
        F.struct(F.lit(True).alias("whole"), whole.alias("digests")),
        F.struct(F.lit(False).alias("whole"), parts.alias("digests")))).alias("p"))
    found = (looked_up.select("doc_id", "p.whole", F.explode("p.digests").alias("digest"))
             .join(known, "digest").groupBy("doc_id")
             .agg(F.min(F.when(F.col("whole"), F.col("licence_id"))).alias("licence_id"),
                  F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence_id")))).alias("notices"),
                  F.count_if(~F.col("whole")).alias("n_notices")))
    return (documents.select("doc_id").join(found, "doc_id", "left")
            .select("doc_id", "licence_id", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
                    F.coalesce("n_notices", F.lit(0)).cast("long").alias("n_notices")))
