"""Preparing a corpus for training: the corpus operators one after another.

Toxic documents go, of equal texts and of similar texts one document stays,
secrets are blacked out, and what is left is packed into sequences.  Each stage
takes the documents that the one before it kept, and its result is written
and read again before the next begins.

Every stage takes documents with any other columns, returns them with the same
ones, and gives no rows for an empty table.  Null and empty texts count as equal
to each other: one of them stays.  Documents without words have no near copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, ngram_join, packing, queries, secrets, toxicity
from ledgerline.llm.staging import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose toxicity is below one half."""
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    dropped = exact_dedup.find_copies(docs).where("not kept")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts (5-word shingles, similarity 0.8 or more)."""
    dropped = ngram_join.join_similar(docs).where("component_id != doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts blacked out."""
    clean = secrets.redact_secrets(docs, queries.secret_model(docs))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each tokenized document stands in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.WORD_BPE))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
