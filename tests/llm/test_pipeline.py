"""The stages of the corpus pipeline on odd rows."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import toxicity


@pytest.fixture()
def corpus(odd_documents, scratch_dir):
    """A folder of tables with odd documents, some of them labelled."""
    odd_documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    labels = odd_documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit(1).alias("quality"))
    labels.write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    return scratch_dir


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_stages_keep_clean_documents_and_their_columns(spark, odd_documents, corpus):
    """White space apart, texts 1 to 3 are equal, and so are 6 and 7, 9 and 10; 4 and 5 differ in case only."""
    kept = {"exact dedup": [1, 3, 4, 5, 6, 8, 9], "n-gram Jaccard join": [1, 2, 3, 4, 6, 8, 9], "secret scans": list(range(1, 11))}
    for name, function in corpus_pipeline.STAGES[1:4]:
        out = function(spark, odd_documents, corpus)
        assert out.columns == odd_documents.columns and ids(out) == kept[name], name
    for name, function in corpus_pipeline.STAGES:
        assert function(spark, odd_documents.limit(0), corpus).count() == 0, name
    narrow = odd_documents.select("text", "doc_id")
    for name, function in corpus_pipeline.STAGES[:4]:
        assert function(spark, narrow, corpus).columns == ["text", "doc_id"], name


def test_toxic_documents_go(spark, odd_documents):
    rng = random.Random(1)
    words = ["".join(rng.choices(["ta", "ren", "mi", "sol", "ke", "du", "var", "ni"], k=rng.randint(1, 4))) for _ in range(900)]
    rows = [(i, " ".join([*rng.choices(words, k=60), *["zwixbog"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(400)]  # made-up insult
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    kept = toxicity.without_toxic(frame, toxicity.fit_toxicity(frame))
    assert kept.columns == frame.columns and ids(kept) == [i for i in range(400) if i % 4]
