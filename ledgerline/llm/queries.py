"""The corpus operators applied to a folder of tables, with production parameters.

Each function takes the session and the folder that holds ``documents.parquet``
and its sister tables, and reads every row and whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_bpe, exact_dedup, languages, licences, ngram_join, packing, repeated_windows, repeats,
                            secrets, token_alignment, toxicity, vector_search, whitening)
from ledgerline.llm.staging import bounded_sample, learning_fold

# Labelled documents that a classifier is fitted on, at most.
TRAINING_ROWS = 20_000
BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.path.abspath(os.environ["TOKENIZER_DIR"]), name)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence of every document, and the licence notices within it."""
    return licences.scan_licences(table(spark, folder, "documents"))


def byte_bpe_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the bytes they decode to."""
    return (byte_bpe.encode_documents(table(spark, folder, "documents"), tokenizer_file(BYTE_BPE_RANKS))
            .select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256"))


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity machine trained on the labelled documents of the learning folds."""
    labelled = (table(spark, folder, "documents").select("doc_id", "text")
                .join(table(spark, folder, "labels").where(learning_fold(F.col("doc_id"))).select("doc_id", "toxic"),
                      "doc_id"))
    return toxicity.fit_toxicity(bounded_sample(labelled, "doc_id", TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether the document was kept out of the training."""
    score = F.col("toxicity")
    return (toxicity.score_toxicity(table(spark, folder, "documents"), toxicity_model(spark, folder))
            .select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), score.alias("score"),
                    (score >= 0.5).cast("int").alias("predicted")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document that stays of its group of equal texts."""
    return exact_dedup.find_copies(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every tokenized document in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file(WORD_BPE))


def secret_model(documents: DataFrame) -> secrets.RandomStrings:
    """Character models trained on the tokens of a bounded sample of documents."""
    sample = bounded_sample(documents.select("doc_id", "text"), "doc_id", TRAINING_ROWS)
    return secrets.fit_random_strings(secrets.labelled_tokens(sample))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, and all spans as text."""
    documents = table(spark, folder, "documents")
    found = secrets.scan_secrets(documents, secret_model(documents))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind != "random")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, and whether the document was kept out of the training."""
    documents = table(spark, folder, "documents")
    learned = documents.where(learning_fold(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    model = languages.fit_languages(bounded_sample(learned, "doc_id", TRAINING_ROWS))
    return (languages.identify_languages(documents, model)
            .select("doc_id", (~learning_fold(F.col("doc_id"))).alias("held_out"), F.col("lang").alias("lang_pred"),
                    "score"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once each passage of 400 bytes that also stands elsewhere is gone."""
    return (repeats.remove_repeats(table(spark, folder, "documents"), keep_first=False)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 or more on 4-word shingles."""
    return ngram_join.join_similar(table(spark, folder, "documents"), words=4, percent=85)


def steps(vector: str) -> Column:
    """A vector in whole steps of 1/64; null if it holds a null or an infinite component."""
    finite = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 64)))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth embedding with all others, in steps of 1/64."""
    embeddings = table(spark, folder, "embeddings")
    return vector_search.top_inner_products(
        embeddings.select("vec_id", steps("embedding").alias("vector")), F.col("vec_id") % 20 == 0)


def without_earlier_windows(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once passages of 13 words that an earlier document holds are gone."""
    return (repeated_windows.remove_earlier_windows(table(spark, folder, "documents"), length=13)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE, PIECE_BPE))
    return (token_alignment.align_tokens(table(spark, folder, "documents"), first, second)
            .withColumnRenamed("groups", "groups_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one per row."""
    # Whole steps of 1/64, moved to positive numbers.
    vectors = table(spark, folder, "embeddings").select("vec_id", F.transform(steps("embedding"), lambda x: x + 1_000_000).alias("vector"))
    model = whitening.fit_whitening(vectors, components=32)
    explained = [float(x) / model.total_variance for x in model.variances] if model else []
    return (whitening.whiten_vectors(vectors, model, "vec_id")
            .select("vec_id", F.col("deviation").cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
                    "whitened", F.element_at(F.lit(explained).cast("array<double>"), F.col("at") + 1).alias("explained"),
                    F.lit(model.identity_error if model else 0.0).alias("identity_error")))
