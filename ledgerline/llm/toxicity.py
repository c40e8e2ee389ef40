"""Toxicity by a subsequence string kernel and a support vector machine.

Two strings are similar if they share subsequences of three characters; a
subsequence that skips characters counts less.  So an insult is still
recognised with letters inserted, dots between its letters, or a new ending.
Kernel values against a few landmark strings (Nystroem) turn strings into
vectors, on which a linear support vector machine is trained.  Labels belong to
whole documents, of which most sentences are harmless, so training alternates:
the strings of each toxic document that the machine finds worst stand for it in
the next fit.

A trained machine is a weighted sum over subsequences, and is kept as that
table, so scoring reads each text once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.staging import stage
from ledgerline.llm.text_blocks import SPACE, text_blocks
from ledgerline.session import ship_package

# Skipped characters before the second and the third character of a subsequence, at most.
GAP = 2
DECAY = 0.6
# Characters fold to 64 codes: 0 a blank, 1 to 26 letters, the rest shared by other letters.
CODES = 64
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
BLOCK_BYTES = 1 << 20
# Evidence (in nats) that a string may collect in toxic documents by chance.
CHANCE = 5.0


def _fold() -> np.ndarray:
    """Code of each UTF-8 byte; 255 for bytes that are left out (signs, and lead bytes of longer characters)."""
    table = np.full(256, 255, np.uint8)
    for i in range(26):
        table[[65 + i, 97 + i]] = i + 1
    for sign, letter in LOOKALIKES.items():
        table[ord(sign)] = ord(letter) - 96
    table[0x80:0xC0] = 27 + np.arange(64) % 37
    table[SPACE] = 0
    return table


FOLD = _fold()


def fold(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the characters that count, and the byte positions they stand at."""
    codes = FOLD[data]
    kept = np.flatnonzero(codes != 255)
    codes = codes[kept]
    # A sign repeated after a word ("$$$") is decoration, not letters.
    dollar = data[kept] == ord("$")
    if dollar.any():
        double = dollar & (np.append(dollar[1:], False) | np.append(False, dollar[:-1]))
        codes, kept = codes[~double], kept[~double]
    return codes, kept


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each way to skip characters: the slot of the subsequence starting at each position, and its weight.

    A blank never belongs to a subsequence but can be skipped, as in letters
    set apart by blanks.
    """
    padded = np.concatenate([codes, np.zeros(2 * GAP + 2, np.uint8)]).astype(np.int32)
    n = len(codes)
    for first in range(GAP + 1):
        for second in range(GAP + 1):
            b, c = padded[first + 1:first + 1 + n], padded[first + second + 2:first + second + 2 + n]
            slots = (padded[:n] * CODES + b) * CODES + c
            yield np.where((padded[:n] > 0) & (b > 0) & (c > 0), slots, 0), DECAY ** (first + second)


def kernel_vectors(strings: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalised subsequence weights of strings, as sparse (string, slot, weight)."""
    rows, slots, weights = [], [], []
    for i, string in enumerate(strings):
        codes, _ = fold(np.frombuffer(string.encode("utf-8"), np.uint8))
        found = [(slot[slot > 0], weight) for slot, weight in subsequences(codes)]
        keys, at = np.unique(np.concatenate([slot for slot, _ in found]), return_inverse=True)
        total = np.bincount(at, np.concatenate([np.full(len(slot), weight) for slot, weight in found]), len(keys))
        rows.append(np.full(len(keys), i))
        slots.append(keys)
        weights.append(total / max(np.linalg.norm(total), 1e-9))
    return np.concatenate(rows), np.concatenate(slots), np.concatenate(weights)


def fit_svm(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1000.0, rounds: int = 200) -> np.ndarray:
    """Linear support vector machine (squared hinge loss, weighted rows); the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weight = weight * (cost / weight.sum())
    w, velocity = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 1.0 / (1.0 + 2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1])
    for i in range(rounds):
        ahead = w + i / (i + 3) * velocity
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - step * (ahead * np.append(np.ones(len(w) - 1), 1e-3) - 2 * x.T @ (weight * slack * y))
        velocity, w = new - w, new
    return w


@dataclass
class ToxicityModel:
    """A trained machine as weights of subsequences, and how document features become a probability."""

    table: np.ndarray
    bias: float
    calibration: np.ndarray  # weights of the features of a document, then the bias

    def document_features(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per text of a block: the worst string's margin, and how many strings are on the toxic side."""
        codes, kept = fold(data)
        features = np.tile([-3.0, 0.0], (len(offsets) - 1, 1))
        inside = codes > 0
        starts = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if not len(starts):
            return features
        value, norm = np.zeros(len(codes), np.float32), np.zeros(len(codes), np.float32)
        for slots, weight in subsequences(codes):
            value += self.table[slots] * np.float32(weight)
            norm += (slots > 0) * np.float32(weight * weight)
        # The norm of a string's kernel vector, taking its subsequences to be distinct.
        margins = np.add.reduceat(value, starts) / np.sqrt(np.maximum(np.add.reduceat(norm, starts), 1.0)) + self.bias
        owner = np.searchsorted(offsets, kept[starts], side="right") - 1
        np.maximum.at(features[:, 0], owner, margins)
        features[:, 1] = np.log1p(np.bincount(owner, margins > 0, len(features)))
        return features


def _feature_frame(documents: DataFrame, model: ToxicityModel, columns: list[str]) -> DataFrame:
    """The features of every text, and ``columns`` of its document as c0, c1 and so on, whatever their names."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = [f"c{i}" for i in range(len(columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [shared.value.document_features(data, offsets)
                     for _, _, data, offsets in text_blocks(batch.column(0), BLOCK_BYTES, b"\n")]
            features = np.concatenate([*parts, np.zeros((0, 2))])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(features[:, 0]), pa.array(features[:, 1])],
                                             [*names, "worst", "many"])

    rows = documents.select(F.col("text").alias("text"), *[F.col(f"`{c}`").alias(n) for c, n in zip(columns, names)])
    schema = ", ".join(f"{n} {rows.schema[n].dataType.simpleString()}" for n in names)
    return rows.mapInArrow(run, f"{schema}, worst double, many double")


def _train_table(suspects: dict[str, float], harmless: list[str], landmarks: int) -> tuple[np.ndarray, float] | None:
    """Weights of subsequences and bias of a machine that tells suspect strings from harmless ones."""
    strings = [*suspects, *harmless]
    row, slot, weight = kernel_vectors(strings)
    # Landmarks: the most surprising strings and some harmless ones.
    chosen = np.concatenate([np.arange(min(len(suspects), landmarks * 3 // 4)),
                             len(suspects) + np.arange(min(len(harmless), landmarks // 4))])
    own = np.isin(row, chosen)
    used, column = np.unique(slot[own], return_inverse=True)
    marks = np.zeros((len(chosen), len(used)))
    marks[np.searchsorted(chosen, row[own]), column] = weight[own]
    shared = np.isin(slot, used)
    column = np.searchsorted(used, slot[shared])
    kernel = np.stack([np.bincount(row[shared], weight[shared] * mark[column], len(strings)) for mark in marks], axis=1)
    values, vectors = np.linalg.eigh(kernel[chosen])
    sure = values > 1e-6
    root = vectors[:, sure] / np.sqrt(values[sure])
    z = kernel @ root
    toxic = np.arange(len(strings)) < len(suspects)
    # The two classes weigh the same; a suspect counts by how far it is from chance.
    evidence = np.array([*suspects.values()]) - CHANCE
    importance = np.concatenate([evidence / evidence.sum(), np.full(len(harmless), 1 / len(harmless))])
    keep = np.ones(len(strings), bool)
    for _ in range(2):
        w = fit_svm(z[keep], np.where(toxic, 1.0, -1.0)[keep], importance[keep])
        # Words that copies of a toxic document share by chance look like harmless ones and drop out.
        keep = ~toxic | (z @ w[:-1] + w[-1] > 0)
        if not (keep & toxic).any():
            return None
    table = np.zeros(CODES**3, np.float32)
    table[used] = (root @ w[:-1]) @ marks
    return table, float(w[-1])


def fit_toxicity(samples: DataFrame, landmarks: int = 200, positives: int = 2000, negatives: int = 6000,
                 rounds: int = 3) -> ToxicityModel:
    """Train from labelled documents, rows (text, toxic) with ``toxic`` 0 or 1.

    Rows with a null text or label are skipped.  The driver sees at most
    ``positives`` strings that are commoner in toxic documents, ``negatives``
    strings of clean ones for each of the ``rounds``, and two numbers per
    sample document, so bound the samples.  Without both labels, or if no
    string sets them apart, every text scores about 0.
    """
    rows = samples.where("text is not null and toxic is not null").select("text", F.col("toxic").cast("int"))
    sizes = rows.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all")).first()
    empty = ToxicityModel(np.zeros(CODES**3, np.float32), -1.0, np.array([0.0, 0.0, -30.0]))
    if not sizes["bad"] or sizes["bad"] == sizes["all"]:
        return empty
    share = sizes["bad"] / sizes["all"]
    # How surprising it is to meet a string so often in toxic documents.
    surprise = F.col("bad") * F.log(F.col("bad") / (F.col("all") * F.lit(share)))
    words = stage(
        rows.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"))).alias("text"))
        .select("toxic", F.regexp_replace("text", r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "").alias("text"))
        .where(F.length("text").between(3, 40))
        .groupBy("text").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
        .select("text", "bad", "all", surprise.alias("surprise")), "labelled-words")
    suspects = {r.text: r.surprise for r in words.where(F.col("bad") > F.col("all") * (share + 1) / 2)
                .where(F.col("surprise") > CHANCE).orderBy(F.desc("surprise"), "text").limit(positives).collect()}
    clean = words.where("bad * 4 < `all`")
    harmless = [r.text for r in clean.orderBy(F.xxhash64("text"), "text").limit(negatives).collect()]
    if not suspects or not harmless:
        return empty
    for left in range(rounds, 0, -1):
        trained = _train_table(suspects, harmless, landmarks)
        if trained is None:
            return empty
        model = ToxicityModel(*trained, np.array([1.0, 0.0, 0.0]))
        if left > 1:
            # The strings of clean documents that it takes for the worst join the harmless ones.
            worst = _feature_frame(clean, model, ["text"]).orderBy(F.desc("worst"), "c0").limit(negatives)
            harmless = [*dict.fromkeys([*harmless, *(r.c0 for r in worst.collect())])]

    seen = _feature_frame(rows, model, ["toxic"]).collect()
    model.calibration = fit_logistic(np.array([[r.worst, r.many] for r in seen]), np.array([r.c0 for r in seen], float))
    return model


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += np.clip(step, -5, 5)
    return w


def _probability(model: ToxicityModel, worst: Column, many: Column) -> Column:
    """The probability of being toxic, from the features of a text."""
    weights = model.calibration.tolist()
    return 1 / (1 + F.exp(-(worst * weights[0] + many * weights[1] + weights[2])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Rows (doc_id, toxicity), from 0 to 1, for every document.

    The whole text is read.  Null and empty texts get the score of a text
    without any suspicious string; repeated rows are scored each.
    """
    return (_feature_frame(documents, model, ["doc_id"])
            .select(F.col("c0").alias("doc_id"), _probability(model, F.col("worst"), F.col("many")).alias("toxicity")))


def without_toxic(documents: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents, with all their columns, whose toxicity is below ``limit``.

    Only texts pass through Python, in a column function, so the other columns
    stay where they are.  Repeated rows are judged each; a null or empty text
    is kept unless texts without any suspicious string are.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        parts = [shared.value.document_features(data, offsets) for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES, b"\n")]
        found = np.concatenate([*parts, np.zeros((0, 2))])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1) * 2, pa.int32()), pa.array(found.ravel()))

    own = features(F.col("text"))
    return documents.where(_probability(model, own[0], own[1]) < limit)
