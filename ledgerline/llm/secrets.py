"""Secret scans: patterns of known kinds, and character statistics for the rest.

Some secrets follow a pattern (an assignment to a telling name, an access key,
a long hexadecimal run).  Others are just random strings.  Two character
Markov models, one of random strings and one of ordinary identifiers, are
trained from labelled samples; a token whose log-likelihood ratio favours the
random model clearly enough is reported as kind ``random``.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ship_package

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ASSIGN_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
# What can be a secret by itself: a run of the characters that encodings of random bytes use.
TOKEN_CHARS = 12
TOKEN = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{TOKEN_CHARS},}}")
PART = re.compile(rf"[A-Za-z0-9+_-]{{{TOKEN_CHARS},}}")
# Encoded random bytes mix capitals, small letters and digits; numbers and plain words hold one kind alone.
MIXED = [re.compile(kind) for kind in ("[a-z]", "[A-Z]", "[0-9]")]
# Words and identifiers that look like tokens but are prose or code.
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{7,}"
# The characters of encoded random bytes, and the share of them that each model expects whatever its samples held.
ENCODED = string.ascii_letters + string.digits + "+/_-"
UNSEEN = {0: 0.05, 1: 0.5}


@dataclass
class RandomStrings:
    """Log-likelihood ratio of random strings to identifiers, per pair of neighbouring bytes."""

    ratios: np.ndarray  # 128 x 128; row 0 is the start of a token
    threshold: float

    def score(self, token: str) -> float:
        """Mean log-likelihood ratio per character, above 0 if the random model explains the token better."""
        codes = np.frombuffer(b"\0" + token.encode("ascii"), np.uint8)
        return float(self.ratios[codes[:-1], codes[1:]].mean())

    def is_random(self, token: str) -> bool:
        """Whether a token is a secret by its characters."""
        return self.score(token) > self.threshold and sum(kind.search(token) is not None for kind in MIXED) > 1


def fit_random_strings(samples: DataFrame, threshold: float = 0.7) -> RandomStrings:
    """Fit both models from labelled samples, rows (token, secret) with ``secret`` 0 or 1.

    Only counts of neighbouring characters reach the driver, at most 128 x 128
    per label.  Tokens with other than ASCII characters, and nulls, are skipped.
    With no samples of a label its model stays uniform.
    """
    marked = samples.where("token rlike '^[\\\\x21-\\\\x7e]+$'").select(
        "secret", F.concat(F.lit("\0"), F.col("token")).alias("t"))
    pairs = marked.select("secret", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("t") - 1), lambda i: F.substring("t", i, F.lit(2)))).alias("pair"))
    counts = np.full((2, 128, 128), 0.0)
    for row in pairs.groupBy("secret", "pair").count().collect():
        counts[int(row.secret), ord(row.pair[0]), ord(row.pair[1])] += row["count"]
    # Pairs never seen borrow from how common their second character is.
    chars = counts.sum(axis=1, keepdims=True) + 0.5
    chars /= chars.sum(axis=2, keepdims=True)
    likelihood = (counts + 20 * chars) / (counts.sum(axis=2, keepdims=True) + 20)
    # Few secrets are known, and a random string need not resemble them: any encoded character may follow any other.
    encoded = np.full(128, 1e-6)
    encoded[[ord(char) for char in ENCODED]] = 1 / len(ENCODED)
    for label, share in UNSEEN.items():
        likelihood[label] = (1 - share) * likelihood[label] + share * encoded
    return RandomStrings(np.log(likelihood[1]) - np.log(likelihood[0]), threshold)


def labelled_tokens(documents: DataFrame) -> DataFrame:
    """Samples for :func:`fit_random_strings` drawn from texts: values that the patterns find, and other words."""
    text = F.coalesce("text", F.lit(""))
    assigned = F.regexp_extract_all(text, F.lit("(?i)" + ASSIGN.pattern), F.lit(2))
    secret = F.concat(F.filter(assigned, lambda value: (F.length(value) >= ASSIGN_VALUE) & value.rlike("[0-9]")),
                      F.regexp_extract_all(text, F.lit(ACCESS.pattern), F.lit(0)),
                      F.regexp_extract_all(text, F.lit(HEX.pattern), F.lit(0)))
    words = F.filter(F.regexp_extract_all(text, F.lit(rf"\b{IDENTIFIER}\b"), F.lit(0)), lambda word: ~word.rlike("[0-9]{2}"))
    # Code spells words in further ways, which prose does not show.
    words = F.flatten(F.transform(words, lambda word: F.array(
        word, F.concat_ws("_", word, F.lower(word)), F.upper(F.concat_ws("_", word, word)), F.concat(word, F.initcap(word)))))
    return (documents.select(F.explode(F.array(F.struct(F.lit(1).alias("secret"), secret.alias("tokens")),
                                               F.struct(F.lit(0).alias("secret"), words.alias("tokens")))).alias("s"))
            .select("s.secret", F.explode("s.tokens").alias("token")))


def random_parts(text: str, start: int, end: int, model: RandomStrings) -> list[tuple[int, int]]:
    """Random strings in a stretch of a token: all of it, or else those of its parts between ``/`` and ``=``."""
    if end - start < TOKEN_CHARS:
        return []
    if model.is_random(text[start:end]):
        return [(start, end)]
    return [m.span() for m in PART.finditer(text, start, end) if model.is_random(m[0])]


def find_spans(text: str, model: RandomStrings | None) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of secrets in a text, in order; ``kind`` indexes ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= ASSIGN_VALUE]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if model:
        taken = sorted((start, end) for start, _, end in spans)
        for m in TOKEN.finditer(text):
            at = m.start()
            for start, end in [*(span for span in taken if span[0] < m.end() and m.start() < span[1]), (m.end(), m.end())]:
                spans += [(first, 3, last) for first, last in random_parts(text, at, start, model)]
                at = max(at, end)
    return sorted(spans)


def scan_secrets(documents: DataFrame, model: RandomStrings | None) -> DataFrame:
    """Spans of secrets in every whole text.

    Returns ``doc_id, spans``, an array of (kind, start, end) by start and
    kind, counted in code points with the end exclusive.  Null and empty texts
    have none.  Of a token that overlaps a pattern's span, only the rest can be
    reported as random.
    """
    ship_package(documents.sparkSession)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_spans(text, model)]
                     if text else [] for text in (value.as_py() for value in batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, spans array<struct<kind: string, start: int, end: int>>")


def redact_secrets(documents: DataFrame, model: RandomStrings | None, mark: str = "[secret]") -> DataFrame:
    """The documents, all columns kept, with every secret in ``text`` replaced by ``mark``."""
    ship_package(documents.sparkSession)
    at = documents.columns.index("text")

    def clean(text: str | None) -> str | None:
        out, done = [], 0
        for start, _, end in find_spans(text, model) if text else []:
            if end > done:
                out += [text[done:max(start, done)], mark if start >= done else ""]
                done = end
        return "".join([*out, text[done:]]) if done else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(value.as_py()) for value in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return documents.mapInArrow(run, documents.schema)
