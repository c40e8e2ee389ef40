"""Language identification of texts that may mix languages.

The script of a word narrows its candidate languages; the word's byte
n-grams score them; and a Viterbi pass over the words of a document, with a
penalty for every switch, cuts the document into spans of one language.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_blocks import text_blocks
from ledgerline.session import ship_package

UNDETERMINED = "und"
# First code point of each stretch of the code space and the script that its letters belong to.
SCRIPT_STARTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x13A0, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "latin"), (0x2C00, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"), (0x3190, "han"),
    (0xA000, "other"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"),
    (0xFF21, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0xFFE0, "other"), (0x20000, "han")]
SCRIPTS = sorted({name for _, name in SCRIPT_STARTS})

NGRAM_SLOTS = 1 << 16
BLOCK_BYTES = 4 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([unicodedata.category(chr(code))[0] == "L" for code in range(0x110000)])


@cache
def _scripts() -> tuple[np.ndarray, np.ndarray]:
    return (np.array([start for start, _ in SCRIPT_STARTS]),
            np.array([SCRIPTS.index(name) for _, name in SCRIPT_STARTS], np.int8))


@dataclass
class Words:
    """The words (runs of letters) of a block of texts."""

    starts: np.ndarray  # byte positions
    ends: np.ndarray
    scripts: np.ndarray  # index into SCRIPTS, by first letter
    slots: np.ndarray  # hashed n-grams of all letters in order
    slot_starts: np.ndarray  # where the n-grams of each word begin


def split_words(data: np.ndarray) -> Words:
    """Find the words of UTF-8 bytes and the hashed 4-grams at each of their bytes."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    letter = np.zeros(256, bool)
    letter[97:123] = True
    low = lower[data]
    is_letter = letter[low]
    leads = np.flatnonzero(data >= 0xC0)
    at = np.minimum(leads[:, None] + np.arange(4), len(data) - 1)
    part = data[at].astype(np.int32) & 0x3F
    size = 2 + (data[leads] >= 0xE0).astype(np.int8) + (data[leads] >= 0xF0)
    code = np.select([size == 2, size == 3], [
        (part[:, 0] & 0x1F) << 6 | part[:, 1], (part[:, 0] & 0xF) << 12 | part[:, 1] << 6 | part[:, 2]],
        (part[:, 0] & 7) << 18 | part[:, 1] << 12 | part[:, 2] << 6 | part[:, 3])
    is_wide = _letters()[np.minimum(code, 0x10FFFF)]
    for i in range(4):
        has = is_wide & (size > i)
        is_letter[leads[has] + i] = True
    edges = np.diff(is_letter.astype(np.int8), prepend=0, append=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    limits, names = _scripts()
    scripts = np.full(len(starts), SCRIPTS.index("latin"), np.int8)
    first = np.searchsorted(leads, starts)
    wide = np.flatnonzero((first < len(leads)) & (leads[np.minimum(first, len(leads) - 1)] == starts)) if len(leads) else []
    scripts[wide] = names[np.searchsorted(limits, code[first[wide]], side="right") - 1] if len(wide) else 0
    # Letters between blanks: 4 bytes from the one before each letter on.
    codes = np.where(is_letter, low, 32).astype(np.uint32)
    padded = np.concatenate([[32], codes, [32, 32]]).astype(np.uint32)
    n = len(data)
    grams = padded[:n] | padded[1:n + 1] << 8 | padded[2:n + 2] << 16 | padded[3:n + 3] << 24
    slots = ((grams * np.uint32(2654435761)) >> np.uint32(16))[is_letter]
    return Words(starts, ends, scripts, slots, np.cumsum(ends - starts) - (ends - starts))


@dataclass
class LanguageModel:
    """What is known of each language: n-gram scores and the scripts it is written in."""

    languages: list[str]
    scores: np.ndarray  # NGRAM_SLOTS x languages, log-likelihoods against the mean of all languages
    scripts: np.ndarray  # scripts x languages, 0 for a candidate and a large penalty otherwise

    def word_scores(self, words: Words) -> np.ndarray:
        """Score of every word in every language."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        return np.add.reduceat(self.scores[words.slots], words.slot_starts) + self.scripts[words.scripts]


def fit_languages(samples: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from rows (text, lang); rows with null text or language are skipped.

    Each task counts n-grams and scripts per language; only one fixed-size
    table per language reaches the driver.
    """
    ship_package(samples.sparkSession)
    width = NGRAM_SLOTS + len(SCRIPTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(1).to_pylist()
            for first, last, data, offsets in text_blocks(batch.column(0), 1 << 18, b"\n"):
                words = split_words(data)
                owner = np.searchsorted(offsets, words.starts, side="right") - 1
                for lang in set(langs[first:last]):
                    own = np.array([x == lang for x in langs[first:last]])[owner]
                    table = tables.setdefault(lang, np.zeros(width, np.int64))
                    table[:NGRAM_SLOTS] += np.bincount(
                        words.slots[np.repeat(own, words.ends - words.starts)], minlength=NGRAM_SLOTS)
                    table[NGRAM_SLOTS:] += np.bincount(words.scripts[own], minlength=len(SCRIPTS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(tables), pa.string()), pa.array([t.tobytes() for t in tables.values()], pa.binary())],
            ["lang", "counts"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(counts, np.int64) for counts in parts["counts"])
        return pd.DataFrame({"lang": parts["lang"].iloc[:1], "counts": [total.tobytes()]})

    rows = (samples.where("text is not null and lang is not null").select("text", "lang")
            .mapInArrow(count, "lang string, counts binary")
            .groupBy("lang").applyInPandas(add, "lang string, counts binary").orderBy("lang").collect())
    tables = np.array([np.frombuffer(row.counts, np.int64) for row in rows] or np.zeros((0, width))).reshape(-1, width)
    grams = tables[:, :NGRAM_SLOTS] + smoothing
    logs = np.log(grams / grams.sum(axis=1, keepdims=True)) if len(rows) else grams
    scripts = tables[:, NGRAM_SLOTS:]
    rare = scripts < 0.01 * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    rare &= ~rare.all(axis=0)  # a script that no language uses leaves all of them
    mean = logs.mean(axis=0) if len(rows) else 0
    return LanguageModel([row.lang for row in rows], np.ascontiguousarray((logs - mean).T, np.float32),
                         np.ascontiguousarray(np.where(rare, -1000.0, 0.0).T, np.float32))


def best_paths(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Language of every word on the best path of its document.

    ``scores`` has a row per word, document after document; ``counts`` says how
    many words each document has.  All documents advance together, one word at
    a time, the longest first so that those still going stand in front.
    """
    order = np.argsort(-counts, kind="stable")
    starts, counts = (np.cumsum(counts) - counts)[order], counts[order]
    steps = int(counts[0]) if len(counts) else 0
    going = np.searchsorted(-counts, -np.arange(steps), side="left")
    best = np.zeros((len(counts), scores.shape[1]), np.float32)
    switched = np.zeros(scores.shape, bool)
    source = np.zeros(len(scores), np.int16)
    for step, n in enumerate(going):
        at, front = starts[:n] + step, best[:n]
        top = front.argmax(axis=1)
        jump = front[np.arange(n), top][:, None] - penalty
        switch = front < jump
        switched[at], source[at] = switch, top
        best[:n] = np.where(switch, jump, front) + scores[at]
    path = np.zeros(len(scores), np.int16)
    state = best.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        n = going[step]
        at = starts[:n] + step
        path[at] = state[:n]
        state[:n] = np.where(switched[at, state[:n]], source[at], state[:n])
    return path


def identify_languages(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """Languages of every whole text.

    Returns ``doc_id, lang, score, spans``: ``lang`` is the language with most
    letters, ``score`` its share of the text's letters (0 to 1), and ``spans``
    the stretches (lang, start, end) in bytes of the UTF-8 text, from the
    first to the last word of each.  Null texts and texts without a letter are
    ``und`` with score 0 and no spans; ties go to the first language in
    alphabetical order.
    """
    ship_package(documents.sparkSession)
    known = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*known.value.languages, UNDETERMINED], object)
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES, b"\n"):
                words = split_words(data)
                owner = np.searchsorted(offsets, words.starts, side="right") - 1
                counts = np.bincount(owner, minlength=last - first)
                letters = np.zeros((last - first, len(names)), np.int64)
                if len(names) > 1:
                    path = best_paths(known.value.word_scores(words), counts, penalty)
                else:
                    path = np.zeros(len(owner), np.int16)
                np.add.at(letters, (owner, path), words.ends - words.starts)
                lang = np.where(counts > 0, letters.argmax(axis=1), len(names) - 1)
                share = letters.max(axis=1) / np.maximum(letters.sum(axis=1), 1)
                # A span begins where the document or the language changes.
                begins = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(path, prepend=-1))
                stops = np.append(begins[1:], len(owner))[:len(begins)] - 1
                base = offsets[owner[begins]]
                spans = pa.StructArray.from_arrays(
                    [pa.array(names[path[begins]], pa.string()), pa.array(words.starts[begins] - base, pa.int64()),
                     pa.array(words.ends[stops] - base, pa.int64())], fields=list(span.value_type))
                per_row = np.searchsorted(owner[begins], np.arange(last - first + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(names[lang], pa.string()), pa.array(share),
                     pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), spans).cast(span)],
                    ["doc_id", "lang", "score", "spans"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {key}, lang string, score double, spans array<struct<lang: string, start: long, end: long>>")
