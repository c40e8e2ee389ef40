"""Word passages that earlier documents hold, against brute force."""

import random
import re

import numpy as np

from ledgerline.llm import repeated_windows
from ledgerline.llm.repeated_windows import pack, unpack

from tests.llm.conftest import ODD


def stripped(rows, length):
    """What :func:`remove_earlier_windows` must return, one window after the other."""
    words = [(i, re.findall("[^\x20\x09-\x0d]+", text or "")) for i, text in rows]
    first = {}
    for i, own in words:
        for at in range(len(own) - length + 1):
            window = tuple(own[at:at + length])
            first[window] = min(first.get(window, i), i)
    out = {}
    for i, own in words:
        gone = set()
        for at in range(len(own) - length + 1):
            if first[tuple(own[at:at + length])] < i:
                gone.update(range(at, at + length))
        out[i] = (len(own), len(gone), " ".join(word for at, word in enumerate(own) if at not in gone))
    return out


def test_packed_numbers_round_trip():
    for values in (np.zeros(0, np.uint64), np.arange(5, dtype=np.uint64), np.array([2**64 - 1, 0, 7], np.uint64)):
        assert unpack(pack(values)).tolist() == values.tolist()


def test_earlier_windows(spark, monkeypatch):
    monkeypatch.setattr(repeated_windows, "BLOCK_BYTES", 2000)  # many blocks for few texts
    rng = random.Random(9)
    passages = [" ".join(rng.choice(["ab", "c", "dé", "漢"]) for _ in range(rng.randint(3, 30))) for _ in range(12)]
    rows = [(i, rng.choice(["", " ", "\n"]) + rng.choice([" ", "\t\n"]).join(rng.choice(passages) for _ in range(rng.randint(0, 6))))
            for i in rng.sample(range(-500, 500), 200)]
    for length in (1, 5, 13):
        got = repeated_windows.remove_earlier_windows(spark.createDataFrame(rows, "doc_id long, text string"), length)
        assert {r.doc_id: tuple(r)[1:] for r in got.collect()} == stripped(rows, length)


def test_earlier_windows_of_odd_rows(odd_documents, no_documents):
    rows = odd_documents.unionByName(odd_documents.where("doc_id = 6")).unionByName(
        odd_documents.where("doc_id = 7").selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars", "worst", "start"))
    got = sorted(repeated_windows.remove_earlier_windows(rows, 4).collect(), key=lambda r: (r.doc_id or 0, r.kept))
    want = stripped(ODD, 4)
    # A null id counts as the least, so its row keeps the sentence; rows that share an id lose the same words.
    want[6] = want[7] = (6, 6, "")
    assert [tuple(r) for r in got] == [(None, 6, 0, "one two three four five six")] + sorted(
        [(i, *row) for i, row in want.items()] + [(6, *want[6])])
    assert repeated_windows.remove_earlier_windows(no_documents).count() == 0
