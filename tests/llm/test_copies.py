"""Exact copies, similar documents and repeated passages against brute force."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import exact_dedup, ngram_join, repeats
from ledgerline.llm.exact_dedup import golomb_decode, golomb_encode

from tests.llm.conftest import ODD


@pytest.mark.parametrize("top", [1, 5, 1000, 2**40])
def test_golomb_round_trip(top):
    values = np.unique(np.random.default_rng(1).integers(0, top, 500))
    assert golomb_decode(golomb_encode(values)).tolist() == values.tolist()
    assert golomb_decode(golomb_encode(values[:0])).tolist() == []


def test_exact_copies(odd_documents, no_documents):
    groups = {}
    for i, text in ODD:
        groups.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    want = {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
            for text, ids in groups.items() for i in ids}
    assert {r[0]: tuple(r[1:]) for r in exact_dedup.find_copies(odd_documents).collect()} == want
    assert exact_dedup.find_copies(no_documents).count() == 0


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similar_documents(make_documents, odd_documents, no_documents):
    rng = random.Random(3)
    texts = []
    for _ in range(6):
        words = [rng.choice("abcdefghijklmnopqrstuvwxyz") * rng.randint(1, 3) for _ in range(rng.randint(20, 120))]
        for _ in range(12):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.random())
            texts.append(" ".join(copy))
    documents = make_documents(*texts)
    sets = [shingles(text, 4) for text in texts]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(documents, 4, 85).collect()}
    assert got == {i: (len(sets[i]), component[i]) for i in range(len(texts))}
    odd = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(odd_documents, 4, 85).collect()}
    assert odd == {1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (1, 4), 5: (1, 4), 6: (3, 6), 7: (3, 6), 8: (2, 8), 9: (1, 9),
                   10: (1, 9)}
    assert ngram_join.join_similar(no_documents).count() == 0


def test_groups_linked_by_one_pair(make_documents):
    """Two groups of near copies whose first documents alone are similar enough to link the groups."""
    texts = []
    for g in range(6):
        common, left, right = ([f"{kind}{g}x{i}" for i in range(n)] for kind, n in (("c", 24), ("l", 3), ("r", 3)))
        # Every other document lacks one common word, so either group holds some of these words more often.
        texts += [" ".join(common + left)] + [" ".join(common[:i] + common[i + 1:] + left) for i in range(12)]
        texts += [" ".join(common + right)] + [" ".join(common[:i] + common[i + 1:] + right) for i in range(12, 24)]
    sets = [shingles(text, 1) for text in texts]
    similar = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
               if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert [(a, b) for a, b in similar if a % 26 < 13 <= b % 26] == [(26 * g, 26 * g + 13) for g in range(6)]
    got = {r.doc_id: r.component_id for r in ngram_join.join_similar(make_documents(*texts), 1, 80).collect()}
    assert got == {i: i - i % 26 for i in range(len(texts))}


def covered(texts, length, keep_first):
    seen = {}
    data = [(text or "").encode() for text in texts]
    for i, text in enumerate(data):
        for start in range(len(text) - length + 1):
            seen.setdefault(text[start:start + length], []).append((i, start))
    marks = [bytearray(len(text)) for text in data]
    for places in seen.values():
        for i, start in (places[1:] if keep_first else places) if len(places) > 1 else []:
            marks[i][start:start + length] = b"\1" * length
    return [bytes(x for x, mark in zip(text, own) if not mark) for text, own in zip(data, marks)]


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("array_bytes", [2_000_000, 300])
def test_repeated_passages(make_documents, monkeypatch, keep_first, array_bytes):
    monkeypatch.setattr(repeats, "ARRAY_BYTES", array_bytes)  # the smaller one sends crowded anchors window by window
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé ") for _ in range(rng.randint(80, 300))) for _ in range(4)]
    texts = ["".join(rng.choice(passages + ["".join(rng.choice("abc ") for _ in range(40))]) for _ in range(3))
             for _ in range(30)] + [None, "", "z" * 700, passages[0][:99]]
    got = {r.doc_id: r.kept for r in repeats.remove_repeats(make_documents(*texts), 100, keep_first).collect()}
    assert [bytes(got[i]) for i in range(len(texts))] == covered(texts, 100, keep_first)


@pytest.mark.parametrize("frequent", [5, 1000])
def test_frequent_passages_are_spread_over_tasks(spark, make_documents, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT", frequent)
    # Made up for the test: one sentence over and over, and some passages that stand in two documents each.
    passages = [" ".join(f"{i}x{j}" for j in range(40)) for i in range(20)]
    texts = [f"{i} " + "The same sentence fills this page. " * 30 + passages[i % 20] for i in range(40)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranges = repeats.repeated_ranges(make_documents(*texts), 100, keep_first=False)
        sizes = [r["count"] for r in ranges.groupBy(F.spark_partition_id()).count().collect()]
        got = {r.doc_id: r.kept for r in repeats.remove_repeats(make_documents(*texts), 100, keep_first=False).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert max(sizes) < sum(sizes) / 2
    assert [bytes(got[i]) for i in range(len(texts))] == covered(texts, 100, keep_first=False)


def test_repeated_passages_of_odd_rows(odd_documents, no_documents):
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans) for r in repeats.remove_repeats(odd_documents).collect()}
    assert got[1] == (0, 0, 0) and got[6][1] == 0 and got[10] == (50_000, 50_000, 1) and len(got) == len(ODD)
    assert repeats.remove_repeats(no_documents).count() == 0


def test_comparing_few_documents_moves_no_texts(spark, make_documents, monkeypatch, capsys):
    documents = make_documents(*(f"word{i} other{i} third{i}" for i in range(200)))
    # Many pairs of a few documents: as pairs they are too large to broadcast, their ids are not.
    pairs = spark.range(50_000).select((F.col("id") % 50).alias("a"), (F.col("id") % 49 + 50).alias("b"))
    write = ngram_join.stage
    monkeypatch.setattr(ngram_join, "stage", lambda df, name: (name == "shingle-sets" and df.explain(), write(df, name))[1])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100KB")
    try:
        assert ngram_join.shingle_table(documents, pairs, 2).count() == 99
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
