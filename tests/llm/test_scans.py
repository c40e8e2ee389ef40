"""Licences, secrets, languages, toxicity and vector search on small made-up rows."""

import os
import random
import re
import string
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import languages, licences, secrets, toxicity, vector_search
from ledgerline.llm.licence_texts import ISC, MIT
from ledgerline.llm.staging import learning_fold

from tests.llm.conftest import ODD


def test_licences(make_documents, odd_documents, no_documents):
    documents = make_documents(
        "Copyright (c) 2020 Somebody\n\n" + MIT.upper().replace("\n", " "), ISC.replace(",", ""), "Prose.\n" + MIT[:50],
        "Some prose.\nReleased under the MIT Licence.\nThis work is licensed under the GNU GPL, v3", None)
    got = {r.doc_id: (r.licence_id, r.notices) for r in licences.scan_licences(documents).collect()}
    assert got[0][0] == "MIT" and got[1][0] == "ISC" and got[2] == (None, [])
    assert got[3] == (None, ["GPL-3.0-only", "MIT"]) and got[4] == (None, [])
    assert licences.scan_licences(odd_documents).where("licence_id is null and n_notices = 0").count() == len(ODD)
    assert licences.scan_licences(no_documents).count() == 0


def test_long_licences(make_documents):
    folder = files("ledgerline.llm") / "licence_files"
    ids = sorted(file.name.removesuffix(".txt") for file in folder.iterdir() if "_" not in file.name)
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"} <= set(ids)
    texts = [(folder / f"{licence}.txt").read_text("utf-8") for licence in ids]
    apache, gpl = texts[ids.index("Apache-2.0")], texts[ids.index("GPL-2.0-only")]
    texts += [apache.replace("[yyyy] [name of copyright owner]", "2020 Somebody"), apache.partition("   APPENDIX")[0],
              gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307"),
              gpl[:5000]]
    got = {r.doc_id: r.licence_id for r in licences.scan_licences(make_documents(*texts)).collect()}
    assert [got[i] for i in range(len(texts))] == ids + ["Apache-2.0", "Apache-2.0", "GPL-2.0-only", None]


def test_secrets(spark, make_documents, odd_documents, no_documents):
    rng = random.Random(4)  # credentials made up for the test
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    made_up = ["".join(rng.choice(letters) for _ in range(32)) for _ in range(300)]
    names = ["_".join(rng.choice(["user", "account", "number", "value", "index", "table"]) for _ in range(4))
             for _ in range(300)]
    samples = spark.createDataFrame([(x, 1) for x in made_up[1:]] + [(x, 0) for x in names[1:]], "token string, secret int")
    model = secrets.fit_random_strings(samples)
    text = f"é API_KEY: 'abcdefghijkl' AKIA{'Q' * 14} {made_up[0]} {names[0]} password: token: abcdefghijklmn"
    spans = [(secrets.KINDS[kind], text[start:end]) for start, kind, end in secrets.find_spans(text, model)]
    assert spans == [("assign", "API_KEY: 'abcdefghijkl"), ("access", "AKIA" + "Q" * 14), ("random", made_up[0])]
    key, hexes = "AKIA" + "Q" * 16, "0123456789abcdef"
    joined = f"{key}/{made_up[0]} /hooks/{hexes}/{made_up[0]} {names[0]}/{names[0]}={made_up[0]}"
    assert [joined[start:end] for start, _, end in secrets.find_spans(joined, model)] == [
        key, "/" + made_up[0], hexes, "/" + made_up[0], made_up[0]]
    clean = secrets.redact_secrets(make_documents(text, None), model).orderBy("doc_id").collect()
    assert clean[0].text.startswith("é [secret]' [secret] [secret] " + names[0]) and clean[1].text is None
    assert secrets.scan_secrets(odd_documents, model).where("size(spans) = 0").count() >= len(ODD) - 2
    assert secrets.redact_secrets(odd_documents, None).columns == odd_documents.columns
    assert secrets.scan_secrets(no_documents, model).count() == 0


def test_random_strings_by_length(spark):
    """Held-out random strings of every scored length are found, numbers and ordinary names are not."""
    documents = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.01/documents.parquet")
    learned = learning_fold(F.col("doc_id"))
    model = secrets.fit_random_strings(secrets.labelled_tokens(documents.where(learned)))
    rng = random.Random(9)  # credentials made up for the test
    for length in (12, 14, 16, 18, 20, 24, 32):
        made_up = ["".join(rng.choices(string.ascii_letters + string.digits, k=length)) for _ in range(500)]
        assert sum(map(model.is_random, made_up)) >= 450, length
    words = {word for row in documents.where(~learned & F.col("text").isNotNull()).select("text").collect()
             for word in re.findall(r"\b[A-Za-z]{12,}\b", row.text)}
    assert len(words) > 500 and sum(map(model.is_random, words)) <= len(words) // 200
    assert not any(map(model.is_random, ["4258865685331", "2026-03-02", "connection_timeout", "MAXIMUM_RETRIES"]))


def test_languages(spark, make_documents, odd_documents, no_documents):
    english, german = "the house is near the green river and this", "das haus steht nahe dem fluss und ist nicht"
    greek = "το σπίτι είναι κοντά στο ποτάμι"
    samples = spark.createDataFrame([(english, "en"), (german, "de"), (greek, "el"), (None, "de"), ("x", None)],
                                    "text string, lang string")
    model = languages.fit_languages(samples)
    mixed = f"{english} {english}. {german} {german} {german}. ποτάμι {greek}"
    rows = languages.identify_languages(make_documents(english, mixed, "12 !", None), model, penalty=4).orderBy("doc_id").collect()
    assert [r.lang for r in rows] == ["en", "de", "und", "und"]
    assert [s.lang for s in rows[1].spans] == ["en", "de", "el"]
    assert mixed.encode()[rows[1].spans[1].start:rows[1].spans[1].end].decode() == f"{german} {german} {german}"
    assert languages.identify_languages(odd_documents, model).count() == len(ODD)
    assert languages.identify_languages(no_documents, languages.fit_languages(samples.limit(0))).count() == 0


def test_best_paths_equal_a_search_over_all_paths():
    rng = np.random.default_rng(0)
    scores, counts = rng.normal(size=(13, 3)).astype(np.float32), np.array([5, 0, 6, 2])
    path, at = languages.best_paths(scores, counts, 1.0), 0
    for n in counts:
        own = scores[at:at + n]
        value = lambda p: sum(own[i, x] for i, x in enumerate(p)) - sum(a != b for a, b in zip(p, p[1:]))
        assert value(path[at:at + n]) == pytest.approx(max(value(p) for p in np.ndindex(*[3] * n)), abs=1e-4)
        at += n


def test_toxicity(spark, odd_documents, no_documents):
    rng = random.Random(6)
    syllables = ["ta", "ren", "mi", "sol", "ke", "du", "var", "ni", "po", "la"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(rng.randint(1, 4)))

    def text(toxic):
        words = [word() for _ in range(60)]
        for _ in range(3 * toxic):
            words[rng.randrange(60)] = rng.choice(["grubhoff", "zwixbog"]) + rng.choice(["", "s", "ed"])  # made-up insults
        return " ".join(words)

    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)]
    model = toxicity.fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = [(i, text(i % 2), i % 2) for i in range(100)] + [(100, word() + " z.w.i.x.b.o.g " + word(), 1)]
    scored = toxicity.score_toxicity(spark.createDataFrame(new, "doc_id long, text string, toxic int"), model)
    wrong = [r.doc_id for r in scored.collect() if (r.toxicity >= 0.5) != new[r.doc_id][2]]
    assert len(wrong) <= 3 and 100 not in wrong
    kept = toxicity.without_toxic(odd_documents, model)
    assert kept.columns == odd_documents.columns and kept.count() == len(ODD)
    assert toxicity.score_toxicity(no_documents, model).count() == 0
    nothing = toxicity.fit_toxicity(no_documents.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(odd_documents, nothing).where("toxicity < 0.01").count() == len(ODD)


def test_vector_search(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    rng = np.random.default_rng(8)
    vectors = [rng.integers(-9, 9, 5).tolist() for _ in range(300)] + [[1, 2, 3, 4, 5]] * 200 + [None, [], [1, None]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")
    got = {tuple(r) for r in vector_search.top_inner_products(frame, F.col("vec_id") % 20 == 0, 7).collect()}
    usable = {i: np.array(v) for i, v in enumerate(vectors[:500])}
    want = set()
    for q in range(0, 500, 20):
        ranked = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:7]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)}
    assert got == want
    assert vector_search.top_inner_products(frame.limit(0), F.lit(True)).count() == 0
    assert vector_search.top_inner_products(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_vector_search_broadcasts_no_vectors(spark, monkeypatch, capsys):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    vectors = spark.range(300).select(F.col("id").alias("vec_id"), F.array("id", F.lit(1)).alias("vector"))
    vector_search.top_inner_products(vectors, F.col("vec_id") % 20 == 0, 3).explain()
    plan = capsys.readouterr().out
    assert "MapInArrow" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("top", [9, 1 << 28])
def test_queries_search_a_tree_together(top, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-top, top, (2000, 6))
    ids, queries = np.arange(2000) * 3, np.arange(0, 2000, 20)
    seen, count = [], vector_search.Node.bounds
    monkeypatch.setattr(vector_search.Node, "bounds", lambda node, rows: seen.append(node) or count(node, rows))
    least = np.full(len(queries), np.iinfo(np.int64).min)
    got = vector_search.search_tree(vector_search.build_tree(ids, vectors), ids[queries], vectors[queries], 5, least)
    want = [(i * 3, j * 3, int(vectors[i] @ vectors[j])) for i in queries.tolist()
            for j in sorted(set(range(2000)) - {i}, key=lambda j: (-int(vectors[i] @ vectors[j]), j))[:5]]
    assert list(zip(*(x.tolist() for x in got))) == want
    # Each part of the tree is looked at for all queries at once, not for each of them.
    assert len(seen) < len(queries)
