"""Encoding and packing: exact round trips against the tokenizer libraries."""

import base64
import os
import random

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from ledgerline.llm import byte_bpe, packing
from ledgerline.llm.queries import BYTE_BPE_RANKS, WORD_BPE, tokenizer_file

from tests.llm.conftest import ODD

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_byte_bpe_equals_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE_RANKS)
    ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    texts = [text or "" for _, text in ODD[:8]] + ["a" * 3000, "it's we'll  \n\n x\x1c\x85y ¼² ՘"] + [
        "".join(rng.choice("abeint hs'1é\n漢") for _ in range(rng.randint(0, 200))) for _ in range(500)]
    coder = byte_bpe.ByteBpe(ranks)
    for text, ids in zip(texts, coder.encode_batch(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_byte_bpe_of_odd_rows(odd_documents, no_documents):
    got = {r.doc_id: r for r in byte_bpe.encode_documents(odd_documents, tokenizer_file(BYTE_BPE_RANKS)).collect()}
    assert len(got) == len(ODD) and got[1].n_tokens == 0 and len(got[9].ids) == 4 * got[9].n_tokens
    assert byte_bpe.encode_documents(no_documents, tokenizer_file(BYTE_BPE_RANKS)).count() == 0


def test_word_tokens_equal_the_library():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], WORD_BPE), encoding="utf-8").read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = [text or "" for _, text in ODD[:8]] + ["Don't  stop\x1cnow\x85 <|endoftext|> İı ΣΑΣ"]
    for text, ids in zip(texts, packing.WordTokenizer(definition).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_is_tight():
    rng = np.random.default_rng(2)
    counts = np.bincount(np.minimum(rng.lognormal(6, 1, 20_000).astype(int) + 1, 2048), minlength=2049)
    plan = packing.plan_packing(counts, 2048)
    assert np.bincount(plan[:, 0], plan[:, 2], 2049).tolist() == counts.tolist()
    bound = -(-int((counts * np.arange(2049)).sum()) // 2048)
    assert (plan[:, 3] + plan[:, 2]).max() <= 1.01 * bound


def test_packing_of_odd_rows(odd_documents, no_documents):
    rows = packing.pack_documents(odd_documents, tokenizer_file(WORD_BPE), capacity=64).collect()
    assert {r.doc_id for r in rows} == {i for i, _ in ODD}
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(no_documents, tokenizer_file(WORD_BPE)).count() == 0
