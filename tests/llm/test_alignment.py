"""Token alignment against a plain statement of it."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from ledgerline.llm import token_alignment
from ledgerline.llm.packing import byte_letters
from ledgerline.llm.queries import BYTE_BPE, PIECE_BPE

from tests.llm.conftest import ODD


def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_BPE, PIECE_BPE)]


def expected(texts):
    first, second = Tokenizer.from_file(files()[0]), sentencepiece.SentencePieceProcessor(model_file=files()[1])
    first.encode_special_tokens = True
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    documents = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a = [bytes(letters[x] for x in first.id_to_token(i)) for i in a]
        spelled_b = [bytes([int(second.id_to_piece(i)[1:-1], 16)]) if second.is_byte(i)
                     else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(spelled_a) == b"".join(spelled_b) == b" " + text.encode():
            at_a = at_b = 0
            left, right = [], []
            tokens_a, tokens_b = iter(zip(a, spelled_a)), iter(zip(b, spelled_b))
            while at_a < len(text.encode()) + 1 or at_b < at_a:
                if at_a <= at_b:
                    token, own = next(tokens_a)
                    left.append(token)
                    at_a += len(own)
                else:
                    token, own = next(tokens_b)
                    right.append(token)
                    at_b += len(own)
                if at_a == at_b:
                    groups.append((left, right))
                    left, right = [], []
        documents.append(groups)
    counts = Counter(link for groups in documents for link in {(a, b) for x, y in groups for a in x for b in y})
    best = {}
    for (a, _), n in counts.items():
        best[a] = max(best.get(a, 0), n)
    out = []
    for groups in documents:
        links = [(a, b) for x, y in groups for a in x for b in y]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        out.append((sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
                    sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


def test_alignment(make_documents, monkeypatch):
    rng = random.Random(2)
    words = ["the", "Haus", "straße", "漢字", "Привет", "unbelievable", "x1y22", "  ", "\n", "😀", "antidisestablishment", "<|endoftext|>",
             "</s>", "l'été", "\t", "ﬁ", "...", "\x01"]
    texts = [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randint(0, 25))) for _ in range(150)]
    texts += ["xy" * 200, None, "", " ", "a", "a"]
    want = expected(texts)
    assert sum(row[0] > 0 for row in want) > 50
    for frequent in (500_000, 20):  # the smaller one sends most pairs through the join
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
        got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(make_documents(*texts), *files()).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_alignment_of_odd_rows(odd_documents, no_documents):
    got = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(odd_documents, *files()).collect()}
    assert [got[i] for i, _ in ODD] == expected([text for _, text in ODD])
    repeated = token_alignment.align_tokens(odd_documents.union(odd_documents), *files()).collect()
    assert len(repeated) == 2 * len(ODD)
    assert token_alignment.align_tokens(no_documents, *files()).count() == 0
