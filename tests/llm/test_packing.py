"""Packed documents against the ids of their texts, and plans of many shapes; all texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from stellate.llm.packing import fill, ids_crc32, pack_documents, plan_sequences


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_the_fullest_window_is_found():
    rnd = random.Random(2)
    for _ in range(200):
        have = {rnd.randint(1, 40): rnd.randint(1, 4) for _ in range(rnd.randint(0, 6))}
        room = rnd.randint(0, 60)
        sums = {0}
        for length, n in have.items():
            sums |= {s + length * k for s in sums for k in range(1, n + 1)}
        chosen = fill(have, room)
        assert all(have[x] >= k for x, k in chosen.items())
        assert sum(x * k for x, k in chosen.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("counts", [{7: 1000}, {16: 5, 9: 1}, {1: 3}, {15: 2, 1: 1, 2: 9}, {11: 10 ** 9}, {k: k * k for k in range(1, 17)}, {}])
def test_plans_place_every_token_once_without_padding(counts):
    plan = plan_sequences(counts, 16)
    assert len(plan) < 400
    assert sum((last - first) * length for _, first, last, *_, length in plan) == sum(size * n for size, n in counts.items())
    if sum(counts.values()) > 10 ** 6:
        return
    tokens, sequences = defaultdict(list), defaultdict(list)
    for size, first, last, nth, per, sequence, at, skip, length in plan:
        for k in range(last - first):
            i = nth + k
            tokens[size, first + k] += range(skip, skip + length)
            sequences[sequence + i // per] += range(at + i % per * length, at + i % per * length + length)
    assert sorted(len(t) for t in tokens.values()) == sorted(size for size, n in counts.items() for _ in range(n))
    assert all(sorted(t) == list(range(size)) for (size, _), t in tokens.items())
    assert all(sorted(s) == list(range(len(s))) and (len(s) == 16 or len(s) & len(s) - 1 == 0) for s in sequences.values())


def test_pieces_hold_each_document_once(spark, vocabulary):
    rnd = random.Random(3)
    texts = [" ".join(rnd.choice(["stone", "Überfahrt", "12", "l'eau", "\n\n", "x" * 9, "漢字"]) for _ in range(rnd.choice([0, 3, 40, 900, 3000]))) for _ in range(60)]
    texts += [None, "", texts[1], "a  <|endoftext|> b", " \t\n ", "z" * 5000]
    rows = [(i % 60, t, "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(4)
    ranks = open(f"{vocabulary}/byte_bpe_50k.tiktoken", "rb").read()
    got = pack_documents(docs, ranks).withColumn("crc", ids_crc32("ids")).collect()

    tokenizer = Tokenizer.from_file(f"{vocabulary}/byte_bpe_50k.json")
    want = sorted((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [0])) for i, t, _ in rows)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        ids = np.frombuffer(r.ids, "<u2")
        assert len(ids) == r.length and r.crc == crc32(ids.astype("<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.doc_tokens, tuple(ids.tolist())))
        sequences[r.sequence_id] += range(r.offset, r.offset + r.length)
    for doc_id, ids in want:  # documents that share an id are told apart by their pieces
        at = 0
        while at < len(ids):
            piece = next(p for p in pieces[doc_id] if p[0] == at and p[1] == len(ids) and p[2] == ids[at:at + len(p[2])])
            pieces[doc_id].remove(piece)
            at += len(piece[2])
    assert not any(pieces.values())
    assert all(sorted(s) == list(range(len(s))) for s in sequences.values())
    assert sum(len(s) != 1024 for s in sequences.values()) <= 10
    assert pack_documents(docs.limit(0), ranks).count() == 0
