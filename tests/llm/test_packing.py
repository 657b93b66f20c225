"""Packed sequences: every token once, no gaps, neighbours together."""

from __future__ import annotations

import itertools
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from qoscube.llm import packing


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_curve_passes_every_cell_in_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    keys = packing.hilbert_keys(cells, bits)
    assert sorted(keys.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_rest_is_cut_into_powers_of_two():
    assert packing.cuts_of_rest(4096 * 3, 4096) == []
    assert packing.cuts_of_rest(4096 + 2048 + 5, 4096) == [4096, 6144, 6148]


def test_sequences_hold_every_token_once(spark, definition):
    own = Tokenizer.from_str(definition)
    own.encode_special_tokens = True
    # Made-up texts: two subjects, copies, odd blanks, a text longer than several sequences, none at all.
    texts = [None, "", " \t", "Don't\x1cstop now é́", "<|endoftext|> is text", "long words " * 3000]
    texts += [f"the river flows past old mills and bridge {i}" for i in range(40)] + ["tax rates rose for banks again"] * 40
    docs = spark.createDataFrame([(i % 80, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(5)
    pieces = packing.pack(docs, definition, length=512).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p["sequence_id"]].append(p)
        documents[p["doc_id"]].append(p)
    sizes = []
    for number in range(len(sequences)):
        filled = 0
        for p in sorted(sequences[number], key=lambda p: p["offset"]):
            assert p["offset"] == filled and p["ids"]
            filled += len(p["ids"])
        sizes.append(filled)
    assert all(s == 512 or s < 512 and s & s - 1 == 0 for s in sizes) and sizes == sorted(sizes, reverse=True)
    found, wanted = [], []
    for i, parts in documents.items():
        found.append((i, [t for p in sorted(parts, key=lambda p: (p["start"], p["sequence_id"])) for t in p["ids"]]))
    for i in documents:
        ids = [own.encode(t or "", add_special_tokens=False).ids + [packing.END] for j, t in enumerate(texts) if j % 80 == i]
        wanted.append((i, ids))
    for (i, tokens), (_, each) in zip(found, wanted):
        if len(each) == 1:
            assert tokens == each[0]
        assert sorted(tokens) == sorted(t for ids in each for t in ids)
        assert {p["doc_tokens"] for p in documents[i]} == {len(ids) for ids in each}


def test_plain_words_need_only_the_merges(definition):
    own = Tokenizer.from_str(definition)
    own.encode_special_tokens = True
    pick = random.Random(5)
    # Made-up words: letters that are kept, lowered, composed or written by other characters, marks and digits.
    odd = ["".join(pick.choice("abcdEFGßàéÿÉÅ\u212a\u212bẞİıμªº×'.,-1\u0663\u0301\xa0 ñΣς") for _ in range(pick.randrange(25))) for _ in range(3000)]
    plain = ["Rivers flow, past old mills.", "größe élan ÉTÉ señor, über!"]
    words = packing.WordTokens(definition)
    ids = [np.frombuffer(r, np.uint32).tolist() for r in words.encode(odd + plain)]
    assert ids == [e.ids for e in own.encode_batch(odd + plain, add_special_tokens=False)]
    words = packing.WordTokens(definition)
    words.known.update({m: words.known[m] for m in (b",", b".", b"!")})
    words.tokenizer = None
    assert [np.frombuffer(r, np.uint32).tolist() for r in words.encode(plain)] == ids[-2:]


def test_like_documents_lie_together(definition):
    words = packing.WordTokens(definition)
    texts = [f"{s} number {i}" for i in range(30) for s in ("the river flows past old mills", "tax rates rose for banks again")]
    rows = words.encode(texts)
    points = packing.hashed_points(np.frombuffer(b"".join(rows), np.int32).astype(np.int64), np.cumsum([len(r) // 4 for r in rows]))
    order = np.argsort(packing.hilbert_keys(points), kind="stable") % 2
    assert (np.diff(order) != 0).sum() <= 6  # 59 neighbours, of which about 30 would differ by chance


def test_no_documents_no_sequences(spark, definition):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), definition).collect() == []
