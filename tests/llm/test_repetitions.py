"""Periodic runs: all of them against a plain search, and texts without them."""

from __future__ import annotations

import random

import numpy as np

from qoscube.llm.repetitions import find_runs, mark_runs


def plain_runs(words: list[bytes], min_length: int = 12) -> list[tuple[int, int, int]]:
    """Every period tried at every place."""
    found = []
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                length = i - start + period
                part = words[start:start + length]
                shorter = any(part[q:] == part[:-q] for q in range(1, period))
                if length >= max(min_length, 2 * period) and not shorter:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    pick = random.Random(1)
    for _ in range(600):
        texts = []
        for _ in range(pick.randrange(1, 6)):
            words = [b"%d" % pick.randrange(pick.choice([1, 2, 3, 5])) for _ in range(pick.randrange(60))]
            if words and pick.random() < 0.5:  # let the text end in a loop
                begin, period = pick.randrange(len(words)), pick.randrange(1, 8)
                words = [words[min(len(words) - 1, i if i < begin else begin + (i - begin) % period)]
                         for i in range(len(words))]
            texts.append(words)
        rows, begins = find_runs(texts)
        found = [[] for _ in texts]
        for start, length, period in rows.tolist():
            text = int(np.searchsorted(begins, start, side="right")) - 1
            found[text].append((start - int(begins[text]), length, period))
        assert found == [plain_runs(t) for t in texts]


def test_marked_texts(spark):
    phrase = "one two three four "
    long = " ".join(str(i) for i in range(200_000)) + " x" * 50_000
    # Made-up rows: loops, no text, nothing but blanks, a repeated row, a very long text.
    rows = [(1, "Start " + phrase * 3 + "one end", 7), (2, None, 7), (3, " \t\n", 7), (4, "no loop here", 7),
            (4, "no loop here", 7), (5, long, 7), (None, "a" + " a" * 10, 7), (6, "a" + " a" * 11, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    told = [(r["doc_id"], r["words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in mark_runs(docs).collect()]
    assert sorted(told, key=str) == sorted([
        (1, 15, [(1, 13, 4)], "Start one two three four end"), (2, 0, [], ""), (3, 0, [], ""),
        (4, 3, [], "no loop here"), (4, 3, [], "no loop here"),
        (5, 250_000, [(200_000, 50_000, 1)], long[:long.index(" x") + 2]),
        (None, 11, [], "a" + " a" * 10), (6, 12, [(0, 12, 1)], "a")], key=str)
    assert mark_runs(docs.limit(0)).count() == 0
