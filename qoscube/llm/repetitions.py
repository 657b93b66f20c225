"""Periodic runs of words: stretches that repeat themselves, such as looping output or pasted lines.

Suffixes of a text that begin alike form classes. Taken by decreasing common length, neighbouring suffixes
in sorted order unite their classes, as in Kruskal's algorithm; each class keeps its positions in order. Two
positions that become neighbours in a class, no further apart than the length they share, begin a repeat:
everything between them comes again at once. Each run shows up this way exactly once from its first word on.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qoscube.llm.texts import map_columns

#: Words that a run has at least; it also repeats its period at least once in full.
MIN_LENGTH = 12
RUNS = "runs array<struct<start:int,length:int,period:int>>"


def stretch_classes(words: np.ndarray) -> list[np.ndarray]:
    """For k = 0, 1, ...: the class of the 2^k words from each position, where equal stretches share a class.

    Classes are numbered in the order of their words, by the count of positions before them. The last of
    ``words`` occurs once, as does one word at least between any two texts, so no equal stretch goes past it.
    """
    key, held = words, np.arange(len(words))
    classes, span = np.zeros(len(words), np.int32), 0
    levels = []
    while len(held):
        order = np.argsort(key, kind="stable")
        held, key = held[order], key[order]
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(begins, len(key)))
        before = classes[held]
        older = np.flatnonzero(np.concatenate(([True], before[1:] != before[:-1])))
        classes = classes.copy()
        classes[held] = before + np.repeat(begins, sizes) - np.repeat(older, np.diff(np.append(older, len(key))))
        levels.append(classes)
        held = held[np.repeat(sizes, sizes) > 1]
        span = 2 * span or 1
        key = classes[held].astype(np.int64) << 32 | classes[held + span]
    return levels


def neighbours(levels: list[np.ndarray], least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring suffixes that share ``least`` words or more, longest first: both positions and the shared length."""
    known = levels[min(len(levels), least.bit_length()) - 1]
    repeated = np.flatnonzero(np.bincount(known)[known] > 1)
    held = repeated[np.argsort(levels[-1][repeated])]
    left, right = held[:-1], held[1:]
    length = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        length += (levels[k][left + length] == levels[k][right + length]).astype(np.int64) << k
    order = np.flatnonzero(length >= least)
    order = order[np.argsort(-length[order], kind="stable")]
    return left[order], right[order], length[order]


def seeds(left: np.ndarray, right: np.ndarray, shared: np.ndarray, min_length: int) -> np.ndarray:
    """Start, length and period of each repeat between positions that become neighbours, as rows."""
    classes: dict[int, list[int]] = {}
    found = []
    for a, b, length in zip(left.tolist(), right.tolist(), shared.tolist()):
        into, other = classes.get(a) or [a], classes.get(b) or [b]
        if len(into) < len(other):
            into, other = other, into
        last = -1
        for i, p in enumerate(other):
            at = bisect_left(into, p)
            if at > last and at and p - into[at - 1] <= length:
                found.append((into[at - 1], length, p - into[at - 1]))
            if at < len(into) and into[at] - p <= length and (i + 1 == len(other) or other[i + 1] > into[at]):
                found.append((p, length, into[at] - p))
            last = at
        if len(other) * 8 < len(into) or len(other) == 1:
            for p in other:
                insort(into, p)
        else:
            into += other
            into.sort()
        if len(into) == len(other) + 1:
            for p in into:
                classes[p] = into
        else:
            for p in other:
                classes[p] = into
    rows = np.array(found, np.int64).reshape(-1, 3)
    rows[:, 1] += rows[:, 2]
    return rows[rows[:, 1] >= min_length]


def find_runs(texts: list[list[bytes]], min_length: int = MIN_LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """All runs in texts given as words, and where each text begins.

    Runs are rows of start, length and period by start, then period. Starts count through all texts, with one
    place free before each.
    """
    numbers = defaultdict(count(1).__next__)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    words = np.zeros(begins[-1], np.int64)
    for i, text in enumerate(texts):
        words[begins[i]:begins[i + 1] - 1] = np.fromiter(map(numbers.__getitem__, text), np.int64, len(text))
        words[begins[i]:begins[i + 1]] |= i + 1 << 32
    rows = seeds(*neighbours(stretch_classes(words), (min_length + 1) // 2), min_length)
    # A repeat that goes on to its left was found from an earlier start as well.
    rows = rows[words[rows[:, 0] - 1] != words[rows[:, 0] + rows[:, 2] - 1]]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))], begins[:-1]


def mark_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """Replace the text column by ``words`` (their number), ``runs`` and ``collapsed``, for each whole text.

    Words are what ASCII white space parts, numbered from 0. A run is a stretch of ``min_length`` words or more
    in which words ``period`` apart are equal, twice its period or longer, that no neighbouring word continues;
    ``period`` is the smallest such number. ``collapsed`` has the text's words joined by single spaces, without the
    repeats: of each run only the first period stays. A null or empty text has no words, no runs and collapses to
    the empty text; repeated rows are marked alike; columns with the names of the new ones are replaced.

    Texts are handled one by one where Spark has put them, so nothing is shuffled.
    """
    def start():
        def work(texts: list[str | None]) -> tuple:
            words = [(t or "").encode("utf-8", "surrogatepass").split() for t in texts]
            rows, begins = find_runs(words, min_length)
            owner = np.searchsorted(begins, rows[:, 0], side="right") - 1
            repeats = np.zeros(begins[-1] + len(words[-1]) + 2, np.int64)
            np.add.at(repeats, rows[:, 0] + rows[:, 2], 1)
            np.add.at(repeats, rows[:, 0] + rows[:, 1], -1)
            kept = np.cumsum(repeats) == 0
            touched = set(owner.tolist())
            collapsed = [b" ".join(compress(w, kept[b:b + len(w)].tolist()) if i in touched else w)
                         for i, (w, b) in enumerate(zip(words, begins.tolist()))]
            columns = [pa.array(c.astype(np.int32)) for c in (rows[:, 0] - begins[owner], rows[:, 1], rows[:, 2])]
            runs = pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(words) + 1)).astype(np.int32),
                                            pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
            return [len(w) for w in words], runs, pa.array(collapsed, pa.binary()).cast(pa.string())

        return work

    return map_columns(docs, [text_col], f"words int, {RUNS}, collapsed string", start, keep_inputs=False)


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smaller period. Without runs its columns are null.
    """
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("first"),
                                                    (-r["period"]).alias("short")))
    longest = F.array_max(ranked)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    told = mark_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    length, period = F.col("longest.length").cast("bigint"), (-F.col("longest.short")).cast("bigint")
    return told.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("longest.first")).cast("bigint").alias("start"),
        length.alias("length"), period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
