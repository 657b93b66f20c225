"""The most similar texts by weighted terms, exactly.

A text is a set of terms with weights; similarity is the cosine of the weights. Texts with equal weights are
compared once, however many there are. The rest are dealt into blocks, and each task compares a block of queries
with a block of candidates and keeps the best of each query. So the work spreads over all tasks, pairs are never
stored or shuffled, and terms that nearly all texts share cost no more than others.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from qoscube.session import checkpoint_root

#: Decimals to which similarities are compared; equal ones are ordered by id.
COMPARED_DECIMALS = 6
#: Texts in a block, and how many queries of a block are compared at once.
BLOCK, AT_ONCE = 8192, 256
#: Terms in more than this share of a block's candidates are multiplied as a dense matrix.
COMMON = 0.1


def _profiles(weights: DataFrame) -> DataFrame:
    """``id``, its positive weights in the order of terms, their squared length, and a key that equal ones share."""
    terms = F.sort_array(F.collect_list(F.struct("term", "weight")))
    return (weights.filter(F.col("weight") > 0).groupBy("id").agg(terms.alias("terms"))
            .select("id", "terms", F.md5(F.to_json("terms")).alias("key"),
                    F.aggregate("terms", F.lit(0.0), lambda n, t: n + t["weight"] * t["weight"]).alias("square")))


def _cosine(a: Column, a_square: Column, b: Column, b_square: Column) -> Column:
    """Cosine of two profiles; exactly 1 for equal ones."""
    of_b = F.map_from_entries(b)
    return F.aggregate(a, F.lit(0.0), lambda n, t: n + t["weight"] * F.coalesce(of_b[t["term"]], F.lit(0.0))) \
        / F.sqrt(a_square * b_square)


def _scored(pairs: DataFrame, queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """``query``, ``candidate`` and their similarity for each distinct pair of keys."""
    side = lambda df, name: df.select(F.col("key").alias(name), F.col("terms").alias(f"{name}_terms"), F.col("square").alias(f"{name}_square"))
    return (pairs.select("query", "candidate").distinct()
            .join(side(queries, "query"), "query").join(side(candidates, "candidate"), "candidate")
            .select("query", "candidate", _cosine(F.col("query_terms"), F.col("query_square"),
                                                  F.col("candidate_terms"), F.col("candidate_square")).alias("similarity")))


def _flat(texts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row number, term and share of every term in ``texts``."""
    return np.repeat(np.arange(len(texts)), [len(names) for names in texts["names"]]), np.concatenate(list(texts["names"])), np.concatenate(list(texts["shares"]))


def best_in_block(k: int):
    """cogroup function: the k candidates of one block most similar to each query of another."""

    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        candidates = candidates.sort_values("least")  # ties then go to the earlier one
        n = len(candidates)
        (row, name, share), (place, held, weight) = _flat(queries), _flat(candidates)
        term, _ = pd.factorize(np.concatenate([held, name]))
        held, term = term[:len(held)], term[len(held):]
        holders = np.bincount(held, minlength=max(held.max(), term.max()) + 1)
        common = holders > COMMON * n
        column = np.cumsum(common) - 1
        dense = np.zeros((common.sum(), n))
        dense[column[held[common[held]]], place[common[held]]] = weight[common[held]]
        order = np.argsort(held, kind="stable")
        place, weight, ends = place[order], weight[order], np.cumsum(holders)
        found = []
        for start in range(0, len(queries), AT_ONCE):
            some = slice(*np.searchsorted(row, [start, start + AT_ONCE]))
            at, of, part = row[some] - start, term[some], share[some]
            asked = np.zeros((min(AT_ONCE, len(queries) - start), len(dense)))
            asked[at[common[of]], column[of[common[of]]]] = part[common[of]]
            near = asked @ dense
            for i, t, w in zip(at[~common[of]], of[~common[of]], part[~common[of]]):
                those = slice(ends[t] - holders[t], ends[t])
                near[i, place[those]] += w * weight[those]
            # Similarity as compared, then the place, in one number.
            score = np.where(near > 0, np.floor(near * 10.0 ** COMPARED_DECIMALS + 0.5) * n + np.arange(n - 1, -1, -1), -1)
            top = np.argpartition(score, n - k, axis=1)[:, n - k:] if k < n else np.broadcast_to(np.arange(n), score.shape)
            score = np.take_along_axis(score, top, 1)
            i, j = np.nonzero(score >= 0)
            chosen = candidates.iloc[top[i, j]]
            found.append(pd.DataFrame({"query": queries["key"].to_numpy()[start + i], "candidate": chosen["key"].to_numpy(),
                                       "near": (score[i, j] // n).astype("int64"), "least": chosen["least"].to_numpy()}))
        return pd.concat(found, ignore_index=True)

    return best


def most_similar(queries: DataFrame, candidates: DataFrame, k: int, block: int = BLOCK) -> DataFrame:
    """``(id, rank, similar_id, similarity)``: the k candidates most similar to each query.

    Both inputs have a row per text and term: ``id, term, weight``. Only similarities above 0 count, so a query may
    have fewer than k rows, and one without terms has none. Ties go to the smaller id. Weights that are null or
    not above 0 are left out. An id in both inputs is compared with itself, too.
    """
    from pyspark import cloudpickle

    # Python workers get this module by value and need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    checkpoint_root(queries.sparkSession)
    asked = _profiles(queries).checkpoint()
    distinct = asked.dropDuplicates(["key"]).select("key", "terms", "square").checkpoint()
    # Equal candidates tie for every query, so only the k smallest ids among them can be in a result.
    first = Window.partitionBy("key").orderBy("id")
    stored = (_profiles(candidates).withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k)
              .groupBy("key").agg(F.first("terms").alias("terms"), F.first("square").alias("square"),
                                  F.collect_list("id").alias("ids")).checkpoint())

    def dealt(texts: DataFrame, own: str, other: str, others: int, *more: Column) -> DataFrame:
        """Every text once for each block of the other side."""
        return texts.select("key", F.col("terms.term").alias("names"), *more,
                            F.transform("terms", lambda t: t["weight"] / F.sqrt("square")).alias("shares"),
                            F.pmod(F.xxhash64("key"), F.lit(blocks[own])).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))).alias(other))

    blocks = {side: -(-df.count() // block) or 1 for side, df in (("q", distinct), ("c", stored))}
    least = F.array_min("ids").alias("least")
    kind = stored.select(least).schema["least"].dataType.simpleString()
    pairs = dealt(distinct, "q", "c", blocks["c"]).groupBy("q", "c").cogroup(
        dealt(stored, "c", "q", blocks["q"], least).groupBy("q", "c")).applyInPandas(
            best_in_block(k), f"query string, candidate string, near bigint, least {kind}")
    best = Window.partitionBy("query").orderBy(F.col("near").desc(), "least")
    pairs = pairs.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k)

    compared = F.round("similarity", COMPARED_DECIMALS).desc()
    nearest = Window.partitionBy("query").orderBy(compared, "similar_id")
    found = (_scored(pairs, distinct, stored)
             .join(stored.select(F.col("key").alias("candidate"), "ids"), "candidate")
             .select("query", F.explode("ids").alias("similar_id"), "similarity")
             .withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k))
    return (asked.select("id", F.col("key").alias("query")).join(found, "query")
            .select("id", "rank", "similar_id", "similarity"))
