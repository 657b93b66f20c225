"""Near copies, benchmark passages, nearest vectors and revisits, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from qoscube.llm import decontamination, near_copies, nearest_vectors, revisits
from qoscube.llm.texts import picked


def shingle_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def components(texts: dict[int, str | None]) -> dict[int, int]:
    sets, group = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


def edited_texts(n: int) -> dict[int, str | None]:
    """Families of invented texts that differ by a few words, so that similarities lie around the threshold."""
    pick = random.Random(6)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  WORDS", 5: "three other words"}
    while len(texts) < n:
        words = [f"w{pick.randrange(500)}" for _ in range(pick.choice([5, 9, 30, 120, 400]))]
        for _ in range(pick.choice([1, 2, 12])):
            words = list(words)
            for _ in range(pick.randrange(1 + len(words) // 60)):
                words[pick.randrange(len(words))] = f"w{pick.randrange(500)}"
            texts[len(texts)] = " ".join(words)
    return texts


def test_passages_cut_off_by_the_end_of_a_document(spark):
    pick = random.Random(9)
    items, docs = [], []
    for i in range(120):
        size, kept = pick.choice([(9, 8), (14, 12), (24, 20)])  # each keeps exactly 80 % of the item's shingles
        words = [f"w{pick.randrange(40)}" for _ in range(size)]
        items.append((i, " ".join(words)))
        docs.append((i, " ".join([f"x{pick.randrange(40)}" for _ in range(6)] + words[:kept])))
    found = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string"))
    assert {(i, i) for i in range(120)} <= {(r["doc_id"], r["item_id"]) for r in found.collect()}


def test_samples_stay_filled_in_large_tables(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("h"))
    assert 800 < rows.where(picked(F.col("h"), 1000, 200_000)).count() < 1200
    assert rows.where(picked(F.col("h"), 10, 5)).count() == 200_000
    lowest = spark.range(1 << 22).select(F.lit(1 << 22).alias("h"))  # one in 2^40 hashes is as low
    assert lowest.where(picked(F.col("h"), 20_000, 50_000_000_000)).count() == 1 << 22


def test_components_equal_brute_force(spark, monkeypatch):
    texts = edited_texts(250)
    df = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    for limit in (near_copies.TILE_SHINGLES, 600):  # the second cuts groups into many tiles
        monkeypatch.setattr(near_copies, "TILE_SHINGLES", limit)
        got = near_copies.find_components(df).collect()
        assert {r["doc_id"]: r["component_id"] for r in got} == components(texts)
        assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(shingle_set(t)) for i, t in texts.items()}
    kept = near_copies.drop_near_copies(df)
    assert kept.columns == df.columns and kept.count() == len(set(components(texts).values()))
    assert near_copies.find_components(df.where("false")).count() == 0


def test_holders_of_a_key_all_meet(spark, monkeypatch):
    rng = np.random.default_rng(3)
    families = [rng.integers(0, 256, near_copies.HASHES, np.uint8) for _ in range(12)]
    rows = []
    for i in range(60):  # every set holds key 7; only those of a family are alike
        least = families[i % 12].copy()
        least[rng.integers(0, near_copies.HASHES, 12)] = 0
        rows.append((i, 100 + i % 12, [7, 1000 + i], bytearray(least.tobytes())))
    sets = spark.createDataFrame(rows, "id long, n_shingles long, keys array<long>, least binary")
    for limit in (near_copies.TILE_SETS, 8):
        monkeypatch.setattr(near_copies, "TILE_SETS", limit)
        got = near_copies.connected_components(None, near_copies.candidates(sets)).collect()
        assert {r["id"]: r["component"] for r in got} == {i: i % 12 for i in range(60)}


def test_benchmark_passages(spark):
    pick = random.Random(7)
    prose = lambda n: [f"v{pick.randrange(3000)}" for _ in range(n)]
    items = [prose(n) for n in (12, 30, 55)]
    changed = items[2][:20] + ["changed"] + items[2][21:]  # 46 of 56 shingles stay: 0.82
    docs = [(1, " ".join(prose(50) + items[0] + prose(9))), (2, " ".join(items[1]).upper()), (3, " ".join(prose(5) + changed)),
            (4, " ".join(prose(300))), (5, " ".join(items[1][:15])), (6, None), (7, ""), (1, " ".join(prose(3)))]
    benchmark = [(i, ", ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, "v1"), (0, ", ".join(items[0]))]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    b = spark.createDataFrame(benchmark, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start_word"]): r["similarity"] for r in decontamination.find_passages(d, b).collect()}
    assert set(got) == {(1, 0, 50), (2, 1, 0), (3, 2, 5)}
    assert got[1, 0, 50] == got[2, 1, 0] == 1.0 and got[3, 2, 5] == 46 / 56
    assert decontamination.drop_contaminated(d, b).count() == 4
    assert decontamination.find_passages(d, b.where("false")).count() == 0


def test_benchmark_passages_at_the_least_similarity(spark):
    pick = random.Random(13)
    items = [[f"v{pick.randrange(3000)}" for _ in range(49)] for _ in range(1500)]
    docs = [(i, " ".join([*t[:20], "changed", *t[21:]])) for i, t in enumerate(items)]  # 40 of 50 shingles stay: 0.8
    b = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    got = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), b).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(i, i) for i in range(1500)}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    x[700:760] = x[20]  # copies of one query
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)] + [
        (2000, None, ""), (2020, [0.0] * 24, ""), (2040, [float("nan")] * 24, ""), (2060, [None, 1.0], ""), (2080, [1.0, 2.0, 3.0], ""), (2100, [], "")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    got: dict[int, list] = {}
    for r in nearest_vectors.find_nearest(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 1500, 20):
        scores = x @ x[q]
        best = sorted((i for i in range(1500) if i != q), key=lambda i: (-round(scores[i], 9), i))[:20]
        hits += len({*best} & {i for i, _ in got[q]})
        np.testing.assert_allclose([s for _, s in got[q]], [scores[i] for i, _ in got[q]])
        assert len(got[q]) == 20 and q not in [i for i, _ in got[q]]
    assert hits >= 0.9 * 20 * 75 and max(got) < 2000


def test_nearest_vectors_of_unequal_norms_and_few_rows(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(3000, 64))
    x /= np.linalg.norm(x, axis=1)[:, None]
    x[7] *= 30
    for count, least in ((3000, 0.9), (30, 1.0)):
        df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x[:count])], "vec_id long, embedding array<double>")
        got: dict[int, set] = {}
        for r in nearest_vectors.find_nearest(df, F.col("vec_id") % 20 == 0).collect():
            got.setdefault(r["query_id"], set()).add(r["vec_id"])
        best = {q: set([i for i in np.argsort(-(x[:count] @ x[q])).tolist() if i != q][:20]) for q in range(0, count, 20)}
        assert {len(g) for g in got.values()} == {20} and set(got) == set(best)
        assert sum(len(got[q] & best[q]) for q in best) >= least * 20 * len(best)


def test_revisits(spark):
    # Made-up captures: (id, url, minute, status, headers).
    at = lambda m: dt.datetime(2026, 1, 1, 0, m)
    rows = [(1, "HTTP://Site.example:80", at(0), 200, {"ETag": '"a"', "Server": "s", "Date": "0"}),
            (2, "http://site.example/#x", at(1), 304, {"etag": 'W/"a"', "Date": "1", "Server": "t"}),
            (3, "http://site.example/", at(2), 200, {"ETag": '"b"'}),
            (4, "http://site.example/", at(2), 304, {"ETag": '"b"'}),
            (5, "http://site.example/", at(3), 304, None), (6, "http://other.example/", at(3), 304, {}),
            (7, None, at(3), 304, {}), (8, "http://site.example/", None, 304, {}), (9, "http://site.example/", at(4), 500, {})]
    df = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    got = {r["record_id"]: (r["response_id"], r["outcome"]) for r in revisits.resolve_revisits(df).collect()}
    assert got == {2: (1, "resolved"), 4: (1, "changed"), 5: (3, "unproven"), 6: (None, "missing"), 7: (None, "missing"), 8: (None, "missing")}
    merged = revisits.resolve_revisits(df).where("record_id = 2").first()["headers"]
    assert merged == {"etag": 'W/"a"', "date": "1", "server": "s"}
    assert revisits.resolve_revisits(df.where("false")).count() == 0
