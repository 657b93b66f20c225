"""Documents that share most of their word n-grams, and the groups they form.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Links are
found in tiles: sets of documents that may link, small enough for one task. Inside a tile, documents
of similar size are compared by hashed bitmaps, whose bit counts bound the overlap from above; only
pairs within that bound have their sorted shingles intersected. Tiles never list pairs: they give
each document the group it belongs to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.llm.shingles import mixed, shingle_hashes
from qoscube.llm.texts import documents, map_columns, without
from qoscube.operators.graph import connected_components
from qoscube.session import checkpoint_root

#: Least similarity, in percent.
PERCENT = 80
#: Minimum hashes of a set, and how many of them make a routing key. At 80 % similarity, two sets share
#: none of the 32 keys in one case of 20 million.
HASHES, KEY_HASHES = 128, 4
#: Equal minimum hashes that two sets need to count as candidates; at 80 %, 102 are expected.
ALIKE = 38
#: Sets that share a routing key and meet in one tile; more are cut into tiles by size and hash.
TILE_SETS = 20_000
#: Shingles of all documents of a tile; larger groups are cut into tiles by size and hash.
TILE_SHINGLES = 4_000_000
#: Documents in different size bands that aren't neighbours differ too much to link: a band's width.
BAND = 1.26
_SEEDS = np.random.default_rng(5).integers(0, 1 << 32, HASHES, np.uint32) | np.uint32(1)


def sketch(hashes: np.ndarray) -> tuple[np.ndarray, bytes]:
    """A set's routing keys, and a byte of each minimum hash."""
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    low = hashes.astype(np.uint32)
    for at in range(0, len(low), 2048):
        np.minimum(least, (low[at:at + 2048, None] * _SEEDS).min(axis=0), out=least)
    rows = least.reshape(-1, KEY_HASHES).astype(np.uint64)
    keys = np.arange(len(rows), dtype=np.uint64)
    for column in rows.T:
        keys = mixed(keys + column)
    return keys.view(np.int64), (least & np.uint32(255)).astype(np.uint8).tobytes()


def sketches(df: DataFrame, text_col: str) -> DataFrame:
    """Add set size, a digest that only equal sets share, routing keys and minimum hashes."""
    def start():
        def work(texts: list[str | None]) -> tuple:
            sizes, sets, keys, least = [], [], [], []
            for text in texts:
                own = shingle_hashes(text)
                k, s = sketch(own) if len(own) else ((), None)
                sizes.append(len(own))
                sets.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                keys.append(k)
                least.append(s)
            return sizes, sets, keys, least

        return work

    return map_columns(df, [text_col], "n_shingles bigint, same binary, keys array<bigint>, least binary", start)


def candidates(sets: DataFrame) -> DataFrame:
    """Links that join all sets which share a routing key and whose minimum hashes are alike.

    Each holder of a key is compared with the key's smallest id. Where all are alike, that joins them; the holders
    of any other key all meet in tiles, since two of them may be alike and yet differ from the smallest.
    """
    keyed = sets.select("id", F.explode("keys").alias("key"))
    first = keyed.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    held = keyed.join(first, "key").checkpoint()
    least = sets.select("id", "least")
    both = held.where("id > first").select("id", "first").distinct().join(least, "id") \
        .join(least.select(F.col("id").alias("first"), F.col("least").alias("least2")), "first")

    def start():
        def work(a: list[bytes], b: list[bytes]) -> tuple:
            x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(-1, HASHES) for s in (a, b))
            return (pa.array((x == y).sum(axis=1) >= ALIKE),)

        return work

    judged = map_columns(both, ["least", "least2"], "alike boolean", start, keep_inputs=False).checkpoint()
    mixed = held.join(judged.where("not alike"), ["id", "first"]).select("key").distinct()
    members = held.join(mixed, "key").select("id", F.col("key").alias("component")).join(sets.select("id", "n_shingles"), "id")
    met = tiles(members.checkpoint(), F.lit(1), TILE_SETS).join(sets.select("id", "n_shingles", "least"), "id") \
        .select("tile", "id", "n_shingles", "least")
    links = met.repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(_tile_links(alike), "src bigint, dst bigint")
    return judged.where("alike").select(F.col("id").alias("src"), F.col("first").alias("dst")).union(links.where("src != dst")).distinct()


def tiles(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Tiles (``id``, ``tile``) for members (``id``, ``n_shingles``, ``component``) of candidate groups.

    A group whose members weigh up to ``limit`` is one tile. A larger one is cut by size band and hash into parts, and every two
    parts of the same or neighbouring bands make a tile, so that any two documents that may link meet.
    """
    total = members.groupBy("component").agg(F.sum(weight).alias("total"), F.count(F.lit(1)).alias("members"))
    sized = members.join(total.where("members > 1"), "component")
    whole = sized.where(F.col("total") <= limit).select("id", F.col("component").cast("string").alias("tile"))
    large = sized.where(F.col("total") > limit) \
        .withColumn("band", F.floor(F.log(F.col("n_shingles").cast("double")) / F.log(F.lit(BAND))))
    parts = large.groupBy("component", "band").agg(
        F.ceil(F.sum(weight) / (limit // 2)).cast("int").alias("parts"))
    own = large.join(parts, ["component", "band"]).select(
        "id", "component", "band", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"),
        F.explode(F.array(*[F.col("band") + i for i in (-1, 0, 1)])).alias("other"))
    met = own.join(parts.select("component", F.col("band").alias("other"), "parts"), ["component", "other"]) \
        .select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
    one, two = F.struct("band", "part"), F.struct(F.col("other").alias("band"), F.col("other_part").cast("bigint").alias("part"))
    cut = met.select("id", F.concat_ws(":", F.col("component"), F.to_json(F.least(one, two)), F.to_json(F.greatest(one, two))).alias("tile"))
    return whole.union(cut.distinct())


def grown(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` sets, the first set of its group, where ``near`` picks those linked to one set from others.

    Groups grow from one set at a time: it is compared with all sets that have no group yet.
    """
    group, left = np.arange(count), np.arange(1, count)
    first, queue = 0, [0]
    while len(left):
        if not queue:
            first, left = int(left[0]), left[1:]
            queue = [first]
            continue
        found = near(queue.pop(), left)
        if len(found):
            group[found] = first
            queue += found.tolist()
            left = left[~np.isin(left, found)]
    return group


def alike(sizes: list[int], least: list[bytes], percent: int = PERCENT) -> np.ndarray:
    """For each set of a tile, the first set of its group of sets with alike minimum hashes."""
    size = np.array(sizes, np.int64)
    own = np.frombuffer(b"".join(least), np.uint8).reshape(-1, HASHES)
    # One bit of each hash tells most others apart: at the least similarity, a tenth of the bits differ.
    bits = np.packbits(own & 1, axis=1).view(np.uint64)

    def near(at: int, left: np.ndarray) -> np.ndarray:
        left = left[np.bitwise_count(bits[left] ^ bits[at]).sum(axis=1, dtype=np.int64) <= HASHES - 90]
        left = left[100 * np.minimum(size[left], size[at]) >= percent * np.maximum(size[left], size[at])]
        return left[(own[left] == own[at]).sum(axis=1) >= ALIKE]

    return grown(len(size), near)


def linked(rows: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each sorted set of a tile, the first set of its group of linked sets."""
    sizes = np.array([len(r) for r in rows], np.int64)
    bits = 1 << int(np.clip(np.median(sizes) * 8, 64, 1 << 15) - 1).bit_length()
    shift = np.uint64(64 - (bits.bit_length() - 1))
    maps = np.zeros((len(rows), bits // 8), np.uint8)
    for i, row in enumerate(rows):
        seen = np.zeros(bits, bool)
        seen[(row >> shift).astype(np.int64)] = True
        maps[i] = np.packbits(seen)
    maps = maps.view(np.uint64)

    def near(at: int, left: np.ndarray) -> np.ndarray:
        near = left[(100 * np.minimum(sizes[left], sizes[at]) >= percent * np.maximum(sizes[left], sizes[at]))]
        most = np.empty(len(near), np.int64)
        for i in range(0, len(near), 4096):
            part = near[i:i + 4096]
            shared = maps[part] & maps[at]
            only_at = np.bitwise_count(maps[at] ^ shared).sum(axis=1, dtype=np.int64)
            only_part = np.bitwise_count(maps[part] ^ shared).sum(axis=1, dtype=np.int64)
            most[i:i + 4096] = np.minimum(sizes[at] - only_at, sizes[part] - only_part)
        near = near[100 * most >= percent * (sizes[at] + sizes[near] - most)]
        found = []
        for other in near.tolist():
            common = len(np.intersect1d(rows[at], rows[other], assume_unique=True))
            if 100 * common >= percent * (sizes[at] + sizes[other] - common):
                found.append(other)
        return np.array(found, np.int64)

    return grown(len(rows), near)


def _tile_links(groups: Callable[..., np.ndarray]):
    """For rows (tile, id, and what ``groups`` takes) sorted by tile: links between each id and the first of its group."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            group = groups(*map(list, zip(*rows)))
            return pa.RecordBatch.from_arrays([pa.array(ids), pa.array([ids[g] for g in group], pa.int64())], ["src", "dst"])

        tile, ids, rows = None, [], []
        for batch in batches:
            for t, i, *r in zip(*(c.to_pylist() for c in batch.columns)):
                if t != tile:
                    if len(ids) > 1:
                        yield done()
                    tile, ids, rows = t, [], []
                ids.append(i)
                rows.append(r)
        if len(ids) > 1:
            yield done()

    return run


def find_components(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``n_shingles`` and ``component_id`` (the smallest linked id) of every id, which must be unique and not null.

    Equal sets count as one from the start, so their number doesn't matter. A null text, or one without
    words, has no shingles and no links; a text of under five words is one shingle. Of ``df``, only the two
    named columns are read. Candidates are routed by minimum hashes; whether they link is then exact.
    """
    checkpoint_root(df.sparkSession)
    docs = df.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    all_sets = sketches(docs, "text").drop("text").checkpoint()
    same = all_sets.where("n_shingles > 0").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in ("n_shingles", "keys", "least")]).checkpoint()
    groups = connected_components(None, candidates(same)).join(same.select("id", "n_shingles"), "id")
    dealt = tiles(groups.checkpoint(), F.col("n_shingles"), TILE_SHINGLES).checkpoint()

    def start():
        return lambda texts: ([shingle_hashes(t).tobytes() for t in texts],)

    few = dealt.limit(1_000_001).count() <= 1_000_000  # ids and short names: 50 MB at most
    texts = docs.join(F.broadcast(dealt) if few else dealt, "id").select("tile", "id", "text")
    links = map_columns(texts, ["text"], "hashes binary", start).select("tile", "id", "hashes") \
        .repartition("tile").sortWithinPartitions("tile", "id").mapInArrow(_tile_links(lambda rows: linked([np.frombuffer(r, np.uint64) for r in rows])), "src bigint, dst bigint")
    components = connected_components(None, links.where("src != dst").checkpoint())
    named = same.select("same", F.col("id").alias("first"), "copies").join(
        components.select(F.col("id").alias("first"), "component"), "first", "left") \
        .where("copies > 1 or component is not null") \
        .select("same", F.coalesce("component", "first").alias("component_id"))
    return all_sets.select("id", "n_shingles", "same").join(named, "same", "left") \
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group."""
    groups = find_components(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id"))
    return without(docs, groups.select(id_col).checkpoint(), id_col)


def document_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of shingles and near-copy group of every document."""
    return find_components(documents(spark, base_dir))
