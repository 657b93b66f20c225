"""Phrases whose words keep company more often than chance, mined length by length.

The occurrences of words are a stored relation in the order of their text, one row for each text. Neighbouring
places of a piece join into longer phrases, which are counted in groups. Before phrases grow by another word, only the
occurrences in frequent groups stay: what remains of a piece is written as the next, smaller relation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.functions.numbers import floor_div
from qoscube.llm.shingles import mixed
from qoscube.llm.texts import documents, map_columns
from qoscube.session import scratch_path

#: Where pieces end. Pieces are stored with one of these marks between them, which no word can hold.
BREAK = b"."
_PLAIN = bytes.maketrans(b",;:!?\n\x0b\x0c\r", BREAK * 9)
#: Words counted at once in a task. Three numbers of words fit in 63 bits.
WORDS_AT_ONCE = 1 << 20
WORD_BITS = 21
MOST_WORDS = 63 // WORD_BITS
#: Bits of the filter that tells frequent phrases: 16 MB for any number of them.
FILTER_BITS = 27
#: Words whose hash a task remembers at once.
REMEMBERED = 500_000
#: Shares into which a language's candidates are dealt before the best of all shares are ranked.
SHARES = 64


class Memory(dict):
    """Results by word; it starts anew when it is full."""

    def __init__(self, make: Callable[[bytes], object]) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, word: bytes) -> object:
        if len(self) >= REMEMBERED:
            self.clear()
        self[word] = made = self.make(word)
        return made


def word_relation(docs: DataFrame) -> DataFrame:
    """Each text's words with A to Z lowered, in order, and a mark where a piece ends: ``lang`` and ``words``."""
    def start():
        return lambda texts: (pa.array([b" ".join((t or "").encode("utf-8", "surrogatepass").lower().translate(_PLAIN).replace(
            BREAK, b" . ").split()) for t in texts], pa.binary()).cast(pa.string()),)

    return map_columns(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text"), ["text"], "words string", start,
                       keep_inputs=False)


def _counted(numbers: dict, parts: list[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    """The phrases of ``length`` words in ``parts``, each once with its count."""
    ids = np.concatenate(parts)
    names, langs = [b""] * (int(ids.max()) + 1), np.zeros(int(ids.max()) + 1, np.int32)
    for n, known in enumerate(numbers.values()):
        for word, i in known.items():
            names[i] = word
        langs[list(known.values())] = n
    codes, whole = np.zeros(len(ids) - length + 1, np.int64), np.ones(len(ids) - length + 1, bool)
    for i in range(length):
        each = ids[i:len(ids) - length + 1 + i]
        codes = codes << WORD_BITS | each
        whole &= each > 0
    codes, n = np.unique(codes[whole], return_counts=True)
    words = pa.array(names, pa.binary()).cast(pa.string())
    lang = pa.array(list(numbers), pa.string())
    for at in range(0, len(codes), 1 << 17):
        some = codes[at:at + (1 << 17)]
        each = [some >> WORD_BITS * i & (1 << WORD_BITS) - 1 for i in reversed(range(length))]
        phrase = pc.binary_join_element_wise(*(words.take(pa.array(e)) for e in each), " ") if length > 1 else words.take(pa.array(some))
        yield pa.RecordBatch.from_arrays([lang.take(pa.array(langs[each[0]])), phrase, pa.array(n[at:at + len(some)])],
                                         ["lang", "phrase", "n"])


def phrase_counts(relation: DataFrame, length: int) -> DataFrame:
    """How often each phrase of ``length`` words occurs within pieces, overlaps included, by language.

    Tasks count their own words first, so a phrase found everywhere arrives as a few rows from each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fresh = lambda: defaultdict(lambda: defaultdict(numbered.__next__))
        numbered, parts, held = count(1), [], 0
        numbers = fresh()
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = text.encode().split()
                for at in range(0, len(words), WORDS_AT_ONCE):
                    part = words[at:at + WORDS_AT_ONCE + length - 1]
                    known = numbers[lang]
                    known[BREAK] = 0
                    parts += [np.fromiter(map(known.__getitem__, part), np.int64, len(part)), np.zeros(length, np.int64)]
                    held += len(part)
                    if held >= WORDS_AT_ONCE - length:
                        yield from _counted(numbers, parts, length)
                        numbered, parts, held = count(1), [], 0
                        numbers = fresh()
        if parts:
            yield from _counted(numbers, parts, length)

    return (relation.select("lang", "words").mapInArrow(run, "lang string, phrase string, n long")
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One number for each phrase of ``length`` words, from the words' hashes."""
    total = words[:max(0, len(words) - length + 1)]
    for i in range(1, length):
        total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)])
    return (total >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def phrase_filter(groups: DataFrame, length: int) -> np.ndarray:
    """A table of bits, set for every phrase of ``groups`` and for few others. Its size doesn't depend on their number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [xxhash.xxh3_64_intdigest(w) for p in batch.column(0).to_pylist() for w in p.encode().split()]
            bits = np.unique(_hashes(np.array(words, np.uint64), length)[::length])
            yield pa.RecordBatch.from_arrays([pa.array(bits >> 6), pa.array(np.int64(1) << (bits & 63))], ["place", "bits"])

    table = np.zeros(1 << FILTER_BITS - 6, np.int64)
    found = groups.select("phrase").mapInArrow(run, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    table[found["place"].to_numpy()] = found["bits"].to_numpy()
    return table


def frequent_occurrences(relation: DataFrame, groups: DataFrame, length: int) -> DataFrame:
    """The relation without occurrences of phrases of ``length`` words that aren't in ``groups``.

    Pieces are cut there. Neighbouring occurrences that stay share a piece, so they can join into longer phrases;
    one without such a neighbour goes. The filter may let through a few rare phrases, which the next count drops.
    """
    shared = relation.sparkSession.sparkContext.broadcast(phrase_filter(groups, length))

    def start():
        table = shared.value
        found = lambda bits: table[bits >> 6] >> (bits & 63) & 1
        hashed = Memory(xxhash.xxh3_64_intdigest)
        alone = Memory(lambda w: w if found(xxhash.xxh3_64_intdigest(w) >> 64 - FILTER_BITS) else BREAK)

        def cut(text: str) -> bytes:
            words = text.encode().split()
            if length == 1:
                return b" ".join(map(alone.__getitem__, words))
            stays = np.zeros(max(0, len(words) - length + 1) + 2, np.int8)
            stays[1:-1] = found(_hashes(np.fromiter(map(hashed.__getitem__, words), np.uint64, len(words)), length))
            turns = np.flatnonzero(stays[1:] != stays[:-1]).tolist()
            return b" . ".join([b" ".join(words[a:b + length - 1]) for a, b in zip(turns[::2], turns[1::2]) if b - a > 1])

        return lambda texts: (pa.array(map(cut, texts), pa.binary()).cast(pa.string()),)

    return map_columns(relation, ["words"], "words string", start).where("words != ''")


def _parts(phrase: str, shortest: int) -> F.Column:
    """All phrases of ``shortest`` words or more inside a longer one."""
    words = F.split(phrase, " ")
    inside = lambda n: F.transform(F.sequence(F.lit(1), F.size(words) - n + 1), lambda i: F.array_join(F.slice(words, i, n), " "))
    return F.flatten(F.transform(F.sequence(F.lit(shortest), F.size(words) - 1), inside))


def scored(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``l``, ``r`` and ``score`` of the weakest cut: a million times ``n`` squared by the counts of both parts, floored."""
    words = F.split("phrase", " ")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
    cuts = cuts.select("*", F.array_join(F.slice(words, 1, F.col("cut")), " ").alias("left"),
                       F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " ").alias("right"))
    count_of = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
    cuts = cuts.join(count_of("left", "l"), ["lang", "left"]).join(count_of("right", "r"), ["lang", "right"])
    n, l, r = (F.col(c).cast("decimal(19,0)") for c in ("n", "l", "r"))
    score = floor_div(n * n * F.lit(1_000_000), l * r).cast("bigint")
    weakest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    return cuts.groupBy("lang", "phrase", "n").agg(weakest).select("lang", "phrase", "n", "weakest.l", "weakest.r", "weakest.score")


def mine_phrases(docs: DataFrame, best: int = 2000, min_count: int = 10, most_words: int = 3, covered_percent: int = 50) -> DataFrame:
    """Each language's ``best`` phrases of two to ``most_words`` words that occur ``min_count`` times or more.

    ``docs`` has ``lang`` (null counts as ``und``) and ``text`` (null counts as empty); other columns aren't read, and repeated rows all
    count. Words are parted by blanks and tabs, with A to Z lowered; a phrase doesn't go past a punctuation mark or line end. A phrase goes
    if a longer one around it has ``covered_percent`` of its occurrences. The result has ``lang``, ``rank``, ``phrase``, ``a`` (its
    occurrences), ``l`` and ``r`` (those of its two parts where it is weakest), ``n`` (the language's words) and ``score``. Equal scores
    rank by occurrences, then by the phrase's bytes. Without frequent phrases, the result has no rows.
    """
    if not 2 <= most_words <= MOST_WORDS:
        raise ValueError(f"phrases have 2 to {MOST_WORDS} words")
    spark = docs.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        path = scratch_path(spark, "phrases")
        df.write.parquet(path)
        return spark.read.parquet(path)

    relation = stored(word_relation(docs))
    words = stored(phrase_counts(relation, 1))
    groups = [words.where(F.col("n") >= min_count)]
    for length in range(2, most_words + 1):
        relation = stored(frequent_occurrences(relation, groups[-1], length - 1))
        groups.append(stored(phrase_counts(relation, length).where(F.col("n") >= min_count)))
    counts, longer = groups[0], groups[1]
    for group in groups[1:]:
        counts = counts.unionByName(group)
    for group in groups[2:]:
        longer = longer.unionByName(group)
    around = (longer.where(F.size(F.split("phrase", " ")) > 2).select("lang", F.explode(_parts("phrase", 2)).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    own = longer.join(around, ["lang", "phrase"], "left").where(F.expr(f"around is null or 100 * around < {covered_percent} * n"))
    order = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    told = scored(own.select("lang", "phrase", "n"), counts).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    first = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    top = told.withColumn("rank", first("lang", "share")).where(F.col("rank") <= best).withColumn("rank", first("lang")).where(F.col("rank") <= best)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("all"))
    return top.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r",
                                          F.col("all").alias("n"), "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in ``documents``."""
    return mine_phrases(documents(spark, base_dir))
