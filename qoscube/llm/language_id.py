"""Language of a text, by cross-parsing.

For each language a suffix automaton holds every substring of some labelled text. A new text is
cut, from left to right, into the longest phrases that the automaton knows; a language that knows
the text's habits needs few phrases. Naming a phrase costs more bits the longer the automaton's text
is, and the language with the fewest bits per character wins.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from qoscube.llm.texts import documents, map_columns, picked, text_of

#: Labelled text an automaton is built from, at most: documents and characters of its language.
FIT_DOCUMENTS = 400
FIT_CHARACTERS = 60_000
#: Symbols told apart: the most frequent letters of the labelled text; the rest share one.
LETTERS = 62
#: Texts are parsed in blocks of so many characters, side by side; a phrase ends where its block does.
BLOCK = 1024
UNKNOWN = "und"
_AGAIN = np.uint32(1 << 31)


def suffix_automaton(text: np.ndarray, letters: int) -> np.ndarray:
    """Next state for each state and symbol, as one table.

    Where no phrase goes on, the entry is the state after the symbol as a new phrase, with the top bit set.
    """
    step, link, length, last = [{}], [-1], [0], 0
    for c in text.tolist():
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at >= 0:
            to = step[at][c]
            if length[to] == length[at] + 1:
                link[new] = to
            else:
                copy = len(step)
                step.append(dict(step[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[new] = copy
                while at >= 0 and step[at].get(c) == to:
                    step[at][c] = copy
                    at = link[at]
        last = new
    table = np.zeros((len(step), letters), np.uint32)
    table[:] = np.array([step[0].get(c, 0) for c in range(letters)], np.uint32) | _AGAIN
    for state, steps in enumerate(step[1:], 1):  # state 0 is where no phrase has begun
        if steps:
            table[state, list(steps)] = list(steps.values())
    return table


class Languages:
    """A suffix automaton per language over a shared set of symbols.

    Symbol 0 is a gap between words, which digits, marks and spaces make; symbol 1 any rare letter.
    """

    def __init__(self, texts: dict[str, str]) -> None:
        counts = Counter(c for t in texts.values() for c in t.lower() if c.isalpha())
        self.letters = {c: i + 2 for i, (c, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:LETTERS])}
        self.symbol = None
        self.names = sorted(texts)
        known = [self.symbols(texts[name]) for name in self.names]
        self.tables = [suffix_automaton(k, LETTERS + 2) for k in known]
        #: Bits that name a phrase: its place in the known text, or a single symbol.
        self.bits = np.log2([len(k) + LETTERS + 2 for k in known])

    def __getstate__(self) -> dict:
        return self.__dict__ | {"symbol": None}

    def symbols(self, text: str) -> np.ndarray:
        """The text by symbols, with runs of gaps as one."""
        if self.symbol is None:
            self.symbol = np.zeros(0x110000, np.uint8)
            for c in map(chr, range(0x110000)):
                if c.isalpha():
                    self.symbol[ord(c)] = self.letters.get(c.lower(), 1)
        made = self.symbol[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)]
        return made[(made > 0) | (np.append(1, made[:-1]) > 0)]

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases per character that each language needs for each text."""
        rows = [self.symbols(t) for t in texts]
        sizes = np.array([len(r) for r in rows])
        blocks = -(-sizes // BLOCK)
        first = np.append(0, np.cumsum(blocks))
        # One column for each block, longest blocks first, so that every step works on a run of columns.
        cut = [r[i:i + BLOCK] for r in rows for i in range(0, len(r), BLOCK)]
        lengths = np.array([len(c) for c in cut], np.int64)
        order = np.argsort(-lengths, kind="stable")
        grid = np.zeros((BLOCK, len(cut)), np.uint8)
        for column, k in enumerate(order):
            grid[:lengths[k], column] = cut[k]
        width = np.searchsorted(-lengths[order], -np.arange(1, BLOCK + 1), side="right")
        needed = np.zeros((len(texts), len(self.names)))
        for language, table in enumerate(self.tables):
            flat, size = table.ravel(), np.uint32(table.shape[1])
            state, count = np.zeros(len(cut), np.uint32), np.zeros(len(cut), np.int64)
            for symbols, n in zip(grid, width):
                if not n:
                    break
                to = flat[state[:n] * size + symbols[:n]]
                count[:n] += to >> np.uint32(31)
                state[:n] = to & ~_AGAIN
            total = np.zeros(len(cut), np.int64)
            total[order] = count
            needed[:, language] = np.append(0, np.cumsum(total))[first[1:]] - np.append(0, np.cumsum(total))[first[:-1]]
        return needed / np.maximum(1, sizes)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The best language of each text, ties to the first by name, and by what share it beats the next."""
        if not self.names:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        needed = self.phrases(texts) * self.bits
        best = needed.argmin(axis=1)
        two = np.sort(needed, axis=1)[:, :2]
        sure = np.ones(len(texts)) if len(self.names) == 1 else 1 - two[:, 0] / np.maximum(two[:, 1], 1e-12)
        return [self.names[i] for i in best], sure.clip(0, 1).tolist()


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", fit_documents: int = FIT_DOCUMENTS,
          fit_characters: int = FIT_CHARACTERS) -> Languages:
    """Automata from labelled rows; those without a language or text don't count.

    The fit takes a bounded sample of each language: ``fit_documents`` rows picked by hash, and ``fit_characters``
    from them. Where the rows are few or short, more of each long one is taken, so that the bound is reached if it can be.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}")) \
        .select(F.col(lang_col).alias("lang"), F.xxhash64(*labelled.columns).alias("row"), F.col(text_col).alias("text"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    chance = F.lit(False)
    for lang, n in counts.items():
        if lang is not None:
            chance = F.when(F.col("lang") == lang, picked(F.col("row"), 2 * fit_documents, n)).otherwise(chance)
    some = rows.where(chance) \
        .select("lang", "row", F.substring("text", 1, fit_characters).alias("text"))
    order = Window.partitionBy("lang").orderBy("row", "text")
    chosen = some.withColumn("n", F.row_number().over(order)).where(F.col("n") <= fit_documents).withColumn("size", F.length("text"))
    # The part of each row with which all rows, shorter ones whole, fill the bound.
    rising = Window.partitionBy("lang").orderBy("size", "n")
    left = fit_characters - F.coalesce(F.sum("size").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    after = F.count(F.lit(1)).over(Window.partitionBy("lang")) - F.row_number().over(rising) + 1
    part = F.greatest(F.lit(4 * fit_characters // fit_documents), F.max(F.ceil(F.col("part"))).over(Window.partitionBy("lang"))).cast("int")
    taken: dict[str, list[str]] = {}
    for r in chosen.withColumn("part", left / after).withColumn("part", part) \
            .select("lang", F.col("text").substr(F.lit(1), F.col("part")).alias("text")).orderBy("lang", "n").collect():
        taken.setdefault(r["lang"], []).append(r["text"])
    return Languages({lang: " ".join(t)[:fit_characters] for lang, t in taken.items()})


def identify(df: DataFrame, languages: Languages, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for each whole text.

    A text that is null or has no letter gets ``und`` and 0. Repeated rows get the same result; columns of
    these names are replaced. The automata are broadcast: their size is bounded by the fit's sample.
    """
    shared = df.sparkSession.sparkContext.broadcast(languages)

    def start():
        known = shared.value

        def work(texts: list[str | None], letters: list[bool | None]) -> tuple:
            names, sure = known.predict([t or "" for t in texts])
            return ([n if ok else UNKNOWN for n, ok in zip(names, letters)],
                    [s if ok else 0.0 for s, ok in zip(sure, letters)])

        return work

    has = df.withColumn("__letters", F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)))
    return map_columns(has, [text_col, "__letters"], "lang_pred string, score double", start).drop("__letters")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = documents(spark, base_dir).select("doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    languages = learn(docs.where(~F.col("held_out")).select("text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), languages) \
        .select("doc_id", "held_out", "lang_pred", "score")
