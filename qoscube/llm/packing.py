"""Token sequences of fixed length, filled with documents that resemble each other.

Each document's tokens are hashed to a point in a space of few dimensions, where documents with common tokens
lie close. A Hilbert curve passes every point of that space in small steps. Documents sorted along it are cut
into sequences one after the other, so a sequence holds neighbours and only the last one could stay short.
"""

from __future__ import annotations

import itertools
import os
import re
import string
import zlib
from array import array
from codecs import charmap_decode
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from qoscube.llm.byte_bpe import Memory
from qoscube.llm.shingles import mixed
from qoscube.llm.texts import documents, map_columns
from qoscube.operators.joins import broadcast_if_small
from qoscube.operators.ranking import running_sums
from qoscube.session import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
#: Follows each document's tokens.
END = 2
SEQUENCE = 4096
#: Dimensions of the space, and bits of each coordinate: together they fit in 63 bits.
DIMENSIONS, BITS = 4, 15
#: Marks that the vocabulary parts from a letter or digit before them.
MARKS = string.punctuation.replace("'", "").encode()
#: Words that the vocabulary's rules leave whole and unchanged, so only its merges matter.
PLAIN = re.compile("[a-zß-öø-ÿ]+")
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_others = itertools.count(256)
#: The character that stands for each byte in a byte-level vocabulary: its own if that is visible, or the next from 256 on.
BYTE_CHARS = "".join(chr(b if b in _SHOWN else next(_others)) for b in range(256))


class WordTokens:
    """Token ids of texts, with each word's ids remembered. The vocabulary never joins what white space parts."""

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.merges, self.known = self.tokenizer.model, Memory(self.word)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as packed 32-bit numbers."""
        return [b"".join(map(self.known.__getitem__, t.encode().lower().split())) for t in texts]

    def word(self, word: bytes) -> bytes:
        if not word.isalpha():
            stem = word.rstrip(MARKS)
            if stem != word and (stem[-1:].isalnum() or PLAIN.match(stem.decode()[-1:])):
                return self.known[stem] + self.known[word[len(stem):]]
            text = word.decode().lower()
            if not PLAIN.fullmatch(text):
                return array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
            word = text.encode()
        return array("I", [t.id for t in self.merges.tokenize(charmap_decode(word, "strict", BYTE_CHARS)[0])]).tobytes()


@lru_cache(maxsize=1)
def worker_tokens(definition: str) -> WordTokens:
    """The tokenizer of a worker process, which keeps its words for the tasks that follow."""
    return WordTokens(definition)


def hashed_points(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A point for each document: the sum of its distinct tokens' directions, each -1 or 1 a dimension, scaled to its size.

    ``tokens`` are those of all documents, ``ends`` where each ends. Coordinates are whole numbers below 2^BITS.
    """
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    # A table of documents by tokens finds the distinct pairs faster than sorting them.
    width = int(tokens.max(initial=0)) + 1
    seen = np.zeros(len(ends) * width, bool)
    seen[owner * width + tokens] = True
    owner, tokens = np.divmod(np.flatnonzero(seen), width)
    signs = mixed(tokens.astype(np.uint64) + np.uint64(1))
    size = np.sqrt(np.maximum(1, np.bincount(owner, minlength=len(ends))))
    points = np.empty((len(ends), DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        side = (signs >> np.uint64(d) & np.uint64(1)).astype(np.float64) * 2 - 1
        # About as many documents lie in each slice of a dimension, since such sums follow a bell curve.
        place = 1 / (1 + np.exp(-1.702 * np.bincount(owner, side, len(ends)) / size))
        points[:, d] = np.minimum(place * (1 << BITS), (1 << BITS) - 1)
    return points


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """How far along the Hilbert curve each point lies; the next key's point is one step away in one dimension.

    From the coarsest bit down, each half of the space is turned so that the curve enters it where it left the last one.
    """
    x = points.T.copy()
    dimensions = len(x)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for d in range(dimensions):
            upper = x[d] >> bit & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(upper, low, swapped)
            x[d] ^= swapped
    for d in range(1, dimensions):
        x[d] ^= x[d - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dimensions):
            keys = keys << 1 | x[d] >> bit & 1
    return keys


def placed_tokens(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Replace each text by ``ids`` (its tokens and the end mark), ``doc_tokens`` (their number) and ``place`` (its key on the curve)."""
    def start():
        words = worker_tokens(definition)

        def work(texts: list[str | None]) -> tuple:
            rows = [r + END.to_bytes(4, "little") for r in words.encode([t or "" for t in texts])]
            ends = np.cumsum([len(r) // 4 for r in rows])
            ids = np.frombuffer(b"".join(rows), np.int32)
            places = hilbert_keys(hashed_points(ids.astype(np.int64), ends))
            sizes = np.diff(ends, prepend=0)
            return pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), pa.array(ids)), pa.array(sizes), pa.array(places)

        return work

    return map_columns(docs, [text_col], "ids array<int>, doc_tokens long, place long", start, keep_inputs=False)


def cuts_of_rest(total: int, length: int) -> list[int]:
    """Where the tokens after the last full sequence are cut: into powers of two, largest first, which need no padding."""
    at, cuts = total - total % length, []
    while at < total:
        cuts.append(at)
        at += 1 << (total - at).bit_length() - 1
    return cuts


def pack(docs: DataFrame, definition: str, text_col: str = "text", length: int = SEQUENCE) -> DataFrame:
    """Pieces of documents that together fill sequences of ``length`` tokens without a gap.

    ``definition`` is the content of a tokenizer file. A document's tokens are followed by an end mark; it may be cut anywhere, and each
    token lies in one piece. What remains after the last full sequence fills shorter ones whose lengths are powers of two. The result has
    the columns of ``docs`` but the text, and ``start`` (the document's tokens before the piece), ``ids``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` (the sequence's tokens before the piece). Null and empty texts are their end mark alone; repeated rows are packed
    each; columns with these names are replaced; an empty table gives no pieces.

    Tokens are stored where they are made. Only the documents' places and sizes are sorted along the curve, which tells
    how many tokens lie before each; that goes back to the tokens.
    """
    spark = docs.sparkSession
    made = {"start", "ids", "doc_tokens", "sequence_id", "offset", "place", "_row", "_before"}
    docs = docs.select(text_col, *[f"`{c}`" for c in docs.columns if c != text_col and c.lower() not in made])
    path = scratch_path(spark, "tokens")
    placed_tokens(docs, definition, text_col).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    total = stored.agg(F.coalesce(F.sum("doc_tokens"), F.lit(0))).first()[0]
    along = running_sums(stored.select("_row", "place", "doc_tokens"), [F.col("place"), F.col("_row")], ["doc_tokens"])
    before = along.select("_row", (F.col("cum_doc_tokens") - F.col("doc_tokens")).alias("_before"))
    rest = cuts_of_rest(total, length)
    first = F.col("_before")
    last = first + F.col("doc_tokens") - 1
    full, cuts = total // length, F.array(*[F.lit(c).cast("long") for c in rest]).cast("array<long>")
    number = lambda at: F.when(at < F.lit(full * length), F.floor(at / length)).otherwise(
        full - 1 + F.size(F.filter(cuts, lambda c: c <= at)))
    begin = F.when(F.col("sequence_id") < full, F.col("sequence_id") * length).otherwise(
        F.get(cuts, (F.col("sequence_id") - full).cast("int")))
    end = F.when(F.col("sequence_id") + 1 < full, (F.col("sequence_id") + 1) * length).otherwise(
        F.coalesce(F.get(cuts, (F.col("sequence_id") + 1 - full).cast("int")), F.lit(total)))
    pieces = (stored.join(broadcast_if_small(before), "_row")
              .withColumn("sequence_id", F.explode(F.sequence(number(first), number(last))))
              .withColumn("_from", F.greatest(first, begin)).withColumn("_to", F.least(last + 1, end)))
    start = F.col("_from") - first
    return pieces.select(*[f"`{c}`" for c in docs.columns if c != text_col], start.alias("start"),
                         F.slice("ids", (start + 1).cast("int"), (F.col("_to") - F.col("_from")).cast("int")).alias("ids"),
                         "doc_tokens", "sequence_id", (F.col("_from") - begin).alias("offset"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All ``documents`` packed: each piece's place, length and the checksum of its ids."""
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        pieces = pack(documents(spark, base_dir).select("doc_id", "text"), file.read())

    def start():
        return lambda rows: (pa.array([zlib.crc32(np.asarray(ids, "<u4")) for ids in rows], pa.int64()),)

    told = map_columns(pieces.withColumn("length", F.size("ids").cast("bigint")), ["ids"], "ids_crc32 long", start, keep_inputs=False, arrays=True)
    return told.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
