"""Byte-level BPE: texts to token ids and back, with a public rank file.

A text is cut into pieces by the vocabulary's split pattern. A piece that is itself a token is
found with one probe of a minimal perfect hash over the vocabulary. Any other piece is merged
from its bytes: a heap holds the possible merges by rank, the bytes form a linked list.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.llm.texts import documents, map_columns, text_of

#: How the public 50k vocabularies split a text before merging.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces, and pairs of tokens, that a worker remembers before it lets old ones go.
REMEMBERED = 200_000
_MASK = (1 << 64) - 1
_NONE = 1 << 31


class PerfectHash:
    """A minimal perfect hash over byte strings: n keys in n slots, one probe each.

    Keys fall into buckets; each bucket has a seed that sends its keys to slots of their own,
    or, for a bucket of one key, the slot itself (stored as ``-slot - 1``).
    """

    def __init__(self, keys: list[bytes]) -> None:
        n = max(1, len(keys))
        buckets: dict[int, list[int]] = {}
        hashes = [xxhash.xxh3_64_intdigest(k) for k in keys]
        for i, h in enumerate(hashes):
            buckets.setdefault(h % n, []).append(i)
        self.seeds, self.slots = array("q", bytes(8 * n)), array("q", [-1]) * n
        singles = []
        for at, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                singles.append((at, members[0]))
                continue
            seed = 1
            while True:
                to = [self.place(hashes[i], seed, n) for i in members]
                if len(set(to)) == len(to) and all(self.slots[s] < 0 for s in to):
                    break
                seed += 1
            self.seeds[at] = seed
            for s, i in zip(to, members):
                self.slots[s] = i
        free = (s for s in range(n) if self.slots[s] < 0)
        for (at, i), s in zip(singles, free):
            self.seeds[at], self.slots[s] = -s - 1, i
        self.keys, self.n = keys, n

    @staticmethod
    def place(h: int, seed: int, n: int) -> int:
        x = ((h ^ (seed * 0x9E3779B97F4A7C15)) * 0xBF58476D1CE4E5B9) & _MASK
        return (x ^ (x >> 31)) % n

    def find(self, key: bytes) -> int:
        """The key's position in the list of keys, or -1."""
        h = xxhash.xxh3_64_intdigest(key)
        seed = self.seeds[h % self.n]
        i = self.slots[-seed - 1 if seed < 0 else self.place(h, seed, self.n)]
        return i if i >= 0 and self.keys[i] == key else -1


class Memory(dict):
    """Results by piece. When it is full, the pieces used since the last time stay and the others go."""

    def __init__(self, make: Callable[[str], bytes]) -> None:
        super().__init__()
        self.make, self.before = make, {}

    def __missing__(self, piece: str) -> bytes:
        made = self.before.get(piece) or self.make(piece)
        if len(piece) < 100:
            if len(self) >= REMEMBERED:
                self.before = dict(self)
                self.clear()
            self[piece] = made
        return made


class Pairs(dict):
    """The id that two adjacent tokens merge into, or a number beyond all ids where they don't."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.find, self.by_id = vocabulary.find, vocabulary.by_id

    def __missing__(self, pair: int) -> int:
        i = self.find(self.by_id[pair >> 32] + self.by_id[pair & 0xFFFFFFFF])
        if len(self) >= REMEMBERED:
            self.clear()
        self[pair] = made = i if i >= 0 else _NONE
        return made


class Vocabulary:
    """Tokens by id, where a lower id merges first."""

    def __init__(self, tokens: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.pattern = pattern
        self.by_id = [b""] * (max(tokens.values(), default=-1) + 1)
        for token, i in tokens.items():
            self.by_id[i] = token
        self.ids = list(tokens.values())
        self.hash = PerfectHash(list(tokens))
        self.bytes = [self.find(bytes([b])) for b in range(256)]
        if min(self.bytes) < 0:
            raise ValueError("the vocabulary lacks single bytes, so some texts have no encoding")
        #: What each two bytes merge into.
        self.first = [i if i >= 0 else _NONE for i in (self.find(bytes((a, b))) for a in range(256) for b in range(256))]
        self.split = self.memory = self.pairs = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"pairs": None, "memory": None, "split": None}

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a rank file: a token in base 64 and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x.strip())})

    def find(self, token: bytes) -> int:
        i = self.hash.find(token)
        return -1 if i < 0 else self.ids[i]

    def merge(self, piece: bytes) -> list[int]:
        """The piece's bytes, merged by lowest rank first and leftmost first among equals.

        The heap holds rank and place of each possible merge as one number; ``wanted`` tells which still hold.
        """
        if self.pairs is None:
            self.pairs = Pairs(self)
        n, single, first, pairs = len(piece), self.bytes, self.first, self.pairs
        ids = [single[b] for b in piece]
        wanted = [first[a << 8 | b] for a, b in zip(piece, piece[1:])]
        heap = [m << 32 | i for i, m in enumerate(wanted) if m < _NONE]
        if not heap:
            return ids
        heapify(heap)
        wanted.append(_NONE)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        while heap:
            top = heappop(heap)
            i, rank = top & 0xFFFFFFFF, top >> 32
            if wanted[i] != rank:
                continue  # one of the two has changed since
            j = after[i]
            k = after[i] = after[j]
            ids[i], ids[j], wanted[j], wanted[i], before[k] = rank, -1, -1, _NONE, i
            if k < n:
                wanted[i] = m = pairs[rank << 32 | ids[k]]
                if m < _NONE:
                    heappush(heap, m << 32 | i)
            h = before[i]
            if h >= 0:
                wanted[h] = m = pairs[ids[h] << 32 | rank]
                if m < _NONE:
                    heappush(heap, m << 32 | h)
        return [i for i in ids if i >= 0]

    def piece(self, piece: str) -> bytes:
        """The ids of one piece, as packed 32-bit numbers."""
        raw = piece.encode()
        i = self.find(raw)
        return array("i", (i,) if i >= 0 else self.merge(raw)).tobytes()

    def encode(self, text: str) -> np.ndarray:
        if self.split is None:
            self.split, self.memory = regex.compile(self.pattern), Memory(self.piece)
        parts = []
        pieces = (m.group() for m in self.split.finditer(text)) if len(text) > 1 << 22 else iter(self.split.findall(text))
        while some := list(islice(pieces, 1 << 18)):
            parts.append(b"".join(map(self.memory.__getitem__, some)))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.by_id.__getitem__, ids))


def encode(df: DataFrame, vocabulary: Vocabulary, text_col: str = "text", out: str = "ids") -> DataFrame:
    """Add ``out``, the token ids (``array<int>``) of each whole text; a null text counts as empty.

    The vocabulary is broadcast: its size is that of its file and doesn't follow the data.
    Repeated rows are encoded alike, an empty text has no ids, a column named ``out`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        words = shared.value

        def work(texts: list[str | None]) -> tuple:
            rows = [words.encode(t or "") for t in texts]
            ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
            return (pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows])),)

        return work

    return map_columns(df, [text_col], f"`{out}` array<int>", start)


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``, the bytes that the ids in ``ids_col`` stand for; null ids give no bytes.

    Bytes, since ids cut anywhere may end inside a character. An id outside the vocabulary fails.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        words = shared.value
        return lambda rows: ([words.decode(ids or ()) for ids in rows],)

    return map_columns(df, [ids_col], f"`{out}` binary", start)


def document_tokens(spark: SparkSession, base_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    words = Vocabulary.read(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = encode(documents(spark, base_dir).select("doc_id", text_of().alias("text")), words).drop("text")
    told = ids.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                      F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode(told, words).select("doc_id", "n_tokens", "ids_sha256",
                                      F.sha2("decoded", 256).alias("decoded_sha256"))
