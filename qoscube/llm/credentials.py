"""Secrets in texts: known shapes, and strings that look like credentials seen before.

From labelled credentials a probabilistic automaton is inferred for each kind: their prefix tree,
whose states are merged where the counts of what follows are compatible (Hoeffding's bound). A
string is then judged by how likely the automata make it, against an automaton of ordinary words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qoscube.llm.texts import SPANS, documents, map_columns, ordered, picked, span_summary, text_of

#: Kinds of span, in the order in which spans that start together are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "format")

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: What may be a credential: an unbroken string with a digit, long enough to be hard to guess.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{20,}")

#: Documents read for labelled examples, and examples of each kind that an automaton is fitted on.
FIT_DOCUMENTS = 20_000
FIT_EXAMPLES = 1_000
#: Confidence of the test that keeps two states apart.
ALPHA = 0.05


def symbols(text: str) -> str:
    """A string by classes of character: digits, hex letters, other letters in either case, marks as they are."""
    return text.translate(_CLASSES)


_CLASSES = {ord(c): k for k, chars in {
    "9": "0123456789", "a": "abcdef", "z": "ghijklmnopqrstuvwxyz",
    "A": "ABCDEF", "Z": "GHIJKLMNOPQRSTUVWXYZ"}.items() for c in chars}


class Automaton:
    """A probabilistic automaton inferred from examples."""

    def __init__(self, examples: list[str], alpha: float = ALPHA) -> None:
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.ends: list[int] = [0]
        self.seen: list[int] = [0]
        self.next: list[dict[str, int]] = [{}]
        self.count: list[dict[str, int]] = [{}]
        for text in examples:
            at = 0
            for c in symbols(text):
                self.seen[at] += 1
                self.count[at][c] = self.count[at].get(c, 0) + 1
                if c not in self.next[at]:
                    self.next[at][c] = len(self.next)
                    self.next.append({})
                    self.count.append({})
                    self.ends.append(0)
                    self.seen.append(0)
                at = self.next[at][c]
            self.seen[at] += 1
            self.ends[at] += 1
        self._merge_states()

    def _differ(self, x: int, n: int, y: int, m: int) -> bool:
        return n > 0 and m > 0 and abs(x / n - y / m) > self.bound * (n ** -0.5 + m ** -0.5)

    def _compatible(self, a: int, b: int) -> bool:
        """Whether what follows both states, at any depth, could come from one distribution."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = self.seen[a], self.seen[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.count[a].keys() | self.count[b].keys():
                if self._differ(self.count[a].get(c, 0), n, self.count[b].get(c, 0), m):
                    return False
                if c in self.next[a] and c in self.next[b]:
                    pairs.append((self.next[a][c], self.next[b][c]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree below ``b`` to the state ``a``."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            self.seen[a] += self.seen[b]
            self.ends[a] += self.ends[b]
            for c, n in self.count[b].items():
                self.count[a][c] = self.count[a].get(c, 0) + n
                if c in self.next[a]:
                    pairs.append((self.next[a][c], self.next[b][c]))
                else:
                    self.next[a][c] = self.next[b][c]

    def _merge_states(self) -> None:
        """Keep states one by one, from the root outwards; each new one joins the first kept state it fits."""
        kept, edge = [0], [(0, c) for c in sorted(self.next[0])]
        while edge:
            a, c = edge.pop(0)
            new = self.next[a][c]
            if new in kept:
                continue
            same = next((k for k in kept if self._compatible(k, new)), None)
            if same is None:
                kept.append(new)
                edge += [(new, x) for x in sorted(self.next[new])]
            else:
                self.next[a][c] = same
                self._fold(same, new)
                known = {*edge}
                edge += [(k, x) for k in kept for x in sorted(self.next[k])
                         if self.next[k][x] not in kept and (k, x) not in known]
        new = {k: i for i, k in enumerate(kept)}
        self.next = [{c: new[t] for c, t in self.next[k].items()} for k in kept]
        self.count, self.seen, self.ends = ([x[k] for k in kept] for x in (self.count, self.seen, self.ends))

    def likelihood(self, text: str) -> float:
        """Mean log-probability of a string's characters; unseen steps get the share of half an example."""
        at, total = 0, 0.0
        for c in symbols(text):
            total += math.log((self.count[at].get(c, 0) + 0.5) / (self.seen[at] + 6))
            at = self.next[at].get(c, 0)
        return total / max(1, len(text))


class Formats:
    """Automata by kind, with the least likelihood that nineteen of twenty examples reach."""

    def __init__(self, examples: dict[str, list[str]], ordinary: list[str]) -> None:
        self.kinds = {}
        for kind, texts in examples.items():
            if len(texts) >= 20:  # fewer say little about a format
                automaton = Automaton(texts)
                self.kinds[kind] = automaton, sorted(map(automaton.likelihood, texts))[len(texts) // 20]
        self.ordinary = Automaton(ordinary) if ordinary else None

    def fits(self, text: str) -> bool:
        """Whether some kind makes the string likely, and likelier than ordinary words do."""
        usual = self.ordinary.likelihood(text) if self.ordinary else -math.inf
        return any((p := a.likelihood(text)) >= least and p > usual for a, least in self.kinds.values())


def base_spans(text: str) -> list[tuple[str, int, int, bool]]:
    found = [("assign", *m.span(), True) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), True) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [("hex", *m.span(), True) for m in HEX.finditer(text)]


def labelled_examples(df: DataFrame, text_col: str = "text", fit_documents: int = FIT_DOCUMENTS,
                      fit_examples: int = FIT_EXAMPLES) -> tuple[dict[str, list[str]], list[str]]:
    """Credentials labelled by the shape or key that gave them away, and ordinary strings.

    They come from about ``fit_documents`` rows, picked by a hash of the row, and are at most
    ``fit_examples`` of each kind: a bounded sample for fitting only.
    """
    def start():
        def work(texts: list[str]) -> tuple:
            rows = []
            for text in texts:
                own = [(k, text[a:b] if k != "assign" else ASSIGN.match(text, a)[1]) for k, a, b, _ in base_spans(text)]
                words = [("ordinary", w) for w in text.split()[:200] if len(w) >= 12 and w.isascii()]
                rows.append([{"kind": k, "value": v[:200]} for k, v in own + words[:2]])
            return (rows,)

        return work

    texts = df.select(text_of(text_col).alias("text"), F.xxhash64(*df.columns).alias("row"))
    some = texts.where(picked(F.col("row"), fit_documents, texts.count()))
    found = map_columns(some, ["text"], "found array<struct<kind:string,value:string>>", start) \
        .select(F.explode("found").alias("f")).select("f.kind", "f.value").distinct()
    by_kind: dict[str, list[str]] = defaultdict(list)
    for kind in (*BASE_KINDS, "ordinary"):
        rows = found.where(F.col("kind") == kind).orderBy(F.xxhash64("value"), "value").limit(fit_examples)
        by_kind[kind] = [r["value"] for r in rows.collect()]
    return by_kind, by_kind.pop("ordinary")


def find_secrets(df: DataFrame, formats: Formats, text_col: str = "text") -> DataFrame:
    """Add ``spans``: secrets in each whole text, by start, positions in code points, end exclusive.

    Base spans are keys with a value, access key ids and long hex strings; spans of kind ``format`` are
    other strings that fit a credential's format. A null or empty text has no spans; repeated rows get
    the same spans; a column named ``spans`` is replaced. The automata are bounded by their examples.
    """
    def start():
        def scan(text: str) -> list[dict]:
            found = base_spans(text)
            taken = [(a, b) for _, a, b, _ in found]
            found += [("format", *m.span(), False) for m in CANDIDATE.finditer(text)
                      if not any(a < m.end() and m.start() < b for a, b in taken) and formats.fits(m[0])]
            return ordered(found, KINDS)

        return lambda texts: ([scan(t or "") for t in texts],)

    return map_columns(df, [text_col], SPANS, start)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of secrets per document, with all spans; formats are learned from the documents' own finds."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    found = find_secrets(docs, Formats(*labelled_examples(docs)))
    return span_summary(found.select("doc_id", "spans"), BASE_KINDS)
