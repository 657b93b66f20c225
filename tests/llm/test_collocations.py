"""Phrases against a plain count of the same texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from qoscube.llm import collocations


def plain_phrases(rows, best, min_count):
    """Every phrase counted in memory."""
    counts, sizes = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lowered):
            words = re.findall(r"[^ \t]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    chosen = {k: n for k, n in counts.items() if len(k) > 2 and n >= min_count}
    found = []
    for (lang, *words), a in chosen.items():
        around = [n for (other, *more), n in chosen.items() if other == lang and len(more) > len(words) and any(
            more[i:i + len(words)] == words for i in range(len(more)))]
        if any(100 * n >= 50 * a for n in around):
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= best:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, sizes[lang], -score))
    return ranked


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_AT_ONCE", 500)  # so that texts are counted in several parts
    pick = random.Random(3)
    made = ["New", "york", "city", "the", "THE", "of", "ärger", "É", "x y", ",", ".", "\n", "\t", "\x0b", "!", "rare%d"]
    rows = [(pick.choice(["en", "de", None, "und"]), " ".join(
        pick.choice(made).replace("%d", str(pick.randrange(500))) for _ in range(pick.choice([3, 40, 900])))) for _ in range(60)]
    rows += [("en", None), (None, ""), ("fr", "once only"), ("en", "new york " * 30), ("en", "new york " * 30)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, phrase int")
    for best in (2000, 5):
        found = [tuple(r) for r in collocations.mine_phrases(docs, best=best, min_count=4).collect()]
        assert sorted(found) == plain_phrases(rows, best, 4)


def test_no_texts_no_phrases(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert collocations.mine_phrases(docs).collect() == []
