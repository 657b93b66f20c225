"""Tokens, languages, toxicity and licences: round trips, reference encodings and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from qoscube.llm import byte_bpe, language_id, licences, toxicity


@pytest.fixture(scope="module")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(rank_file) -> byte_bpe.Vocabulary:
    return byte_bpe.Vocabulary.read(rank_file)


@pytest.fixture(scope="module")
def reference(rank_file) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_reference(vocabulary, reference):
    pick = random.Random(1)
    chars = lambda: pick.choice([pick.randrange(32, 127), pick.randrange(0xD7FF), pick.randrange(0x10000, 0x10FFFF), 32, 9, 10, 97, 98])
    texts = ["".join(chr(chars()) for _ in range(pick.randrange(60))) for _ in range(2000)]
    for text in [*texts, "", " ", "\n\n a", "a" * 20_000, "it's  we'll\r\n", "<|endoftext|>"]:
        ids = vocabulary.encode(text).tolist()
        assert ids == reference.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_perfect_hash():
    keys = [str(i).encode() for i in range(3000)]
    table = byte_bpe.PerfectHash(keys)
    assert [table.find(k) for k in keys] == list(range(3000))
    assert table.n == 3000 and all(table.find(b"x" + k) == -1 for k in keys)


def test_tokens_of_documents(spark, small_dir, reference):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = byte_bpe.document_tokens(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = reference.encode_ordinary(texts[r["doc_id"]])
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


def test_encode_odd_rows(spark, vocabulary):
    df = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (3, "hi", "c"), (3, "hi", "c")], "doc_id int, text string, ids string")
    got = byte_bpe.encode(df, vocabulary)
    assert got.columns == ["doc_id", "text", "ids"]
    assert [len(r["ids"]) for r in got.orderBy("doc_id").collect()] == [0, 0, 1, 1]
    assert byte_bpe.encode(df.where("false"), vocabulary).count() == 0
    back = byte_bpe.decode(got, vocabulary).where("doc_id = 3").first()
    assert bytes(back["decoded"]) == b"hi"
    with pytest.raises(ValueError, match="single bytes"):
        byte_bpe.Vocabulary({b"a": 0})


def phrases(text: str, known: str) -> int:
    """Longest phrases of ``text`` found in ``known``, by trying."""
    count, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at:end + 1] in known:
            end += 1
        count, at = count + 1, end
    return count


def test_cross_parsing_equals_trying():
    pick = random.Random(4)
    known = "".join(pick.choice("abc ") for _ in range(400))
    languages = language_id.Languages({"x": known, "y": "cab " * 100})
    plain = lambda t: "".join(chr(97 + s) for s in languages.symbols(t).tolist())
    texts = ["".join(pick.choice("abcd ") for _ in range(pick.randrange(1, 300))) for _ in range(50)]
    needed = languages.phrases(texts)
    for text, row in zip(texts, needed):
        expected = phrases(plain(text), plain(known)) / max(1, len(plain(text)))
        assert row[0] == pytest.approx(expected)


def test_languages(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = language_id.document_languages(spark, base).where("held_out")
    docs = spark.read.parquet(f"{base}/documents.parquet").where("lang is not null and text rlike '[a-z]'")
    right = got.join(docs, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_odd_rows(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    languages = language_id.learn(labelled)
    assert languages.names == ["de", "en"]
    df = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "the dog"), (5, "die Katze " * 5000)], "id int, text string")
    got = {r["id"]: (r["lang_pred"], r["score"]) for r in language_id.identify(df, languages).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert (got[4][0], got[5][0]) == ("en", "de") and all(0 <= s <= 1 for _, s in got.values())
    none = language_id.learn(labelled.where("false"))
    assert [r["lang_pred"] for r in language_id.identify(df, none).collect()] == ["und"] * 5


def test_language_with_little_text(spark):
    pick = random.Random(9)
    # Made-up languages: each has its own words.
    words = {lang: ["".join(pick.choice(letters) for _ in range(pick.randrange(2, 9))) for _ in range(300)]
             for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    say = lambda lang, n: " ".join(pick.choice(words[lang]) for _ in range(n))
    labelled = [(say(lang, 60), lang) for lang in words for _ in range(50)] + [("ok", "cc"), (say("bb", 4000), "dd")]
    languages = language_id.learn(spark.createDataFrame(labelled, "text string, lang string"), fit_characters=12_000)
    known = dict(zip(languages.names, 2 ** languages.bits - language_id.LETTERS - 2))
    assert round(known["cc"]) == 2 and min(known["aa"], known["bb"], known["dd"]) > 11_900
    languages = language_id.learn(spark.createDataFrame(labelled[:-1], "text string, lang string"))
    assert languages.predict([say(lang, 40) for lang in words for _ in range(20)])[0] == ["aa"] * 20 + ["bb"] * 20


def test_toxicity_held_out(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, base).where("held_out").join(labels, "doc_id").collect()
    toxic = [r["score"] for r in rows if r["toxic"] == 1]
    clean = [r["score"] for r in rows if r["toxic"] == 0]
    assert np.mean(np.array(toxic) >= 0.5) > 0.85 and np.mean(np.array(clean) >= 0.5) < 0.01


def test_toxicity_features():
    words = toxicity.Words({"trash": 3.0, "idio*": 2.0})
    told = dict(zip(toxicity.FEATURES, toxicity.describe("You are TRASH! An 1d1ot. idio", words)))
    assert told["density"] == pytest.approx(2 / 6) and told["strongest"] == 3.0
    assert told["addressed"] == pytest.approx(2 / 6) and told["disguised"] == pytest.approx(1 / 6)
    assert toxicity.describe("", words)[0] == 0


def test_toxicity_without_labels(spark):
    df = spark.createDataFrame([(1, None, 0.3), (2, "text", 0.1)], "doc_id int, text string, score double")
    none = spark.createDataFrame([], "text string, toxic int")
    assert [r["score"] for r in toxicity.fit(none).score(df).collect()] == [0.0, 0.0]


def test_licences(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = licences.document_licences(spark, base).select("doc_id").distinct()
    docs = spark.read.parquet(f"{base}/documents.parquet")
    named = docs.where("lower(text) rlike 'licen[sc]e'").select("doc_id")
    assert found.join(named, "doc_id", "left_anti").count() == 0
    assert named.join(found, "doc_id", "left_anti").count() <= 0.05 * named.count()


def test_licence_headings_and_paragraphs(spark):
    texts = {"SPDX-License-Identifier: MIT": "MIT", "# SPDX-License-Identifier: AGPL-3.0-only": "AGPL", "// SPDX-License-Identifier: GPL-3.0-only": "GPL",
             "MIT License": "MIT", "GNU GENERAL PUBLIC LICENSE": "GPL", "                    GNU LESSER GENERAL PUBLIC LICENSE": "LGPL",
             "ISC License": "ISC", "BSD 3-Clause License": "BSD", "Distributed under the Boost Software License, Version 1.0.": "Boost",
             "Licensed under the Eclipse Public License, version 2.0": "Eclipse",
             'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
             "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE": "MIT"}
    plain = ["The general took public questions", "A license plate was found near the software shop", "Version 2", "This program is on air at nine"]
    rows = list(enumerate([*texts, *plain]))
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in got) == list(enumerate(texts.values()))


def test_licence_families(spark):
    rows = [(1, "Some words here.\nReleased under the MIT License."), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, ""),
            (5, "The licence of a driver was taken away after the accident on the long road."),
            (6, "Redistribution and use in source and binary forms, with or without\nmodification, are permitted")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r["doc_id"], r["paragraph"], r["family"]) for r in got} >= {(1, 1, "MIT"), (2, 0, "Apache"), (6, 0, "BSD")}
    assert {r["doc_id"] for r in got} == {1, 2, 6}


def test_every_line_counts_for_the_licence_model(spark):
    pick = random.Random(5)
    plain = [" ".join(pick.choice("the software and this license of a public work are free to any person with the notice".split()) for _ in range(9)) for _ in range(60)]
    lines = [*plain, "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."]

    def found(rows):
        got = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
        return {r["family"]: r["probability"] for r in got}

    apart, together = found(list(enumerate(lines))), found([(1, "\n".join(lines))])
    assert set(apart) == {"MIT", "Apache"}
    assert together == pytest.approx(apart, abs=1e-4)


def test_licences_in_long_lines(spark):
    pick = random.Random(12)
    prose = lambda n: " ".join(pick.choice("the old road leads over a hill and down to some small town by water where people trade".split()) for _ in range(n))
    rows = [(i, prose(pick.choice([8, 60, 300]))) for i in range(10, 300)]
    rows += [(1, f"{prose(320)} Released under the MIT License. {prose(90)} Licensed under the Apache License, Version 2.0. {prose(50)}"),
             (2, "Licensed under the MIT License. Licensed under the Apache License, Version 2.0."),
             (3, f"{prose(75)} under the terms of the GNU Lesser General Public License as published by the Free Software Foundation {prose(75)}")]
    got = licences.find_licences(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r["doc_id"], r["family"]) for r in got) == [(1, "Apache"), (1, "MIT"), (2, "Apache"), (2, "MIT"), (3, "LGPL")]
