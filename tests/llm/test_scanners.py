"""Secrets and personal data: base spans equal plain pattern matching, and what the methods add."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from qoscube.llm import credentials, personal_data
from qoscube.llm.texts import span_summary


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        value = int(c) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def plain_personal(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 14 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(digits(m)) <= 15]
    return sorted(found)


def plain_secrets(text: str) -> list[tuple[str, int, int]]:
    keys = "|".join("".join(f"[{c}{c.upper()}]" for c in w) for w in ("password", "passwd", "secret", "token"))
    assign = rf"({keys}|[aA][pP][iI]_?[kK][eE][yY])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
    found = [("assign", *m.span()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def made_up(alphabet: list[str], n: int, seed: int) -> list[str]:
    """Random texts of fragments that nearly or really match; invented for the test."""
    pick = random.Random(seed)
    return ["".join(pick.choice(alphabet) for _ in range(pick.randrange(30))) for _ in range(n)]


def test_personal_data_base_spans():
    automaton = personal_data.anchors()
    parts = [*"0123456789.. -+@@ab%()é٣", "4111 1111 1111 1111", "+49 (30) 123-4567", "a.b@c-d.example", "10.0.0.255", "İ"]
    for text in made_up(parts, 20_000, 1):
        found = [s[:3] for s in personal_data.scan(text, automaton) if s[3]]
        assert sorted(found) == plain_personal(text), text


def test_personal_data_added_spans():
    automaton = personal_data.anchors()
    told = lambda text: [(k, text[a:b]) for k, a, b, base in personal_data.scan(text, automaton) if not base]
    # The account numbers and addresses are made up; the first is the usual example of a valid IBAN.
    assert told("My IBAN is DE89 3704 0044 0532 0130 00, thanks") == [("account", "DE89 3704 0044 0532 0130 00")]
    assert told("Passport: X1234567 and tel:+123456") == [("account", "X1234567"), ("address", "+123456")]
    assert told("see ftp://ann:pw@host.example/x and https://host.example/") == [("address", "ann:pw@host.example")]
    assert told("an ibanez guitar, account number unknown, hotel:5") == []


def test_long_runs_end_quickly():
    automaton = personal_data.anchors()
    for text in ("1" * 200_000, "a" * 200_000 + "@", "1." * 100_000, "+1" * 100_000, "0" * 200_000 + ".0.0.0"):
        list(personal_data.scan(text, automaton))
        credentials.base_spans(text)


def test_mask(spark):
    # A made-up address and number.
    rows = [(1, "write to ann@site.example or +1 (555) 010-9999", "x"), (2, None, None), (3, "", ""), (4, "nothing here", "y")]
    df = spark.createDataFrame(rows, "doc_id int, text string, spans string")
    got = {r["doc_id"]: (r["text"], r["spans"]) for r in personal_data.mask(df).collect()}
    assert got == {1: ("write to <email> or <phone>", "x"), 2: (None, None), 3: ("", ""), 4: ("nothing here", "y")}
    assert personal_data.mask(df).columns == df.columns
    assert personal_data.mask(df.where("false")).count() == 0


def test_secret_base_spans():
    # Fragments of invented keys and values.
    parts = ["password", "TOKEN", "api_key", "ApiKey", "ſecret", "secret", "=", ":", " ", "'", '"', "abc123", "AKIA", "ABCD1234", "0a1b2c3d", "f", "é"]
    for text in made_up(parts, 20_000, 2):
        assert sorted(s[:3] for s in credentials.base_spans(text)) == plain_secrets(text), text


def test_formats_learned_from_examples():
    pick = random.Random(3)
    # Invented credentials of one format: "key-" and 28 digits or capitals.
    key = lambda: "key-" + "".join(pick.choice("ABCDEFGHJKLMNPQRSTUVWXYZ23456789") for _ in range(28))
    formats = credentials.Formats({"assign": [key() for _ in range(300)]}, ["internationalisation", "counterproductive.", "notwithstanding,"] * 50)
    assert sum(formats.fits(key()) for _ in range(100)) >= 85
    assert not formats.fits("chapter12-of-the-long-book")
    assert not formats.fits("2024-01-01-2024-12-31")
    assert not credentials.Formats({}, []).fits(key())


def test_secrets_of_a_table(spark):
    secret = "0123456789abcdef01234567"  # made up
    df = spark.createDataFrame([(1, f"token = {secret}"), (2, None), (3, ""), (1, f"token = {secret}")], "doc_id long, text string")
    examples = credentials.labelled_examples(df)
    assert examples[0]["hex"] == [secret]
    found = credentials.find_secrets(df, credentials.Formats(*examples))
    rows = span_summary(found, credentials.BASE_KINDS).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["n_assign"], r["n_hex"], r["spans"]) for r in rows] == [
        (1, 1, 1, "assign:0:32,hex:8:32")] * 2 + [(2, 0, 0, ""), (3, 0, 0, "")]
    assert rows[0]["base_sha256"] == spark.range(1).select(F.sha2(F.lit("assign:0:32,hex:8:32"), 256)).first()[0]
    assert credentials.find_secrets(df.where("false"), credentials.Formats({}, [])).count() == 0


@pytest.mark.parametrize("module, plain", [(personal_data, plain_personal), (credentials, plain_secrets)])
def test_documents(spark, small_dir, module, plain):
    query = module.document_personal_data if module is personal_data else module.document_secrets
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = query(spark, small_dir).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = plain(texts[row["doc_id"]])
        assert [row[f"n_{k}"] for k in module.BASE_KINDS] == [sum(s[0] == k for s in expected) for k in module.BASE_KINDS]
        assert {f"{k}:{a}:{b}" for k, a, b in expected} <= set(row["spans"].split(","))
