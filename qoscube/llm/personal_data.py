"""Personal data in texts, found by anchors.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits, link schemes and
words that announce an identifier. From each anchor a small parser reads outwards to the ends of
the address, number or account around it and checks what it has read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
from pyspark.sql import DataFrame, SparkSession

from qoscube.llm.texts import SPANS, documents, map_columns, ordered, span_summary

#: Kinds of span, in the order in which spans that start together are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account")

#: Schemes whose links name a person or an account, and words before an account number.
SCHEMES = ("mailto:", "tel:", "sip:", "sips:", "xmpp:", "skype:", "callto:", "sms:")
LINK = "://"
CUES = ("iban", "account number", "account no", "acct", "passport", "social security", "ssn", "tax id",
        "customer id", "customer number", "member id")

_UPPER = {c: c + 32 for c in range(65, 91)}
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LINKED = re.compile(r"[A-Za-z0-9+][A-Za-z0-9._%+@:()-]{2,}")
_USER_LINK = re.compile(r"[^\s/@:]++(?::[^\s/@]*+)?@[^\s/]+")
_ACCOUNT = re.compile(r"(?:\s*(?:[:=#]|is|no\.?|number)){0,2}\s*([A-Za-z0-9](?:[ -]?[A-Za-z0-9])*+)")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ ]?[A-Za-z0-9]){11,30}")


def anchors() -> ahocorasick.Automaton:
    """The automaton; it gives what starts at an anchor and the anchor's length."""
    found = ahocorasick.Automaton()
    for what, words in (("@", "@"), ("+", "+"), ("0", "0123456789"), ("scheme", SCHEMES), ("link", (LINK,)), ("cue", CUES)):
        for word in words:
            found.add_word(word, (what, len(word)))
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def iban(text: str) -> bool:
    code = text.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def account(text: str, start: int) -> tuple[int, int] | None:
    """The account number announced just before ``start``: an IBAN that checks, or 6 to 20 characters with 5 digits."""
    told = _ACCOUNT.match(text, start)
    if not told:
        return None
    if (long := _IBAN.match(text, told.start(1))) and iban(long.group()):
        return long.span()
    end = told.start(1)
    for part in re.finditer(r"[ -]?([A-Za-z0-9]+)", text[told.start(1):told.end(1)]):
        if not any(c.isdigit() for c in part[1]):
            break
        end = told.start(1) + part.end()
    number = text[told.start(1):end]
    return (told.start(1), end) if 6 <= len(number) <= 20 and sum(c in "0123456789" for c in number) >= 5 else None


def scan(text: str, automaton: ahocorasick.Automaton) -> Iterator[tuple[str, int, int, bool]]:
    """Every span as kind, start, end and whether it is one of the base kinds.

    Within a kind, spans don't overlap, and an earlier one wins. ``past`` holds how far each kind has read.
    """
    past = dict.fromkeys((*KINDS, "+"), 0)
    low = text.lower()
    if len(low) != len(text):  # a few letters grow when lowered, which would shift positions
        low = text.translate(_UPPER)
    for last, (what, length) in automaton.iter(low):
        at = last - length + 1
        if what == "@":
            start, end = at, _DOMAIN.match(text, at)
            while start > past["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and end:
                past["email"] = end.end()
                yield "email", start, end.end(), True
        elif what == "0":
            if at >= past["card"]:
                run = _CARD.match(text, at)
                past["card"] = run.end() if run else at + 1
                if run and 14 <= len(digits := re.sub("[ -]", "", run[0])) <= 19 and luhn(digits):
                    yield "card", *run.span(), True
            if at >= past["ip"]:
                if run := _IP.match(text, at):
                    past["ip"] = run.end()
                    if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in run[0].split(".")):
                        yield "ip", *run.span(), True
                else:  # no address can start at any digit of this number
                    past["ip"] = at + 1
                    while past["ip"] < len(text) and text[past["ip"]] in "0123456789":
                        past["ip"] += 1
        elif what == "+":
            if at >= past["phone"] and (run := _PHONE.match(text, at)):
                past["phone"] = run.end()
                if 10 <= sum(c in "0123456789" for c in run[0]) <= 15:
                    yield "phone", *run.span(), True
        elif what == "cue":
            before, after = text[at - 1:at], text[last + 1:last + 2]
            if at >= past["account"] and not before.isalnum() and not after.isalpha() and (run := account(text, last + 1)):
                past["account"] = run[1]
                yield "account", *run, False
        elif at >= past["address"]:
            run = (_LINKED if what == "scheme" else _USER_LINK).match(text, last + 1)
            if run and (what == "link" or not text[at - 1:at].isalnum()):
                past["address"] = run.end()
                yield "address", *run.span(), False


def find_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``spans``: personal data in each whole text, by start, positions in code points, end exclusive.

    A null or empty text has no spans; repeated rows get the same spans; a column named ``spans`` is replaced.
    """
    def start():
        automaton = anchors()
        return lambda texts: ([ordered(list(scan(t or "", automaton)), KINDS) for t in texts],)

    return map_columns(df, [text_col], SPANS, start)


def mask(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace personal data in ``text_col`` by the kind in angle brackets, as in ``<email>``.

    Where spans overlap, the one that starts first gives the kind and all of them go. Null texts stay null.
    """
    def start():
        automaton = anchors()

        def masked(text: str | None) -> str | None:
            parts, past = [], 0
            for s in ordered(list(scan(text or "", automaton)), KINDS):
                if s["start"] >= past:
                    parts += [text[past:s["start"]], f"<{s['kind']}>"]
                past = max(past, s["end"])
            return "".join([*parts, text[past:]]) if parts else text

        return lambda texts: ([masked(t) for t in texts],)

    return map_columns(df, [text_col], f"`{text_col}` string", start).select(*df.columns)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of e-mail addresses, IP addresses, card and phone numbers per document, with all spans."""
    found = find_personal_data(documents(spark, base_dir).select("doc_id", "text"))
    return span_summary(found.select("doc_id", "spans"), BASE_KINDS)
