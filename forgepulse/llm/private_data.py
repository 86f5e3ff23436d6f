"""Find and mask personal data by expanding anchors.

One Aho-Corasick pass finds the few places where personal data can be: an
at-sign, a plus, a digit, the mark of an address scheme, or a word that announces
an identifier. From each anchor a small parser works out the exact boundaries
and validates what it found, so most of a text is never looked at twice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed. The last two come from
#: announced identifiers (account numbers, keys) and addresses that name a user.
KINDS = ("email", "ip", "card", "phone", "account", "address")
CUES = ("account", "acct", "iban", "passport", "ssn", "tax id")
SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "api key", "apikey")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ANNOUNCED = re.compile(r"(?:[ _-]?(?:no|nr|number|key))?[.:=# ]{1,3}[\"']?", re.IGNORECASE)
#: A value behind a colon or an equals sign, in quotes or up to the next white space.
SECRET = re.compile(r"""(?:[ _-]?(?:key|token))?["']? {0,2}[:=] {0,2}(?:"([^"\s]+)"|'([^'\s]+)'|([^\s"'<>]*[^\s"'<>.,;:!?)\]}]))""", re.IGNORECASE)
GROUP = re.compile(r"[A-Za-z0-9]+(?:-[A-Za-z0-9]+)*")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
#: Characters between a cue and its identifier that words may fill.
REACH = 64
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
ADDRESS = re.compile(r"://[^\s/@]+@[^\s\"'<>]*[^\s\"'<>.,;:!?)]")

SPANS = "array<struct<kind: string, start: int, end: int>>"


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, sign)
    found.add_word("://", "scheme")
    for cue in CUES:
        found.add_word(cue, "cue")
    for cue in SECRET_CUES:
        found.add_word(cue, "secret")
    found.make_automaton()
    return found


def luhn(digits: str) -> bool:
    """Check-digit rule of card numbers: from the right, every second digit counts double."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _iban_end(text: str, start: int) -> int:
    """End of the IBAN with right check digits at a place, or 0."""
    match = IBAN.match(text, start)
    for end in range(match.end() if match else 0, start + 14, -1):
        code = text[start:end].replace(" ", "")
        if text[end - 1] != " " and not text[end : end + 1].isalnum() and len(code) >= 15:
            if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1:
                return end
    return 0


def _identifier(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the identifier that a cue before ``at`` announces.

    Words may stand before it. It ends before the first group without a digit,
    unless it is an IBAN, whose groups can be letters.
    """
    if not (lead := ANNOUNCED.match(text, at)):
        return None
    start, end, place = -1, -1, lead.end()
    while group := GROUP.match(text, place):
        if DIGITS.search(group[0]):
            if start < 0:
                start = group.start()
                if end := _iban_end(text, start):
                    return start, end
            end = group.end()
        elif start >= 0 or group.end() - lead.end() > REACH:
            break
        place = group.end() + 1
        if text[group.end() : place] != " ":
            break
    if start < 0 or sum(c.isalnum() for c in text[lead.end() : end]) < 8 or sum(map(len, DIGITS.findall(text[start:end]))) < 6:
        return None
    return start, end


def _secret(text: str, at: int) -> tuple[int, int] | None:
    """Start and end of the password or key that a cue before ``at`` announces.

    It has at least 8 characters. Letters stand beside digits, or both cases are
    mixed, so that ordinary words aren't taken for one.
    """
    if not (match := SECRET.match(text, at)):
        return None
    value = match[match.lastindex]
    letters, capitals = sum(map(str.isalpha, value)), sum(map(str.isupper, value))
    mixed = 0 < letters and any(map(str.isdigit, value)) or 3 <= capitals < letters
    return match.span(match.lastindex) if len(value) >= 8 and mixed else None


def private_spans(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data in a text, in code points, sorted by start.

    Spans of one kind don't overlap. A candidate that fails its validation is
    passed over as a whole. A null or empty text has none.
    """
    text = text or ""
    found: list[tuple[str, int, int]] = []
    free = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    lower = text.lower()
    if len(lower) != len(text):  # places must stay the same
        lower = text.translate(ASCII_LOWER)
    for at, anchor in _anchors().iter(lower):
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                take("email", start, domain.end(), True)
        elif anchor == "+":
            if at >= free["phone"] and (match := PHONE.match(text, at)):
                take("phone", at, match.end(), 9 <= sum(map(len, DIGITS.findall(match[0]))) <= 15)
        elif anchor == "scheme":
            start = at - 2
            while start > free["address"] and text[start - 1].isalnum():
                start -= 1
            if start < at - 2 and (match := ADDRESS.match(text, at - 2)):
                take("address", start, match.end(), True)
        elif anchor in ("cue", "secret"):
            if at >= free["account"] and (span := anchor == "secret" and _secret(text, at + 1) or _identifier(text, at + 1)):
                take("account", *span, True)
        else:
            if at >= free["ip"]:
                if match := IP.match(text, at):
                    take("ip", at, match.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in match[0].split(".")))
                else:
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"]:
                if match := CARD.match(text, at):
                    digits = match[0].replace(" ", "").replace("-", "")
                    take("card", at, match.end(), 12 <= len(digits) <= 19 and luhn(digits))
                else:
                    free["card"] = at + 1
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask(text: str | None) -> str | None:
    """The text with every span of personal data replaced by its kind in brackets; overlapping
    spans become one, named for the first. A null text stays null."""
    if not text:
        return text
    out, done = [], 0
    for kind, start, end in private_spans(text):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*out, text[done:]])


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in private_spans(t)])


def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for part in texts:
        yield part.map(mask)


def find_private_data(text: Column) -> Column:
    """Personal data of a text column, as an array of kind, start and end; never null."""
    return F.pandas_udf(_spans, SPANS)(text.cast("string"))


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data masked in ``text``. All rows and columns stay."""
    return docs.withColumn("text", F.pandas_udf(_masked, "string")(F.col("text").cast("string")))
