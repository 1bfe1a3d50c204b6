"""Personal data in texts, expanded from anchors.

An Aho-Corasick automaton runs over each text once and finds what personal data
can't do without: at-signs, plus signs and digits, the schemes of web addresses,
and words that announce an account. At each anchor a small parser finds where the
value begins and ends and checks it. A parser never looks at a character twice
for its kind of data, so the time grows with the text, whatever it holds.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds of data that are found anywhere, by their form alone.
PLAIN_KINDS = ("email", "ip", "card", "phone")
#: Kinds that need a scheme or an announcing word.
CUED_KINDS = ("login", "account")
KINDS = PLAIN_KINDS + CUED_KINDS

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
ACCOUNT_CUES = ("iban", "account", "acct", "konto", "compte", "cuenta", "ssn", "social security")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/?#@\"'<>]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?(?:[/?#][^\s\"'<>]*[^\s\"'<>.,;:!?)])?")
#: What may stand between an announcing word and the account, such as " no.: ".
_LINK = re.compile(r"(?:[ \t]*(?:number|no|nr|num|id|is|ist)\b\.?)?[ \t]*[:#=]?[ \t]*", re.IGNORECASE)
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}")
_SOCIAL = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")


class Span(NamedTuple):
    """Where a value stands, in characters; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of those before."""
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def _iban_end(text: str, start: int) -> int | None:
    """Where the longest valid international account number that begins at ``start`` ends."""
    found = _IBAN.match(text, start)
    for end in range(found.end() if found else start, start + 14, -1):
        if text[end - 1] != " " and not text[end : end + 1].isalnum():
            plain = text[start:end].replace(" ", "")
            if int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1:
                return end
    return None


def _account_end(text: str, start: int) -> int | None:
    if end := _iban_end(text, start):
        return end
    if found := _SOCIAL.match(text, start):
        return found.end()
    found = _SPACED_DIGITS.match(text, start)
    return found.end() if found and 8 <= len(_digits(found[0])) <= 18 else None


def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for digit in "0123456789":
        anchors.add_word(digit, ("digit", 1))
    for sign, what in (("@", "at"), ("+", "plus")):
        anchors.add_word(sign, (what, 1))
    for what, words in (("scheme", SCHEMES), ("cue", ACCOUNT_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize(), word.title()}:
                anchors.add_word(form, (what, len(form)))
    anchors.make_automaton()
    return anchors


class PersonalDataFinder:
    """Finds the spans of one text after the other."""

    def __init__(self) -> None:
        self._anchors = _anchors()

    def find(self, text: str) -> list[Span]:
        """All spans, by start and then in the order of ``KINDS``."""
        found: list[Span] = []
        email = quad = card = phone = login = account = 0  # where each kind may go on
        for last, (what, length) in self._anchors.iter(text):
            at = last + 1 - length
            if what == "digit":
                if at >= quad:
                    if match := _QUAD.match(text, at):
                        if all(map(_small, match[0].split("."))):
                            found.append(Span("ip", at, match.end()))
                    quad = match.end() if match else _DIGITS.match(text, at).end()
                if at >= card and (match := _SPACED_DIGITS.match(text, at)):
                    card = match.end()
                    digits = _digits(match[0])
                    if 14 <= len(digits) <= 19 and passes_luhn(digits):
                        found.append(Span("card", at, card))
            elif what == "at":
                start = at
                while start > email and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at and (match := _DOMAIN.match(text, at + 1)):
                    email = match.end()
                    found.append(Span("email", start, email))
            elif what == "plus":
                if at >= phone and (match := _PHONE.match(text, at)):
                    phone = match.end()
                    if 10 <= len(_digits(match[0])) <= 15:
                        found.append(Span("phone", at, phone))
            elif what == "scheme":
                if at >= login and (match := _LOGIN.match(text, last + 1)):
                    login = match.end()
                    found.append(Span("login", at, login))
            elif at >= account and not text[at - 1 : at].isalpha():
                start = _LINK.match(text, last + 1).end()
                if start > last + 1 and (end := _account_end(text, start)):
                    account = end
                    found.append(Span("account", start, end))
        return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``kind, start, end``, for each row of ``doc_id, text``.

    Positions count characters from 0; ``end`` is exclusive. Spans of one kind
    never overlap, those of different kinds may. They come by start, then in the
    order of the kinds:

    * ``email``: an address with at least one dot in its domain.
    * ``ip``: four numbers of up to 255 with dots between.
    * ``card``: 14 to 19 digits, single spaces or hyphens between, with a valid check digit.
    * ``phone``: a plus sign and 10 to 15 digits, with spaces, dots, hyphens and brackets.
    * ``login``: a web address that names a user, as in ``https://user:secret@host.org/``.
    * ``account``: after a word like IBAN, account or SSN, a valid international
      account number or social security number, or 8 to 18 digits.

    NULL and empty texts have no spans. Repeated rows are returned each, and
    other columns are ignored. An empty table gives an empty one.
    """

    def run(batches):
        finder = PersonalDataFinder()
        span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            # One text at a time becomes a Python string.
            spans = [[s._asdict() for s in finder.find(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
