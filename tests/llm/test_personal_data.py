"""Personal data found from anchors equals what plain patterns find. All addresses and numbers are made up for the tests."""

import random
import re

import pytest

from marketlens.llm.personal_data import PersonalDataFinder, Span, find_personal_data, passes_luhn
from tests.llm.texts import documents, frame


def plain(text):
    """Leftmost matches of each kind's pattern; those that fail their check are dropped."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (p, ok)) in enumerate(rules.items()) for m in re.finditer(p, text or "") if ok(m[0])]
    return [Span(kind, start, end) for start, _, kind, end in sorted(found)]


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def noise(rng, length):
    pieces = ["@", ".", "+", " ", "-", "(", ")", "0", "1", "25", "255", "256", "a", "b.c", "é", "@x.", "4539578763621486", "+1 ", "1.2.3.4", "\n"]
    return "".join(rng.choice(pieces) for _ in range(length))


def test_spans_equal_those_of_plain_patterns():
    rng, finder = random.Random(3), PersonalDataFinder()
    for length in [0, 1, 2, 5, 20, 60] * 300:
        text = noise(rng, length)
        assert finder.find(text) == plain(text), text


def test_check_digits():
    assert all(passes_luhn(s) == luhn(s) for s in ("4539578763621486", "4539578763621487", "79927398713", "0", "18"))


@pytest.mark.parametrize(
    ("text", "kind", "value"),
    [
        ("see https://ann:pw1@files.example.org/a?b=c.", "login", "https://ann:pw1@files.example.org/a?b=c"),
        ("see https://example.org/@ann", "login", None),
        ("IBAN: DE89 3704 0044 0532 0130 00 AND MORE", "account", "DE89 3704 0044 0532 0130 00"),
        ("iban DE88 3704 0044 0532 0130 00", "account", None),
        ("Account no. 0012-3456-78 was", "account", "0012-3456-78"),
        ("on account of 1234567890", "account", None),
        ("SSN 078-05-1120", "account", "078-05-1120"),
        ("accounts 12345678", "account", None),
    ],
)
def test_announced_values(text, kind, value):
    assert [text[s.start : s.end] for s in PersonalDataFinder().find(text) if s.kind == kind] == ([value] if value else [])


def test_long_runs_take_time_in_proportion():
    finder = PersonalDataFinder()
    for piece in ("1", "1.", "a", "@", "+", "+1(", "1 ", "a@", "iban ", "http://"):
        assert finder.find(piece * 200_000) == [] or piece in ("1.",)


def test_each_row_has_its_spans(spark):
    rows = documents() + [(1_000, None), (1_000, "write to é ann@example.org or +44 (20) 7946-0958"), (1_001, "10.0.0.255 " * 3)]
    found = find_personal_data(frame(spark, rows)).collect()
    expected = [(i, [tuple(s) for s in plain(text)]) for i, text in rows]
    assert sorted((r[0], [tuple(s) for s in r[1]]) for r in found) == sorted(expected)
    assert find_personal_data(frame(spark, [])).count() == 0
