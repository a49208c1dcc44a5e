"""Personal data: the fixed patterns against plain regular expressions, the field on held-out examples.

Every name, number and address here is made up for the tests.
"""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shopwindow.llm import pii_segments
from shopwindow.llm.pii_segments import find_spans, invented_example, pattern_spans, trained_field

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _plain_spans(text):
    out = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], list(PLAIN).index(s[2])))


PIECES = ["a", "B.c", "@", ".", "-", "x-y.org", "+1", " ", "(017) ", "555-7713", "4111 1111 1111 1111", "4111111111111111", "10.0.0.255",
          "256.1.1.1", "0012", "7", "٣", "é", "\n", "+", "%"]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == _plain_spans(text)
    assert [s[:3] for s in find_spans(text, trained_field()) if s[3]] == pattern_spans(text)


def test_field_finds_held_out_entities():
    field, rng, hits, found, true = trained_field(), random.Random(2024), 0, 0, 0
    for _ in range(400):
        text, spans = invented_example(rng)
        got = field.decode(text)
        hits, found, true = hits + len(set(got) & set(spans)), found + len(got), true + len(spans)
    assert hits / found > 0.97 and hits / true > 0.97


def test_whole_documents_with_odd_rows(spark):
    late = "x " * 200_000 + 'token = "0123456789abcdef0123456789abcdef01234567" mail me.1@mail.example.org'
    rows = [(1, None, "a"), (2, "", "a"), (3, late, "a"), (3, late, "a"), (None, "In 2024 version 4.0 sold 300 units", "a"), (4, "7" * 100_000, "a"),
            (5, "a" * 100_000 + "@", "a")]
    df = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = sorted(((r.doc_id or 0, [(s.kind, s.start) for s in r.spans]) for r in pii_segments.with_personal_data(df).collect()))
    at = [("secret", late.index("0123")), ("email", late.index("me.1"))]
    assert got == [(0, []), (1, []), (2, []), (3, at), (3, at), (4, []), (5, [])]
    assert pii_segments.with_personal_data(df.limit(0)).count() == 0


def test_entities_of_any_length_are_found():
    rng, field = random.Random(5), trained_field()
    for n in (64, 201, 400, 5000):
        key = "".join(rng.choice("0123456789abcdef") for _ in range(n))
        text = f'set token = "{key}" and {"word" * 80} then {"7" * 300}'
        assert [s for s in find_spans(text, field) if not s[3]] == [(13, 13 + n, "secret", False)], n
    address = "a1b2c3d4" * 40 + "@example.org"
    assert find_spans(address, field) == [(0, len(address), "email", True)]


def test_decoding_equals_trying_every_segmentation():
    field, rng, tried = trained_field(), random.Random(77), 0

    def best(scored, at):
        """The highest total of segments that begin at ``at`` or later and don't overlap."""
        return max([0.0, *(s + best(scored, j) for (i, j), s in scored.items() if i >= at)])

    while tried < 60:
        text = invented_example(rng)[0][:30]
        bounds, segments = pii_segments.candidates(text)
        if not 0 < len(segments) <= 60:
            continue
        scores = {(i, j): field.scores([pii_segments.segment_features(text, bounds[i], bounds[j])])[0] for i, j in segments}
        found = sum(scores[bounds.index(a), bounds.index(b)][pii_segments.KINDS.index(k)] for a, b, k in field.decode(text))
        worth = {s: float(v.max()) for s, v in scores.items() if v.max() > 0}
        assert abs(found - best(worth, 0)) < 1e-9
        tried += 1
