"""Find personal data: fixed patterns, and a semi-Markov conditional random field for the rest.

The field scores whole candidate segments of a text: their shape, length, digits, check digits,
and what stands beside them.  Dynamic programming over segments of bounded length then chooses
boundaries and kinds together, so a number is taken as one phone number rather than as parts of
two.  Only stretches with a digit or an ``@`` can hold an entity, and only those are decoded.

The model is trained here, by conditional likelihood, on invented entities set between invented
words; it needs no labelled text.  What the fixed patterns find always stays.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.llm.common import texts_of

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "account", "secret")
MAX_TOKENS = 16  # of one entity that the dynamic programming considers
MAX_CHARS = 200  # longer unbroken runs, such as access keys, are judged one by one

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")  # takes a whole run of digits either way, so time stays linear
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_REGION = re.compile(r"[0-9@](?:[^0-9@\n]{0,24}[0-9@])*")
_RUN = re.compile(r"[^\W_]++")
_TOKEN = re.compile(r"[^\W_]+|\s|[^\w\s]|_")
_WORD_BEFORE = re.compile(r"([^\W\d_]+)[\s\W]{0,4}$")
MARGIN = 64  # characters of context on either side of a region


def luhn(digits: str) -> bool:
    odd = sum(int(d) for d in digits[-1::-2])
    return (odd + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of everything the fixed patterns accept, by start and then kind."""
    found, at, end = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text) if m[1] and all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d):
                found.append((*m.span(), "card"))
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def _side(c: str) -> str:
    return "end" if not c else "alnum" if c.isalnum() else "space" if c.isspace() else c


def segment_features(text: str, start: int, end: int) -> list[str]:
    """What the field knows about one candidate segment."""
    s = text[start:end]
    digits = _digits(s)
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", "9", s))
    before = _WORD_BEFORE.search(text, max(0, start - 24), start)
    solid = s.isalnum()
    turns = sum(a.isdigit() != b.isdigit() for a, b in zip(s, s[1:])) if solid else 0
    parts = s.split(".")
    out = ["any", "shape " + shape[:24], f"digits {min(len(digits), 20)}", f"length {len(s).bit_length()}",
           "left " + _side(text[start - 1:start]), "right " + _side(text[end:end + 1]),
           "edges " + _side(s[0]) + " " + _side(s[-1]), "word " + (before[1].lower() if before else "")]
    if _side(text[start - 1:start]) in "._-+%@" or _side(text[end:end + 1]) in "-@_":
        out.append("cut")
    if end < len(text) - 1 and text[end] in ".-" and text[end + 1].isalnum():
        out.append("cut right")
    if solid and len(s) >= 16 and digits and len(digits) < len(s):
        out += ["long mixed", f"turns {min(turns, 12) // 3}"]
    if len(digits) == len(s.replace(" ", "").replace("-", "")) and 12 <= len(digits) <= 19:
        out.append("luhn" if luhn(digits) else "no luhn")
    if len(parts) == 4 and all(p.isdecimal() and len(p) < 4 for p in parts):
        out.append("octets" if all(int(p) <= 255 for p in parts) else "no octets")
    if "@" in s:
        out.append("address" if _DOMAIN.fullmatch(s.rpartition("@")[2]) and s[0] != "@" else "no address")
    return out


def candidates(text: str) -> tuple[list[int], list[tuple[int, int]]]:
    """Token bounds of a text, and the (first, last + 1) tokens of every segment that may be an entity."""
    bounds = [0, *(m.end() for m in _TOKEN.finditer(text))]
    tokens = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    first = [t.isalnum() or t in "+(" for t in tokens]
    letters = np.cumsum([0, *(any(c.isalpha() for c in t) for t in tokens)])
    spaces = np.cumsum([0, *(t.isspace() for t in tokens)])
    useful = np.cumsum([0, *(any(c in "0123456789@" for c in t) for t in tokens)])
    out = []
    for i, ok in enumerate(first):
        for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1 if ok else 0):
            if tokens[j - 1] == "\n" or bounds[j] - bounds[i] > MAX_CHARS or letters[j] > letters[i] and spaces[j] > spaces[i]:
                break  # only numbers are written with spaces
            if tokens[j - 1].isalnum() and useful[j] > useful[i] and bounds[j] - bounds[i] >= 7:
                out.append((i, j))
    return bounds, out


@dataclass(frozen=True)
class SegmentField:
    number: dict[str, int]  # of each feature
    weights: np.ndarray     # features x kinds

    def scores(self, features: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.number[f] for f in fs if f in self.number]].sum(axis=0) for fs in features])

    def decode(self, text: str) -> list[tuple[int, int, str]]:
        """The best segmentation's entities; text outside entities scores zero."""
        bounds, segments = candidates(text)
        if not segments:
            return []
        scores = self.scores([segment_features(text, bounds[i], bounds[j]) for i, j in segments])
        ending: dict[int, list[tuple[int, float, int]]] = {}
        for (i, j), s in zip(segments, scores):
            k = int(s.argmax())
            if s[k] > 0:
                ending.setdefault(j, []).append((i, float(s[k]), k))
        best, back = [0.0] * len(bounds), [None] * len(bounds)
        for j in range(1, len(bounds)):
            best[j] = best[j - 1]
            for i, s, k in ending.get(j, ()):
                if best[i] + s > best[j]:
                    best[j], back[j] = best[i] + s, (i, k)
        out, j = [], len(bounds) - 1
        while j:
            if back[j]:
                i, k = back[j]
                out.append((bounds[i], bounds[j], KINDS[k]))
                j = i
            else:
                j -= 1
        return out[::-1]


def invented_example(rng: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A line of invented words with invented entities and harmless numbers, and the entities' spans."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    letters = lambda n: "".join(rng.choice("aeinorstlé") for _ in range(n))
    word = lambda: letters(rng.randrange(1, 9)) + rng.choice(["", "", "", "", ",", ".", "!!", " |"])

    def card(valid: bool) -> str:
        body = digits(rng.choice([11, 12, 14, 15, 15, 15, 15, 18]))
        number = next(body + c for c in "0123456789" if luhn(body + c) == valid)
        return rng.choice([" ", "-"]).join(number[i:i + 4] for i in range(0, len(number), 4)) if rng.random() < 0.3 else number

    host = lambda: ".".join([letters(5) + rng.choice(["", digits(1)]), *([letters(7)] if rng.random() < 0.5 else []), rng.choice(["com", "org", "net", "de"])])
    entities: list[tuple[str | None, Callable[[], str]]] = [
        ("email", lambda: rng.choice([letters(6), letters(4) + "." + digits(2), letters(3) + "_" + letters(4)]) + "@" + host()),
        ("ip", lambda: ".".join(str(rng.randrange(256)) for _ in range(4))),
        ("card", lambda: card(True)), ("account", lambda: card(False)),
        ("phone", lambda: rng.choice([f"+{digits(1)} ({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(2)} {digits(3)} {digits(7)}",
                                      f"({digits(3)}) {digits(3)}-{digits(4)}", f"+{digits(11)}"])),
        ("secret", lambda: "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([32, 40, 40, 64])))),
        (None, lambda: rng.choice([f"{rng.randrange(1900, 2100)}", f"{digits(2)}.{digits(2)}.{rng.randrange(1900, 2100)}", f"{digits(1)}.{digits(1)}",
                                   f"{rng.randrange(1900, 2100)}-{digits(2)}-{digits(2)}", f"{digits(3)},{digits(3)}", f"{digits(2)}:{digits(2)}:{digits(2)}",
                                   f"{digits(8)}", f"{digits(1)}.{digits(2)}.{digits(1)}", f"{letters(5)}{digits(2)}", f"{digits(4)}/{digits(4)}",
                                   f"{digits(3)} {digits(3)}", f"@{letters(7)}", f"{300 + rng.randrange(600)}.{digits(3)}.{digits(3)}.{digits(3)}"]))]
    text, spans = "", []
    for _ in range(rng.randrange(1, 4)):
        text += "".join(word() + " " for _ in range(rng.randrange(4)))
        kind, make = rng.choice(entities)
        quote = '"' if kind == "secret" and rng.random() < 0.7 else ""
        text += (rng.choice(["token = ", "key: ", "password=", ""]) if kind == "secret" else "") + quote
        value = make()
        if kind:
            spans.append((len(text), len(text) + len(value), kind))
        text += value + quote + rng.choice(["", "", ".", ",", "%%%", " |"]) + " "
    return text + word(), spans


@lru_cache(maxsize=1)
def trained_field(examples: int = 900, epochs: int = 8, seed: int = 1) -> SegmentField:
    """Fit the field to invented examples by stochastic gradient steps on the conditional likelihood."""
    rng = random.Random(seed)
    data, number = [], {}
    for _ in range(examples):
        text, spans = invented_example(rng)
        bounds, segments = candidates(text)
        gold = {(a, b): KINDS.index(k) for a, b, k in spans}
        true = np.array([gold.get((bounds[i], bounds[j]), -1) for i, j in segments])
        features = [np.array([number.setdefault(f, len(number)) for f in segment_features(text, bounds[i], bounds[j])]) for i, j in segments]
        if segments:
            data.append((len(bounds), segments, features, true))
    weights, squares = np.zeros((len(number), len(KINDS))), np.full((len(number), len(KINDS)), 1e-6)
    for _ in range(epochs):
        rng.shuffle(data)
        for n, segments, features, true in data:
            scores = np.array([weights[f].sum(axis=0) for f in features])
            total = np.logaddexp.reduce(scores, axis=1)
            # the summed weight of all segmentations before and after each token bound
            before, after = np.zeros(n), np.zeros(n)
            ends, begins = [[] for _ in range(n)], [[] for _ in range(n)]
            for c, (i, j) in enumerate(segments):
                ends[j].append((i, total[c]))
                begins[i].append((j, total[c]))
            for j in range(1, n):
                before[j] = np.logaddexp.reduce([before[j - 1], *(before[i] + t for i, t in ends[j])]) if ends[j] else before[j - 1]
            for i in range(n - 2, -1, -1):
                after[i] = np.logaddexp.reduce([after[i + 1], *(after[j] + t for j, t in begins[i])]) if begins[i] else after[i + 1]
            i, j = np.array(segments).T
            slope = -np.exp((before[i] + after[j] - before[-1])[:, None] + scores)
            known = np.flatnonzero(true >= 0)
            slope[known, true[known]] += 1
            for c in np.flatnonzero(np.abs(slope).max(axis=1) > 1e-4):
                f = features[c]
                squares[f] += slope[c] ** 2
                weights[f] += 0.3 * slope[c] / np.sqrt(squares[f]) - 1e-5 * weights[f]
    return SegmentField(number, weights)


def long_runs(text: str, field: SegmentField) -> list[tuple[int, int, str]]:
    """Runs of more than MAX_CHARS letters and digits that the field takes for an entity."""
    if not any(len(w) > MAX_CHARS for w in text.split()):
        return []
    out = []
    for m in _RUN.finditer(text):
        if m.end() - m.start() > MAX_CHARS and "long mixed" in (features := segment_features(text, *m.span())):
            scores = field.scores([features])[0]
            if scores.max() > 0:
                out.append((*m.span(), KINDS[int(scores.argmax())]))
    return out


def find_spans(text: str, field: SegmentField) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, by pattern): the patterns' spans, and the field's where they touch none of those."""
    fixed = pattern_spans(text)
    out, taken, upto = [(*s, True) for s in fixed], sorted((a, b) for a, b, _ in fixed), 0
    at = 0  # the first of the fixed spans that may still touch
    for m in _REGION.finditer(text):
        # a region's context never reaches back into the one before
        a, b = max(upto, m.start() - MARGIN), min(len(text), m.end() + MARGIN)
        while b < len(text) and text[b].isalnum() and b - m.end() < MAX_CHARS:  # no word is cut
            b += 1
        for start, end, kind in field.decode(text[a:b]):
            start, end = start + a, end + a
            if start >= m.end() or end <= m.start():
                continue  # another region's
            while at < len(taken) and taken[at][1] <= start:
                at += 1
            if at == len(taken) or taken[at][0] >= end:
                out.append((start, end, kind, False))
            upto = max(upto, end)
        upto = max(upto, m.end())
    furthest = [0, *accumulate((b for _, b in taken), max)]  # end of the patterns' spans so far
    for start, end, kind in long_runs(text, field):
        # a key may hold what looks like a card by chance, but is no entity of its own within an address
        if furthest[bisect_right(taken, (start, len(text)))] < end:
            out.append((start, end, kind, False))
    return sorted(out, key=lambda s: (s[0], KINDS.index(s[2])))


SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"


def with_personal_data(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans) per document; positions count code points, ends are exclusive.

    A NULL or empty text has no spans; repeated rows and NULL ids are kept as they are.
    """
    shared = documents.sparkSession.sparkContext.broadcast(trained_field())
    rows = documents.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))
    schema = rows.select(id_col, F.lit(None).cast(SPANS).alias("spans")).schema
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [[{"kind": k, "start": s, "end": e, "by_pattern": p} for s, e, k, p in find_spans(t, shared.value)]
                     for t in texts_of(b.column(1))]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(found, span)], names=schema.names)

    return rows.mapInArrow(run, schema)
