"""Quality rules as weak supervision: each rule votes or abstains, and the votes are weighed.

No rule has to pass alone.  A rule votes for a text, against it, or not at all; expectation-
maximisation then estimates, from all texts and without labels, how often each rule is right
about good and about bad ones, and every text gets the probability that it is good.

Everything is a Spark expression.  Texts are read once, for their measures.  The estimation
works on the number of texts per combination of votes, at most 3^7 rows whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.session import staged

SPACE = r"\x20\x09-\x0D"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_ends", "n_capitals")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated(windows: Column) -> Column:
    """How many words lie in three-word windows (given by their hashes) that occur twice or more."""
    def starts(ordered: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ordered, i)["hash"] == x["hash"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"]))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    # each window adds the words up to the next one, three at most
    covered = lambda found: F.aggregate(F.transform(found, lambda at, i: F.least(F.coalesce(F.get(found, i + 1) - at, F.lit(3)), F.lit(3))),
                                        F.lit(0), lambda total, n: total + n)
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(_with(ordered, starts), covered))


def measures(text: Column) -> Column:
    """A struct of counts (MEASURES) over a whole text; NULL counts as empty.

    Words are runs without ASCII white space.  Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    pair = lambda hashes, others: F.zip_with(hashes, others, lambda a, b: F.xxhash64(a, b))
    windows = lambda w: _with(F.greatest(F.size(w) - 2, F.lit(0)), lambda n: pair(pair(F.slice(w, 1, n), F.slice(w, 2, n)), F.slice(w, 3, n)))
    of_words = _with(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
                                               _with(windows(w), _repeated).alias("repeated")))
    of_lines = _with(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("again")))
    counts = _with(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda m: F.struct(
        m["w"]["n"], m["w"]["chars"], F.regexp_count(text, F.lit("[#*$%&|<>]")), m["l"]["n"], m["l"]["again"], m["w"]["repeated"],
        F.regexp_count(text, F.lit(f"[.!?][{SPACE}]")), F.regexp_count(text, F.lit(r"\p{Lu}"))))
    return counts.cast("struct<" + ",".join(f"{m}:long" for m in MEASURES) + ">")


@dataclass(frozen=True)
class Rule:
    """Votes for a text whose ``share`` of ``whole`` lies in ``good``, against one outside ``fair``, and abstains between."""
    share: str
    whole: str | None
    good: tuple[float, float]
    fair: tuple[float, float]

    def vote(self) -> Column:
        whole = F.greatest(F.col(self.whole), F.lit(1)) if self.whole else F.lit(1)
        value = F.col(self.share) / whole
        return F.when(value.between(*self.good), 1).when(value.between(*self.fair), 0).otherwise(-1)


RULES = (
    Rule("n_words", None, (100, 100_000), (50, 1_000_000)),
    Rule("word_chars", "n_words", (3, 10), (2, 15)),            # letters per word
    Rule("n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    Rule("n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    Rule("n_repeat_words", "n_words", (0, 0.15), (0, 0.4)),
    Rule("n_ends", "n_words", (0.01, 0.3), (0.002, 0.5)),       # ends of sentences
    Rule("n_capitals", "word_chars", (0, 0.1), (0, 0.3)),
)


@dataclass(frozen=True)
class Votes:
    """The share of good texts, and how often each rule that votes does so for a good and for a bad text."""
    share: float
    good: list[float]
    bad: list[float]


# a good text hardly ever breaks a rule; a bad one breaks one of them
FIRST_GUESS = Votes(0.9, [0.999] * len(RULES), [1 - 1 / len(RULES)] * len(RULES))
GUESS_WEIGHT = 0.001  # of the first guess, as a share of all texts


def probability(votes: Column, share: Column, good: Column, bad: Column) -> Column:
    """That a text with these votes is good, when the rules vote independently; abstentions say nothing."""
    def chance(start: Column, rates: Column) -> Column:
        each = F.zip_with(votes, rates, lambda v, rate: F.when(v > 0, rate).when(v < 0, 1 - rate).otherwise(1.0))
        return F.aggregate(each, start, lambda product, x: product * x)

    return _with(chance(share, good), lambda g: g / (g + chance(1 - share, bad)))


def estimate(voted: DataFrame, guess: Votes = FIRST_GUESS, rounds: int = 50) -> Votes:
    """Expectation-maximisation over the column ``votes``, starting from ``guess``.

    Each round weighs every combination of votes by the probability that it is good, and counts
    anew how the rules vote.  The guess says which side is the good one, and keeps a small weight.
    """
    def total(rows: Column, value: Callable[[Column], Column]) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda sum_, x: sum_ + value(x))

    def mean(part: Column, whole: Column, first: Column) -> Column:
        return (part + F.col("extra") * first) / (whole + F.col("extra"))

    def rates(weighed: Column, side: str, first: list[float]) -> Column:
        votes = lambda i, signs: total(weighed, lambda x: F.when(F.get(x["votes"], i).isin(signs), x[side]).otherwise(0.0))
        return F.transform(F.array(*map(F.lit, first)), lambda g, i: mean(votes(i, [1]), votes(i, [1, -1]), g))

    def next_round(now: Column, _: Column) -> Column:
        weigh = lambda x: _with(probability(x["votes"], now["share"], now["good"], now["bad"]), lambda p: F.struct(
            x["votes"].alias("votes"), (x["texts"] * p).alias("good"), (x["texts"] * (1 - p)).alias("bad")))
        return _with(F.transform("patterns", weigh), lambda w: F.struct(
            mean(total(w, lambda x: x["good"]), F.col("texts"), F.lit(guess.share)).alias("share"),
            rates(w, "good", guess.good).alias("good"), rates(w, "bad", guess.bad).alias("bad")))

    counts = voted.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("texts"))
    # one row: at most 3^7 combinations
    whole = counts.agg(F.sort_array(F.collect_list(F.struct("votes", "texts"))).alias("patterns"), F.sum("texts").alias("texts"))
    start = F.struct(F.lit(guess.share).alias("share"), F.array(*map(F.lit, guess.good)).alias("good"), F.array(*map(F.lit, guess.bad)).alias("bad"))
    found = whole.where("texts > 0").withColumn("extra", F.col("texts") * GUESS_WEIGHT).select(
        F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, next_round).alias("v")).select("v.*").first()
    return Votes(*found) if found else guess


def judge(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """(id, measures, base_failed, votes, quality, kept) for every row of ``documents``.

    Texts of fewer than 50 words, or with more than half of their words in repeated windows,
    fail outright.  ``votes`` has 1, -1 or 0 (abstained) per rule and ``quality`` is the
    probability that the text is good, both learned from the texts that did not fail; these are
    kept from a quality of ``least``.

    Repeated rows and ids, and NULL ids, give a row each.  No rows give no rows.
    """
    counted = staged(documents.select(F.col(id_col).alias("id"), measures(F.col(text_col)).alias("m")), "text-measures")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    voted = counted.select("id", "m.*").withColumn("base_failed", failed).withColumn("votes", F.array(*[r.vote() for r in RULES]))
    found = estimate(voted.where(~F.col("base_failed")))
    rates = lambda values: F.array(*map(F.lit, values))
    return (voted.withColumn("quality", probability(F.col("votes"), F.lit(found.share), rates(found.good), rates(found.bad)))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).withColumnRenamed("id", id_col))
