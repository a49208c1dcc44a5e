"""Mix sources to target weights by repeating documents a Poisson number of times.

A source whose target share is ``w`` of ``total`` rows and that has ``n`` documents gets the
rate ``w * total / n``.  Each document's count is the inverse of the Poisson distribution with
that rate at a point hashed from its id and a seed: no state, no random generator, the same
answer on every run and after every lost executor.  A large rate is split into several draws per
document, whose sum has the same distribution, so no table of probabilities grows with the rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwindow.session import staged

LARGEST_DRAW = 1000.0  # mean of one draw


def source_rates(documents: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                 epochs: float = 1.0, source_col: str = "source") -> DataFrame:
    """(source, documents, share, rate, draws, cdf) per source; ``cdf[k]`` = P(count <= k) for each of the ``draws``.

    ``weights`` are the target shares (normalised; sources not named get none).  Without them
    a source's share is proportional to its document count to the power ``exponent``, which
    evens out large and small sources.  ``epochs`` is the expected output per input row.
    """
    sizes = documents.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weight = F.pow("documents", F.lit(exponent))
    else:
        named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(named, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    sizes = staged(sizes.withColumn("weight", weight), "source-sizes")
    weights_sum, rows = sizes.agg(F.sum("weight"), F.sum("documents")).first()
    share = F.col("weight") / weights_sum if weights_sum else F.lit(0.0)
    rates = sizes.withColumn("share", share).withColumn("rate", F.col("share") * (rows or 0) * epochs / F.col("documents"))
    # P(k) = P(k-1) * rate / k, in logarithms so that large rates do not underflow; the last
    # count lies 12 standard deviations out, beyond the resolution of the hashed point
    rates = rates.withColumn("draws", F.greatest(F.ceil(F.col("rate") / LARGEST_DRAW), F.lit(1)).cast("int"))
    mean = F.col("rate") / F.col("draws")
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    zero = F.struct((-mean).alias("log_p"), F.array(F.exp(-mean)).alias("cdf"))

    def add(state, k):
        log_p = state["log_p"] + F.ln(mean) - F.ln(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(
            state["cdf"], F.array(F.element_at(state["cdf"], -1) + F.exp(log_p))).alias("cdf"))

    cdf = F.when(F.col("rate") > 0, F.aggregate(F.sequence(F.lit(1), last), zero, add, lambda s: s["cdf"])).otherwise(
        F.array(F.lit(1.0)))
    return rates.select("source", "documents", "share", "rate", "draws", cdf.alias("cdf"))


def mix(documents: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7, epochs: float = 1.0,
        seed: int = 17, id_col: str = "doc_id", source_col: str = "source", place_col: str | None = None) -> DataFrame:
    """The documents' own columns, each row repeated its Poisson count, globally shuffled.

    With ``place_col`` each copy also gets its place in the shuffled order, a hash of its id and
    number, for later steps to sort by.  A NULL source is a source of its own.  Rows that repeat an id are drawn together.  The
    rates are written before the join, so the planner broadcasts them only when their measured
    size allows it.
    """
    rates = staged(source_rates(documents, weights, exponent, epochs, source_col), "source-rates")
    own = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    point = lambda *more: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(f"row.{id_col}"), *more), 11) * F.lit(2.0 ** -53)
    count = lambda at: F.size(F.filter("cdf", lambda c: c <= at))
    further = F.aggregate(F.transform(F.sequence(F.lit(2), F.col("draws")), lambda i: point(i)), F.lit(0), lambda n, at: n + count(at))
    drawn = (own.join(rates.select("source", "draws", "cdf"), F.col(f"row.{source_col}").eqNullSafe(F.col("source")))
             .withColumn("point", point())
             .withColumn("copies", count(F.col("point")) + F.when(F.col("draws") > 1, further).otherwise(0))
             .where("copies > 0")
             .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")))
    place = F.xxhash64(F.lit(seed + 1), F.col(f"row.{id_col}"), F.col("copy"))
    return drawn.withColumn("place", place).repartition("place").sortWithinPartitions("place").select(
        "row.*", *([F.col("place").alias(place_col)] if place_col else []))
