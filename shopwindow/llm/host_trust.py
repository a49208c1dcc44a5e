"""Allow or block pages by rules, and elsewhere by what their host links to and is linked from.

Links between pages are summed to links between hosts.  Trust starts at hosts with allowed
pages and follows the links; distrust starts at hosts with blocked pages and runs against
them, because a host that links to bad ones is suspect.  Both are personalised PageRanks and
are compared with the rank that would arrive if every page were a seed: the quotients are the
shares of trusted and of blocked pages in the host's neighbourhood.  A host passes
on what arrives only for its pages without a rule, and nothing straight back to where it came
from; its own pages count only where they raise a quotient.  So a host cannot hide its
neighbours behind many pages without a rule, nor a blocked one itself behind what it links to.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwindow.session import staged

LINK = r"""(?i)\bhref\s*+=\s*+["']?(?:https?:)?//([^/?#"'<>\s]+)"""


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str     # with all its subdomains
    path: str     # what the path must start with


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split_url(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL; both are empty for NULL or without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    return _lower(host), F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)


def first_rule(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """(rule as text, its verdict) of the longest rule that fits, else NULL; rules are a short list."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return name, verdict


def host_links(pages: DataFrame) -> DataFrame:
    """(source, target, links) between different hosts, from columns host and html.

    A host also counts as linked once to its parent domain, and back, when that has pages too:
    relative links and shared menus tie the hosts of one site together.
    """
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), 1)).alias("target"))
    hosts = pages.where("host <> ''").select("host").distinct()
    parents = hosts.select("host", F.regexp_extract("host", r"^[^.]*\.(.+)$", 1).alias("parent")).join(
        hosts.select(F.col("host").alias("parent")), "parent")
    both = F.explode(F.array(F.struct(F.col("host").alias("source"), F.col("parent").alias("target")),
                             F.struct(F.col("parent").alias("source"), F.col("host").alias("target")))).alias("e")
    return (found.withColumn("target", _lower(F.col("target"))).unionByName(parents.select(both).select("e.*"))
            .where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").alias("links")))


def propagate(hosts: DataFrame, links: DataFrame, damping: float = 0.8, iterations: int = 12) -> DataFrame:
    """(host, trust, distrust) from hosts (host, pages, allowed, blocked) and links between them.

    Hosts that are only linked to take part with no pages of their own.  The rank on its way is a
    row per pair of linked hosts; it is written in each iteration, because the next one reads it twice.
    """
    leaving = links.groupBy("source").agg(F.sum("links").alias("leaving"))
    arriving = links.groupBy("target").agg(F.sum("links").alias("arriving"))
    shares = links.join(leaving, "source").join(arriving, "target")
    # each link once in its direction, for trust, and once against it, for distrust
    pairs = shares.select(F.col("source").alias("host"), F.col("target").alias("to"),
                          (F.col("links") / F.col("leaving")).alias("ahead"), F.lit(0.0).alias("back")).unionByName(
        shares.select(F.col("target").alias("host"), F.col("source").alias("to"), F.lit(0.0).alias("ahead"),
                      (F.col("links") / F.col("arriving")).alias("back"))).groupBy("host", "to").agg(
        F.sum("ahead").alias("ahead"), F.sum("back").alias("back"))
    unruled = 1 - F.coalesce(F.try_divide(F.col("allowed") + F.col("blocked"), F.col("pages")), F.lit(0.0))
    steps = staged(pairs.join(hosts, "host", "left").na.fill(0, ["pages", "allowed", "blocked"]).withColumn("unruled", unruled), "host-steps")
    # rank, its seed column, and the direction in which it moves
    kinds = (("ahead_all", "pages", "ahead"), ("ahead_good", "allowed", "ahead"), ("back_all", "pages", "back"), ("back_bad", "blocked", "back"))
    sent = staged(steps.select("host", "to", *[(F.col(way) * F.col(seed)).alias(name) for name, seed, way in kinds]), "host-ranks")
    arrived = lambda: sent.groupBy(F.col("to").alias("host")).agg(*[F.sum(name).alias(f"{name}_in") for name, _, _ in kinds])
    for _ in range(iterations - 1):
        returned = sent.select(F.col("to").alias("host"), F.col("host").alias("to"), *[name for name, _, _ in kinds])
        sent = staged(steps.join(returned, ["host", "to"]).join(arrived(), "host").select("host", "to", *[
            (F.col(way) * (F.col(seed) + damping * F.col("unruled") * F.greatest(F.col(f"{name}_in") - F.col(name), F.lit(0.0)))).alias(name)
            for name, seed, way in kinds]), "host-ranks")

    def share(part: str, seed: str, whole: str) -> Column:
        part, whole = (damping * F.coalesce(f"{c}_in", F.lit(0.0)) for c in (part, whole))
        return F.greatest(F.try_divide(part, whole), F.try_divide(part + F.col(seed), whole + F.col("pages")), F.lit(0.0))

    return hosts.join(arrived(), "host", "left").select(
        "host", share("ahead_good", "allowed", "ahead_all").alias("trust"), share("back_bad", "blocked", "back_all").alias("distrust"))


def judge_pages(pages: DataFrame, rules: Sequence[Rule], threshold: float = 0.5, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, trust, distrust) per page.

    Where no rule fits, a page is blocked when its host's distrust exceeds both ``threshold``
    and its trust.  Pages without a host have no neighbourhood and are allowed.
    """
    host, path = split_url(F.col(url_col))
    split = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(html_col).alias("html"))
    rule, verdict = first_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumn("rule", rule).withColumn("ruled", verdict)
    hosts = ruled.where("host <> ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("ruled") == "allow").alias("allowed"), F.count_if(F.col("ruled") == "block").alias("blocked"))
    found = staged(propagate(hosts, staged(host_links(split), "host-links")), "host-trust")
    by_host = F.when((F.col("distrust") > threshold) & (F.col("distrust") > F.col("trust")), "block").otherwise("allow")
    return ruled.drop("html").join(found, "host", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "trust", "distrust")
