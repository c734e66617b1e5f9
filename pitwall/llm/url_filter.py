"""URL filtering by explicit rules and by trust that flows over links between hosts.

Rules decide the pages they fit.  For the rest, hosts that rules allow as a whole
are trusted seeds, and hosts with blocked pages are distrusted ones as far as
their pages are blocked.  Trust follows links from the trusted seeds; distrust
follows them backwards, since who links to a bad host is suspect.  Both are
personalised PageRanks over host edges, taken as shares of the rank that all hosts
as seeds would give.  A host is blocked when distrust outweighs trust by a margin.
Links and blocked pages count as shares of a host's pages, so verdicts do not
depend on how much of a site was crawled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import small
from pitwall.llm.html_text import host_of
from pitwall.llm.tables import scratch_table, stored

# Share of a host's rank that follows links; the rest returns to the seeds.
DAMPING = 0.85
# Ranks have settled when a few more rounds add less than this share of their sum.
TOLERANCE = 0.001
ROUNDS_STORED = 4
# A host is blocked when its distrust less its trust, each from 0 to 1, exceeds this.
BLOCK_ABOVE = 0.4


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def path_of(url: str) -> Column:
    """What follows the host of a URL column, up to its query or fragment; empty where there is no host part."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The name and verdict of the longest rule that fits; null if none does."""
    by_length = sorted(rules, key=lambda r: (-len(r.name), r.name))
    none = F.lit(None).cast("struct<name: string, verdict: string>")
    if not by_length:
        return none
    return F.coalesce(*(
        F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in by_length
    ), none)


_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*[\"']?\s*(?:https?:)?//([^/?#\"'\s>]+)", re.I)


def host_edges(pages: DataFrame) -> DataFrame:
    """(src, dst, weight): links between hosts, by the share of the source's pages that hold them.

    A host and its parent domain also vouch for each other, as if every page held
    that link, since they are usually run together.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            found = [sorted({x.lower() for x in _LINK.findall(page.as_py() or "")}) for page in batch.column("html")]
            yield pa.record_batch([batch.column("host"), pa.array(found, pa.list_(pa.string()))], ["host", "links"])

    rows = pages.select(host_of("url").alias("host"), "html")
    links = rows.mapInArrow(linked, "host string, links array<string>").select(F.col("host").alias("src"), F.explode("links").alias("dst"))
    sizes = rows.groupBy(F.col("host").alias("src")).agg(F.count("*").alias("pages"))
    links = links.groupBy("src", "dst").agg(F.count("*").alias("n")).join(sizes, "src")
    parent = F.regexp_extract("src", r"^[^.]+\.(.+\..+)$", 1)
    family = sizes.select("src", parent.alias("dst"), F.lit(1.0).alias("weight"))
    return (
        links.select("src", "dst", (F.col("n") / F.col("pages")).alias("weight")).unionByName(family)
        .unionByName(family.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
        .where("src <> dst AND src <> '' AND dst <> ''").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def personalised_rank(edges: DataFrame, seeds: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Visits of walks that start at the seeds and follow ``edges``, for every host they reach.

    ``seeds`` has one row per host, and per walk a column with the host's weight as
    its start; the result has the same columns.  Every round joins ranks with edges
    and sums them by target with map-side partial sums.  Ranks only grow, so their
    sums tell when they have settled; each further round adds at most ``DAMPING`` of
    the one before.  They are stored every few rounds, so a lost executor repeats little.
    """
    walks = [c for c in seeds.columns if c != "host"]
    out = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    steps = stored(edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("total") * DAMPING).alias("share")))
    start = stored(seeds.select("host", *((F.col(w) * (1 - DAMPING)).alias(w) for w in walks)))
    ranks, last, before = start, None, [0.0] * len(walks)
    while True:
        for _ in range(ROUNDS_STORED):
            moved = ranks.join(steps, ranks["host"] == steps["src"]).select(
                F.col("dst").alias("host"), *((F.col(w) * F.col("share")).alias(w) for w in walks))
            ranks = moved.union(start).groupBy("host").agg(*(F.sum(w).alias(w) for w in walks))
        table = scratch_table(ranks)
        ranks = table.rows
        if last:
            last.remove()
        last = table
        now = [x or 0.0 for x in ranks.agg(*(F.sum(w) for w in walks)).first()]
        if all(b - a <= tolerance * b for a, b in zip(before, now, strict=True)):
            return ranks
        before = now


def host_verdicts(pages: DataFrame, rules: list[Rule], block_above: float = BLOCK_ABOVE) -> DataFrame:
    """(host, trust, distrust, verdict) of every host; hosts without links are judged by their own pages."""
    edges = stored(host_edges(pages))
    rule = matched_rule(rules, host_of("url"), path_of("url"))
    blocked = F.avg(F.coalesce(rule["verdict"] == "block", F.lit(False)).cast("double"))
    sites = pages.groupBy(host_of("url").alias("host")).agg(blocked.alias("blocked"))
    whole = matched_rule([r for r in rules if r.path == "/"], F.col("host"), F.lit("/"))
    allowed = F.when(whole["verdict"] == "allow", 1 - F.col("blocked")).otherwise(0.0)
    sites = stored(sites.withColumn("allowed", allowed).withColumn("any", F.lit(1.0)))
    # Trust and distrust walk over copies of the hosts of their own, so that one set of rounds serves both.
    own = lambda mark, column: F.concat(F.lit(mark), F.col(column))
    both = edges.select(own(">", "src").alias("src"), own(">", "dst").alias("dst"), "weight").union(
        edges.select(own("<", "dst"), own("<", "src"), "weight"))
    seeds = sites.select(own(">", "host").alias("host"), F.col("allowed").alias("seed"), "any").union(
        sites.select(own("<", "host"), "blocked", "any"))
    shares = personalised_rank(both, seeds).select(
        F.substring("host", 1, 1).alias("mark"), F.expr("substring(host, 2)").alias("host"), (F.col("seed") / F.col("any")).alias("share"))
    shares = shares.groupBy("host").agg(
        F.max(F.when(F.col("mark") == ">", F.col("share"))).alias("trust"), F.max(F.when(F.col("mark") == "<", F.col("share"))).alias("distrust"))
    ranked = sites.select("host").join(shares, "host")
    outweighed = F.col("distrust") - F.col("trust") > block_above
    return ranked.withColumn("verdict", F.when(outweighed, "block").otherwise("allow"))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """(page_id, host, path, rule, verdict) of every page: the longest fitting rule's verdict, else its host's.

    URLs that are null or have no ``://`` have an empty host and path and are
    judged like a host that no link reaches.  Repeated rows each get a row; all of
    them count as pages of their host.
    """
    verdicts = stored(host_verdicts(pages, rules)).select("host", F.col("verdict").alias("by_links"))
    rows = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path"))
    rows = rows.withColumn("fit", matched_rule(rules, F.col("host"), F.col("path"))).join(verdicts, "host", "left")
    return rows.select(
        "page_id", "host", "path", F.col("fit.name").alias("rule"),
        F.coalesce("fit.verdict", "by_links", F.lit("allow")).alias("verdict"),
    )
