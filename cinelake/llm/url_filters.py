"""URLs judged by rules on hosts and paths, and by the links between hosts where no rule speaks.

Hosts whose pages the rules allow are trusted, hosts whose pages they block are not.
Trust follows links to the hosts they point to (personalised PageRank); distrust
follows them backwards, to the hosts that link to blocked ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved

DAMPING = 0.85
#: Distrust must exceed trust by the score of a host without links, half of whose pages are blocked.
THRESHOLD = (1 - DAMPING) / 2
#: Propagation ends when no host's score moves by more than this.
TOLERANCE = 1e-4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """Applies to ``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits; null if none does."""
    fitting = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    ]
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame) -> DataFrame:
    """``source, target, n``: pages of one host with an absolute link to another host."""
    linked = F.transform(F.regexp_extract_all("html", F.lit(r"""(?i)\shref\s*=\s*["']?(https?://[^"'\s>]+)"""), F.lit(1)), url_host)
    links = pages.select(F.col("host").alias("source"), F.explode(F.array_distinct(linked)).alias("target"))
    return links.where("source <> '' and target <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("n"))


def propagated(seeds: DataFrame, links: DataFrame) -> DataFrame:
    """``host, trust, distrust`` from ``seeds`` (same columns, 0 to 1) after both have followed the links.

    A host gets (1 - DAMPING) of its own seed. To that comes DAMPING of the trust that hosts linking to it hand
    on in proportion to their links, and of the mean distrust of the hosts that it links to itself, however
    many others do so too.
    """
    start = seeds.select("host", *((F.col(c) * (1 - DAMPING)).alias(c) for c in ("trust", "distrust")))
    if links.isEmpty():
        return start
    shares = links.join(links.groupBy("source").agg(F.sum("n").alias("all")), "source")
    share = F.col("n") / F.col("all") * DAMPING
    flows = saved(
        shares.select(F.col("source").alias("host"), F.col("target").alias("next"), share.alias("trust_share"), F.lit(0.0).alias("distrust_share")).union(
            shares.select(F.col("target").alias("host"), F.col("source").alias("next"), F.lit(0.0), share)
        ),
        "host-flows",
    )
    hosts = flows.select("host").union(flows.select("next")).union(seeds.select("host")).distinct().join(start, "host", "left").fillna(0.0)
    start = now = saved(hosts, "host-seeds")
    moved = 1.0
    while moved > TOLERANCE:
        handed = flows.join(now, "host").groupBy(F.col("next").alias("host"))
        handed = handed.agg(F.sum(F.col("trust") * F.col("trust_share")).alias("t"), F.sum(F.col("distrust") * F.col("distrust_share")).alias("d"))
        now = start.join(handed, "host", "left").fillna(0.0).select("host", (F.col("trust") + F.col("t")).alias("trust"), (F.col("distrust") + F.col("d")).alias("distrust"))
        before, now = start if moved == 1.0 else before_next, saved(now, "host-scores")
        before_next = now
        moved = before.alias("a").join(now.alias("b"), "host").agg(F.max(F.greatest(F.abs(F.expr("a.trust - b.trust")), F.abs(F.expr("a.distrust - b.distrust"))))).first()[0]
    return now


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    The longest rule that fits decides. Without one, the page is blocked if its host's
    distrust exceeds its trust by :data:`THRESHOLD`, and allowed otherwise. A URL that is
    null or has no ``://`` has an empty host and path, and is allowed. Pages without HTML
    have no links. Repeated rows are judged alike; other columns are ignored.
    """
    pages = pages.select(F.col(id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"), F.col(html).alias("html"))
    judged = pages.select("page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("match"))
    shares = {"trust": "allow", "distrust": "block"}
    seeds = judged.where("host <> ''").groupBy("host").agg(*(F.avg(F.when(F.col("match.verdict") == v, 1.0).otherwise(0.0)).alias(c) for c, v in shares.items()))
    scores = propagated(seeds, saved(host_links(pages), "host-links"))
    blocked = scores.where(F.col("distrust") - F.col("trust") >= THRESHOLD).select("host", F.lit("block").alias("by_links"))
    found = judged.join(blocked, "host", "left")
    return found.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", "by_links", F.lit("allow")).alias("verdict"))
