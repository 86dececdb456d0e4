"""URL filter: rules on hosts and paths, and trust that spreads over links between hosts.

Where no rule speaks, the link graph does.  Trust flows from hosts that the
rules allow to the hosts they link to (personalised PageRank); distrust flows
from blocked hosts back to those that link to them.  A host is blocked where
distrust outweighs trust.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusflow.llm.tables import materialize


class Rule(NamedTuple):
    """A host with the start of a path, such as ``example.net/en/``; it covers all subdomains."""

    place: str
    verdict: str


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))
DAMPING = 0.85
#: Scores have settled once no host's rises by more than this share in a round.
SETTLED = 0.001
#: Rounds between two looks at the scores.
STRETCH = 4

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(rules: tuple[Rule, ...], host: Column, path: Column) -> Column:
    """The longest rule that fits, as a struct of ``place`` and ``verdict``; NULL if none does."""
    found = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.place)):
        domain, slash, start = rule.place.partition("/")
        fits = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(rule.place).alias("place"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``source, target`` between different hosts, from the pages' anchors."""
    links = pages.select(host_of(F.col("url")).alias("source"), F.explode(
        F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), 1))).alias("target"))
    return (links.select("source", F.translate("target", _UPPER, _LOWER).alias("target"))
            .where("source != '' AND source != target").distinct())


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``links`` has ``source, target``, ``seeds`` has ``host, trusted, blocked``
    (starting weights).  Returns ``host, trust, distrust`` for linked hosts:
    what links bring them, without their own starting weight.  Rounds go on
    until they reach no further host and the scores have settled, however far
    hosts lie from every seed.  A host with very many links only ever adds up
    its neighbours' shares.
    """
    both = links.select(F.lit(True).alias("trusting"), F.col("source").alias("host"), F.col("target").alias("to")).union(
        links.select(F.lit(False), F.col("target"), F.col("source")))
    out = both.join(both.groupBy("trusting", "host").agg((DAMPING / F.count("*")).alias("share")), ["trusting", "host"])
    # A step without share leads from each host to itself and keeps what has arrived there.
    stay = both.select("trusting", "host").union(both.select("trusting", "to")).distinct()
    steps = materialize(out.union(stay.select("trusting", "host", F.col("host").alias("to"), F.lit(None).cast("double"))))
    start = seeds.select(F.lit(True).alias("trusting"), "host", F.col("trusted").cast("double").alias("new")).union(
        seeds.select(F.lit(False), "host", F.col("blocked").cast("double"))).where("new > 0")
    scores = materialize(start.select("trusting", "host", ((1 - DAMPING) * F.col("new")).alias("new"), F.lit(0.0).alias("score")))
    moved = F.coalesce(F.col("new") * F.col("share"), F.lit(0.0))
    reached, moving = 0, not (steps.isEmpty() or scores.isEmpty())
    while moving:
        for _ in range(STRETCH):
            scores = steps.join(scores, ["trusting", "host"]).select(
                "trusting", F.col("to").alias("host"), moved.alias("new"),
                (moved + F.when(F.col("share").isNull(), F.col("score")).otherwise(0.0)).alias("score")).groupBy(
                "trusting", "host").agg(F.sum("new").alias("new"), F.sum("score").alias("score"))
        scores = materialize(scores)
        found, rising = scores.agg(F.count_if(F.col("score") > 0), F.count_if(F.col("new") > SETTLED * F.col("score"))).first()
        reached, moving = found, found > reached or rising > 0
    return scores.groupBy("host").agg(
        F.sum(F.when(F.col("trusting"), F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(F.col("trusting"), 0.0).otherwise(F.col("score"))).alias("distrust"))


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, tolerance: float = 1.0) -> DataFrame:
    """Allow or block every page.

    ``pages`` has ``page_id, url, html``.  Returns ``page_id, host, path,
    rule, verdict, trust, distrust``.  The longest fitting rule decides;
    without one, a page is blocked if its host's distrust exceeds
    ``tolerance`` times its trust.  Both start from every host with the share
    of its pages that rules allow or block, and count where links bring them:
    a rule for some of a host's pages doesn't judge its others.  A NULL url,
    or one without ``://``, has an empty host and path and is allowed.
    """
    found = match_rule(rules, F.col("host"), F.col("path"))
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).withColumn(
        "found", found)
    seeds = judged.where("host != ''").groupBy("host").agg(
        F.avg(F.when(F.col("found.verdict") == "allow", 1).otherwise(0)).alias("trusted"),
        F.avg(F.when(F.col("found.verdict") == "block", 1).otherwise(0)).alias("blocked"))
    scores = spread(host_links(pages), seeds)
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", F.col("found.place").alias("rule"),
        F.coalesce(F.col("found.verdict"), F.when(distrust > tolerance * trust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
