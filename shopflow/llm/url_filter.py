"""Allowing and blocking pages by host and path, and by what their addresses lead to.

Rules decide the pages they fit.  The others follow their aliases: redirects and canonical links join
addresses into groups, a blocked address blocks its group, and an explicitly allowed one lifts that.
Groups are connected components, found with joins and aggregates over the links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.components import components
from shopflow.llm.scratch import Scratch

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def host(url: str | Column) -> Column:
    """Lower-case host of an address; empty for null and without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, _ADDRESS, 1), _UPPER, _LOWER), F.lit(""))


def path(url: str | Column) -> Column:
    """Path of an address without query and fragment; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, _ADDRESS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct of ``rule`` (host and path) and ``verdict`` of the longest rule that fits, or null.

    Of rules of one length the first listed wins.  ``rules`` is a short list, part of the plan."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in reversed(sorted(rules, key=lambda r: -len(r.host + r.path))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def judge(pages: DataFrame, links: DataFrame, rules: list[Rule], scratch: Scratch, id_col: str = "page_id",
          url_col: str = "url", default: str = "allow") -> DataFrame:
    """Verdict for every page: ``page_id, host, path, rule, verdict, source``.

    ``links(url, target)`` are redirects and canonical links, from any address to any other; nulls take
    no part.  ``source`` says what decided: ``rule``, ``alias`` or ``default``.  A page whose address is null or
    repeated is judged like any other; an address outside ``pages`` counts by its rule too.
    """
    groups = components(links.select(F.col("url").alias("a"), F.col("target").alias("b")), scratch, "aliases")
    known = matching_rule(host("node"), path("node"), rules)["verdict"]
    votes = (groups.groupBy("component").agg(F.max(known == "allow").alias("allowed"), F.max(known == "block").alias("blocked")))
    decided = (groups.join(votes, "component")
               .select(F.col("node").alias("address"),
                       F.when(F.col("allowed"), F.lit("allow")).when(F.col("blocked"), F.lit("block")).alias("alias"))
               .where("alias is not null"))
    parts = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("address"),
                         host(url_col).alias("host"), path(url_col).alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    return (parts.join(decided, "address", "left")
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", "alias", F.lit(default)).alias("verdict"),
                    F.when(F.col("found").isNotNull(), F.lit("rule")).when(F.col("alias").isNotNull(), F.lit("alias"))
                    .otherwise(F.lit("default")).alias("source")))
