"""Allow or block pages by the rules for their address, and block what leads to a blocked page."""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrisk.llm.components import components


class UrlRule(NamedTuple):
    """``verdict`` for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, A-Z lowered; empty without it."""
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def declared_aliases(pages: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` from pages to the addresses they name as canonical or refresh to."""
    link = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    to = F.explode(
        F.array(
            F.regexp_extract(link, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
            F.regexp_extract(refresh, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
        )
    )
    found = pages.select("url", to.alias("to")).where("to != ''")
    site = F.regexp_extract("url", r"(?s)^.*?://[^/?#]*", 0)
    return found.select(F.col("url").alias("a"), F.when(F.col("to").startswith("/"), F.concat(site, "to")).otherwise(F.col("to")).alias("b"))


def judge_urls(pages: DataFrame, redirects: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """Every page with ``host``, ``path``, ``rule`` and ``verdict``.

    Addresses joined by redirects (``a``, ``b``) or by what pages declare
    (canonical links, refreshes) are aliases. A page with a rule follows it, so an allowed
    page stays allowed; any other is blocked if one of its aliases is, whether or not
    that address has a page here. Null addresses have no aliases and are allowed. Repeated
    pages are judged alike; columns named as a result give way.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "component")
    links = redirects.select("a", "b").union(declared_aliases(pages))
    stars = components(links)
    rule_of = lambda url: matching_rule(host_of(url), path_of(url), rules)
    named = stars.select("node", "component").union(stars.select("component", "component").distinct())
    blocked = named.where(rule_of(F.col("node"))["verdict"] == "block").select("component").distinct()
    aliases = named.join(blocked, "component", "left_semi").select(F.col("node").alias("url"), F.lit(True).alias("by_alias"))
    matched = pages.withColumn("found", rule_of(F.col("url"))).join(aliases, "url", "left")
    other = F.when(F.col("by_alias"), "block").otherwise("allow")
    return matched.select(
        *[f"`{c}`" for c in pages.columns],
        host_of(F.col("url")).alias("host"),
        path_of(F.col("url")).alias("path"),
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", other).alias("verdict"),
    )
