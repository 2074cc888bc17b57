"""Blocking web pages by address, whatever other addresses they answer to.

A page that redirects to a blocked page, or names one as its canonical
address, is the same page under another name. Such links form a graph; its
connected components carry a block to all aliases, unless a rule allows one.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .stored import stored

#: Where a page names canonical addresses or sends its reader on; the address is the first group.
LINKS = [
    r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*\bhref=["']?([^"'\s>]+)""",
    r"""(?i)<link\b[^>]*\bhref=["']?([^"'\s>]+)[^>]*\brel=["']?canonical\b""",
    r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta\b[^>]*\burl\s*=\s*["']?([^"'\s>]+)[^>]*\bhttp-equiv=["']?refresh\b""",
]


class Rule(NamedTuple):
    """``allow`` or ``block`` a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; allowing goes first between equals."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.verdict == "allow")):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _plain_path(url: Column) -> Column:
    """The path that an address means, without dot segments."""
    path = path_of(url)
    steps = F.aggregate(
        F.split(path, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == ".", done)
        .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.contains("/."), F.array_join(steps, "/")).otherwise(path)


def _address(url: Column) -> Column:
    """One name for all spellings of an address: no scheme, fragment, dot segments or closing slash."""
    query = F.regexp_extract(url, r"^(?s:.*?)://[^?#]*(\?[^#]+)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(_plain_path(url), "/+$", ""), F.when(query != "?", query).otherwise("")))


def _resolved(target: Column, page: Column) -> Column:
    """The whole address that ``target`` means on a page; null if it is none, as with ``mailto:``."""
    site = F.regexp_extract(page, r"^((?s:.*?)://[^/?#]*)", 1)
    folder = F.regexp_extract(path_of(page), r"^((?s:.*)/)", 1)
    return (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(page), target))
        .when(~target.startswith("#"), F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )


def filter_urls(
    pages: DataFrame, rules: list[Rule], *, redirects: DataFrame | None = None, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Decide for every page whether to ``allow`` or ``block`` it.

    ``rules`` is a policy written by hand (tens or hundreds of rules), which
    becomes part of the query. The longest rule that fits a page decides. A
    page without one is blocked when it is connected, over canonical links,
    refreshes and known ``redirects(from_url, to_url)``, with a blocked
    address and with no allowed one. All others are allowed. All links of a
    page count, relative ones from its own address. Addresses that differ in
    their query are different pages.

    Returns one row per row of ``pages``: ``id_col``, ``host``, ``path``,
    ``rule`` (or null) and ``verdict``. A null address, or one without
    ``://``, has an empty host and path and is linked with nothing, whatever
    its page says.
    """
    url, html = F.col("url"), F.col("html")
    found = [F.coalesce(F.regexp_extract_all(html, F.lit(pattern), F.lit(1)), F.array().cast("array<string>")) for pattern in LINKS]
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    judged = stored(
        source.select("id", "url", host_of(url).alias("host"), path_of(url).alias("path"), F.concat(*found).alias("targets"))
        .withColumn("address", _address(url))
        .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)),
        "judged",
    )
    # Inside an attribute, the & of a query is written as &amp;.
    links = judged.where("host <> '' AND size(targets) > 0").select("url", F.explode("targets").alias("to")).withColumn("to", F.regexp_replace("to", "&amp;", "&"))
    if redirects is not None:
        links = links.union(redirects.select("from_url", "to_url"))
    links = links.select("url", _resolved(F.col("to"), url).alias("to"))
    aliases = connected_components(links.select(_address(url).alias("a"), _address(F.col("to")).alias("b")).where("a <> b"))
    # Rules are matched with each address as it is written, as a closing slash can decide whether one fits.
    ruled = (
        links.select(F.explode(F.array("url", "to")).alias("url"))
        .select(_address(url).alias("id"), matching_rule(host_of(url), _plain_path(url), rules)["verdict"].alias("verdict"))
        .where("verdict IS NOT NULL").distinct()
    )
    spread = aliases.join(ruled, "id").groupBy("component").agg(F.min("verdict").alias("inherited")).where("inherited = 'block'")
    blocked = aliases.join(spread, "component").select(F.col("id").alias("address"), "inherited")
    return judged.join(blocked, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "found.rule", F.coalesce("found.verdict", "inherited", F.lit("allow")).alias("verdict")
    )
