"""Block and allow rules for web pages, carried over to the other addresses of a page.

A page may answer under several addresses: a redirect or a canonical link in its
HTML names another one, and scheme, fragment, tracking parameters and a closing
slash don't change what is served. Rules judge addresses. Addresses that lead to
each other form a group, found as connected components, and a page that no rule
fits takes its group's verdict: allow if a rule allows any address of the group,
else block if a rule blocks one, else allow.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalstat.llm.components import connected_components

TRACKING = r"(?<=[?&])(utm_[^&=]*|gclid|fbclid)(=[^&]*)?(&|$)"
#: Tags that may name another address of a page, what marks those that do, and the address within such a tag.
#: A tag is read once to its end or to where the next one opens, however many are left open.
TAG = r"(?i)<(?:link|meta)\b[^<>]*+>"
ALIAS_MARK = r"(?i)^<link\b.*\brel\s*=\s*[\"']?canonical\b|^<meta\b.*\bhttp-equiv\s*=\s*[\"']?refresh\b"
ALIAS_URL = r"(?i)\b(?:href\s*=\s*|url\s*=\s*)[\"']?\s*([^\"'>\s]+)"


class UrlRule(NamedTuple):
    """A verdict for ``host`` and its subdomains where the path starts with ``path``."""

    allow: bool
    host: str
    path: str = "/"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """``(rule, allow)`` of the longest rule that fits; of two equally long ones, the allowing. Else null."""
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), not r.allow))
    fits = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow")),
        )
        for r in ordered
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def address(url: Column) -> Column:
    """One spelling for the addresses that a server answers alike; null without a host part."""
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "^", "?")
    query = F.regexp_replace(F.regexp_replace(query, TRACKING, ""), "[?&]$", "")
    path = F.regexp_replace(url_path(url), "/+$", "")
    return F.when(url_host(url) != "", F.concat(url_host(url), path, query))


def linked_url(link: Column, url: Column) -> Column:
    """The full address of a link found on the page ``url``."""
    root = F.concat(F.lit("http://"), url_host(url))
    folder = F.regexp_replace(url_path(url), "[^/]*$", "")
    return (
        F.when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.startswith("/"), F.concat(root, link))
        .otherwise(F.concat(root, F.when(folder == "", "/").otherwise(folder), link))
    )


def judge_pages(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``, one row for each row of ``pages``.

    Reads ``page_id``, ``url`` and ``html``; null HTML names no other address, and a
    page whose url is null or has no host part is allowed. Repeated rows are
    judged alike. ``rules`` is a short list, kept in the plan as one expression.
    """
    url = F.col("url")
    judged = pages.select(
        "page_id",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        address(url).alias("address"),
        fitting_rule(url_host(url), url_path(url), rules).alias("own"),
    )
    tags = F.explode(F.regexp_extract_all("html", F.lit(TAG), F.lit(0)))
    found = pages.select("url", tags.alias("tag")).where(F.regexp_replace("tag", r"\s", " ").rlike(ALIAS_MARK)).select("url", F.regexp_extract("tag", ALIAS_URL, 1).alias("link"))
    found = found.where("link != ''").select(address(url).alias("address"), linked_url(F.col("link"), url).alias("target"))
    target = F.col("target")
    links = found.select(
        "address", address(target).alias("other"), fitting_rule(url_host(target), url_path(target), rules).alias("own")
    )
    groups = connected_components(links.select("address", "other")).withColumnRenamed("node", "address")

    ruled = judged.select("address", "own.allow").union(links.select("other", "own.allow")).where("allow IS NOT NULL")
    ruled = ruled.groupBy("address").agg(F.max("allow").alias("allow"))
    group = F.coalesce("component", "address").alias("group")
    verdicts = ruled.join(groups, "address", "left").groupBy(group).agg(F.max("allow").alias("group_allow"))
    grouped = judged.join(groups, "address", "left").withColumn("group", group)
    allow = F.coalesce("own.allow", "group_allow", F.lit(True))
    return grouped.join(verdicts, "group", "left").select(
        "page_id", "host", "path", "own.rule", F.when(allow, "allow").otherwise("block").alias("verdict")
    )
