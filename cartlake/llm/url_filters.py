"""URL block and allow rules that follow redirects and canonical links.

A rule covers a host with its subdomains, below a path; the longest rule that
fits an address decides.  Pages also say which addresses are the same: by a
canonical link, or by a redirect to another address.  Connected components over
those links form groups of aliases, and an address without a rule of its own
takes its group's decision.  An explicit allow in the group outweighs a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.components import connected_components
from cartlake.llm.storage import corpus_table


@dataclass(frozen=True)
class Rule:
    """Verdict for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)"""
           r"""[^>]*\bcontent\s*=\s*["']?\s*[0-9.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"'\s>]+)""")


def host_of(url: Column) -> Column:
    """What follows ``://``, up to the path, query or fragment, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """Host, path and query: pages that differ in the query alone are different pages."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1), F.lit(""))
    return F.concat(host_of(url), rest)


def decide(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits, else NULL.

    Between rules of one length the one that allows decides.  ``rules`` is a
    list kept by hand: every address is held against each.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict != "allow"))
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ranked]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def resolve(target: Column, url: Column) -> Column:
    """``target`` as an absolute address, seen from the page ``url``."""
    scheme = F.regexp_extract(url, r"(?s)^(.*?):", 1)
    site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    directory = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/(?:[^?#]*/)?)", 1)
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
            .when(target.startswith("/"), F.concat(site, target))
            .when(target.rlike(r"^([?#]|[A-Za-z][A-Za-z0-9+.-]*:)"), F.lit(None))
            .otherwise(F.concat(site, F.when(directory == "", "/").otherwise(directory), target)))


def alias_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(src, dst): addresses, as host, path and query, that a page declares to be the same."""
    url = F.col(url_col)
    found = pages.select(url.alias("url"), F.explode(F.array(
        F.regexp_extract(html_col, CANONICAL, 1), F.regexp_extract(html_col, REFRESH, 1))).alias("target"))
    linked = found.where("target != '' AND url IS NOT NULL").withColumn("to", resolve(F.col("target"), F.col("url")))
    return linked.select(address_of(F.col("url")).alias("src"), address_of(F.col("to")).alias("dst")) \
        .where("src != '' AND dst != '' AND src != dst").distinct()


def group_verdicts(links: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(address, group_verdict) for addresses whose aliases have a rule."""
    groups = connected_components(links)
    host = F.regexp_extract("node", r"(?s)^([^/?]*)", 1)
    path = F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1)
    ruled = groups.withColumn("own", decide(host, path, rules)["verdict"])
    # "allow" sorts before "block", so the least verdict is an allow if there is one.
    verdicts = ruled.groupBy("component").agg(F.min("own").alias("group_verdict")).where("group_verdict IS NOT NULL")
    return groups.join(verdicts, "component").select(F.col("node").alias("address"), "group_verdict")


def judge_pages(pages: DataFrame, rules: Sequence[Rule], links: DataFrame | None = None,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by``.

    ``decided_by`` is "rule", "alias" (a rule that holds for an alias) or
    "default": an address that no rule reaches is allowed.  ``links`` may add
    (src, dst) addresses, such as redirects that a crawler followed.  A NULL
    url or one without ``://`` has an empty host and path and is allowed; NULL
    html declares no alias; repeated rows are judged alike.
    """
    declared = alias_links(pages, url_col, html_col)
    if links is not None:
        declared = declared.unionByName(links.select("src", "dst"))
    aliases = group_verdicts(declared, rules)
    url = F.col(url_col)
    own = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("seen_as")) \
        .withColumn("own", decide(F.col("host"), F.col("path"), rules))
    judged = own.join(aliases, F.col("seen_as") == F.col("address"), "left")
    return judged.select(
        id_col, "host", "path", F.col("own.rule").alias("rule"),
        F.coalesce("own.verdict", "group_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("own").isNotNull(), "rule").when(F.col("group_verdict").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standing rules on every crawled page."""
    return judge_pages(corpus_table(spark, folder, "pages"), RULES)
