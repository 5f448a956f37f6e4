"""Allow and block rules for URLs, carried over to aliases of blocked pages.

A rule names a host and a path prefix.  A URL that a rule fits takes that
rule's verdict.  Any other URL is blocked if it leads to a blocked one, or a
blocked one to it, over redirects and canonical links in any number of steps:
connected components over those edges, without which a mirror of a blocked
page would slip through.  An explicit allow rule always beats a block that
only arrives through an alias.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.text import ascii_lower
from ledgerline.sources.sinks import stage

CANONICAL = (r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)"
             r"[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)")
REFRESH = (r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)"
           r"[^>]*\bcontent\s*=\s*[\"'][^\"'>]*\burl\s*=\s*[\"']?([^\"'\s>]+)")


@dataclass(frozen=True)
class Rule:
    """``verdict`` ("allow" or "block") for a host, its subdomains and a path prefix."""
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case; '' without one."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end; '' for NULL or without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_for(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, verdict) of the longest rule that fits, else NULL.  Of two rules for the
    same host and path, or of equal length, one that allows wins."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.verdict == "allow", r.text)):
        fits = (((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path))
        chosen = F.when(fits, F.struct(F.lit(rule.text).alias("rule"),
                                       F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def address(url: Column) -> Column:
    """One address for the spellings of a URL that sites redirect to each other:
    http and https, ``www.``, default ports, a closing ``/`` or ``index.html``,
    ``utm_`` parameters and fragments.  NULL without a host."""
    host = F.regexp_replace(url_host(url), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(url_path(url), r"/(index\.html?)?$", "")
    query = F.regexp_extract(url, r"^[^#?]*\?([^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, r"(^|&)utm_[^&]*", ""), "^&", "")
    return F.when(host != "", F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query))
                                       .otherwise("")))


def _without_dots(url: Column) -> Column:
    """``url`` with the steps ``.`` and ``..`` of its path taken."""
    path = url_path(url)
    steps = F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), lambda done, step: (
        F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step)))))
    walked = F.concat(F.regexp_extract(url, "^([^/?#]*://[^/?#]*)", 1), F.array_join(steps, "/"),
                      F.regexp_extract(url, "^[^?#]*(.*)$", 1))
    return F.when(path.rlike(r"/\.\.?(/|$)"), walked).otherwise(url)


def resolve(base: Column, link: Column) -> Column:
    """The absolute URL that ``link`` names on the page ``base``, as browsers read it."""
    origin = F.regexp_extract(base, "^([^/?#]*://[^/?#]*)", 1)
    folder = F.regexp_replace(url_path(base), "[^/]*$", "")
    return _without_dots(
            F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(base, "^([^/?#]*:)", 1), link))
            .when(link.startswith("/"), F.concat(origin, link))
            .when(link.rlike("^[?#]"), F.concat(origin, url_path(base), link))
            .otherwise(F.concat(origin, F.when(folder == "", "/").otherwise(folder), link)))


def page_links(html: Column) -> Column:
    """Targets of a page's canonical link and of its redirect, without the missing ones."""
    found = F.array(*[F.regexp_extract(html, pattern, 1) for pattern in (CANONICAL, REFRESH)])
    return F.filter(found, lambda link: link != "")


def judge(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url_column: str = "url",
          html_column: str = "html") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` (NULL if none fits) and ``verdict``.

    A NULL or malformed URL has an empty host and path, fits no rule and is
    allowed.  NULL html holds no links.  Repeated pages are judged alike; an
    empty table gives no row.
    """
    url = F.col(url_column)
    rows = pages.select(F.col(id_column).alias("_id"), url.alias("_url"), url_host(url).alias("host"),
                        url_path(url).alias("path"), address(url).alias("address"),
                        F.transform(page_links(F.col(html_column)),
                                    lambda link: resolve(url, link)).alias("links"))
    rows = stage(rows.withColumn("ruling", rule_for(F.col("host"), F.col("path"), rules)), "url_rulings")

    targets = rows.select("address", F.explode("links").alias("link"))
    targets = targets.select("address", address(F.col("link")).alias("target"),
                             rule_for(url_host(F.col("link")), url_path(F.col("link")), rules).alias("ruling"))
    aliases = stage(connected_components(targets, "address", "target", "url_aliases"), "url_groups")

    blocked = (rows.select("address", "ruling").unionByName(
        targets.select(F.col("target").alias("address"), "ruling"))
        .filter(F.col("ruling.verdict") == "block").select("address").distinct())
    group = F.coalesce("component", "address")
    blocked = stage(blocked.join(aliases, F.col("address") == F.col("node"), "left")
                    .select(group.alias("group")).distinct().withColumn("blocked", F.lit(True)), "url_blocked")
    judged = (rows.join(aliases, F.col("address") == F.col("node"), "left").withColumn("group", group)
              .join(blocked, "group", "left"))
    inherited = F.when(F.col("blocked"), "block").otherwise("allow")
    return judged.select(F.col("_id").alias(id_column), "host", "path", F.col("ruling.rule").alias("rule"),
                         F.coalesce("ruling.verdict", inherited).alias("verdict"))
