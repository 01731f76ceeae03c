"""Allow and block decisions for urls, which also reach the aliases of a blocked url.

Two addresses are aliases when a redirect or a canonical link leads from one to
the other, or when they differ only in scheme, in a ``www.`` or ``m.`` host prefix, or in
how the same page is spelled (closing slash, ``.html``, query, fragment).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.shared import LOWER, UPPER, saved

# A link element with rel=canonical, and a meta element that refreshes to another address; the address is group 1.
CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\bcontent\s*=\s*["']?[^"'>]*?url\s*=\s*["']?([^"'\s>]+)"""


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(link: Column, base: Column) -> Column:
    """The address that ``link`` has on the page at ``base``, without query and fragment if it is relative; NULL if ``base`` is no address."""
    root = F.regexp_extract(base, r"(?s)^(.*?://[^/?#]*)", 1)
    part = F.regexp_extract(link, r"(?s)^([^?#]*)", 1)
    folder = F.concat(F.lit("/"), F.regexp_replace(url_path(base), r"(?s)^/|[^/]*$", ""))
    path = F.when(part == "", url_path(base)).when(part.startswith("/"), part).otherwise(F.concat(folder, part))
    steps = F.aggregate(F.split(F.regexp_replace(path, "^/", ""), "/"), F.array().cast("array<string>"), lambda done, x: F.when(
        x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(x == ".", done).otherwise(F.concat(done, F.array(x))))
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), link).when(link.startswith("//"), F.concat(F.lit("http:"), link)).when(
        root != "", F.concat(root, F.lit("/"), F.array_join(steps, "/")))


def _page(url: Column) -> Column:
    """One spelling for all addresses of a page; NULL for what is no address."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    return F.when(host != "", F.concat(host, F.regexp_replace(url_path(url), r"(?s)(\.html?|/+)$", "")))


def _ruled(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(host, path, rule, action)``: the longest rule that fits each distinct host and path.

    A host is looked up under each of its parent domains, so the rules are joined by equality however many there are.
    """
    places = pages.select("host", "path").distinct()
    labels = F.split("host", r"\.")
    parents = places.withColumn("domain", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))))
    known = rules.select(F.translate("host", UPPER, LOWER).alias("domain"), F.coalesce("path", F.lit("")).alias("start"), "action").where(
        "domain is not null and action in ('allow', 'block')").distinct()
    fits = parents.join(known, "domain").where(F.expr("startswith(path, start)"))
    rule = F.concat("domain", "start")
    # The longest wins, then the one for the longer host, then allow.
    size = F.struct(F.length(rule), F.length("domain"), F.col("action") == "allow", rule.alias("rule"), "action")
    return fits.groupBy("host", "path").agg(F.max(size).alias("best")).select("host", "path", "best.rule", "best.action")


def judge_urls(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict, via)`` for every row of ``pages(page_id, url, html)``.

    ``rules(host, path, action)`` hold for a host with all its subdomains and paths
    that start with theirs; the longest that fits decides.  A url without a rule is
    blocked if one of its aliases is blocked by a rule and none is allowed by one,
    so an explicit allow takes precedence; otherwise it is allowed.  ``via`` tells which
    held: ``rule``, ``alias`` or ``default``.  ``redirects(source, target)`` adds redirects seen
    by a crawler to the links found in ``html``, which may be relative to the page's url.  A NULL url, or one without
    ``://``, has an empty host and path and no aliases.
    """
    html = F.coalesce("html", F.lit(""))
    links = F.filter(F.array(F.regexp_extract(html, CANONICAL, 1), F.regexp_extract(html, REFRESH, 1)), lambda x: x != "")
    links = F.transform(links, lambda x: resolved(x, F.col("url")))
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        _page(F.col("url")).alias("page"), links.alias("links"))
    rows = saved(rows, "urls")
    ruled = saved(_ruled(rows, rules), "ruled")
    edges = rows.select("page", F.explode("links").alias("link")).select("page", _page(F.col("link")).alias("other"))
    if redirects is not None:
        source, target = redirects.columns[:2]
        edges = edges.union(redirects.select(_page(F.col(source)), _page(F.col(target))))
    groups = connected_components(edges.distinct()).toDF("_page", "_group")
    judged = saved(rows.drop("links").join(ruled, ["host", "path"], "left").join(groups, F.col("page") == F.col("_page"), "left").select(
        "page_id", "host", "path", "rule", "action", F.coalesce("_group", "page").alias("group")), "judged")
    blocked = judged.where("action is not null").groupBy(F.col("group").alias("_group")).agg(
        F.min("action").alias("least")).where("least = 'block'").select("_group", F.lit("block").alias("spread"))
    return judged.join(blocked, F.col("group") == F.col("_group"), "left").select(
        "page_id", "host", "path", "rule", F.coalesce("action", "spread", F.lit("allow")).alias("verdict"),
        F.when(F.col("action").isNotNull(), "rule").when(F.col("spread").isNotNull(), "alias").otherwise("default").alias("via"))
