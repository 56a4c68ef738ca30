"""URL filtering that follows redirects and canonical links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, table
from ledgerline.llm.components import connected_components

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_host(url: str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that covers a URL: its host or a domain above it, and the start of its path."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, start = rule.partition("/")
        covers = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start)
        found = F.when(covers, F.lit(rule)).otherwise(found)
    return found


def page_address(url: str) -> Column:
    """One spelling for the addresses of a page: no scheme, fragment, closing slash, ``.html`` or tracking parameters.

    Null for a url without a host, which names no page that others could share.
    """
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\A.*?://[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(query, r"(?i)(?<=[?&])(?:utm_[a-z]+|gclid|fbclid)(?:=[^&]*)?(?:&|\z)", "")
    host = F.nullif(url_host(url), F.lit(""))
    return F.concat(host, F.regexp_replace(url_path(url), r"(\.html?)?/*\z", ""), F.regexp_replace(query, r"[?&]+\z", ""))


def resolved(target: Column, url: str) -> Column:
    """The whole address of a link target on the page ``url``, without a fragment."""
    target = F.regexp_replace(target, r"(?s)#.*", "")
    path, query = F.regexp_extract(target, r"(?s)\A[^?]*", 0), F.regexp_extract(target, r"(?s)\?.*", 0)
    folder = F.regexp_replace(url_path(url), r"[^/]*\z", "")
    path = (
        F.when(path == "", url_path(url)).when(path.startswith("/"), path)
        .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path))
    )
    # "." stays in a folder and ".." leaves it; the empty part before the first slash always stays.
    parts = F.aggregate(
        F.split(F.regexp_replace(path, r"(/\.\.?)\z", "$1/"), "/"), F.array().cast("array<string>"),
        lambda kept, x: F.when(x == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1)))).when(x == ".", kept)
        .otherwise(F.concat(kept, F.array(x))),
    )
    return (
        F.when(target.rlike(r"(?i)\A[a-z][a-z0-9+.-]*:"), target).when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target != "", F.concat(F.lit("http://"), url_host(url), F.array_join(parts, "/"), query))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """(a, b): the address of each page and those that it redirects to or names as canonical.

    Reads ``<link rel=canonical>``, ``<meta http-equiv=refresh>`` and ``og:url`` tags; targets may be
    relative to the page.
    """
    tags = F.regexp_extract_all("html", F.lit(r"(?is)<(?:link|meta)\s[^>]*(?:canonical|refresh|og:url)[^>]*>"), F.lit(0))
    tag = F.col("tag")
    target = (
        F.when(tag.rlike(r"""(?is)\A<link\s.*?\brel\s*=\s*(?:["'][^"']*\b)?canonical\b"""),
               F.regexp_extract(tag, r"""(?is)\shref\s*=\s*["']?\s*([^\s"'>]+)""", 1))
        .when(tag.rlike(r"""(?is)\A<meta\s.*?\bhttp-equiv\s*=\s*["']?\s*refresh\b"""),
              F.regexp_extract(tag, r"""(?is)\scontent\s*=\s*["']?\s*[\d.]+\s*[;,\s]\s*(?:url\s*=\s*["']?\s*)?([^\s"'>]+)""", 1))
        .when(tag.rlike(r"""(?is)\A<meta\s.*?\b(?:property|name)\s*=\s*["']?\s*og:url\b"""),
              F.regexp_extract(tag, r"""(?is)\scontent\s*=\s*["']?\s*([^\s"'>]+)""", 1))
    )
    found = pages.where(F.col("html").isNotNull() & F.col("url").isNotNull()).select("url", F.explode(tags).alias("tag"))
    found = found.select("url", F.regexp_replace(target, "&amp;", "&").alias("to"))
    return found.select("url", resolved(F.col("to"), "url").alias("target")).where("target LIKE '%://%'").select(
        page_address("url").alias("a"), page_address("target").alias("b"), "target"
    ).where("a <> b")


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None, name: str = "url_rules") -> DataFrame:
    """Allow or block every page by the rules, carried over to its aliases.

    ``pages`` has page_id, url and html. A page's own longest rule decides. Without one,
    pages that redirect to each other or share a canonical address form a group, found as
    connected components: an allowed address in the group allows it, else a blocked one
    blocks it, else it is allowed. Returns page_id, host, path, rule and verdict; a null
    url has an empty host and path and is allowed.
    """
    rules = RULES if rules is None else rules
    verdict = F.lit(None).cast("string")
    for rule, decision in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(decision)).otherwise(verdict)
    judged = pages.select("page_id", "url", url_host("url").alias("host"), url_path("url").alias("path"))
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("own", verdict)
    links = stored(alias_links(pages), name)
    answer = ["page_id", "host", "path", "rule"]
    if links.isEmpty():
        return judged.select(*answer, F.coalesce("own", F.lit("allow")).alias("verdict"))
    groups = stored(connected_components(links.select("a", "b"), name), name)
    # Every address in a group counts with its own rule, whether or not its page was fetched.
    seen = judged.select(page_address("url").alias("node"), "own").where("own IS NOT NULL")
    named = links.select(F.col("b").alias("node"), "target").select(
        "node", matching_rule(url_host("target"), url_path("target"), rules).alias("rule")
    ).select("node", verdict.alias("own")).where("own IS NOT NULL")
    decided = seen.union(named).distinct().join(groups, "node").groupBy("component").agg(F.min("own").alias("carried"))
    carried = groups.join(decided, "component").select("node", "carried")
    open_ = judged.withColumn("node", F.when(F.col("own").isNull(), page_address("url")))
    return open_.join(carried, "node", "left").select(*answer, F.coalesce("own", "carried", F.lit("allow")).alias("verdict"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return judge_urls(table(spark, data_dir, "pages").select("page_id", "url", "html"), name="judge_pages")
