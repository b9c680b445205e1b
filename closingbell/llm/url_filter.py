"""Allow and block decisions for web pages, carried over to their aliases.

Rules name a host and the start of a path.  A page that no rule fits takes
the decision of the pages it is the same as: redirects and canonical links
connect URLs, and every connected group shares its decisions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.store import saved, sized

#: (host, start of the path, decision)
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


_BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:"
_NAMED = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&apos;": "'"}


def unescaped(text: Column) -> Column:
    """HTML text with its numeric and its common named escapes decoded, once."""

    def decoded(part: Column) -> Column:
        escape = F.regexp_extract(part, "^&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[a-z]+);", 0)
        rest = part.substr(F.length(escape) + 1, F.length(part))
        digits = F.regexp_extract(escape, "([0-9A-Fa-f]+);", 1)
        code = F.when(F.lower(escape).startswith("&#x"), F.conv(digits, 16, 10)).when(escape.startswith("&#"), digits).cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        # UTF-32 holds a character's number in four bytes.
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
        for name, plain in _NAMED.items():
            char = F.when(escape == name, plain).otherwise(char)
        return F.coalesce(F.concat(char, rest), part)

    return F.array_join(F.transform(F.split(text, "(?=&)"), decoded), "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def resolved(target: Column, url: Column) -> Column:
    """The absolute form of a link's target on the page ``url``."""
    full = _once(F.struct(target.alias("target"), url.alias("url")), lambda x: _joined(x.target, x.url))
    return _once(full, lambda x: F.when(path_of(x).rlike(r"/\.\.?(/|$)"), _without_dots(x)).otherwise(x))


def _joined(target: Column, url: Column) -> Column:
    origin, path = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0), path_of(url)
    folder = F.coalesce(F.nullif(F.regexp_extract(path, "(?s)^.*/", 0), F.lit("")), F.lit("/"))
    return (
        F.when(target.rlike(_SCHEME), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, _SCHEME, 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, path, target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, "(?s)^[^#]*", 0), target))
        .otherwise(F.concat(origin, folder, target))
    )


def _without_dots(url: Column) -> Column:
    """The URL with the steps "." and ".." of its path carried out."""
    path = path_of(url)
    steps = F.aggregate(
        F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/"),
        F.expr("cast(array() as array<string>)"),
        lambda done, x: F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.concat(done, F.array(x))),
    )
    origin = F.regexp_extract(url, "(?s)^.*?://[^/?#]*", 0)
    return F.concat(origin, F.array_join(steps, "/"), url.substr(F.length(origin) + F.length(path) + 1, F.length(url)))


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _ruled(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add ``host, path, rule, decision``; of several rules the longest wins."""
    urls = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, decision = F.lit(None).cast("string"), F.lit(None).cast("string")
    for host, path, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        rule, decision = F.when(fits, host + path).otherwise(rule), F.when(fits, verdict).otherwise(decision)
    return urls.withColumns({"rule": rule, "decision": decision})


def alias_edges(pages: DataFrame) -> DataFrame:
    """Pairs of URLs that a page declares to be the same: its own, and the
    targets of its canonical link and its refresh redirect.  Relative targets
    start from the page's URL, or from its ``base`` element."""
    found = lambda pattern: F.regexp_extract("html", pattern, 1)
    target = F.explode(F.array(found(_CANONICAL), found(_REFRESH)))
    links = pages.where("html is not null").select("url", found(_BASE).alias("base"), target.alias("target")).where("target <> ''")
    base = F.when(F.col("base") == "", F.col("url")).otherwise(resolved(unescaped(F.col("base")), F.col("url")))
    links = links.select("url", resolved(unescaped(F.col("target")), base).alias("target"))
    return links.where("target like '%://%'")


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for every page.

    The page's own rule decides.  Without one, an alias that a rule allows
    makes it allowed; else one that a rule blocks makes it blocked; else it
    is allowed.  Aliases count even if they are no pages themselves.
    ``redirects`` (two columns of URLs) adds edges, such as those that a
    crawler followed.  A null URL, or one without ``://``, has an empty host
    and path and is allowed.  Each row gets its verdict, repeated ones too.
    """
    edges = alias_edges(pages)
    edges = edges if redirects is None else edges.union(redirects)
    nodes = _ruled(connected_components(edges).withColumnRenamed("node", "url"), rules)
    groups = nodes.groupBy("component").agg(F.min("decision").alias("shared"))  # allow comes before block
    shared = saved(nodes.join(groups, "component").where("shared is not null").select("url", "shared"), "urls")
    judged = _ruled(pages.select("page_id", "url"), rules).join(sized(shared), "url", "left")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("decision", "shared", F.lit("allow")).alias("verdict"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts for all pages under the standing rules."""
    return filter_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
