"""Judge pages by URL rules, and let aliases of a blocked page share its verdict.

Redirects, canonical links and refresh tags say that two addresses are one page.
Connected components over these links carry decisions to addresses no rule names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propval.llm.components import components

# Host and path as one string, and the verdict.
Rule = tuple[str, str]
CANONICAL = (
    r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
    r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""",
)
BASE = r"""(?i)<base\b[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""


def host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    found = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One name for a page whatever the scheme and fragment; null without a host."""
    query = F.regexp_extract(url, r"(?s)^[^#?]*(\?[^#]*)", 1)
    return F.when(host(url) != "", F.concat(host(url), path(url), query))


def without_dots(path_: Column) -> Column:
    """``path_`` with its ``.`` and ``..`` steps taken."""
    # A step at the end leads to a folder, so a slash stays behind it.
    steps = F.split(F.regexp_replace(path_, r"(/\.\.?)$", "$1/"), "/")

    def take(taken: Column, step: Column) -> Column:
        up = F.slice(taken, 1, F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(step == "..", up).when(step == ".", taken).otherwise(F.concat(taken, F.array(step)))

    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array(F.lit("")), take)
    return F.when(path_.rlike(r"/\.\.?(/|$)"), F.array_join(taken, "/")).otherwise(path_)


def resolved(link: Column, page: Column) -> Column:
    """The absolute form of a ``link`` found on ``page``; an empty link has none."""
    site = F.regexp_extract(page, r"(?s)^(.*?://[^/?#]*)", 1)
    target, rest = F.regexp_extract(link, r"(?s)^([^?#]*)", 1), F.regexp_extract(link, r"(?s)^[^?#]*(.*)", 1)
    query = F.when(rest.startswith("?"), rest).otherwise(F.regexp_extract(page, r"(?s)^[^#?]*(\?[^#]*)", 1))
    folder = F.concat(F.lit("/"), F.regexp_extract(path(page), r"(?s)^/(.*/)?", 1))
    return (
        F.when(link == "", None)
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^(.*?:)//", 1), link))
        .when(target == "", F.concat(site, path(page), query))
        .when(link.startswith("/"), F.concat(site, without_dots(target), rest))
        .otherwise(F.concat(site, without_dots(F.concat(folder, target)), rest))
    )


def best_rule(rules: Sequence[Rule], host_: Column, path_: Column) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, slash, rest = rule.partition("/")
        fits = ((host_ == name) | host_.endswith("." + name)) & path_.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_pages(pages: DataFrame, rules: Sequence[Rule], redirects: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits and a ``verdict``, "allow" or "block".

    ``rules`` is a short list such as ``("example.net/en/", "allow")``; a rule fits its host
    and all subdomains.  ``redirects`` adds links (from_url, to_url) to those in ``html``.
    Relative links start from the page's url, or from the base that its ``html`` names.
    A page's own rule decides.  Without one, an allowed alias allows it, else a blocked
    alias blocks it, else it is allowed.  A null url has no host and no aliases.
    """
    url = F.col("url")
    tags = F.array(*(F.regexp_extract("html", tag, 1) for tag in CANONICAL))
    tagged = pages.select("url", F.explode(tags).alias("link"), "html").where("link != ''")
    based = tagged.select("url", "link", F.coalesce(resolved(F.regexp_extract("html", BASE, 1), url), url).alias("base"))
    links = [based.select(address(url).alias("a"), address(resolved(F.col("link"), F.col("base"))).alias("b"))]
    if redirects is not None:
        start = F.col("from_url")
        links.append(redirects.select(address(start).alias("a"), address(resolved(F.col("to_url"), start)).alias("b")))
    edges = links[0]
    for more in links[1:]:
        edges = edges.union(more)
    aliases = components(edges.where("a IS NOT NULL AND b IS NOT NULL"))
    node_host, node_path = F.substring_index(F.substring_index("node", "/", 1), "?", 1), F.regexp_extract("node", r"(?s)^[^/?]*([^?]*)", 1)
    ruled = aliases.select("component", best_rule(rules, node_host, node_path)["verdict"].alias("verdict"))
    shared = ruled.groupBy("component").agg(F.min("verdict").alias("shared")).where("shared IS NOT NULL")
    inherited = aliases.join(shared, "component").select(F.col("node").alias("address"), "shared")
    kept = [c for c in pages.columns if c not in ("html", "host", "path", "rule", "verdict", "address", "shared", "own")]
    judged = pages.select(*kept, host(url).alias("host"), path(url).alias("path"), address(url).alias("address"))
    judged = judged.withColumn("own", best_rule(rules, F.col("host"), F.col("path"))).join(inherited, "address", "left")
    return judged.select(
        *kept, "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "shared", F.lit("allow")).alias("verdict")
    )
