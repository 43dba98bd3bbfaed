"""URL filters: rules for hosts and paths, and path templates learned from what the rules decide.

The paths of each host form a tree. Digits become a wildcard at once, and so
does every segment that few pages share with the same start of the path, such
as names and titles. What the rules say about some pages is a label for their
branch. A branch whose share of blocked labels is not clearly different from
that of its parent is merged with its siblings and takes the parent's share;
any other has its own, smoothed towards the parent's. A template is rejected
when nearly all of its labels, smoothed like this, are blocked.

All of it is DataFrame work. Pages are summed up by template before anything
else, so a host with a large part of all pages is a few rows by then.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadpulse.llm.tables import written

#: Segments of a path that have a place in the tree; the rest is one more wildcard.
DEPTH = 3
#: A segment on fewer pages under the same parent is variable.
LEAST_PAGES = 10
#: The parent's share counts like this many labelled pages.
SMOOTHING = 10
#: Standard errors by which a branch must differ from its parent to stand alone.
DIFFERENT = 2.0
#: Smoothed share of blocked pages from which a template is rejected.
REJECTED = 0.9

_LEVELS = [f"_s{k}" for k in range(1, DEPTH + 1)]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path up to a query or fragment; both empty without ``://``."""
    parts = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def longest_rule(rules: list[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest of the rules ``(verdict, host, path)`` that fits the columns ``host`` and ``path``, and its verdict.

    A rule fits its host and all subdomains, where the path starts with the rule's.
    """
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for what, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), r)):
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        name, verdict = F.when(fits, host + path).otherwise(name), F.when(fits, what).otherwise(verdict)
    return name, verdict


def _tree(pages: DataFrame) -> DataFrame:
    """Template counts: ``host``, a column for each level, ``pages``, ``labelled`` and ``blocked``; and the raw segments."""
    counts = written(
        pages.groupBy("host", *_LEVELS).agg(
            F.count("*").alias("pages"), F.count("_ruled").alias("labelled"), F.count_if(F.col("_ruled") == "block").alias("blocked")
        ),
        "paths",
    )
    parents = ["host"]
    for level in _LEVELS:
        common = counts.groupBy(*parents, level).agg(F.sum("pages").alias("_n")).where(F.col("_n") >= LEAST_PAGES)
        common = written(common.select(*parents, level, F.col(level).alias(f"{level}_t")), "segments")
        counts = counts.join(common, [*parents, level], "left").withColumn(
            f"{level}_t", F.when(F.col(level) == "", "").otherwise(F.coalesce(f"{level}_t", F.lit("*")))
        )
        parents.append(level)
    return written(counts, "templates")


def rejected_paths(pages: DataFrame) -> DataFrame:
    """``host`` and the segments of all paths whose template is rejected, with the ``template``."""
    tree = _tree(pages)
    share = tree.agg(F.coalesce(F.sum("blocked") / F.nullif(F.sum("labelled"), F.lit(0)), F.lit(0.0))).first()[0]
    nodes, keys = None, []
    for level in ["host", *(f"{x}_t" for x in _LEVELS)]:
        own = tree.groupBy(*keys, level).agg(F.sum("labelled").alias("n"), F.sum("blocked").alias("b"))
        above = own.withColumn("share", F.lit(share)) if nodes is None else own.join(nodes, keys)
        error = F.sqrt(F.greatest(F.col("share") * (1 - F.col("share")), F.lit(0.01)) / F.greatest("n", F.lit(1)))
        alike = F.abs(F.col("b") / F.greatest("n", F.lit(1)) - F.col("share")) <= DIFFERENT * error
        own_share = (F.col("b") + SMOOTHING * F.col("share")) / (F.col("n") + SMOOTHING)
        keys.append(level)
        nodes = written(above.select(*keys, F.when((F.col("n") == 0) | alike, F.col("share")).otherwise(own_share).alias("share")), "shares")
    bad = nodes.where(F.col("share") >= REJECTED).drop("share")
    template = F.concat("host", *(F.when(F.col(f"{x}_t") != "", F.concat(F.lit("/"), f"{x}_t")).otherwise("") for x in _LEVELS))
    return tree.join(bad, keys, "left_semi").select("host", *_LEVELS, template.alias("template"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """``page_id, host, path, rule, verdict, template`` for every row of ``pages`` (``page_id, url``).

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits,
    else ``block`` for a rejected template, which ``template`` then names. A
    url that is null or has no ``://`` has an empty host and path and is allowed.
    """
    host, path = host_and_path(F.col("url"))
    name, ruled = longest_rule(rules)
    pages = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"rule": name, "_ruled": ruled})
    shape = F.split(F.regexp_replace(F.regexp_replace("path", "^/|/$", ""), "[0-9]+", "*"), "/")
    pages = pages.withColumn("_shape", shape).withColumns({x: F.coalesce(F.get("_shape", F.lit(k)), F.lit("")) for k, x in enumerate(_LEVELS)})
    rejected = written(rejected_paths(pages), "rejected")
    return pages.join(rejected, ["host", *_LEVELS], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", F.when(F.col("template").isNotNull(), "block"), F.lit("allow")).alias("verdict"),
        F.when(F.col("_ruled").isNull(), F.col("template")).alias("template"),
    )
