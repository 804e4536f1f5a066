"""Judging pages by their address: fixed rules first, then a tree of path templates per host.

The tree learns from labelled pages, or else from the verdicts of the rules. Path segments become
templates in two ways: digits turn into a wildcard, and so does a segment with
nearly as many values as pages. Branches whose share of blocked pages is much
like that of all branches below the same parent are merged. A template is
rejected when its smoothed share of blocked pages is high.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
WILDCARD = "*"

#: A segment is a wildcard where it has so many values and fewer pages for each than this.
MANY_VALUES, PAGES_PER_VALUE = 20, 5.0
#: Branches merge unless their shares of blocked pages differ by so many standard errors.
STANDARD_ERRORS = 2.0
#: A host may hold a large share of all pages, so its pages are dealt over so many tasks.
SHARES = 32
#: Known pages that the prior share of blocked ones counts for, and the share from which a template is rejected.
PRIOR_PAGES, PRIOR_SHARE, REJECTED_SHARE = 10.0, 0.1, 0.7

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for a domain with all its subdomains, for paths that start as given; written `domain/path`."""

    verdict: str
    text: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, _, rest = self.text.partition("/")
        return ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path of a URL; both empty for a null URL or one without `://`."""
    after = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    return F.translate(F.regexp_extract(after, r"\A([^/?#]*)", 1), _UPPER, _LOWER), F.regexp_extract(after, r"\A[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, else null; `rules` is a short list that becomes part of the plan."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = rule.fits(host, path)
        text, verdict = F.when(fits, rule.text).otherwise(text), F.when(fits, rule.verdict).otherwise(verdict)
    return text, verdict


def _looked_up(pages: DataFrame, table: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """`pages` joined with a much smaller `table`, of which every share of a host's pages gets a copy."""
    copies = table.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return pages.withColumn("_share", F.pmod(F.xxhash64("path"), F.lit(SHARES)).cast("int")).join(copies, [*key, "_share"], how).drop("_share")


def path_templates(urls: DataFrame) -> DataFrame:
    """`urls` (host, path, one row each, and other columns) with the `template` and the `parent` template of each path."""
    shapes = F.transform(F.filter(F.split("path", "/"), lambda s: s != ""), lambda s: F.regexp_replace(s, "[0-9]+", WILDCARD))
    shaped = urls.withColumn("_shapes", shapes)
    placed = shaped.select("*", F.posexplode_outer("_shapes").alias("_place", "_segment")).withColumn(
        "_above", F.array_join(F.slice("_shapes", F.lit(1), F.greatest(F.coalesce("_place", F.lit(0)), F.lit(0))), "/")
    )
    values = placed.groupBy("host", "_above", "_segment").agg(F.count(F.lit(1)).alias("_n"))
    variety = values.groupBy("host", "_above").agg(F.count("_segment").alias("_values"), F.sum("_n").alias("_pages"))
    wild = variety.where((F.col("_values") >= MANY_VALUES) & (F.col("_pages") < PAGES_PER_VALUE * F.col("_values"))).select("host", "_above", F.lit(True).alias("_wild"))
    generalised = _looked_up(placed, wild, ["host", "_above"], "left").withColumn("_segment", F.when(F.col("_wild"), WILDCARD).otherwise(F.col("_segment")))
    kept = [c for c in urls.columns if c not in ("host", "path")]
    joined = generalised.groupBy("host", "path").agg(
        *(F.first(c).alias(c) for c in kept), F.transform(F.sort_array(F.collect_list(F.struct("_place", "_segment"))), lambda s: s["_segment"]).alias("_segments")
    )
    return joined.select(
        "host", "path", *kept,
        F.concat(F.lit("/"), F.array_join("_segments", "/")).alias("template"),
        # The first literal segment is what tells sibling branches apart; below it, only equal remainders are siblings.
        F.concat(F.lit("/"), F.array_join(F.concat(F.array(F.lit(WILDCARD)), F.slice("_segments", F.lit(2), F.greatest(F.size("_segments"), F.lit(1)))), "/")).alias("parent"),
    )


def judge_templates(templates: DataFrame) -> DataFrame:
    """Verdict for each (host, template) from the known pages below it.

    `templates` has host, template, parent, and the number of `allowed` and
    `blocked` pages. A branch without known pages stays by itself and keeps
    the prior share.
    """
    sums = templates.groupBy("host", "parent", "template").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
    known = F.col("allowed") + F.col("blocked")
    parents = sums.groupBy("host", "parent").agg(F.sum("blocked").alias("_blocked"), F.sum(known).alias("_known"))
    # With one row added to either side, the error is never zero.
    expected = (F.col("_blocked") + 1) / (F.col("_known") + 2)
    error = F.sqrt(expected * (1 - expected) / F.greatest(known, F.lit(1)))
    similar = (known > 0) & (F.abs(F.col("blocked") / F.greatest(known, F.lit(1)) - expected) <= STANDARD_ERRORS * error)
    branches = sums.join(parents, ["host", "parent"]).withColumn("branch", F.when(similar, F.col("parent")).otherwise(F.col("template")))
    merged = branches.groupBy("host", "parent", "branch").agg(F.sum("allowed").alias("_a"), F.sum("blocked").alias("_b"))
    share = (F.col("_b") + PRIOR_PAGES * PRIOR_SHARE) / (F.col("_a") + F.col("_b") + PRIOR_PAGES)
    return branches.join(merged, ["host", "parent", "branch"]).select(
        "host", "template", "branch", share.alias("blocked_share"), F.when(share >= REJECTED_SHARE, BLOCK).otherwise(ALLOW).alias("template_verdict")
    )


def judge_urls(pages: DataFrame, rules: list[Rule], url: str = "url", label: str | None = None) -> DataFrame:
    """`pages` with `host`, `path`, `rule`, `template`, `blocked_share` and `verdict`.

    A fitting rule decides, and the template tree decides the rest. It learns
    from the column `label`, which says `allow` or `block` for known pages and
    is null for others; without such a column it learns from the verdicts of
    the rules. A page without known pages on its branch is allowed. Repeated
    pages count as often as they occur.
    """
    host, path = host_and_path(F.col(url))
    new = {"host", "path", "rule", "template", "branch", "blocked_share", "verdict"}
    split = pages.select(*(c for c in pages.columns if c.lower() not in new or c == url), host.alias("host"), path.alias("path"))
    text, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = split.withColumns({"rule": text, "_ruled": verdict})
    count = lambda kind: F.count(F.when(F.col(label or "_ruled") == kind, 1))
    templates = path_templates(ruled.groupBy("host", "path").agg(count(ALLOW).alias("allowed"), count(BLOCK).alias("blocked")))
    judged = _looked_up(templates.select("host", "path", "template"), judge_templates(templates), ["host", "template"])
    return ruled.join(judged, ["host", "path"], "left").withColumn("verdict", F.coalesce("_ruled", "template_verdict")).drop("_ruled", "template_verdict")
