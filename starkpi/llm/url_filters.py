"""URL classification by explicit rules, falling back to a tree of path templates learned per host.

The tree is never collected on a single node. It is stored as a table with one row per host and path pattern,
and generalised level by level with aggregations, so a host with a third of all pages causes no task skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from starkpi.llm.storage import store
from starkpi.llm.text import ascii_lower
from starkpi.operators.materialize import stage, stage_with_cleanup

ALLOW, BLOCK = "allow", "block"
WILDCARD_SEGMENT = "{*}"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?i)\b[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\b|\b[0-9a-f]{16,}\b"
)
_COUNT_COLUMNS = ["pages", "labelled", "bad"]


@dataclass(frozen=True)
class UrlRule:
    """A rule that assigns `verdict` to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for learning and classifying path templates.

    Numbers and hexadecimal IDs within a segment become wildcards, as do whole segments shared by fewer than
    `min_pages` pages. Sibling branches are merged into the largest one unless their bad-page rates differ by
    more than `max_z` standard errors, either overall or for any path suffix. Anything beyond `depth` segments
    is treated as one final segment. A template's bad-page rate is smoothed towards its host's rate with a
    pseudo-count of `prior_pages`, and the host's rate likewise towards the corpus rate. Templates with a rate
    of at least `reject_at` are blocked.
    """

    min_pages: int = 5
    max_z: float = 3.0
    depth: int = 6
    prior_pages: float = 2.0
    reject_at: float = 0.7


def classify_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Classify `pages` (`page_id`, `url`), returning `host`, `path`, `rule`, `verdict`, `template` and `bad_share`.

    `labels` (`page_id`, `bad`) may cover any subset of the pages. The longest matching rule sets the verdict, with
    ties going to the first rule. If no rule matches, the template's bad-page rate decides. A null URL, or one
    without '://', has an empty host and path. A page with conflicting labels is treated as bad, and null labels
    are ignored. Without labels, only rules can block a URL. Duplicate rows are counted separately and get the
    same verdict.
    """

    def build_verdicts() -> DataFrame:
        page_labels = labels.groupBy("page_id").agg(
            F.max(col("bad").cast("boolean")).alias("is_bad")
        )
        urls = stage(_parse_urls(pages).join(page_labels, "page_id", "left"))
        pattern_counts = urls.groupBy("pattern").agg(
            count("*").alias("pages"),
            count("is_bad").alias("labelled"),
            count_if("is_bad").alias("bad"),
        )
        templates = store(
            _with_bad_share(_generalise_patterns(pattern_counts, tree), tree)
        )
        rule = _match_longest_rule(rules)
        template_verdict = when(col("bad_share") >= tree.reject_at, BLOCK).otherwise(
            ALLOW
        )
        verdict = coalesce(rule["verdict"], template_verdict).alias("verdict")
        scored_urls = templates.attach_to(urls, "pattern")
        return scored_urls.select(
            "page_id",
            "host",
            "path",
            rule["name"].alias("rule"),
            verdict,
            "template",
            "bad_share",
        )

    return stage_with_cleanup(build_verdicts)


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)
    path_pattern = regexp_replace(
        regexp_replace("path", _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )
    parsed_df = pages.select("page_id", host.alias("host"), path.alias("path"))
    return parsed_df.withColumn("pattern", concat("host", path_pattern))


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return coalesce(*rule_matches, lit(None).cast("struct<name:string,verdict:string>"))


def _generalise_patterns(patterns: DataFrame, tree: TemplateTree) -> DataFrame:
    """Generalise each pattern into a template, one path segment at a time starting from its host.

    `template` holds the current tree node and `rest` holds the remaining segments.
    """
    segments = split("pattern", "/", tree.depth + 1)
    root_columns = {
        "host": segments[0],
        "template": segments[0],
        "rest": F.slice(segments, 2, tree.depth),
    }
    df = stage(patterns.withColumns(root_columns))
    for _ in range(df.agg(F.max(size("rest"))).first()[0] or 0):
        is_complete = size("rest") == 0
        next_columns = {
            "segment": get("rest", 0),
            "rest": F.slice("rest", 2, tree.depth),
        }
        branches = _merge_similar_branches(
            _wildcard_rare_segments(
                df.filter(~is_complete).withColumns(next_columns), tree
            ),
            tree,
        )
        df = stage(
            df.filter(is_complete).unionByName(
                branches.withColumn("template", _branch_path()).select(*df.columns)
            )
        )
    return df


def _branch_path() -> Column:
    return concat("template", lit("/"), "segment")


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])


def _wildcard_rare_segments(df: DataFrame, tree: TemplateTree) -> DataFrame:
    df = df.withColumn("branch", _branch_path())
    frequent_branches = _sum_counts(df, "branch").filter(col("pages") >= tree.min_pages)
    df = store(frequent_branches.select("branch", lit(True).alias("common"))).attach_to(
        df, "branch", "left"
    )
    df = df.withColumn(
        "segment", when(col("common"), col("segment")).otherwise(WILDCARD_SEGMENT)
    )
    return df.withColumn("branch", _branch_path())


def _merge_similar_branches(df: DataFrame, tree: TemplateTree) -> DataFrame:
    """Merge each node's largest branch with siblings whose bad-page rates do not differ significantly from it.

    The merged segment is named `{~largest}`.
    """
    counts_by_node = _sum_counts(df, "template", "segment").groupBy("template")
    largest_branches = counts_by_node.agg(
        F.max(struct("pages", "segment")).segment.alias("trunk"),
        count("*").alias("branches"),
    )
    largest_branches = store(
        largest_branches.filter(col("branches") > 1).drop("branches")
    )
    if not largest_branches.rows:
        return df
    df = largest_branches.attach_to(df, "template", "left")

    # Compare each branch both overall and per remaining path suffix.
    cells = explode(array("template", concat("template", lit("/"), to_json("rest"))))
    siblings = df.filter(col("trunk").isNotNull()).withColumn(
        "is_trunk", col("segment") == col("trunk")
    )
    cells = stage(
        _sum_counts(siblings.withColumn("cell", cells), "cell", "branch", "is_trunk")
    )
    baseline_counts = cells.filter("is_trunk").select(
        "cell", struct("labelled", "bad").alias("trunk")
    )
    significant_cells = (
        store(baseline_counts)
        .attach_to(cells, "cell")
        .filter(_z_score(col("trunk")) > tree.max_z)
    )
    divergent_branches = store(
        significant_cells.select("branch", lit(True).alias("apart")).distinct()
    )

    merged_segment = when(col("apart").isNull(), concat(lit("{~"), "trunk", lit("}")))
    return divergent_branches.attach_to(df, "branch", "left").withColumn(
        "segment", coalesce(merged_segment, "segment")
    )


def _z_score(baseline: Column) -> Column:
    """Return the absolute two-proportion z-score of a row's bad-page rate against `baseline`, or null if undefined."""
    bad, labelled = col("bad"), col("labelled")
    pooled_rate = try_divide(bad + baseline.bad, labelled + baseline.labelled)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * (try_divide(lit(1), labelled) + try_divide(lit(1), baseline.labelled))
    )
    return try_divide(
        F.abs(try_divide(bad, labelled) - try_divide(baseline.bad, baseline.labelled)),
        sqrt(variance),
    )


def _with_bad_share(patterns: DataFrame, tree: TemplateTree) -> DataFrame:
    def smoothed_rate(prior: Column | float) -> Column:
        return (col("bad") + tree.prior_pages * prior) / (
            col("labelled") + tree.prior_pages
        )

    corpus_rate = (
        patterns.agg(try_divide(F.sum("bad"), F.sum("labelled"))).first()[0] or 0.0
    )
    host_rates = store(
        _sum_counts(patterns, "host").select(
            "host", smoothed_rate(corpus_rate).alias("host_share")
        )
    )
    template_counts = host_rates.attach_to(
        _sum_counts(patterns, "host", "template"), "host"
    )
    template_rates = store(
        template_counts.select(
            "template", smoothed_rate(col("host_share")).alias("bad_share")
        )
    )
    return template_rates.attach_to(patterns.select("pattern", "template"), "template")
