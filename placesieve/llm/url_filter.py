"""Alias-aware URL allowlist and blocklist filtering, using only DataFrame expressions.

Redirects and canonical links are edges between URLs for the same resource. A block propagates from any URL to all
aliases in its connected component, including URLs that are only linked to and were never crawled.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    length,
    lit,
    lower,
    size,
    split,
    struct,
    substring_index,
    when,
)

from placesieve.llm.tables import create_literal_df, store
from placesieve.llm.urls import (
    normalize_url,
    extract_declared_aliases,
    extract_host,
    extract_path,
)
from placesieve.operators.graph import connected_components
from placesieve.operators.joins import join_many_to_one


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    action: Literal["allow", "block"]
    host: str
    path: str


def create_rules_df(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame from a short list of rules. Larger rule sets can come from any source with this schema."""
    return create_literal_df(
        spark,
        (rule._asdict() for rule in rules),
        "action string, host string, path string",
    )


def _with_matching_rule(df: DataFrame, rules: DataFrame, max_labels: int) -> DataFrame:
    """Add the longest ``rule`` matching ``host`` and ``path``, and its ``action``.

    Rules are looked up once per distinct host by joining on its domain suffixes of up to ``max_labels`` labels.
    """
    rule_name = concat(lower("host"), "path")
    ranked_rule = struct(
        length(rule_name),
        col("action") == "allow",
        rule_name.alias("rule"),
        "action",
        "path",
    )
    suffixes = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_labels + 1)))
    )
    hosts_df = df.select("host").distinct().withColumn("suffix", explode(suffixes))
    suffix_rules_df = rules.groupBy(lower("host").alias("suffix")).agg(
        collect_set(ranked_rule).alias("rules")
    )
    by_host = join_many_to_one(hosts_df, suffix_rules_df, ["suffix"]).groupBy("host")
    joined_df = join_many_to_one(
        df, by_host.agg(flatten(collect_list("rules")).alias("rules")), ["host"], "left"
    )
    best_rule = array_max(
        F.filter("rules", lambda rule: col("path").startswith(rule["path"]))
    )
    return joined_df.withColumn("best", best_rule).select(
        *df.columns, "best.rule", "best.action"
    )


def _propagate_alias_rules(
    edges_df: DataFrame, rules: DataFrame, max_labels: int
) -> DataFrame:
    """Return the ``inherited`` rule and action for each normalized URL (``node``) whose component matches a rule.

    Allow rules take precedence over block rules.
    """
    normalized_df = edges_df.select(
        *(normalize_url(col(name)).alias(name) for name in ("source", "target"))
    ).dropna()
    node = col("node")
    nodes_df = store(
        connected_components(normalized_df).withColumns(
            {"host": extract_host(node), "path": extract_path(node)}
        )
    )
    matched_df = _with_matching_rule(nodes_df, rules, max_labels).filter(
        col("rule").isNotNull()
    )
    best_rule = F.min(struct(col("action") != "allow", "rule", "action")).alias(
        "inherited"
    )
    return join_many_to_one(
        nodes_df, matched_df.groupBy("component").agg(best_rule), ["component"]
    ).select(node, "inherited")


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``alias_rule`` and ``verdict`` for every page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``redirects`` has the ``source`` and ``target`` URLs recorded by
    a crawler. The longest matching ``rule`` applies, and allow wins ties. A page with no matching rule falls back to
    its aliases: it is blocked if at least one is blocked and none is explicitly allowed. ``alias_rule`` holds the
    inherited rule. All other pages are allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases. Null HTML declares no aliases.
    Rules and redirects containing nulls are ignored. Each input row produces one output row regardless of its ID,
    other columns are dropped, and empty input produces empty output.
    """
    rules = rules.select("action", "host", "path").dropna()
    max_labels = rules.agg(F.max(size(split("host", r"\.")))).first()[0] or 1
    url = col("url")
    aliases_df = pages.select(
        "page_id", url, extract_declared_aliases(url, col("html")).alias("aliases")
    )
    parsed_df = store(
        aliases_df.withColumns(
            {
                "host": extract_host(url),
                "path": extract_path(url),
                "node": normalize_url(url),
            }
        )
    )
    edges_df = parsed_df.select(url.alias("source"), explode("aliases").alias("target"))
    if redirects is not None:
        edges_df = edges_df.unionByName(redirects.select("source", "target"))

    page_rules_df = _with_matching_rule(parsed_df.drop("aliases"), rules, max_labels)
    return join_many_to_one(
        page_rules_df,
        _propagate_alias_rules(edges_df, rules, max_labels),
        ["node"],
        "left",
    ).select(
        "page_id",
        "url",
        "host",
        "path",
        "rule",
        when(col("rule").isNull(), col("inherited.rule")).alias("alias_rule"),
        coalesce("action", "inherited.action", lit("allow")).alias("verdict"),
    )
