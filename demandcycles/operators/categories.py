"""Category keys, manual override rules and cluster lookup.

A rule (``rule_no``, ``match_text``, ``new_category``) matches a row if the row's original key,
lowercased, contains ``match_text`` as a literal substring. The highest-numbered matching rule takes
precedence. Rules apply only to the original key, never to another rule's output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, CATEGORY_LEVEL_COLUMNS
from demandcycles.functions.names import category_key
from demandcycles.operators.series import sanitize_measure

# Up to this many rules are inlined as one expression in the scan; larger rule sets use a join.
MAX_INLINE_RULES = 200

# Maximum length of the substrings used to join keys to candidate rules before the full comparison.
_SNIPPET_LENGTH = 3


def normalize_categories(
    df: DataFrame,
    rules: DataFrame,
    levels: Sequence[str] = CATEGORY_LEVEL_COLUMNS,
    max_inline_rules: int = MAX_INLINE_RULES,
) -> DataFrame:
    """Add ``category_level`` from the highest-priority matching rule, defaulting to the key built from both ``levels``."""
    return recode_by_rules(
        df.withColumn(CATEGORY, category_key(*levels)), rules, max_inline_rules
    )


def recode_by_rules(
    df: DataFrame, rules: DataFrame, max_inline_rules: int = MAX_INLINE_RULES
) -> DataFrame:
    """Override ``category_level`` wherever a rule matches it."""
    sorted_rules = rules.orderBy(F.desc("rule_no")).take(max_inline_rules + 1)
    if len(sorted_rules) > max_inline_rules:
        return _recode_by_join(df, rules)
    rule_exprs = [
        F.when(F.col("lowered_key").contains(rule.match_text), rule.new_category)
        for rule in sorted_rules
    ]
    return (
        df.withColumn("lowered_key", F.lower(CATEGORY))
        .withColumn(CATEGORY, F.coalesce(*rule_exprs, F.col(CATEGORY)))
        .drop("lowered_key")
    )


def _recode_by_join(df: DataFrame, rules: DataFrame) -> DataFrame:
    overrides = (
        find_matching_rules(df.select(CATEGORY).distinct(), rules)
        .groupBy(CATEGORY)
        .agg(F.max_by("new_category", "rule_no").alias("recoded_key"))
    )
    joined = df.join(overrides, CATEGORY, "left")
    return joined.withColumn(CATEGORY, F.coalesce("recoded_key", CATEGORY)).select(
        *df.columns
    )


def find_matching_rules(categories: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row of ``categories`` to every rule that matches its ``category_level``.

    A key can contain a rule's text only if it contains that text's prefix, so an equi-join on
    short substrings generates candidate pairs, and only those are compared in full.
    """
    lowercase_key = F.col("lowered_key")
    lengths = F.sequence(F.lit(0), F.lit(_SNIPPET_LENGTH))
    substrings = F.transform(
        F.sequence(F.lit(1), F.length(lowercase_key) + 1),
        lambda start: F.transform(
            lengths, lambda length: lowercase_key.substr(start, length)
        ),
    )
    return (
        categories.withColumn("lowered_key", F.lower(CATEGORY))
        .withColumn("snippet", F.explode(F.array_distinct(F.flatten(substrings))))
        .join(
            rules.withColumn("snippet", F.substring("match_text", 1, _SNIPPET_LENGTH)),
            "snippet",
        )
        .filter(lowercase_key.contains(F.col("match_text")))
        .drop("lowered_key", "snippet")
    )


def audit_rules(
    df: DataFrame, rules: DataFrame, measure: str = "qty_capped"
) -> DataFrame:
    """Report each rule's matched row count, and the row, key and quantity totals where it takes precedence."""
    per_key = df.groupBy(category_key(*CATEGORY_LEVEL_COLUMNS).alias(CATEGORY)).agg(
        F.count("*").alias("n_rows"),
        F.sum(sanitize_measure(df, measure)).alias("quantity"),
    )
    is_applied = F.col("won")
    per_rule = (
        find_matching_rules(per_key, rules)
        .withColumn(
            "won",
            F.col("rule_no") == F.max("rule_no").over(Window.partitionBy(CATEGORY)),
        )
        .groupBy("rule_no")
        .agg(
            F.sum("n_rows").alias("n_matched"),
            F.sum(F.when(is_applied, F.col("n_rows"))).alias("n_won"),
            F.count_if(is_applied).alias("n_keys_won"),
            F.sum(F.when(is_applied, F.col("quantity"))).alias("qty_won"),
        )
    )
    return (
        rules.select("rule_no", "new_category")
        .join(per_rule, "rule_no", "left")
        .fillna(0, per_rule.columns[1:])
    )


def compact_shuffle_key(df: DataFrame) -> Column:
    """Return a compact shuffle key that uniquely identifies each distinct row of ``df``.

    Uses a hash of all columns, falling back to a struct of the columns if a scan of ``df`` finds a
    hash collision. Nulls compare equal.
    """
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.hash(*df.columns, *map(F.isnull, df.columns))
    collisions = df.distinct().groupBy(row_hash).count().filter(F.col("count") > 1)
    return row_hash if collisions.isEmpty() else F.struct(*df.columns)


def attach_clusters(
    df: DataFrame, mapping: DataFrame, keep_unmapped: bool = False
) -> DataFrame:
    """Add ``cluster_name`` by joining on ``category_level``; unmapped rows are dropped, or get null if kept.

    There is no broadcast hint: Spark broadcasts the mapping if its measured size allows, and
    otherwise shuffles and splits the skewed partitions.
    """
    return df.join(
        mapping.select(CATEGORY, CLUSTER),
        CATEGORY,
        "left" if keep_unmapped else "inner",
    )
