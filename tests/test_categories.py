import pytest

from demandcycles.operators.categories import (
    attach_clusters,
    audit_rules,
    normalize_categories,
    compact_shuffle_key,
)
from demandcycles.sources.presets import create_beauty_cluster_map, create_beauty_rules
from demandcycles.sources.schemas import RECODE_RULES
from tests.support import collect_sorted_rows

CATEGORY_SCHEMA = "category_level_1 string, category_level_2 string"

BEAUTY_CASES = [
    ("Parfum", "Damenparfum", "Parfum_Damenparfum", "SEAS_CLUSTER7"),
    ("Haare", "ZUBEHÖR", "Accessoire", "SEAS_CLUSTER1"),
    ("Zubehör", "Wimpern", "Pflege_Augenpflege", "SEAS_CLUSTER5"),
    ("Pflege", "Detox", "Pflege_Gesichtspflege", "SEAS_CLUSTER5"),
    ("Sonnen", "Anti-Aging", "Sonnenpflege", "SEAS_CLUSTER8"),
    ("Sonstige", "Adventskalender", "Sonstige_Adventskalender", "SEAS_CLUSTER2"),
    ("Haare", "Zubehör", "Haare_Zubehör", None),
    ("parfum", "damenparfum", "parfum_damenparfum", None),
    ("Pflege", None, "Pflege_", None),
    (None, None, "_", None),
]

parametrize_inline_and_joined = pytest.mark.parametrize(
    "max_inline_rules", [200, 0], ids=["inline", "joined"]
)


@parametrize_inline_and_joined
def test_last_matching_rule_takes_precedence_and_cluster_lookup_is_exact(
    spark, max_inline_rules
):
    df = spark.createDataFrame(
        BEAUTY_CASES, f"{CATEGORY_SCHEMA}, expected string, expected_cluster string"
    )
    normalized_df = normalize_categories(
        df, create_beauty_rules(spark), max_inline_rules=max_inline_rules
    )
    mapped_rows = attach_clusters(
        normalized_df, create_beauty_cluster_map(spark), keep_unmapped=True
    ).collect()
    assert len(mapped_rows) == len(BEAUTY_CASES)
    assert all(
        (row.category_level, row.cluster_name) == (row.expected, row.expected_cluster)
        for row in mapped_rows
    )
    assert attach_clusters(normalized_df, create_beauty_cluster_map(spark)).count() == 6


@parametrize_inline_and_joined
def test_rules_match_literally_and_do_not_cascade(spark, max_inline_rules):
    rules = [
        (1, "", "any"),
        (2, "(a.)", "tea"),
        (3, "tea", "drinks"),
        (4, "🧸", "toys"),
        (5, "AB", "never"),
    ]
    df = spark.createDataFrame(
        [("(A.)", None), ("ab", None), ("x", "🧸"), ("TEA", "tea")], CATEGORY_SCHEMA
    )
    normalized_df = normalize_categories(
        df,
        spark.createDataFrame(rules, RECODE_RULES),
        max_inline_rules=max_inline_rules,
    )
    assert normalized_df.columns == [*df.columns, "category_level"]
    assert dict(
        collect_sorted_rows(normalized_df, "category_level_1", "category_level")
    ) == {
        "(A.)": "tea",
        "ab": "any",
        "x": "toys",
        "TEA": "drinks",
    }


def test_falls_back_to_concatenated_key_without_rules(spark):
    normalized_df = normalize_categories(
        spark.createDataFrame([("A", "b")], CATEGORY_SCHEMA),
        spark.createDataFrame([], RECODE_RULES),
    )
    assert collect_sorted_rows(normalized_df, "category_level") == [("A_b",)]


def test_audit_reports_matches_overridden_by_higher_priority_rules(spark):
    rules_df = spark.createDataFrame(
        [(1, "tea", "T"), (2, "herbal", "H"), (3, "nothing", "N")], RECODE_RULES
    )
    rows = [
        ("Tea", "Black", 1.0),
        ("Tea", "Black", None),
        ("tea", "black", 2.0),
        ("Tea", "Herbal", 4.0),
        ("Mugs", None, 8.0),
    ]
    assert collect_sorted_rows(
        audit_rules(
            spark.createDataFrame(rows, f"{CATEGORY_SCHEMA}, qty_capped double"),
            rules_df,
        )
    ) == [
        (1, "T", 4, 3, 2, 3.0),
        (2, "H", 1, 1, 1, 4.0),
        (3, "N", 0, 0, 0, 0.0),
    ]


@pytest.mark.parametrize(
    ("rows", "kind"),
    [
        ([("Tea", None), (None, "Tea"), ("Tea", ""), ("tea", ""), (None, None)], "int"),
        ([("Garden", "Pots 53605"), ("Garden", "Pots 117572"), (None, None)], "struct"),
    ],
    ids=["different hashes", "texts with one hash"],
)
def test_compact_shuffle_key_is_collision_free(spark, rows, kind):
    categories_df = spark.createDataFrame(2 * rows, CATEGORY_SCHEMA)
    keys_df = categories_df.select(compact_shuffle_key(categories_df).alias("code"))
    assert keys_df.dtypes[0][1].startswith(kind) and keys_df.distinct().count() == len(
        rows
    )
