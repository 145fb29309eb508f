"""Default lookup tables for a German-language beauty range, for warehouses that do not provide their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandcycles.sources.schemas import CLUSTER_MAP, RECODE_RULES

# Pairs of (substring of the lower-cased category key, new category). Later rules take precedence.
BEAUTY_RULES = (
    ("accessoire", "Accessoire"),
    ("zubehör", "Accessoire"),
    ("wimpern", "Pflege_Augenpflege"),
    ("nischenpflege", "Pflege_Gesichtspflege"),
    ("detox", "Pflege_Gesichtspflege"),
    ("anti-aging", "Pflege_Gesichtspflege"),
    ("sonnen", "Sonnenpflege"),
)

# The recoded categories of each seasonal cluster.
BEAUTY_CLUSTERS = {
    "SEAS_CLUSTER1": (
        "Accessoire",
        "Make-up_Pinsel",
        "Pflege_Hand- & Fußpflege",
        "Make-up_Make-up Sets",
    ),
    "SEAS_CLUSTER2": ("Sonstige_Adventskalender",),
    "SEAS_CLUSTER3": ("Pflege_For Kids", "Pflege_Mama & Baby"),
    "SEAS_CLUSTER4": ("Haare_Haarstyling Tools",),
    "SEAS_CLUSTER5": (
        "Haare_Styling",
        "Haare_Waschen & Pflegen",
        "Haare_Haarbürsten & Kämme",
        "Make-up_Nägel",
        "Pflege_Augenpflege",
        "Pflege_Gesichtspflege",
    ),
    "SEAS_CLUSTER6": ("Make-up_Augen", "Make-up_Lippen", "Make-up_Teint"),
    "SEAS_CLUSTER7": (
        "Parfum_Damenparfum",
        "Parfum_Herrenparfum",
        "Haare_For Men",
        "Pflege_For Men",
        "Pflege_Körperpflege",
    ),
    "SEAS_CLUSTER8": ("Sonnenpflege",),
}


def create_beauty_rules(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of recode rules from :data:`BEAUTY_RULES`."""
    return spark.createDataFrame(
        [(rule_no, *rule) for rule_no, rule in enumerate(BEAUTY_RULES, start=1)],
        RECODE_RULES,
    )


def create_beauty_cluster_map(spark: SparkSession) -> DataFrame:
    """Create a category-to-cluster lookup table from :data:`BEAUTY_CLUSTERS`."""
    rows = [
        (category, cluster)
        for cluster, categories in BEAUTY_CLUSTERS.items()
        for category in categories
    ]
    return spark.createDataFrame(rows, CLUSTER_MAP)
