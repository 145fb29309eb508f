"""Category keys and cluster labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CLUSTER_PREFIX = "SEAS_CLUSTER"


def category_key(upper_level: Column | str, lower_level: Column | str) -> Column:
    """Concatenate two hierarchy levels with ``_``. Null levels become empty strings, so the key is never null."""
    return F.concat(
        F.coalesce(upper_level, F.lit("")),
        F.lit("_"),
        F.coalesce(lower_level, F.lit("")),
    )


def cluster_label(cluster_number: Column, prefix: str = CLUSTER_PREFIX) -> Column:
    """Build the published label for a 1-based cluster number."""
    return F.concat(F.lit(prefix), cluster_number.cast("string"))
