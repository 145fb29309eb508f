"""Top-N rows per group, and running totals for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandcycles.runtime import materialize


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the limit in each task before the shuffle, so a skewed group is never shuffled in full.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= n)


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Add each group's cumulative sum of ``weight`` as ``output_col`` and its total as ``group_total``.

    The default weight gives 1-based row numbers. To avoid shuffling a whole group into one task, the
    rows are range-partitioned and each partition's cumulative sum is offset by the preceding totals.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group_cols)
    range_total = F.col("range_total")
    offsets_df = (
        partitioned_df.groupBy(*group_cols, "range_no")
        .agg(F.sum(F.lit(weight)).alias("range_total"))
        .withColumn(
            "before",
            F.sum(range_total).over(group_window.orderBy("range_no")) - range_total,
        )
        .withColumn("group_total", F.sum(range_total).over(group_window))
    )
    cumulative_window = (
        Window.partitionBy(*group_cols, "range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned_df.join(offsets_df, [*group_cols, "range_no"])
        .withColumn(
            output_col, F.col("before") + F.sum(F.lit(weight)).over(cumulative_window)
        )
        .drop("range_no", "range_total", "before")
    )
