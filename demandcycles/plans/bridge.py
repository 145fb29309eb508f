"""Decompose the year-over-year change in sales per item into like-for-like, stock mix and product range effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SHOP, WEEK
from demandcycles.functions.weeks import WEEKS_PER_YEAR, add_weeks
from demandcycles.operators.categories import attach_clusters, compact_shuffle_key
from demandcycles.operators.series import sanitize_measure, repartition_by_phase
from demandcycles.plans.refresh import ALL_CLUSTERS, CLUSTERS, TOTAL


def compute_rate_bridge(demand: DataFrame, mapping: DataFrame) -> DataFrame:
    """Split each week's year-over-year change in sales per item into three additive effects, chain-wide and by cluster.

    ``demand`` must include the category column. A shop-category pair is *comparable* if it has stock in both the
    current and the prior-year week. ``like_for_like`` is the change for comparable pairs weighted by prior-year
    stock, ``mix_effect`` comes from stock shifting between them, and ``range_effect`` is the residual from added
    or discontinued pairs. A group's week is omitted unless the group has stock in both years.
    """
    # Year-over-year alignment shuffles every row, so encode the category as a compact key in both inputs.
    category_key = compact_shuffle_key(
        demand.select(CATEGORY).union(mapping.select(CATEGORY))
    )
    encoded_mapping = mapping.dropna(subset=CATEGORY).withColumn(CATEGORY, category_key)
    projected = demand.select(
        SHOP,
        WEEK,
        category_key.alias("code"),
        sanitize_measure(demand, "qty_capped").alias("sales"),
        sanitize_measure(demand, "num_instock_items").alias("stock"),
    )
    with_lags = repartition_by_phase(projected, [SHOP, "code"]).withColumn(
        "lag", F.explode(F.lit([0, WEEKS_PER_YEAR]))
    )
    yoy_aggs = {
        prefix + name: F.sum(F.when(F.col("lag") == lag, F.col(name)))
        for prefix, lag in (("", 0), ("old_", WEEKS_PER_YEAR))
        for name in ("sales", "stock")
    }
    aligned = with_lags.groupBy(
        SHOP, "code", "phase", add_weeks(WEEK, F.col("lag")).alias(WEEK)
    ).agg(*(agg_expr.alias(name) for name, agg_expr in yoy_aggs.items()))

    def rate(sales_col: str, stock_col: str) -> Column:
        return F.try_divide(sales_col, stock_col)

    is_total = F.col("curve") == TOTAL
    is_comparable = (F.col("stock") > 0) & (F.col("old_stock") > 0)
    sums = (
        attach_clusters(
            aligned.withColumnRenamed("code", CATEGORY),
            encoded_mapping,
            keep_unmapped=True,
        )
        .withColumn("curve", F.explode(F.lit([TOTAL, CLUSTERS])))
        .filter(is_total | F.col(CLUSTER).isNotNull())
        .groupBy(
            "curve",
            F.when(is_total, ALL_CLUSTERS).otherwise(F.col(CLUSTER)).alias(CLUSTER),
            WEEK,
        )
        .agg(
            *(F.sum(name).alias(name) for name in yoy_aggs),
            *(
                F.sum(F.when(is_comparable, F.col(name))).alias(f"like_{name}")
                for name in yoy_aggs
            ),
            F.sum(
                F.when(is_comparable, rate("sales", "stock") * F.col("old_stock"))
            ).alias("at_old_stock"),
            F.count_if(is_comparable).alias("n_comparable"),
        )
    )
    total_change = rate("sales", "stock") - rate("old_sales", "old_stock")
    constant_mix_rate = rate("at_old_stock", "like_old_stock")
    like_for_like = F.zeroifnull(
        constant_mix_rate - rate("like_old_sales", "like_old_stock")
    )
    mix_effect = F.zeroifnull(rate("like_sales", "like_stock") - constant_mix_rate)
    return sums.filter(is_comparable).select(
        "curve",
        CLUSTER,
        WEEK,
        "n_comparable",
        total_change.alias("total_change"),
        like_for_like.alias("like_for_like"),
        mix_effect.alias("mix_effect"),
        (total_change - like_for_like - mix_effect).alias("range_effect"),
    )
