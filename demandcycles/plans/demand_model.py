"""A global demand model for all SKUs that uses the seasonal curves as inputs.

Each feature is itself a simple forecast: a recent sales level, that level adjusted by the chain,
category or cluster curve, or the SKU's own seasonal pattern from prior years. The model blends them
with a weighted linear regression. It is trained on rolling forecast origins: each past quarter's
``origin`` is its first Monday, and its sales features and curves use only the weeks before that date.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcycles.columns import CATEGORY, CLUSTER, SALES_AND_STOCK, SKU, WEEK
from demandcycles.functions.measures import finite_or_null, sales_per_item
from demandcycles.functions.vectors import array_mean
from demandcycles.functions.weeks import (
    WEEKS_PER_YEAR,
    add_weeks,
    monday_of,
    week_sequence,
    weeks_between,
)
from demandcycles.operators.categories import attach_clusters
from demandcycles.operators.series import filter_since, pack_series, aggregate_weekly
from demandcycles.plans.curves import build_demand_curves, build_sparse_curves
from demandcycles.plans.demand import CURVES_SINCE
from demandcycles.plans.snapshot import Snapshot
from demandcycles.runtime import broadcast_if_small, materialize, get_parallelism

HORIZON = 13

# The order matches the model's coefficients.
FEATURES = (
    "quarter_level",
    "year_level",
    "by_total",
    "by_category",
    "by_cluster",
    "by_cluster_lately",
    "own_week",
    "own_adjacent_weeks",
)

# The variance of weekly sales is roughly proportional to the sales level raised to this power.
_NOISE_EXPONENT = 1.5

# Floor a curve's recent mean at this fraction of its annual mean to avoid extreme off-season ratios.
_MIN_CURVE_SHARE = 0.1


def build_model_inputs(snapshot: Snapshot) -> DataFrame:
    """Build one row per SKU and forecast origin, with its sales and the chain, category and cluster curves.

    A SKU is included only if it was on sale just before the origin.
    ``quarters_back`` is 0 for the quarter starting on the run date's Monday. Each curve covers the year before
    its ``origin`` and the quarter after it, and is null until two years of history are available to fit it.
    """
    latest_origin = monday_of(snapshot.run_date)
    sums = _explode_forecast_origins(
        materialize(snapshot.category_sums()), F.col(WEEK), latest_origin
    )
    start = add_weeks("origin", -WEEKS_PER_YEAR)
    end = add_weeks("origin", HORIZON - 1)

    def pack_curves(curves: DataFrame, key: str, output_col: str) -> DataFrame:
        in_range = curves.filter(F.col(WEEK).between(start, end)).withColumn(
            output_col, F.greatest("seasonality", F.lit(0.0))
        )
        packed = pack_series(
            in_range, ["origin", key], output_col, week_sequence(start, end)
        )
        return broadcast_if_small(
            packed.select("origin", key, F.col("values").alias(output_col))
        )

    clustered = attach_clusters(filter_since(sums, CURVES_SINCE), snapshot.cluster_map)
    cluster_sums = aggregate_weekly(clustered, ["origin", CLUSTER], SALES_AND_STOCK)
    cluster_curves = pack_curves(
        build_demand_curves(cluster_sums, ["origin", CLUSTER], fit="grid").rows,
        CLUSTER,
        "cluster_curve",
    )
    category_curves = pack_curves(
        _build_level_adjusted_curves(sums), CATEGORY, "category_curve"
    )
    total_curves = category_curves.filter(F.col(CATEGORY).isNull()).select(
        "origin", F.col("category_curve").alias("total_curve")
    )

    # Repartition first, because each SKU explodes into one row per week of its history.
    skus = snapshot.packed_sku_series().join(snapshot.sku_clusters(), SKU, "left")
    skus = materialize(skus.repartition(get_parallelism(snapshot.spark), SKU))
    return (
        _explode_forecast_origins(skus, F.col("first_week"), latest_origin)
        .withColumn("age", weeks_between("first_week", "origin"))
        .filter(F.col("age") <= F.size("values"))
        .join(total_curves, "origin", "left")
        .join(category_curves, ["origin", CATEGORY], "left")
        .join(cluster_curves, ["origin", CLUSTER], "left")
    )


def train(inputs: DataFrame) -> LinearRegressionModel:
    """Fit the weighted regression on all completed quarters from :func:`build_model_inputs`."""
    sales_level = 1 + sum(F.col(name) for name in FEATURES) / len(FEATURES)
    examples = _build_examples(inputs.filter(F.col("quarters_back") > 0))
    weighted = examples.select(
        *FEATURES, "actual", (sales_level**-_NOISE_EXPONENT).alias("weight")
    )

    # A weak prior towards equal coefficients keeps the fit well defined when features are collinear.
    prior = inputs.sparkSession.range(len(FEATURES), numPartitions=1).select(
        *[
            (F.col("id") == index).cast("double").alias(name)
            for index, name in enumerate(FEATURES)
        ],
        F.lit(1 / len(FEATURES)).alias("actual"),
        F.lit(1.0).alias("weight"),
    )
    estimator = LinearRegression(
        labelCol="actual", weightCol="weight", fitIntercept=False, solver="normal"
    )
    return estimator.fit(_with_feature_vector(materialize(weighted).unionByName(prior)))


def predict(model: LinearRegressionModel, inputs: DataFrame) -> DataFrame:
    """Return the latest quarter's ``forecast`` for SKUs that have a row in the week before it starts."""
    predictions = model.transform(
        _with_feature_vector(
            _build_examples(inputs.filter(F.col("quarters_back") == 0))
        )
    )
    return predictions.select(
        SKU, WEEK, F.greatest("prediction", F.lit(0.0)).alias("forecast")
    )


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.array(*FEATURES)))


def _explode_forecast_origins(
    df: DataFrame, week: Column, latest_origin: date
) -> DataFrame:
    """Repeat each row for every ``origin`` after its ``week``, stepping back by quarter from ``latest_origin``."""
    max_quarters_back = F.floor(
        (weeks_between(week, F.lit(latest_origin)) - 1) / HORIZON
    )
    exploded = df.withColumn(
        "quarters_back", F.explode(F.sequence(F.lit(0), max_quarters_back))
    )
    return exploded.withColumn(
        "origin", add_weeks(F.lit(latest_origin), -HORIZON * F.col("quarters_back"))
    )


def _build_level_adjusted_curves(sums: DataFrame) -> DataFrame:
    """Add each category's mean level to its seasonal curve so that ratios are meaningful.

    The chain-wide curve has a null category.
    """
    series = sums.unionByName(
        aggregate_weekly(sums, ["origin"], SALES_AND_STOCK), allowMissingColumns=True
    )
    n_weeks = weeks_between(F.min(WEEK), F.max(WEEK)) + 1
    join_key = F.struct("origin", CATEGORY)
    levels = series.groupBy(join_key.alias("curve")).agg(
        (F.sum(sales_per_item()) / n_weeks).alias("level")
    )
    with_levels = build_sparse_curves(series, ["origin", CATEGORY]).join(
        levels, join_key == F.col("curve")
    )
    return with_levels.withColumn(
        "seasonality", F.col("level") + F.col("smooth_seasonality")
    )


def _build_examples(inputs: DataFrame) -> DataFrame:
    """Build the features and the ``actual`` label for every week of each input quarter."""
    step = F.col("step")

    def forecast_from_curve(curve_col: str, scale_col: str, fallback: Column) -> Column:
        return F.coalesce(
            finite_or_null(F.col(scale_col) * F.get(curve_col, WEEKS_PER_YEAR + step)),
            fallback,
        )

    def forecast_from_history(offset: int) -> Column:
        return F.col("own_scale") * F.get("own_pattern", step + 1 + offset)

    by_total = forecast_from_curve("total_curve", "total_scale", F.col("year_level"))
    by_category = forecast_from_curve("category_curve", "category_scale", by_total)
    weekly_inputs = _build_origin_features(inputs).withColumn(
        "step", F.explode(F.lit(list(range(HORIZON))))
    )
    return weekly_inputs.select(
        SKU,
        add_weeks("origin", step).alias(WEEK),
        F.coalesce(F.get("values", F.col("age") + step), F.lit(0.0)).alias("actual"),
        "quarter_level",
        "year_level",
        by_total.alias("by_total"),
        by_category.alias("by_category"),
        forecast_from_curve("cluster_curve", "cluster_scale", by_category).alias(
            "by_cluster"
        ),
        forecast_from_curve("cluster_curve", "late_scale", by_category).alias(
            "by_cluster_lately"
        ),
        F.coalesce(forecast_from_history(0), by_category).alias("own_week"),
        F.coalesce(
            (forecast_from_history(-1) + forecast_from_history(1)) / 2, by_category
        ).alias("own_adjacent_weeks"),
    )


def _build_origin_features(inputs: DataFrame) -> DataFrame:
    """Compute each SKU's sales levels and curve scale factors as of the forecast origin.

    ``own_pattern`` holds the SKU's mean sales in prior years for each week of the quarter, plus one week on either side.
    """
    age = F.col("age")
    n_years = F.floor(F.col("age") / WEEKS_PER_YEAR).cast("int")

    def sales_mean(n_weeks: Column | int) -> Column:
        lookback = F.least(F.lit(n_weeks), age)
        return F.greatest(
            array_mean(F.slice("values", age - lookback + 1, lookback)), F.lit(0.0)
        )

    def curve_mean(curve_col: str, n_weeks: Column) -> Column:
        return array_mean(F.slice(curve_col, WEEKS_PER_YEAR - n_weeks + 1, n_weeks))

    def scale_factor(level_col: str, curve_col: str, n_weeks: int) -> Column:
        lower_bound = _MIN_CURVE_SHARE * curve_mean(curve_col, F.lit(WEEKS_PER_YEAR))
        return F.try_divide(
            level_col,
            F.greatest(
                curve_mean(curve_col, F.least(F.lit(n_weeks), age)), lower_bound
            ),
        )

    def same_week_mean(step: Column) -> Column:
        indices = F.sequence(
            age - WEEKS_PER_YEAR * n_years + F.pmod(step, F.lit(WEEKS_PER_YEAR)),
            age - 1,
            F.lit(WEEKS_PER_YEAR),
        )
        return F.greatest(
            array_mean(F.transform(indices, lambda index: F.get("values", index))),
            F.lit(0.0),
        )

    return inputs.withColumns(
        {"quarter_level": sales_mean(HORIZON), "year_level": sales_mean(WEEKS_PER_YEAR)}
    ).withColumns(
        {
            "total_scale": scale_factor("year_level", "total_curve", WEEKS_PER_YEAR),
            "category_scale": scale_factor(
                "year_level", "category_curve", WEEKS_PER_YEAR
            ),
            "cluster_scale": scale_factor(
                "year_level", "cluster_curve", WEEKS_PER_YEAR
            ),
            "late_scale": scale_factor("quarter_level", "cluster_curve", HORIZON),
            "own_scale": F.try_divide(
                "year_level", sales_mean(WEEKS_PER_YEAR * n_years)
            ),
            "own_pattern": F.when(
                n_years > 0,
                F.transform(F.sequence(F.lit(-1), F.lit(HORIZON)), same_week_mean),
            ),
        }
    )
