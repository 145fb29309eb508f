"""SKU-level models and forecasts. Holt-Winters requires at least two years of sales history per SKU."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcycles.columns import (
    CLUSTER,
    CATEGORY_LEVEL_COLUMNS,
    SALES_AND_STOCK,
    SKU,
    WEEK,
)
from demandcycles.functions.weeks import WEEKS_PER_YEAR, monday_of
from demandcycles.operators import holt_winters, series
from demandcycles.operators.forecast_quality import backtest, forecast_with_intervals
from demandcycles.operators.holt_winters import (
    DEFAULT_SMOOTHING_PARAMS,
    SmoothingParams,
)
from demandcycles.plans import demand_model
from demandcycles.plans.curves import build_demand_curves, build_total_curves
from demandcycles.plans.demand import CURVES_SINCE, cluster_sums
from demandcycles.plans.model_choice import select_best_forecasts
from demandcycles.plans.skus import build_curve_feed, forecast_from_cluster_curves
from demandcycles.plans.snapshot import Snapshot
from demandcycles.plans.stockouts import estimate_lost_sales
from demandcycles.queries import RUN_DATE
from demandcycles.runtime import materialize, new_shared_path
from demandcycles.sources.catalog_table import CatalogTable

HORIZON = 2 * WEEKS_PER_YEAR
QUARTER = WEEKS_PER_YEAR // 4


def future_weeks(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the forecast calendar: the 104 Mondays after each SKU's last observed week."""
    bounds = series.get_series_bounds(
        Snapshot(spark, sf_dir, run_date).sku_sales(), [SKU]
    )
    return series.explode_future_weeks(bounds, HORIZON).select(SKU, "horizon", WEEK)


def seasonal_naive_forecast(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Extend each series with at least a year of history by two years, repeating its last 52 weeks."""
    return series.repeat_cycle(
        Snapshot(spark, sf_dir, run_date).sku_series(), [SKU], "qty", HORIZON
    )


def holt_winters_fitted(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return one-step-ahead fitted values for each SKU, using the default smoothing parameters."""
    sales = Snapshot(spark, sf_dir, run_date).packed_sku_series()
    predictions = holt_winters.generate_predictions(
        holt_winters.fit_on_grid(sales, [DEFAULT_SMOOTHING_PARAMS], keep_history=True),
        [SKU],
    )
    return predictions.select(
        SKU, WEEK, F.col("observed").alias("qty"), F.col("predicted").alias("fitted")
    )


def holt_winters_forecast(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Fit and save a model per SKU with default smoothing parameters, then forecast two years from the saved models."""
    models_table = CatalogTable.fresh(spark, "sku_models")
    models_table.replace(
        holt_winters.fit_on_grid(
            Snapshot(spark, sf_dir, run_date).packed_sku_series(),
            [DEFAULT_SMOOTHING_PARAMS],
        )
    )
    return holt_winters.forecast(models_table.read(), [SKU], HORIZON)


def holt_winters_grid_fit(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Grid-search 27 parameter sets per SKU and return the best by SSE, with its SSE and final level and trend."""
    models = holt_winters.fit_on_grid(
        Snapshot(spark, sf_dir, run_date).packed_sku_series()
    )
    return models.select(
        SKU, "n_weeks", *SmoothingParams._fields, "sse", "final_level", "final_trend"
    )


def holt_winters_fit(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate each SKU's smoothing parameters and initial states by least squares, and save the models."""
    models_table = CatalogTable.fresh(spark, "sku_models")
    models_table.replace(
        holt_winters.fit_least_squares(
            Snapshot(spark, sf_dir, run_date).packed_sku_series()
        )
    )
    return models_table.read().select(
        SKU,
        "n_weeks",
        *SmoothingParams._fields,
        "start_level",
        "start_trend",
        "start_season",
        "sse",
    )


def append_horizon(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each SKU's actuals plus a one-year forecast from its best grid model, if any, for inventory planning."""
    sales = materialize(Snapshot(spark, sf_dir, run_date).packed_sku_series())
    forecasts = holt_winters.forecast(
        holt_winters.fit_on_grid(sales), [SKU], WEEKS_PER_YEAR
    )
    actuals = series.unpack_series(sales, [SKU], "qty").withColumn(
        "is_future", F.lit(False)
    )
    return actuals.union(forecasts.select(SKU, WEEK, "forecast", F.lit(True)))


def forecast_backtest(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Backtest Holt-Winters against a seasonal naive baseline, per SKU, on each of the last four quarters."""
    origins = [
        monday_of(run_date, -QUARTER * quarters_ago) for quarters_ago in (4, 3, 2, 1)
    ]
    errors = backtest(
        Snapshot(spark, sf_dir, run_date).packed_sku_series(), [SKU], origins, QUARTER
    )
    return errors.withColumnRenamed("actual", "actual_qty")


def forecast_intervals(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Hold out the last 26 weeks and return their forecasts, 80% prediction intervals and actual sales.

    Only includes SKUs that had two years of history at the forecast origin and are still active.
    """
    holdout_weeks = WEEKS_PER_YEAR // 2
    origin = monday_of(run_date, -holdout_weeks)
    sales = Snapshot(spark, sf_dir, run_date).sku_series()
    intervals = forecast_with_intervals(
        series.complete_weeks(sales, origin), [SKU], "qty", holdout_weeks
    )
    actuals = series.filter_since(sales, origin).withColumn(
        "n_weeks", F.count("*").over(series.full_series_window([SKU]))
    )
    actuals = actuals.filter(F.col("n_weeks") == holdout_weeks).select(
        SKU, WEEK, F.col("qty").alias("actual")
    )
    return actuals.join(intervals, [SKU, WEEK])


def sku_curve_feed(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the total and cluster curve values for each catalog SKU over the next 104 weeks."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    feed_table = CatalogTable.fresh(spark, "sku_curve_feed")
    weekly_by_category = materialize(
        series.aggregate_weekly(
            snapshot.finished_demand(), CATEGORY_LEVEL_COLUMNS, SALES_AND_STOCK
        )
    )
    weekly_by_cluster = cluster_sums(
        series.filter_since(weekly_by_category, CURVES_SINCE),
        snapshot.recode_rules,
        snapshot.cluster_map,
    )
    total_curves = build_total_curves(
        series.aggregate_weekly(weekly_by_category, [], SALES_AND_STOCK)
    )
    cluster_curves = build_demand_curves(weekly_by_cluster, [CLUSTER], fit="grid")
    feed_table.replace(
        build_curve_feed(
            snapshot.sku_clusters(),
            total_curves.rows,
            cluster_curves.rows,
            run_date,
            HORIZON,
        )
    )
    return feed_table.read()


def sku_forecast_from_cluster(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Forecast one year for each mapped SKU, including new ones, by scaling its cluster curve to its recent sales."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    curves = build_demand_curves(
        snapshot.cluster_sums(since=CURVES_SINCE), [CLUSTER], fit="grid"
    )
    return forecast_from_cluster_curves(
        snapshot.sku_weeks, snapshot.sku_clusters(), curves.rows, run_date
    )


def sku_best_model_forecast(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Write a one-year forecast for each SKU, including new ones, using the best method over its last quarter."""
    table = CatalogTable.fresh(spark, "sku_forecasts")
    table.replace(select_best_forecasts(Snapshot(spark, sf_dir, run_date)))
    return table.read()


def stockout_lost_sales(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the units lost in each stockout from the SKU's prior sales and its cluster curve."""
    snapshot = Snapshot(spark, sf_dir, run_date)
    curves = build_demand_curves(
        snapshot.cluster_sums(since=CURVES_SINCE), [CLUSTER], fit="grid"
    )
    return estimate_lost_sales(
        snapshot.sku_weeks, snapshot.sku_clusters(), curves.rows, run_date
    )


def sku_demand_model(
    spark: SparkSession, sf_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Train and save a global model for all SKUs with the last quarter held out, then forecast that quarter."""
    origin = monday_of(run_date, -demand_model.HORIZON)
    model_path = new_shared_path(spark, "sku_demand_model")
    inputs = demand_model.build_model_inputs(Snapshot(spark, sf_dir, origin))
    demand_model.train(inputs).save(model_path)
    forecasts = demand_model.predict(LinearRegressionModel.load(model_path), inputs)
    with_actuals = forecasts.join(
        Snapshot(spark, sf_dir, run_date).sku_sales(since=origin), [SKU, WEEK], "left"
    )
    return with_actuals.select(
        SKU, WEEK, F.coalesce("qty", F.lit(0.0)).alias("actual"), "forecast"
    )
