"""Validate queries that have no SQL equivalent against brute-force implementations or holdout data."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from demandcycles.queries import (
    categories,
    clusters,
    curves,
    curves_sql,
    forecasts,
    sku_series,
    sku_series_sql,
    sku_similarity,
    sums_sql,
    weekly_job,
    weekly_job_sql,
)
from demandcycles.queries.shared_sql import DEMAND, FEATURE, SKU_ROWS, SKUS
from tests import brute_force
from tests.support import (
    TABLES,
    assert_matches_sql,
    assert_same_rows,
    get_data_dir,
    collect_sorted_rows,
    run_sql,
)

WEEK_COLUMN = "begin_of_week"
MONDAYS = list(pd.date_range("2015-03-02", "2021-03-08", freq="W-MON").date)


def sql_to_pandas(sql, data_dir):
    return run_sql(sql, data_dir).to_pandas()


def drop_constant_series(wide):
    return wide[wide.min(axis=1) < wide.max(axis=1)]


def build_category_dendrogram(features):
    """Names, distances, merges and cuts of the categories in rows of ``(category_level, week, y)``."""
    wide = drop_constant_series(
        features.pivot(index="category_level", columns="week", values="y").fillna(0)
    )
    distances = (
        brute_force.distance_matrix(wide.values) if len(wide) else np.empty((0, 0))
    )
    return list(wide.index), distances, *brute_force.ward(list(wide.index), distances)


def get_cluster_labels(cuts):
    return {
        name: f"SEAS_CLUSTER{cluster_id}"
        for name, cluster_id in brute_force.assign_cluster_ids(cuts, 8).items()
    }


def assert_best_fits(fitted_curves, valid_series):
    """Assert that each curve spans its series plus two years and fits at least as well as a 0.1-step grid search."""
    assert fitted_curves.keys() == valid_series.keys()
    for (key, y), min_sse in zip(
        valid_series.items(), brute_force.grid_search_min_sse(valid_series.values())
    ):
        assert len(fitted_curves[key]) == len(y) + 104
        assert (
            (np.log1p(fitted_curves[key][: len(y)]) - y) ** 2
        ).sum() <= min_sse + 1e-9


@pytest.fixture(scope="module")
def larger():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="module")
def sku_sales(larger):
    """Return a SKU-by-week sales matrix, with NaN outside each SKU's active date range."""
    sales = sql_to_pandas(sku_series_sql.FILL_WEEK_GAPS, larger)
    return sales.pivot(index="sku_id", columns=WEEK_COLUMN, values="qty").reindex(
        columns=MONDAYS
    )


@pytest.fixture(scope="module")
def chain_tree(warehouse):
    sql = f"""WITH {DEMAND}
        SELECT category_level, week, {FEATURE} AS y FROM finished WHERE year(week) >= 2018 GROUP BY ALL"""
    return build_category_dendrogram(sql_to_pandas(sql, warehouse))


def test_learned_clusters_and_dendrogram_match_brute_force(
    spark, warehouse, chain_tree
):
    _, _, merges, cuts = chain_tree
    assert dict(
        collect_sorted_rows(clusters.learned_category_clusters(spark, warehouse))
    ) == get_cluster_labels(cuts)
    assert collect_sorted_rows(clusters.ward_merge_tree(spark, warehouse)) == [
        (step, left, right, pytest.approx(height, abs=1e-7), size)
        for step, (left, right, height, size) in enumerate(merges, 1)
    ]
    assignments = collect_sorted_rows(
        clusters.ward_clusters(spark, warehouse),
        "n_clusters",
        "category_level",
        "cluster_no",
    )
    assert assignments == [
        (n, *member)
        for n in (4, 8, 16)
        for member in sorted(brute_force.assign_cluster_ids(cuts, n).items())
    ]
    expected_labels = [
        (f"SEAS_CLUSTER{cluster_id}", members[0], len(members))
        for cluster_id, members in enumerate(cuts[8], 1)
    ]
    assert (
        collect_sorted_rows(clusters.cluster_label(spark, warehouse)) == expected_labels
    )


def test_weekly_job_persists_cluster_mapping_for_each_run(spark, warehouse, chain_tree):
    stored_df = weekly_job.refresh_stored_mapping(spark, warehouse)
    learned_df = stored_df.where(
        "run_date = '2021-03-17' AND mapping_source = 'learned'"
    )
    assert dict(
        collect_sorted_rows(learned_df, "category_level", "cluster_name")
    ) == get_cluster_labels(chain_tree[3])
    static_df = categories.static_category_clusters(
        spark, warehouse, run_date=date(2021, 3, 10)
    )
    assert collect_sorted_rows(
        stored_df.subtract(learned_df),
        "run_date",
        "mapping_source",
        "category_level",
        "cluster_name",
    ) == [
        (date(2021, 3, 10), "static", *row)
        for row in collect_sorted_rows(static_df, "category_level", "cluster_name")
    ]


def test_ward_cut_quality_matches_brute_force(spark, warehouse, chain_tree):
    names, distances, _, cuts = chain_tree
    expected = []
    for n in range(2, 17):
        labels = np.array(
            [brute_force.assign_cluster_ids(cuts, n)[name] for name in names]
        )
        sizes = np.bincount(labels)[1:]
        within_cluster_sse = sum(
            distances[labels == label].var(axis=0).sum() * size
            for label, size in enumerate(sizes, 1)
        )
        scores = map(
            pytest.approx,
            (within_cluster_sse, brute_force.silhouette(distances, labels)),
        )
        expected.append((n, sizes.min(), sizes.max(), *scores))
    assert collect_sorted_rows(clusters.ward_cut_quality(spark, warehouse)) == expected


def test_drift_between_static_and_learned_cluster_mappings(
    spark, warehouse, chain_tree
):
    static = dict(sql_to_pandas("FROM cluster_map", warehouse).values)
    learned = get_cluster_labels(chain_tree[3])
    common_categories = sorted(static.keys() & learned.keys())
    overlap = pd.crosstab(
        pd.Series([static[name] for name in common_categories]),
        pd.Series([learned[name] for name in common_categories]),
    )
    assert collect_sorted_rows(clusters.cluster_mapping_drift(spark, warehouse)) == [
        (
            old,
            new,
            count,
            count / (overlap.loc[old].sum() + overlap[new].sum() - count),
            overlap.loc[old].idxmax() == new,
        )
        for (old, new), count in overlap.stack().items()
        if count
    ]
    comparison = collect_sorted_rows(clusters.cluster_categories(spark, warehouse))
    assert comparison == [
        (name, static.get(name), learned.get(name)) for name, _, _ in comparison
    ]
    assert {row[0] for row in comparison} >= {*learned, "Flat Goods"}


def test_categories_are_clustered_independently_per_shop(spark, warehouse):
    sql = f"""WITH {DEMAND}
        SELECT shop_id, category_level, week, {FEATURE} AS y FROM finished WHERE year(week) >= 2018 GROUP BY ALL"""
    trees = {
        shop: build_category_dendrogram(group)
        for shop, group in sql_to_pandas(sql, warehouse).groupby("shop_id")
    }
    expected = [
        (shop, *member)
        for shop, tree in trees.items()
        for member in sorted(get_cluster_labels(tree[3]).items())
    ]
    assert (
        collect_sorted_rows(clusters.shop_category_clusters(spark, warehouse))
        == expected
    )
    merges = [
        (shop, step, *merge[:2])
        for shop, tree in trees.items()
        for step, merge in enumerate(tree[2], 1)
    ]
    assert (
        collect_sorted_rows(
            clusters.ward_linkage(spark, warehouse),
            "shop_id",
            "step",
            "left_name",
            "right_name",
        )
        == merges
    )


def test_shops_are_clustered_by_seasonal_profile(spark, larger):
    next_year_sql = f"FROM ({curves_sql.SHOP_SEASONAL_CURVES}) WHERE {WEEK_COLUMN} BETWEEN '2021-03-15' AND '2022-03-07'"
    profiles = (
        sql_to_pandas(next_year_sql, larger)
        .pivot(index=WEEK_COLUMN, columns="shop_id", values="smooth_seasonality")
        .dropna(axis=1)
    )
    points = ((profiles - profiles.mean()) / profiles.std(ddof=0)).T
    _, cuts = brute_force.ward(list(points.index), points.values)
    expected = sorted(
        (shop, cluster_id, len(shops))
        for cluster_id, shops in enumerate(cuts[8], 1)
        for shop in shops
    )
    assert collect_sorted_rows(clusters.shop_ward_clusters(spark, larger)) == expected


@pytest.mark.parametrize("recluster", [False, True], ids=["hand_kept", "learned"])
def test_weekly_job_persists_total_and_best_fit_cluster_curves(
    spark, warehouse, chain_tree, recluster
):
    stored_df = (
        weekly_job.refresh_curves_reclustered
        if recluster
        else weekly_job.refresh_curves
    )(spark, warehouse)
    total_df = stored_df.where("curve = 'total' AND cluster_name = 'ALL'").selectExpr(
        WEEK_COLUMN, "seasonality AS smooth_seasonality"
    )
    assert_matches_sql(total_df, weekly_job_sql.TOTAL_SEASONAL_CURVE, warehouse)
    stored_df = stored_df.where("curve = 'cluster'").drop("curve")
    if not recluster:
        assert_same_rows(weekly_job.cluster_demand_curves(spark, warehouse), stored_df)

    mapping = (
        get_cluster_labels(chain_tree[3])
        if recluster
        else dict(sql_to_pandas("FROM cluster_map", warehouse).values)
    )
    category_totals = sql_to_pandas(
        f"FROM ({sums_sql.CATEGORY_WEEKLY}) WHERE year({WEEK_COLUMN}) >= 2016",
        warehouse,
    )
    valid_series = {}
    for cluster, group in category_totals.groupby(
        category_totals.category_level.map(mapping)
    ):
        week_range = pd.date_range(
            group[WEEK_COLUMN].min(), group[WEEK_COLUMN].max(), freq="W-MON"
        ).date
        weekly_totals = (
            group.groupby(WEEK_COLUMN)
            .sum(numeric_only=True)
            .reindex(week_range, fill_value=0)
        )
        ratio = (
            (weekly_totals.qty_capped / weekly_totals.num_instock_items)
            .fillna(0)
            .values
        )
        if len(ratio) >= 104 and np.isfinite(ratio).all() and (ratio > -1).all():
            valid_series[cluster] = np.log1p(ratio)
    fitted_curves = {
        name: group.seasonality.values
        for name, group in stored_df.toPandas()
        .sort_values(WEEK_COLUMN)
        .groupby("cluster_name")
    }
    assert_best_fits(fitted_curves, valid_series)


def test_each_valid_shop_cluster_series_has_best_fit_curve(spark, warehouse):
    keys = ["shop_id", "cluster_name"]
    series = (
        sql_to_pandas(sums_sql.CLUSTER_WEEKLY_SERIES, warehouse)
        .sort_values(WEEK_COLUMN)
        .groupby(keys)
        .log_sales_norm
    )
    valid_series = {
        key: y.values for key, y in series if len(y) >= 104 and y.notna().all()
    }
    result = (
        curves.shop_cluster_demand_curves(spark, warehouse)
        .toPandas()
        .sort_values(WEEK_COLUMN)
    )
    fitted_curves = {
        key: group.seasonality.values for key, group in result.groupby(keys)
    }
    assert (-2, "NO_STOCK") not in fitted_curves and (-3, "IDLE") in fitted_curves
    assert_best_fits(fitted_curves, valid_series)


def test_sku_model_sse_is_reproducible_and_no_worse_than_grid_search(spark, warehouse):
    series = (
        sql_to_pandas(sku_series_sql.FILL_WEEK_GAPS, warehouse)
        .sort_values(WEEK_COLUMN)
        .groupby("sku_id")
        .qty
    )
    valid_series = {sku: y.values for sku, y in series if len(y) >= 104}
    models = forecasts.holt_winters_fit(spark, warehouse).collect()
    assert {model.sku_id: model.n_weeks for model in models} == {
        sku: len(y) for sku, y in valid_series.items()
    }
    min_sse = dict(
        zip(valid_series, brute_force.grid_search_min_sse(valid_series.values()))
    )
    for sku, _, alpha, beta, gamma, level, trend, season, sse in models:
        fitted = brute_force.holt_winters(
            valid_series[sku], (alpha, beta, gamma), level, trend, season
        )
        assert sse == pytest.approx(
            ((valid_series[sku] - fitted) ** 2).sum(), rel=1e-12, abs=1e-9
        )
        assert sse <= min_sse[sku] * (1 + 1e-7) + 1e-9


def test_pivot_panel_contains_weekly_ratios_per_cluster(spark, warehouse):
    sql = f"""WITH {DEMAND} SELECT cluster_name, {WEEK_COLUMN}, sum(sales) / nullif(sum(stock), 0) AS y
        FROM finished WHERE cluster_name IS NOT NULL GROUP BY ALL"""
    expected = (
        sql_to_pandas(sql, warehouse)
        .pivot(index=WEEK_COLUMN, columns="cluster_name", values="y")
        .fillna(0)
    )
    result = (
        categories.pivot_panel(spark, warehouse)
        .toPandas()
        .set_index(WEEK_COLUMN)
        .sort_index()
    )
    pd.testing.assert_frame_equal(result, expected, check_names=False)


def test_both_fit_methods_beat_mean_baseline_for_year_round_clusters(spark, larger):
    sql = f"SELECT *, qty_capped / num_instock_items AS y FROM ({sums_sql.CLUSTER_WEEKLY})"
    sales = (
        sql_to_pandas(sql, larger)
        .pivot(index=WEEK_COLUMN, columns="cluster_name", values="y")
        .dropna(axis=1)
    )
    result = (
        curves.cluster_curve_backtest(spark, larger)
        .toPandas()
        .set_index("cluster_name")
        .loc[sales.columns]
    )
    assert len(result) > 0 and (result.n_weeks == 52).all()
    np.testing.assert_allclose(
        result.mae_last_year, sales.diff(52).abs().tail(52).mean()
    )
    baseline_mae = (sales.tail(52) - sales.iloc[-104:-52].mean()).abs().mean()
    assert (
        max(result.mae_least_squares.sum(), result.mae_grid.sum()) < baseline_mae.sum()
    )


def test_prediction_interval_coverage_and_score_on_holdout(spark, larger, sku_sales):
    result = (
        forecasts.forecast_intervals(spark, larger)
        .toPandas()
        .sort_values(["sku_id", WEEK_COLUMN])
    )
    eligible_sales = sku_sales[sku_sales.iloc[:, -130:].notna().all(axis=1)]
    assert (
        list(result.sku_id) == list(eligible_sales.index.repeat(26))
        and len(result) >= 2000
    )
    actual = eligible_sales.values[:, -26:].ravel()
    last_year = eligible_sales.values[:, -78:-26]
    assert (result.actual == actual).all() and result.forecast.between(
        result.range_low, result.range_high
    ).all()

    def compute_interval_score(low, high):
        return (high - low + 10 * abs(actual - actual.clip(low, high))).sum()

    assert (
        0.7 <= result.actual.between(result.range_low, result.range_high).mean() <= 0.92
    )
    baseline_score = compute_interval_score(
        last_year.min(axis=1).repeat(26), last_year.max(axis=1).repeat(26)
    )
    assert (
        compute_interval_score(result.range_low.values, result.range_high.values)
        < 0.7 * baseline_score
    )


def test_demand_model_beats_naive_baselines_without_data_leakage(
    spark, larger, sku_sales, tmp_path
):
    result = (
        forecasts.sku_demand_model(spark, larger)
        .toPandas()
        .sort_values(["sku_id", WEEK_COLUMN])
    )
    active_skus = sql_to_pandas(
        f"SELECT DISTINCT sku_id FROM sku_weeks WHERE {WEEK_COLUMN} = '2020-12-07' ORDER BY 1",
        larger,
    ).sku_id
    sales = sku_sales.loc[active_skus].fillna(0).values
    actual = sales[:, -13:]
    assert (
        list(result.sku_id) == list(active_skus.repeat(13))
        and (result.actual == actual.ravel()).all()
    )
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    baselines = [sales[:, -65:-52], sales[:, -26:-13].mean(axis=1, keepdims=True)]
    assert abs(result.forecast - result.actual).sum() < 0.8 * min(
        abs(baseline - actual).sum() for baseline in baselines
    )

    for name in TABLES:
        measure = {"weekly_demand": "qty_capped", "sku_weeks": "qty"}.get(name)
        replace_clause = (
            f"REPLACE (if({WEEK_COLUMN} >= '2020-12-14', 1000, {measure}) AS {measure})"
            if measure
            else ""
        )
        pq.write_table(
            run_sql(f"SELECT * {replace_clause} FROM {name}", larger),
            tmp_path / f"{name}.parquet",
        )
    perturbed_result = (
        forecasts.sku_demand_model(spark, str(tmp_path))
        .toPandas()
        .sort_values(["sku_id", WEEK_COLUMN])
    )
    np.testing.assert_allclose(
        perturbed_result.forecast, result.forecast, rtol=1e-9, atol=1e-9
    )


def test_best_model_forecast_selects_method_with_lowest_validation_mae(
    spark, larger, sku_sales
):
    def build_candidate_forecasts(cutoff, n_weeks):
        weeks = pd.date_range(cutoff, periods=n_weeks, freq="W-MON").date
        history = sku_sales.loc[:, sku_sales.columns < cutoff]
        mean = (
            history.fillna(0)
            .where(history.ffill(axis=1).notna())
            .iloc[:, -13:]
            .mean(axis=1)
        )
        candidates = {"mean": pd.DataFrame(dict.fromkeys(weeks, mean))}
        for method, query in methods.items():
            result = query(spark, larger, run_date=cutoff).toArrow().to_pandas()
            candidates[method] = result.pivot(
                index="sku_id", columns=WEEK_COLUMN, values=result.columns[-1]
            )[weeks]
        return {
            method: result.dropna().clip(lower=0)
            for method, result in candidates.items()
        }

    methods = {
        "naive": forecasts.seasonal_naive_forecast,
        "cluster": forecasts.sku_forecast_from_cluster,
        "holt_winters": forecasts.holt_winters_forecast,
    }
    validation_forecasts = build_candidate_forecasts(date(2020, 12, 14), 13)
    final_forecasts = build_candidate_forecasts(date(2021, 3, 15), 52)
    mae = {
        name: (result - sku_sales.fillna(0))
        .abs()
        .mean(axis=1)[final_forecasts[name].index]
        for name, result in validation_forecasts.items()
    }
    mae = pd.DataFrame(mae)
    best_methods = mae.round(6).fillna(np.inf).idxmin(axis=1)
    result = (
        forecasts.sku_best_model_forecast(spark, larger)
        .toPandas()
        .sort_values(["sku_id", WEEK_COLUMN])
    )
    assert list(result.method) == list(best_methods.repeat(52)) and set(
        best_methods
    ) == set(validation_forecasts)
    np.testing.assert_allclose(result.trial_mae, mae.min(axis=1).repeat(52), atol=1e-6)
    expected = [
        final_forecasts[method].loc[sku] for sku, method in best_methods.items()
    ]
    np.testing.assert_allclose(result.forecast, np.ravel(expected), atol=1e-7)


def test_approx_sku_neighbors_are_close_to_exact_nearest_neighbors(
    spark, larger, sku_sales
):
    recent_sales = sku_sales.loc[:, date(2018, 1, 1) :]
    vectors = drop_constant_series(np.log1p(recent_sales.where(recent_sales > -1, 0)))
    exact_corr = vectors.T.corr() - 3 * np.eye(len(vectors))
    result = (
        sku_similarity.approx_sku_neighbors(spark, larger)
        .toPandas()
        .sort_values(["sku_id", "place"])
    )
    assert (
        list(result.sku_id) == list(vectors.index.repeat(5))
        and not result.duplicated(["sku_id", "neighbor_id"]).any()
    )
    assert (
        result.correlation >= -np.sort(-exact_corr.values)[:, :5].ravel() - 0.02
    ).mean() >= 0.9
    np.testing.assert_allclose(
        result.correlation,
        [exact_corr.at[pair] for pair in zip(result.sku_id, result.neighbor_id)],
        atol=1e-9,
    )


def test_sku_profiles_are_assigned_to_nearest_centroid(spark, larger):
    profiles_sql = f"""SELECT sku_id, (({WEEK_COLUMN} - DATE '2018-01-01') // 7 + 520) % 52 AS slot, any_value(seasonal) AS seasonal
        FROM ({sku_series_sql.DECOMPOSE_SERIES}) GROUP BY ALL"""
    profiles = sql_to_pandas(profiles_sql, larger).pivot(
        index="slot", columns="sku_id", values="seasonal"
    )
    points = (profiles / profiles.std(ddof=0)).T[profiles.std(ddof=0) >= 1e-6]
    result = (
        sku_similarity.sku_profile_clusters(spark, larger)
        .toPandas()
        .set_index("sku_id")
        .sort_index()
    )
    assert result.index.equals(points.index) and set(result.cluster_no) == set(
        range(1, 9)
    )
    centroid_distances = np.linalg.norm(
        points.values[:, None] - points.groupby(result.cluster_no).mean().values, axis=2
    )
    np.testing.assert_allclose(
        result.distance,
        centroid_distances[np.arange(len(result)), result.cluster_no - 1],
        atol=1e-7,
    )
    assert (centroid_distances.argmin(axis=1) + 1 == result.cluster_no).mean() >= 0.98


def test_approx_item_counts_are_close_to_exact_counts(spark, larger):
    exact_sql = f"""WITH {SKU_ROWS}, {SKUS}
        SELECT category_level, date_trunc('quarter', week)::DATE, count(*),
            count(DISTINCT sku_id) FILTER (units > 0), count(DISTINCT sku_id) FILTER (in_stock)
        FROM sku_rows JOIN skus USING (sku_id) GROUP BY ALL ORDER BY ALL"""
    expected = [
        (*row[:3], *[pytest.approx(n, rel=0.05) for n in row[3:]])
        for row in sql_to_pandas(exact_sql, larger).values
    ]
    assert collect_sorted_rows(sku_series.approx_item_counts(spark, larger)) == expected


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, larger):
    sales = sql_to_pandas(
        f"WITH {SKU_ROWS}, {SKUS} FROM sku_rows JOIN skus USING (sku_id) WHERE units > 0",
        larger,
    )
    result = collect_sorted_rows(sku_series.approx_cap_quantiles(spark, larger))
    for (category, group), (*counts, p50, p95, p99) in zip(
        sales.groupby("category_level"), result, strict=True
    ):
        assert counts == [category, len(group), (group.qty > group.qty_cap).sum()]
        for probability, value in ((0.5, p50), (0.95, p95), (0.99, p99)):
            assert (
                value in group.qty.values
                and (group.qty < value).mean() - 0.002
                <= probability
                <= (group.qty <= value).mean() + 0.002
            )
