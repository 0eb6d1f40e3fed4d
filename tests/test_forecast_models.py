"""Test forecasting models with no closed-form solution against brute force, known series and held-out months."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.functions.times import month_label
from blotter.models.arima import forecast_arima
from blotter.models.changepoints import forecast_changepoints
from blotter.models.comparison import compare_models, backtest_origins
from blotter.models.quarterly import rolling_forecasts
from blotter.models.seasonal import forecast_trend_season
from blotter.operators.series import with_month_label
from blotter.plans.forecasts.stations import (
    forecast_stations_changepoint,
    run_model_selection,
)
from blotter.plans.forecasts.transports import complete_months
from blotter.sources.datasets import FIRE_CALLS
from blotter.sources.tables import Table
from tests.comparison import assert_same_rows, fetch_sql_rows

parametrize_tables = pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])

SERIES_SCHEMA = "key int, month int, y bigint"
SEASONAL_PATTERN = np.array([30, 20, 5, -10, -25, -30, -20, -10, 0, 5, 15, 20])
SERIES_SQL = {
    "hospital_transport_arima": "(SELECT NULL AS station_area, month, count(*) AS y FROM transports GROUP BY month)",
    "station_arima_forecasts": "station_series",
}


def series_to_rows(*series) -> list[tuple]:
    return [
        (key, month, round(y))
        for key, counts in enumerate(series)
        for month, y in enumerate(counts)
    ]


def compute_arima_errors(counts, phi, theta):
    """Return the sum of squared errors and last residual of the ARIMA(1,1,1) recurrence. Coefficients may be arrays."""
    diffs, residual, sse = np.diff(counts), 0.0, 0.0
    for previous, current in zip(diffs, diffs[1:]):
        residual = current - phi * previous - theta * residual
        sse = sse + residual**2
    return sse, residual


def assert_best_arima(forecasts: list[dict], counts: list[int]) -> None:
    forecasts = sorted(forecasts, key=lambda row: row["step"])
    assert [(row["step"], row["months"], row["last_count"]) for row in forecasts] == [
        (step, len(counts), counts[-1]) for step in (1, 2, 3)
    ]
    if len(counts) < 10:
        assert all(
            row[name] is None
            for row in forecasts
            for name in ("phi", "theta", "sse", "forecast")
        )
        return
    phi = forecasts[0]["phi"]
    theta = forecasts[0]["theta"]
    sse, residual = compute_arima_errors(counts, phi, theta)
    grid = np.linspace(-0.99, 0.99, 199)
    assert max(abs(phi), abs(theta)) <= 0.99
    assert forecasts[0]["sse"] == pytest.approx(sse, abs=1e-9)
    assert (
        sse <= 1.01 * compute_arima_errors(counts, grid[:, None], grid)[0].min() + 1e-9
    )
    diffs = (phi * (counts[-1] - counts[-2]) + theta * residual) * phi ** np.arange(3)
    assert [row["forecast"] for row in forecasts] == pytest.approx(
        counts[-1] + diffs.cumsum(), abs=1e-9
    )


@parametrize_tables
@pytest.mark.parametrize("query", SERIES_SQL)
def test_arima_fits_as_well_as_full_grid_search(result, query, tables, data_dirs):
    sql = f"""
        SELECT station_area, list(y ORDER BY month), strftime(max(month) + INTERVAL 1 MONTH, '%Y-%m')
        FROM {SERIES_SQL[query]} GROUP BY station_area"""
    series = fetch_sql_rows(sql, data_dirs[tables])
    assert result.num_rows == 3 * len(series)
    for station, counts, next_month in series:
        forecasts = [
            row for row in result.to_pylist() if row.get("station_area") == station
        ]
        assert min(row["month_year"] for row in forecasts) == next_month
        assert_best_arima(forecasts, counts)


def test_arima_on_short_flat_and_spiky_series(frame):
    rng = np.random.default_rng(1)
    series = [
        [4] * 9,
        [4] * 10,
        list(range(12)),
        [0, 9] * 8,
        [1] + [0] * 20,
        [0] * 20 + [50],
    ]
    series += [
        rng.poisson(rng.choice([0.3, 3, 300]), rng.integers(10, 16)).tolist()
        for _ in range(150)
    ]
    rows = (
        forecast_arima(frame(SERIES_SCHEMA, series_to_rows(*series)), ["key"], 3)
        .toArrow()
        .to_pylist()
    )
    for key, counts in enumerate(series):
        assert_best_arima([row for row in rows if row["key"] == key], counts)


def test_arima_recovers_known_coefficients(frame):
    shocks = np.random.default_rng(2).normal(0, 100, 2000)
    diffs = [0.0]
    for previous, current in zip(shocks, shocks[1:]):
        diffs.append(0.6 * diffs[-1] + current + 0.3 * previous)
    fit = forecast_arima(
        frame(SERIES_SCHEMA, series_to_rows(np.cumsum(diffs))), ["key"], 1
    ).first()
    assert (fit.phi, fit.theta) == pytest.approx((0.6, 0.3), abs=0.06)


def test_trend_season_extrapolates_noiseless_series(frame):
    # Seasonality that is symmetric within the year does not bias the least-squares slope over whole years.
    y_true = [100 + 2 * month + abs(2 * (month % 12) - 11) for month in range(39)]
    fitted_df = forecast_trend_season(
        frame(SERIES_SCHEMA, series_to_rows(y_true[:36])), ["key"], 3
    ).orderBy("month")
    assert [row.predicted for row in fitted_df.collect()] == pytest.approx(y_true)


def test_changepoint_model_detects_slope_change_missed_by_linear_trend(frame):
    months = np.arange(132)
    y_true = (
        300
        + 5 * months
        - 8 * np.maximum(months - 60, 0)
        + SEASONAL_PATTERN[months % 12]
    )
    series_df = frame(
        SERIES_SCHEMA,
        series_to_rows(
            (y_true + np.random.default_rng(3).normal(0, 5, 132))[:120], [7], [0, 0, 0]
        ),
    )
    fits = forecast_changepoints(series_df, ["key"], 12).orderBy("month").toPandas()
    piecewise_fit = fits[fits.key == 0]
    linear_fit = (
        forecast_trend_season(series_df, ["key"], 12)
        .where("key = 0")
        .orderBy("month")
        .toPandas()
    )

    assert set(fits.key) == {0, 2}
    assert piecewise_fit[
        piecewise_fit.month.between(52, 68)
    ].slope_change.sum() == pytest.approx(-8, abs=1)
    assert (
        0.7
        <= piecewise_fit[:120]
        .y.between(piecewise_fit[:120].lower, piecewise_fit[:120].upper)
        .mean()
        <= 0.92
    )
    assert (
        np.abs(piecewise_fit.predicted - y_true)[120:].mean()
        < 10
        < np.abs(linear_fit.predicted - y_true)[120:].mean()
    )


@parametrize_tables
@pytest.mark.parametrize(
    "query", ["demand_trend_changepoints", "hospital_transport_changepoints"]
)
def test_changepoint_components_sum_to_prediction_and_intervals_cover_most_months(
    result, query, tables
):
    fits = result.to_pandas()
    history = fits.dropna(subset="observed")
    assert fits.empty == (tables == "empty")
    assert np.allclose(fits.trend + fits.seasonal, fits.predicted)
    assert (fits.lower >= 0).all() and fits.predicted.between(
        fits.lower, fits.upper
    ).all()
    assert history.observed.between(history.lower, history.upper).sum() >= 0.75 * len(
        history
    )


def make_transport(year: int, month: int, day: int = 10, station: str = "01") -> dict:
    ts = datetime(year, month, day)
    return {
        "unit_type": "MEDIC",
        "station_area": station,
        "received_timestamp": ts,
        "hospital_timestamp": ts,
    }


def test_complete_months_excludes_only_first_and_last_month_of_calls(frame):
    calls = [
        make_transport(2022, 10),
        make_transport(2022, 11),
        make_transport(2023, 1),
        make_transport(2023, 3) | {"unit_type": "ENGINE"},
    ]
    expected = [("2022-11", 1), ("2022-12", 0), ("2023-01", 1), ("2023-02", 0)]
    assert_same_rows(
        with_month_label(complete_months(frame(FIRE_CALLS.schema, calls))), expected
    )


def test_backtest_origins_leave_three_complete_months_for_evaluation(frame):
    series_df = complete_months(
        frame(FIRE_CALLS.schema, [make_transport(2020, 1), make_transport(2023, 3, 14)])
    )
    origins_df = series_df.select(
        backtest_origins([], horizon=3, origins=12).alias("origins")
    )
    labels = origins_df.select(F.transform("origins", month_label)).first()[0]
    assert labels == ["2021-12", *[f"2022-{n:02}" for n in range(1, 12)]]


def test_seasonality_has_no_discontinuity_at_two_years_of_history(frame):
    counts = 300 + SEASONAL_PATTERN[np.arange(24) % 12]
    fits = (
        forecast_changepoints(
            frame(SERIES_SCHEMA, series_to_rows(counts[:23], counts)), ["key"], 1
        )
        .where("month < 23")
        .toPandas()
    )
    short_seasonal, long_seasonal = (
        fits[fits.key == key].sort_values("month").seasonal.to_numpy() for key in (0, 1)
    )
    assert np.ptp(short_seasonal) > np.ptp(
        SEASONAL_PATTERN
    ) / 2 and short_seasonal == pytest.approx(
        long_seasonal, abs=np.ptp(SEASONAL_PATTERN) / 10
    )


@pytest.mark.parametrize("tables", ["sample", "empty"])
@pytest.mark.parametrize("query", ["select_and_publish_forecasts"])
def test_selects_model_with_lowest_backtest_mae_per_station(
    spark, result, query, tables, data_dirs
):
    backtests = result.to_pandas()
    sql = "SELECT station_area, list(y ORDER BY month) FROM station_series GROUP BY 1 HAVING count(*) > 1"
    series = dict(fetch_sql_rows(sql, data_dirs[tables]))
    assert set(backtests.station_area) == series.keys()
    for station, group in backtests.sort_values(["model", "origin"]).groupby(
        "station_area"
    ):
        assert (
            len(group) == 3 * 13 * 3
            and list(group[group.horizon == 3].actual.dropna())
            == series[station][-12:] * 3
        )
        mae_by_model = (group.forecast - group.actual).abs().groupby(group.model).mean()
        assert list(group.mae) == pytest.approx(list(mae_by_model[group.model]))
        assert set(group[group.chosen].model) == {mae_by_model.idxmin()}
    if tables == "sample":
        sse_by_model = (
            ((backtests.forecast - backtests.actual) ** 2)
            .groupby(backtests.model)
            .sum()
        )
        assert sse_by_model.changepoints <= 1.5 * sse_by_model.trend_season
        latest = backtests[
            (backtests.model == "changepoints") & backtests.actual.isna()
        ]
        forecasts_df = forecast_stations_changepoint(
            FIRE_CALLS.load(spark, data_dirs[tables])
        ).orderBy("station_area", "month_year")
        expected = [
            row.predicted
            for row in forecasts_df.collect()
            if row.month_year > latest.origin.max()
        ]
        assert list(
            latest.sort_values(["station_area", "horizon"]).forecast
        ) == pytest.approx(expected)


def test_series_too_short_to_backtest_falls_back_to_changepoint_model(
    spark, data_folder, tmp_path
):
    calls = [
        make_transport(2022, 12) | {"unit_type": "ENGINE"},
        make_transport(2023, 2),
        make_transport(2023, 3, station="02"),
    ]
    backtests_df = run_model_selection(
        spark, FIRE_CALLS.table(data_folder(fire_calls=calls)), Table(str(tmp_path))
    )
    assert backtests_df.count() == 9 and backtests_df.where("mae is not null").isEmpty()
    published_df = (
        Table(str(tmp_path)).read(spark).withColumn("forecast", F.round("forecast"))
    )
    assert_same_rows(
        published_df,
        [("01", "changepoints", f"2023-0{month}", 1.0) for month in (4, 5, 6)],
    )


def test_models_are_compared_on_held_out_months(frame):
    def forecast_historical_max(series_df, keys, horizon):
        future_month = F.explode(
            F.sequence(F.max("month") + 1, F.max("month") + horizon)
        )
        return series_df.groupBy(*keys).agg(
            F.max("y").alias("predicted"), future_month.alias("month")
        )

    models = {"line": forecast_trend_season, "highest": forecast_historical_max}
    scores_df = compare_models(
        frame(SERIES_SCHEMA, series_to_rows(range(0, 300, 10))),
        ["key"],
        models,
        horizon=2,
        origins=5,
    )
    expected = [
        ("line", 1, 0.0),
        ("line", 2, 0.0),
        ("highest", 1, 10.0),
        ("highest", 2, 20.0),
    ]
    assert_same_rows(
        scores_df,
        [(0, model, horizon, 5, error, error) for model, horizon, error in expected],
    )


@parametrize_tables
@pytest.mark.parametrize("query", ["transport_model_comparison"])
def test_every_model_is_scored_at_every_origin_and_horizon(result, query, tables):
    assert result.num_rows == (0 if tables == "empty" else 9)
    assert all(
        row["forecasts"] == 12 and 0 <= row["mae"] <= row["rmse"] + 1e-9
        for row in result.to_pylist()
    )


@parametrize_tables
@pytest.mark.parametrize("query", ["request_volume_forecasts"])
def test_request_forecasts_are_no_worse_than_seasonal_naive_baseline(
    result, query, tables, data_dirs
):
    sql = """
        SELECT category, strftime(created, '%Y-%m') AS month, count(*) FROM dated_requests WHERE category IS NOT NULL
        GROUP BY category, month QUALIFY count(*) FILTER (month < '2022') OVER (PARTITION BY category) >= 24"""
    counts = {
        (category, month): count
        for category, month, count in fetch_sql_rows(sql, data_dirs[tables])
    }
    forecasts = result.to_pandas()
    keys = list(zip(forecasts.category, forecasts.month_year))
    assert sorted(keys) == sorted(
        {
            (category, f"2022-{month:02}")
            for category, _ in counts
            for month in range(1, 13)
        }
    )
    assert list(forecasts.actual) == [counts.get(key, 0) for key in keys]
    assert (forecasts.lower >= 0).all() and forecasts.forecast.between(
        forecasts.lower, forecasts.upper
    ).all()
    if tables == "sample":
        prior_year_counts = [
            counts.get((category, month.replace("2022", "2021")), 0)
            for category, month in keys
        ]
        naive_mae = (forecasts.actual - prior_year_counts).abs().mean()
        assert (forecasts.actual - forecasts.forecast).abs().mean() <= naive_mae
        assert forecasts.actual.between(forecasts.lower, forecasts.upper).mean() >= 0.7
        assert (forecasts.upper - forecasts.lower).mean() <= 4 * naive_mae


def test_quarterly_forecast_has_no_lookahead_leakage(frame):
    counts = np.random.default_rng(4).poisson(50, 48)
    forecasts_df = rolling_forecasts(
        frame(SERIES_SCHEMA, series_to_rows(counts, [*counts[:39], *counts[39:] * 10])),
        ["key"],
    )
    quarter_df = forecasts_df.where("month between 39 and 41").drop("y")
    assert_same_rows(
        quarter_df.where("key = 0").drop("key"), quarter_df.where("key = 1").drop("key")
    )


def test_rolling_forecasts_track_growing_and_plateaued_series(frame):
    months = np.arange(144)
    growing, plateaued = (
        50 * (100 + SEASONAL_PATTERN[months % 12]) * 1.01 ** np.minimum(months, end)
        for end in (144, 96)
    )
    forecasts = (
        rolling_forecasts(
            frame(SERIES_SCHEMA, series_to_rows(growing, plateaued)), ["key"]
        )
        .where("month >= 132")
        .toPandas()
    )
    assert list(forecasts.forecast) == pytest.approx(list(forecasts.y), rel=0.02)
