"""Forecast next year's obligations per district by exponential smoothing on a log scale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, explode, expr, lit

from geospend.workspace import materialize

# The weight of a year relative to the following year. 0 repeats the last year; 1 is a simple mean.
DECAYS = (0.0, 0.3, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0)
_BACKTEST_YEARS = 5


def forecast_obligations(trend: DataFrame, year: int) -> DataFrame:
    """Return each district's ``previous``, ``actual`` and ``forecast`` obligation for ``year``.

    ``trend`` must cover every district in every fiscal year. Yearly totals are noisy and
    heavy-tailed, so the forecast is a linear regression on a weighted mean of earlier log totals.
    The decay and coefficients are chosen by backtesting on the last few years, pooled across all
    districts. Amounts from ``year`` onwards do not affect the forecast.
    """
    log_level_sql = (
        "struct(fiscal_year, log1p(greatest(double(obligation), 0)) AS level)"
    )
    history_sql = f"collect_list({log_level_sql}) FILTER (WHERE fiscal_year < {year:d})"
    histories = materialize(
        trend.groupBy("geoid").agg(
            expr(f"sort_array({history_sql}, false).level AS levels"),
            expr(
                f"max(obligation) FILTER (WHERE fiscal_year = {year - 1:d}) AS previous"
            ),
            expr(f"max(obligation) FILTER (WHERE fiscal_year = {year:d}) AS actual"),
        )
    )
    decay, slope, intercept = _fit_best_params(histories)
    log_forecast_sql = (
        f"{intercept}D + {slope}D * {_weighted_mean_sql('levels', f'{decay}D')}"
    )
    forecast_sql = f"greatest(expm1({log_forecast_sql}), 0) AS forecast"
    return histories.selectExpr("geoid", "previous", "actual", forecast_sql)


def _fit_best_params(histories: DataFrame) -> tuple[float, float, float]:
    """Return the decay, slope and intercept with the lowest backtest error on recent years."""
    targets_sql = f"posexplode(slice(levels, 1, {_BACKTEST_YEARS})) AS (age, y)"
    backtests = (
        histories.selectExpr("levels", targets_sql)
        .withColumn("decay", explode(lit(list(DECAYS))))
        .selectExpr("decay", "y", "slice(levels, age + 2, size(levels)) AS earlier")
        .selectExpr("decay", "y", f"{_weighted_mean_sql('earlier', 'decay')} AS x")
    )
    fits = backtests.groupBy("decay").agg(
        expr("regr_slope(y, x) AS slope"),
        expr("regr_intercept(y, x) AS intercept"),
        expr("regr_r2(y, x) AS explained"),
    )
    best = fits.dropna().orderBy(desc("explained"), "decay").first()
    return (best.decay, best.slope, best.intercept) if best else (1.0, 1.0, 0.0)


def _weighted_mean_sql(levels: str, decay: str) -> str:
    """Build SQL for the weighted mean of an array ordered latest year first (null if empty)."""
    weighted_sum, total_weight = (
        f"aggregate(transform({levels}, (level, ago) -> {term}), 0D, (a, b) -> a + b)"
        for term in (f"level * pow({decay}, ago)", f"pow({decay}, ago)")
    )
    return f"try_divide({weighted_sum}, {total_weight})"
