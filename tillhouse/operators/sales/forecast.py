"""Per-category revenue forecasts based on trend and seasonality, backtested on holdout months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    exp,
    explode,
    lit,
    log,
    month,
    regr_sxx,
    regr_sxy,
    tanh,
)

from tillhouse.functions.numbers import MONEY_TOTAL_TYPE, or_zero, ratio
from tillhouse.functions.times import month_label, month_index
from tillhouse.operators.sales.totals import period, totals_by
from tillhouse.session import checkpoint_to_parquet

HOLDOUT_MONTHS = 3

# At this many sales in a season, the category estimate and the pooled estimate have equal weight.
SHRINKAGE_PRIOR_SALES = 300

# Damping limit: at most this many months of growth are applied, regardless of distance from the reference month.
TREND_MONTHS = 120


def get_latest_months(sales: DataFrame, num_months: int) -> list[date]:
    """Return the latest ``num_months`` distinct ``month`` values, oldest first."""
    months = sales.select("month").distinct().orderBy(desc("month")).limit(num_months)
    return sorted(row.month for row in months.collect())


def backtest_forecast(
    sales: DataFrame, holdout_months: int = HOLDOUT_MONTHS
) -> DataFrame:
    """Forecast the latest months from earlier data and return forecast, actual and baseline revenue.

    The baseline is the category's mean over the last ``holdout_months`` training months. The result
    is empty if there are fewer training months than that.
    """
    totals = totals_by(sales, "category", period("month"))
    history = checkpoint_to_parquet(
        totals.select("category", "month", "revenue", "transactions")
    )
    months = get_latest_months(history, 2 * holdout_months)
    if len(months) < 2 * holdout_months:
        schema = f"category string, year_month string, actual {MONEY_TOTAL_TYPE}, baseline double, forecast double"
        return sales.sparkSession.createDataFrame([], schema)
    baseline_months = months[:holdout_months]
    target_months = months[holdout_months:]
    train_df = history.filter(col("month") < lit(target_months[0]))
    baselines = (
        train_df.filter(col("month").isin(baseline_months))
        .groupBy("category")
        .agg(F.sum("revenue").alias("recent"))
    )
    forecasts = forecast_revenue(train_df, target_months).join(
        baselines, "category", "left"
    )
    return forecasts.join(history, ["category", "month"], "left").select(
        "category",
        month_label("month").alias("year_month"),
        or_zero("revenue").cast(MONEY_TOTAL_TYPE).alias("actual"),
        ratio(or_zero("recent"), lit(holdout_months)).alias("baseline"),
        "forecast",
    )


def forecast_revenue(history: DataFrame, target_months: list[date]) -> DataFrame:
    """Forecast each category's revenue for ``target_months`` from its monthly revenue and transactions.

    All categories share one growth rate. Detrended revenue is predicted from the same calendar month
    in earlier years. A category's seasonal estimate is noisy when it has few sales, so it is shrunk
    toward a pooled estimate: its historical share of the seasonal revenue across all categories.
    """
    growth = _growth_factor(history, since=target_months[0])
    season = month("month").alias("season")
    detrended_df = history.select(
        "category",
        "month",
        season,
        "transactions",
        (col("revenue") / growth).alias("level"),
    )
    detrended_total, month_count = detrended_df.agg(
        F.sum("level"), count_distinct("month")
    ).first()

    category_shares = detrended_df.groupBy("category").agg(
        (F.sum("level") / detrended_total).alias("share")
    )
    season_totals = detrended_df.groupBy("season").agg(
        F.sum("level").alias("common"), count_distinct("month").alias("years")
    )
    category_season_totals = detrended_df.groupBy("category", "season").agg(
        F.sum("level").alias("own"), F.sum("transactions").alias("sales")
    )
    forecast_grid = category_shares.withColumn(
        "month", explode(lit(target_months))
    ).withColumn("season", season)

    pooled_estimate = coalesce(
        col("common") / col("years"), lit(detrended_total / month_count)
    ) * col("share")
    category_estimate = or_zero(col("own") / col("years"))
    weight = or_zero(col("sales") / (col("sales") + SHRINKAGE_PRIOR_SALES))
    return (
        forecast_grid.join(season_totals, "season", "left")
        .join(category_season_totals, ["category", "season"], "left")
        .select(
            "category",
            "month",
            (
                (weight * category_estimate + (1 - weight) * pooled_estimate) * growth
            ).alias("forecast"),
        )
    )


def compute_forecast_errors(backtest: DataFrame) -> DataFrame:
    """Return the total absolute errors of the forecast and the baseline, and their ratio."""
    forecast_error, baseline_error = (
        F.sum(F.abs(col(name) - col("actual"))) for name in ("forecast", "baseline")
    )
    return backtest.agg(
        forecast_error.alias("forecast_error"),
        baseline_error.alias("baseline_error"),
        ratio(forecast_error, baseline_error).alias("ratio"),
    )


def _growth_factor(history: DataFrame, since: date) -> Column:
    """Return the damped growth multiplier for ``month`` relative to ``since``.

    The rate is fitted within each calendar month across years, so seasonality is not mistaken for growth.
    """
    log_revenue_df = history.groupBy("month").agg(log(F.sum("revenue")).alias("size"))
    regression_sums = log_revenue_df.groupBy(month("month")).agg(
        regr_sxy("size", month_index("month")).alias("rise"),
        regr_sxx("size", month_index("month")).alias("run"),
    )
    growth_rate = (
        regression_sums.agg(ratio(F.sum("rise"), F.sum("run"))).first()[0] or 0.0
    )
    month_offset = month_index("month") - month_index(lit(since))
    return exp(growth_rate * TREND_MONTHS * tanh(month_offset / TREND_MONTHS))
