"""Best-of-infeed (the maximum of forecast and measurement) and its portfolio metrics.

This series feeds the flat-rate invoices and the performance report. For the estimate based on
source priority, see ``estimates``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import value_if
from quarterwatt.functions.labels import technology_code
from quarterwatt.functions.numbers import (
    EPSILON,
    safe_divide,
    root_mean_square,
    sum_columns,
)
from quarterwatt.functions.timegrid import local_date
from quarterwatt.operators.series import (
    ASSET_QUARTER_KEY,
    aggregate_assets_and_portfolio,
    align_series,
)

POWER_COLUMNS = ("forecast_kw", "measured_kw", "best_of_infeed_kw")


def compute_best_of_infeed(
    forecast: DataFrame, measured: DataFrame, by_date: bool = False
) -> DataFrame:
    """Return the maximum of forecast and measured power, treating missing and negative values as 0.

    Ties are attributed to the forecast, unless it is empty or, with ``by_date``, has no rows on
    that local date. Query plans that use ``data_source`` check this with a subquery on the
    forecast, so pass a materialized forecast when that column is needed.
    """
    aligned = align_series(
        forecast.select(*ASSET_QUARTER_KEY, "value_kw"),
        measured.select(*ASSET_QUARTER_KEY, "measured_kw"),
    )
    forecast_kw = F.greatest("value_kw", F.lit(0.0))
    measured_kw = F.greatest("measured_kw", F.lit(0.0))
    if by_date:
        day = local_date("delivery_start")
        has_no_forecast = ~F.array_contains(
            forecast.agg(F.collect_set(day)).scalar(), day
        )
    else:
        has_no_forecast = forecast.limit(1).agg(F.count("*") == 0).scalar()
    use_measurement = has_no_forecast | (measured_kw - forecast_kw > EPSILON)
    return aligned.select(
        "asset_id",
        technology_code("asset_id").alias("asset_type"),
        "delivery_start",
        forecast_kw.alias("forecast_kw"),
        measured_kw.alias("measured_kw"),
        F.greatest(forecast_kw, measured_kw).alias("best_of_infeed_kw"),
        F.when(use_measurement, "measured").otherwise("forecast").alias("data_source"),
    )


def portfolio_infeed(infeed: DataFrame) -> DataFrame:
    """Sum the portfolio's forecast, measured and best-of-infeed power per quarter-hour."""
    power_sums = (F.sum(name).alias(f"portfolio_{name}") for name in POWER_COLUMNS)
    return infeed.groupBy("delivery_start").agg(
        *power_sums, F.count("*").alias("assets_contributing")
    )


def aggregate_infeed_by_type(infeed: DataFrame) -> DataFrame:
    """Sum the power columns per quarter-hour and asset type, with an ``ALL`` rollup across types."""
    return (
        infeed.withColumn("asset_type", F.explode(F.array("asset_type", F.lit("ALL"))))
        .groupBy("delivery_start", "asset_type")
        .agg(*sum_columns(*POWER_COLUMNS), F.count("*").alias("assets_contributing"))
    )


def infeed_metrics(infeed: DataFrame) -> DataFrame:
    """Return a single row of summary metrics.

    Accuracy is 100% minus the portfolio's RMSE as a percentage of its mean measured power,
    floored at 0.
    """
    totals = aggregate_assets_and_portfolio(
        infeed,
        *sum_columns(*POWER_COLUMNS),
        F.count("*").alias("asset_rows"),
        F.max("best_of_infeed_kw").alias("largest_kw"),
    )
    forecast, measured, best = (
        value_if("is_portfolio", name) for name in POWER_COLUMNS
    )
    relative_error = safe_divide(root_mean_square(forecast - measured), F.avg(measured))
    return totals.agg(
        F.greatest(100 * (1 - relative_error), F.lit(0.0)).alias("forecast_accuracy"),
        F.count_if(~F.col("is_portfolio")).alias("total_assets"),
        (F.sum(best) / F.sum(value_if("is_portfolio", "asset_rows"))).alias(
            "avg_best_of_infeed_kw"
        ),
        F.max("largest_kw").alias("max_asset_performance_kw"),
        F.max(best).alias("portfolio_peak_kw"),
        F.avg(best).alias("portfolio_avg_kw"),
    )
