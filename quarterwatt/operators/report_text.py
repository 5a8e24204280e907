"""Render the performance report as lines of text."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.frames import union_by_name
from quarterwatt.operators.performance import asset_performance, portfolio_performance

LINE_SORT_COLUMNS = ("section_no", "asset_id", "line_no")

# Either literal text, or a format string followed by the names of its argument columns.
LineTemplate = str | tuple[str, ...]

_DOUBLE_RULE = "=" * 80
_RULE = "-" * 80

_HEADING = (
    _DOUBLE_RULE,
    "PORTFOLIO PERFORMANCE REPORT",
    _DOUBLE_RULE,
    ("Delivery dates: %s", "period"),
    ("Report date: %s", "run_date"),
)
_OVERVIEW = (
    "",
    "PORTFOLIO OVERVIEW",
    _RULE,
    ("Assets: %d", "total_assets"),
    ("Capacity: %,.3f MW", "total_capacity_mw"),
    ("Production: %,.2f MWh", "total_actual_mwh"),
    ("Capacity factor: %,.1f%%", "portfolio_capacity_factor_pct"),
    ("Forecast accuracy: %,.1f%%", "portfolio_accuracy_pct"),
)
_FINANCES = (
    "",
    "FINANCIAL PERFORMANCE",
    _RULE,
    ("Revenue: €%,.2f", "total_revenue_eur"),
    ("Imbalance cost: €%,.2f", "total_imbalance_cost_eur"),
    ("Net revenue: €%,.2f", "net_revenue_eur"),
    ("Market price: €%.2f/MWh", "avg_market_price"),
)
_ASSETS_TITLE = ("", "ASSET PERFORMANCE", _RULE)
_ASSET_BLOCK = (
    "",
    ("%s", "title"),
    ("  Type: %s", "asset_type"),
    ("  Capacity: %,.3f MW", "capacity_mw"),
    ("  Production: %,.2f MWh", "total_actual_mwh"),
    ("  Capacity factor: %,.1f%%", "capacity_factor_pct"),
    ("  Forecast accuracy: %,.1f%%", "forecast_accuracy_pct"),
    ("  Revenue: €%,.2f", "total_revenue_eur"),
    ("  Imbalance cost: €%,.2f", "imbalance_cost_eur"),
    ("  Net revenue: €%,.2f", "net_revenue_eur"),
)
_FOOTER = ("", _DOUBLE_RULE)


def render_report_lines(totals: DataFrame, run_date: date) -> DataFrame:
    """Render the heading, portfolio overview, financials and one block per asset, in order.

    Lines are numbered within their block and ordered by ``LINE_SORT_COLUMNS``, so the report is
    sorted and written in parallel for any number of assets. ``totals`` should be the materialized
    output of ``asset_totals``.
    """
    null_asset_id = F.lit(None).cast("string").alias("asset_id")
    period = F.concat(
        F.min(F.array_min("dates")), F.lit(" to "), F.max(F.array_max("dates"))
    )
    report_metadata = totals.agg(
        null_asset_id,
        F.coalesce(period, F.lit("none")).alias("period"),
        F.lit(run_date.isoformat()).alias("run_date"),
    )
    portfolio = portfolio_performance(totals).select("*", null_asset_id)
    single_line_title = F.regexp_replace(
        F.format_string("%s (%s)", "asset_name", "asset_id"), r"\R", " "
    )
    assets = asset_performance(totals).withColumn("title", single_line_title)
    return union_by_name(
        _render_section(report_metadata, 1, "heading", _HEADING),
        _render_section(portfolio, 2, "overview", _OVERVIEW),
        _render_section(portfolio, 3, "finances", _FINANCES),
        _render_section(report_metadata, 4, "assets", _ASSETS_TITLE),
        _render_section(assets, 4, "assets", _ASSET_BLOCK),
        _render_section(report_metadata, 5, "end", _FOOTER),
    ).orderBy(*LINE_SORT_COLUMNS)


def _render_section(
    df: DataFrame, section_no: int, name: str, templates: Sequence[LineTemplate]
) -> DataFrame:
    """Render the templates for each input row, producing one output row per line."""
    lines = (
        F.lit(template) if isinstance(template, str) else F.format_string(*template)
        for template in templates
    )
    return df.select(
        "asset_id", F.posexplode(F.array(*lines)).alias("place", "line")
    ).select(
        F.lit(section_no).alias("section_no"),
        F.lit(name).alias("section"),
        "asset_id",
        (F.col("place") + 1).alias("line_no"),
        "line",
    )
