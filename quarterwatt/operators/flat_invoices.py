"""Flat-rate invoices per asset, based on the best-of-infeed series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import first_matching_label, value_if
from quarterwatt.functions.numbers import (
    VAT_RATE,
    kw_to_mw,
    nan_to_null,
    round_half_even,
    sum_columns,
    total,
)
from quarterwatt.operators.series import ASSET_QUARTER_KEY

# Flat-rate invoices bill every infeed row as a full hour. Pass 0.25 for the physical energy.
HOURS_PER_ROW = 1.0


def preaggregate_infeed(infeed: DataFrame, events: DataFrame) -> DataFrame:
    """Sum rows without a matching event into one row per asset, with a null ``delivery_start``.

    Rows that match an event keep their timestamp. The smaller result produces the same invoices as
    the full series, which then only needs to be scanned once.
    """
    event_keys = (
        events.select(*ASSET_QUARTER_KEY).distinct().withColumn("is_named", F.lit(True))
    )
    return (
        infeed.join(event_keys, list(ASSET_QUARTER_KEY), "left")
        .groupBy(
            "asset_id", value_if("is_named", "delivery_start").alias("delivery_start")
        )
        .agg(*sum_columns("forecast_kw", "best_of_infeed_kw"))
    )


def build_flat_rate_invoices(
    assets: DataFrame,
    infeed: DataFrame,
    events: DataFrame,
    invoice_date: date,
    hours_per_row: float = HOURS_PER_ROW,
    vat_rate: float = VAT_RATE,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build an invoice per asset: payout minus fees plus redispatch compensation, with VAT.

    Compensation is based on the forecast for the event's quarter-hour. Events without a price or a
    matching infeed row are left off the invoice and counted in ``unmatched_events``. Amounts are
    rounded last. ``by`` lists additional grouping columns, which must exist in all three inputs;
    each group is invoiced separately.
    """
    invoice_keys = ["asset_id", *by]
    event_price = nan_to_null("compensation_price")
    event_totals = events.groupBy(*ASSET_QUARTER_KEY).agg(
        F.sum(event_price).alias("price_sum"),
        F.count(event_price).alias("priced_events"),
    )
    infeed_totals = (
        infeed.join(event_totals, list(ASSET_QUARTER_KEY), "left")
        .groupBy(*invoice_keys)
        .agg(
            F.sum("best_of_infeed_kw").alias("kw"),
            F.sum(F.col("forecast_kw") * F.col("price_sum")).alias("lost_kw_at_price"),
            F.sum("priced_events").alias("matched_events"),
        )
    )
    event_counts = events.groupBy(*invoice_keys).agg(F.count("*").alias("events"))

    production = kw_to_mw(F.zeroifnull("kw") * hours_per_row)
    compensation = kw_to_mw(F.zeroifnull("lost_kw_at_price") * hours_per_row)
    payout = production * F.col("price")
    fees = production * F.col("fee")
    net = payout - fees + compensation
    vat = net * vat_rate
    amounts = {
        "production_mwh": production,
        "base_payout": payout,
        "fees": fees,
        "redispatch_payout": compensation,
        "total_net": net,
        "vat": vat,
        "total_gross": net + vat,
    }
    return (
        assets.join(infeed_totals, invoice_keys, "left")
        .join(event_counts, invoice_keys, "left")
        .withColumns(amounts)
        .select(
            *invoice_keys,
            F.lit(invoice_date).alias("invoice_date"),
            *(round_half_even(name, 2).alias(name) for name in amounts),
            (F.zeroifnull("events") - F.zeroifnull("matched_events")).alias(
                "unmatched_events"
            ),
        )
    )


def unmatched_events(
    assets: DataFrame, infeed: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the redispatch events not compensated by any invoice, with the ``reason``."""
    billed_assets = assets.select("asset_id", F.lit(True).alias("is_billed"))
    infeed_keys = infeed.select(*ASSET_QUARTER_KEY, F.lit(True).alias("has_infeed"))
    reasons = {
        "unknown_asset": F.isnull("is_billed"),
        "no_infeed_row": F.isnull("has_infeed"),
        "no_price": nan_to_null("compensation_price").isNull(),
    }
    return (
        events.join(billed_assets, "asset_id", "left")
        .join(infeed_keys, list(ASSET_QUARTER_KEY), "left")
        .select(*events.columns, first_matching_label(reasons).alias("reason"))
        .filter(F.isnotnull("reason"))
    )


def invoice_totals(invoices: DataFrame) -> DataFrame:
    """Return a single row with the invoice count and the total and mean gross amount."""
    return invoices.agg(
        F.count("*").alias("total_invoices"),
        total("total_gross").alias("total_gross_eur"),
        F.avg("total_gross").alias("average_gross_eur"),
    )
