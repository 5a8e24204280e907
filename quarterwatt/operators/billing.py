"""Monthly invoicing based on each contract's price and fee models.

``contract_months`` computes the aggregates for all models in a single pass over the estimates.
Payouts, fees and invoice entries are then simple projections of its output. If contract terms are
missing, the amount is null and a reason is reported; it never silently defaults to 0.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarterwatt.functions.columns import is_true, value_if
from quarterwatt.functions.frames import union_by_name
from quarterwatt.functions.numbers import VAT_RATE, quarter_hour_mwh, sum_columns, total
from quarterwatt.functions.timegrid import delivery_date, local_month
from quarterwatt.operators.contracts import (
    FEE_MODELS,
    FEE_ON_MARKET_VALUE,
    FEE_PER_MW,
    FEE_PER_MWH,
    FIXED_PRICE,
    MARKET_PRICE,
    PRICE_MODELS,
    in_force_on,
)
from quarterwatt.operators.estimates import best_estimates

INVOICE_KEY = ("invoice_month", "contract_id")
MIN_CORRECTION_EUR = 0.005

_TERM_COLUMNS = (
    "asset_id",
    "capacity",
    "price_model",
    "price",
    "fee_model",
    "fee",
    "fee_percent",
)


@dataclass(frozen=True)
class _Charge:
    """A contract's monthly amount, its unpriced energy, and a reason code if the amount is null."""

    eur: Column
    unpriced_mwh: Column
    problem: Column

    def gaps(self) -> list[Column]:
        """Return the reason codes for an incomplete amount, each null unless it applies."""
        return [self.problem, F.when(self.unpriced_mwh != 0, "no_market_price")]


def with_prices(estimates: DataFrame, prices: DataFrame) -> DataFrame:
    """Left join quarter-hourly prices to the estimates, leaving missing prices null."""
    return estimates.join(prices, "delivery_start", "left")


def production_aggregates() -> dict[str, Column]:
    """Return the aggregates for payouts and fees, based on the market price ``vwap_eur_mwh``."""
    energy = quarter_hour_mwh("best_kw")
    price = F.col("vwap_eur_mwh")
    return {
        "production_mwh": total(energy),
        "market_value_eur": total(energy * price),
        "unvalued_mwh": total(energy, where=price.isNull()),
    }


def redispatch_aggregates() -> dict[str, Column]:
    """Return the aggregates for redispatch, based on the compensation price ``price_eur_mwh``."""
    is_curtailed = F.col("redispatched")
    price = F.col("price_eur_mwh")
    curtailed_energy = F.when(is_curtailed, quarter_hour_mwh("forecast_kw"))
    return {
        "quarter_hours": F.count_if(is_curtailed),
        "without_forecast": F.count_if(is_curtailed & F.isnull("forecast_kw")),
        "redispatched_mwh": total(curtailed_energy),
        "uncompensated_mwh": total(curtailed_energy, where=price.isNull()),
        "compensation_eur": total(curtailed_energy * price),
    }


def provisional_aggregates() -> dict[str, Column]:
    """Return the aggregates that measure how much of an invoice lacks final meter readings."""
    is_provisional = F.col("data_source") != "final"
    return {
        "billed_quarter_hours": F.count("*"),
        "provisional_quarter_hours": F.count_if(is_provisional),
        "provisional_mwh": total(quarter_hour_mwh("best_kw"), where=is_provisional),
    }


def contract_months(
    priced_estimates: DataFrame,
    contracts: DataFrame,
    aggregates: Mapping[str, Column],
    *group_cols: str
) -> DataFrame:
    """Compute ``aggregates`` per contract and month over its days in force, keeping its terms.

    Contracts cover whole local days, so quarter-hours are pre-aggregated per asset and day
    before the join. If contracts overlap, the day counts towards each of them.
    """
    daily_totals = _aggregate_contract_days(
        priced_estimates, contracts, aggregates, *group_cols
    )
    return daily_totals.groupBy(*group_cols, *INVOICE_KEY, *_TERM_COLUMNS, "email").agg(
        *sum_columns(*aggregates)
    )


def compute_infeed_payout(monthly_totals: DataFrame) -> DataFrame:
    """Compute the owner's infeed payout at a fixed price or the quarter-hourly market price."""
    payout = _compute_payout()
    return monthly_totals.select(
        *INVOICE_KEY,
        "asset_id",
        "price_model",
        "production_mwh",
        payout.unpriced_mwh.alias("unpriced_mwh"),
        payout.eur.alias("payout_eur"),
        payout.problem.alias("problem"),
    )


def fees(monthly_totals: DataFrame) -> DataFrame:
    """Compute the fee charged to the owner: per MWh, per installed MW or on market value."""
    fee = _compute_fee()
    return monthly_totals.select(
        *INVOICE_KEY,
        "fee_model",
        "production_mwh",
        fee.unpriced_mwh.alias("unpriced_mwh"),
        fee.eur.alias("fee_eur"),
        fee.problem.alias("problem"),
    )


def redispatch_payout(monthly_totals: DataFrame) -> DataFrame:
    """Return the owner's compensation for the forecast energy of curtailed quarter-hours."""
    return monthly_totals.filter(F.col("quarter_hours") > 0).select(
        *INVOICE_KEY,
        "quarter_hours",
        "without_forecast",
        "redispatched_mwh",
        F.col("uncompensated_mwh").alias("unpriced_mwh"),
        F.col("compensation_eur").alias("payout_eur"),
    )


def find_uncompensated_quarter_hours(curtailments: DataFrame) -> DataFrame:
    """Return curtailed quarter-hours missing a forecast or price. Prices must already be joined."""
    lacks_forecast = F.isnull("forecast_kw")
    lacks_price = F.isnull("price_eur_mwh")
    return curtailments.filter(lacks_forecast | lacks_price).select(
        "asset_id",
        "delivery_start",
        lacks_forecast.alias("lacks_forecast"),
        lacks_price.alias("lacks_price"),
    )


def grid_operator_claims(curtailments: DataFrame, contracts: DataFrame) -> DataFrame:
    """Compute the monthly compensation to claim from the grid operator for contracted assets.

    Curtailed energy is claimed once, however many contracts cover it. ``paid_out_eur`` is the
    amount paid to owners, which exceeds the claim where contracts overlap.
    """
    claim_cols = ("redispatched_mwh", "uncompensated_mwh", "compensation_eur")
    return (
        _aggregate_contract_days(curtailments, contracts, redispatch_aggregates())
        .groupBy("invoice_month", "asset_id", "delivery_date")
        .agg(
            *(F.max(name).alias(name) for name in claim_cols),
            F.sum("compensation_eur").alias("paid"),
        )
        .groupBy("invoice_month")
        .agg(
            F.count_distinct("asset_id").alias("assets"),
            *sum_columns("redispatched_mwh"),
            F.sum("uncompensated_mwh").alias("unpriced_mwh"),
            F.sum("compensation_eur").alias("claim_eur"),
            F.sum("paid").alias("paid_out_eur"),
        )
    )


def build_invoice_entries(
    monthly_totals: DataFrame, vat_rate: float = VAT_RATE
) -> DataFrame:
    """Build four entries per invoice: infeed, fees, redispatch and total.

    Positive amounts are owed to the owner. ``reasons`` lists why an entry is not ``complete``.
    """
    payout, fee = _compute_payout(), _compute_fee()
    payout_reasons = payout.gaps()
    fee_reasons = fee.gaps()
    redispatch_reasons = [
        F.when(F.col("uncompensated_mwh") != 0, "no_compensation_price"),
        F.when(F.col("without_forecast") != 0, "no_forecast"),
    ]
    all_reasons = payout_reasons + fee_reasons + redispatch_reasons
    entries = F.array(
        _build_entry("infeed", "production_mwh", payout.eur, payout_reasons),
        _build_entry("fees", "production_mwh", 0 - fee.eur, fee_reasons),
        _build_entry(
            "redispatch",
            "redispatched_mwh",
            F.col("compensation_eur"),
            redispatch_reasons,
        ),
        _build_entry("total", "production_mwh", _net_total(payout, fee), all_reasons),
    )
    net = F.col("net_eur")
    vat = net * vat_rate
    return monthly_totals.select(*INVOICE_KEY, F.inline(entries)).select(
        *INVOICE_KEY,
        "entry",
        "volume_mwh",
        F.try_divide(net, "volume_mwh").alias("unit_net_eur_mwh"),
        net,
        vat.alias("vat_eur"),
        (net + vat).alias("gross_eur"),
        (F.size("reasons") == 0).alias("complete"),
        "reasons",
    )


def invoice_list(monthly_totals: DataFrame, entries: DataFrame) -> DataFrame:
    """Return one row per invoice with its recipient, totals and provisional volume."""
    return monthly_totals.join(
        entries.filter(F.col("entry") == "total"), list(INVOICE_KEY)
    ).select(
        *INVOICE_KEY,
        "asset_id",
        "email",
        F.col("billed_quarter_hours").alias("quarter_hours"),
        "provisional_quarter_hours",
        "production_mwh",
        "provisional_mwh",
        "net_eur",
        "vat_eur",
        "gross_eur",
        "complete",
    )


def find_incomplete_entries(entries: DataFrame) -> DataFrame:
    """Return one row per incomplete invoice entry and reason, excluding the total entry."""
    incomplete = entries.filter(~F.col("complete") & (F.col("entry") != "total"))
    return incomplete.select(
        *INVOICE_KEY, "entry", F.explode("reasons").alias("reason")
    )


def first_invoice_cutoff_date() -> Column:
    """Return the first invoice's inclusive meter file cutoff: the day after the delivery month."""
    return F.add_months(local_month("delivery_start"), 1)


def get_first_and_current_estimates(sources: DataFrame) -> DataFrame:
    """Return both the first-invoice (``is_first``, using ``earlier_kw``) and current estimates."""
    meter_value = value_if("is_first", "earlier_kw").otherwise(F.col("final_kw"))
    versioned_sources = sources.withColumn("is_first", F.explode(F.lit([True, False])))
    return best_estimates(
        versioned_sources.withColumn("final_kw", meter_value), "is_first"
    )


def compute_first_and_current_totals(monthly_totals_by_version: DataFrame) -> DataFrame:
    """Compute each invoice's net total at month end (0 if not issued) and its current net total."""
    is_first = F.col("is_first")
    net = _net_total(_compute_payout(), _compute_fee())
    first_net = F.when(F.bool_or(is_first), F.max(F.when(is_first, net))).otherwise(0.0)
    return monthly_totals_by_version.groupBy(*INVOICE_KEY).agg(
        first_net.alias("first_net_eur"),
        F.max(F.when(~is_first, net)).alias("current_net_eur"),
    )


def with_corrections(totals: DataFrame, vat_rate: float = VAT_RATE) -> DataFrame:
    """Add the latest version number, and a correction if the first and current totals differ."""
    first_net = F.col("first_net_eur")
    current_net = F.col("current_net_eur")
    gross_factor = 1 + vat_rate
    needs_correction = F.abs(current_net - first_net) > MIN_CORRECTION_EUR
    correction = F.when(
        needs_correction, gross_factor * current_net - gross_factor * first_net
    ).otherwise(0.0)
    return totals.select(
        *INVOICE_KEY,
        first_net,
        current_net,
        F.when(needs_correction, 2).otherwise(1).alias("latest_version"),
        correction.alias("correction_gross_eur"),
    )


def build_invoice_version(
    totals: DataFrame, net_col: str, vat_rate: float = VAT_RATE
) -> DataFrame:
    """Return net and gross amounts for the invoice version whose net total is in ``net_col``."""
    gross = F.col(net_col) * (1 + vat_rate)
    return totals.select(
        *INVOICE_KEY, F.col(net_col).alias("net_eur"), gross.alias("gross_eur")
    )


def portfolio_margin(
    pnl: DataFrame, monthly_totals: DataFrame, imbalance_costs: DataFrame
) -> DataFrame:
    """Compute the monthly margin: trading PnL plus fees, minus payouts and imbalance costs.

    Redispatch compensation is excluded because it is a pass-through item.
    """
    month = local_month("delivery_start").alias("month_start")
    payout = _compute_payout().eur
    fee = _compute_fee().eur
    cash_flows = union_by_name(
        pnl.select(month, F.col("pnl_eur").alias("trading_eur")),
        imbalance_costs.select(month, F.col("cost_eur").alias("imbalance_eur")),
        monthly_totals.select(
            F.col("invoice_month").alias("month_start"),
            payout.alias("payout_eur"),
            fee.alias("fee_eur"),
            (payout.isNull() | fee.isNull()).alias("has_problem"),
        ),
    )
    total_pnl = total("trading_eur")
    total_payouts = total("payout_eur")
    total_fees = total("fee_eur")
    total_imbalance = total("imbalance_eur")
    return cash_flows.groupBy("month_start").agg(
        total_pnl.alias("trading_eur"),
        total_payouts.alias("payout_eur"),
        total_fees.alias("fee_eur"),
        total_imbalance.alias("imbalance_eur"),
        (total_pnl + total_fees - total_payouts - total_imbalance).alias("margin_eur"),
        F.count_if("has_problem").alias("contracts_with_problem"),
    )


def _aggregate_contract_days(
    priced_estimates: DataFrame,
    contracts: DataFrame,
    aggregates: Mapping[str, Column],
    *group_cols: str
) -> DataFrame:
    daily_totals = priced_estimates.groupBy(
        *group_cols, "asset_id", delivery_date()
    ).agg(*(expr.alias(name) for name, expr in aggregates.items()))
    return (
        daily_totals.join(contracts, "asset_id")
        .filter(in_force_on("delivery_date"))
        .withColumn("invoice_month", F.trunc("delivery_date", "month"))
    )


def _compute_payout() -> _Charge:
    model = F.col("price_model")
    is_market_based = model == MARKET_PRICE
    fixed_payout = F.col("production_mwh") * F.col("price")
    amount = F.when(model == FIXED_PRICE, fixed_payout).when(
        is_market_based, F.col("market_value_eur")
    )
    return _build_charge(
        amount, is_market_based, model.isin(*PRICE_MODELS), "missing_price"
    )


def _compute_fee() -> _Charge:
    model = F.col("fee_model")
    is_market_based = model == FEE_ON_MARKET_VALUE
    amount = (
        F.when(model == FEE_PER_MWH, F.col("production_mwh") * F.col("fee"))
        .when(model == FEE_PER_MW, F.col("capacity") * F.col("fee"))
        .when(is_market_based, F.col("market_value_eur") * F.col("fee_percent") / 100)
    )
    return _build_charge(
        amount, is_market_based, model.isin(*FEE_MODELS), "missing_terms"
    )


def _build_charge(
    amount: Column, is_market_based: Column, is_known_model: Column, null_reason: str
) -> _Charge:
    return _Charge(
        amount,
        unpriced_mwh=value_if(is_market_based, "unvalued_mwh").otherwise(0.0),
        problem=F.when(~is_true(is_known_model), "unknown_model").when(
            amount.isNull(), null_reason
        ),
    )


def _net_total(payout: _Charge, fee: _Charge) -> Column:
    return payout.eur - fee.eur + F.col("compensation_eur")


def _build_entry(
    name: str, volume_col: str, net: Column, reasons: list[Column]
) -> Column:
    return F.struct(
        F.lit(name).alias("entry"),
        F.col(volume_col).alias("volume_mwh"),
        net.alias("net_eur"),
        F.array_distinct(F.array_compact(F.array(*reasons))).alias("reasons"),
    )
