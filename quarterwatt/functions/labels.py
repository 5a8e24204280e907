"""Labels derived from asset ids, and number formatting for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterwatt.functions.columns import ColumnOrName, as_column, first_matching_label

# Technology codes embedded in asset ids, e.g. WND-DE-1000001.
WIND_CODE = "WND"
SOLAR_CODE = "SOL"


def is_wind(asset_id: ColumnOrName) -> Column:
    """Return whether an asset id contains the wind code."""
    return as_column(asset_id).contains(WIND_CODE)


def is_solar(asset_id: ColumnOrName) -> Column:
    """Return whether an asset id contains the solar code."""
    return as_column(asset_id).contains(SOLAR_CODE)


def technology_code(asset_id: ColumnOrName) -> Column:
    """Return the technology code used in the infeed series: ``WND``, ``SOL`` or ``UNKNOWN``."""
    codes = {WIND_CODE: is_wind(asset_id), SOLAR_CODE: is_solar(asset_id)}
    return first_matching_label(codes, otherwise="UNKNOWN")


def billing_type(asset_id: ColumnOrName) -> Column:
    """Return ``wind`` or ``solar``; invoices and reports treat every non-wind plant as solar."""
    return F.when(is_wind(asset_id), "wind").otherwise("solar")


def format_euros(amount: ColumnOrName) -> Column:
    """Format an amount, e.g. ``€1,234.50``."""
    return _format_or_null("€%,.2f", amount)


def format_price(price: ColumnOrName) -> Column:
    """Format a price, e.g. ``€1085.20/MWh``."""
    return _format_or_null("€%.2f/MWh", price)


def format_signed_mw(volume: ColumnOrName) -> Column:
    """Format a net volume with its sign, e.g. ``+1200.00 MW``."""
    return _format_or_null("%+.2f MW", volume)


def _format_or_null(template: str, value: ColumnOrName) -> Column:
    return F.when(F.isnotnull(value), F.format_string(template, value))
