"""Null-safe predicates and conditional label expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_true(condition: ColumnOrName) -> Column:
    """Return whether a condition is true. Null becomes false, so the result is safe to negate."""
    return as_column(condition).eqNullSafe(True)


def differs(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return whether two values differ, using a null-safe comparison."""
    return ~F.equal_null(left, right)


def value_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Return the value where the condition is true, otherwise null, which aggregates ignore."""
    return F.when(as_column(condition), as_column(value))


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def first_matching_label(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true."""
    (label, condition), *remaining_cases = cases.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(cases: Mapping[str, Column]) -> Column:
    """Return an array of all labels whose condition is true."""
    labels = (F.when(condition, label) for label, condition in cases.items())
    return F.array_compact(F.array(*labels))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regular expression at both ends; unlike ``$``, this rejects a trailing newline."""
    return rf"(?s)\A{pattern}\z"
