"""Column expressions shared by the operators."""

from ledgerlens.functions.columns import (
    DEBIT_TYPES,
    calendar_month_columns,
    grew_more_than,
    month_columns,
    month_index,
    month_name_of,
    rounded_quotient,
    signed_amount,
    truncated_quotient,
)

__all__ = [
    "DEBIT_TYPES",
    "calendar_month_columns",
    "grew_more_than",
    "month_columns",
    "month_index",
    "month_name_of",
    "rounded_quotient",
    "signed_amount",
    "truncated_quotient",
]
