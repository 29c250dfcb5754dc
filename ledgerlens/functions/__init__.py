"""Column expressions shared by the analyses: type normalization, sign rules and calendar parts."""

from ledgerlens.functions.columns import (
    KNOWN_TYPES,
    SIGN_RULES,
    WHITESPACE,
    calendar_columns,
    month_name,
    normalized_type,
    signed_amount,
)

__all__ = [
    "KNOWN_TYPES",
    "SIGN_RULES",
    "WHITESPACE",
    "calendar_columns",
    "month_name",
    "normalized_type",
    "signed_amount",
]
