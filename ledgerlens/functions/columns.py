"""Column-level building blocks.

All of them are plain Catalyst expressions, so they stay inside whole-stage code generation and
are pushed through projections by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three transaction types the ledger knows; anything else is an "other" type.
KNOWN_TYPES = ("deposit", "purchase", "withdrawal")

# Characters trimmed from both ends of a transaction type: space, tab, LF, CR, VT, FF.
WHITESPACE = " \t\n\r\x0b\x0c"

# How a type turns an unsigned amount into a signed one.
#   strict:         deposit +, purchase/withdrawal -, any other type (or NULL) 0
#   debit_default:  deposit +, every other type (or NULL) -
#   credit_default: purchase/withdrawal -, every other type (or NULL) +
SIGN_RULES = ("strict", "debit_default", "credit_default")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_type(c: str | Column = "txn_type") -> Column:
    """The transaction type trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    return F.lower(F.btrim(_col(c), F.lit(WHITESPACE)))


def signed_amount(
    rule: str = "strict", txn_type: str | Column = "txn_type", amount: str | Column = "txn_amount"
) -> Column:
    """Signed amount of a transaction whose type is already normalized.

    A NULL amount stays NULL on every branch that uses it, so sums and means skip it; the
    ``strict`` rule gives 0 for other types whatever the amount, so they still count in means.
    """
    t, a = _col(txn_type), _col(amount)
    if rule == "strict":
        return (
            F.when(t == "deposit", a)
            .when(t.isin("purchase", "withdrawal"), -a)
            .otherwise(F.lit(0).cast("bigint"))
        )
    if rule == "debit_default":
        return F.when(t == "deposit", a).otherwise(-a)
    if rule == "credit_default":
        return F.when(t.isin("purchase", "withdrawal"), -a).otherwise(a)
    raise ValueError(f"unknown sign rule {rule!r}; expected one of {SIGN_RULES}")


# Full English month names, January to December.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


def month_name(d: str | Column) -> Column:
    """Full English month name (``March``); NULL for a NULL date.

    An array lookup by month number, which costs far less per row than formatting the date.
    The lookup only runs for a non-NULL date: given a NULL index, Spark 4.1's generated code
    for the lookup reads a default index instead of returning NULL.
    """
    d = _col(d)
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(d.isNotNull(), F.element_at(names, F.month(d)))


def calendar_columns(d: str | Column = "txn_date") -> list[Column]:
    """``month_id, month_name, year, day`` of a date, all NULL for a NULL date."""
    d = _col(d)
    return [
        F.month(d).alias("month_id"),
        month_name(d).alias("month_name"),
        F.year(d).alias("year"),
        F.dayofmonth(d).alias("day"),
    ]
