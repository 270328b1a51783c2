"""Exact money arithmetic.

Money is ``decimal(18,2)``; sums are ``decimal(28,2)``. Decimal sums do not depend on the
order in which partitions are combined, so every report is reproducible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
SUM_MONEY = "decimal(28,2)"

# Statuses that close a debt; every other status (including a missing one) is open.
CLOSED_DEBT_STATUSES = ("settled", "defaulted")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    return _col(c).cast(MONEY)


def sum_money(c: Column | str) -> Column:
    """Exact sum that is 0, not null, when nothing is summed."""
    return F.coalesce(F.sum(_col(c)), F.lit(0)).cast(SUM_MONEY)


def round_half_up(c: Column | str) -> Column:
    """Whole number, halves toward positive infinity (-2.5 -> -2, 2.5 -> 3)."""
    return F.floor(_col(c) + F.lit(0.5).cast("decimal(2,1)")).cast("bigint")


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round with halves away from zero (Spark's ``round`` on decimals)."""
    return F.round(_col(c), scale)


def is_open_debt(status: Column | str) -> Column:
    return F.coalesce(~_col(status).isin(*CLOSED_DEBT_STATUSES), F.lit(True))


def open_balance(amount: Column | str = "amount", settled: Column | str = "amount_settled",
                 status: Column | str = "status") -> Column:
    """Current balance of an open debt, null for closed debts (so it adds nothing)."""
    return F.when(is_open_debt(status), _col(amount) - _col(settled))
