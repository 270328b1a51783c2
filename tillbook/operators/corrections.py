"""Misspelt categories, types, statuses and payment methods in the books, and their correction.

A value is corrected to the allowed one that it equals when only letters and digits count
and case doesn't. What equals none is left for a person. Defaulted debts are locked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import closest_value
from tillbook.operators.bookings import BOOKING_STATUSES, BOOKING_TYPES
from tillbook.operators.debts import DEBT_CATEGORIES, WORKLIST_STATUS_ORDER
from tillbook.operators.validation import CONTRIBUTION_TYPES, EXPENSE_CATEGORIES, INCOME_CATEGORIES, PAYMENT_METHODS

# Allowed values per table and field.
ALLOWED = {
    "income": {"category": INCOME_CATEGORIES, "payment_method": PAYMENT_METHODS},
    "expenses": {"category": EXPENSE_CATEGORIES, "payment_method": PAYMENT_METHODS},
    "contributions": {"type": CONTRIBUTION_TYPES, "payment_method": PAYMENT_METHODS, "status": ("paid", "pending", "overdue")},
    "debts": {"income_category": DEBT_CATEGORIES, "status": WORKLIST_STATUS_ORDER},
    "movie_bookings": {"type": BOOKING_TYPES, "status": BOOKING_STATUSES},
}


def _wrong(field: str, allowed: tuple[str, ...]) -> Column:
    return ~F.coalesce(F.col(field).isin(*allowed), F.lit(False))


def _locked(table_name: str) -> Column:
    return F.coalesce(F.col("status") == "defaulted", F.lit(False)) if table_name == "debts" else F.lit(False)


def wrong_values(table_name: str, table: DataFrame) -> DataFrame:
    """One row per value that is not allowed: ``table_name, id, field, value`` and whether its row is ``locked``."""
    found = F.array_compact(F.array(*[F.when(_wrong(f, allowed), F.struct(F.lit(f).alias("field"), F.col(f).alias("value")))
                                      for f, allowed in ALLOWED[table_name].items()]))
    return table.select(F.lit(table_name).alias("table_name"), "id", _locked(table_name).alias("locked"), F.inline(found))


def with_corrections(values: DataFrame) -> DataFrame:
    """``values`` (``table_name, field, value``) with ``corrected``, the allowed value that is meant, or null."""
    rules = [F.when((F.col("table_name") == t) & (F.col("field") == f), closest_value("value", allowed))
             for t, fields in ALLOWED.items() for f, allowed in fields.items()]
    return values.withColumn("corrected", F.coalesce(*rules))


def correct_table(table_name: str, table: DataFrame) -> DataFrame:
    """``table`` with every value corrected that can be."""
    fixed = {f: F.when(_wrong(f, allowed) & ~_locked(table_name), F.coalesce(closest_value(f, allowed), F.col(f))).otherwise(F.col(f))
             for f, allowed in ALLOWED[table_name].items()}
    return table.select(*[fixed[c].alias(c) if c in fixed else F.col(c) for c in table.columns])


def correction_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per value that is not allowed: what it is corrected to, how many rows hold it and how many of them change."""
    found = reduce(DataFrame.unionByName, [wrong_values(name, table) for name, table in tables.items()])
    counted = found.groupBy("table_name", "field", "value").agg(F.count("*").alias("n_rows"), F.count_if(~F.col("locked")).alias("_free"))
    changed = F.when(F.col("corrected").isNotNull(), F.col("_free")).otherwise(F.lit(0)).cast("bigint")
    return with_corrections(counted).select("table_name", "field", "value", "corrected", "n_rows", changed.alias("n_changed"))
