"""Ledger and staff listings with the recorder's name in place of the id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import SUM_MONEY
from tillbook.operators.ranking import global_rank

# The column that labels a row in each ledger.
LEDGER_LABEL = {"income": "category", "expenses": "category", "contributions": "type"}


def ledger_listing(ledger_rows: DataFrame, users: DataFrame, ledger: str = "income") -> DataFrame:
    """Ledger rows whose recorder is a known user, with the username, newest date first.

    The inner join leaves out rows of unknown or missing recorders; they still count in
    the totals of the reports.
    """
    names = users.select(F.col("id").alias("_uid"), "username")
    rows = (ledger_rows.join(names, F.col("recorded_by") == F.col("_uid"), "inner")
            .select("id", "amount", F.col(LEDGER_LABEL[ledger]).alias("label"), "description", "payment_method",
                    "date", "username"))
    return global_rank(rows, [F.desc_nulls_last("date"), F.asc("id")])


def user_listing(users: DataFrame) -> DataFrame:
    """Staff users without credential or session columns, newest first."""
    rows = users.select("id", "username", "mobile", "role", "status", "created_at")
    return global_rank(rows, [F.desc_nulls_last("created_at"), F.asc("id")])


def contribution_breakdown(contributions: DataFrame) -> DataFrame:
    """Total and number of contributions per stored (type, status)."""
    return contributions.groupBy("type", "status").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("total"), F.count(F.lit(1)).alias("n"))
