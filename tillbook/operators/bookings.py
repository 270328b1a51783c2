"""Movie-rental bookings: status lifecycle, listings and totals.

Booking status follows the pick date relative to the local day ``as_of``: a new booking
is cancelled if its pick date has passed, active on the day and pending before it. The
daily sweep cancels pending bookings whose pick date has passed; an update additionally
cancels active ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, parse_date
from tillbook.functions.money import SUM_MONEY
from tillbook.operators.ranking import global_rank

# Booking types and statuses a booking may take.
BOOKING_TYPES = ("movie", "series")
BOOKING_STATUSES = ("pending", "active", "delivered", "cancelled")


def classify_bookings(bookings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Initial status of new bookings from the pick date: past, today or future."""
    d = F.lit(parse_date(as_of))
    pick = F.col("pick_date")
    status = (F.when(pick < d, F.lit("cancelled")).when(pick == d, F.lit("active"))
              .when(pick > d, F.lit("pending")))
    return bookings.select("id", "pick_date", status.alias("initial_status"))


def _overdue_status(as_of: str | dt.date, statuses: tuple[str, ...]):
    d = F.lit(parse_date(as_of))
    return (F.when(F.col("status").isin(*statuses) & (F.col("pick_date") < d), F.lit("cancelled"))
            .otherwise(F.col("status")))


def with_overdue_cancelled(bookings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bookings with the sweep applied: pending ones past their pick date are cancelled."""
    return bookings.withColumn("status", _overdue_status(as_of, ("pending",)))


def cancel_overdue_bookings(bookings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The sweep as a change list: new status per booking and whether it changed."""
    new = _overdue_status(as_of, ("pending",))
    return bookings.select("id", new.alias("status"),
                           (~new.eqNullSafe(F.col("status"))).alias("changed"))


def cancel_on_update(bookings: DataFrame, touched: DataFrame | None, as_of: str | dt.date) -> DataFrame:
    """After an update, touched active or pending bookings past their pick date are cancelled.

    ``touched`` holds the ids of updated bookings; ``None`` means every booking was touched.
    """
    new = _overdue_status(as_of, ("active", "pending"))
    if touched is None:
        return bookings.select("id", new.alias("status"))
    t = touched.select(F.col("id").alias("_tid")).distinct().withColumn("_touched", F.lit(True))
    j = bookings.join(t, F.col("id") == F.col("_tid"), "left")
    return j.select("id", F.when(F.col("_touched"), new).otherwise(F.col("status")).alias("status"))


def booking_listing(bookings: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Bookings after the overdue sweep, newest booking first."""
    swept = with_overdue_cancelled(bookings, as_of).select(
        "id", "customer_name", "title", "type", "pick_date", "amount", "status", "booked_at")
    return global_rank(swept, [F.desc_nulls_last("booked_at"), F.asc("id")])


def upcoming_bookings(bookings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` active or pending bookings with the earliest pick dates (past ones too)."""
    from pyspark.sql import Window

    order = [F.asc_nulls_first("pick_date"), F.asc("id")]
    top = (bookings.where(F.col("status").isin("active", "pending"))
           .select("id", "customer_name", "title", "pick_date", "status", "amount")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "id", "customer_name", "title", "pick_date", "status", "amount")


def booking_status_totals(bookings: DataFrame) -> DataFrame:
    """Number and total amount of bookings per stored status."""
    return bookings.groupBy("status").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(SUM_MONEY).alias("total"))


def backfill_pick_date(bookings: DataFrame) -> DataFrame:
    """Missing pick dates become the day of ``booked_at``; ``filled`` marks replaced ones."""
    fill = day_key("booked_at")
    new = F.coalesce(F.col("pick_date"), fill)
    return bookings.select("id", new.alias("pick_date"),
                           (F.col("pick_date").isNull() & fill.isNotNull()).alias("filled"))


def validate_bookings(bookings: DataFrame) -> DataFrame:
    """Required fields, booking type and a positive amount; the first failing check wins."""
    def missing(c):
        return F.col(c).isNull() | (F.col(c).cast("string") == "")

    amount = F.col("amount")
    error = (F.when(missing("customer_name") | missing("title") | missing("type")
                    | F.col("pick_date").isNull() | amount.isNull() | (amount == 0), F.lit("MISSING_FIELDS"))
             .when(~F.col("type").isin(*BOOKING_TYPES), F.lit("INVALID_TYPE"))
             .when(amount < 0, F.lit("INVALID_AMOUNT")))
    return bookings.select("id", error.alias("error_code"))


def set_booking_status(bookings: DataFrame, changes: DataFrame, as_of: str | dt.date) -> tuple[DataFrame, DataFrame]:
    """Apply booking status changes (latest wins), then cancel touched overdue bookings.

    Returns (new bookings, change outcomes). Bookings a change touched are re-checked with
    the cancel-on-update rule, as an update of a past-due active or pending booking
    cancels it.
    """
    from tillbook.operators.changes import set_status

    new, outcomes = set_status(bookings, changes, BOOKING_STATUSES)
    touched = outcomes.where(F.col("outcome") == "applied").select("id")
    cancelled = cancel_on_update(new, touched, as_of).select(F.col("id").alias("_id"), F.col("status").alias("_s"))
    final = (new.join(cancelled, F.col("id") == F.col("_id"), "inner")
             .withColumn("status", F.col("_s")).select(*bookings.columns))
    return final, outcomes
