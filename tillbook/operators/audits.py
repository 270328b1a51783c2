"""Checks of the books against themselves: cash accounts, closed months and occupancy.

Every report brings its tables into one shape and groups them once; running balances are
taken over the grouped days only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, local_wall_clock, month_key
from tillbook.functions.money import SUM_MONEY, sum_money
from tillbook.functions.text import closest_value, utrim
from tillbook.operators.validation import PAYMENT_METHODS


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def cash_book(income: DataFrame, expenses: DataFrame, contributions: DataFrame, rent_payments: DataFrame) -> DataFrame:
    """Opening balance, money in, money out and closing balance per account and day.

    An account is a payment method, however it was spelt; unknown methods share the null
    account. Entries without a valid day come first. A rent payment that was delivered
    twice counts once, and savings count once paid.
    """
    def entries(method: str = "payment_method") -> list:
        return [closest_value(method, PAYMENT_METHODS).alias("account"), day_key("date").alias("date_key")]

    rent = reduce(lambda a, b: a + b, [F.coalesce(c, F.lit(0)) for c in ("rent", "water", "garbage", "penalty", "deposit")])
    rows = _stacked([
        income.select(*entries(), F.col("amount").alias("shop_income")),
        expenses.select(*entries(), F.col("amount").alias("paid_out")),
        contributions.select(*entries(), F.when(F.col("status") == "paid", F.col("amount")).alias("saved")),
        rent_payments.dropDuplicates(["id"]).select(*entries("method"), rent.alias("rent_income"))])
    days = rows.groupBy("account", "date_key").agg(*[sum_money(c).alias(c) for c in ("shop_income", "rent_income", "paid_out", "saved")])
    left = F.col("shop_income") + F.col("rent_income") - F.col("paid_out") - F.col("saved")
    so_far = Window.partitionBy("account").orderBy(F.col("date_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("closing", F.sum(left).over(so_far).cast(SUM_MONEY)).select(
        "account", "date_key", (F.col("closing") - left).cast(SUM_MONEY).alias("opening"), "shop_income", "rent_income", "paid_out", "saved", "closing")


def restated_months(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Each month's income and expenses as they stood when it ended and as they stand now.

    An entry is late when it was recorded after its month had ended in local time. Entries
    without a recording time count as on time; those without a valid day are left out.
    """
    month = month_key(day_key("date")).alias("month_key")
    rows = _stacked([table.select(month, "created_at", F.col("amount").alias(name)) for name, table in (("income", income), ("expenses", expenses))])
    ended = F.add_months("month_key", 1).cast("timestamp_ntz")
    rows = rows.where("month_key is not null").withColumn("late", F.coalesce(local_wall_clock("created_at") >= ended, F.lit(False)))
    sums = rows.groupBy("month_key").agg(
        *[sum_money(F.when(~F.col("late"), F.col(c))).alias(f"{c}_at_close") for c in ("income", "expenses")],
        *[sum_money(c).alias(c) for c in ("income", "expenses")], F.count_if("late").alias("n_late"))
    change = F.col("income") - F.col("expenses") - F.col("income_at_close") + F.col("expenses_at_close")
    return sums.select("month_key", "income_at_close", "income", "expenses_at_close", "expenses", change.cast(SUM_MONEY).alias("profit_change"), "n_late")


def occupancy_audit(tenancies: DataFrame, units: DataFrame, tenants: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every contradiction between tenancies, tenants and the units' occupied flags.

    A tenancy is live when its unit exists and its tenant is active. Findings on a tenancy:
    ``UNKNOWN_UNIT``, ``TENANT_GONE``, ``OTHER_BUILDING`` (the tenant is listed in another
    building than the unit). On a unit: ``SHARED``, ``MARKED_VACANT``, ``MARKED_OCCUPIED``.
    On a tenant: ``NO_UNIT`` (active, but lives nowhere).
    """
    homes = units.select(F.col("id").alias("unit_id"), "building_id", F.lit(True).alias("known"))
    names = buildings.select(F.col("id").alias("building_id"), F.lower(utrim("name")).alias("building"))
    active = tenants.where("status = 'active'").select(F.col("id").alias("tenant_id"), F.lower(utrim("building_name")).alias("listed"), F.lit(True).alias("active"))
    held = (tenancies.select("id", "tenant_id", "unit_id").join(homes, "unit_id", "left").join(names, "building_id", "left")
            .join(active, "tenant_id", "left").withColumn("live", F.col("known").isNotNull() & F.col("active").isNotNull()))
    live = held.where("live")

    on_tenancy = F.array_compact(F.array(
        F.when(F.col("known").isNull(), F.lit("UNKNOWN_UNIT")), F.when(F.col("active").isNull(), F.lit("TENANT_GONE")),
        F.when(F.col("live") & ~F.coalesce(F.col("building") == F.col("listed"), F.lit(False)), F.lit("OTHER_BUILDING"))))
    # A unit and its live tenancies meet in one group; the unit's own row carries the flag.
    flags = _stacked([units.select(F.col("id").alias("unit_id"), "building_id", F.coalesce("is_occupied", F.lit(False)).alias("marked")),
                      live.select("unit_id", "tenant_id")])
    by_unit = flags.groupBy("unit_id").agg(F.max("building_id").alias("building_id"), F.max("marked").alias("marked"),
                                           F.min("tenant_id").alias("first"), F.max("tenant_id").alias("last"))
    on_unit = F.array_compact(F.array(
        F.when(F.col("first") != F.col("last"), F.lit("SHARED")), F.when(F.col("first").isNotNull() & ~F.col("marked"), F.lit("MARKED_VACANT")),
        F.when(F.col("first").isNull() & F.col("marked"), F.lit("MARKED_OCCUPIED"))))
    homeless = active.join(live.select("tenant_id"), "tenant_id", "left_anti")
    return (held.select(F.explode(on_tenancy).alias("finding"), "id", "building_id")
            .unionByName(by_unit.select(F.explode(on_unit).alias("finding"), F.col("unit_id").alias("id"), "building_id"))
            .unionByName(homeless.select(F.lit("NO_UNIT").alias("finding"), F.col("tenant_id").alias("id"), F.lit(None).cast("string").alias("building_id"))))
