"""Applying change batches to table snapshots.

Stored tables are Parquet snapshots, which have no ``UPDATE`` or ``DELETE``; a change
batch is applied by joining it to the snapshot and writing the result as a new version.
Each change has a key and a ``seq``; when several changes touch the same row the one with
the highest ``seq`` wins. Every operator returns the new snapshot and the outcome of each
change.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import json_kind
from tillbook.operators.validation import (
    CONTRIBUTION_TYPES,
    EXPENSE_CATEGORIES,
    INCOME_CATEGORIES,
    PAYMENT_METHODS,
)

# Allowed statuses per table for status changes.
STATUS_RULES = {
    "movie_bookings": ("pending", "active", "delivered", "cancelled"),
    "sessions": ("done",),
    "app_users": ("suspended", "active"),
}


def with_rows(outcomes: DataFrame, table: DataFrame) -> DataFrame:
    """Every outcome with ``row_after``: its row of the changed ``table`` as JSON, null for an unknown id."""
    rows = table.select("id", F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row_after"))
    return outcomes.join(rows, "id", "left")


def append_records(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows of ``accepted`` whose id is not yet in ``table`` (so a replay appends nothing)."""
    return accepted.join(table.select("id"), "id", "left_anti")


# --------------------------------------------------------------------------- patches


def _field_rules(table: str) -> dict[str, Callable[[Column], Column]]:
    """Per patchable field, a check that is true when a supplied value is acceptable."""
    def positive(v):
        return v.try_cast("decimal(18,2)") > 0

    def one_of(values):
        return lambda v: v.isin(*values)

    def present(v):
        return v.isNotNull() & (v != "")

    def anything(v):
        return F.lit(True)

    ledger = {"amount": positive, "description": lambda v: F.lit(True), "payment_method": one_of(PAYMENT_METHODS),
              "date": present}
    rules = {
        "income": {**ledger, "category": one_of(INCOME_CATEGORIES)},
        "expenses": {**ledger, "category": one_of(EXPENSE_CATEGORIES)},
        "contributions": {**ledger, "type": one_of(CONTRIBUTION_TYPES),
                          "status": one_of(("paid", "pending", "overdue"))},
        "movie_bookings": {"customer_name": present, "customer_phone": lambda v: F.lit(True), "title": present,
                           "type": one_of(("movie", "series")), "pick_date": lambda v: v.try_cast("date").isNotNull(),
                           "amount": positive, "status": one_of(STATUS_RULES["movie_bookings"])},
        "app_users": {"username": present, "mobile": present, "role": one_of(("user", "admin"))},
        # Game patches are not validated; rental items keep their type.
        "ps_games": {"name": anything, "platform": anything, "price_per_hour": anything,
                     "minutes_per_game": anything, "available": anything},
        "cyber_services": {"name": present, "description": anything, "price": positive},
        "movies_inventory": {"title": present, "genre": present, "year": present,
                             "seasons": lambda v: v.try_cast("int") >= 0},
    }
    return rules[table]


def apply_patches(table_name: str, table: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply partial updates. ``patches``: ``id, seq, body`` with ``body`` a JSON object.

    Only the keys present in a body change; a key set to JSON ``null`` clears the field,
    which an absent key does not. One bad field rejects the whole patch
    (``INVALID_FIELD``); an empty body is ``NO_FIELDS``; an unknown id is ``NOT_FOUND``.
    Amounts and prices must be JSON numbers, not text. For each field the latest accepted
    patch wins. Staff-user patches ignore empty values,
    as their form leaves unchanged fields blank; game patches are not validated; a rental
    item's season count of 0 is stored as null. Tables: ``income``, ``expenses``,
    ``contributions``, ``movie_bookings``, ``app_users``, ``ps_games``, ``cyber_services``,
    ``movies_inventory``.

    Returns (new snapshot, outcomes).
    """
    rules = _field_rules(table_name)
    fields = list(rules)
    body = F.from_json(F.col("body"), "map<string,string>")
    keys = F.coalesce(F.map_keys(body), F.array().cast("array<string>"))
    numbers = [f for f in fields if f in ("amount", "price")]
    as_text = [(json_kind(F.try_parse_json("body"), f) == "STRING").alias(f"_text_{f}") for f in numbers]
    p = patches.select("id", "seq", body.alias("_b"), keys.alias("_k"), *as_text)
    present = {f: F.array_contains(F.col("_k"), F.lit(f)) for f in fields}
    value = {f: F.col("_b").getItem(f) for f in fields}
    if table_name == "app_users":
        present = {f: present[f] & value[f].isNotNull() & (value[f] != "") for f in fields}
    bad = F.lit(False)
    for f in numbers:
        bad = bad | F.coalesce(F.col(f"_text_{f}"), F.lit(False))
    for f in fields:
        bad = bad | (present[f] & value[f].isNotNull() & ~F.coalesce(rules[f](value[f]), F.lit(False)))
        if table_name != "app_users":
            bad = bad | (present[f] & value[f].isNull() & F.lit(f in ("amount", "date", "category", "type",
                                                                       "payment_method", "title", "status")))
    known_keys = F.size(F.array_intersect(F.col("_k"), F.array(*[F.lit(f) for f in fields])))
    exists = table.select(F.col("id").alias("_tid")).distinct()
    checked = p.join(exists, F.col("id") == F.col("_tid"), "left")
    err = (F.when(F.col("_tid").isNull(), F.lit("NOT_FOUND"))
           .when(known_keys == 0, F.lit("NO_FIELDS"))
           .when(bad, F.lit("INVALID_FIELD")))
    checked = checked.withColumn("error_code", err)
    outcomes = checked.select("id", "seq", F.coalesce(F.col("error_code"), F.lit("applied")).alias("outcome"))
    ok = checked.where(F.col("error_code").isNull())
    latest = ok.groupBy("id").agg(*[
        F.max_by(F.struct(value[f].alias("v")), F.when(present[f], F.col("seq"))).alias(f"_n_{f}") for f in fields
    ], *[F.max(present[f].cast("int")).alias(f"_has_{f}") for f in fields])
    j = table.join(latest.withColumnRenamed("id", "_lid"), F.col("id") == F.col("_lid"), "left")
    out_cols = []
    for c in table.columns:
        if c in fields:
            typ = table.schema[c].dataType.simpleString()
            new = F.col(f"_n_{c}.v").try_cast(typ)
            if table_name == "movies_inventory" and c == "seasons":
                new = F.when(new != 0, new)
            out_cols.append(F.when(F.col(f"_has_{c}") == 1, new).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    return j.select(*out_cols), outcomes


# --------------------------------------------------------------------------- status and marks


def set_status(table: DataFrame, changes: DataFrame, allowed: tuple[str, ...],
               key: str = "id") -> tuple[DataFrame, DataFrame]:
    """Set statuses from ``changes`` (``key, seq, status``); the latest valid change wins.

    Changes to no status or one outside ``allowed`` are ``INVALID_STATUS``; unknown keys are
    ``NOT_FOUND``, and valid changes that a later one replaced are ``SUPERSEDED``.
    """
    exists = table.select(F.col(key).alias("_k")).distinct()
    checked = changes.join(exists, F.col(key) == F.col("_k"), "left")
    err = (F.when(F.col("_k").isNull(), F.lit("NOT_FOUND"))
           .when(~F.coalesce(F.col("status").isin(*allowed), F.lit(False)), F.lit("INVALID_STATUS")))
    checked = checked.withColumn("error_code", err)
    latest = (checked.where(F.col("error_code").isNull()).groupBy(key)
              .agg(F.max_by("status", "seq").alias("_new"), F.max("seq").alias("_last")))
    replaced = F.when(F.col("seq") < F.col("_last"), F.lit("SUPERSEDED"))
    outcomes = checked.join(latest, key, "left").select(
        key, "seq", "status", F.coalesce("error_code", replaced, F.lit("applied")).alias("outcome"))
    new = table.join(latest, key, "left").withColumn("status", F.coalesce(F.col("_new"), F.col("status")))
    return new.select(*table.columns), outcomes


def mark_contributions_paid(contributions: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mark contributions paid (``marks``: ``id, new_date``), rejecting repeats.

    A contribution already paid gives ``ALREADY_PAID``; otherwise it becomes paid and its
    date is replaced when a new date is supplied, which moves it to another period. Of
    several marks for one id a mark with a date counts first and the others are
    ``ALREADY_PAID``; an unknown id is ``NOT_FOUND``.
    """
    turn = F.row_number().over(Window.partitionBy("id").orderBy(F.asc_nulls_last("new_date")))
    stored = contributions.select("id", "status", "date", F.lit(True).alias("_known"))
    j = marks.select("id", "new_date", turn.alias("_turn")).join(stored, "id", "left")
    marked = F.col("_known") & ~F.col("status").eqNullSafe(F.lit("paid"))
    outcome = (F.when(F.col("_known").isNull(), F.lit("NOT_FOUND"))
               .when(marked & (F.col("_turn") == 1), F.lit("MARKED")).otherwise(F.lit("ALREADY_PAID")))
    first_date = F.first("new_date").over(Window.partitionBy("id").orderBy("_turn"))
    outcomes = j.select("id", outcome.alias("outcome"), F.when(F.col("_known"), F.lit("paid")).alias("status_after"),
                        F.when(marked, F.coalesce(first_date, F.col("date"))).otherwise(F.col("date")).alias("date_after"))
    changed = outcomes.where(F.col("outcome") == "MARKED").select(F.col("id").alias("_cid"),
                                                                  F.col("date_after").alias("_d"))
    new = (contributions.join(changed, F.col("id") == F.col("_cid"), "left")
           .withColumn("status", F.when(F.col("_cid").isNotNull(), F.lit("paid")).otherwise(F.col("status")))
           .withColumn("date", F.coalesce(F.col("_d"), F.col("date")))
           .select(*contributions.columns))
    return new, outcomes


def delete_users(users: DataFrame, keys: DataFrame, ledgers: list[DataFrame],
                 tokens: DataFrame | None = None) -> dict[str, DataFrame]:
    """Delete staff users unless a ledger row names them as recorder.

    Ledger references are counted per recorder on each ledger (partial aggregation) and
    joined to the keys; a referenced user is ``IN_USE`` with the number of rows, the rest
    are ``DELETED``, and their token records are dropped with them.
    """
    refs = None
    for led in ledgers:
        c = led.where(F.col("recorded_by").isNotNull()).groupBy(F.col("recorded_by").alias("id")).agg(
            F.count(F.lit(1)).alias("_n"))
        refs = c if refs is None else refs.unionByName(c)
    refs = refs.groupBy("id").agg(F.sum("_n").alias("_refs"))
    k = keys.select("id").distinct().join(refs, "id", "left")
    n = F.coalesce(F.col("_refs"), F.lit(0)).cast("bigint")
    outcomes = k.select("id", F.when(n > 0, F.lit("IN_USE")).otherwise(F.lit("DELETED")).alias("outcome"),
                        F.when(n > 0, n).otherwise(F.lit(0)).cast("bigint").alias("refs"))
    deleted = outcomes.where(F.col("outcome") == "DELETED").select("id")
    out = {"outcomes": outcomes, "users": users.join(deleted, "id", "left_anti")}
    if tokens is not None:
        out["tokens"] = tokens.join(deleted.withColumnRenamed("id", "user_id"), "user_id", "left_anti")
    return out
