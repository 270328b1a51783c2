"""Customer credit: debt reports, worklists, status rules and ordered settlement.

A debt is *open* while its status is not exactly ``settled`` or ``defaulted``. Its balance
is ``amount - amount_settled``. Settlement applies payment and default-toggle events in
``seq`` order per debt (see ``settle_debts``); the accepted payments are posted as income.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, day_text_range, local_wall_clock, parse_date
from tillbook.functions.money import MONEY, SUM_MONEY, is_open_debt, open_balance, sum_money
from tillbook.functions.text import utrim
from tillbook.operators.fold import ordered_fold
from tillbook.operators.ranking import global_rank

# Order of statuses in the debt worklist; any other value comes last.
WORKLIST_STATUS_ORDER = ("defaulted", "pending", "partial", "settled")
# Income categories a debt may be recorded under.
DEBT_CATEGORIES = ("PS Gaming", "Cyber Services", "Movie Rentals")


def derived_status(settled: Column, amount: Column) -> Column:
    """Status implied by the amounts: nothing paid, fully paid or partly paid."""
    return (F.when(settled <= 0, F.lit("pending"))
            .when(settled >= amount, F.lit("settled"))
            .otherwise(F.lit("partial")))


# --------------------------------------------------------------------------- reports


def debt_portfolio(debts: DataFrame) -> DataFrame:
    """All-time issued, settled, open and defaulted amounts, with counts by status."""
    st = F.col("status")
    return debts.agg(
        sum_money("amount").alias("issued"),
        sum_money("amount_settled").alias("settled"),
        sum_money(open_balance()).alias("outstanding"),
        sum_money(F.when(st == "defaulted", F.col("amount"))).alias("defaulted_amount"),
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(st == "pending").alias("pending_count"),
        F.count_if(st == "partial").alias("partial_count"),
        F.count_if(st == "defaulted").alias("defaulted_count"),
    )


def _debt_filter(debts: DataFrame, status: str | None, category: str | None,
                 year: int | str | None) -> DataFrame:
    out = debts
    if status is not None and status != "all":
        out = out.where(F.col("status") == status)
    if category is not None and category != "all":
        out = out.where(F.col("income_category") == category)
    if year is not None and str(year) != "none":
        out = out.where(F.substring("date", 1, 4) == str(year))
    return out


def debt_summary(debts: DataFrame, status: str | None = "all", category: str | None = "all",
                 year: int | str | None = 2025) -> DataFrame:
    """Totals and status counts under optional filters; outstanding includes defaulted debts."""
    st = F.col("status")
    return _debt_filter(debts, status, category, year).agg(
        F.sum("amount").cast(SUM_MONEY).alias("owed"),
        F.sum("amount_settled").cast(SUM_MONEY).alias("collected"),
        F.sum(F.col("amount") - F.col("amount_settled")).cast(SUM_MONEY).alias("outstanding"),
        F.count(F.lit(1)).alias("total_count"),
        F.count_if(st == "pending").alias("pending_count"),
        F.count_if(st == "partial").alias("partial_count"),
        F.count_if(st == "settled").alias("settled_count"),
        F.count_if(st == "defaulted").alias("defaulted_count"),
    )


def debt_daily_flow(debts: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Issued, settled and outstanding per debt day over the window, all statuses."""
    end = parse_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    return (debts.where(day_text_range("date", start, end))
            .select(day_key("date").alias("date_key"), "amount", "amount_settled")
            .where(F.col("date_key").between(F.lit(start), F.lit(end)))
            .groupBy("date_key")
            .agg(sum_money("amount").alias("issued"),
                 sum_money("amount_settled").alias("settled"),
                 sum_money(F.col("amount") - F.col("amount_settled")).alias("outstanding")))


# Age buckets of open debt, in days since the debt's day: (label, first day, last day).
AGING_BUCKETS = (("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("over 90", 91, None))


def debt_aging(debts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Open debt at ``as_of`` by age bucket and income category.

    A debt's age is the number of days from its day to ``as_of``; debts dated after
    ``as_of`` fall in ``future``. Only open debts count, and their current balance is
    summed (a null amount adds nothing). One grouped aggregate: the bucket is a column
    expression, so a hot bucket costs one partial row per map task.
    """
    d = parse_date(as_of)
    age = F.datediff(F.lit(d), day_key("date"))
    bucket = F.when(age < 0, F.lit("future"))
    for label, lo, hi in AGING_BUCKETS:
        cond = age >= lo if hi is None else age.between(lo, hi)
        bucket = bucket.when(cond, F.lit(label))
    return (debts.where(day_key("date").isNotNull() & F.coalesce(~F.col("status").isin("settled", "defaulted"),
                                                                 F.lit(True)))
            .groupBy(bucket.alias("bucket"), F.col("income_category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n_debts"), sum_money(open_balance()).alias("open_balance"),
                 F.max(age).cast("int").alias("oldest_days")))


def debt_worklist(debts: DataFrame, users: DataFrame, status: str | None = "all",
                  category: str | None = "all", year: int | str | None = None) -> DataFrame:
    """Filtered debts with balance and recorder name, ranked for collection work."""
    status_order = F.coalesce(
        *[F.when(F.col("status") == s, F.lit(i)) for i, s in enumerate(WORKLIST_STATUS_ORDER)],
        F.lit(len(WORKLIST_STATUS_ORDER)))
    names = users.select(F.col("id").alias("_uid"), F.col("username").alias("recorder"))
    picked = (_debt_filter(debts, status, category, year)
              .join(names, F.col("recorded_by") == F.col("_uid"), "left")
              .select("id", "customer_name", "amount", "amount_settled",
                      (F.col("amount") - F.col("amount_settled")).cast(MONEY).alias("balance"),
                      "status", "income_category", "date", "recorder",
                      status_order.alias("_order")))
    ranked = global_rank(picked, [F.asc("_order"), F.desc_nulls_last("date"), F.asc("id")])
    return ranked.drop("_order")


def derive_debt_status(debts: DataFrame) -> DataFrame:
    """Recomputed status from the amounts; defaulted debts keep their status."""
    settled = F.coalesce(F.col("amount_settled"), F.lit(0))
    derived = F.when(F.col("status") == "defaulted", F.lit("defaulted")).otherwise(
        derived_status(settled, F.col("amount")))
    return debts.select("id", "status", derived.alias("derived_status")).withColumn(
        "changed", ~F.col("derived_status").eqNullSafe(F.col("status")))


def lookup_records(debts: DataFrame, keys: DataFrame, users: DataFrame) -> DataFrame:
    """Debts whose id is in ``keys`` (column ``id``), with balance and recorder username."""
    names = users.select(F.col("id").alias("_uid"), F.col("username").alias("recorder"))
    return (debts.join(keys.select("id").distinct(), "id", "left_semi")
            .join(names, F.col("recorded_by") == F.col("_uid"), "left")
            .select("id", "customer_name", "amount", "amount_settled",
                    (F.col("amount") - F.col("amount_settled")).cast(MONEY).alias("balance"),
                    "status", "recorder"))


def delete_records(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hard delete by id. Returns (outcomes, remaining rows).

    Outcomes hold one row per distinct key: ``DELETED`` when a row had that id, else
    ``NOT_FOUND``.
    """
    k = keys.select("id").distinct()
    found = table.select(F.col("id").alias("_hit")).distinct()
    outcomes = (k.join(found, F.col("id") == F.col("_hit"), "left")
                .select("id", F.when(F.col("_hit").isNotNull(), F.lit("DELETED"))
                        .otherwise(F.lit("NOT_FOUND")).alias("outcome")))
    remaining = table.join(k, "id", "left_anti")
    return outcomes, remaining


# --------------------------------------------------------------------------- validation


def validate_debts(debts: DataFrame) -> DataFrame:
    """Creation checks on debt records, with trimmed text and the default payment method."""
    name = utrim("customer_name")
    cat = F.col("income_category")
    error = (F.when(name.isNull() | (name == ""), F.lit("MISSING_FIELDS"))
             .when(F.col("amount").isNull() | (F.col("amount") <= 0), F.lit("INVALID_AMOUNT"))
             .when(cat.isNull() | (cat == ""), F.lit("MISSING_FIELDS"))
             .when(~cat.isin(*DEBT_CATEGORIES), F.lit("INVALID_CATEGORY")))
    return debts.select(
        "id", error.alias("error_code"), name.alias("customer_name"),
        utrim("customer_phone").alias("customer_phone"), utrim("description").alias("description"),
        F.coalesce(F.col("payment_method"), F.lit("Cash")).alias("payment_method"))


# What an edit may change on a debt; text is trimmed.
EDITABLE_TEXT = ("customer_name", "customer_phone", "income_category", "description", "payment_method", "date")


def edit_debts(debts: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply field edits to debts. Returns (outcomes, debts after the edits).

    ``edits`` has ``id, seq`` and any of ``amount`` and the ``EDITABLE_TEXT`` columns (null =
    not supplied). Every edit has an outcome; of each field the latest accepted value counts.
    Unknown ids are ``NOT_FOUND`` and defaulted debts ``DEBT_LOCKED``. An amount may change
    only while the debt is pending and must be positive (``AMOUNT_LOCKED``,
    ``INVALID_AMOUNT``). The debt must have a debt category after the edit
    (``INVALID_CATEGORY``).
    """
    fields = [c for c in ("amount", *EDITABLE_TEXT) if c in edits.columns and c in debts.columns]
    stored = debts.select("id", F.col("status").alias("_status"), F.col("income_category").alias("_category"), F.lit(True).alias("_known"))
    amount = F.col("amount") if "amount" in fields else F.lit(None)
    category = utrim("income_category") if "income_category" in fields else F.lit(None).cast("string")
    locked = (F.when(F.col("_known").isNull(), F.lit("NOT_FOUND"))
              .when(F.col("_status") == "defaulted", F.lit("DEBT_LOCKED"))
              .when(amount.isNotNull() & ~F.col("_status").eqNullSafe(F.lit("pending")), F.lit("AMOUNT_LOCKED"))
              .when(amount <= 0, F.lit("INVALID_AMOUNT")))
    # An edit without a category is judged by the one that the edits before it left.
    earlier = Window.partitionBy("id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    set_category = F.last(F.when(F.col("_locked").isNull() & category.isin(*DEBT_CATEGORIES), category), ignorenulls=True).over(earlier)
    checked = edits.join(stored, "id", "left").withColumn("_locked", locked).withColumn("_set", set_category)
    valid = F.coalesce(category, F.col("_set"), F.col("_category")).isin(*DEBT_CATEGORIES)
    error = F.coalesce(F.col("_locked"), F.when(~F.coalesce(valid, F.lit(False)), F.lit("INVALID_CATEGORY")))
    checked = checked.withColumn("outcome", F.coalesce(error, F.lit("applied")))
    latest = checked.where(F.col("outcome") == "applied").groupBy("id").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq"))).alias(f"_new_{c}") for c in fields])
    new = {c: F.col(f"_new_{c}") if c == "amount" else utrim(f"_new_{c}") for c in fields}
    edited = debts.join(latest, "id", "left").select(
        *[F.coalesce(new[c], F.col(c)).cast(debts.schema[c].dataType).alias(c) if c in new else F.col(c) for c in debts.columns])
    return checked.select("id", "seq", "outcome"), edited


# --------------------------------------------------------------------------- settlement

_SETTLE_OUT = ("debt_id string, seq bigint, kind string, outcome string, status_after string, "
               "settled_after_c bigint, posted_c bigint, actor_id string, processed_at timestamp")


def _cents(c: str) -> Column:
    return (F.col(c) * 100).cast("bigint")


def _from_cents(c: str) -> Column:
    return (F.col(c).cast("decimal(20,0)") / 100).cast(MONEY)


def _derive(settled: int, amount: int | None) -> str:
    if settled <= 0:
        return "pending"
    if amount is not None and settled >= amount:
        return "settled"
    return "partial"


def _settle_folder():
    state = {"key": None, "known": False, "amount": None, "settled": 0, "status": None, "last_seq": None}

    def step(row: dict) -> list[dict]:
        key = row["debt_id"]
        if row["_is_state"]:
            state.update(key=key, known=True, amount=row["_amount_c"],
                         settled=row["_settled_c"] or 0, status=row["_status"], last_seq=None)
            return []
        if state["key"] != key:
            state.update(key=key, known=False, amount=None, settled=0, status=None, last_seq=None)
        seq = row["seq"]
        if seq is not None and seq == state["last_seq"]:
            return []
        state["last_seq"] = seq
        kind = row["kind"]
        out = {"debt_id": key, "seq": seq, "kind": kind, "posted_c": None,
               "actor_id": row["actor_id"], "processed_at": row["processed_at"]}
        if not state["known"]:
            out.update(outcome="UNKNOWN_DEBT", status_after=None, settled_after_c=None)
            return [out]
        status, settled, amount = state["status"], state["settled"], state["amount"]
        code = None
        if kind in ("settle", "settle_all"):
            if status == "settled":
                code = "ALREADY_SETTLED"
            elif status == "defaulted":
                code = "DEFAULTED"
            elif kind == "settle":
                a = row["_ev_amount_c"]
                if a is None or a <= 0:
                    code = "INVALID_AMOUNT"
                elif amount is not None and a > amount - settled:
                    code = "EXCEEDS_BALANCE"
                else:
                    settled += a
                    out["posted_c"] = a
                    status = _derive(settled, amount)
            else:
                paid = (amount - settled) if amount is not None else None
                out["posted_c"] = paid
                settled = amount if amount is not None else settled
                status = _derive(settled, amount)
        elif kind == "toggle_default":
            if status == "settled":
                code = "ALREADY_SETTLED"
            elif status == "defaulted":
                status = _derive(settled, amount)
            else:
                status = "defaulted"
        else:
            code = "INVALID_KIND"
        state.update(status=status, settled=settled)
        out.update(outcome=code or "applied", status_after=status, settled_after_c=settled)
        return [out]

    return step


def settle_debts(debts: DataFrame, events: DataFrame) -> DataFrame:
    """Apply payment and default-toggle events per debt in ``seq`` order.

    Returns one row per distinct (debt_id, seq): kind, outcome (``applied`` or a reject
    code), status and settled amount after the event, the amount posted as income by an
    accepted payment, and the acting user and processing time for the postings.

    The opening state of each debt enters the same sorted stream as a leading row, so no
    join is needed: one shuffle brings a debt's state and its events together. Redelivered
    events (equal on debt and ``seq``) sort next to each other and the fold skips the
    copies, so no separate de-duplication shuffle is needed.
    """
    ev = events.select(
        "debt_id", "seq", "kind", _cents("amount").alias("_ev_amount_c"), "actor_id", "processed_at",
        F.lit(False).alias("_is_state"), F.lit(None).cast("bigint").alias("_amount_c"),
        F.lit(None).cast("bigint").alias("_settled_c"), F.lit(None).cast("string").alias("_status"))
    st = debts.select(
        F.col("id").alias("debt_id"), F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("kind"), F.lit(None).cast("bigint").alias("_ev_amount_c"),
        F.lit(None).cast("string").alias("actor_id"), F.lit(None).cast("timestamp").alias("processed_at"),
        F.lit(True).alias("_is_state"), _cents("amount").alias("_amount_c"),
        _cents("amount_settled").alias("_settled_c"), F.col("status").alias("_status"))
    stream = ev.unionByName(st).withColumn("_ord", F.when(F.col("_is_state"), F.lit(0)).otherwise(1))
    folded = ordered_fold(stream, ["debt_id"], ["_ord", "seq"], _settle_folder, _SETTLE_OUT,
                          copies_on=["debt_id", "_is_state", "seq"])
    return folded.select(
        "debt_id", "seq", "kind", "outcome", "status_after",
        _from_cents("settled_after_c").alias("settled_after"),
        _from_cents("posted_c").alias("posted_amount"), "actor_id", "processed_at")


SETTLEMENT_COLUMNS = ["debt_id", "seq", "kind", "outcome", "status_after", "settled_after",
                      "posted_amount"]


def local_date_text(ts: Column) -> Column:
    """ISO text of a UTC instant in shop-local time, as business dates are entered."""
    return F.date_format(local_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss'+03:00'")


def debt_movements(debts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """How payments, defaults and reinstated debts moved the open balance, per day with an applied event.

    ``debts`` are the debts before the events and ``outcomes`` what ``settle_debts`` made
    of them. The first day opens with the balance of all stored debts. Debts without an
    amount are left out.
    """
    priced = debts.where("amount is not null")
    toggle = F.col("kind") == "toggle_default"
    owed = F.col("amount") - F.col("settled_after")
    applied = outcomes.where("outcome = 'applied'").join(priced.select(F.col("id").alias("debt_id"), "amount"), "debt_id")
    days = applied.groupBy(local_wall_clock("processed_at").cast("date").alias("date_key")).agg(
        sum_money("posted_amount").alias("paid"), sum_money(F.when(toggle & (F.col("status_after") == "defaulted"), owed)).alias("defaulted"),
        sum_money(F.when(toggle & is_open_debt("status_after"), owed)).alias("reinstated"),
        F.count_if(~toggle).alias("n_payments"), F.count_if(toggle).alias("n_toggles"))
    start = priced.agg(sum_money(open_balance(settled=F.coalesce("amount_settled", F.lit(0)))).alias("stored"))
    # The stored balance goes first; one row per day is left here, so one ordered pass is small.
    so_far = Window.orderBy(F.col("date_key").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    change = F.coalesce("stored", F.col("reinstated") - F.col("paid") - F.col("defaulted"))
    running = days.unionByName(start, allowMissingColumns=True).withColumn("closing", F.sum(change).over(so_far).cast(SUM_MONEY))
    return running.where("stored is null").select(
        "date_key", (F.col("closing") - change).cast(SUM_MONEY).alias("opening"), "paid", "defaulted", "reinstated", "closing", "n_payments", "n_toggles")


def settlement_outputs(debts: DataFrame, outcomes: DataFrame) -> dict[str, DataFrame]:
    """The tables a settlement run writes: new debts, posted income and rejected events.

    * ``debts``: the last state of each debt that had events; ``settled_at`` is stamped
      with the processing time of the event that made it settled.
    * ``income``: one row per accepted payment, with a deterministic id so a replay of the
      same events produces the same rows, and the ``debt_id`` it settles.
    * ``rejects``: the events that were not applied, with their code.
    """
    if "settled_at" not in debts.columns:
        debts = debts.withColumn("settled_at", F.lit(None).cast("string"))
    known = outcomes.where(F.col("status_after").isNotNull())
    last = known.groupBy("debt_id").agg(
        F.max_by(F.struct("status_after", "settled_after"), F.col("seq")).alias("s"),
        F.max_by(F.when((F.col("status_after") == "settled") & (F.col("outcome") == "applied"),
                        F.col("processed_at")),
                 F.when((F.col("status_after") == "settled") & (F.col("outcome") == "applied"),
                        F.col("seq"))).alias("settled_at_ts"))
    new_debts = (debts.join(last, debts["id"] == last["debt_id"], "left")
                 .select(*[
                     F.coalesce(F.col("s.status_after"), F.col("status")).alias("status") if c == "status"
                     else F.coalesce(F.col("s.settled_after"), F.col("amount_settled")).alias(c)
                     if c == "amount_settled"
                     else F.coalesce(F.when(F.col("s.status_after") == "settled",
                                            local_date_text(F.col("settled_at_ts"))),
                                     F.col("settled_at")).alias(c) if c == "settled_at"
                     else F.col(c) for c in debts.columns]))
    desc = F.concat(F.lit("Debt settlement — "), F.coalesce(F.col("customer_name"), F.lit("")),
                    F.when(F.coalesce(F.col("description"), F.lit("")) != "",
                           F.concat(F.lit(": "), F.col("description"))).otherwise(F.lit("")))
    posted = (outcomes.where((F.col("outcome") == "applied") & F.col("posted_amount").isNotNull())
              .join(debts.select(F.col("id").alias("debt_id"), "customer_name", "description",
                                 "income_category", "payment_method"), "debt_id", "inner")
              .select(F.sha2(F.concat_ws("|", F.lit("debt-settlement"), F.col("debt_id"),
                                         F.col("seq").cast("string")), 256).alias("id"),
                      F.col("posted_amount").alias("amount"), F.col("income_category").alias("category"),
                      desc.alias("description"), "payment_method",
                      F.col("actor_id").alias("recorded_by"),
                      local_date_text(F.col("processed_at")).alias("date"),
                      F.col("processed_at").alias("created_at"), "debt_id"))
    rejects = outcomes.where(F.col("outcome") != "applied")
    return {"debts": new_debts, "income": posted, "rejects": rejects}


def debt_income_reconciliation(debts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per debt with an accepted payment: posted income against the rise in settled amount."""
    per = outcomes.groupBy("debt_id").agg(
        F.sum(F.when((F.col("outcome") == "applied") & F.col("kind").isin("settle", "settle_all"),
                     F.col("posted_amount"))).cast(SUM_MONEY).alias("posted_total"),
        F.count_if((F.col("outcome") == "applied") & F.col("kind").isin("settle", "settle_all"))
        .alias("_accepted"),
        F.max_by("settled_after", "seq").alias("_last_settled"))
    opening = debts.select(F.col("id").alias("debt_id"),
                           F.coalesce(F.col("amount_settled"), F.lit(0)).alias("_open"))
    out = (per.where(F.col("_accepted") > 0).join(opening, "debt_id", "inner")
           .select("debt_id", F.coalesce(F.col("posted_total"), F.lit(0)).cast(SUM_MONEY).alias("posted_total"),
                   (F.col("_last_settled") - F.col("_open")).cast(SUM_MONEY).alias("settled_increase")))
    return out.withColumn("matches", F.col("posted_total") == F.col("settled_increase"))
