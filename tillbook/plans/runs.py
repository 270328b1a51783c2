"""Jobs that write: each applies what is new and publishes the tables it changes in one step.

Every run starts from the tables that earlier runs published under ``out_root``, or from the
stored ones in ``tables_dir`` where none did (``sources.releases``). Events, payments,
requests and edits are applied once: their keys are published together with the tables, so a
run can be repeated, also after a crash, without gaining or losing anything.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date, parse_datetime
from tillbook.operators import accounts, billing, bookings, changes, corrections, debts, ledger, receipts, validation
from tillbook.plans import reports
from tillbook.sources import read_table
from tillbook.sources.records import ingest_records
from tillbook.sources.releases import Store
from tillbook.sources.tables import materialize, write_version

PAID = ("rent_paid", "water_paid", "garbage_paid", "deposit_paid", "penalties_paid")


def publish_daily_earnings(spark: SparkSession, tables_dir: str, out_root: str) -> str:
    """Write the daily earnings report as a new version of ``daily_earnings``."""
    income, expenses = (read_table(spark, tables_dir, n) for n in ("income", "expenses"))
    return write_version(ledger.daily_earnings(income, expenses), out_root, "daily_earnings")


def run_ingest(spark: SparkSession, tables_dir: str, out_root: str, table: str) -> dict:
    """Validate raw ``income``, ``expenses`` or ``contributions`` records and store them."""
    validated = validation.validate_ledger(read_table(spark, tables_dir, table), table)
    return ingest_records(validated, out_root, table)


# --------------------------------------------------------------------------- steps that runs share


def post_debt_events(store: Store) -> dict:
    """Settle new debt events: changed debts, income for accepted payments, rejected events.

    Events of a debt without an amount are set aside, as nobody can say when it is paid.
    """
    key = ["debt_id", "seq"]
    stored, events = store.read("debts"), store.pending(read_table(store.spark, store.tables_dir, "debt_events"), "debt_events", ["debt_id", "seq"])
    unclear = stored.where(F.col("amount").isNull()).select(F.col("id").alias("debt_id"))
    aside = events.join(unclear, "debt_id", "left_semi").dropDuplicates(key)
    outcomes = materialize(debts.settle_debts(stored, events.join(unclear, "debt_id", "left_anti")), "settlement")
    outs = debts.settlement_outputs(stored, outcomes)
    rejects = outs["rejects"].select(*debts.SETTLEMENT_COLUMNS).unionByName(
        aside.select(*key, "kind", F.lit("DEBT_WITHOUT_AMOUNT").alias("outcome")), allowMissingColumns=True)
    written = {"debts": store.replace("debts", outs["debts"]),
               "income_added": store.append("income", outs["income"].drop("debt_id"), adds_to_stored=True),
               "rejects_added": store.append("debt_event_rejects", rejects, ("debt_id", "seq"))}
    store.applied(outcomes.select(*key).unionByName(aside.select(*key)), "debt_events")
    return written


def post_rent_payments(store: Store, processed_at: str | None = None) -> dict:
    """Allocate new rent payments: rollup, tenants' credit, transactions and rejected payments.

    ``processed_at`` stamps the changed months; by default it is the latest payment's time.
    """
    payments, buildings = (read_table(store.spark, store.tables_dir, n) for n in ("rent_payments", "buildings"))
    tenants, monthly = store.read("tenants"), store.read("monthly_payments")
    payments = store.pending(payments, "rent_payments", ["id"])
    stamp = processed_at or payments.agg(F.date_format(F.max("processed_at"), "yyyy-MM-dd'T'HH:mm:ss")).first()[0] or "1970-01-01T00:00:00"
    allocated = materialize(billing.allocate_rent_payments(payments, tenants, monthly, buildings), "allocations")
    credit = billing.accumulate_credit(tenants, allocated).where(F.col("added") > 0).select(F.col("tenant_id").alias("id"), "credit_after")
    credited = tenants.join(credit.dropDuplicates(["id"]), "id", "left").withColumn(
        "tenant_credit", F.coalesce("credit_after", "tenant_credit")).select(tenants.columns)
    rejected = allocated.where(F.col("error_code").isNotNull()).select(*billing.ALLOCATION_COLUMNS)
    written = {
        "transactions_added": store.append("transactions", billing.payment_transactions(payments, allocated)),
        "quarantined": store.append("payment_rejects", rejected),
        "merged_added": allocated.where(F.col("error_code").isNull()).select("id").distinct().count(),
        "monthly_payments": store.replace("monthly_payments", billing.complete_rollup(
            monthly, billing.upsert_monthly_payments(monthly, allocated), stamp)),
        "credit": store.replace("tenants", credited),
    }
    store.applied(allocated.select("id"), "rent_payments")
    return written


def spend_credit(store: Store, requests: DataFrame, processed_at: str | dt.datetime) -> dict:
    """Spend tenants' credit on the months asked for (``tenant_id, period, seq``), each request once."""
    key = ["tenant_id", "period", "seq"]
    tenants, monthly = store.read("tenants"), store.read("monthly_payments")
    results = materialize(billing.settle_from_credit(store.pending(requests, "credit_requests", key), tenants, monthly), "credit")
    outs = billing.credit_settlement_outputs(results, tenants, monthly, processed_at)
    written = {"monthly_payments": store.replace("monthly_payments", outs["monthly_payments"]),
               "tenants": store.replace("tenants", outs["tenants"]),
               "transactions_added": store.append("transactions", outs["transactions"])}
    store.applied(results.select(*key), "credit_requests")
    return written


# --------------------------------------------------------------------------- runs


def _run(step: Callable[..., dict], spark: SparkSession, tables_dir: str, out_root: str, *args) -> dict:
    store = Store(spark, out_root, tables_dir)
    written = step(store, *args)
    store.publish()
    return written


def run_settlement(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Settle the debt events that no run has settled yet."""
    return _run(post_debt_events, spark, tables_dir, out_root)


def run_allocation(spark: SparkSession, tables_dir: str, out_root: str, processed_at: str | None = None) -> dict:
    """Allocate the rent payments that no run has allocated yet."""
    return _run(post_rent_payments, spark, tables_dir, out_root, processed_at)


def run_credit_settlement(spark: SparkSession, tables_dir: str, out_root: str, requests: DataFrame,
                          processed_at: str) -> dict:
    """Spend tenant credit on billing months."""
    return _run(spend_credit, spark, tables_dir, out_root, requests, processed_at)


def run_nightly_posting(spark: SparkSession, tables_dir: str, out_root: str, period: str | dt.date,
                        processed_at: str | dt.datetime | None = None) -> DataFrame:
    """Post the day's debt events and rent payments, then spend every tenant's credit on the month's rent.

    All tables are published together. Returns rows and total amount of each, as stored in
    ``tables_dir`` and as published now, so a run with nothing new returns the same figures.
    """
    month = parse_date(period)
    store = Store(spark, out_root, tables_dir)
    post_debt_events(store)
    post_rent_payments(store)
    requests = store.read("tenants").select(F.col("id").alias("tenant_id"), F.lit(month).alias("period"), F.lit(0).cast("bigint").alias("seq"))
    spend_credit(store, requests, processed_at or dt.datetime.combine(month, dt.time()))
    store.publish()
    amounts = {"debts": ("amount_settled",), "income": ("amount",), "monthly_payments": PAID, "tenants": ("tenant_credit",),
               "transactions": ("total_amount",)}
    figures = None
    for name, columns in amounts.items():
        total = sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0))
        sums = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(total), F.lit(0)).cast("decimal(28,2)").alias("total")]
        after = store.read(name).agg(*sums)
        before = after.select(F.lit(0).cast("bigint").alias("rows"), F.lit(0).cast("decimal(28,2)").alias("total"))
        if name != "transactions":
            before = read_table(spark, tables_dir, name).agg(*sums)
        row = before.toDF("rows_before", "total_before").crossJoin(after.toDF("rows_after", "total_after")).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_after", "total_before", "total_after")
        figures = row if figures is None else figures.unionByName(row)
    return figures


def run_daily_books(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Nightly booking: add booked, rejected and repeated entries, publish the daily result.

    Per ledger, booked entries go to ``<ledger>_booked``, rejected ones with their code to
    ``<ledger>_rejected`` and double submissions to ``<ledger>_repeats`` for review. Each
    ledger is checked once; all outputs read the checked rows.
    """
    store = Store(spark, out_root, tables_dir)
    entries = {n: materialize(accounts.sort_entries(read_table(spark, tables_dir, n), n), "daily-books") for n in validation.LEDGER_RULES}
    written = {}
    for name, rows in entries.items():
        for outcome, suffix in (("booked", "booked"), ("rejected", "rejected"), ("repeat", "repeats")):
            written[f"{name}_{suffix}"] = store.append(f"{name}_{suffix}", rows.where(F.col("outcome") == outcome).drop("outcome"))
    written["daily_books"] = store.replace("daily_books", accounts.daily_books(entries))
    store.publish()
    return written


def run_accrual(spark: SparkSession, tables_dir: str, out_root: str, as_of: str) -> dict:
    """Daily accrual: raise stored penalties, insert missing months, report the counts."""
    def accrue(store: Store) -> dict:
        monthly = store.read("monthly_payments")
        accrual = materialize(billing.accrue_penalties(store.read("tenants"), monthly, read_table(spark, tables_dir, "buildings"), as_of), "accrual")
        counts = billing.accrual_counts(accrual).first()
        return {"monthly_payments": store.replace("monthly_payments", billing.apply_accrual(monthly, accrual, as_of)),
                "processed": counts["processed"], "with_penalty": counts["with_penalty"]}
    return _run(accrue, spark, tables_dir, out_root)


def run_month_end_close(spark: SparkSession, tables_dir: str, out_root: str, as_of: str) -> dict:
    """Month-end: allocate the payments still open, accrue penalties and write rent roll, arrears and SMS receipts."""
    def close(store: Store) -> dict:
        allocated = post_rent_payments(store)
        tenants, monthly = store.read("tenants"), store.read("monthly_payments")
        payments, buildings = (read_table(spark, tables_dir, n) for n in ("rent_payments", "buildings"))
        period = parse_datetime(as_of).date().replace(day=1)
        _, closed = reports.close_month(tenants, monthly, buildings, as_of)
        path = store.replace("monthly_payments", closed)
        out = reports.closing_reports(tenants, payments, store.read("monthly_payments"), period)
        return {**allocated, "monthly_payments": path, "rent_roll": store.replace("rent_roll", out["rent_roll"]),
                "arrears": store.replace("arrears", out["arrears"]), "sms_added": store.append("sms_outbox", out["sms_outbox"])}
    return _run(close, spark, tables_dir, out_root)


def run_payment_reminders(spark: SparkSession, tables_dir: str, out_root: str, period: str | dt.date) -> dict:
    """Queue one reminder per phone number and month in ``reminder_outbox``; list who owes but has no phone.

    Payments that no run has allocated yet lower what is due, but stay to be allocated.
    """
    def remind(store: Store) -> dict:
        tenants, monthly = store.read("tenants"), store.read("monthly_payments")
        payments = store.pending(read_table(spark, tables_dir, "rent_payments"), "rent_payments", ["id"])
        allocated = materialize(billing.allocate_rent_payments(payments, tenants, monthly, read_table(spark, tables_dir, "buildings")), "allocations")
        due = accounts.tenant_ledger(tenants, billing.upsert_monthly_payments(monthly, allocated), allocated)
        reminders, no_phone = receipts.payment_reminders(tenants, due, store.read("debts"), period)
        queued = reminders.withColumn("period", F.lit(parse_date(period)))
        return {"reminders_added": store.append("reminder_outbox", queued, ("period", "phone")), "without_phone": store.replace("reminders_without_phone", no_phone)}
    return _run(remind, spark, tables_dir, out_root)


def run_correct_books(spark: SparkSession, tables_dir: str, out_root: str) -> dict:
    """Correct misspelt values in all books at once.

    ``book_corrections`` logs every changed value, ``book_questions`` lists the rows that
    still hold a value that is not allowed. Tables without a correction are not rewritten.
    """
    def correct(store: Store) -> dict:
        tables = {name: store.read(name) for name in corrections.ALLOWED}
        found = reduce(DataFrame.unionByName, [corrections.wrong_values(name, table) for name, table in tables.items()])
        found = materialize(corrections.with_corrections(found), "wrong_values")
        changes_now = F.col("corrected").isNotNull() & ~F.col("locked")
        touched = [r.table_name for r in found.where(changes_now).select("table_name").distinct().collect()]
        written = {name: store.replace(name, corrections.correct_table(name, tables[name])) for name in touched}
        log = found.where(changes_now).select("table_name", "id", "field", "value", "corrected", F.lit(store.run).alias("run"))
        return {**written, "corrections": store.append("book_corrections", log, ("run", "table_name", "id", "field")),
                "questions": store.replace("book_questions", found.where(~changes_now).select("table_name", "id", "field", "value", "locked"))}
    return _run(correct, spark, tables_dir, out_root)


# --------------------------------------------------------------------------- change batches


def run_delete_debts(spark: SparkSession, tables_dir: str, out_root: str, keys: DataFrame) -> dict:
    """Delete debts by id; what became of each key is added to ``debt_deletions``."""
    def delete(store: Store) -> dict:
        outcomes, remaining = debts.delete_records(store.read("debts"), keys)
        return {"outcomes": store.append("debt_deletions", outcomes, ("id", "outcome")), "debts": store.replace("debts", remaining)}
    return _run(delete, spark, tables_dir, out_root)


def run_delete_users(spark: SparkSession, tables_dir: str, out_root: str, keys: DataFrame,
                     tokens: DataFrame | None = None) -> dict:
    """Delete staff users whom no ledger names, with their token records."""
    def delete(store: Store) -> dict:
        ledgers = [store.read(n) for n in ("income", "expenses", "contributions", "debts")]
        out = changes.delete_users(store.read("app_users"), keys, ledgers, tokens)
        written = {"outcomes": store.append("user_deletions", out["outcomes"], ("id", "outcome")), "app_users": store.replace("app_users", out["users"])}
        return written if tokens is None else {**written, "tokens": store.replace("refresh_tokens", out["tokens"])}
    return _run(delete, spark, tables_dir, out_root)


def run_mark_contributions_paid(spark: SparkSession, tables_dir: str, out_root: str, marks: DataFrame) -> dict:
    """Mark contributions paid; what became of each mark is added to ``contribution_marks``."""
    def mark(store: Store) -> dict:
        new, outcomes = changes.mark_contributions_paid(store.read("contributions"), marks)
        return {"outcomes": store.append("contribution_marks", outcomes, ("id", "outcome")), "contributions": store.replace("contributions", new)}
    return _run(mark, spark, tables_dir, out_root)


def _run_edits(spark: SparkSession, tables_dir: str, out_root: str, table: str, kind: str, edits: DataFrame,
               apply: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]]) -> dict:
    """Apply edits (``id, seq, ...``) of one kind that no run has applied yet; an old edit never undoes a newer one."""
    def edit(store: Store) -> dict:
        log = f"{kind}_{table}"
        new = store.pending(edits, log, ["id", "seq"])
        changed, outcomes = apply(store.read(table), new)
        written = {"outcomes": store.append(f"{log}_outcomes", outcomes, ("id", "seq")), table: store.replace(table, changed)}
        store.applied(new.select("id", "seq"), log)
        return written
    return _run(edit, spark, tables_dir, out_root)


def run_patches(spark: SparkSession, tables_dir: str, out_root: str, table: str, patches: DataFrame) -> dict:
    """Apply partial updates (``id, seq, body``) to a ledger, booking, catalogue or user table."""
    return _run_edits(spark, tables_dir, out_root, table, "patches", patches, lambda df, new: changes.apply_patches(table, df, new))


def run_status_changes(spark: SparkSession, tables_dir: str, out_root: str, table: str, wanted: DataFrame, today: str) -> dict:
    """Set statuses (``id, seq, status``) of bookings or staff users; bookings overdue by ``today`` are cancelled."""
    def change(df: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        if table == "movie_bookings":
            return bookings.set_booking_status(df, new, today)
        return changes.set_status(df, new, changes.STATUS_RULES[table])
    return _run_edits(spark, tables_dir, out_root, table, "statuses", wanted, change)


def run_debt_edits(spark: SparkSession, tables_dir: str, out_root: str, edits: DataFrame) -> dict:
    """Apply field edits (``id, seq`` and new values) to debts."""
    return _run_edits(spark, tables_dir, out_root, "debts", "edits", edits, lambda df, new: debts.edit_debts(df, new)[::-1])
