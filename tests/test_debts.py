"""Debt reports against SQL, and the settlement fold against a plain Python replay."""

import datetime as dt
import decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import odd_dir, sf_dir
from tillbook.operators import debts as D
from tillbook.plans import jobs

SQL_JOBS = ["debt_portfolio", "debt_summary", "debt_daily_flow", "debt_worklist", "derive_debt_status",
            "validate_debts", "debt_aging"]


def replay(debts: pd.DataFrame, events: pd.DataFrame) -> dict:
    """Straightforward re-statement of the settlement rules, one event at a time."""
    state = {r.id: [r.amount, r.amount_settled if r.amount_settled is not None else decimal.Decimal(0),
                    r.status] for r in debts.itertuples()}
    ev = events.drop_duplicates(["debt_id", "seq"]).sort_values(["debt_id", "seq"])
    out = {}

    def derive(s, a):
        return "pending" if s <= 0 else ("settled" if a is not None and s >= a else "partial")

    for e in ev.itertuples():
        if e.debt_id not in state:
            out[(e.debt_id, e.seq)] = ("UNKNOWN_DEBT", None, None, None)
            continue
        a, s, st = state[e.debt_id]
        code, posted = None, None
        if e.kind in ("settle", "settle_all"):
            if st == "settled":
                code = "ALREADY_SETTLED"
            elif st == "defaulted":
                code = "DEFAULTED"
            elif e.kind == "settle":
                amt = None if pd.isna(e.amount) else e.amount
                if amt is None or amt <= 0:
                    code = "INVALID_AMOUNT"
                elif a is not None and amt > a - s:
                    code = "EXCEEDS_BALANCE"
                else:
                    s, posted = s + amt, amt
                    st = derive(s, a)
            else:
                if a is not None:
                    posted, s = a - s, a
                st = derive(s, a)
        else:
            if st == "settled":
                code = "ALREADY_SETTLED"
            elif st == "defaulted":
                st = derive(s, a)
            else:
                st = "defaulted"
        state[e.debt_id] = [a, s, st]
        out[(e.debt_id, e.seq)] = (code or "applied", st, s, posted)
    return out


def _frame(df):
    return df.toPandas()


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_settlement_matches_replay(spark, where):
    root = sf_dir(where) if where != "odd" else odd_dir()
    got = {(r.debt_id, r.seq): (r.outcome, r.status_after, r.settled_after, r.posted_amount)
           for r in jobs.settle_debts(spark, root).collect()}
    d = _frame(jobs._t(spark, root, "debts")[0])
    d = d.astype(object).where(d.notna(), None)
    e = _frame(jobs._t(spark, root, "debt_events")[0])
    want = replay(d, e)
    assert got == want


def test_settlement_golden_case(spark):
    debts = spark.createDataFrame(
        [("d1", "Ann", decimal.Decimal("1000.00"), decimal.Decimal("0.00"), "PS Gaming", None, "Cash", "pending")],
        "id string, customer_name string, amount decimal(18,2), amount_settled decimal(18,2), "
        "income_category string, description string, payment_method string, status string")
    t = dt.datetime(2026, 3, 4, 10, 0)
    steps = [("settle", "400"), ("settle", "700"), ("toggle_default", None), ("settle", "100"),
             ("toggle_default", None), ("settle_all", None), ("toggle_default", None)]
    events = spark.createDataFrame(
        [("d1", i + 1, k, decimal.Decimal(a) if a else None, "u1", t + dt.timedelta(minutes=i))
         for i, (k, a) in enumerate(steps)],
        "debt_id string, seq bigint, kind string, amount decimal(18,2), actor_id string, processed_at timestamp")
    out = D.settle_debts(debts, events).orderBy("seq").collect()
    assert [(r.outcome, r.status_after) for r in out] == [
        ("applied", "partial"), ("EXCEEDS_BALANCE", "partial"), ("applied", "defaulted"),
        ("DEFAULTED", "defaulted"), ("applied", "partial"), ("applied", "settled"),
        ("ALREADY_SETTLED", "settled")]
    posted = D.settlement_outputs(debts, D.settle_debts(debts, events))
    assert sorted(r.amount for r in posted["income"].collect()) == [decimal.Decimal("400.00"),
                                                                   decimal.Decimal("600.00")]
    new = posted["debts"].collect()[0]
    assert new.status == "settled" and new.amount_settled == decimal.Decimal("1000.00")
    assert new.settled_at == "2026-03-04T13:05:00+03:00"
    desc = {r.description for r in posted["income"].collect()}
    assert desc == {"Debt settlement — Ann"}


def test_reconciliation_matches(spark):
    rec = jobs.debt_income_reconciliation(spark, sf_dir())
    assert rec.where("NOT matches").count() == 0
    assert rec.count() > 0


def test_worklist_order_and_names(spark):
    rows = [("d1", "A", decimal.Decimal("10"), decimal.Decimal("0"), "settled", "PS Gaming", "2025-01-05", "u1"),
            ("d2", "B", decimal.Decimal("10"), decimal.Decimal("2"), "partial", "PS Gaming", "2025-01-01", "u1"),
            ("d3", "C", decimal.Decimal("10"), decimal.Decimal("0"), "pending", "PS Gaming", None, "ghost"),
            ("d4", "D", decimal.Decimal("10"), decimal.Decimal("0"), "pending", "PS Gaming", "2025-02-01", "u1"),
            ("d5", "E", decimal.Decimal("10"), decimal.Decimal("0"), "defaulted", "PS Gaming", "2024-01-01", "u1"),
            ("d6", "F", decimal.Decimal("10"), None, "Pending", "PS Gaming", "2026-01-01", None)]
    d = spark.createDataFrame(rows, "id string, customer_name string, amount decimal(18,2), "
                                    "amount_settled decimal(18,2), status string, income_category string, "
                                    "date string, recorded_by string")
    users = spark.createDataFrame([("u1", "ann")], "id string, username string")
    got = sorted(D.debt_worklist(d, users).collect(), key=lambda r: r.rank)
    assert [r.id for r in got] == ["d5", "d4", "d3", "d2", "d1", "d6"]
    assert [r.rank for r in got] == [1, 2, 3, 4, 5, 6]
    by = {r.id: r for r in got}
    assert by["d3"].recorder is None and by["d4"].recorder == "ann"
    assert by["d2"].balance == decimal.Decimal("8.00") and by["d6"].balance is None


def test_debt_validation_trims_unicode_space(spark):
    rows = [("a", "\t Ann ", decimal.Decimal("5"), "PS Gaming", " 0700 ", "﻿note ", None),
            ("b", " ﻿", decimal.Decimal("5"), "PS Gaming", None, None, "M-Pesa"),
            ("c", "Cy", decimal.Decimal("0"), "PS Gaming", None, None, None),
            ("d", "Di", decimal.Decimal("5"), "", None, None, None),
            ("e", "Ed", decimal.Decimal("5"), "other", None, None, None)]
    d = spark.createDataFrame(rows, "id string, customer_name string, amount decimal(18,2), income_category string, "
                                    "customer_phone string, description string, payment_method string")
    got = {r.id: (r.error_code, r.customer_name, r.customer_phone, r.description, r.payment_method)
           for r in D.validate_debts(d).collect()}
    assert got == {"a": (None, "Ann", "0700", "note", "Cash"), "b": ("MISSING_FIELDS", "", None, None, "M-Pesa"),
                   "c": ("INVALID_AMOUNT", "Cy", None, None, "Cash"), "d": ("MISSING_FIELDS", "Di", None, None, "Cash"),
                   "e": ("INVALID_CATEGORY", "Ed", None, None, "Cash")}


def test_large_sequence_numbers_stay_apart(spark):
    """Neighbouring numbers above 2^53 are different events."""
    base = (1 << 53) + 1
    debts = spark.createDataFrame([("d1", "100.00", "0.00", "pending")], "id string, amount string, amount_settled string, status string")
    debts = debts.withColumn("amount", F.col("amount").cast("decimal(18,2)")).withColumn("amount_settled", F.col("amount_settled").cast("decimal(18,2)"))
    events = spark.createDataFrame([("d1", base + i, "settle", 10, "u", None) for i in range(3)],
                                   "debt_id string, seq long, kind string, amount int, actor_id string, processed_at timestamp")
    out = D.settle_debts(debts, events.withColumn("amount", F.col("amount").cast("decimal(18,2)"))).orderBy("seq").collect()
    assert [(r.seq, int(r.settled_after)) for r in out] == [(base, 10), (base + 1, 20), (base + 2, 30)]
