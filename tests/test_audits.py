"""Cash book, restated months, occupancy and debt movements: against SQL, and worked figures."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, odd_dir, sf_dir
from tillbook.functions.money import open_balance, sum_money
from tillbook.operators import audits, debts, sql
from tillbook.plans import jobs, runs
from tillbook.sources import read_table


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["cash_book", "restated_months", "occupancy_audit", "correct_books"])
def test_report_matches_sql(spark, name, where):
    root = odd_dir() if where == "odd" else sf_dir(where)
    assert_same(getattr(jobs, name)(spark, root), sql.load(name), root)


def test_late_entry_restates_its_month(spark):
    entry = "amount decimal(18,2), date string, created_at timestamp"
    # 31 May, 23:30 local time is still in time; half an hour later is not.
    income = spark.createDataFrame([(D(100), "2025-05-02", dt.datetime(2025, 5, 31, 20, 30)), (D(300), "2025-05-31", dt.datetime(2025, 5, 31, 21, 0)),
                                    (D(7), "2025-05-09", None), (D(9), "N/A", None)], entry)
    expenses = spark.createDataFrame([(None, "2025-05-31", dt.datetime(2025, 6, 5))], entry)
    (may,) = audits.restated_months(income, expenses).collect()
    assert tuple(may) == (dt.date(2025, 5, 1), 107, 407, 0, 0, 300, 2)


def test_movements_lead_from_stored_to_settled_balance(spark):
    stored, events = read_table(spark, sf_dir(), "debts"), read_table(spark, sf_dir(), "debt_events")
    outcomes = debts.settle_debts(stored, events)
    days = debts.debt_movements(stored, outcomes).orderBy("date_key").collect()
    after = debts.settlement_outputs(stored, outcomes)["debts"]
    balances = [t.where("amount is not null").agg(sum_money(open_balance(settled=F.coalesce("amount_settled", F.lit(0))))).first()[0] for t in (stored, after)]
    assert [days[0].opening, days[-1].closing] == balances
    assert all(a.closing == b.opening for a, b in zip(days, days[1:]))
    assert sum(r.n_payments + r.n_toggles for r in days) > 0


def test_defaulted_debt_leaves_and_returns(spark):
    stored = spark.createDataFrame([("a", D(500), None, None), ("b", D(80), D(20), "defaulted"), ("c", None, None, "pending")],
                                   "id string, amount decimal(18,2), amount_settled decimal(18,2), status string")
    day = [dt.datetime(2025, 6, n, 22) for n in (1, 2)]  # already the next day in local time
    events = spark.createDataFrame(
        [("a", 1, "settle", D(100), day[0]), ("a", 2, "toggle_default", None, day[0]), ("b", 1, "toggle_default", None, day[1]), ("a", 3, "settle", D(5), day[1]),
         ("c", 1, "settle", D(5), day[1])],
        "debt_id string, seq long, kind string, amount decimal(18,2), processed_at timestamp").withColumn("actor_id", F.lit("x"))
    rows = debts.debt_movements(stored, debts.settle_debts(stored, events)).orderBy("date_key").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2025, 6, 2), 500, 100, 400, 0, 0, 1, 1), (dt.date(2025, 6, 3), 0, 0, 0, 60, 60, 0, 1)]


def test_reminders_are_queued_once_a_month(spark):
    out = tempfile.mkdtemp(prefix="tillbook-reminders-")
    added = [runs.run_payment_reminders(spark, sf_dir(), out, period)["reminders_added"] for period in ("2025-06-01", "2025-06-01")]
    assert added == [jobs.payment_reminders(spark, sf_dir()).count(), 0] and added[0] > 0
