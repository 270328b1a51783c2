"""Properties that must hold whatever the data and however it is partitioned."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import odd_dir, rows_of, sf_dir
from tillbook.operators import billing, debts, ledger
from tillbook.plans import jobs
from tillbook.sources import read_table


def _tables(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


@pytest.mark.parametrize("parts", [1, 7])
def test_results_do_not_depend_on_partitioning(spark, parts):
    root = odd_dir()
    inc, exp, d, ev, users = _tables(spark, root, "income", "expenses", "debts", "debt_events", "app_users")
    base_conf = spark.conf.get("spark.sql.shuffle.partitions")
    want = (rows_of(ledger.daily_earnings(inc, exp)), rows_of(debts.settle_debts(d, ev)),
            rows_of(debts.debt_worklist(d, users)))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", str(parts + 2))
        got = (rows_of(ledger.daily_earnings(inc.repartition(parts), exp.repartition(parts))),
               rows_of(debts.settle_debts(d.repartition(parts), ev.repartition(parts))),
               rows_of(debts.debt_worklist(d.repartition(parts), users)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", base_conf)
    assert got == want


@pytest.mark.parametrize("year,month", [(2024, 2), (2025, 2), (2025, 4), (2025, 12)])
def test_week_buckets_cover_the_month(spark, year, month):
    inc, con, exp, d = _tables(spark, sf_dir(), "income", "contributions", "expenses", "debts")
    rows = sorted(ledger.month_week_summary(inc, con, exp, d, year, month).collect(), key=lambda r: r.bucket)
    assert [r.bucket for r in rows] == [1, 2, 3, 4]
    assert rows[0].start_date == dt.date(year, month, 1)
    assert rows[-1].end_date == dt.date(year, month, calendar.monthrange(year, month)[1])
    for a, b in zip(rows, rows[1:]):
        assert b.start_date == a.end_date + dt.timedelta(days=1)
    whole = ledger.period_total(inc, exp, dt.date(year, month, 1), rows[-1].end_date).collect()
    exact = {r.ledger: r.total for r in whole}
    bucket_sum = ledger.period_sums(
        ledger.ledger_entries(income=inc), [(str(r.bucket), r.start_date, r.end_date) for r in rows],
        [("income", "income")]).agg(F.sum("income")).first()[0]
    assert bucket_sum == exact["income"]


def test_stored_penalties_never_fall(spark):
    t, m, b = _tables(spark, odd_dir(), "tenants", "monthly_payments", "buildings")
    acc = billing.accrue_penalties(t, m, b, "2025-06-18T12:00:00")
    assert acc.where("penalty < coalesce(previous_penalty, 0) OR penalty < computed_penalty").count() == 0
    new = billing.apply_accrual(m, acc, "2025-06-18T12:00:00")
    j = new.alias("n").join(m.alias("o"), ["tenant_id", "period"])
    assert j.where("n.penalties < o.penalties").count() == 0
    assert new.select("tenant_id", "period").distinct().count() == new.count()


def test_settled_amount_stays_within_the_debt(spark):
    d, ev = _tables(spark, sf_dir(), "debts", "debt_events")
    out = debts.settle_debts(d, ev).join(d.select(F.col("id").alias("debt_id"), "amount", "amount_settled"),
                                         "debt_id")
    clean = out.where("amount_settled IS NOT NULL AND amount_settled <= amount AND amount > 0")
    assert clean.where("settled_after > amount OR settled_after < amount_settled").count() == 0
    assert clean.where("outcome = 'applied' AND kind = 'settle' AND posted_amount <= 0").count() == 0


def test_accepted_plus_rejected_is_the_input(spark):
    for name in ("ingest_income", "ingest_expenses", "ingest_contributions"):
        out = getattr(jobs, name)(spark, odd_dir())
        src = read_table(spark, odd_dir(), name.split("_", 1)[1])
        assert out.count() == src.count()
        assert out.where("error_code IS NULL").count() + out.where("error_code IS NOT NULL").count() == src.count()
