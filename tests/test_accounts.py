"""Statements across tables: against SQL, and worked figures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, odd_dir, sf_dir
from tillbook.operators import sql
from tillbook.plans import jobs


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["rent_card_report", "customer_accounts", "staff_cash_up", "daily_books"])
def test_report_matches_sql(spark, name, where):
    root = odd_dir() if where == "odd" else sf_dir(where)
    assert_same(getattr(jobs, name)(spark, root), sql.load(name), root)


def test_ledger_credit_agrees_with_accumulated_credit(spark):
    last = jobs.tenant_ledger(spark, sf_dir()).groupBy("tenant_id").agg(F.max_by("running_credit", "period").alias("ledger_credit"))
    both = last.join(jobs.accumulate_credit(spark, sf_dir()), "tenant_id")
    assert both.count() > 0 and both.where("ledger_credit <> credit_after").count() == 0
