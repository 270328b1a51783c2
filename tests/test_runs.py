"""Writing jobs: what they publish, and that running them twice changes nothing."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of, sf_dir
from tillbook.plans import jobs, runs
from tillbook.sources import read_current, read_table


def _out():
    return tempfile.mkdtemp(prefix="tillbook-runs-")


def total(df, *columns):
    return df.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in columns).alias("v")).agg(F.sum("v")).first()[0]


def test_daily_earnings_versions_do_not_overwrite(spark):
    out = _out()
    first = runs.publish_daily_earnings(spark, sf_dir(), out)
    second = runs.publish_daily_earnings(spark, sf_dir(), out)
    assert first != second
    assert rows_of(spark.read.parquet(first)) == rows_of(spark.read.parquet(second))
    assert rows_of(read_current(spark, out, "daily_earnings")) == rows_of(jobs.daily_earnings(spark, sf_dir()))


def test_ingest_is_idempotent(spark):
    out = _out()
    first = runs.run_ingest(spark, sf_dir(), out, "income")
    again = runs.run_ingest(spark, sf_dir(), out, "income")
    total = read_table(spark, sf_dir(), "income").count()
    assert first["appended"] + first["quarantined"] == total
    assert again == {"appended": 0, "quarantined": 0, "path": first["path"]}
    stored = spark.read.parquet(first["path"])
    assert stored.count() == first["appended"]
    assert "month_key" in stored.columns


def test_accrual_twice_is_the_same(spark):
    out = _out()
    a = runs.run_accrual(spark, sf_dir(), out, "2025-06-18T12:00:00")
    first = rows_of(spark.read.parquet(a["monthly_payments"]))
    b = runs.run_accrual(spark, sf_dir(), out, "2025-06-18T12:00:00")
    assert rows_of(spark.read.parquet(b["monthly_payments"])) == first
    assert a["processed"] == b["processed"] and a["with_penalty"] <= a["processed"]


def test_daily_books_book_every_entry_once(spark):
    out = _out()
    first = runs.run_daily_books(spark, sf_dir(), out)
    again = runs.run_daily_books(spark, sf_dir(), out)
    names = [n for n in first if n != "daily_books"]
    assert sum(first[n] for n in names) == sum(read_table(spark, sf_dir(), n).count() for n in ("income", "expenses", "contributions"))
    assert all(again[n] == 0 for n in names)
    assert rows_of(spark.read.parquet(again["daily_books"])) == rows_of(spark.read.parquet(first["daily_books"]))


PAID = ("rent_paid", "water_paid", "garbage_paid", "deposit_paid", "penalties_paid")
