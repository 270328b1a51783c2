"""Listings, portfolio figures and phone normalisation against SQL and worked examples."""

import decimal

import pytest

from tests.conftest import assert_same, odd_dir, sf_dir
from tillbook.functions.text import normalize_phone
from tillbook.operators import portfolio, sql
from tillbook.plans import jobs

SQL_JOBS = ["ledger_listing", "user_listing", "contribution_breakdown"]


@pytest.mark.parametrize("name", SQL_JOBS)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_sql(spark, name, where):
    root = sf_dir(where) if where != "odd" else odd_dir()
    assert_same(getattr(jobs, name)(spark, root), sql.load(name), root)


def test_phone_examples(spark):
    df = spark.createDataFrame([("0700 000 001",), ("254700000001",), ("700000001",), ("+254700000001",),
                                ("\t0711-222 333 ",)], "p string")
    got = [r[0] for r in df.select(normalize_phone("p")).collect()]
    assert got == ["+254700000001", "+254700000001", "+700000001", "+254700000001", "+254711-222333"]
    again = df.select(normalize_phone("p").alias("p")).select(normalize_phone("p")).collect()
    assert [r[0] for r in again] == got


def test_occupancy_example(spark):
    b = spark.createDataFrame([("b1", "One", True, None), ("b2", "Two", False, decimal.Decimal("2.5000"))],
                              "id string, name string, wifi_installed boolean, penalty_percentage decimal(9,4)")
    u = spark.createDataFrame([("u1", "b1", "studio", True), ("u2", "b1", "studio", False),
                               ("u3", "b1", "shop", None), ("u4", "gone", "shop", False)],
                              "id string, building_id string, unit_type string, is_occupied boolean")
    got = {r.building_id: r for r in portfolio.building_occupancy(b, u).collect()}
    assert (got["b1"].total_units, got["b1"].occupied_units, got["b1"].vacancy_pct) == (3, 1, decimal.Decimal("66.7"))
    assert (got["b2"].total_units, got["b2"].vacancy_pct, got["b2"].penalty_rate) == (
        0, decimal.Decimal("0.0"), decimal.Decimal("2.5000"))
    vac = {(r.building_id, r.unit_type): r.vacant_units for r in portfolio.vacancies_by_type(b, u).collect()}
    assert vac == {("b1", "studio"): 1}


MORE_SQL = ["building_occupancy", "vacancies_by_type", "register_unit_types", "normalize_phones"]


@pytest.mark.parametrize("name", MORE_SQL)
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_more_matches_sql(spark, name, where):
    root = sf_dir(where) if where != "odd" else odd_dir()
    assert_same(getattr(jobs, name)(spark, root), sql.load(name), root)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_sms_receipts_fields_match_sql(spark, where):
    root = sf_dir(where) if where != "odd" else odd_dir()
    assert_same(jobs.sms_receipts(spark, root).drop("message"), sql.load("sms_receipt_fields"), root)


def test_price_list_top_k_equals_the_ranked_head(spark):
    import datetime as dt

    from tillbook.operators import catalogue

    rows = [(i, f"item {i % 7}", decimal.Decimal(f"{(i * 37) % 500}.50"), i % 30, i % 3 == 0, dt.datetime(2024, 1, 1))
            for i in range(200)] + [(999, None, None, None, None, None)]
    items = spark.createDataFrame(rows, "item_id bigint, name string, price decimal(18,2), minutes int, "
                                        "available boolean, date_added timestamp")
    for fn in (catalogue.game_price_list, catalogue.service_price_list):
        full = [tuple(r) for r in fn(items).where("rank <= 25").orderBy("rank").collect()]
        top = [tuple(r) for r in fn(items, k=25).orderBy("rank").collect()]
        assert top == full and len(top) == 25


def test_phone_normalisation_is_idempotent_on_generated_numbers(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789+- \t") + [" ", "﻿"])

    @settings(max_examples=1, deadline=None)
    @given(st.lists(st.text(alphabet=alphabet, min_size=1, max_size=16), min_size=50, max_size=50))
    def check(phones):
        df = spark.createDataFrame([(p,) for p in phones], "p string")
        once = df.select(normalize_phone("p").alias("p"))
        twice = once.select(normalize_phone("p").alias("p"))
        a = [r.p for r in once.collect()]
        assert a == [r.p for r in twice.collect()]
        assert all(x.startswith("+") and not any(c.isspace() or c == "﻿" for c in x) for x in a)

    check()
