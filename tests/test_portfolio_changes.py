"""Rent-card operations and nested building outputs on small rows built here."""

import datetime as dt
import decimal

from tillbook.operators import billing, portfolio

D = decimal.Decimal
CARD = "id string, building_id string, unit_type_id string, monthly_rent decimal(18,2), max_units int, created_at timestamp"


def _setup(spark):
    buildings = spark.createDataFrame([("b1", "One", "res", "X", True), ("b2", "Two", "res", "Y", False)],
                                      "id string, name string, type string, city string, wifi_installed boolean")
    types = spark.createDataFrame([("t1", "studio"), ("t2", "shop")], "id string, name string")
    card = spark.createDataFrame([("e1", "b1", "t1", D("5000"), 4, dt.datetime(2024, 1, 1)),
                                  ("e2", "b1", "t2", D("9000"), 2, dt.datetime(2024, 2, 1)),
                                  ("e3", "b1", "t9", D("1"), 1, dt.datetime(2024, 3, 1))], CARD)
    return buildings, types, card


def test_nested_cards(spark):
    buildings, types, card = _setup(spark)
    nested = {r.building_id: r for r in portfolio.buildings_with_unit_types(buildings, card, types).collect()}
    assert [e.type_name for e in nested["b1"].unit_types] == ["shop", "studio"]
    assert nested["b2"].unit_types == []
    keys = spark.createDataFrame([("b1",), ("b1",), ("zz",)], "id string")
    detail = portfolio.building_detail(buildings, card, types, keys).collect()
    assert len(detail) == 1
    assert [e.type_name for e in detail[0].entries] == [None, "shop", "studio"]


def test_attach_reassign_remove(spark):
    buildings, types, card = _setup(spark)
    req = spark.createDataFrame([("b1", " studio ", D("1"), None, 1), ("b2", "studio", D("0"), 3, 2),
                                 ("b2", "studio", D("7"), 3, 3), ("b2", "loft", D("8"), 1, 4),
                                 ("b2", "", D("8"), 1, 5), ("b2", "hall", None, 1, 6),
                                 ("b1", "attic", None, 1, 7), ("b1", "attic", D("3"), 1, 8)],
                                "building_id string, type_name string, monthly_rent decimal(18,2), max_units int, seq bigint")
    out = portfolio.attach_unit_types(card, types, req, "2025-06-18T12:00:00")
    codes = {r.seq: r.error_code for r in out["outcomes"].collect()}
    assert codes == {1: "DUPLICATE_ENTRY", 2: None, 3: "DUPLICATE_ENTRY", 4: None, 5: "MISSING_FIELDS",
                     6: "MISSING_FIELDS", 7: "MISSING_FIELDS", 8: None}
    assert sorted(r.name for r in out["unit_types"].collect()) == ["attic", "loft", "shop", "studio"]
    assert out["rent_card"].count() == 6
    patches = spark.createDataFrame([("e2", "t1", D("9500")), ("e1", "t3", D("5100")), ("nope", "t1", D("1"))],
                                    "id string, unit_type_id string, monthly_rent decimal(18,2)")
    r = portfolio.reassign_unit_types(card, patches)
    assert {x.id: x.error_code for x in r["outcomes"].collect()} == {"e2": "TYPE_TAKEN", "e1": None,
                                                                    "nope": "NOT_FOUND"}
    assert {x.id: (x.unit_type_id, x.monthly_rent) for x in r["rent_card"].collect()}["e1"] == ("t3", D("5100"))
    units = spark.createDataFrame([("u1", "b1", "studio", True), ("u2", "b1", " studio", False)],
                                  "id string, building_id string, unit_type string, is_occupied boolean")
    keys = spark.createDataFrame([("e1",), ("e2",), ("x",)], "id string")
    rm = portfolio.remove_unit_types(card, types, units, keys)
    assert {x.id: (x.error_code, x.units_in_use) for x in rm["outcomes"].collect()} == {
        "e1": ("UNITS_IN_USE", 2), "e2": (None, 0), "x": ("NOT_FOUND", 0)}
    assert sorted(x.id for x in rm["rent_card"].collect()) == ["e1", "e3"]


def test_only_one_entry_takes_a_type(spark):
    card = spark.createDataFrame([("e1", "b", "t1", D("1"), 1, None), ("e2", "b", "t2", D("1"), 1, None), ("e3", "c", "t1", D("1"), 1, None)],
                                 "id string, building_id string, unit_type_id string, monthly_rent decimal(18,2), max_units int, created_at timestamp")
    asked = spark.createDataFrame([("e2", "t9", D("5")), ("e1", "t9", D("5")), ("e3", "t9", D("5"))], "id string, unit_type_id string, monthly_rent decimal(18,2)")
    out = portfolio.reassign_unit_types(card, asked)
    assert {r.id: r.error_code for r in out["outcomes"].collect()} == {"e1": None, "e2": "TYPE_TAKEN", "e3": None}
    assert {r.id: r.unit_type_id for r in out["rent_card"].collect()} == {"e1": "t9", "e2": "t2", "e3": "t9"}


def test_property_context_has_card_and_totals(spark):
    from tests.conftest import sf_dir
    from tillbook.plans import jobs

    rows = jobs.property_context(spark, sf_dir()).collect()
    (total,) = [r for r in rows if r.building_id is None]
    buildings = [r for r in rows if r.building_id is not None]
    assert (total.buildings, total.total_units) == (len(buildings), sum(r.total_units for r in buildings))
    assert total.arrears == sum(r.arrears for r in buildings)
    known = {r.building_id for r in buildings}
    stored = [r for r in jobs._t(spark, sf_dir(), "building_unit_types")[0].collect() if r.building_id in known]
    assert sum(len(r.rent_card) for r in buildings) == len(stored)


def test_rollup_upsert_against_plain_sums(spark):
    from tests.conftest import sf_dir
    from tillbook.plans import jobs

    root = sf_dir()
    alloc = jobs.allocate_rent_payments(spark, root).where("error_code IS NULL").toPandas()
    monthly = jobs._t(spark, root, "monthly_payments")[0].toPandas()
    got = {(r.tenant_id, r.period): r for r in jobs.upsert_monthly_payments(spark, root).collect()}
    stored = {(r.tenant_id, r.period): r for r in monthly.itertuples()}
    keys = set(stored) | set(zip(alloc.tenant_id, alloc.period))
    assert set(got) == keys
    for (tid, per), grp in alloc.groupby(["tenant_id", "period"]):
        s = stored.get((tid, per))
        base = (lambda c: getattr(s, c) if s is not None else D(0))
        last = grp.sort_values("seq").iloc[-1]
        g = got[(tid, per)]
        assert g.rent_paid == base("rent_paid") + sum(grp.rent_alloc)
        assert g.deposit_paid == base("deposit_paid") + sum(grp.deposit)
        assert g.penalties == max([base("penalties"), *grp.penalty_charge])
        assert (g.balance_due, g.advance_balance, g.water_bill) == (last.balance_due, last.advance, last.water_bill)
    credit = {r.tenant_id: r for r in billing.accumulate_credit(
        jobs._t(spark, root, "tenants")[0], jobs.allocate_rent_payments(spark, root)).collect()}
    pos = alloc[alloc.advance > 0].groupby("tenant_id").advance.sum()
    for tid, r in credit.items():
        assert r.added == pos.get(tid, D(0))
