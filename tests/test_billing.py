"""Rent billing: golden cases worked by hand, and the waterfall against a plain replay."""

import calendar
import datetime as dt
import decimal

import pandas as pd
import pytest

from tests.conftest import odd_dir, sf_dir
from tillbook.operators import billing as B
from tillbook.plans import jobs

D = decimal.Decimal
TENANT_DDL = ("id string, name string, mobile string, house_number string, building_name string, "
              "monthly_rent decimal(18,2), water_bill decimal(18,2), garbage_bill decimal(18,2), status string, "
              "entry_date timestamp_ntz, tenant_credit decimal(18,2)")
MONTHLY_DDL = ("id string, tenant_id string, period date, rent_paid decimal(18,2), water_paid decimal(18,2), "
               "garbage_paid decimal(18,2), deposit_paid decimal(18,2), penalties_paid decimal(18,2), "
               "penalties decimal(18,2), balance_due decimal(18,2), advance_balance decimal(18,2), "
               "water_bill decimal(18,2), last_updated timestamp")
BUILDING_DDL = ("id string, name string, type string, city string, wifi_installed boolean, icon string, "
                "created_at timestamp, penalty_percentage decimal(9,4)")
PAYMENT_DDL = ("id string, tenant_id string, period date, seq bigint, rent decimal(18,2), water decimal(18,2), "
               "garbage decimal(18,2), penalty decimal(18,2), deposit decimal(18,2), water_bill decimal(18,2), "
               "method string, reference string, date string, timestamp timestamp, notes string, "
               "processed_at timestamp")
MARCH = dt.date(2026, 3, 1)


def _tenant(spark, entry=dt.datetime(2020, 1, 1), credit=None, garbage="150.00"):
    return spark.createDataFrame(
        [("t1", "Tenant", "0700000001", "A1", "Block A", D("10000.00"), None, D(garbage) if garbage else None,
          "active", entry, credit)], TENANT_DDL)


def _building(spark):
    return spark.createDataFrame([("b1", "Block A", None, None, True, None, None, D("1.0000"))], BUILDING_DDL)


def _month(spark, rent_paid="0", water="500.00", penalties="0"):
    return spark.createDataFrame(
        [("m1", "t1", MARCH, D(rent_paid), D(0), D(0), D(0), D(0), D(penalties), D(0), D(0), D(water), None)],
        MONTHLY_DDL)


def test_late_penalty_golden(spark):
    t, b, m = _tenant(spark), _building(spark), _month(spark, rent_paid="4000.00")
    got = B.late_penalties(t, m, b, MARCH, "2026-03-15T12:00:00").collect()[0]
    assert (got.days_late, got.penalty) == (10, D("600.00"))
    got = B.late_penalties(t, m, b, MARCH, "2026-04-20T00:00:00").collect()[0]
    assert (got.days_late, got.penalty) == (26, D("1560.00"))
    moved_in = _tenant(spark, entry=dt.datetime(2026, 3, 2))
    got = B.late_penalties(moved_in, m, b, MARCH, "2026-03-15T12:00:00").collect()[0]
    assert (got.days_late, got.penalty) == (8, D("480.00"))


def test_late_penalty_python_rule_agrees():
    day = B.DAY_US
    m0 = int((dt.datetime(2026, 3, 1) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000
    m1 = m0 + 31 * day
    mend = m0 + 30 * day

    def at(d, h=0):
        return int((dt.datetime(2026, 3, d, h) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000

    long_ago = at(1) - 3000 * day
    assert B.late_penalty_cents(1_000_000, 400_000, 10_000, long_ago, m0, m1, mend, at(15, 12)) == 60_000
    assert B.late_penalty_cents(1_000_000, 400_000, 10_000, long_ago, m0, m1, mend, mend + 20 * day) == 156_000
    assert B.late_penalty_cents(1_000_000, 400_000, 10_000, at(2), m0, m1, mend, at(15, 12)) == 48_000
    assert B.late_penalty_cents(1_000_000, 400_000, None, None, m0, m1, mend, at(15)) == 0
    assert B.late_penalty_cents(1_000_000, 1_000_000, 10_000, None, m0, m1, mend, at(15)) == 0


def test_waterfall_golden(spark):
    t, b = _tenant(spark), _building(spark)
    m = _month(spark, penalties="600.00")
    ts = dt.datetime(2026, 3, 10, 9, 0)
    pays = spark.createDataFrame([
        ("p1", "t1", MARCH, 1, D("10700.00"), None, None, None, None, None, "Cash", None, "x", ts, None, ts),
        ("p2", "t1", MARCH, 2, None, None, D("1000.00"), None, None, None, "Cash", None, "x", ts, None, ts),
        ("p2", "t1", MARCH, 2, None, None, D("1000.00"), None, None, None, "Cash", None, "x", ts, None, ts),
        ("p3", "nobody", MARCH, 3, D("5.00"), None, None, None, None, None, "Cash", None, "x", ts, None, ts),
    ], PAYMENT_DDL)
    out = {r.id: r for r in B.allocate_rent_payments(pays, t, m, b).collect()}
    assert len(out) == 3
    p1, p2 = out["p1"], out["p2"]
    assert (p1.rent_alloc, p1.penalty_alloc, p1.water_alloc, p1.balance_due) == (
        D("10000.00"), D("600.00"), D("100.00"), D("550.00"))
    assert (p2.garbage_alloc, p2.water_alloc, p2.balance_due, p2.advance) == (
        D("150.00"), D("400.00"), D("0.00"), D("450.00"))
    assert out["p3"].error_code == "UNKNOWN_TENANT" and out["p3"].rent_alloc is None
    credit = B.accumulate_credit(t, B.allocate_rent_payments(pays, t, m, b)).collect()[0]
    assert credit.added == D("450.00")
    roll = B.upsert_monthly_payments(m, B.allocate_rent_payments(pays, t, m, b)).collect()[0]
    assert (roll.rent_paid, roll.water_paid, roll.garbage_paid, roll.penalties_paid, roll.advance_balance) == (
        D("10000.00"), D("500.00"), D("150.00"), D("600.00"), D("450.00"))


def test_settle_from_credit_golden(spark):
    t = _tenant(spark, credit=D("10100.00"))
    m = _month(spark)
    req = spark.createDataFrame([("t1", MARCH, 1)], "tenant_id string, period date, seq bigint")
    r = B.settle_from_credit(req, t, m).collect()[0]
    assert (r.rent_applied, r.garbage_applied, r.water_applied, r.credit_after, r.balance_after, r.error_code) == (
        D("10000.00"), D("100.00"), D("0.00"), D("0.00"), D("550.00"), None)
    broke = _tenant(spark, credit=None)
    assert B.settle_from_credit(req, broke, m).collect()[0].error_code == "NO_CREDIT"


def test_previous_month_advance_golden(spark):
    m = spark.createDataFrame(
        [("a", "t1", dt.date(2025, 11, 1), *[D(0)] * 7, D("11.00"), D(0), None),
         ("b", "t1", dt.date(2025, 12, 1), *[D(0)] * 7, D("22.00"), D(0), None),
         ("c", "t1", dt.date(2026, 2, 1), *[D(0)] * 7, D("33.00"), D(0), None)], MONTHLY_DDL)
    got = {r.period: r.previous_advance for r in B.previous_month_advance(m).collect()}
    assert got == {dt.date(2025, 11, 1): D(0), dt.date(2025, 12, 1): D("11.00"), dt.date(2026, 2, 1): D(0)}


# --------------------------------------------------------------------------- replay


def _cents(v):
    return 0 if v is None or (isinstance(v, float) and v != v) else int(D(v) * 100)


def replay(tenants, monthly, buildings, payments):
    rates = {}
    for r in buildings.sort_values("id").itertuples():
        rates.setdefault(r.name, r.penalty_percentage)
    tens = {r.id: r for r in tenants.itertuples()}
    months = {(r.tenant_id, r.period): r for r in monthly.itertuples()}
    out = {}
    pays = payments.drop_duplicates("id").sort_values(["tenant_id", "period", "seq"])
    for (tid, period), grp in pays.groupby(["tenant_id", "period"], sort=False):
        if tid not in tens:
            for p in grp.itertuples():
                out[p.id] = None
            continue
        t = tens[tid]
        m = months.get((tid, period))
        st = {k: _cents(getattr(m, k)) if m is not None else 0 for k in
              ("rent_paid", "water_paid", "garbage_paid", "penalties_paid", "penalties", "water_bill")}
        rate = rates.get(t.building_name)
        rate = None if rate is None or (isinstance(rate, float) and rate != rate) else rate
        rent = _cents(t.monthly_rent)
        garbage = _cents(t.garbage_bill) or 15000
        for p in grp.itertuples():
            if _cents(p.water_bill) > 0:
                st["water_bill"] = _cents(p.water_bill)
            if st["penalties"] > 0:
                pen = st["penalties"]
            else:
                now = p.processed_at.to_pydatetime().replace(tzinfo=None) + dt.timedelta(hours=3)
                due = dt.datetime(period.year, period.month, 5)
                e = None if pd.isna(t.entry_date) else t.entry_date.to_pydatetime()
                if e is not None and (e.year, e.month) == (period.year, period.month):
                    due = max(due, e + dt.timedelta(days=5))
                last = dt.datetime(period.year, period.month, calendar.monthrange(period.year, period.month)[1])
                days = int((min(now, last) - due).total_seconds() // 86400)
                unpaid = max(0, rent - st["rent_paid"])
                pen = 0
                if rate is not None and D(str(rate)) > 0 and days > 0 and unpaid > 0:
                    raw = D(unpaid) / 100 * D(str(rate)) / 100 * days
                    pen = int((raw + D("0.5")).to_integral_value(rounding=decimal.ROUND_FLOOR)) * 100
            charges = {"rent": rent, "water": st["water_bill"], "garbage": garbage, "penalty": pen}
            paidk = {"rent": "rent_paid", "water": "water_paid", "garbage": "garbage_paid", "penalty": "penalties_paid"}
            rem = {k: max(0, charges[k] - st[paidk[k]]) for k in charges}
            alloc = dict.fromkeys(charges, 0)
            pool = 0
            for k in ("rent", "water", "garbage", "penalty"):
                e = _cents(getattr(p, k))
                a = min(e, rem[k])
                alloc[k] += a
                rem[k] -= a
                pool += e - a
            for k in ("penalty", "water", "garbage", "rent"):
                a = min(pool, rem[k])
                alloc[k] += a
                rem[k] -= a
                pool -= a
            for k in charges:
                st[paidk[k]] += alloc[k]
            st["penalties"] = max(st["penalties"], pen)
            bal = max(0, sum(charges.values()) - sum(st[paidk[k]] for k in charges))
            out[p.id] = (alloc["rent"], alloc["water"], alloc["garbage"], alloc["penalty"], bal, pool,
                         st["water_bill"], pen)
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_waterfall_matches_replay(spark, where):
    root = sf_dir(where) if where != "odd" else odd_dir()
    got = {}
    for r in jobs.allocate_rent_payments(spark, root).collect():
        got[r.id] = None if r.error_code else tuple(
            _cents(getattr(r, c)) for c in ("rent_alloc", "water_alloc", "garbage_alloc", "penalty_alloc",
                                            "balance_due", "advance", "water_bill", "penalty_charge"))
    t, m, b, p = (jobs._t(spark, root, n)[0].toPandas() for n in ("tenants", "monthly_payments", "buildings",
                                                                  "rent_payments"))
    want = replay(t, m, b, p)
    assert set(got) == set(want)
    diff = [k for k in want if got[k] != want[k]]
    assert not diff, [(k, got[k], want[k]) for k in diff[:3]]


def test_money_is_conserved(spark):
    """Every applied payment's earmarks equal its allocations plus what it left as advance."""
    root = sf_dir()
    alloc = jobs.allocate_rent_payments(spark, root).where("error_code IS NULL")
    pays = jobs._t(spark, root, "rent_payments")[0].dropDuplicates(["id"])
    j = alloc.join(pays.select("id", "rent", "water", "garbage", "penalty"), "id")
    bad = j.where("coalesce(rent,0)+coalesce(water,0)+coalesce(garbage,0)+coalesce(penalty,0) "
                  "<> rent_alloc+water_alloc+garbage_alloc+penalty_alloc+advance")
    assert bad.count() == 0


SQL_JOBS = ["late_penalties", "accrue_penalties", "monthly_rent_roll", "previous_month_advance",
            "tenant_statement", "tenant_arrears_counts"]


def test_accrual_inserts_missing_months_with_zeros(spark):
    t = _tenant(spark).unionByName(spark.createDataFrame(
        [("t2", "Other", None, "B1", "Block A", D("8000.00"), None, None, "active", dt.datetime(2020, 1, 1), None)],
        TENANT_DDL))
    m = _month(spark, rent_paid="4000.00", penalties="100.00")
    acc = B.accrue_penalties(t, m, _building(spark), "2026-03-15T12:00:00")
    got = {r.tenant_id: (r.previous_penalty, r.computed_penalty, r.penalty) for r in acc.collect()}
    assert got == {"t1": (D("100.00"), D("600.00"), D("600.00")), "t2": (None, D("800.00"), D("800.00"))}
    new = {r.tenant_id: r for r in B.apply_accrual(m, acc, "2026-03-15T12:00:00").collect()}
    assert new["t1"].penalties == D("600.00") and new["t1"].rent_paid == D("4000.00")
    t2 = new["t2"]
    assert (t2.rent_paid, t2.balance_due, t2.water_bill, t2.penalties, t2.period) == (
        D("0.00"), D("0.00"), D("0.00"), D("800.00"), MARCH)


def test_statement_by_date_range(spark):
    ts = dt.datetime(2026, 3, 10, 9, 0)
    rows = []
    for i, (day, t) in enumerate([("2026-03-01T10:00:00+03:00", "t1"), ("2026-03-15", "t1"), ("2026-04-01", "t1"),
                                  ("bad", "t2"), ("2026-03-20T08:00:00+03:00", "t2")]):
        rows.append((f"p{i}", t, MARCH, i, D("1.00"), None, None, None, None, None, "Cash", None, day,
                     ts + dt.timedelta(days=i), None, ts))
    rows.append(rows[1])
    pays = spark.createDataFrame(rows, PAYMENT_DDL)
    got = {r.id: (r.tenant_id, r.n_payments, r.rank) for r in
           B.tenant_statement(pays, None, "2026-03-01", "2026-03-31").collect()}
    assert got == {"p0": ("t1", 2, 2), "p1": ("t1", 2, 1), "p4": ("t2", 1, 1)}


def test_credit_spans_months_in_seq_order(spark):
    t = spark.createDataFrame([("t1", "T", None, "A1", "Block A", D("600.00"), None, D("100.00"), "active",
                                dt.datetime(2020, 1, 1), D("1000.00"))], TENANT_DDL)
    feb, apr = dt.date(2026, 2, 1), dt.date(2026, 4, 1)
    m = spark.createDataFrame([("m", "t1", feb, D("0"), D("0"), D("100.00"), D("0"), D("0"), D("0"), D("0"), D("0"),
                                D("0"), None)], MONTHLY_DDL)
    req = spark.createDataFrame([("t1", feb, 1), ("t1", MARCH, 2), ("t1", apr, 3)],
                                "tenant_id string, period date, seq bigint")
    got = {r.period: (r.rent_applied, r.garbage_applied, r.credit_after, r.balance_after, r.error_code)
           for r in B.settle_from_credit(req, t, m).collect()}
    assert got == {feb: (D("600.00"), D("0.00"), D("400.00"), D("0.00"), None),
                   MARCH: (D("400.00"), D("0.00"), D("0.00"), D("300.00"), None),
                   apr: (D("0.00"), D("0.00"), D("0.00"), D("700.00"), "NO_CREDIT")}
