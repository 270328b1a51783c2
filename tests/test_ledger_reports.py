"""Ledger reports against their SQL restatements, on clean and on dirty tables."""

import pytest

from tests.conftest import odd_dir, sf_dir
from tillbook.plans import jobs

LEDGER_JOBS = [
    "daily_earnings", "period_total", "outstanding_debt", "period_kpis", "calendar_kpis",
    "daily_cashflow", "daily_open_debt", "cashflow_with_debt", "recent_trend",
    "weekly_comparison", "month_week_summary", "month_savings", "year_savings",
    "month_profitability", "category_totals", "recent_transactions", "recent_entries",
]


def _ledger(spark, rows):
    return spark.createDataFrame(
        rows, "id string, amount decimal(18,2), category string, description string, payment_method string, "
              "recorded_by string, date string, created_at timestamp")


def test_golden_daily_earnings(spark):
    import decimal

    from tillbook.operators import ledger

    inc = _ledger(spark, [("a", decimal.Decimal("100"), "PS Gaming", None, "Cash", "u", "2026-03-04T01:00:00+03:00", None),
                          ("b", decimal.Decimal("50"), "other", None, "Cash", "u", "2026-03-04", None),
                          ("c", decimal.Decimal("7"), "Other", None, "Cash", "u", "2026-03-03T22:00:00.000Z", None),
                          ("d", decimal.Decimal("9"), "other", None, "Cash", "u", "31/02/2025", None)])
    exp = _ledger(spark, [("e", decimal.Decimal("200"), "Rent", None, "Cash", "u", "2026-03-04T10:00:00+03:00", None)])
    got = {r.date_key.isoformat(): r for r in ledger.daily_earnings(inc, exp).collect()}
    assert set(got) == {"2026-03-04", "2026-03-03"}
    r = got["2026-03-04"]
    assert (r.ps_gaming, r.other_income, r.total_income, r.total_expenses, r.net_total) == (
        100, 50, 150, 200, -50)
    assert (got["2026-03-03"].other_income, got["2026-03-03"].total_income) == (0, 7)


def test_golden_period_kpis_across_new_year(spark):
    import decimal

    from tillbook.operators import ledger

    inc = _ledger(spark, [("a", decimal.Decimal("10"), "other", None, "Cash", "u", "2026-03-01", None),
                          ("b", decimal.Decimal("20"), "other", None, "Cash", "u", "2026-03-04", None),
                          ("c", decimal.Decimal("40"), "other", None, "Cash", "u", "2026-03-06", None),
                          ("d", decimal.Decimal("5"), "other", None, "Cash", "u", "2025-12-29", None),
                          ("e", decimal.Decimal("3"), "other", None, "Cash", "u", "2027-01-03", None)])
    exp = _ledger(spark, [])
    debts = spark.createDataFrame([], "amount decimal(18,2), amount_settled decimal(18,2), status string, "
                                      "income_category string, date string")
    k = {r.period: r.income for r in ledger.period_kpis(inc, exp, debts, "2026-03-04").collect()}
    assert k == {"today": 20, "week": 60, "month": 30, "year": 30}
    c = {r.period: r.income for r in ledger.calendar_kpis(inc, exp, "2026-03-04").collect()}
    assert c == {"today": 20, "week": 60, "month": 70, "year": 70}
    # 2026-01-01 is a Thursday: its week starts on 2025-12-29.
    assert {r.period: r.income for r in ledger.period_kpis(inc, exp, debts, "2026-01-01").collect()}["week"] == 5
    # 2026-12-31 is a Thursday: its week ends on 2027-01-03.
    assert {r.period: r.income for r in ledger.calendar_kpis(inc, exp, "2026-12-31").collect()}["week"] == 3


def test_golden_buckets_and_profitability(spark):
    import decimal

    from tillbook.operators import ledger

    D = decimal.Decimal
    inc = _ledger(spark, [("a", D("10.50"), "other", None, "Cash", "u", "2026-03-07", None),
                          ("b", D("20"), "other", None, "Cash", "u", "2026-03-31", None)])
    contrib = spark.createDataFrame(
        [("c1", D("3"), "custom", "paid", "2026-03-01"), ("c2", D("9"), "custom", "pending", "2026-03-01")],
        "id string, amount decimal(18,2), type string, status string, date string")
    debts = spark.createDataFrame([], "amount decimal(18,2), amount_settled decimal(18,2), status string, "
                                      "income_category string, date string")
    b = {r.bucket: r for r in ledger.month_week_summary(inc, contrib, _ledger(spark, []), debts, 2026, 3).collect()}
    assert (b[1].earnings, b[1].contributions, b[1].savings) == (11, 3, D("7.50"))
    assert (b[2].earnings, b[3].earnings, b[4].earnings, b[4].end_date.day) == (0, 0, 20, 31)
    p = ledger.month_profitability(
        _ledger(spark, [("a", D("100"), "other", None, "Cash", "u", "2026-03-02", None)]),
        _ledger(spark, [("b", D("102.50"), "Rent", None, "Cash", "u", "2026-03-03", None)]), "2026-03-04").collect()[0]
    assert (p.income, p.expenses, p.net_profit, p.savings_rate) == (100, 103, -2, D("-2.5"))


def test_price_lists_of_the_business_context_are_rows(spark):
    from tillbook.plans import reports

    i, e, c, d, b = (jobs._t(spark, sf_dir("sf0.001"), n)[0] for n in ("income", "expenses", "contributions", "debts", "movie_bookings"))
    items = spark.range(1, 301).selectExpr("id item_id", "concat('item ', id) name", "cast(id as decimal(18,2)) price", "10 minutes", "true available")
    rentals = items.selectExpr("item_id", "name title", "'drama' genre", "'movie' type", "1 seasons", "timestamp'2025-01-01' date_added")
    context = reports.business_context(i, e, c, d, b, items, rentals, "2025-06-18")
    rows = context.collect()
    assert sorted(r["rank"] for r in rows if r.section == "services") == list(range(1, 301))
    assert {r["rank"]: r.service.item_id for r in rows if r.section == "services"}[1] == 300
    assert sum(r.section == "games" for r in rows) == 300
    [summary] = [r for r in rows if r.section == "summary"]
    assert {p.section: p.n for p in summary.price_lists} == {"games": 300, "services": 300} and summary.kpis
    texts = {(r.section, r["rank"]): r.briefing for r in reports.business_briefing(context).collect()}
    assert len(texts) == 601 and texts["services", 1] == "item 300 KES 300.00" and texts["games", 1] == "item 1 KES 1.00/h"
    assert texts["summary", None].endswith("Price list entries: games 300; services 300")


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_bundles_from_rollups_equal_the_single_reports(spark, where):
    from tests.conftest import rows_of
    from tillbook.plans import reports

    root = sf_dir(where) if where != "odd" else odd_dir()
    i, e, d = (jobs._t(spark, root, n)[0] for n in ("income", "expenses", "debts"))
    dash = reports.dashboard_report(i, e, d, jobs.AS_OF)
    single = reports.long_bundle({
        "kpis": jobs.period_kpis(spark, root), "cashflow": jobs.cashflow_with_debt(spark, root),
        "income_categories": jobs.category_totals(spark, root).where("ledger = 'income'"),
        "expense_categories": jobs.category_totals(spark, root).where("ledger = 'expenses'"),
        "weekly": jobs.weekly_comparison(spark, root), "recent": jobs.recent_transactions(spark, root)})
    assert rows_of(dash) == rows_of(single)
    fin = reports.financial_report(i, e, d, jobs.AS_OF)
    single = reports.long_bundle({
        "profitability": jobs.month_profitability(spark, root), "debt_portfolio": jobs.debt_portfolio(spark, root),
        "categories": jobs.category_totals(spark, root), "cashflow": jobs.daily_cashflow(spark, root),
        "debt_flow": jobs.debt_daily_flow(spark, root)})
    assert rows_of(fin) == rows_of(single)


def test_recent_transactions_text_order(spark):
    import decimal

    from tillbook.operators import ledger

    inc = _ledger(spark, [("i1", decimal.Decimal("1"), "other", None, "Cash", "u", "2025-06-01", None),
                          ("i2", decimal.Decimal("2"), "other", "note", "Cash", "u", "yesterday", None),
                          ("i3", decimal.Decimal("3"), "other", None, "Cash", "u", None, None)])
    exp = _ledger(spark, [("e1", decimal.Decimal("4"), "Rent", None, "Cash", "u", "2025-06-01", None),
                          ("e2", decimal.Decimal("5"), "Rent", None, "Cash", "u", "2026-01-01", None)])
    got = [(r.rank, r.type, r.id, r.description) for r in
           sorted(ledger.recent_transactions(inc, exp, k=4).collect(), key=lambda r: r.rank)]
    assert got == [(1, "income", "i2", "note"), (2, "expense", "e2", "—"), (3, "expense", "e1", "—"),
                   (4, "income", "i1", "—")]
