"""Cash-ledger reports over income, expenses, contributions and debts.

All reports read the business day from the date text (see ``functions.dates``) and sum
exact decimals. Two physical shapes cover them:

* per-day reports group on the day; the partial aggregate runs before the shuffle, so
  only one row per (map partition, day) crosses the network;
* per-period reports (today, week, month, year, day-of-month buckets, six weeks) are a
  single global aggregate of conditional sums -- one scan, no join, and a final
  exchange of one row per map partition -- unpivoted afterwards into one row per period.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, day_text_range, parse_date
from tillbook.functions.money import SUM_MONEY, open_balance, round_half_up, sum_money

# Income categories that have their own column in the daily earnings report, with the
# output column each one feeds. Matching is exact: case and spaces matter.
SERVICE_LINES = (
    ("PS Gaming", "ps_gaming"),
    ("Cyber Services", "cyber_services"),
    ("Movie Rentals", "movie_rentals"),
    ("other", "other_income"),
)


# --------------------------------------------------------------------------- entries


def ledger_entries(income: DataFrame | None = None, expenses: DataFrame | None = None,
                   contributions: DataFrame | None = None, debts: DataFrame | None = None,
                   start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One tagged stream of dated amounts: ``kind, date_key, category, amount``.

    ``kind`` is ``income``, ``expenses``, ``contributions`` (paid ones only) or ``debt``
    (the open balance of a debt). Rows without a valid day are dropped; ledger rows without
    an amount are dropped, while an open debt with a null balance still marks its day.
    With ``start`` / ``end`` only rows whose day may fall in that range are read; the
    range test on the date text is pushed into each table scan.
    """
    def scoped(df: DataFrame | None) -> DataFrame | None:
        if df is None or (start is None and end is None):
            return df
        return df.where(day_text_range("date", start, end))

    income, expenses, contributions, debts = (scoped(income), scoped(expenses), scoped(contributions),
                                              scoped(debts))
    parts = []
    if income is not None:
        parts.append(income.select(F.lit("income").alias("kind"), day_key("date").alias("date_key"),
                                   "category", "amount").where(F.col("amount").isNotNull()))
    if expenses is not None:
        parts.append(expenses.select(F.lit("expenses").alias("kind"),
                                     day_key("date").alias("date_key"), "category", "amount")
                     .where(F.col("amount").isNotNull()))
    if contributions is not None:
        parts.append(contributions.where(F.col("status") == "paid")
                     .select(F.lit("contributions").alias("kind"), day_key("date").alias("date_key"),
                             F.col("type").alias("category"), "amount")
                     .where(F.col("amount").isNotNull()))
    if debts is not None:
        parts.append(debts.where(F.coalesce(~F.col("status").isin("settled", "defaulted"), F.lit(True)))
                     .select(F.lit("debt").alias("kind"), day_key("date").alias("date_key"),
                             F.col("income_category").alias("category"),
                             open_balance().alias("amount")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("date_key").isNotNull())


def _in_range(start: dt.date, end: dt.date) -> Column:
    return F.col("date_key").between(F.lit(start), F.lit(end))


# --------------------------------------------------------------------------- per day


def daily_earnings(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """Per active day: income by service line, total income, total expenses and net."""
    entries = ledger_entries(income=income, expenses=expenses)
    is_income = F.col("kind") == "income"
    lines = [
        sum_money(F.when(is_income & (F.col("category") == cat), F.col("amount"))).alias(name)
        for cat, name in SERVICE_LINES
    ]
    return (
        entries.groupBy("date_key")
        .agg(*lines,
             sum_money(F.when(is_income, F.col("amount"))).alias("total_income"),
             sum_money(F.when(~is_income, F.col("amount"))).alias("total_expenses"))
        .withColumn("net_total", (F.col("total_income") - F.col("total_expenses")).cast(SUM_MONEY))
    )


def _daily_sides(entries: DataFrame, kinds: Sequence[tuple[str, str]]) -> DataFrame:
    return entries.groupBy("date_key").agg(
        *[sum_money(F.when(F.col("kind") == k, F.col("amount"))).alias(name) for k, name in kinds]
    )


def daily_cashflow(income: DataFrame, expenses: DataFrame, as_of: str | dt.date,
                   days: int = 30) -> DataFrame:
    """Income and expenses per active day over the ``days`` days ending at ``as_of``, oldest first."""
    end = parse_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    entries = ledger_entries(income=income, expenses=expenses, start=start, end=end).where(_in_range(start, end))
    return _daily_sides(entries, [("income", "income"), ("expenses", "expenses")]).orderBy("date_key")


def daily_open_debt(debts: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Current open balance per debt day over the ``days`` days ending at ``as_of``."""
    end = parse_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    entries = ledger_entries(debts=debts, start=start, end=end).where(_in_range(start, end))
    return _daily_sides(entries, [("debt", "debt")])


def cashflow_with_debt(income: DataFrame, expenses: DataFrame, debts: DataFrame,
                       as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Daily cash flow and daily open debt merged on the day, with a short ``dd MMM`` label.

    Both sides come from one tagged stream and one aggregation, which is the same result
    as a full outer join of the two daily series without a second shuffle.
    """
    end = parse_date(as_of)
    start = end - dt.timedelta(days=days - 1)
    entries = ledger_entries(income=income, expenses=expenses, debts=debts, start=start,
                             end=end).where(_in_range(start, end))
    return (
        _daily_sides(entries, [("income", "income"), ("expenses", "expenses"), ("debt", "debt")])
        .select("date_key", F.date_format("date_key", "dd MMM").alias("label"),
                "income", "expenses", "debt")
    )


def recent_trend(income: DataFrame, expenses: DataFrame, as_of: str | dt.date,
                 days_back: int = 6) -> DataFrame:
    """Daily income and expenses from ``as_of - days_back`` onward, future days included, newest first."""
    start = parse_date(as_of) - dt.timedelta(days=days_back)
    entries = ledger_entries(income=income, expenses=expenses, start=start).where(F.col("date_key") >= F.lit(start))
    return _daily_sides(entries, [("income", "income"), ("expenses", "expenses")]).orderBy(F.desc("date_key"))


# --------------------------------------------------------------------------- per period


def period_sums(entries: DataFrame, periods: Sequence[tuple[str, dt.date, dt.date]],
                measures: Sequence[tuple[str, str]], label: str = "period") -> DataFrame:
    """Exact sums of ``entries`` per period, as one row per period.

    ``periods`` holds ``(name, start, end)`` with both ends included; ``measures`` maps an
    entry ``kind`` to an output column. Computed as one global aggregate of conditional
    sums, then unpivoted; periods without rows give zeros.
    """
    lo = min(p[1] for p in periods)
    hi = max(p[2] for p in periods)
    scoped = entries.where(_in_range(lo, hi))
    aggs = []
    for i, (_, s, e) in enumerate(periods):
        for kind, name in measures:
            cond = (F.col("kind") == kind) & _in_range(s, e)
            aggs.append(sum_money(F.when(cond, F.col("amount"))).alias(f"{name}__{i}"))
    wide = scoped.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias(label), F.lit(s).alias("start_date"), F.lit(e).alias("end_date"),
                 *[F.col(f"{m}__{i}").alias(m) for _, m in measures])
        for i, (name, s, e) in enumerate(periods)
    ]
    return wide.select(F.inline(F.array(*rows)))


def _span(periods: Sequence[tuple[str, dt.date, dt.date]]) -> tuple[dt.date, dt.date]:
    """First and last day covered by any of the periods."""
    return min(p[1] for p in periods), max(p[2] for p in periods)


def _monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def _month_bounds(d: dt.date) -> tuple[dt.date, dt.date]:
    first = d.replace(day=1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return first, nxt - dt.timedelta(days=1)


def period_total(income: DataFrame, expenses: DataFrame, start: str | dt.date,
                 end: str | dt.date) -> DataFrame:
    """Total income and total expenses over an inclusive day range, one row per ledger."""
    s, e = parse_date(start), parse_date(end)
    entries = ledger_entries(income=income, expenses=expenses, start=s, end=e)
    wide = period_sums(entries, [("range", s, e)], [("income", "income"), ("expenses", "expenses")])
    return wide.select(F.inline(F.array(
        F.struct(F.lit("income").alias("ledger"), F.col("income").alias("total")),
        F.struct(F.lit("expenses").alias("ledger"), F.col("expenses").alias("total")),
    )))


def outstanding_debt(debts: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Current open balance of debts dated within an inclusive day range."""
    s, e = parse_date(start), parse_date(end)
    return period_sums(ledger_entries(debts=debts, start=s, end=e), [("range", s, e)],
                       [("debt", "outstanding")]).select("outstanding")


def period_kpis(income: DataFrame, expenses: DataFrame, debts: DataFrame,
                as_of: str | dt.date) -> DataFrame:
    """Dashboard KPIs for today, the Monday-Sunday week, month to date and year to date."""
    d = parse_date(as_of)
    monday = _monday(d)
    periods = [
        ("today", d, d),
        ("week", monday, monday + dt.timedelta(days=6)),
        ("month", d.replace(day=1), d),
        ("year", d.replace(month=1, day=1), d),
    ]
    lo, hi = _span(periods)
    entries = ledger_entries(income=income, expenses=expenses, debts=debts, start=lo, end=hi)
    sums = period_sums(entries, periods,
                       [("income", "income"), ("expenses", "expenses"), ("debt", "open_debt")])
    return sums.select("period", "start_date", "end_date", "income", "expenses",
                       (F.col("income") - F.col("expenses")).cast(SUM_MONEY).alias("profit"),
                       "open_debt")


def calendar_kpis(income: DataFrame, expenses: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Income, expenses and profit for today and the whole calendar week, month and year."""
    d = parse_date(as_of)
    monday = _monday(d)
    m0, m1 = _month_bounds(d)
    periods = [
        ("today", d, d),
        ("week", monday, monday + dt.timedelta(days=6)),
        ("month", m0, m1),
        ("year", d.replace(month=1, day=1), d.replace(month=12, day=31)),
    ]
    sums = period_sums(ledger_entries(income, expenses, None, None, *_span(periods)),
                       periods, [("income", "income"), ("expenses", "expenses")])
    return sums.select("period", "start_date", "end_date", "income", "expenses",
                       (F.col("income") - F.col("expenses")).cast(SUM_MONEY).alias("profit"))


def weekly_comparison(income: DataFrame, expenses: DataFrame, as_of: str | dt.date,
                      weeks: int = 6) -> DataFrame:
    """Income and expenses of the last ``weeks`` Monday-Sunday weeks, ``W1`` the oldest."""
    monday = _monday(parse_date(as_of))
    periods = []
    for i in range(weeks):
        start = monday - dt.timedelta(days=7 * (weeks - 1 - i))
        periods.append((f"W{i + 1}", start, start + dt.timedelta(days=6)))
    entries = ledger_entries(income, expenses, None, None, *_span(periods))
    return period_sums(entries, periods, [("income", "income"), ("expenses", "expenses")], label="week")


_SAVINGS_MEASURES = [("income", "earnings"), ("contributions", "contributions"),
                     ("expenses", "expenses"), ("debt", "debt")]


def _savings_entries(income, contributions, expenses, debts, start: dt.date, end: dt.date) -> DataFrame:
    return ledger_entries(income=income, expenses=expenses, contributions=contributions, debts=debts,
                          start=start, end=end)


def month_week_summary(income: DataFrame, contributions: DataFrame, expenses: DataFrame,
                       debts: DataFrame, year: int, month: int) -> DataFrame:
    """Four day-of-month buckets (1-7, 8-14, 15-21, 22-end) of a chosen month."""
    if not 2000 <= int(year) <= 2100:
        raise ValueError(f"year must be within 2000-2100, got {year}")
    if not 1 <= int(month) <= 12:
        raise ValueError(f"month must be within 1-12, got {month}")
    first, last = _month_bounds(dt.date(int(year), int(month), 1))
    periods = [
        ("1", first, first.replace(day=7)),
        ("2", first.replace(day=8), first.replace(day=14)),
        ("3", first.replace(day=15), first.replace(day=21)),
        ("4", first.replace(day=22), last),
    ]
    sums = period_sums(_savings_entries(income, contributions, expenses, debts, first, last), periods,
                       _SAVINGS_MEASURES, label="bucket")
    savings = (F.col("earnings") - F.col("contributions") - F.col("expenses")).cast(SUM_MONEY)
    return sums.select(
        F.col("bucket").cast("int").alias("bucket"), "start_date", "end_date",
        round_half_up("earnings").alias("earnings"),
        round_half_up("contributions").alias("contributions"),
        round_half_up("expenses").alias("expenses"),
        round_half_up("debt").alias("debt"),
        savings.alias("savings"),
    )


def _whole_savings(income, contributions, expenses, debts, start: dt.date, end: dt.date) -> DataFrame:
    sums = period_sums(_savings_entries(income, contributions, expenses, debts, start, end),
                       [("range", start, end)], _SAVINGS_MEASURES)
    savings = F.col("earnings") - F.col("contributions") - F.col("expenses")
    return sums.select(
        "start_date", "end_date",
        round_half_up("earnings").alias("earnings"),
        round_half_up("contributions").alias("contributions"),
        round_half_up("expenses").alias("expenses"),
        round_half_up("debt").alias("debt"),
        round_half_up(savings).alias("savings"),
    )


def month_savings(income: DataFrame, contributions: DataFrame, expenses: DataFrame,
                  debts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Savings figures for the whole calendar month of ``as_of``, as whole numbers."""
    m0, m1 = _month_bounds(parse_date(as_of))
    return _whole_savings(income, contributions, expenses, debts, m0, m1)


def year_savings(income: DataFrame, contributions: DataFrame, expenses: DataFrame,
                 debts: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Savings figures for the whole calendar year of ``as_of``, as whole numbers."""
    d = parse_date(as_of)
    return _whole_savings(income, contributions, expenses, debts,
                          d.replace(month=1, day=1), d.replace(month=12, day=31))


def month_profitability(income: DataFrame, expenses: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Whole-month income, expenses, net profit and savings rate in percent."""
    m0, m1 = _month_bounds(parse_date(as_of))
    sums = period_sums(ledger_entries(income=income, expenses=expenses, start=m0, end=m1), [("month", m0, m1)],
                       [("income", "i"), ("expenses", "e")])
    net = F.col("i") - F.col("e")
    rate = F.when(F.col("i") == 0, F.lit(0)).otherwise(F.round(F.lit(100) * net / F.col("i"), 1))
    return sums.select(
        round_half_up("i").alias("income"),
        round_half_up("e").alias("expenses"),
        round_half_up(net).alias("net_profit"),
        rate.cast("decimal(10,1)").alias("savings_rate"),
    )


# --------------------------------------------------------------------------- totals


def category_totals(income: DataFrame, expenses: DataFrame) -> DataFrame:
    """All-time total per stored category and ledger, ranked largest first."""
    both = (income.select(F.lit("income").alias("ledger"), "category", "amount")
            .unionByName(expenses.select(F.lit("expenses").alias("ledger"), "category", "amount")))
    totals = both.groupBy("ledger", "category").agg(sum_money("amount").alias("total"))
    w = Window.partitionBy("ledger").orderBy(F.desc("total"), F.asc_nulls_last("category"))
    return totals.withColumn("rank", F.row_number().over(w).cast("int"))


# --------------------------------------------------------------------------- top-k


def _date_desc_order(*tie: Column) -> list[Column]:
    return [F.desc_nulls_last("date"), *tie]


def recent_transactions(income: DataFrame, expenses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` latest rows of both ledgers by date text, tagged ``income`` or ``expense``."""
    cols = ["id", "amount", "category", "description", "date"]
    both = (income.select(F.lit("income").alias("type"), *cols)
            .unionByName(expenses.select(F.lit("expense").alias("type"), *cols)))
    order = _date_desc_order(F.asc("type"), F.asc("id"))
    top = both.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "type", "id", "amount", "category",
        F.coalesce(F.col("description"), F.lit("—")).alias("description"),
        "date",
    )


def recent_entries(income: DataFrame, expenses: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` latest entries of each ledger, with their day key.

    Each ledger is its own top-k, so every map task keeps at most ``k`` rows per ledger.
    """
    order = _date_desc_order(F.asc("id"))
    out = None
    for name, df in (("income", income), ("expenses", expenses)):
        top = df.select("id", "amount", "category", "date").orderBy(*order).limit(k)
        ranked = top.select(
            F.lit(name).alias("ledger"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
            "id", "amount", "category", "date", day_key("date").alias("date_key"),
        )
        out = ranked if out is None else out.unionByName(ranked)
    return out
