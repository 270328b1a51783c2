"""Report bundles: several small reports computed over the same tables in one job.

A bundle is returned in *long form* -- one row per report row, ``section, payload`` with
the row as JSON -- so any mix of report shapes is one DataFrame, written or exported in
parallel, with no join between the sections. ``nested_record`` instead folds small,
bounded sections into a single typed record for an assistant's context.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.dates import parse_date, parse_datetime
from tillbook.operators import billing, bookings, catalogue, debts, ledger, receipts
from tillbook.sources.tables import materialize


def long_bundle(parts: dict[str, DataFrame]) -> DataFrame:
    """All sections as ``section, payload`` rows (payload = the row as JSON)."""
    out = None
    for name, df in parts.items():
        part = df.select(F.lit(name).alias("section"), F.to_json(F.struct(*df.columns)).alias("payload"))
        out = part if out is None else out.unionByName(part)
    return out


def nested_record(parts: dict[str, DataFrame]) -> DataFrame:
    """One row with one array column per section, built by a single global aggregate.

    Sections are tagged into one union, each carrying only its own column, so the record
    is assembled without joining one-row tables. Each array is sorted by its entries' fields
    from the first on. The record must fit in one row.
    """
    structs = {name: F.struct(*df.columns) for name, df in parts.items()}
    typed = {name: parts[name].select(structs[name].alias("s")).schema["s"].dataType for name in parts}
    tagged = None
    for name, df in parts.items():
        cols = [F.lit(name).alias("_section")]
        for other in parts:
            cols.append((structs[name] if other == name else F.lit(None).cast(typed[other])).alias(other))
        t = df.select(*cols)
        tagged = t if tagged is None else tagged.unionByName(t)
    return tagged.agg(*[F.sort_array(F.collect_list(F.col(name))).alias(name) for name in parts])


# --------------------------------------------------------------------------- bundles


def dashboard_report(income: DataFrame, expenses: DataFrame, debt_table: DataFrame,
                     as_of: str | dt.date) -> DataFrame:
    """Dashboard: period KPIs, 30-day cash flow with open debt, category totals, six weeks, latest ten."""
    cats = ledger.category_totals(income, expenses)
    return long_bundle({
        "kpis": ledger.period_kpis(income, expenses, debt_table, as_of),
        "cashflow": ledger.cashflow_with_debt(income, expenses, debt_table, as_of),
        "income_categories": cats.where(F.col("ledger") == "income"),
        "expense_categories": cats.where(F.col("ledger") == "expenses"),
        "weekly": ledger.weekly_comparison(income, expenses, as_of),
        "recent": ledger.recent_transactions(income, expenses, 10),
    })


def savings_summary_report(income: DataFrame, contributions: DataFrame, expenses: DataFrame,
                           debt_table: DataFrame, year: int, month: int, as_of: str | dt.date) -> DataFrame:
    """Savings: the chosen month's four buckets, plus current month and year savings."""
    return long_bundle({
        "weeks": ledger.month_week_summary(income, contributions, expenses, debt_table, year, month),
        "month": ledger.month_savings(income, contributions, expenses, debt_table, as_of),
        "year": ledger.year_savings(income, contributions, expenses, debt_table, as_of),
    })


def financial_report(income: DataFrame, expenses: DataFrame, debt_table: DataFrame,
                     as_of: str | dt.date) -> DataFrame:
    """Financial report: profitability, debt portfolio, category totals, cash flow, debt flow."""
    return long_bundle({
        "profitability": ledger.month_profitability(income, expenses, as_of),
        "debt_portfolio": debts.debt_portfolio(debt_table),
        "categories": ledger.category_totals(income, expenses),
        "cashflow": ledger.daily_cashflow(income, expenses, as_of),
        "debt_flow": debts.debt_daily_flow(debt_table, as_of),
    })


def business_context(income: DataFrame, expenses: DataFrame, contributions: DataFrame, debt_table: DataFrame,
                     booking_table: DataFrame, items: DataFrame, rentals: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Snapshot of the business at ``as_of`` for an assistant: a nested summary and the complete price lists.

    The row of ``section`` ``summary`` holds the small sections and the length of each
    price list. Every entry of the lists is a row of its own with its ``rank``, in
    ``game`` (section ``games``) or ``service`` (section ``services``).
    """
    games = catalogue.game_price_list(items)
    services = catalogue.service_price_list(items)
    contrib = contributions.groupBy("type", "status").agg(
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("n"))
    lengths = games.agg(F.count(F.lit(1)).alias("n")).select(F.lit("games").alias("section"), "n").unionByName(
        services.agg(F.count(F.lit(1)).alias("n")).select(F.lit("services").alias("section"), "n"))
    summary = nested_record({
        "kpis": ledger.calendar_kpis(income, expenses, as_of),
        "categories": ledger.category_totals(income, expenses),
        "recent_entries": ledger.recent_entries(income, expenses, 5),
        "trend": ledger.recent_trend(income, expenses, as_of),
        "upcoming_bookings": bookings.upcoming_bookings(booking_table, 10),
        "booking_status": bookings.booking_status_totals(booking_table),
        "contributions": contrib,
        "debt_portfolio": debts.debt_portfolio(debt_table),
        "inventory": catalogue.inventory_counts(rentals),
        "price_lists": lengths,
    }).select(F.lit("summary").alias("section"), F.lit(None).cast("bigint").alias("rank"), "*")
    for section, entry, prices in (("games", "game", games), ("services", "service", services)):
        rows = prices.select(F.lit(section).alias("section"), F.col("rank").cast("bigint").alias("rank"),
                             F.struct(*[c for c in prices.columns if c != "rank"]).alias(entry))
        summary = summary.unionByName(rows, allowMissingColumns=True)
    return summary.withColumn("as_of", F.lit(parse_date(as_of)))


def _kes(c) -> F.Column:
    """Signed currency text: ``KES 1,234.50`` or ``-KES 1,234.50``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.when(col < 0, F.lit("-")).otherwise(F.lit("")), F.lit("KES "),
                               F.format_number(F.abs(col), 2)), F.lit("no amount"))


def _list_or(arr: F.Column, fn, empty: str) -> F.Column:
    return F.when(F.size(arr) > 0, F.array_join(F.transform(arr, fn), "; ")).otherwise(F.lit(empty))


def business_briefing(context: DataFrame) -> DataFrame:
    """Text digest of the business snapshot: the summary with one line per section, and a line per price list entry."""
    kpis = _list_or(F.col("kpis"), lambda r: F.concat(r["period"], F.lit(": income "), _kes(r["income"]),
                                                      F.lit(", expenses "), _kes(r["expenses"]),
                                                      F.lit(", profit "), _kes(r["profit"])), "no data")
    cats = _list_or(F.col("categories"), lambda r: F.concat(r["ledger"], F.lit(" "),
                                                            F.coalesce(r["category"], F.lit("(none)")),
                                                            F.lit(" "), _kes(r["total"])), "none")
    recent = _list_or(F.col("recent_entries"), lambda r: F.concat(r["ledger"], F.lit(" "), _kes(r["amount"]),
                                                                  F.lit(" "), F.coalesce(r["category"], F.lit("")),
                                                                  F.lit(" on "), F.coalesce(r["date"], F.lit("?"))),
                      "none")
    trend = _list_or(F.col("trend"), lambda r: F.concat(F.date_format(r["date_key"], "d MMM"), F.lit(" in "),
                                                        _kes(r["income"]), F.lit(" out "), _kes(r["expenses"])),
                     "no data")
    upcoming = _list_or(F.col("upcoming_bookings"), lambda r: F.concat(F.coalesce(r["title"], F.lit("?")), F.lit(" for "),
                                                                      F.coalesce(r["customer_name"], F.lit("?")), F.lit(" on "),
                                                                      F.coalesce(r["pick_date"].cast("string"),
                                                                                 F.lit("no date"))), "none")
    game = F.concat(F.coalesce(F.col("game.name"), F.lit("?")), F.lit(" "), _kes("game.price_per_hour"), F.lit("/h"))
    service = F.concat(F.coalesce(F.col("service.name"), F.lit("?")), F.lit(" "), _kes("service.price"))
    lengths = _list_or(F.col("price_lists"), lambda r: F.concat(r["section"], F.lit(" "), r["n"].cast("string")), "none")
    contrib = _list_or(F.col("contributions"), lambda r: F.concat(F.coalesce(r["type"], F.lit("?")), F.lit("/"),
                                                                 F.coalesce(r["status"], F.lit("?")), F.lit(" "),
                                                                 _kes(r["total"])), "none")
    lines = F.array(
        F.concat(F.lit("As of "), F.col("as_of").cast("string")),
        F.concat(F.lit("Figures: "), kpis), F.concat(F.lit("Categories: "), cats),
        F.concat(F.lit("Recent entries: "), recent), F.concat(F.lit("Last days: "), trend),
        F.concat(F.lit("Upcoming bookings: "), upcoming), F.concat(F.lit("Contributions: "), contrib),
        F.concat(F.lit("Price list entries: "), lengths))
    text = F.when(F.col("section") == "games", game).when(F.col("section") == "services", service).otherwise(F.array_join(lines, "\n"))
    return context.select("as_of", "section", "rank", text.alias("briefing"))


def property_briefing(profiles: DataFrame) -> DataFrame:
    """Text digest per building, with ``N/A`` and all-occupied fallbacks."""
    vac = F.when(F.size("vacancies") > 0, F.array_join(F.transform(
        "vacancies", lambda v: F.concat(F.coalesce(v["unit_type"], F.lit("?")), F.lit(" x"),
                                        v["vacant_units"].cast("string"))), ", ")).otherwise(F.lit("all occupied"))
    rents = F.when(F.col("min_rent").isNull(), F.lit("N/A")).when(
        F.col("min_rent") == F.col("max_rent"), _kes("min_rent")).otherwise(
        F.concat(_kes("min_rent"), F.lit(" to "), _kes("max_rent")))
    text = F.concat(
        F.coalesce(F.col("name"), F.lit("N/A")), F.lit(": "), F.col("total_units").cast("string"), F.lit(" units, "),
        F.col("occupied_units").cast("string"), F.lit(" occupied ("), F.col("vacancy_pct").cast("string"),
        F.lit("% vacant). Vacant: "), vac, F.lit(". Rents: "), rents, F.lit(". Wifi: "),
        F.when(F.col("wifi_installed"), F.lit("yes")).when(~F.col("wifi_installed"), F.lit("no"))
        .otherwise(F.lit("N/A")),
        F.lit(". Late rate: "), F.col("penalty_rate").cast("string"), F.lit("% per day. Arrears: "),
        F.col("tenants_in_arrears").cast("string"), F.lit(" of "), F.col("active_tenants").cast("string"),
        F.lit(" tenants, "), _kes("arrears"), F.lit("."))
    return profiles.select("building_id", text.alias("briefing"))


def close_month(tenants: DataFrame, monthly: DataFrame, buildings: DataFrame, as_of: str | dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The accrual of the closing month and the rollup with it.

    Every active tenant without a row gets one that owes the month's charges, so nobody is
    taken for paid up.
    """
    t = parse_datetime(as_of)
    opened = billing.open_month(tenants, monthly, t.date().replace(day=1), t)
    accrual = billing.accrue_penalties(tenants, opened, buildings, t)
    return accrual, billing.apply_accrual(opened, accrual, t)


def closing_reports(tenants: DataFrame, payments: DataFrame, monthly: DataFrame, period: dt.date) -> dict[str, DataFrame]:
    """Rent roll, arrears count and receipts of a closed month."""
    return {
        "rent_roll": billing.monthly_rent_roll(tenants, payments, monthly, period),
        "arrears": billing.tenant_arrears_counts(tenants, monthly),
        "sms_outbox": receipts.sms_receipts(payments, tenants, monthly, period),
    }


def month_end_close(tenants: DataFrame, payments: DataFrame, monthly: DataFrame, buildings: DataFrame,
                    as_of: str | dt.datetime) -> dict[str, DataFrame]:
    """Month-end run: accrue penalties, rebuild the rent roll, count arrears, queue receipts.

    Payments of tenants whose month has no stored row yet are merged first. All outputs
    read the one rollup that is stored with the accrual, so they describe the same state.
    """
    t = parse_datetime(as_of)
    period = t.date().replace(day=1)
    due = payments.where(F.col("period") == F.lit(period)).join(monthly.select("tenant_id", "period"), ["tenant_id", "period"], "left_anti")
    merged = billing.upsert_monthly_payments(monthly, billing.allocate_rent_payments(due, tenants, monthly, buildings))
    merged = materialize(billing.complete_rollup(monthly, merged, t), "month-end")
    accrual, closed = close_month(tenants, merged, buildings, t)
    closed = materialize(closed, "month-end")
    return {"accrual": accrual, "accrual_counts": billing.accrual_counts(accrual), "monthly_payments": closed,
            **closing_reports(tenants, payments, closed, period)}
