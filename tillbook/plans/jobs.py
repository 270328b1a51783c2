"""Runnable jobs: each reads the stored tables it needs from a folder and returns the result.

Every job has the signature ``job(spark, tables_dir, **params)``; parameters default to
the values a daily run uses (``as_of`` 2025-06-18, the billing month June 2025).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import accounts, audits, billing, bookings, chat, corrections, debts, ledger, listings, portfolio, receipts, validation
from tillbook.plans import reports
from tillbook.sources import read_table
from tillbook.sources.tables import materialize

AS_OF = "2025-06-18"
AS_OF_TIME = "2025-06-18T12:00:00"
PERIOD = "2025-06-01"


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# --------------------------------------------------------------------------- ledger reports


def daily_earnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.daily_earnings(income, expenses)


def period_total(spark: SparkSession, tables_dir: str, start: str = "2025-01-01",
                 end: str = "2025-03-31") -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.period_total(income, expenses, start, end)


def outstanding_debt(spark: SparkSession, tables_dir: str, start: str = "2025-01-01",
                     end: str = "2025-03-31") -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return ledger.outstanding_debt(d, start, end)


def period_kpis(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses, d = _t(spark, tables_dir, "income", "expenses", "debts")
    return ledger.period_kpis(income, expenses, d, as_of)


def calendar_kpis(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.calendar_kpis(income, expenses, as_of)


def daily_cashflow(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.daily_cashflow(income, expenses, as_of)


def daily_open_debt(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return ledger.daily_open_debt(d, as_of)


def cashflow_with_debt(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses, d = _t(spark, tables_dir, "income", "expenses", "debts")
    return ledger.cashflow_with_debt(income, expenses, d, as_of)


def recent_trend(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.recent_trend(income, expenses, as_of)


def weekly_comparison(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.weekly_comparison(income, expenses, as_of)


def month_week_summary(spark: SparkSession, tables_dir: str, year: int = 2025,
                       month: int = 5) -> DataFrame:
    income, contributions, expenses, d = _t(spark, tables_dir, "income", "contributions", "expenses", "debts")
    return ledger.month_week_summary(income, contributions, expenses, d, year, month)


def month_savings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, contributions, expenses, d = _t(spark, tables_dir, "income", "contributions", "expenses", "debts")
    return ledger.month_savings(income, contributions, expenses, d, as_of)


def year_savings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, contributions, expenses, d = _t(spark, tables_dir, "income", "contributions", "expenses", "debts")
    return ledger.year_savings(income, contributions, expenses, d, as_of)


def month_profitability(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.month_profitability(income, expenses, as_of)


def category_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.category_totals(income, expenses)


def recent_transactions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.recent_transactions(income, expenses, k)


def recent_entries(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    income, expenses = _t(spark, tables_dir, "income", "expenses")
    return ledger.recent_entries(income, expenses, k)


# --------------------------------------------------------------------------- debts


def debt_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.debt_portfolio(d)


def debt_summary(spark: SparkSession, tables_dir: str, status: str = "all",
                 category: str = "all", year: int | str | None = 2025) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.debt_summary(d, status, category, year)


def debt_daily_flow(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.debt_daily_flow(d, as_of)


def debt_worklist(spark: SparkSession, tables_dir: str, status: str = "all",
                  category: str = "all", year: int | str | None = None) -> DataFrame:
    d, users = _t(spark, tables_dir, "debts", "app_users")
    return debts.debt_worklist(d, users, status, category, year)


def derive_debt_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.derive_debt_status(d)


def validate_debts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.validate_debts(d)


def settle_debts(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, ev = _t(spark, tables_dir, "debts", "debt_events")
    return debts.settle_debts(d, ev).select(*debts.SETTLEMENT_COLUMNS)


def debt_income_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    d, ev = _t(spark, tables_dir, "debts", "debt_events")
    return debts.debt_income_reconciliation(d, debts.settle_debts(d, ev))


def lookup_records(spark: SparkSession, tables_dir: str, keys: DataFrame) -> DataFrame:
    d, users = _t(spark, tables_dir, "debts", "app_users")
    return debts.lookup_records(d, keys, users)


# --------------------------------------------------------------------------- bookings


def classify_bookings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.classify_bookings(b, as_of)


def cancel_overdue_bookings(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.cancel_overdue_bookings(b, as_of)


def cancel_on_update(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Every stored booking treated as just updated."""
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.cancel_on_update(b, None, as_of)


def booking_listing(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.booking_listing(b, as_of)


def upcoming_bookings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.upcoming_bookings(b, k)


def booking_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.booking_status_totals(b)


def backfill_pick_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.backfill_pick_date(b)


def validate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    (b,) = _t(spark, tables_dir, "movie_bookings")
    return bookings.validate_bookings(b)


# --------------------------------------------------------------------------- quality gates


def ingest_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_ledger(read_table(spark, tables_dir, "income"), "income")


def ingest_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_ledger(read_table(spark, tables_dir, "expenses"), "expenses")


def ingest_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_ledger(read_table(spark, tables_dir, "contributions"), "contributions")


def validate_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validate_users(read_table(spark, tables_dir, "app_users"))


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ["income", "expenses", "contributions", "debts"]
    return validation.check_constraints({n: read_table(spark, tables_dir, n) for n in names},
                                        read_table(spark, tables_dir, "app_users"))


# --------------------------------------------------------------------------- chat history


def trim_history(spark: SparkSession, tables_dir: str, max_pairs: int = 15) -> DataFrame:
    return chat.trim_history(chat.chat_messages(read_table(spark, tables_dir, "conversations")), max_pairs)


def pair_turns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.pair_turns(chat.chat_messages(read_table(spark, tables_dir, "conversations")))


def validate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chat.validate_messages(chat.chat_messages(read_table(spark, tables_dir, "conversations")))


# --------------------------------------------------------------------------- rent billing


def late_penalties(spark: SparkSession, tables_dir: str, period: str = PERIOD,
                   as_of: str = AS_OF_TIME) -> DataFrame:
    t, m, b = _t(spark, tables_dir, "tenants", "monthly_payments", "buildings")
    return billing.late_penalties(t, m, b, period, as_of)


def accrue_penalties(spark: SparkSession, tables_dir: str, as_of: str = AS_OF_TIME) -> DataFrame:
    t, m, b = _t(spark, tables_dir, "tenants", "monthly_payments", "buildings")
    return billing.accrue_penalties(t, m, b, as_of)


def allocate_rent_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, t, m, b = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments", "buildings")
    return billing.allocate_rent_payments(p, t, m, b).select(*billing.ALLOCATION_COLUMNS)


def allocate_payments_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, t, m = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments")
    return (billing.allocate_rent_payments(p, t, m, None, flat=True)
            .select(*[c for c in billing.ALLOCATION_COLUMNS if c != "penalty_charge"]))


def upsert_monthly_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, t, m, b = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments", "buildings")
    return billing.upsert_monthly_payments(m, billing.allocate_rent_payments(p, t, m, b))


def accumulate_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    p, t, m, b = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments", "buildings")
    return billing.accumulate_credit(t, billing.allocate_rent_payments(p, t, m, b))


def monthly_rent_roll(spark: SparkSession, tables_dir: str, period: str = PERIOD) -> DataFrame:
    t, p, m = _t(spark, tables_dir, "tenants", "rent_payments", "monthly_payments")
    return billing.monthly_rent_roll(t, p, m, period)


def previous_month_advance(spark: SparkSession, tables_dir: str) -> DataFrame:
    (m,) = _t(spark, tables_dir, "monthly_payments")
    return billing.previous_month_advance(m)


def tenant_statement(spark: SparkSession, tables_dir: str, period: str | None = PERIOD,
                     start: str | None = None, end: str | None = None) -> DataFrame:
    (p,) = _t(spark, tables_dir, "rent_payments")
    return billing.tenant_statement(p, period, start, end)


def tenant_arrears_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, m = _t(spark, tables_dir, "tenants", "monthly_payments")
    return billing.tenant_arrears_counts(t, m)


def tenant_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running statement of every tenant after merging all payments."""
    p, t, m, b = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments", "buildings")
    # Stored once: the rollup and the credit both read the allocations.
    allocated = materialize(billing.allocate_rent_payments(p, t, m, b), "allocations")
    return accounts.tenant_ledger(t, billing.upsert_monthly_payments(m, allocated), allocated)


def building_collections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rent collection per building and month after merging all payments."""
    (t,) = _t(spark, tables_dir, "tenants")
    return accounts.building_collections(t, tenant_ledger(spark, tables_dir))


def rent_card_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rent cards against the rents that tenants pay."""
    return accounts.rent_card_report(*_t(spark, tables_dir, "buildings", "building_unit_types", "units", "tenancies", "tenants"))


# --------------------------------------------------------------------------- customers, staff and daily books


def customer_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One account per customer over debts and bookings."""
    return accounts.customer_accounts(*_t(spark, tables_dir, "debts", "movie_bookings"))


def staff_cash_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each staff member should have in hand per day and payment method."""
    return accounts.staff_cash_up(*_t(spark, tables_dir, "income", "expenses", "contributions", "app_users"))


def daily_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked money per day, with double submissions and rejected entries counted apart."""
    return accounts.daily_books({n: accounts.sort_entries(read_table(spark, tables_dir, n), n)
                                 for n in ("income", "expenses", "contributions")})


def cash_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per payment method and day, to check against till and bank."""
    return audits.cash_book(*_t(spark, tables_dir, "income", "expenses", "contributions", "rent_payments"))


def restated_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late entries changed each month since it was closed."""
    return audits.restated_months(*_t(spark, tables_dir, "income", "expenses"))


def occupancy_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contradictions between tenancies, tenants and the units' occupied flags."""
    return audits.occupancy_audit(*_t(spark, tables_dir, "tenancies", "units", "tenants", "buildings"))


def correct_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Values in the books that are not allowed, and what they are corrected to."""
    return corrections.correction_report(dict(zip(corrections.ALLOWED, _t(spark, tables_dir, *corrections.ALLOWED))))


def debt_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day by day, how the debt events moved the open balance."""
    d, ev = _t(spark, tables_dir, "debts", "debt_events")
    return debts.debt_movements(d, debts.settle_debts(d, ev))


# --------------------------------------------------------------------------- portfolio


def building_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, u = _t(spark, tables_dir, "buildings", "units")
    return portfolio.building_occupancy(b, u)


def vacancies_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    b, u = _t(spark, tables_dir, "buildings", "units")
    return portfolio.vacancies_by_type(b, u)


def register_unit_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry built from the unit types named on stored units."""
    (u,) = _t(spark, tables_dir, "units")
    listing, _ = portfolio.register_unit_types(u.select(F.col("unit_type").alias("name")))
    return listing


def _building_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.property_context(*_t(spark, tables_dir, "buildings", "units", "tenants", "monthly_payments", "building_unit_types"))


def property_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A profile per building and the portfolio's totals."""
    return portfolio.with_portfolio_counts(_building_profiles(spark, tables_dir))


def property_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.property_briefing(_building_profiles(spark, tables_dir))


# --------------------------------------------------------------------------- contacts and receipts


def normalize_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("debts", "tenants", "app_users", "movie_bookings")
    return receipts.normalize_phones({n: read_table(spark, tables_dir, n) for n in names})


def sms_receipts(spark: SparkSession, tables_dir: str, period: str = PERIOD) -> DataFrame:
    p, t, m = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments")
    return receipts.sms_receipts(p, t, m, period)


def payment_reminders(spark: SparkSession, tables_dir: str, period: str = PERIOD) -> DataFrame:
    """One text message per phone number for rent arrears and shop debts together."""
    t, d = _t(spark, tables_dir, "tenants", "debts")
    return receipts.payment_reminders(t, tenant_ledger(spark, tables_dir), d, period)[0]


def email_receipts(spark: SparkSession, tables_dir: str, period: str = PERIOD, as_of: str = AS_OF) -> DataFrame:
    p, t, m = _t(spark, tables_dir, "rent_payments", "tenants", "monthly_payments")
    return receipts.email_receipts(p, t, m, period, as_of)


# --------------------------------------------------------------------------- bundles


def dashboard_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    i, e, d = _t(spark, tables_dir, "income", "expenses", "debts")
    return reports.dashboard_report(i, e, d, as_of)


def savings_summary_report(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 5,
                           as_of: str = AS_OF) -> DataFrame:
    i, c, e, d = _t(spark, tables_dir, "income", "contributions", "expenses", "debts")
    return reports.savings_summary_report(i, c, e, d, year, month, as_of)


def financial_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    i, e, d = _t(spark, tables_dir, "income", "expenses", "debts")
    return reports.financial_report(i, e, d, as_of)


def month_end_close(spark: SparkSession, tables_dir: str, as_of: str = "2025-06-30T23:00:00") -> DataFrame:
    """The month-end outputs as one long-form bundle."""
    t, p, m, b = _t(spark, tables_dir, "tenants", "rent_payments", "monthly_payments", "buildings")
    out = reports.month_end_close(t, p, m, b, as_of)
    return reports.long_bundle({k: v for k, v in out.items() if k != "monthly_payments"})


def nightly_posting(spark: SparkSession, tables_dir: str, period: str = "2025-06-01") -> DataFrame:
    """Post all debt events and rent payments, spend credit on the month's rent, and compare the tables before and after."""
    from tillbook.plans import runs
    from tillbook.sources import new_run_folder

    return runs.run_nightly_posting(spark, tables_dir, new_run_folder(spark, "nightly-posting"), period)


def export_report(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Write the dashboard bundle as JSON documents to a new folder and read it back."""
    from tillbook.sources import new_run_folder
    from tillbook.sources.records import export_report as write_docs

    i, e, d = _t(spark, tables_dir, "income", "expenses", "debts")
    cats = ledger.category_totals(i, e)
    parts = {"kpis": ledger.period_kpis(i, e, d, as_of),
             "cashflow": ledger.cashflow_with_debt(i, e, d, as_of), "categories": cats,
             "weekly": ledger.weekly_comparison(i, e, as_of),
             "recent": ledger.recent_transactions(i, e, 10)}
    path = write_docs(parts, new_run_folder(spark, "exports"), "dashboard", as_of)
    return spark.read.text(path)


# --------------------------------------------------------------------------- listings


def ledger_listing(spark: SparkSession, tables_dir: str, ledger_name: str = "income") -> DataFrame:
    rows, users = _t(spark, tables_dir, ledger_name, "app_users")
    return listings.ledger_listing(rows, users, ledger_name)


def user_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.user_listing(read_table(spark, tables_dir, "app_users"))


def contribution_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.contribution_breakdown(read_table(spark, tables_dir, "contributions"))


# --------------------------------------------------------------------------- streaming forms


def _run_id() -> str:
    import uuid

    return uuid.uuid4().hex


def stream_daily_earnings(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    """Daily earnings maintained by the stream over the income and expense files."""
    from tillbook.streaming import earnings

    return earnings.stream_daily_earnings(spark, tables_dir, run or _run_id(),
                                          state_partitions=spark.sparkContext.defaultParallelism)


def stream_settle_debts(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    from tillbook.streaming import keyed_replay

    (d,) = _t(spark, tables_dir, "debts")
    root = keyed_replay.run_stream_settle_debts(spark, tables_dir, d, run or _run_id())
    found = keyed_replay.settlement_tables(spark, root).read(keyed_replay.OUTCOMES)
    return found if found is not None else spark.createDataFrame([], SETTLEMENT_SCHEMA)


def stream_allocate_payments(spark: SparkSession, tables_dir: str, run: str | None = None) -> DataFrame:
    from tillbook.streaming import keyed_replay

    t, m, b = _t(spark, tables_dir, "tenants", "monthly_payments", "buildings")
    root = keyed_replay.run_stream_allocate_payments(spark, tables_dir, t, m, b, run or _run_id())
    found = keyed_replay.allocation_tables(spark, root).read(keyed_replay.OUTCOMES)
    return found if found is not None else spark.createDataFrame([], ALLOCATION_SCHEMA)


def stream_month_end_close(spark: SparkSession, tables_dir: str, period: str = "2025-06-01", run: str | None = None) -> DataFrame:
    """The month's close per active tenant, drawn up from the payments that have arrived."""
    from tillbook.streaming import month_end

    t, m, b = _t(spark, tables_dir, "tenants", "monthly_payments", "buildings")
    return month_end.run_stream_month_end_close(spark, tables_dir, t, m, b, period, run or _run_id()).read("month_end")


SETTLEMENT_SCHEMA = ("debt_id string, seq bigint, kind string, outcome string, status_after string, "
                     "settled_after decimal(18,2), posted_amount decimal(18,2)")
ALLOCATION_SCHEMA = ("id string, tenant_id string, period date, rent_alloc decimal(18,2), water_alloc decimal(18,2), "
                     "garbage_alloc decimal(18,2), penalty_alloc decimal(18,2), balance_due decimal(18,2), "
                     "advance decimal(18,2), water_bill decimal(18,2), penalty_charge decimal(18,2), "
                     "deposit decimal(18,2), seq bigint, error_code string")


def settle_from_credit_for(spark: SparkSession, tables_dir: str, requests: DataFrame) -> DataFrame:
    """Credit settlement for a table of requests (``tenant_id, period, seq``)."""
    t, m = _t(spark, tables_dir, "tenants", "monthly_payments")
    return billing.settle_from_credit(requests, t, m).drop("seq")


def debt_aging(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    (d,) = _t(spark, tables_dir, "debts")
    return debts.debt_aging(d, as_of)
