"""Rent billing: late penalties, the payment waterfall, the monthly rollup and tenant credit.

Billing periods are ``period`` dates (the first of the month). A tenant owes, per period,
rent, water, garbage and a late penalty. Payments are allocated with a two-pass
waterfall: each earmarked amount first fills its own charge, then the pooled excess fills
penalty, water, garbage and rent in that order; whatever is left is the tenant's advance.

The waterfall is order-dependent (a penalty is computed from the rent paid *before* a
payment, and a payment may replace the water bill), so the payments of a tenant's month
are allocated in ``seq`` order. Months are independent of each other and spread over tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import local_wall_clock, parse_date, parse_datetime, to_instant_lit, to_ts_lit
from tillbook.functions.money import MONEY, round_half_up

# Garbage fee charged when a tenant's garbage bill is missing or zero, in currency units.
DEFAULT_GARBAGE_FEE = 150
# Day of the month rent falls due, and the grace given to a tenant who moved in that month.
RENT_DUE_DAY = 5
ENTRY_GRACE_DAYS = 5
# Order in which pooled money fills the charges in the second pass.
POOL_PRIORITY = ("penalty", "water", "garbage", "rent")
# Column of the monthly rollup that holds what was paid on each charge.
PAID_COLUMNS = {"penalty": "penalties_paid", "water": "water_paid", "garbage": "garbage_paid", "rent": "rent_paid"}


# --------------------------------------------------------------------------- penalties


def building_rates(buildings: DataFrame) -> DataFrame:
    """Daily late percentage per building name (one row per distinct name)."""
    return (buildings.groupBy(F.col("name").alias("building_name"))
            .agg(F.min_by("penalty_percentage", "id").alias("rate")))


def penalty_expr(unpaid: Column, rate: Column, period: Column, entry_date: Column,
                 as_of: Column) -> tuple[Column, Column]:
    """Days late and the late penalty, as Spark expressions.

    Due is 00:00 on the 5th of the period, or five days after entry for a tenant who moved
    in during the period, whichever is later. Lateness stops at 00:00 on the period's last
    day. Penalty = unpaid x rate / 100 x whole days late, rounded half up to a whole
    number; 0 when any factor is not positive or missing.
    """
    due0 = F.make_timestamp_ntz(F.year(period), F.month(period), F.lit(RENT_DUE_DAY), F.lit(0), F.lit(0), F.lit(0))
    entry_due = entry_date + F.expr(f"INTERVAL {ENTRY_GRACE_DAYS} DAYS")
    same_month = F.trunc(F.to_date(entry_date), "month") == period
    due = F.when(same_month & (entry_due > due0), entry_due).otherwise(due0)
    month_end = F.last_day(period).cast("timestamp_ntz")
    end = F.least(as_of, month_end)
    seconds = F.unix_seconds(end.cast("timestamp")) - F.unix_seconds(due.cast("timestamp"))
    days = F.floor(seconds / F.lit(86400)).cast("int")
    raw = unpaid * rate / F.lit(100) * days
    penalty = F.when((unpaid > 0) & (rate > 0) & (days > 0), round_half_up(raw)).otherwise(F.lit(0))
    return days, penalty.cast(MONEY)


def late_penalties(tenants: DataFrame, monthly: DataFrame, buildings: DataFrame,
                   period: str | dt.date, as_of: str | dt.datetime) -> DataFrame:
    """Late-rent penalty of every tenant for ``period`` at local time ``as_of``."""
    p = parse_date(period)
    now = to_ts_lit(as_of)
    paid = monthly.where(F.col("period") == F.lit(p)).select(F.col("tenant_id").alias("_tid"), "rent_paid")
    j = (tenants.join(paid, F.col("id") == F.col("_tid"), "left")
         .join(building_rates(buildings), "building_name", "left"))
    unpaid = F.greatest(F.col("monthly_rent") - F.coalesce(F.col("rent_paid"), F.lit(0)), F.lit(0))
    days, penalty = penalty_expr(unpaid, F.col("rate"), F.lit(p), F.col("entry_date"), now)
    return j.select(F.col("id").alias("tenant_id"), F.lit(p).alias("period"),
                    unpaid.cast(MONEY).alias("unpaid_rent"), days.alias("days_late"),
                    F.coalesce(penalty, F.lit(0).cast(MONEY)).alias("penalty"))


DAY_US = 86_400_000_000


def late_penalty_cents(rent_c, rent_paid_c, rate_e4, entry_us, month_start_us, next_month_us, month_end_us, now_us):
    """The rule of ``penalty_expr`` in integer cents and microseconds, for numbers or whole arrays.

    Times are microseconds of local wall time since 1970-01-01; the rate is the daily
    percentage times 10,000. The due day is the 5th of the month at 00:00, or five days
    after an entry within the month, whichever is later. A missing rent or rate means no
    penalty, a missing entry no grace.
    """
    import numpy as np

    unpaid = np.maximum((0 if rent_c is None else rent_c) - rent_paid_c, 0)
    rate = np.maximum(0 if rate_e4 is None else rate_e4, 0)
    entry = month_start_us - 1 if entry_us is None else entry_us
    grace = np.where((entry >= month_start_us) & (entry < next_month_us), entry + ENTRY_GRACE_DAYS * DAY_US, 0)
    due = np.maximum(month_start_us + (RENT_DUE_DAY - 1) * DAY_US, grace)
    days = np.maximum((np.minimum(now_us, month_end_us) - due) // DAY_US, 0)
    # Cents x (percent x 10,000) x days, rounded half up to a whole currency unit.
    unit = 100 * 10_000 * 100
    return (2 * unpaid * rate * days + unit) // (2 * unit) * 100


def accrue_penalties(tenants: DataFrame, monthly: DataFrame, buildings: DataFrame,
                     as_of: str | dt.datetime) -> DataFrame:
    """Raise each active tenant's stored penalty for the current month, never lowering it."""
    t = parse_datetime(as_of)
    p = t.date().replace(day=1)
    active = tenants.where(F.col("status") == "active")
    computed = late_penalties(active, monthly, buildings, p, t).select("tenant_id", "penalty")
    stored = monthly.where(F.col("period") == F.lit(p)).select("tenant_id", F.col("penalties").alias("prev"))
    j = computed.join(stored, "tenant_id", "left")
    return j.select("tenant_id", F.lit(p).alias("period"), F.col("prev").cast(MONEY).alias("previous_penalty"),
                    F.col("penalty").alias("computed_penalty"),
                    F.greatest(F.coalesce(F.col("prev"), F.lit(0)), F.col("penalty")).cast(MONEY).alias("penalty"))


_ROLLUP_MONEY = ("rent_paid", "water_paid", "garbage_paid", "deposit_paid", "penalties_paid", "penalties",
                 "balance_due", "advance_balance", "water_bill")


def apply_accrual(monthly: DataFrame, accrual: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """The rollup after an accrual: stored penalties raised, missing months inserted with zeros.

    Inserted rows get a deterministic id, so running the accrual twice at the same
    ``as_of`` writes the same table.
    """
    now = to_instant_lit(as_of)
    acc = accrual.select(F.col("tenant_id").alias("_t"), F.col("period").alias("_p"), F.col("penalty").alias("_pen"))
    j = monthly.join(acc, (F.col("tenant_id") == F.col("_t")) & (F.col("period") == F.col("_p")), "full")
    new_row = F.col("id").isNull()
    cols = [F.coalesce(F.col("id"), F.sha2(F.concat_ws("|", F.col("_t"), F.col("_p").cast("string")), 256)).alias("id"),
            F.coalesce(F.col("tenant_id"), F.col("_t")).alias("tenant_id"),
            F.coalesce(F.col("period"), F.col("_p")).alias("period")]
    for c in _ROLLUP_MONEY:
        if c == "penalties":
            cols.append(F.greatest(F.coalesce(F.col(c), F.lit(0)), F.coalesce(F.col("_pen"), F.lit(0))).cast(MONEY).alias(c))
        else:
            cols.append(F.when(new_row, F.lit(0)).otherwise(F.col(c)).cast(MONEY).alias(c))
    cols.append(F.when(new_row | (F.col("_pen") > F.coalesce(F.col("penalties"), F.lit(0))), now)
                .otherwise(F.col("last_updated")).alias("last_updated"))
    return j.select(*cols)


def accrual_counts(accrual: DataFrame) -> DataFrame:
    """Tenants processed and tenants with a positive penalty."""
    return accrual.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("penalty") > 0).alias("with_penalty"))


# --------------------------------------------------------------------------- waterfall

ALLOCATION_COLUMNS = ["id", "tenant_id", "period", "rent_alloc", "water_alloc", "garbage_alloc",
                      "penalty_alloc", "balance_due", "advance", "water_bill", "penalty_charge", "deposit",
                      "seq", "error_code"]

_ALLOCATED_SCHEMA = ("id string, tenant_id string, period date, rent_alloc bigint, water_alloc bigint, "
                     "garbage_alloc bigint, penalty_alloc bigint, balance_due bigint, advance bigint, "
                     "water_bill bigint, penalty_charge bigint, deposit bigint, seq bigint, error_code string, "
                     "processed_at timestamp")
_ALLOCATED = [*ALLOCATION_COLUMNS, "processed_at"]
_MONEY_OUT = ["rent_alloc", "water_alloc", "garbage_alloc", "penalty_alloc", "balance_due", "advance",
              "water_bill", "penalty_charge", "deposit"]


def _wall_us(ntz: Column) -> Column:
    """Microseconds of a local wall time since 1970-01-01, independent of any time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ntz)


def _cents(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return (c * 100).cast("bigint")


def _money(c: str) -> Column:
    return (F.col(c).cast("decimal(20,0)") / 100).cast(MONEY)


def _allocate_columns(flat: bool):
    """Allocation of sorted payments, a whole column at a time.

    The first payment of every tenant and month in an Arrow batch is allocated at once,
    then every second one, and so on, because a payment depends on those before it.
    Charges stand in the order in which pooled money reaches them, so what the pool
    gives to each follows from running totals.
    """
    import numpy as np
    import pyarrow as pa

    earmarks = [f"_{k}_c" for k in POOL_PRIORITY]
    stored = [f"_m_{PAID_COLUMNS[k]}" for k in POOL_PRIORITY]

    def run(batches):
        last: tuple | None = None  # tenant, month and id of the last payment seen
        state = None  # what the last month had been paid, its penalty and its water bill
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = list(zip(*(batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("tenant_id", "period", "id")), strict=True))
            before = [last, *keys[:-1]]
            fresh = np.array([k[2] is None or k != p for k, p in zip(keys, before, strict=True)])
            starts = np.array([p is None or k[:2] != p[:2] for k, p in zip(keys, before, strict=True)])
            last = keys[-1]

            def numbers(name, missing=0, batch=batch):
                return batch.column(batch.schema.get_field_index(name)).fill_null(missing).to_numpy(zero_copy_only=False)

            # One row of state per month in the batch; a month begun in the last batch goes on from there.
            month = np.cumsum(starts) - (1 if starts[0] else 0)
            opening = np.flatnonzero(starts)
            paid = np.stack([numbers(c) for c in stored], axis=1)[opening]
            penalties, water = numbers("_m_penalties")[opening], numbers("_m_water_bill")[opening]
            if not starts[0]:
                paid, penalties, water = (np.concatenate([old, now]) for old, now in zip(state, (paid, penalties, water), strict=True))
            turn = np.cumsum(fresh)
            firsts = np.zeros(len(paid), dtype=np.int64)
            firsts[month[opening]] = turn[opening] - fresh[opening]
            turn = turn - firsts[month] - 1

            rent, own_garbage, new_water = numbers("_terms_rent"), numbers("_terms_garbage"), numbers("_water_bill_c")
            garbage = np.where(own_garbage == 0, DEFAULT_GARBAGE_FEE * 100, own_garbage) if not flat else np.full(len(rent), DEFAULT_GARBAGE_FEE * 100)
            earmarked = np.stack([numbers(c) for c in earmarks], axis=1)
            known = numbers("_known", False).astype(bool)
            rate, entry = numbers("_rate_e4"), numbers("_entry_us", -(1 << 62))
            times = [numbers(c) for c in ("_m0_us", "_m1_us", "_mend_us", "_now_us")]
            given = np.zeros_like(earmarked)
            balance, advance, bill, penalty = (np.zeros(len(rent), dtype=np.int64) for _ in range(4))
            order = np.flatnonzero(fresh & known)
            order = order[np.argsort(turn[order], kind="stable")]
            for rows in np.split(order, np.flatnonzero(np.diff(turn[order])) + 1) if len(order) else []:
                at = month[rows]
                water[at] = np.where(new_water[rows] > 0, new_water[rows], water[at])
                if not flat:
                    late = late_penalty_cents(rent[rows], paid[at, POOL_PRIORITY.index("rent")], rate[rows], entry[rows], *(t[rows] for t in times))
                    penalty[rows] = np.where(penalties[at] > 0, penalties[at], late)
                charges = np.stack([{"rent": rent[rows], "water": water[at], "garbage": garbage[rows], "penalty": penalty[rows]}[k]
                                    for k in POOL_PRIORITY], axis=1)
                unpaid = charges - paid[at] if flat else np.maximum(charges - paid[at], 0)
                direct = np.minimum(earmarked[rows], unpaid)
                pool = (earmarked[rows] - direct).sum(axis=1)
                reached = np.minimum(np.cumsum(np.maximum(unpaid - direct, 0), axis=1), pool[:, None])
                given[rows] = direct + np.diff(reached, axis=1, prepend=0)
                paid[at] += given[rows]
                penalties[at] = np.maximum(penalties[at], penalty[rows])
                balance[rows] = np.maximum(charges.sum(axis=1) - paid[at].sum(axis=1), 0)
                advance[rows], bill[rows] = pool - reached[:, -1], water[at]
            state = (paid[-1:], penalties[-1:], water[-1:])

            columns = {f"{k}_alloc": given[:, POOL_PRIORITY.index(k)] for k in POOL_PRIORITY}
            columns |= {"balance_due": balance, "advance": advance, "water_bill": bill, "penalty_charge": penalty}
            columns = {k: pa.array(v, mask=~known) for k, v in columns.items()}
            columns["deposit"] = pa.array(numbers("_deposit_c"))
            columns["error_code"] = pa.array(np.full(len(known), "UNKNOWN_TENANT", dtype=object), pa.string(), mask=known)
            out = [columns[c] if c in columns else batch.column(batch.schema.get_field_index(c)) for c in _ALLOCATED]
            yield pa.RecordBatch.from_arrays(out, names=_ALLOCATED).filter(pa.array(fresh))

    return run


def allocate_rent_payments(payments: DataFrame, tenants: DataFrame, monthly: DataFrame,
                           buildings: DataFrame, flat: bool = False) -> DataFrame:
    """One allocation row per distinct payment id (see the module docstring).

    ``flat=True`` applies the older policy: garbage fixed at 150, no penalty, remaining
    charges not clamped at zero and no advance kept.

    Only months with payments take part: each payment gets its tenant's terms and its
    month's stored figures by join, and the payments of a month then meet in ``seq``
    order. Redelivered payments sort next to each other and count once.
    """
    t = tenants.dropDuplicates(["id"])
    t = (t.withColumn("rate", F.lit(None).cast("decimal(9,4)")) if flat
         else t.join(building_rates(buildings), "building_name", "left"))
    terms = t.select(F.col("id").alias("tenant_id"), F.lit(True).alias("_known"), _cents("monthly_rent").alias("_terms_rent"),
                     _cents("garbage_bill").alias("_terms_garbage"), _wall_us(F.col("entry_date")).alias("_entry_us"),
                     (F.col("rate") * 10_000).cast("bigint").alias("_rate_e4"))
    figures = monthly.dropDuplicates(["tenant_id", "period"]).select(
        "tenant_id", "period", *[_cents(c).alias(f"_m_{c}") for c in (*PAID_COLUMNS.values(), "penalties", "water_bill")])
    rows = payments.select(
        "id", "tenant_id", "period", "seq", "processed_at", _wall_us(local_wall_clock("processed_at")).alias("_now_us"),
        _wall_us(F.col("period").cast("timestamp_ntz")).alias("_m0_us"),
        _wall_us(F.add_months(F.col("period"), 1).cast("timestamp_ntz")).alias("_m1_us"),
        _wall_us(F.last_day(F.col("period")).cast("timestamp_ntz")).alias("_mend_us"),
        _cents("deposit").alias("_deposit_c"), _cents("water_bill").alias("_water_bill_c"),
        *[_cents(k).alias(f"_{k}_c") for k in POOL_PRIORITY])
    ordered = (rows.join(terms, "tenant_id", "left").join(figures, ["tenant_id", "period"], "left")
               .repartition("tenant_id", "period").sortWithinPartitions("tenant_id", "period", "seq", "id"))
    allocated = ordered.mapInArrow(_allocate_columns(flat), _ALLOCATED_SCHEMA)
    return allocated.select("id", "tenant_id", "period", *[_money(c).alias(c) for c in _MONEY_OUT], "seq", "error_code", "processed_at")


def payment_transactions(payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """Transaction rows of the applied payments; total = earmarked amounts plus deposit."""
    applied = allocations.where(F.col("error_code").isNull()).select("id")
    earmarks = [F.coalesce(F.col(k), F.lit(0)) for k in ("rent", "water", "garbage", "penalty", "deposit")]
    total = earmarks[0]
    for e in earmarks[1:]:
        total = total + e
    return (payments.dropDuplicates(["id"]).join(applied, "id", "left_semi")
            .withColumn("total_amount", total.cast(MONEY)))


def upsert_monthly_payments(monthly: DataFrame, allocations: DataFrame) -> DataFrame:
    """Merge allocations into the rollup per (tenant, period).

    Paid columns add, the penalty takes the maximum, and balance, advance and water bill
    take the values of the latest allocation. Allocations are deduplicated by payment id,
    so merging the same allocations twice adds nothing twice.
    """
    # One exchange on (tenant, period) serves the de-duplication, the grouping and the join.
    ok = (allocations.where(F.col("error_code").isNull()).repartition("tenant_id", "period")
          .dropDuplicates(["tenant_id", "period", "id"]))
    agg = ok.groupBy("tenant_id", "period").agg(
        F.sum("rent_alloc").alias("_rent"), F.sum("water_alloc").alias("_water"),
        F.sum("garbage_alloc").alias("_garbage"), F.sum("penalty_alloc").alias("_pen"),
        F.sum("deposit").alias("_dep"), F.max("penalty_charge").alias("_maxpen"),
        F.max_by(F.struct("balance_due", "advance", "water_bill"), "seq").alias("_last"))
    m = monthly.select("tenant_id", "period", *[F.col(c).alias(f"_s_{c}") for c in _ROLLUP_MONEY])
    j = m.join(agg, ["tenant_id", "period"], "full")
    has = F.col("_rent").isNotNull()

    def add(stored: str, delta: str) -> Column:
        return (F.coalesce(F.col(f"_s_{stored}"), F.lit(0)) + F.coalesce(F.col(delta), F.lit(0))).cast(MONEY)

    return j.select(
        "tenant_id", "period",
        add("rent_paid", "_rent").alias("rent_paid"), add("water_paid", "_water").alias("water_paid"),
        add("garbage_paid", "_garbage").alias("garbage_paid"), add("deposit_paid", "_dep").alias("deposit_paid"),
        add("penalties_paid", "_pen").alias("penalties_paid"),
        F.greatest(F.coalesce(F.col("_s_penalties"), F.lit(0)), F.coalesce(F.col("_maxpen"), F.lit(0)))
        .cast(MONEY).alias("penalties"),
        F.when(has, F.col("_last.balance_due")).otherwise(F.coalesce(F.col("_s_balance_due"), F.lit(0)))
        .cast(MONEY).alias("balance_due"),
        F.when(has, F.col("_last.advance")).otherwise(F.coalesce(F.col("_s_advance_balance"), F.lit(0)))
        .cast(MONEY).alias("advance_balance"),
        F.when(has, F.col("_last.water_bill")).otherwise(F.coalesce(F.col("_s_water_bill"), F.lit(0)))
        .cast(MONEY).alias("water_bill"))


def complete_rollup(monthly: DataFrame, merged: DataFrame, changed_at: str | dt.datetime) -> DataFrame:
    """Merged months with the ``id`` and ``last_updated`` of the stored table.

    A new month gets an id derived from tenant and period, and ``changed_at``; so does
    the time of a month whose figures changed.
    """
    now = to_instant_lit(changed_at)
    old = monthly.dropDuplicates(["tenant_id", "period"]).select(
        "id", "tenant_id", "period", F.struct(*_ROLLUP_MONEY).alias("_old"), "last_updated")
    j = merged.join(old, ["tenant_id", "period"], "left")
    same = F.lit(True)
    for c in _ROLLUP_MONEY:
        same = same & (F.col(c) == F.coalesce(F.col(f"_old.{c}"), F.lit(0)))
    return j.select(
        F.coalesce("id", F.sha2(F.concat_ws("|", "tenant_id", F.col("period").cast("string")), 256)).alias("id"),
        "tenant_id", "period", *_ROLLUP_MONEY,
        F.when(F.col("id").isNotNull() & same, F.col("last_updated")).otherwise(now).alias("last_updated"))


def open_month(tenants: DataFrame, monthly: DataFrame, period: str | dt.date, opened_at: str | dt.datetime) -> DataFrame:
    """The rollup with a row for every active tenant in ``period``; a new row owes the month's charges."""
    p = F.lit(parse_date(period))
    stored = monthly.where(F.col("period") == p).select(F.col("tenant_id").alias("id"))
    z = F.lit(0).cast(MONEY)
    water = F.coalesce("water_bill", F.lit(0))
    garbage = F.when(F.coalesce("garbage_bill", F.lit(0)) == 0, F.lit(DEFAULT_GARBAGE_FEE)).otherwise(F.col("garbage_bill"))
    values = {c: z for c in _ROLLUP_MONEY} | {
        "balance_due": (F.coalesce("monthly_rent", F.lit(0)) + water + garbage).cast(MONEY), "water_bill": water.cast(MONEY)}
    new = (tenants.where(F.col("status") == "active").dropDuplicates(["id"]).join(stored, "id", "left_anti").select(
        F.sha2(F.concat_ws("|", "id", p.cast("string")), 256).alias("id"), F.col("id").alias("tenant_id"), p.alias("period"),
        *[v.alias(c) for c, v in values.items()], to_instant_lit(opened_at).alias("last_updated")))
    return monthly.select(new.columns).unionByName(new)


def accumulate_credit(tenants: DataFrame, allocations: DataFrame) -> DataFrame:
    """Each tenant's credit plus the positive advances of its applied payments."""
    added = (allocations.where(F.col("error_code").isNull() & (F.col("advance") > 0))
             .repartition("tenant_id").dropDuplicates(["tenant_id", "id"])
             .groupBy("tenant_id").agg(F.sum("advance").alias("_added")))
    j = tenants.select(F.col("id").alias("tenant_id"), "tenant_credit").join(added, "tenant_id", "left")
    a = F.coalesce(F.col("_added"), F.lit(0))
    return j.select("tenant_id", a.cast(MONEY).alias("added"),
                    (F.coalesce(F.col("tenant_credit"), F.lit(0)) + a).cast(MONEY).alias("credit_after"))


# --------------------------------------------------------------------------- credit


def settle_from_credit(requests: DataFrame, tenants: DataFrame, monthly: DataFrame) -> DataFrame:
    """Spend stored credit on outstanding rent, then garbage, then water (not penalties).

    ``requests`` has ``tenant_id, period, seq``. With several requests per tenant, credit
    is spent in ``seq`` order: the credit used up to a request is ``min(credit, owed so
    far)``, a running sum per tenant, so no sequential fold is needed.
    """
    t = tenants.select(F.col("id").alias("tenant_id"), "monthly_rent", "garbage_bill", "tenant_credit")
    m = monthly.select("tenant_id", "period", "rent_paid", "garbage_paid", "water_paid",
                       F.col("water_bill").alias("_wb"))
    j = requests.join(t, "tenant_id", "inner").join(m, ["tenant_id", "period"], "left")
    garbage_fee = F.when(F.coalesce(F.col("garbage_bill"), F.lit(0)) == 0, F.lit(DEFAULT_GARBAGE_FEE)).otherwise(
        F.col("garbage_bill"))
    owe_rent = F.greatest(F.col("monthly_rent") - F.coalesce(F.col("rent_paid"), F.lit(0)), F.lit(0))
    owe_garbage = F.greatest(garbage_fee - F.coalesce(F.col("garbage_paid"), F.lit(0)), F.lit(0))
    owe_water = F.greatest(F.coalesce(F.col("_wb"), F.lit(0)) - F.coalesce(F.col("water_paid"), F.lit(0)), F.lit(0))
    j = j.select("tenant_id", "period", "seq", owe_rent.alias("_or"), owe_garbage.alias("_og"),
                 owe_water.alias("_ow"), F.coalesce(F.col("tenant_credit"), F.lit(0)).alias("_c"))
    owed = F.col("_or") + F.col("_og") + F.col("_ow")
    w = Window.partitionBy("tenant_id").orderBy("seq", "period").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_owed", owed).withColumn("_cum", F.sum("_owed").over(w))
    # A negative credit stays as it is: nothing of it can be spent.
    spendable = F.greatest(F.col("_c"), F.lit(0))
    used_to_here = F.least(spendable, F.col("_cum"))
    used_before = F.least(spendable, F.col("_cum") - F.col("_owed"))
    credit_before = F.col("_c") - used_before
    err = (F.when(credit_before <= 0, F.lit("NO_CREDIT")).when(F.col("_owed") <= 0, F.lit("NOTHING_OWED")))
    s = F.when(err.isNull(), used_to_here - used_before).otherwise(F.lit(0))
    j = j.withColumn("_err", err).withColumn("_s", s).withColumn("_cb", credit_before)
    rent_applied = F.least(F.col("_s"), F.col("_or"))
    garbage_applied = F.least(F.col("_s") - rent_applied, F.col("_og"))
    water_applied = F.least(F.col("_s") - rent_applied - garbage_applied, F.col("_ow"))
    return j.select("tenant_id", "period", rent_applied.cast(MONEY).alias("rent_applied"),
                    garbage_applied.cast(MONEY).alias("garbage_applied"),
                    water_applied.cast(MONEY).alias("water_applied"),
                    (F.col("_cb") - F.col("_s")).cast(MONEY).alias("credit_after"),
                    (F.col("_owed") - F.col("_s")).cast(MONEY).alias("balance_after"),
                    F.col("_err").alias("error_code"), "seq")


# --------------------------------------------------------------------------- statements


def monthly_rent_roll(tenants: DataFrame, payments: DataFrame, monthly: DataFrame,
                      period: str | dt.date) -> DataFrame:
    """One line per active tenant for ``period`` with charges, paid amounts and payments.

    Payments are pre-aggregated per tenant before joining, so the join sees one row per
    tenant on each side.
    """
    p = parse_date(period)
    pay = (payments.where(F.col("period") == F.lit(p)).repartition("tenant_id")
           .dropDuplicates(["tenant_id", "id"]))
    z = F.lit(0)
    per = pay.groupBy("tenant_id").agg(
        F.sum(F.coalesce("rent", z)).alias("_r"), F.sum(F.coalesce("water", z)).alias("_w"),
        F.sum(F.coalesce("garbage", z)).alias("_g"), F.sum(F.coalesce("deposit", z)).alias("_d"),
        F.sum(F.coalesce("penalty", z)).alias("_p"),
        F.max_by(F.col("water_bill"), F.when(F.col("water_bill") > 0, F.struct("timestamp", "id"))).alias("_lwb"),
        F.sort_array(F.collect_list(F.struct(F.col("timestamp"), F.col("id"))), asc=False).alias("_pl"))
    roll = monthly.where(F.col("period") == F.lit(p)).select(
        "tenant_id", *[F.col(c).alias(f"_m_{c}") for c in ("rent_paid", "water_paid", "garbage_paid",
                                                          "deposit_paid", "penalties_paid", "penalties",
                                                          "balance_due", "water_bill")])
    act = tenants.where(F.col("status") == "active")
    j = (act.select(F.col("id").alias("tenant_id"), "building_name", "house_number", "monthly_rent",
                    F.col("water_bill").alias("_t_wb"), "garbage_bill", "tenant_credit")
         .join(per, "tenant_id", "left").join(roll, "tenant_id", "left"))
    has = F.col("_m_rent_paid").isNotNull()
    wb = F.coalesce(F.when(F.col("_m_water_bill") != 0, F.col("_m_water_bill")), F.col("_lwb"), F.col("_t_wb"), z)
    garbage = F.coalesce(F.col("garbage_bill"), z)

    def pick(stored: str, summed: str) -> Column:
        return F.when(has, F.col(f"_m_{stored}")).otherwise(F.coalesce(F.col(summed), z)).cast(MONEY)

    rent_paid, water_paid = pick("rent_paid", "_r"), pick("water_paid", "_w")
    garbage_paid, pen_paid = pick("garbage_paid", "_g"), pick("penalties_paid", "_p")
    computed_balance = F.greatest(F.col("monthly_rent") + wb + garbage - rent_paid - water_paid - garbage_paid
                                  - pen_paid, z)
    return j.select(
        "tenant_id", "building_name", "house_number", "monthly_rent", wb.cast(MONEY).alias("water_bill"),
        garbage.cast(MONEY).alias("garbage_bill"), rent_paid.alias("rent_paid"), water_paid.alias("water_paid"),
        garbage_paid.alias("garbage_paid"), pick("deposit_paid", "_d").alias("deposit_paid"),
        pen_paid.alias("penalties_paid"),
        F.when(has, F.col("_m_penalties")).otherwise(z).cast(MONEY).alias("penalties"),
        F.when(has, F.col("_m_balance_due")).otherwise(computed_balance).cast(MONEY).alias("balance_due"),
        F.coalesce(F.col("tenant_credit"), z).cast(MONEY).alias("advance"),
        F.coalesce(F.transform(F.col("_pl"), lambda s: s["id"]), F.array().cast("array<string>")).alias("payments"))


def previous_month_advance(monthly: DataFrame) -> DataFrame:
    """For each stored month, the advance stored for the calendar month just before it."""
    prev = monthly.select(F.col("tenant_id").alias("_t"), F.add_months(F.col("period"), 1).alias("_next"),
                          F.col("advance_balance").alias("_adv"))
    j = monthly.join(prev, (F.col("tenant_id") == F.col("_t")) & (F.col("period") == F.col("_next")), "left")
    return j.select("tenant_id", "period", F.coalesce(F.col("_adv"), F.lit(0)).cast(MONEY).alias("previous_advance"))


def tenant_statement(payments: DataFrame, period: str | dt.date | None = None,
                     start: str | dt.date | None = None, end: str | dt.date | None = None) -> DataFrame:
    """Each tenant's payments for a billing period or, failing that, a payment-day range."""
    from tillbook.functions.dates import day_key

    pay = payments
    if period is not None:
        pay = pay.where(F.col("period") == F.lit(parse_date(period)))
    else:
        pay = pay.where(day_key("date").between(F.lit(parse_date(start)), F.lit(parse_date(end))))
    # Copies share a tenant, so one exchange on the tenant serves both steps.
    pay = pay.repartition("tenant_id").dropDuplicates(["tenant_id", "id"])
    per_tenant = Window.partitionBy("tenant_id")
    order = Window.partitionBy("tenant_id").orderBy(F.desc_nulls_last("timestamp"), F.asc("id"))
    return pay.select("tenant_id", "id", "period", "date", "timestamp", "rent", "water", "garbage", "penalty",
                      "deposit", "method", F.count(F.lit(1)).over(per_tenant).alias("n_payments"),
                      F.row_number().over(order).cast("int").alias("rank"))


def tenant_arrears_counts(tenants: DataFrame, monthly: DataFrame) -> DataFrame:
    """Active tenants, and active tenants with a positive balance in any stored month."""
    act = tenants.where(F.col("status") == "active").select(F.col("id").alias("tenant_id")).distinct()
    owing = monthly.where(F.col("balance_due") > 0).select("tenant_id").distinct()
    flagged = act.join(owing.withColumn("_o", F.lit(1)), "tenant_id", "left")
    return flagged.agg(F.count(F.lit(1)).alias("active_tenants"),
                       F.count(F.col("_o")).alias("tenants_in_arrears"))


def credit_settlement_outputs(results: DataFrame, tenants: DataFrame, monthly: DataFrame,
                              processed_at: str | dt.datetime) -> dict[str, DataFrame]:
    """The tables a credit settlement writes.

    * ``monthly_payments``: paid columns raised by the applied amounts and the balance
      lowered by them; a missing month is created with water bill 0 and what is still owed.
    * ``tenants``: credit lowered to what is left.
    * ``transactions``: one ``credit_settlement`` row per accepted request, with an id
      derived from the request, so a replay writes the same row.
    """
    ok = results.where(F.col("error_code").isNull())
    spent = F.col("rent_applied") + F.col("garbage_applied") + F.col("water_applied")
    now = to_instant_lit(processed_at)
    per = ok.groupBy("tenant_id", "period").agg(
        F.sum("rent_applied").alias("_r"), F.sum("garbage_applied").alias("_g"), F.sum("water_applied").alias("_w"),
        F.min("balance_after").alias("_left"))
    j = monthly.join(per, ["tenant_id", "period"], "full")
    new_row = F.col("id").isNull()
    z = F.lit(0)

    def plus(c: str, d: str) -> Column:
        return (F.coalesce(F.col(c), z) + F.coalesce(F.col(d), z)).cast(MONEY)

    applied = F.coalesce(F.col("_r"), z) + F.coalesce(F.col("_g"), z) + F.coalesce(F.col("_w"), z)
    new_monthly = j.select(
        F.coalesce(F.col("id"), F.sha2(F.concat_ws("|", F.col("tenant_id"), F.col("period").cast("string")), 256))
        .alias("id"), "tenant_id", "period",
        plus("rent_paid", "_r").alias("rent_paid"), plus("water_paid", "_w").alias("water_paid"),
        plus("garbage_paid", "_g").alias("garbage_paid"),
        F.coalesce(F.col("deposit_paid"), z).cast(MONEY).alias("deposit_paid"),
        F.coalesce(F.col("penalties_paid"), z).cast(MONEY).alias("penalties_paid"),
        F.coalesce(F.col("penalties"), z).cast(MONEY).alias("penalties"),
        F.when(new_row, F.col("_left")).otherwise(F.greatest(F.coalesce(F.col("balance_due"), z) - applied, z))
        .cast(MONEY).alias("balance_due"),
        F.coalesce(F.col("advance_balance"), z).cast(MONEY).alias("advance_balance"),
        F.when(new_row, z).otherwise(F.col("water_bill")).cast(MONEY).alias("water_bill"),
        F.when(F.col("_r").isNotNull(), now).otherwise(F.col("last_updated")).alias("last_updated"))
    left = results.groupBy("tenant_id").agg(F.min("credit_after").alias("_c"),
                                            F.count_if(F.col("error_code").isNull()).alias("_n"))
    new_tenants = (tenants.join(left.withColumnRenamed("tenant_id", "id"), "id", "left")
                   .withColumn("tenant_credit", F.when(F.col("_n") > 0, F.col("_c")).otherwise(F.col("tenant_credit")))
                   .select(*tenants.columns))
    transactions = ok.select(
        F.sha2(F.concat_ws("|", F.lit("credit"), "tenant_id", F.col("period").cast("string"), F.col("seq").cast("string")), 256).alias("id"),
        "tenant_id", "period", F.col("rent_applied").alias("rent"), F.col("water_applied").alias("water"),
        F.col("garbage_applied").alias("garbage"), F.lit(0).cast(MONEY).alias("penalty"),
        F.lit(0).cast(MONEY).alias("deposit"), spent.cast(MONEY).alias("total_amount"),
        F.lit("credit_settlement").alias("method"), now.alias("timestamp"))
    return {"monthly_payments": new_monthly, "tenants": new_tenants, "transactions": transactions}
