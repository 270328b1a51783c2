"""Declared schemas of every stored table.

Tables are always read with these schemas, never with an inferred one, so a malformed
snapshot fails loudly at the scan instead of silently changing a column's type.
Money is ``decimal(18,2)``; audit instants are UTC ``timestamp``; business dates are
kept as the text that was entered.
"""

from __future__ import annotations


def _schema(ddl: str) -> str:
    """Schemas are kept as DDL text, which ``DataFrameReader.schema`` accepts directly."""
    return ddl


_LEDGER = (
    "id string, amount decimal(18,2), category string, description string, "
    "payment_method string, recorded_by string, date string, created_at timestamp"
)

SCHEMAS: dict[str, str] = {
    "income": _schema(_LEDGER),
    "expenses": _schema(_LEDGER),
    "contributions": _schema(
        "id string, amount decimal(18,2), type string, description string, "
        "payment_method string, status string, recorded_by string, date string, "
        "created_at timestamp"
    ),
    "debts": _schema(
        "id string, customer_name string, customer_phone string, amount decimal(18,2), "
        "amount_settled decimal(18,2), income_category string, description string, "
        "payment_method string, status string, recorded_by string, date string, "
        "settled_at string, created_at timestamp"
    ),
    "debt_events": _schema(
        "debt_id string, seq bigint, kind string, amount decimal(18,2), actor_id string, "
        "processed_at timestamp"
    ),
    "app_users": _schema(
        "id string, username string, mobile string, role string, status string, "
        "created_at timestamp, session_started_at timestamp, session_expires_at timestamp"
    ),
    "buildings": _schema(
        "id string, name string, type string, city string, wifi_installed boolean, "
        "icon string, created_at timestamp, penalty_percentage decimal(9,4)"
    ),
    "units": _schema("id string, building_id string, unit_type string, is_occupied boolean"),
    "building_unit_types": _schema(
        "id string, building_id string, unit_type string, monthly_rent decimal(18,2), max_units int, "
        "created_at timestamp"
    ),
    "tenancies": _schema("id string, tenant_id string, unit_id string"),
    "tenants": _schema(
        "id string, name string, mobile string, house_number string, building_name string, "
        "monthly_rent decimal(18,2), water_bill decimal(18,2), garbage_bill decimal(18,2), "
        "status string, entry_date timestamp_ntz, tenant_credit decimal(18,2)"
    ),
    "rent_payments": _schema(
        "id string, tenant_id string, period date, seq bigint, rent decimal(18,2), "
        "water decimal(18,2), garbage decimal(18,2), penalty decimal(18,2), "
        "deposit decimal(18,2), water_bill decimal(18,2), method string, reference string, "
        "date string, timestamp timestamp, notes string, processed_at timestamp"
    ),
    "monthly_payments": _schema(
        "id string, tenant_id string, period date, rent_paid decimal(18,2), "
        "water_paid decimal(18,2), garbage_paid decimal(18,2), deposit_paid decimal(18,2), "
        "penalties_paid decimal(18,2), penalties decimal(18,2), balance_due decimal(18,2), "
        "advance_balance decimal(18,2), water_bill decimal(18,2), last_updated timestamp"
    ),
    "movie_bookings": _schema(
        "id string, customer_name string, customer_phone string, title string, type string, "
        "pick_date date, amount decimal(18,2), status string, booked_at string, "
        "created_at timestamp"
    ),
    # Shared tables (parts, events, conversations) that some jobs build their inputs from.
    "part": _schema(
        "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
    "events": _schema(
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string"
    ),
    "conversations": _schema("conv_id bigint, turn bigint, role string, text string"),
}

# Columns that the application adds to older snapshots, with their defaults.
COLUMN_DEFAULTS: dict[str, dict[str, tuple[str, object]]] = {
    "movie_bookings": {"pick_date": ("date", None)},
    "computer_sessions": {"customer_name": ("string", ""), "game_name": ("string", ""), "num_games": ("int", 1),
                          "session_type": ("string", "ps"), "computer_number": ("int", None), "minutes": ("int", 0)},
    "ps_games": {"minutes_per_game": ("int", 15)},
}
