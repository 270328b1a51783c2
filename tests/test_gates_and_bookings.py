"""Booking lifecycle, quality gates and chat history against their SQL restatements."""

import pytest

SQL_JOBS = [
    "classify_bookings", "cancel_overdue_bookings", "cancel_on_update", "booking_listing",
    "upcoming_bookings", "booking_status_totals", "backfill_pick_date", "validate_bookings",
    "ingest_income", "ingest_expenses", "ingest_contributions", "validate_users", "check_constraints",
    "trim_history", "pair_turns", "validate_messages",
]


def test_booking_golden_cases(spark):
    import datetime as dt

    from tillbook.operators import bookings as B

    rows = [("p", "pending", dt.date(2026, 3, 3)), ("a", "active", dt.date(2026, 3, 3)),
            ("f", "pending", dt.date(2026, 3, 9)), ("n", "pending", None)]
    b = spark.createDataFrame(rows, "id string, status string, pick_date date")
    swept = {r.id: r.status for r in B.cancel_overdue_bookings(b, "2026-03-04").collect()}
    assert swept == {"p": "cancelled", "a": "active", "f": "pending", "n": "pending"}
    touched = spark.createDataFrame([("a",)], "id string")
    upd = {r.id: r.status for r in B.cancel_on_update(b, touched, "2026-03-04").collect()}
    assert upd == {"p": "pending", "a": "cancelled", "f": "pending", "n": "pending"}
    ch = spark.createDataFrame([("f", 1, "active"), ("f", 2, "delivered"), ("x", 1, "active"), ("n", 1, "lost")],
                               "id string, seq bigint, status string")
    new, out = B.set_booking_status(b, ch, "2026-03-04")
    assert {r.id: r.status for r in new.collect()} == {"p": "pending", "a": "active", "f": "delivered",
                                                       "n": "pending"}
    assert {(r.id, r.seq): r.outcome for r in out.collect()} == {
        ("f", 1): "SUPERSEDED", ("f", 2): "applied", ("x", 1): "NOT_FOUND", ("n", 1): "INVALID_STATUS"}


def test_users_taken_against_stored(spark):
    from tillbook.operators.validation import validate_users

    new = spark.createDataFrame([("1", "ann", "0700", None, None), ("2", "bob", "0701", "admin", None),
                                 ("3", "bob", "0702", None, None), ("4", "", "0703", None, None)],
                                "id string, username string, mobile string, role string, created_at timestamp")
    stored = spark.createDataFrame([("ann",)], "username string")
    got = {r.id: (r.error_code, r.role) for r in validate_users(new, stored).collect()}
    assert got == {"1": ("USERNAME_TAKEN", "user"), "2": (None, "admin"), "3": ("USERNAME_TAKEN", "user"),
                   "4": ("MISSING_FIELDS", "user")}


def test_message_checks_count_utf16_units(spark):
    from tillbook.operators.chat import validate_messages

    # Made-up chat texts for the test.
    rows = [(1, 1, "a" * 500), (1, 2, "a" * 499 + "\U0001F600"), (1, 3, " ﻿\t "), (None, 4, "hi"),
            (2, 5, None), (2, 6, "\U0001F600" * 250)]
    msgs = spark.createDataFrame(rows, "conv_id bigint, turn bigint, text string")
    got = {r.turn: r.error_code for r in validate_messages(msgs).collect()}
    assert got == {1: None, 2: "MESSAGE_TOO_LONG", 3: "EMPTY_MESSAGE", 4: "MISSING_SESSION",
                   5: "EMPTY_MESSAGE", 6: None}


def test_constraint_report_rows(spark):
    import decimal

    from tillbook.operators.validation import check_constraints

    cols = "id string, amount decimal(18,2), date string, payment_method string, recorded_by string"
    inc = spark.createDataFrame([("a", decimal.Decimal("5"), "2025-01-01", "Cash", "u1"),
                                 ("a", decimal.Decimal("5"), "2025-01-01", "Cash", "u1"),
                                 ("a", decimal.Decimal("5"), "2025-01-01", "Cash", "u1"),
                                 ("b", None, None, None, None),
                                 ("c", decimal.Decimal("-1"), "", "Cash", "ghost")], cols)
    users = spark.createDataFrame([("u1",)], "id string")
    got = {(r.table_name, r.check_name, r.row_id): r.n_rows for r in check_constraints({"income": inc}, users).collect()}
    assert got == {("income", "DUPLICATE_ID", "a"): 3, ("income", "NULL_AMOUNT", "b"): 1,
                   ("income", "NULL_DATE", "b"): 1, ("income", "NULL_METHOD", "b"): 1,
                   ("income", "NULL_RECORDER", "b"): 1, ("income", "NON_POSITIVE_AMOUNT", "c"): 1,
                   ("income", "UNKNOWN_RECORDER", "c"): 1}


def test_classify_and_backfill(spark):
    import datetime as dt

    from tillbook.operators import bookings as B

    b = spark.createDataFrame([("a", dt.date(2026, 3, 3), "2026-03-01T10:00:00+03:00"),
                               ("b", dt.date(2026, 3, 4), "2026-03-02"), ("c", dt.date(2026, 3, 9), "x"),
                               ("d", None, "2026-02-28T23:00:00.000Z"), ("e", None, "31/02/2026")],
                              "id string, pick_date date, booked_at string")
    cls = {r.id: r.initial_status for r in B.classify_bookings(b, "2026-03-04").collect()}
    assert cls == {"a": "cancelled", "b": "active", "c": "pending", "d": None, "e": None}
    fill = {r.id: (r.pick_date, r.filled) for r in B.backfill_pick_date(b).collect()}
    assert fill["d"] == (dt.date(2026, 2, 28), True) and fill["e"] == (None, False)
    assert fill["a"] == (dt.date(2026, 3, 3), False)
