"""Change batches and record sources, on small rows built here (values are made up)."""

import decimal

from pyspark.sql import functions as F

from tillbook.operators import catalogue, changes, debts
from tillbook.sources.records import conform_schema, ingest_json

D = decimal.Decimal
LEDGER = ("id string, amount decimal(18,2), category string, description string, payment_method string, "
          "recorded_by string, date string, created_at timestamp")


def test_patches_keep_absent_null_and_invalid_apart(spark):
    inc = spark.createDataFrame([
        ("a", D("10"), "ps gaming", "note", "Cash", "u", "2025-01-01", None),
        ("b", D("20"), "other", "keep", "Cash", "u", "2025-01-02", None),
        ("c", D("30"), "other", "keep", "Cash", "u", "2025-01-03", None)], LEDGER)
    patches = spark.createDataFrame([
        ("a", 1, '{"category": "PS Gaming"}'), ("a", 2, '{"description": null}'),
        ("b", 1, '{"amount": -5, "description": "bad"}'), ("c", 1, "{}"),
        ("zz", 1, '{"amount": 1}'), ("c", 2, '{"payment_method": "M-Pesa", "amount": 31.5}'),
        ("c", 3, '{"amount": "5"}')],
        "id string, seq bigint, body string")
    new, out = changes.apply_patches("income", inc, patches)
    outcome = {(r.id, r.seq): r.outcome for r in out.collect()}
    assert outcome == {("a", 1): "applied", ("a", 2): "applied", ("b", 1): "INVALID_FIELD",
                       ("c", 1): "NO_FIELDS", ("zz", 1): "NOT_FOUND", ("c", 2): "applied",
                       ("c", 3): "INVALID_FIELD"}
    rows = {r.id: r for r in new.collect()}
    assert rows["a"].category == "PS Gaming" and rows["a"].description is None
    assert rows["b"].amount == D("20") and rows["b"].description == "keep"
    assert rows["c"].payment_method == "M-Pesa" and rows["c"].amount == D("31.50")
    assert new.count() == 3


def test_user_patches_ignore_empty_values(spark):
    users = spark.createDataFrame([("u1", "ann", "0700", "user", "active")],
                                  "id string, username string, mobile string, role string, status string")
    p = spark.createDataFrame([("u1", 1, '{"role": "", "mobile": "+254700"}')], "id string, seq bigint, body string")
    new, out = changes.apply_patches("app_users", users, p)
    r = new.collect()[0]
    assert (r.role, r.mobile) == ("user", "+254700")
    assert out.collect()[0].outcome == "applied"


def test_debt_edits_rules(spark):
    d = spark.createDataFrame([
        ("p", " Ann ", D("100"), D("0"), "PS Gaming", "pending"),
        ("q", "Bob", D("100"), D("50"), "PS Gaming", "partial"),
        ("r", "Cy", D("100"), D("0"), "PS Gaming", "defaulted")],
        "id string, customer_name string, amount decimal(18,2), amount_settled decimal(18,2), "
        "income_category string, status string").withColumn(
        "customer_phone", F.lit(None).cast("string")).withColumn("description", F.lit(None).cast("string"))
    e = spark.createDataFrame([
        ("p", 1, "\tAnna ", None, D("120"), None, None), ("q", 1, None, None, D("90"), None, None),
        ("r", 1, "Cyrus", None, None, None, None)],
        "id string, seq bigint, customer_name string, customer_phone string, amount decimal(18,2), "
        "income_category string, description string")
    out, new = debts.edit_debts(d, e)
    assert {r.id: r.outcome for r in out.collect()} == {"p": "applied", "q": "AMOUNT_LOCKED", "r": "DEBT_LOCKED"}
    rows = {r.id: r for r in new.collect()}
    assert (rows["p"].customer_name, rows["p"].amount) == ("Anna", D("120"))
    assert rows["q"].amount == D("100") and rows["r"].customer_name == "Cy"


def test_marks_toggles_and_user_deletes(spark):
    c = spark.createDataFrame([("c1", "pending", "2025-01-01"), ("c2", "paid", "2025-01-02")],
                              "id string, status string, date string")
    marks = spark.createDataFrame([("c1", "2025-02-01"), ("c2", None), ("c1", None), ("c9", None)],
                                  "id string, new_date string")
    new, out = changes.mark_contributions_paid(c, marks)
    assert sorted((r.id, r.outcome) for r in out.collect()) == [
        ("c1", "ALREADY_PAID"), ("c1", "MARKED"), ("c2", "ALREADY_PAID"), ("c9", "NOT_FOUND")]
    assert {r.id: (r.status, r.date) for r in new.collect()} == {"c1": ("paid", "2025-02-01"),
                                                                 "c2": ("paid", "2025-01-02")}
    games = spark.createDataFrame([(1, "a", True), (2, "b", True)], "item_id bigint, name string, available boolean")
    toggles = spark.createDataFrame([(1,), (1,), (2,), (3,)], "item_id bigint")
    t = {r.item_id: (r.available, r.error_code) for r in catalogue.toggle_availability(games, toggles).collect()}
    assert t == {1: (True, None), 2: (False, None), 3: (None, "NOT_FOUND")}
    users = spark.createDataFrame([("u1",), ("u2",)], "id string")
    ledger = spark.createDataFrame([("x", "u1"), ("y", "u1")], "id string, recorded_by string")
    tokens = spark.createDataFrame([(1, "u1"), (2, "u2")], "token_id bigint, user_id string")
    res = changes.delete_users(users, users, [ledger], tokens)
    assert {r.id: (r.outcome, r.refs) for r in res["outcomes"].collect()} == {"u1": ("IN_USE", 2),
                                                                             "u2": ("DELETED", 0)}
    assert [r.id for r in res["users"].collect()] == ["u1"]
    assert [r.token_id for r in res["tokens"].collect()] == [1]


def test_json_records_keep_states_apart(spark):
    lines = spark.createDataFrame([('{"amount": 5, "category": "other"}',), ('{"amount": null}',),
                                   ('{"amount": "12.50"}',), ('{"category": 7}',), ("not json",), ("[1, 2]",)], "value string")
    got = [(r.amount, r.amount__state, r.category__state, r._record_error)
           for r in ingest_json(lines, {"amount": "decimal(18,2)", "category": "string"}).collect()]
    assert got == [(D("5.00"), "ok", "ok", None), (None, "null", "absent", None), (None, "invalid", "absent", None),
                   (None, "absent", "invalid", None),
                   (None, "absent", "absent", "NOT_AN_OBJECT"), (None, "absent", "absent", "NOT_AN_OBJECT")]


def test_conform_adds_missing_columns(spark):
    old = spark.createDataFrame([("b1", "2025-01-01T10:00:00+03:00")], "id string, booked_at string")
    out = conform_schema(old, [("id", "string"), ("booked_at", "string"), ("pick_date", "date"),
                               ("amount", "decimal(18,2)")], "movie_bookings")
    assert out.columns == ["id", "booked_at", "pick_date", "amount"]
    assert out.collect()[0].pick_date is None


def test_catalogue_patches(spark):
    items = spark.createDataFrame([("m1", "Old", "Drama", "2001", "series", 3)],
                                  "id string, title string, genre string, year string, type string, seasons int")
    p = spark.createDataFrame([("m1", 1, '{"seasons": "0", "type": "movie"}'), ("m1", 2, '{"title": ""}')],
                              "id string, seq bigint, body string")
    new, out = changes.apply_patches("movies_inventory", items, p)
    assert {r.seq: r.outcome for r in out.collect()} == {1: "applied", 2: "INVALID_FIELD"}
    r = new.collect()[0]
    assert (r.title, r.type, r.seasons) == ("Old", "series", None)
    games = spark.createDataFrame([("g1", "Race", "PS5", D("300"), 15, True)],
                                  "id string, name string, platform string, price_per_hour decimal(18,2), "
                                  "minutes_per_game int, available boolean")
    gp = spark.createDataFrame([("g1", 1, '{"price_per_hour": "-1"}')], "id string, seq bigint, body string")
    new_g, out_g = changes.apply_patches("ps_games", games, gp)
    assert out_g.collect()[0].outcome == "applied" and new_g.collect()[0].price_per_hour == D("-1.00")


def test_debt_edits_add_up(spark):
    """Edits of different fields all count; an unknown debt and a stray category have outcomes too."""
    d = spark.createDataFrame([("p", "Ann", "1", "Cash", "2025-01-01", "PS Gaming", "pending"), ("s", "Sue", "2", "Cash", "2025-01-01", "other", "partial")],
                              "id string, customer_name string, customer_phone string, payment_method string, date string, income_category string, status string")
    e = spark.createDataFrame([("p", 1, "Anna", None, None, None, None), ("p", 2, None, "0700", "Card", "2025-02-02", None), ("s", 1, "Susan", None, None, None, None),
                               ("s", 2, None, None, None, None, "PS Gaming"), ("s", 3, None, "9", None, None, None), ("zz", 1, "Z", None, None, None, None)],
                              "id string, seq bigint, customer_name string, customer_phone string, payment_method string, date string, income_category string")
    out, new = debts.edit_debts(d, e)
    assert {(r.id, r.seq): r.outcome for r in out.collect()} == {
        ("p", 1): "applied", ("p", 2): "applied", ("s", 1): "INVALID_CATEGORY", ("s", 2): "applied", ("s", 3): "applied", ("zz", 1): "NOT_FOUND"}
    assert sorted(tuple(r) for r in new.collect()) == [
        ("p", "Anna", "0700", "Card", "2025-02-02", "PS Gaming", "pending"), ("s", "Sue", "9", "Cash", "2025-01-01", "PS Gaming", "partial")]


def test_later_status_change_supersedes(spark):
    users = spark.createDataFrame([("u", "active"), ("v", "active")], "id string, status string")
    asked = spark.createDataFrame([("u", 1, "suspended"), ("u", 2, "active"), ("u", 3, "gone"), ("v", 1, "suspended"), ("w", 1, "active")],
                                  "id string, seq bigint, status string")
    new, out = changes.set_status(users, asked, changes.STATUS_RULES["app_users"])
    rows = {(r.id, r.seq): (r.outcome, r.row_after) for r in changes.with_rows(out, new).collect()}
    assert rows == {("u", 1): ("SUPERSEDED", '{"id":"u","status":"active"}'), ("u", 2): ("applied", '{"id":"u","status":"active"}'),
                    ("u", 3): ("INVALID_STATUS", '{"id":"u","status":"active"}'), ("v", 1): ("applied", '{"id":"v","status":"suspended"}'),
                    ("w", 1): ("NOT_FOUND", None)}


def test_conform_fills_declared_defaults(spark):
    old = spark.createDataFrame([("g", "Race")], "id string, name string")
    assert conform_schema(old, [("id", "string"), ("name", "string"), ("minutes_per_game", "int")], "ps_games").first().minutes_per_game == 15
