"""Batch quality gates.

Each gate returns every input row with a nullable ``error_code``; the first failing check
wins, in the order documented on the gate. Accepted rows have a null code, and callers
split accepted from quarantined rows with one filter. All checks are plain column
expressions, evaluated in one projection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import day_key, month_key
from tillbook.functions.text import is_missing_text, utrim

# Allowed values per ledger, matched exactly (case and spaces matter).
INCOME_CATEGORIES = ("PS Gaming", "Cyber Services", "Movie Rentals", "other")
EXPENSE_CATEGORIES = ("Stock Purchase", "Electricity", "Internet", "Rent", "Salary", "Equipment",
                      "Maintenance", "Other")
CONTRIBUTION_TYPES = ("weekly_group", "cooperative_bank", "caritas_bank", "custom")
PAYMENT_METHODS = ("Cash", "M-Pesa", "Card", "Bank Transfer")

# Per ledger: the column checked against a list, its allowed values and the error code.
LEDGER_RULES = {
    "income": ("category", INCOME_CATEGORIES, "INVALID_CATEGORY"),
    "expenses": ("category", EXPENSE_CATEGORIES, "INVALID_CATEGORY"),
    "contributions": ("type", CONTRIBUTION_TYPES, "INVALID_TYPE"),
}


def _missing(c: str) -> Column:
    return is_missing_text(F.col(c))


def ledger_error(ledger: str) -> Column:
    """The ordered checks of a ledger entry as one ``error_code`` expression.

    Recorder missing -> ``UNAUTHORIZED``; amount null or 0, or the label, payment method or
    date missing -> ``MISSING_FIELDS``; amount < 0 -> ``INVALID_AMOUNT``; label not allowed
    -> ``INVALID_CATEGORY`` / ``INVALID_TYPE``; method not allowed ->
    ``INVALID_PAYMENT_METHOD``; date prefix not a calendar day -> ``INVALID_DATE``.
    """
    label, allowed, code = LEDGER_RULES[ledger]
    amount = F.col("amount")
    return (F.when(_missing("recorded_by"), F.lit("UNAUTHORIZED"))
            .when(amount.isNull() | (amount == 0) | _missing(label) | _missing("payment_method")
                  | _missing("date"), F.lit("MISSING_FIELDS"))
            .when(amount < 0, F.lit("INVALID_AMOUNT"))
            .when(~F.col(label).isin(*allowed), F.lit(code))
            .when(~F.col("payment_method").isin(*PAYMENT_METHODS), F.lit("INVALID_PAYMENT_METHOD"))
            .when(day_key("date").isNull(), F.lit("INVALID_DATE")))


def validate_ledger(df: DataFrame, ledger: str) -> DataFrame:
    """Every input column unchanged plus ``error_code``, ``date_key`` and ``month_key``."""
    dk = day_key("date")
    return df.select("*", ledger_error(ledger).alias("error_code"), dk.alias("date_key"),
                     month_key(dk).alias("month_key"))


# --------------------------------------------------------------------------- catalogues


def validate_inventory(items: DataFrame) -> DataFrame:
    """Rental items: title, genre, year and type required; type known; series seasons >= 1."""
    miss = _missing("title") | _missing("genre") | _missing("year") | _missing("type")
    error = (F.when(miss, F.lit("MISSING_FIELDS"))
             .when(~F.col("type").isin("movie", "series"), F.lit("INVALID_TYPE"))
             .when((F.col("type") == "series") & F.col("seasons").isNotNull() & (F.col("seasons") < 1),
                   F.lit("INVALID_SEASONS")))
    return items.select("item_id", error.alias("error_code"), utrim("title").alias("title"),
                        utrim("genre").alias("genre"),
                        F.when(F.col("type") == "series", F.col("seasons")).cast("int").alias("seasons"))


def validate_games(games: DataFrame) -> DataFrame:
    """Games: name, price and minutes present (0 counts); both must be positive."""
    error = (F.when(_missing("name") | F.col("price_per_hour").isNull() | F.col("minutes_per_game").isNull(),
                    F.lit("MISSING_FIELDS"))
             .when(F.col("price_per_hour") <= 0, F.lit("INVALID_PRICE"))
             .when(F.col("minutes_per_game") <= 0, F.lit("INVALID_MINS")))
    return games.select("item_id", error.alias("error_code"), F.lit("PS5").alias("platform"),
                        F.lit(True).alias("available"))


def validate_services(services: DataFrame) -> DataFrame:
    """Cyber services: name and price present (0 counts); price must be positive."""
    error = (F.when(_missing("name") | F.col("price").isNull(), F.lit("MISSING_FIELDS"))
             .when(F.col("price") <= 0, F.lit("INVALID_PRICE")))
    return services.select("item_id", error.alias("error_code"), utrim("name").alias("name"))


# --------------------------------------------------------------------------- sessions


def _zero_or_null(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == 0)


def validate_console_sessions(requests: DataFrame) -> DataFrame:
    """Console requests: customer, game, game count, amount and minutes; positive amount."""
    error = (F.when(_missing("customer_name") | _missing("game_name") | _zero_or_null("num_games")
                    | _zero_or_null("amount") | _zero_or_null("total_minutes"), F.lit("MISSING_FIELDS"))
             .when(F.col("amount") < 0, F.lit("INVALID_AMOUNT")))
    return requests.select("id", error.alias("error_code"))


def validate_pc_sessions(requests: DataFrame) -> DataFrame:
    """Computer requests: customer, computer number and amount; positive amount; number >= 1."""
    error = (F.when(_missing("customer_name") | _zero_or_null("computer_number") | _zero_or_null("amount"),
                    F.lit("MISSING_FIELDS"))
             .when(F.col("amount") < 0, F.lit("INVALID_AMOUNT"))
             .when(F.col("computer_number") < 1, F.lit("INVALID_COMPUTER_NUMBER")))
    return requests.select("id", error.alias("error_code"))


# --------------------------------------------------------------------------- users


def validate_users(users: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Staff registrations in ``created_at`` order: required fields, first username wins.

    A registration is rejected as ``USERNAME_TAKEN`` when an earlier *accepted*
    registration has the same username. Since only complete registrations are accepted,
    that is the first complete registration per username, found with a window per
    username (no global ordering needed). With ``existing``, usernames already stored
    there are taken as well.
    """
    miss = _missing("username") | _missing("mobile")
    first_ok = F.min(F.when(~miss, F.struct(F.col("created_at").isNull().alias("n1"), "created_at",
                                            F.col("id").isNull().alias("n2"), "id"))).over(
        Window.partitionBy("username"))
    me = F.struct(F.col("created_at").isNull().alias("n1"), "created_at",
                  F.col("id").isNull().alias("n2"), "id")
    taken = F.lit(False)
    if existing is not None:
        stored = existing.select(F.col("username").alias("_taken")).distinct().withColumn("_is_taken", F.lit(True))
        users = users.join(stored, F.col("username") == F.col("_taken"), "left")
        taken = F.coalesce(F.col("_is_taken"), F.lit(False))
    error = (F.when(miss, F.lit("MISSING_FIELDS"))
             .when(taken | (first_ok.isNotNull() & (me != first_ok)), F.lit("USERNAME_TAKEN")))
    role = F.when(_missing("role"), F.lit("user")).otherwise(F.col("role"))
    return users.select("id", error.alias("error_code"), role.alias("role"))


# --------------------------------------------------------------------------- constraints


def check_constraints(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """Key, not-null, positive-amount and foreign-key violations of the ledger tables.

    One row per (table, check, row id); ``n_rows`` is the number of copies behind a
    duplicate id and 1 otherwise. Every table is read once: its rows meet the user ids in
    one join and are then grouped by id, which settles all checks together.
    """
    columns = ["id", "amount", "date", "payment_method", "recorded_by"]
    rows = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), *columns) for name, df in tables.items()])
    known = users.select(F.col("id").alias("recorded_by"), F.lit(True).alias("_known")).distinct()
    violated = {
        "NULL_AMOUNT": F.col("amount").isNull(),
        "NULL_DATE": F.col("date").isNull(),
        "NULL_METHOD": F.col("payment_method").isNull(),
        "NULL_RECORDER": F.col("recorded_by").isNull(),
        "NON_POSITIVE_AMOUNT": F.coalesce(F.col("amount") <= 0, F.lit(False)),
        "UNKNOWN_RECORDER": F.col("recorded_by").isNotNull() & F.col("_known").isNull(),
    }
    by_id = rows.join(known, "recorded_by", "left").groupBy("table_name", F.col("id").alias("row_id")).agg(
        F.count("*").alias("copies"), *[F.bool_or(v).alias(check) for check, v in violated.items()])
    one = F.lit(1).cast("bigint")
    found = F.array(F.when(F.col("copies") > 1, F.struct(F.lit("DUPLICATE_ID").alias("check_name"), F.col("copies").alias("n_rows"))),
                    *[F.when(F.col(check), F.struct(F.lit(check).alias("check_name"), one.alias("n_rows"))) for check in violated])
    return by_id.select("table_name", "row_id", F.inline(F.array_compact(found))).select("table_name", "check_name", "row_id", "n_rows")
