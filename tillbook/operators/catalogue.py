"""Shop catalogues: console games, cyber services and the rental inventory.

Items share one shape: ``item_id, name, price, minutes, available, date_added`` for games
and services, and ``item_id, title, genre, type, seasons, date_added`` for rentals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.ranking import global_rank


def catalog_listing(items: DataFrame) -> DataFrame:
    """Games and services catalogues, each ranked newest first (ties by larger id)."""
    games = items.select(F.lit("games").alias("catalogue"), "item_id", "name", "price", "minutes",
                         "available", "date_added")
    services = items.select(F.lit("services").alias("catalogue"), "item_id", "name", "price",
                            F.lit(None).cast("int").alias("minutes"),
                            F.lit(None).cast("boolean").alias("available"), "date_added")
    both = games.unionByName(services)
    return global_rank(both, [F.desc_nulls_last("date_added"), F.desc("item_id")],
                       groups=["catalogue"]).drop("date_added")


def _game_order() -> list:
    return [F.desc_nulls_last("available"), F.asc_nulls_last("name"), F.asc("item_id")]


def _service_order() -> list:
    return [F.desc_nulls_last("price"), F.asc_nulls_last("name"), F.asc("item_id")]


def _games(games: DataFrame) -> DataFrame:
    return games.select("item_id", "name", F.col("price").alias("price_per_hour"),
                        F.col("minutes").alias("minutes_per_game"), "available")


def game_price_list(games: DataFrame, k: int | None = None) -> DataFrame:
    """Game price list: available games first, then by name (code-point order).

    With ``k`` only the first ``k`` entries are returned, as a top-k (each task keeps at
    most ``k`` rows) instead of a ranking of the whole catalogue.
    """
    if k is not None:
        return _top(_games(games), _game_order(), k)
    return global_rank(_games(games), _game_order())


def service_price_list(services: DataFrame, k: int | None = None) -> DataFrame:
    """Cyber service price list, most expensive first; with ``k`` only the first ``k``."""
    s = services.select("item_id", "name", "price")
    if k is not None:
        return _top(s, _service_order(), k)
    return global_rank(s, _service_order())


def _top(df: DataFrame, order: list, k: int) -> DataFrame:
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def inventory_listing(items: DataFrame, item_type: str | None = None) -> DataFrame:
    """Rental items, newest first; ``movie`` or ``series`` filters, any other value keeps all."""
    out = items
    if item_type in ("movie", "series"):
        out = out.where(F.col("type") == item_type)
    out = out.select("item_id", "title", "genre", "type", F.col("seasons").cast("int"), "date_added")
    return global_rank(out, [F.desc_nulls_last("date_added"), F.desc("item_id")]).drop("date_added")


def inventory_counts(items: DataFrame) -> DataFrame:
    """Number of movies and of series."""
    return items.agg(F.count_if(F.col("type") == "movie").alias("movies"),
                     F.count_if(F.col("type") == "series").alias("series"))


def toggle_availability(games: DataFrame, toggles: DataFrame) -> DataFrame:
    """Flip each game's availability once per toggle request (``toggles.item_id``).

    An even number of toggles leaves a game as it was, so only the parity of the count
    per game matters; requests for unknown games are reported with ``NOT_FOUND``.
    """
    counts = toggles.groupBy("item_id").agg(F.count(F.lit(1)).alias("toggles"))
    j = games.join(counts, "item_id", "full")
    odd = (F.coalesce(F.col("toggles"), F.lit(0)) % 2) == 1
    return j.select(
        "item_id", "name",
        F.col("available").alias("available_before"),
        F.when(odd, ~F.col("available")).otherwise(F.col("available")).alias("available"),
        F.coalesce(F.col("toggles"), F.lit(0)).alias("toggles"),
        F.when(F.col("name").isNull() & F.col("available").isNull(), F.lit("NOT_FOUND")).alias("error_code"))
