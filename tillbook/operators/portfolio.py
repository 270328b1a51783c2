"""Property portfolio: occupancy, vacancies, the unit-type registry and building rent cards.

A *rent card* lists, per building, the unit types it offers with their monthly rent and
maximum number of units: ``id, building_id, unit_type_id, monthly_rent, max_units,
created_at``. The unit-type registry is ``id, name, created_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.dates import to_instant_lit
from tillbook.functions.money import MONEY
from tillbook.functions.text import utrim
from tillbook.operators.ranking import global_rank


def building_occupancy(buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Per building: total and occupied units, vacancy percentage, wifi and penalty rate.

    Units are counted per building first (one row per building leaves the map side), then
    joined to the buildings, so units of unknown buildings drop out at the join.
    """
    counts = units.groupBy("building_id").agg(
        F.count(F.lit(1)).alias("total_units"),
        F.count_if(F.coalesce(F.col("is_occupied"), F.lit(False))).alias("occupied_units"))
    j = buildings.join(counts, buildings["id"] == counts["building_id"], "left")
    total = F.coalesce(F.col("total_units"), F.lit(0))
    occ = F.coalesce(F.col("occupied_units"), F.lit(0))
    pct = F.when(total == 0, F.lit(0)).otherwise(
        F.round((total - occ).cast("decimal(20,0)") * 100 / total, 1))
    return j.select(F.col("id").alias("building_id"), "name", total.cast("bigint").alias("total_units"),
                    occ.cast("bigint").alias("occupied_units"), pct.cast("decimal(5,1)").alias("vacancy_pct"),
                    "wifi_installed",
                    F.coalesce(F.col("penalty_percentage"), F.lit(0)).cast("decimal(9,4)").alias("penalty_rate"))


def vacancies_by_type(buildings: DataFrame, units: DataFrame) -> DataFrame:
    """Vacant units per known building and exact unit type."""
    known = buildings.select(F.col("id").alias("building_id"))
    return (units.where((F.col("is_occupied") == F.lit(False)) & F.col("unit_type").isNotNull())
            .join(known, "building_id", "left_semi")
            .groupBy("building_id", "unit_type").agg(F.count(F.lit(1)).alias("vacant_units")))


def register_unit_types(names: DataFrame, registry: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Add requested type names (column ``name``) to the registry.

    Names are trimmed of Unicode white space; blank names are rejected as
    ``MISSING_NAME`` and names already registered (exact match) as ``DUPLICATE``.
    Returns (registry listing with ``n_requests`` and ``rank``, request outcomes).
    """
    req = names.select(F.col("name").alias("raw"), utrim("name").alias("name"))
    ok = req.where(F.col("name").isNotNull() & (F.col("name") != ""))
    counts = ok.groupBy("name").agg(F.count(F.lit(1)).alias("n_requests"))
    if registry is not None:
        old = registry.select("name").distinct().withColumn("_old", F.lit(True))
        listed = counts.join(old, "name", "full").select(
            "name", F.coalesce(F.col("n_requests"), F.lit(0)).alias("n_requests"))
    else:
        old = None
        listed = counts
    ranked = global_rank(listed, [F.asc("name")])
    outcome = req.select(
        "raw", "name",
        F.when(F.col("name").isNull() | (F.col("name") == ""), F.lit("MISSING_NAME")).alias("error_code"))
    if old is not None:
        outcome = (outcome.join(old, "name", "left")
                   .withColumn("error_code", F.coalesce(F.col("error_code"),
                                                        F.when(F.col("_old"), F.lit("DUPLICATE"))))
                   .drop("_old"))
    return ranked, outcome


def registry_from_names(listing: DataFrame) -> DataFrame:
    """Registry rows (``id, name``) for a listing of names, with ids derived from the name."""
    return listing.select(F.sha2(F.concat(F.lit("unit-type|"), F.col("name")), 256).alias("id"), "name")


def buildings_with_unit_types(buildings: DataFrame, rent_card: DataFrame, unit_types: DataFrame) -> DataFrame:
    """Every building with its nested rent card, newest entry first; empty when it has none."""
    entries = (rent_card.join(unit_types.select(F.col("id").alias("unit_type_id"), F.col("name").alias("type_name")),
                              "unit_type_id", "inner")
               .groupBy("building_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("created_at"), F.col("id").alias("entry_id"), "unit_type_id", "type_name",
                   "monthly_rent", "max_units")), asc=False).alias("unit_types")))
    j = buildings.join(entries, buildings["id"] == entries["building_id"], "left")
    empty = F.array().cast(entries.schema["unit_types"].dataType)
    return j.select(F.col("id").alias("building_id"), "name", "type", "city", "wifi_installed",
                    F.coalesce(F.col("unit_types"), empty).alias("unit_types"))


def building_detail(buildings: DataFrame, rent_card: DataFrame, unit_types: DataFrame, keys: DataFrame) -> DataFrame:
    """Chosen buildings (``keys.id``) with rent-card entries ordered by type name.

    Entries whose type is missing from the registry are kept with a null name.
    """
    chosen = buildings.join(keys.select("id").distinct(), "id", "left_semi")
    entries = (rent_card.join(unit_types.select(F.col("id").alias("unit_type_id"), F.col("name").alias("type_name")),
                              "unit_type_id", "left")
               .groupBy("building_id")
               .agg(F.array_sort(F.collect_list(F.struct(
                   F.col("type_name"), F.col("id").alias("entry_id"), "unit_type_id", "monthly_rent",
                   "max_units"))).alias("entries")))
    j = chosen.join(entries, chosen["id"] == entries["building_id"], "left")
    empty = F.array().cast(entries.schema["entries"].dataType)
    return j.select(F.col("id").alias("building_id"), "name", F.coalesce(F.col("entries"), empty).alias("entries"))


def attach_unit_types(rent_card: DataFrame, unit_types: DataFrame, requests: DataFrame,
                      created_at: str | dt.datetime) -> dict[str, DataFrame]:
    """Attach unit types to buildings by type name, creating missing types.

    ``requests``: ``building_id, type_name, monthly_rent, max_units, seq``. A missing name or
    rent (0 is allowed) is ``MISSING_FIELDS``; such a request creates no type. A request for
    a (building, type) pair that has an entry, or that a complete earlier request of the
    batch asks for, is a ``DUPLICATE_ENTRY``. New entries are stamped ``created_at``.
    Returns the new registry, the new rent card and the outcomes.
    """
    complete = F.coalesce(F.col("type_name") != "", F.lit(False)) & F.col("monthly_rent").isNotNull()
    req = requests.withColumn("type_name", utrim("type_name")).withColumn("_complete", complete)
    new_types = (req.where("_complete").select(F.col("type_name").alias("name")).distinct()
                 .join(unit_types.select("name"), "name", "left_anti"))
    registry = unit_types.select("id", "name").unionByName(registry_from_names(new_types))
    typed = req.join(registry.select(F.col("id").alias("unit_type_id"), F.col("name").alias("type_name")),
                     "type_name", "left")
    existing = rent_card.select("building_id", "unit_type_id").distinct().withColumn("_exists", F.lit(True))
    w = Window.partitionBy("building_id", "unit_type_id", "_complete").orderBy("seq")
    checked = (typed.join(existing, ["building_id", "unit_type_id"], "left")
               .withColumn("_n", F.row_number().over(w)))
    err = (F.when(~F.col("_complete"), F.lit("MISSING_FIELDS"))
           .when(F.col("_exists") | (F.col("_n") > 1), F.lit("DUPLICATE_ENTRY")))
    outcomes = checked.select("building_id", "type_name", "unit_type_id", "seq", err.alias("error_code"),
                              "monthly_rent", "max_units")
    added = outcomes.where(F.col("error_code").isNull()).select(
        F.sha2(F.concat_ws("|", F.col("building_id"), F.col("unit_type_id")), 256).alias("id"),
        "building_id", "unit_type_id", F.col("monthly_rent").cast(MONEY), F.col("max_units").cast("int"),
        to_instant_lit(created_at).alias("created_at"))
    card = rent_card.select("id", "building_id", "unit_type_id", F.col("monthly_rent").cast(MONEY),
                            F.col("max_units").cast("int"), "created_at").unionByName(added)
    return {"unit_types": registry, "rent_card": card, "outcomes": outcomes}


def reassign_unit_types(rent_card: DataFrame, patches: DataFrame) -> dict[str, DataFrame]:
    """Change entries' type and rent (``patches``: ``id, unit_type_id, monthly_rent``, one per entry).

    A patch is rejected as ``TYPE_TAKEN`` when another entry of the building has the new type
    before the batch, or when several patches ask for it and another has the smaller id. An
    unknown entry is ``NOT_FOUND``.
    """
    wanted = patches.select("id", F.col("unit_type_id").alias("_new_type"), F.col("monthly_rent").alias("_new_rent"))
    j = wanted.join(rent_card.select("id", "building_id", "unit_type_id"), "id", "left")
    holders = rent_card.groupBy("building_id", F.col("unit_type_id").alias("_new_type")).agg(
        F.min("id").alias("_first"), F.max("id").alias("_last"))
    held = F.coalesce((F.col("_first") != F.col("id")) | (F.col("_last") != F.col("id")), F.lit(False))
    checked = j.join(holders, ["building_id", "_new_type"], "left").withColumn("_held", held)
    turn = F.row_number().over(Window.partitionBy("building_id", "_new_type", "_held").orderBy("id"))
    taken = F.col("_new_type").isNotNull() & (F.col("_held") | (F.col("_turn") > 1))
    err = F.when(F.col("building_id").isNull(), F.lit("NOT_FOUND")).when(taken, F.lit("TYPE_TAKEN"))
    checked = checked.withColumn("_turn", turn).withColumn("error_code", err)
    ok = checked.where(F.col("error_code").isNull()).select("id", "_new_type", "_new_rent")
    card = (rent_card.join(ok, "id", "left")
            .select("id", "building_id", F.coalesce("_new_type", "unit_type_id").alias("unit_type_id"),
                    F.coalesce("_new_rent", "monthly_rent").cast(MONEY).alias("monthly_rent"), "max_units", "created_at"))
    return {"rent_card": card, "outcomes": checked.select("id", "error_code")}


def remove_unit_types(rent_card: DataFrame, unit_types: DataFrame, units: DataFrame,
                      keys: DataFrame) -> dict[str, DataFrame]:
    """Delete rent-card entries (``keys.id``) unless units of that building and type exist.

    Entries in use are refused with ``UNITS_IN_USE`` and the number of such units.
    """
    names = unit_types.select(F.col("id").alias("unit_type_id"), F.col("name").alias("_tname"))
    usage = (units.withColumn("_tname", utrim("unit_type")).groupBy("building_id", "_tname")
             .agg(F.count(F.lit(1)).alias("units_in_use")))
    chosen = rent_card.join(keys.select("id").distinct(), "id", "inner").join(names, "unit_type_id", "left")
    checked = chosen.join(usage, ["building_id", "_tname"], "left")
    n = F.coalesce(F.col("units_in_use"), F.lit(0))
    outcomes = checked.select("id", "building_id", "unit_type_id", n.alias("units_in_use"),
                              F.when(n > 0, F.lit("UNITS_IN_USE")).alias("error_code"))
    removed = outcomes.where(F.col("error_code").isNull()).select("id")
    missing = (keys.select("id").distinct().join(rent_card.select("id"), "id", "left_anti")
               .select("id", F.lit(None).cast("string").alias("building_id"),
                       F.lit(None).cast("string").alias("unit_type_id"), F.lit(0).cast("bigint").alias("units_in_use"),
                       F.lit("NOT_FOUND").alias("error_code")))
    return {"rent_card": rent_card.join(removed, "id", "left_anti"), "outcomes": outcomes.unionByName(missing)}


def property_context(buildings: DataFrame, units: DataFrame, tenants: DataFrame, monthly: DataFrame,
                     rent_card: DataFrame) -> DataFrame:
    """One nested profile per building: occupancy, vacancies by type, rent card and arrears.

    ``rent_card`` has ``building_id, unit_type, monthly_rent, max_units``.

    Each child is aggregated to one row per building before it is joined, so the joins
    are one-to-one on the building id.
    """
    occ = building_occupancy(buildings, units)
    vac = (vacancies_by_type(buildings, units).groupBy("building_id")
           .agg(F.sort_array(F.collect_list(F.struct("unit_type", "vacant_units"))).alias("vacancies")))
    tmap = buildings.select(F.col("id").alias("building_id"), F.col("name").alias("building_name"))
    owing = (monthly.where(F.col("balance_due") > 0).groupBy("tenant_id")
             .agg(F.sum("balance_due").alias("_owed")))
    act = (tenants.where(F.col("status") == "active")
           .join(owing, tenants["id"] == owing["tenant_id"], "left")
           .groupBy("building_name")
           .agg(F.count(F.lit(1)).alias("active_tenants"),
                F.count(F.col("_owed")).alias("tenants_in_arrears"),
                F.coalesce(F.sum("_owed"), F.lit(0)).cast("decimal(28,2)").alias("arrears"),
                F.min("monthly_rent").alias("min_rent"), F.max("monthly_rent").alias("max_rent")))
    out = (occ.join(vac, "building_id", "left").join(tmap, "building_id", "left")
           .join(act, "building_name", "left"))
    card = rent_card.groupBy("building_id").agg(
        F.sort_array(F.collect_list(F.struct("unit_type", "monthly_rent", "max_units"))).alias("rent_card"))
    empty_card = F.array().cast(card.schema["rent_card"].dataType)
    return out.join(card, "building_id", "left").select(
        "building_id", "name", "total_units", "occupied_units", "vacancy_pct", "wifi_installed", "penalty_rate",
        F.coalesce(F.col("vacancies"), F.array().cast("array<struct<unit_type:string,vacant_units:bigint>>"))
        .alias("vacancies"),
        F.coalesce(F.col("active_tenants"), F.lit(0)).alias("active_tenants"),
        F.coalesce(F.col("tenants_in_arrears"), F.lit(0)).alias("tenants_in_arrears"),
        F.coalesce(F.col("arrears"), F.lit(0)).cast("decimal(28,2)").alias("arrears"), "min_rent", "max_rent",
        F.coalesce("rent_card", empty_card).alias("rent_card"))


def with_portfolio_counts(profiles: DataFrame) -> DataFrame:
    """The building profiles and one more row, without a building, that holds the portfolio's totals."""
    total, vacant = F.sum("total_units"), F.sum("total_units") - F.sum("occupied_units")
    totals = profiles.agg(
        F.lit("portfolio").alias("name"), F.count(F.lit(1)).alias("buildings"),
        F.round(F.when(total > 0, vacant * 100 / total).otherwise(0), 1).cast(profiles.schema["vacancy_pct"].dataType).alias("vacancy_pct"),
        *[F.sum(c).cast(profiles.schema[c].dataType).alias(c)
          for c in ("total_units", "occupied_units", "active_tenants", "tenants_in_arrears", "arrears")],
        F.min("min_rent").alias("min_rent"), F.max("max_rent").alias("max_rent"))
    return profiles.withColumn("buildings", F.lit(1).cast("bigint")).unionByName(totals, allowMissingColumns=True)
