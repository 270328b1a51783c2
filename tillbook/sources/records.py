"""Record-level sources and sinks: JSON requests, older snapshots, ingestion and exports."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.functions.text import json_kind
from tillbook.sources.schemas import COLUMN_DEFAULTS


def ingest_json(lines: DataFrame, fields: dict[str, str], text_col: str = "value") -> DataFrame:
    """Decode JSON request records, keeping absent, null and wrongly typed fields apart.

    For each field in ``fields`` (name -> Spark type) the result has the typed value, and
    ``<field>__state``: ``absent`` when the key is missing, ``null`` when it is JSON null,
    ``invalid`` when the value is of another JSON type (a number sent as text, say) or cannot
    be read, else ``ok``. An invalid value is null. Records that are
    not JSON objects get ``_record_error = 'NOT_AN_OBJECT'``.
    """
    v = F.try_parse_json(F.col(text_col))
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    cols = [F.col(text_col).alias("_raw"),
            F.when(v.isNull() | ~F.coalesce(is_obj, F.lit(False)), F.lit("NOT_AN_OBJECT")).alias("_record_error")]
    keys = F.json_object_keys(F.col(text_col))
    for name, typ in fields.items():
        # Dates and times have no JSON type of their own and arrive as text.
        is_text = json_kind(v, name) == "STRING"
        wants_text = typ.split("(")[0] in ("string", "date", "timestamp", "timestamp_ntz")
        typed = F.when(is_text if wants_text else ~is_text, F.try_variant_get(v, f"$.{name}", typ))
        present = F.array_contains(F.coalesce(keys, F.array().cast("array<string>")), F.lit(name))
        is_null = present & F.is_variant_null(F.try_variant_get(v, f"$.{name}", "variant"))
        state = (F.when(~present, F.lit("absent")).when(is_null, F.lit("null"))
                 .when(typed.isNull(), F.lit("invalid")).otherwise(F.lit("ok")))
        cols += [typed.alias(name), state.alias(f"{name}__state")]
    return lines.select(*cols)


def conform_schema(df: DataFrame, target_columns: list[tuple[str, str]], table: str | None = None) -> DataFrame:
    """Bring an older snapshot to the current column list, adding missing columns.

    ``target_columns`` is the ordered ``(name, type)`` list of the current schema. Missing
    columns get the table's declared default (``COLUMN_DEFAULTS``) or null; existing ones
    are cast to their current type.
    """
    defaults = COLUMN_DEFAULTS.get(table or "", {})
    cols = []
    for name, typ in target_columns:
        if name in df.columns:
            cols.append(F.col(name).cast(typ).alias(name))
        else:
            default = defaults.get(name, (typ, None))[1]
            cols.append(F.lit(default).cast(typ).alias(name))
    return df.select(*cols)


def ingest_records(validated: DataFrame, table_root: str, table: str) -> dict[str, int | str]:
    """Append accepted rows of a validated batch, quarantine the rest.

    Accepted rows (null ``error_code``) whose id is not already stored are appended to
    ``<table_root>/<table>`` partitioned by ``month_key``; rejected rows go to
    ``<table_root>/<table>__quarantine``. Re-running the same batch appends nothing
    twice. Returns the number of appended and quarantined rows.
    """
    spark = validated.sparkSession
    path = f"{table_root.rstrip('/')}/{table}"
    qpath = f"{path}__quarantine"
    accepted = validated.where(F.col("error_code").isNull()).dropDuplicates(["id"])
    rejected = validated.where(F.col("error_code").isNotNull()).dropDuplicates(["id"])
    try:
        stored_ids = spark.read.parquet(path).select("id")
        accepted = accepted.join(stored_ids, "id", "left_anti")
    except Exception as exc:  # the table does not exist yet
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    try:
        seen = spark.read.parquet(qpath).select("id")
        rejected = rejected.join(seen, "id", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    n_ok, n_bad = Observation(), Observation()
    count = F.count(F.lit(1)).alias("n")
    accepted.drop("error_code").observe(n_ok, count).write.mode("append").partitionBy("month_key").parquet(path)
    rejected.observe(n_bad, count).write.mode("append").parquet(qpath)
    return {"appended": n_ok.get["n"], "quarantined": n_bad.get["n"], "path": path}


def export_report(parts: dict[str, DataFrame], root: str, name: str, as_of: str | dt.date | None = None) -> str:
    """Write a report bundle as nested JSON documents under a new version folder.

    Every row of every part becomes one document ``{"part", "as_of", "row": {...}}``
    (nested columns stay nested), written as JSON lines. Nothing is gathered per part, so
    a part of any size is written by all tasks in parallel. Returns the written path.
    """
    docs = None
    for part, df in parts.items():
        doc = df.select(F.to_json(F.struct(F.lit(part).alias("part"),
                                           F.lit(str(as_of) if as_of else None).alias("as_of"),
                                           F.struct(*df.columns).alias("row"))).alias("value"))
        docs = doc if docs is None else docs.unionByName(doc)
    path = f"{root.rstrip('/')}/{name}/v={uuid.uuid4().hex}"
    docs.write.mode("errorifexists").text(path)
    return path
