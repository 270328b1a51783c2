"""Sources and sinks: JSON export, versioned writes and partition sizing."""

import json
import tempfile

from tillbook.session import scale_conf
from tillbook.sources import current_version, read_current, write_version
from tillbook.sources.records import export_report


def test_export_writes_one_document_per_row(spark):
    kpis = spark.createDataFrame([("today", 1), ("week", 2)], "period string, income int")
    nested = spark.createDataFrame([(1, [("a", 2)])], "k int, items array<struct<n:string,v:int>>")
    root = tempfile.mkdtemp(prefix="tillbook-export-")
    path = export_report({"kpis": kpis, "nested": nested}, root, "dashboard", "2025-06-18")
    docs = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert sorted((d["part"], json.dumps(d["row"], sort_keys=True)) for d in docs) == [
        ("kpis", '{"income": 1, "period": "today"}'), ("kpis", '{"income": 2, "period": "week"}'),
        ("nested", '{"items": [{"n": "a", "v": 2}], "k": 1}')]
    assert {d["as_of"] for d in docs} == {"2025-06-18"}
    second = export_report({"kpis": kpis}, root, "dashboard", "2025-06-18")
    assert second != path


def test_versions_are_published_after_writing(spark):
    root = tempfile.mkdtemp(prefix="tillbook-versions-")
    assert read_current(spark, root, "t") is None
    first = write_version(spark.range(3), root, "t")
    assert current_version(spark, root, "t") == first
    second = write_version(spark.range(5), root, "t")
    assert current_version(spark, root, "t") == second
    assert spark.read.parquet(first).count() == 3
    assert read_current(spark, root, "t").count() == 5


def test_scale_conf_sizes_partitions():
    small = scale_conf(1 << 30, executor_cores_total=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scale_conf(100 << 40, executor_cores_total=16_000)
    assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert big["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
