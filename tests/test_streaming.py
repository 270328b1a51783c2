"""Streaming forms: arrival in several files, a stop and a restart, equal to the batch jobs."""

import os
import tempfile
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.conftest import rows_of, sf_dir
from tillbook.operators import  ledger
from tillbook.plans import jobs
from tillbook.sources import read_table
from tillbook.streaming import earnings


def _split(table: pa.Table, parts: int) -> list[pa.Table]:
    n = table.num_rows
    step = max(1, -(-n // parts))
    return [table.slice(i, step) for i in range(0, n, step)]


def _drop(folder: str, name: str, tables: list[pa.Table], start: int = 0) -> None:
    for i, t in enumerate(tables):
        pq.write_table(t, os.path.join(folder, f"{name}_{start + i:03d}.parquet"))


def test_daily_earnings_stream_restart(spark):
    run = uuid.uuid4().hex
    src = sf_dir()
    folder = tempfile.mkdtemp(prefix="stream-earn-")
    inc = _split(pq.read_table(f"{src}/income.parquet"), 4)
    exp = _split(pq.read_table(f"{src}/expenses.parquet"), 3)
    _drop(folder, "income", inc[:2])
    _drop(folder, "expenses", exp[:1])
    earnings.run_stream_daily_earnings(spark, folder, run=run, max_files_per_trigger=1)
    _drop(folder, "income", inc[2:], start=2)
    _drop(folder, "expenses", exp[1:], start=1)
    out = earnings.stream_daily_earnings(spark, folder, run=run)
    batch = ledger.daily_earnings(read_table(spark, src, "income"), read_table(spark, src, "expenses"))
    assert rows_of(out.select(*batch.columns)) == rows_of(batch)


def _late_first(table: pa.Table, key: str) -> list[pa.Table]:
    """Highest ``seq`` first, so lower ones arrive later; the first slice is delivered twice."""
    order = pc.sort_indices(table, sort_keys=[(key, "descending")])
    parts = _split(table.take(order), 3)
    return [parts[0], *parts[1:], parts[0]]
