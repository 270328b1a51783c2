"""Ordered per-key folds over sorted partitions.

Some bookkeeping rules are sequential: whether a debt payment is accepted depends on the
payments accepted before it, and a rent payment's waterfall depends on what earlier
payments of the month already covered. Such a fold cannot be split into independent
partial aggregates, so each key's rows must meet in one task, in order.

``ordered_fold`` hash-partitions the rows on the key, sorts each partition by key and
order, and streams the partition through a Python step function in Arrow batches. Only
the current key's state is held in memory, so a key with a very large number of rows
costs time in one task but never memory; nothing is collected per group. The input is a
plain repartition (no join in the same stage), so adaptive execution never splits a key
across tasks, and a retried task sees exactly the same sorted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                 make_folder: Callable[[], Callable[[dict], list[dict]]],
                 out_schema: str,
                 copies_on: Sequence[str] | None = None) -> DataFrame:
    """Fold rows of each key in ``order``; ``make_folder()`` returns a per-partition step.

    The step receives one row as a dict and returns the output rows it produces; it sees
    the rows of each key contiguously and in order, and must reset its state when the key
    changes. With ``copies_on``, rows equal on those columns are redelivered copies: they
    sort next to each other, and each Arrow batch drops them in one vectorised step before
    the step function runs, so even a very large run of copies costs little (the step
    still skips a copy that straddles two batches).
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(out_schema))
    copy_cols = list(copies_on) if copies_on else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = make_folder()
        for batch in batches:
            if copy_cols:
                # Arrow types keep large integers exact.
                repeated = batch.select(copy_cols).to_pandas(types_mapper=pd.ArrowDtype).duplicated()
                batch = batch.filter(pa.array(~repeated.to_numpy()))
            names = batch.schema.names
            out: list[dict] = []
            for values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                out.extend(step(dict(zip(names, values, strict=True))))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    return (df.repartition(*keys)
            .sortWithinPartitions(*keys, *order)
            .mapInArrow(run, out_schema))
