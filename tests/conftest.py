import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import pytest

os.environ.setdefault("TZ", "UTC")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


def odd_dir() -> str:
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    from tillbook.session import build_session

    s = build_session("local[4]", app_name="tillbook-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g"})
    if not s.conf.get("spark.checkpoint.dir", None):
        work = tempfile.mkdtemp(prefix="tillbook-tests-")
        s.conf.set("spark.checkpoint.dir", work)
        s.sparkContext.setCheckpointDir(work)
    yield s


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v.normalize()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def rows_of(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(sql: str, tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(tables_dir):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, Counter(tuple(_norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, sql, tables_dir):
    cols, expected = duck_rows(sql, tables_dir)
    assert df.columns == cols
    got = rows_of(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{len(missing)} missing, e.g. {list(missing)[:3]}; {len(extra)} extra, e.g. {list(extra)[:3]}")
