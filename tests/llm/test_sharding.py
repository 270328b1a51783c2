"""Shards keep to their limit, hold every row once and stay as they are until they are full."""

from collections import Counter

from tillbook.llm.sharding import shard_directory, shard_documents

SCHEMA = "doc_id long, text string"


def placed(spark, rows, limit=1000, partitions=3):
    return shard_documents(spark.createDataFrame(rows, SCHEMA).repartition(partitions), limit)


def test_limit_and_completeness(spark):
    rows = [(i, "x" * (i % 90)) for i in range(400)] + [(7, "same")] * 700 + [(8, f"text {i}") for i in range(300)] + [(None, None), (900, "y" * 5000)]
    sharded = placed(spark, rows)
    out = sharded.collect()
    assert Counter((r.id, r.bytes) for r in out) == Counter((i, len(t or "")) for i, t in rows)
    shards = {}
    for r in out:
        shards.setdefault(r.prefix, []).append(r)
    for prefix, members in shards.items():
        size = sum(r.bytes for r in members)
        assert {(r.shard_bytes, r.depth) for r in members} == {(size, len(prefix))} and (size <= 1000 or len(members) == 1)
    ordered = sorted(shards)
    assert not any(b.startswith(a) for a, b in zip(ordered, ordered[1:]))
    assert {r.prefix: r.shard_rows for r in shard_directory(sharded).collect()} == {p: len(m) for p, m in shards.items()}
    assert placed(spark, []).collect() == []


def test_shards_do_not_depend_on_partitions(spark):
    rows = [(i, "x" * (i % 70)) for i in range(300)] + [(5, "again")] * 300
    assert Counter(placed(spark, rows, partitions=1).collect()) == Counter(placed(spark, rows[::-1], partitions=7).collect())


def test_more_documents_split_only_full_shards(spark):
    rows = [(i, "x" * 50) for i in range(300)]
    before = {r.id: r.prefix for r in placed(spark, rows).collect()}
    after = placed(spark, rows + [(i, "x" * 50) for i in range(300, 420)]).collect()
    sizes = Counter()
    for r in after:
        sizes[next(p for p in set(before.values()) if r.prefix.startswith(p))] += r.bytes
    moved = {before[r.id] for r in after if r.id in before and r.prefix != before[r.id]}
    assert moved == {p for p, size in sizes.items() if size > 1000}
