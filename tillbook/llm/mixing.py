"""Mix the sources of a corpus to target weights by dependent rounding.

Each source gets a target number of words. A row of a source that should be taken
1.3 times on average is taken once or twice; which rows get the extra copy is decided
by pivotal rounding: two rows with fractional copies exchange expected words at random
until one of them has a whole number. Expected words are kept at every step, so the
words taken from a source differ from its target by about half a row at most. Rows are
paired in small groups, and the rows left over move up a tree of groups to one per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.storage import checkpointed

GROUP = 48  # rows folded together at each level of the tree

UNIT = "struct<h: bigint, row: struct<id: bigint, size: bigint, times: bigint>, words: double, part: double>"

# One pivotal step. `c` is the row carried along with a fractional part, `e` the next one;
# `up` and `down` are the words that c can gain from e or lose to it before one is whole.
PAIR = f"""
aggregate(
  slice(units, 2, size(units)),
  named_struct('c', units[0], 'done', cast(array() as array<{UNIT}>)),
  (s, e) -> transform(array(named_struct(
      'up', least(s.c.words * (1 - s.c.part), e.words * e.part),
      'down', least(s.c.words * s.c.part, e.words * (1 - e.part)),
      'u', pmod(xxhash64(e.h, s.c.h, {{seed}}), 1000000007) / 1000000007D)),
    m -> transform(array(if(m.u * (m.up + m.down) < m.down, m.up, -m.down)),
      t -> transform(array(named_struct(
          'c', {{snap_c}}, 'e', {{snap_e}})),
        p -> if(p.c in (0D, 1D),
          named_struct('c', {{unit_e}}, 'done', concat(s.done, array({{unit_c}}))),
          named_struct('c', {{unit_c}}, 'done', concat(s.done, array({{unit_e}})))))[0])[0])[0])
"""


def _pair_expression(seed: int) -> str:
    def snap(value: str) -> str:
        return f"if({value} < 1e-9, 0D, if({value} > 1 - 1e-9, 1D, {value}))"

    def unit(name: str, part: str) -> str:
        return f"named_struct('h', {name}.h, 'row', {name}.row, 'words', {name}.words, 'part', {part})"

    return PAIR.format(seed=seed, snap_c=snap("(s.c.part + t / s.c.words)"), snap_e=snap("(e.part - t / e.words)"),
                       unit_c=unit("s.c", "p.c"), unit_e=unit("e", "p.e"))


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, most: float) -> DataFrame:
    """Target of every source: ``share`` of all words, dealt by weight, at most ``most`` times its own.

    ``sizes`` has one row per source (source, source_size), ``weights`` (source, weight)
    positive weights. What a source cannot take is dealt again to the others by weight
    until no target is above its limit: in the end an open source gets a common rate
    times its weight. Sources are visited from the one that fills up first, and the
    rate is fixed by the first one that stays open.
    """
    limited = sizes.join(weights, sizes["source"].eqNullSafe(weights["source"])).select(
        sizes["source"], "source_size", "weight", (F.col("source_size") * F.lit(float(most))).alias("limit"))
    # One row per source, so a single window is small whatever the number of documents.
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rated = limited.withColumn("rate", (F.sum("source_size").over(everything) * F.lit(float(share))
                                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    rated = rated.withColumn("open_rate", F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate")))
    first_open = F.min(F.when(F.col("open_rate").isNotNull(), F.struct(F.col("limit") / F.col("weight"), "open_rate"))).over(everything)
    return rated.withColumn("first", first_open).select(
        "source", "source_size", F.when(F.col("first").isNull(), F.col("limit")).otherwise(
            F.least("limit", F.col("first.open_rate") * F.col("weight"))).alias("target"))


def mix_sources(rows: DataFrame, weights: DataFrame, share: float, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often to take each row so that every source comes near its target.

    ``rows`` has ``id`` (bigint), ``source`` (text) and ``size`` (words, bigint);
    ``weights`` one row per source. Returns per distinct (id, source, size): ``times``
    (how many input rows it stands for), ``source_size``, ``target`` and ``copies`` of
    each of those rows, at most ``most`` rounded up. Equal rows get equal copies, and the same
    input gives the same copies on every run. A null source is a source of its own; rows
    of size 0 or null are taken 0 times; an empty input gives an empty result.
    """
    units = checkpointed(rows.select(F.col("id").cast("long"), F.col("source").cast("string"),
                                     F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"))
                         .groupBy("id", "source", "size").agg(F.count("*").alias("times")))
    sizes = units.groupBy("source").agg(F.sum(F.col("size") * F.col("times")).alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sizes.select("source", "source_size"), weights, share, most)
    sources = checkpointed(targets.join(sizes.select(F.col("source").alias("own"), "n"), F.col("source").eqNullSafe(F.col("own")))
                           .select("own", "source_size", "target", "n"))
    rated = units.join(sources, F.col("source").eqNullSafe(F.col("own"))).drop("own").withColumn(
        "rate", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rated = rated.withColumn("whole", F.floor(F.col("rate") + 1e-9)).withColumn(
        "part", F.greatest(F.col("rate") - F.col("whole"), F.lit(0.0)))

    # The units of a group are folded in the order of a hash, so runs agree.
    level = rated.where("part > 1e-9").select(
        "source", F.ceil(F.col("n") / GROUP).alias("groups"),
        F.struct(F.xxhash64("id", "size", F.lit(seed)).alias("h"), F.struct("id", "size", "times").alias("row"),
                 (F.col("size") * F.col("times")).cast("double").alias("words"), "part").alias("unit"))
    rounded = None
    most_groups = (sources.agg(F.max("n")).first()[0] or 0) / GROUP
    while True:
        folded = checkpointed(
            level.groupBy("source", "groups", F.pmod("unit.h", F.greatest("groups", F.lit(1))).alias("bucket"))
            .agg(F.sort_array(F.collect_list("unit")).alias("units")).select("source", "groups", F.expr(_pair_expression(seed)).alias("s")))
        done = folded.select("source", F.explode("s.done").alias("unit"))
        rounded = done if rounded is None else rounded.unionByName(done)
        if most_groups <= 1:
            break
        most_groups /= GROUP
        level = folded.select("source", F.ceil(F.col("groups") / GROUP).alias("groups"), F.col("s.c").alias("unit"))
        level = level.withColumn("unit", F.col("unit").withField("h", F.xxhash64("unit.h", F.lit(seed))))
    last = folded.select("source", F.col("s.c").alias("unit"))
    extra = rounded.unionByName(last).select(
        F.col("source").alias("own"), F.col("unit.row.id").alias("own_id"), F.col("unit.row.size").alias("own_size"),
        F.round("unit.part").cast("int").alias("extra"))
    same = (F.col("id").eqNullSafe(F.col("own_id")) & F.col("source").eqNullSafe(F.col("own")) & (F.col("size") == F.col("own_size")))
    return rated.join(extra, same, "left").select(
        "id", "source", "size", "times", "source_size", "target",
        (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("int").alias("copies"))


def take_copies(docs: DataFrame, mix: DataFrame, id_column: str, source_column: str, size) -> DataFrame:
    """Every row of ``docs`` as often as ``mix`` says; ``size`` is the expression it was sized by."""
    plan = mix.where("copies > 0").select(F.struct("id", "source", "size").alias("planned"), "copies")
    key = F.struct(F.col(id_column).cast("long").alias("id"), F.col(source_column).cast("string").alias("source"),
                   F.coalesce(size.cast("long"), F.lit(0)).alias("size"))
    sized = docs.select(F.struct("*").alias("row"), key.alias("key"))
    same = F.lit(True)
    for part in ("id", "source", "size"):
        same &= F.col(f"key.{part}").eqNullSafe(F.col(f"planned.{part}"))
    taken = sized.join(plan, same).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return taken.select("row.*")


def word_count(text_column: str = "text"):
    """Number of words (runs of characters other than space and the controls 9 to 13); null text has 0."""
    return F.coalesce(F.expr(f"regexp_count(`{text_column}`, '[^\\\\x20\\\\x09-\\\\x0D]+')"), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = (3.0, 1.0, 2.0)) -> DataFrame:
    """Weights for the distinct values of ``source``: the cycle repeated in code point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle_values = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.select("source").distinct().select("source", F.get(cycle_values, F.pmod(rank, F.lit(len(cycle)))).alias("weight"))
