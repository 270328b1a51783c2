"""What intermediate results leave on disk."""

import time

import pytest

from tillbook.llm.components import components
from tillbook.llm.storage import checkpointed, stored


SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_files(spark):
    files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def left_over(spark, before):
    """Shuffle files that are new since ``before``; Spark removes them in the background."""
    for _ in range(50):
        if not (new := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return new


@pytest.mark.parametrize("keep", [checkpointed, stored])
def test_a_kept_result_leaves_no_shuffle_files(spark, keep):
    before, setting = shuffle_files(spark), spark.conf.get(SETTING)
    counts = spark.range(1000).selectExpr("id % 10 as k").groupBy("k").count()
    kept = keep(counts)
    assert not left_over(spark, before)
    assert sorted(map(tuple, kept.collect())) == [(k, 100) for k in range(10)]
    assert sorted(map(tuple, counts.collect())) == [(k, 100) for k in range(10)]
    assert spark.conf.get(SETTING) == setting


def test_following_links_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    roots = components(spark.range(40).selectExpr("id as a", "id + 1 as b"))
    assert not left_over(spark, before)
    assert sorted(map(tuple, roots.collect())) == [(k, 0) for k in range(1, 41)]
