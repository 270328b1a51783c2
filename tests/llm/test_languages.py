"""Language identification on held-out texts and on mixtures."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tillbook.llm.languages import BINS, held_out, identify_languages, learn_languages, mixture


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{sf_dir()}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return learn_languages(documents.where(~held_out()))


def test_held_out_accuracy(documents, model):
    rows = identify_languages(documents, model, keep=("doc_id", "lang")).where(held_out() & F.col("lang").isNotNull()).collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_two_languages_in_one_text(spark, documents, model):
    texts = {lang: " ".join(r.text for r in documents.where(held_out() & (F.col("lang") == lang)).orderBy("doc_id").limit(3).collect())[:3000]
             for lang in ("en", "de")}
    rows = [(0, texts["en"]), (1, texts["de"][:2000] + " " + texts["en"][:1000])]
    out = {r.doc_id: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert out[0].lang_pred == "en" and out[0].score > 0.9
    assert {s.lang for s in out[1].languages} >= {"de", "en"} and out[1].lang_pred == "de"
    assert 0.5 < out[1].score < 0.85


def test_four_languages_in_one_text(spark, documents, model):
    parts = [" ".join(r.text for r in documents.where(held_out() & (F.col("lang") == lang)).orderBy("doc_id").limit(12).collect())[:1500]
             for lang in ("de", "en", "es", "fr")]
    assert {len(part) for part in parts} == {1500}
    [row] = identify_languages(spark.createDataFrame([(0, " ".join(parts))], "doc_id long, text string"), model).collect()
    assert {s.lang for s in row.languages} == {"de", "en", "es", "fr"}
    assert all(0.18 < s.share < 0.32 for s in row.languages)


def test_proportions_are_found():
    rng = np.random.default_rng(0)
    chances = rng.dirichlet(np.full(BINS, 0.1), size=3).astype(np.float32)
    counts = rng.multinomial(5000, np.array([0.6, 0.4, 0.0]) @ chances.astype(float) / (np.array([0.6, 0.4, 0.0]) @ chances.astype(float)).sum(), size=2)
    shares, _ = mixture(counts.astype(np.float32), chances, np.ones((2, 3), dtype=np.float32))
    assert shares == pytest.approx(np.tile([0.6, 0.4, 0.0], (2, 1)), abs=0.05)


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, "123 !? \n"), (None, "the and of"), (5, "x"), (5, "x"), (6, "漢字" * 400000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang_pred_old", F.lit(1))
    out = identify_languages(df, model).collect()
    assert sorted(r.doc_id or 0 for r in out) == [0, 1, 2, 3, 5, 5, 6]
    assert {r.doc_id for r in out if r.lang_pred == "und"} == {1, 2, 3}
    assert all(r.score == 0 for r in out if r.lang_pred == "und")
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    nothing = learn_languages(empty)
    assert nothing[0] == [] and identify_languages(empty, model).collect() == []
    assert {r.lang_pred for r in identify_languages(df, nothing).collect()} == {"und"}
