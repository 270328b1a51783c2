"""From raw documents to packed training sequences.

Each stage takes all documents that the one before kept. ``run`` writes every stage's
result as Parquet in the shared folder before the next one reads it, so a lost executor
never costs more than the current stage.

The table needs ``doc_id``, ``text``, ``lang`` and ``source``; ``n_chars`` is kept right if it
is there, and other columns, whatever their names, go along unchanged. An empty table
gives an empty result in every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import jaccard, languages, mixing, packing, repeats
from tillbook.llm.storage import stored


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language (no text or no letters) and fill in missing language labels.

    Without any labelled document nothing can be learned, and all documents stay. Repeated
    rows and null ids are judged like any other.
    """
    model = languages.learn_languages(docs)
    found = languages.identify_languages(docs.select("text", F.struct("*").alias("row")), model, keep=("row",))
    label = F.coalesce("row.lang", F.when(F.col("lang_pred") != languages.UNKNOWN, F.col("lang_pred")))
    letters = (F.col("lang_pred") != languages.UNKNOWN) | F.lit(not model[0])
    return found.where(letters).select([label.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    The smallest id stays, before documents without one; of rows with the same id and text
    one stays. Documents without words are in no group and stay.
    """
    return jaccard.one_of_each_group(docs, jaccard.similar_groups(docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document with nothing left goes.

    Documents without an id or without text stay as they are, and rows that share an id cut
    nothing from each other.
    """
    cut = repeats.without_repeats(docs, keep_row=True, layout=True).where("n_removed = 0 or n_removed < n_words")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.text"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.char_length(text).cast(docs.schema["n_chars"].dataType)
    return cut.select([changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their weights.

    Documents without a source are a source of their own; documents without words are
    never taken. Rows with equal id, source and size are taken equally often.
    """
    size = mixing.word_count("text")
    rows = docs.select(F.col("doc_id").alias("id"), "source", size.alias("size"))
    plan = mixing.mix_sources(rows, mixing.cycled_weights(rows.select("source").distinct()), share=1.5)
    return mixing.take_copies(docs, plan, "doc_id", "source", size)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; a document without text has its end token only."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language identification", identify_language),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
