"""The operators applied to a folder of stored tables.

Each job is a function of ``(spark, tables_dir)``. The folder holds ``documents``
(doc_id, text, lang, source), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding, label) and ``conversations`` (conv_id, turn, role, text) as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    chat_format,
    jaccard,
    languages,
    main_text,
    mixing,
    near_vectors,
    neighbours,
    packing,
    periodic,
    repeats,
    sharding,
    spellings,
    subwords,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from every document so that the sources reach their weights in a mix half as large again."""
    rows = _table(spark, tables_dir, "documents").select(F.col("doc_id").alias("id"), "source", mixing.word_count("text").alias("size"))
    sources = rows.select("source").distinct()
    mixed = mixing.mix_sources(rows, mixing.cycled_weights(sources), share=1.5)
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("times")))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of shingles and the group of near copies it belongs to."""
    groups = jaccard.similar_groups(_table(spark, tables_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("group").alias("component_id"))


def near_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's near duplicates of its label, counted and grouped."""
    groups = near_vectors.near_vector_groups(_table(spark, tables_dir, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("group").alias("component_id"), "kept")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words every document loses because an earlier one has them, and a digest of the rest."""
    cut = repeats.without_repeats(_table(spark, tables_dir, "documents"))
    return cut.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations as read back from their training format."""
    return chat_format.conversation_digests(chat_format.format_turns(conversations, chat_format.text_part(F.col("text"))))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    found = neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    model = languages.learn_languages(documents.where(F.col("doc_id").isNotNull() & ~languages.held_out()))
    return languages.identify_languages(documents, model).select("doc_id", languages.held_out().alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(_table(spark, tables_dir, "documents"))
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of at most 16 MB of text."""
    return sharding.shard_documents(_table(spark, tables_dir, "documents"), 16 << 20).withColumnRenamed("id", "doc_id")


def repetition_digests(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs: how many, the strongest one, and digests of all runs and of the text without them."""
    found = periodic.collapse_runs(documents).withColumn("best", periodic.strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def spelling_forms(documents: DataFrame) -> DataFrame:
    """Frequent words of the documents and the more frequent spelling that each is a variant of."""
    return spellings.spelling_variants(documents)


def subword_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's subword ids and of the text read back from them."""
    read_back = subwords.encode_texts(_table(spark, tables_dir, "documents"), decoded=True)
    return read_back.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                            F.sha2("text", 256).alias("decoded_sha256"))
