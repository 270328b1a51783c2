"""The corpus pipeline on small tables made up for the test."""

import corpus_pipeline


def test_the_rest_of_a_text_keeps_its_layout(spark):
    shared = "\n".join(f"common{i}" for i in range(60))
    rows = [(1, shared), (2, f"# Title\n\nfirst\tcell\n\n{shared}\n    indented  line\n\nlast line\n"), (3, f"  start {shared} goes on\n\nend"),
            (4, f"{shared}\n\n  next\n"), (5, f"a\n\nb\n{shared}\n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "cast(length(text) as long) n_chars")
    cut = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert cut == {1: shared, 2: "# Title\n\nfirst\tcell\n\n    indented  line\n\nlast line\n", 3: "  start goes on\n\nend", 4: "  next\n", 5: "a\n\nb\n"}


def test_each_stage_acts_on_what_is_left(spark):
    shared = " ".join(f"common{i}" for i in range(60))
    article = " ".join(f"word{i}" for i in range(200))
    own = " ".join(f"own{i}" for i in range(60))
    rows = [(1, article, "en", "a"), (2, article + " more", None, "a"), (3, article, "en", "b"), (4, None, "en", "a"), (5, "123 !?", None, None),
            (6, "first " * 5 + shared, "en", "b"), (7, f"{shared} {own}", "en", None), (None, "no id but text", None, "a"), (7, "other text with this id", "en", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr("*", "cast(length(text) as long) n_chars", "1 as row")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language identification"](spark, docs, "")
    assert known.columns == docs.columns and {r.doc_id for r in known.collect()} == {1, 2, 3, 6, 7, None}
    assert all(r.lang == "en" for r in known.collect())
    single = stages["near copies"](spark, known, "")
    assert sorted(str(r.doc_id) for r in single.collect()) == ["1", "6", "7", "7", "None"]
    cut = stages["repeated passages"](spark, single, "")
    assert cut.columns == docs.columns
    texts = {r.text for r in cut.collect()}
    assert own in texts and article in texts
    assert all(r.n_chars == len(r.text) for r in cut.collect())
    mixed = stages["source mix"](spark, cut, "")
    assert mixed.columns == docs.columns
    packed = stages["packing"](spark, mixed, "")
    assert sum(r.start == 0 for r in packed.collect()) == mixed.count()



def made_up_documents(spark, folder, rows, columns="doc_id long, text string, lang string, source string, _copies int, row string, copies int, `a.b` int"):
    """A table with columns that stages might use themselves, and without a length column."""
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_the_whole_run_packs_what_the_stages_keep(spark, tmp_path):
    article = " ".join(f"word{i}" for i in range(200))
    other = " ".join(f"other{i}" for i in range(120))
    more = (7, "r", 1, 3)
    rows = [(1, article, "en", "a", *more), (2, article + " more", "en", "a", *more), (3, None, "en", "a", *more), (4, "12 34", None, None, *more),
            (5, other, "en", "b", *more), (5, other, "en", "b", *more), (None, "a text without an id", "en", None, *more), (6, " " * 400_000 + "blank", "en", "b", *more)]
    pieces = corpus_pipeline.run(spark, made_up_documents(spark, tmp_path, rows)).collect()
    assert {r.doc_id for r in pieces} <= {1, 5, 6, None} and {r.doc_id for r in pieces} >= {1}
    for piece in pieces:
        assert len(piece.ids) == 4 * piece.length
    by_sequence = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append(piece)
    assert all(sum(p.length for p in held) <= 2048 for held in by_sequence.values())


def test_an_empty_table(spark, tmp_path):
    assert corpus_pipeline.run(spark, made_up_documents(spark, tmp_path, [])).collect() == []
