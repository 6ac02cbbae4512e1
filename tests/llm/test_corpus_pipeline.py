import corpus_pipeline
from crashlens.llm.frames import documents


def test_pipeline_keeps_the_columns_and_only_known_documents(spark, data_root):
    base = f"{data_root}/sf0.001"
    given = documents(spark, base)
    corpus = corpus_pipeline.run(spark, base)
    assert corpus.schema.names == given.schema.names
    assert 0 < corpus.count() < given.count()
    assert corpus.join(given, "doc_id", "left_anti").count() == 0


SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"shared{i}" for i in range(60))  # made up, as are all texts below


def table(spark, texts):
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], SCHEMA)


def test_cut_passages_leave_the_layout(spark):
    docs = table(spark, [(1, f"first {PASSAGE}"), (2, f"Title\n\n    one  two\n    three {PASSAGE} four\n\tend\n"),
                         (3, PASSAGE), (4, "  as\n\nit is ")])
    found = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    text = "Title\n\n    one  two\n    three four\n\tend\n"
    assert found == {1: (f"first {PASSAGE}", len(PASSAGE) + 6), 2: (text, len(text)), 4: ("  as\n\nit is ", 12)}


def test_near_copies_and_benchmark_passages_go(spark, tmp_path):
    own = [" ".join(f"w{d}x{i}" for i in range(120)) for d in range(3)]
    docs = table(spark, [(1, own[0]), (2, own[0]), (3, own[1]), (4, f"{own[2]} {PASSAGE}")])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 4]
    spark.createDataFrame([("q", PASSAGE)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.leave_out_benchmarks(spark, kept, str(tmp_path))
    assert sorted(r["doc_id"] for r in clean.collect()) == [1, 3]
