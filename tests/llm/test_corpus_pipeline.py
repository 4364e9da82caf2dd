from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents


def test_each_stage_acts_on_what_the_one_before_kept(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/documents.parquet")
    docs = raw.union(documents(spark, [None, "???"]).withColumn("doc_id", F.col("doc_id") + 10**6).select(raw.columns))
    counts = [docs.count()]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, small_dir).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        assert docs.columns[: len(raw.columns)] == raw.columns
        assert docs.select("doc_id").distinct().count() == docs.count()
        counts.append(docs.count())
    known, lines, copies, clean, mixed = counts[1:]
    assert raw.count() * 0.99 <= known <= raw.count() and lines == known
    assert copies < lines and clean < copies and 0 < mixed <= clean


def test_run_on_a_data_folder(spark, small_dir):
    mix = corpus_pipeline.run(spark, small_dir)
    assert mix.agg(F.min("copies"), F.max("copies")).first()[0] >= 1


def test_stages_take_empty_tables(spark, small_dir):
    docs = documents(spark, ["x"]).where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0


def test_rows_that_repeat_an_id_are_told_apart(spark, small_dir):
    texts = [" ".join(f"{word}{i}" for i in range(60)) for word in ("alpha", "beta", "gamma")]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (5, ""), (None, texts[2])]
    # Clashing names, as columns that the documents bring along.
    extra = {c: F.lit("mine") for c in ("copies", "mixed_id", "dropped_id", "line_report", "component_id", "row_number")}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs = docs.coalesce(1).withColumns(extra)

    def kept(stage):
        found = stage(spark, docs, small_dir)
        assert all(r[c] == "mine" for r in found.collect() for c in extra if c != "copies")
        return sorted((r.doc_id or 0, r.text) for r in found.collect())

    everything = sorted((i or 0, t) for i, t in rows)
    assert kept(corpus_pipeline.drop_shared_lines) == everything
    assert kept(corpus_pipeline.drop_benchmark_passages) == everything
    assert kept(corpus_pipeline.drop_near_copies) == sorted([(1, texts[0]), (5, texts[1]), (5, ""), (0, texts[2])])
    assert kept(corpus_pipeline.mix_to_weights) == [x for x in everything if x[1]]


def test_a_passage_drops_only_the_row_that_holds_it(spark, small_dir):
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").orderBy(F.length("text").desc()).first().text
    docs = spark.createDataFrame([(7, item, "a"), (7, "a clean text", "a")], "doc_id long, text string, source string").coalesce(1)
    assert [r.text for r in corpus_pipeline.drop_benchmark_passages(spark, docs, small_dir).collect()] == ["a clean text"]
