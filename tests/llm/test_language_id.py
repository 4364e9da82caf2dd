from pyspark.sql import functions as F

from hearthcast.llm import jobs
from hearthcast.llm.language_id import CHUNK, drop_unknown_languages, gram_counts, predict_language, train_language_model
from hearthcast.llm.text import sampled
from tests.llm.helpers import by_id, documents


def test_held_out_documents_get_their_language(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, small_dir).join(labels, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert rows and sum(r.lang_pred == r.lang for r in rows) >= 0.95 * len(rows)


def test_texts_unlike_any_language_and_odd_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    model = train_language_model(docs, F.lit(True))
    texts = [None, "", " 12 + 3\n", "Привет, как дела сегодня вечером", "x" * 3_000_000, "the and of the"]
    odd = documents(spark, texts).withColumn("score", F.lit("mine")).withColumn("rejected", F.lit(5))
    got = by_id(predict_language(odd, model))
    assert [got[i]["lang_pred"] for i in range(3)] == ["und"] * 3 and [got[i]["score"] for i in range(3)] == [0.0] * 3
    assert [got[i]["rejected"] for i in range(6)] == [True, True, True, True, True, False]
    assert got[3]["lang_pred"] in {"en", "de", "fr", "es"} and got[5]["lang_pred"] == "en"
    kept = drop_unknown_languages(odd, model)
    assert kept.columns == odd.columns and [(r.doc_id, r.rejected) for r in kept.collect()] == [(5, 5)]
    assert drop_unknown_languages(docs, model).count() >= 0.99 * docs.count()


def test_long_texts_of_a_language_that_was_not_taught_are_rejected(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang IS NOT NULL")
    for language in ("en", "de", "fr", "es"):
        model = train_language_model(docs, F.col("lang") != language)
        foreign = docs.where((F.col("lang") == language) & (F.char_length("text") >= 1000))
        # Some texts are close to two languages.
        assert foreign.count() >= 10 and drop_unknown_languages(foreign, model).count() <= 0.05 * foreign.count()
        taught = docs.where(F.col("lang") != language)
        assert drop_unknown_languages(taught, model).count() >= 0.99 * taught.count()


def test_long_texts_are_counted_whole():
    text = "abc déf " * (CHUNK // 4)
    short = gram_counts("abc déf " * 2).astype(int) - gram_counts("abc déf ")
    assert (gram_counts(text) == gram_counts("abc déf ") + short * (CHUNK // 4 - 1)).all()


def test_no_rows_to_learn_from(spark):
    docs = documents(spark, ["a", "b"])
    model = train_language_model(docs, F.lit(True))
    assert {r.lang_pred for r in predict_language(docs, model).collect()} == {"und"}
    assert predict_language(docs.where("false"), model).count() == 0


def test_samples_of_huge_tables_are_not_empty(spark):
    # Evenly spread hashes, as the first 3,000 of a million million rows would have.
    rows = 10**12
    keys = spark.range(3000).select((F.col("id") * (2**64 // rows) - F.lit(2**63 - 1) - 1).alias("key"))
    assert keys.where(sampled(F.col("key"), 800, rows)).count() in (800, 801)
    assert keys.where(sampled(F.col("key"), 5, 5)).count() == 3000
