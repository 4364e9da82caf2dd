import hashlib

import pytest
from pyspark.sql import functions as F

from hearthcast.llm import jobs, statements
from hearthcast.llm.exact_dedup import build_index, exact_copies
from hearthcast.session import checkpoint_dir
from tests.llm.helpers import by_id, documents, statement_rows


def test_largest_id_of_equal_texts_stays(spark):
    got = by_id(exact_copies(documents(spark, ["a", "b", "a", None, "", "A", "a "])))
    assert {i: r["keep_id"] for i, r in got.items()} == {0: 2, 1: 1, 2: 2, 3: 4, 4: 4, 5: 5, 6: 6}
    assert sorted(i for i, r in got.items() if r["kept"]) == [1, 2, 4, 5, 6]
    assert got[3]["text_sha256"] == hashlib.sha256(b"").hexdigest() and got[0]["group_size"] == 2


@pytest.mark.parametrize("key_bits", [1, 3, 64])
def test_texts_that_share_a_key_are_told_apart_by_their_bytes(spark, key_bits):
    texts = [f"text {i % 7}" for i in range(40)]
    got = by_id(exact_copies(documents(spark, texts), key_bits=key_bits, bucket_capacity=2))
    assert len(got) == 40
    for i, r in got.items():
        same = [j for j in range(40) if texts[j] == texts[i]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (max(same), len(same), i == max(same))


def test_no_bucket_exceeds_its_capacity(spark, tmp_path):
    docs = documents(spark, [f"text {i}" for i in range(300)] + ["copy"] * 300)
    checkpoint_dir(spark)
    index, directory, bits = build_index(docs, str(tmp_path / "index"), bucket_capacity=20)
    assert index.count() == 301
    assert index.groupBy("bucket").count().agg(F.max("count")).first()[0] <= 20
    spans = index.groupBy("bucket").agg(F.min("key").alias("lo"), F.max("key").alias("hi")).orderBy("lo").collect()
    assert all(a.hi < b.lo for a, b in zip(spans, spans[1:]))
    # Only overfull buckets split: some slots share a bucket, and two buckets that came from one were too many for it.
    depths = {r.bucket: r.depth for r in directory.collect()}
    assert len(set(depths.values())) > 1 and max(depths.values()) == bits and len(depths) < directory.count()
    entries = index.collect()
    for depth in range(1, bits + 1):
        for start in {(r.key % 2**64) >> (65 - depth) for r in entries if r.depth == depth}:
            assert sum((r.key % 2**64) >> (65 - depth) == start for r in entries) > 20


def test_documents_are_looked_up_by_bucket(spark):
    plan = exact_copies(documents(spark, ["a", "b", "a"]))._jdf.queryExecution().optimizedPlan().toString()
    assert "(bucket#" in plan.split("Join Inner")[1]


def test_empty_table_null_ids_and_repeated_rows(spark):
    docs = documents(spark, ["a", "b"]).withColumn("key", F.lit("k")).withColumn("keep_id", F.lit(0))
    assert exact_copies(docs.where("false")).count() == 0
    odd = docs.union(docs.where("doc_id = 0")).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = sorted((tuple(r)[:4] for r in exact_copies(odd).collect()), key=str)
    assert rows == [(0, 0, 3, True)] * 2 + [(1, 1, 2, True), (None, 0, 3, False), (None, 1, 2, False)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_statement(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in jobs.exact_text_copies(spark, data).collect()), key=str)
    assert got == statement_rows(data, statements.EXACT_TEXT_COPIES)
