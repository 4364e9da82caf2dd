import random

from pyspark.sql import functions as F

from hearthcast.llm import decontaminate
from hearthcast.llm.decontaminate import benchmark_passages
from hearthcast.llm.text import words
from tests.llm.helpers import by_id, documents


def plain_overlap(text, items, size=10):
    text, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        for k in range(max(1, len(item) - size + 1)) if item else ():
            window = item[k : k + size]
            for i in range(len(text) - len(window) + 1):
                if text[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    found.add(item_id)
    return len(text), sorted(hit), sorted(str(i) for i in found if i is not None)


def test_matches_brute_force_sent_or_joined(spark):
    rng = random.Random(3)
    vocabulary = "the of and to a in x y z q".split()
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 9, 10, 11, 25])))) for i in range(25)]
    items += [(25, None), (26, ""), (27, "?!"), (None, "an item without any id"), (28, items[0][1])]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(20)]
    texts += [f"{texts[i]} {items[i][1].upper()}, {texts[i]}" for i in range(20)]
    texts += [None, "", "the", "an item, without any id", items[4][1], " ".join(w for _, w in items if w) * 40]
    docs = documents(spark, texts).withColumn("hit", F.lit(1)).withColumn("items", F.lit("i"))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain_overlap(t, items) for i, t in enumerate(texts)}
    assert sum(bool(w[1]) for w in want.values()) > 20
    for broadcast_bytes in (10_000, 400):
        got = by_id(benchmark_passages(docs, benchmark, broadcast_bytes=broadcast_bytes))
        assert {i: (r["n_words"], r["hit"], r["items"]) for i, r in got.items()} == want


def test_a_full_bit_table_changes_no_result(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{rng.randrange(30)}" for _ in range(80)) for _ in range(12)]
    items = [(i, " ".join(t.split()[i : i + 4 * i])) for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for name in ("FEWEST_BITS", "MOST_BITS"):
        monkeypatch.setattr(decontaminate, name, 64)
    got = by_id(benchmark_passages(documents(spark, texts), benchmark, broadcast_bytes=0))
    assert {i: (r["n_words"], r["hit"], r["items"]) for i, r in got.items()} == {i: plain_overlap(t, items) for i, t in enumerate(texts)}


def test_repeated_rows_and_empty_tables(spark):
    text = "one two three four five six seven eight nine ten eleven"
    docs = documents(spark, [text, "clean"])
    benchmark = spark.createDataFrame([(1, text), (2, text)], "item_id long, text string")
    for broadcast_bytes in (10_000, 10):
        rows = benchmark_passages(docs.union(docs), benchmark, broadcast_bytes=broadcast_bytes).collect()
        assert sorted((r.doc_id, len(r.hit), r["items"]) for r in rows) == [(0, 11, ["1", "2"])] * 2 + [(1, 0, [])] * 2
    assert benchmark_passages(docs.where("false"), benchmark).count() == 0
    assert [r.hit for r in benchmark_passages(docs, benchmark.where("false")).collect()] == [[], []]
