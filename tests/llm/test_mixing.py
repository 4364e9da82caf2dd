import pytest
from pyspark.sql import functions as F

from hearthcast.llm import mixing
from hearthcast.llm.mixing import mix_sources
from tests.llm.helpers import by_id, documents


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Reshares by weight what is over a source's limit, until nothing is."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, full, left = dict.fromkeys(sizes, 0.0), set(), share * sum(sizes.values())
    while left > 1e-9:
        unit = left / sum(weight[s] for s in sizes if s not in full)
        left = 0.0
        for s in sizes:
            if s not in full:
                target[s] += unit * weight[s]
                if target[s] >= most * sizes[s]:
                    left += target[s] - most * sizes[s]
                    target[s] = most * sizes[s]
                    full.add(s)
    return target


@pytest.fixture(scope="module")
def corpus(spark):
    sources = [None, "b", "a", "É", "Z", "b", "b", "b"]
    texts = [("word " * (1 + i * 7919 % 90)) if i % 50 else None for i in range(2400)]
    return documents(spark, texts, source=[sources[i % 8] for i in range(2400)])


@pytest.mark.parametrize(("bins", "sent"), [(4096, 8_000_000), (4, 8_000_000), (4096, 0)])
def test_sources_reach_their_targets(spark, corpus, bins, sent, monkeypatch):
    monkeypatch.setattr(mixing, "BINS", bins)
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", sent)
    got = by_id(mix_sources(corpus))
    source = {r.doc_id: r.source for r in corpus.collect()}
    sizes = {s: sum(r["size"] for i, r in got.items() if source[i] == s) for s in set(source.values())}
    want = plain_targets(sizes)
    for s in sizes:
        rows = [r for i, r in got.items() if source[i] == s]
        assert {r["source_size"] for r in rows} == {sizes[s]} and {round(r["target"], 6) for r in rows} == {round(want[s], 6)}
        assert abs(sum(r["taken"] for r in rows) - want[s]) <= 45
    assert all(r["taken"] == r["copies"] * r["size"] <= 2 * r["size"] for r in got.values())
    assert by_id(mix_sources(corpus.repartition(7))) == got


def test_short_texts_are_drawn_less_often(spark):
    docs = documents(spark, ["w " * (2 if i % 2 else 100) for i in range(4000)])
    got = by_id(mix_sources(docs, share=0.5))
    drawn = [sum(r["copies"] for i, r in got.items() if i % 2 == odd) for odd in (0, 1)]
    assert 0.45 < drawn[0] / 2000 < 0.55 and drawn[1] < 0.2 * drawn[0]


def test_empty_tables_and_texts(spark):
    docs = documents(spark, [None, "", " \n"]).withColumn("rank", F.lit("r")).withColumn("target", F.lit(None))
    assert mix_sources(docs.where("false")).count() == 0
    assert [(r.size, r.taken, r.target) for r in mix_sources(docs).collect()] == [(0, 0, 0.0)] * 3


def test_one_source_whose_target_is_its_limit(spark):
    assert {r.copies for r in mix_sources(documents(spark, ["a b", "c"]), share=2).collect()} == {2}
