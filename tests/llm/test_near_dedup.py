import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from hearthcast.llm.near_dedup import (
    GROUPS, _joining_links, components, fingerprint_links, near_copies, posting_lists, simhash,
)
from tests.llm.helpers import by_id, documents


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if label[j] < label[i] and bin(prints[i] ^ prints[j]).count("1") <= 3:
                    label[i], changed = label[j], True
    return label


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one Two", "a b c", "É É  x y\x1cz", "a b c d " * 3000])
def test_fingerprint(text):
    assert simhash(text) == plain_simhash(text)


def test_near_copies_match_brute_force(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(900)}" for _ in range(400)] for _ in range(12)]
    texts = [None, "", "One", "one"]
    for words in base:
        for _ in range(6):
            copy = list(words)
            copy[rng.randrange(400)] = "changed"
            texts += [" ".join(copy)] * rng.choice([1, 1, 3])
    got = by_id(near_copies(documents(spark, texts).withColumn("fingerprint", F.lit("x"))))
    prints = {i: plain_simhash(t) for i, t in enumerate(texts)}
    want = plain_components(prints)
    assert {i: int(r["fingerprint"], 16) for i, r in got.items()} == prints
    assert {i: r["component_id"] for i, r in got.items()} == want
    assert len(set(want.values())) < len(set(prints.values()))  # some different fingerprints are linked


def test_crowd_of_near_fingerprints_joins_without_all_its_pairs(spark):
    rng = random.Random(1)
    prints = {i: sum(1 << b for b in rng.sample(range(40, 56), 2)) for i in range(400)}
    distinct = {p: min(i for i in prints if prints[i] == p) for p in prints.values()}
    nodes = spark.createDataFrame([(n, p) for p, n in distinct.items()], "node long, fingerprint long")
    links = fingerprint_links(nodes)
    joined = {r.node: r.component for r in components(links).collect()}
    want = plain_components({n: p for p, n in distinct.items()})
    assert {n: joined.get(n, n) for n in want} == want
    assert len(_joining_links(np.array(sorted(distinct), dtype=np.uint64), 3)) < len(distinct)


def test_any_five_bytes_hold_a_group():
    assert all(any(set(g) <= set(five) for g in GROUPS) for five in combinations(range(8), 5))


def test_long_posting_lists_are_split_without_losing_links(spark):
    rng = random.Random(3)
    # All share their lowest four bytes; a few are near copies of each other in the others.
    prints = [rng.getrandbits(31) << 32 | 7 for _ in range(300)]
    prints += [p ^ 1 << rng.randrange(32, 63) ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for p in prints[:60]]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    want = plain_components(dict(enumerate(prints)))
    for long_list in (20_000, 50):
        joined = {r.node: r.component for r in components(fingerprint_links(nodes, long_list=long_list)).collect()}
        assert {n: joined.get(n, n) for n in want} == want
    longest = [posting_lists(nodes, n).groupBy("key").count().agg({"count": "max"}).first()[0] for n in (20_000, 50)]
    assert longest[0] >= 300 and longest[1] < 50


def test_components_of_a_long_chain(spark):
    links = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = components(links).collect()
    assert len(found) == 300 and {r.component for r in found} == {0}


def test_empty_table_and_rows_without_id(spark):
    docs = documents(spark, ["a b c", "a b c"])
    assert near_copies(docs.where("false")).count() == 0
    odd = docs.union(docs.limit(1)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    assert sorted((r.doc_id is None, r.component_id) for r in near_copies(odd).collect()) == [(False, 0)] * 3 + [(True, 0)]
