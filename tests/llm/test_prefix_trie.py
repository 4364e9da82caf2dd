import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthcast.llm.prefix_trie import Minima, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, n_convs int"


def conversations(spark, rows):
    """Rows of conv_id, turn, role, text, and two columns whose names clash with the result's."""
    return spark.createDataFrame([(*r, "x", -1) for r in rows], TURNS)


def brute_force(rows, ids=()):
    own = defaultdict(list)
    for i in ids:
        own[i] = []
    for c, turn, role, text in rows:
        if c is not None:
            role, text = role or "", text or ""
            key = hashlib.md5(f"{len(role)} {role}{text}".encode()).digest()
            own[c].append((turn is not None, turn or 0, key, (role, text)))
    turns = {c: [t[-1] for t in sorted(v)] for c, v in own.items()}
    members = defaultdict(list)
    for c, v in turns.items():
        for d in range(len(v) + 1):
            members[tuple(v[:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    leaves, saved = Counter(), Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
            leaves[k[:d]] += not children[k]
    nodes = set()
    for k, m in members.items():
        ends = ",".join(map(str, sorted(c for c in m if len(turns[c]) == len(k)))).encode()
        parent = min(members[k[:-1]]) if k else None
        nodes.add((min(m), len(k), parent, len(m), children[k], leaves[k], saved[k], hashlib.sha256(ends).hexdigest()))
    return nodes


def test_minima_and_extents_match_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 17, 64, 100):
        values = rng.integers(0, 5, n)
        table = Minima(values)
        at, depth = rng.integers(0, n, 200), rng.integers(0, 6, 200)
        left, right = table.extents(at, depth)
        for a, d, lo, hi in zip(at, depth, left, right):
            while_left = next((i for i in range(a, 0, -1) if values[i] < d), 0)
            while_right = next((i for i in range(a + 1, n) if values[i] < d), n) - 1
            assert (lo, hi) == (while_left, while_right)
        a, b = np.minimum(at, at[::-1]), np.maximum(at, at[::-1])
        assert table.least(a, b).tolist() == [values[i : j + 1].min() for i, j in zip(a, b)]


@pytest.fixture
def small_batches(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "7")
    yield
    spark.conf.set(key, before)


@pytest.mark.parametrize("block_size", [1, 20, 65_536])
def test_trie_matches_brute_force(spark, small_batches, block_size):
    # Made-up turns of one letter, so that most conversations share their starts; many are equal.
    rng = random.Random(block_size)
    rows = []
    for c in range(300):
        turns = ["a", "b"] if c % 3 == 0 else [rng.choice("aab") * rng.choice([1, 1, 3]) for _ in range(rng.randrange(1, 7))]
        rows += [(c, i, rng.choice(["user", "user", "assistant"]) if c % 3 else "user", t) for i, t in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in (5, 1000, 1001)], "conv_id long")
    got = [tuple(r) for r in prefix_trie(conversations(spark, rows), ids, block_size=block_size).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute_force(rows, [5, 1000, 1001])


def test_odd_rows(spark):
    rows = [
        (1, None, None, None), (1, 0, "user", "x"), (1, 0, "user", "x"), (2, None, "", ""), (2, 7, "user", "x"),
        (3, 0, "us", "erx"), (4, 0, "user", "x" * 300_000), (None, 0, "user", "x"),
    ]
    got = {tuple(r) for r in prefix_trie(conversations(spark, rows)).collect()}
    assert got == brute_force(rows)


def test_long_conversation_and_its_copies(spark):
    rows = [(c, i, "user", str(i)) for c in (1, 2, 3) for i in range(3000)]
    nodes = prefix_trie(conversations(spark, rows), block_size=1)
    assert nodes.count() == 3001
    assert nodes.where("n_convs = 3 AND conv_id = 1 AND n_leaves = 1").count() == 3001


def test_empty_table(spark):
    empty = conversations(spark, [(1, 0, "user", "x")]).where("false")
    assert prefix_trie(empty).count() == 0
    only = prefix_trie(empty, spark.createDataFrame([(9,), (4,)], "conv_id long")).collect()
    assert [r[:6] for r in only] == [(4, 0, None, 2, 0, 1)]
    assert only[0].ends_sha256 == hashlib.sha256(b"4,9").hexdigest()


def test_ids_of_another_name(spark):
    turns = conversations(spark, [(1, 0, "user", "x")]).select(F.col("conv_id").alias("chat"), "turn", "role", "text")
    assert prefix_trie(turns, id_col="chat").columns[:3] == ["chat", "depth", "parent_chat"]
