"""Links near copies of texts by the bits of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``k`` bits share at least
``8 - k`` of their 8 bytes, position by position. The inverted index lists
fingerprints under groups of positional bytes; a pair counts its shared bytes,
stays if it reaches that minimum, and is then checked bit by bit. Equal
fingerprints are one entry, and a posting list hands on only the links that
join its entries, so that neither exact copies nor a crowd of near copies
become pairs. Components are found by rounds of joins.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches
from hearthcast.session import checkpoint_dir

#: Posting lists up to this long are compared pair by pair at once for many lists.
SHORT_LIST = 16

#: Longer posting lists than this are split by one more byte.
LONG_LIST = 20_000

#: 14 groups of four byte positions, those whose numbers cancel out under exclusive or: a plane of the cube of positions
#: each. Three points lie in one plane, whose opposite is a group too, so any five positions hold a whole group.
GROUPS = [chosen for chosen in combinations(range(8), 4) if reduce(xor, chosen) == 0]


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """A bit is 1 if it is set in more than half of the XXH64 hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text of fewer words than ``shingle`` is one shingle; one without words gives 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    line, digest = b" ".join(words), xxhash.xxh64_intdigest
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1])).tolist()
    stops = (ends[-n:] - 1).tolist()
    hashes = np.array([digest(line[a:b], seed) for a, b in zip(starts, stops)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, n, 8192):
        bits = np.unpackbits(hashes[i : i + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a signed long) of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = np.array([simhash(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_batches(rows, run, "id long, fingerprint long")


def _bytes_shared(apart: np.ndarray) -> np.ndarray:
    return (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)


def _linked(a: np.ndarray, b: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints share the guaranteed number of bytes and differ in few enough bits."""
    apart = a ^ b
    found = _bytes_shared(apart) >= 8 - max_bits
    found[found] = np.bitwise_count(apart[found]) <= max_bits
    return found


def _joining_links(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links between positions of ``prints`` that join exactly what all of its links would join."""
    links, rest = [], np.arange(len(prints))
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            seed = front.pop()
            near = _linked(prints[rest], prints[seed : seed + 1], max_bits)
            links += [(seed, int(i)) for i in rest[near]]
            front += rest[near].tolist()
            rest = rest[~near]
    return links


def _list_links(keys: np.ndarray, nodes: np.ndarray, prints: np.ndarray, max_bits: int):
    """Node pairs linked within posting lists; the rows of each key stand together."""
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    length = np.diff(np.concatenate((first, [len(keys)])))
    per_row = np.repeat(length, length)
    left, right = [], []
    short = np.flatnonzero((per_row > 1) & (per_row <= SHORT_LIST))
    for lag in range(1, min(SHORT_LIST, len(keys))):
        a = short[short + lag < len(keys)]
        a = a[keys[a] == keys[a + lag]]
        if not len(a):
            break
        a = a[_linked(prints[a], prints[a + lag], max_bits)]
        left.append(nodes[a])
        right.append(nodes[a + lag])
    for i in np.flatnonzero(length > SHORT_LIST):
        at = slice(first[i], first[i] + length[i])
        links = np.array(_joining_links(prints[at], max_bits), dtype=np.int64).reshape(-1, 2)
        left.append(nodes[at][links[:, 0]])
        right.append(nodes[at][links[:, 1]])
    return (np.concatenate(x) if x else np.empty(0, np.int64) for x in (left, right))


def _list_key(positions: tuple[int, ...]) -> Column:
    """The posting list of a fingerprint's bytes at ``positions``."""
    mask = int.from_bytes(bytes(255 * (p in positions) for p in range(8)), "little", signed=True)
    return F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))


def posting_lists(nodes: DataFrame, long_list: int = LONG_LIST) -> DataFrame:
    """``key``, ``node`` and ``fingerprint`` of every entry of every posting list.

    Fingerprints that share five bytes share a list of four of them. If that list has more than
    ``long_list`` entries, it is replaced by lists of five bytes, one of which they share too.
    """
    groups = F.array(*(F.struct(F.lit(i).alias("chosen"), _list_key(g).alias("key")) for i, g in enumerate(GROUPS)))
    listed = nodes.select(F.inline(groups), "node", "fingerprint")
    long = listed.groupBy("key").count().where(F.col("count") > long_list).select("key").checkpoint()
    if long.isEmpty():
        return listed.drop("chosen")
    finer = F.array(*(F.array(*(_list_key((*g, p)) for p in range(8) if p not in g)) for g in GROUPS))
    split = listed.join(long, "key", "left_semi").select(
        F.explode(F.get(finer, F.col("chosen"))).alias("key"), "node", "fingerprint"
    )
    return listed.join(long, "key", "left_anti").drop("chosen").union(split)


def fingerprint_links(nodes: DataFrame, max_bits: int = 3, long_list: int = LONG_LIST) -> DataFrame:
    """Links ``a``, ``b`` that join the same nodes as all pairs within ``max_bits`` bits (at most 3).

    ``nodes`` has one row per different fingerprint: ``node`` and ``fingerprint``.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be from 0 to 3")
    listed = posting_lists(nodes, long_list)

    def run(batches):
        held = None  # rows of the last key, which may go on in the next batch
        for batch in batches:
            rows = [np.asarray(batch.column(i)) for i in range(3)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            if not len(rows[0]):
                continue
            cut = np.searchsorted(rows[0], rows[0][-1])
            held = [x[cut:] for x in rows]
            yield links(*(x[:cut] for x in rows))
        if held is not None:
            yield links(*held)

    def links(keys, ids, prints):
        a, b = _list_links(keys, ids, prints.view(np.uint64), max_bits) if len(keys) else ([], [])
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return listed.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (smallest node that links lead to) of every linked node but those smallest ones.

    Each round points the neighbours of a node at the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.distinct().checkpoint()
    seen = None
    while (state := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())) != seen:
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least).distinct().checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Per row of ``docs``: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    Rows link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id that links lead to, the row's own
    included. Texts without words (null, empty, blank) have fingerprint 0 and
    link like others. Ids are whole numbers; rows that repeat an id are treated
    one by one, and the component of rows without an id counts only the ids of others.
    """
    checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    # A fingerprint's node is its smallest id; without any id it takes part in no link.
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("node")).checkpoint()
    joined = components(fingerprint_links(nodes.where("node IS NOT NULL"), max_bits))
    found = nodes.join(joined, "node", "left").select(
        F.col("fingerprint").alias("bits"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(found.checkpoint(), F.col("fingerprint") == F.col("bits")).select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
