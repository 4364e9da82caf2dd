"""Finds the turns that conversations share from their start, as a prefix trie.

Every distinct sequence of first turns is a node, and its members are the
conversations that start with it. Conversations are sorted by their turns, so a
node's members stand side by side: it spans the rows around any of them whose
longest common prefixes (LCPs) with their neighbours are long enough. Both ends of that
interval are binary-searched, independently, over a sparse table of LCP
minima, and everything else a node reports is a difference of running sums over its interval.

Spark sorts the conversations by range; tasks take them in blocks. Nodes that
reach over the edge of a block are found in several blocks, at most one per block and depth,
and only those are merged afterwards. A turn is represented by 16 bytes of digest and its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthcast.session import checkpoint_dir

#: A block ends with the Arrow batch that brings it to this many conversations or turns.
BLOCK = 65_536

#: Merged nodes up to this many (24 bytes each) are sent to all tasks to name the parents of others.
BROADCAST_NODES = 1_000_000

NODES = {
    "node": pa.binary(), "parent": pa.binary(), "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(),
    "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved": pa.int64(),
    "first_end": pa.int64(), "ends": pa.string(), "ends_sha256": pa.string(),
}
TYPES = {pa.binary(): "binary", pa.int64(): "long", pa.string(): "string"}
SCHEMA = ", ".join(f"{name} {TYPES[kind]}" for name, kind in NODES.items())
NO_ENDS = hashlib.sha256(b"").hexdigest()


class Minima:
    """A sparse table: the least value of every window whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 ** len(self.levels) <= len(values):
            last, half = self.levels[-1], 2 ** (len(self.levels) - 1)
            level = np.full(len(values), np.iinfo(np.int64).min)
            level[: len(values) - 2 * half + 1] = np.minimum(last[: len(values) - 2 * half + 1], last[half : len(values) - half + 1])
            self.levels.append(level)
        self.table = np.stack(self.levels)

    def least(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The least value from each ``left`` to each ``right``, both included."""
        level = np.frexp((right - left + 1).astype(float))[1] - 1
        return np.minimum(self.table[level, left], self.table[level, right - (1 << level) + 1])

    def extents(self, at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row around each row ``at`` that shares ``depth`` turns with it.

        Value ``i`` is the LCP of rows ``i - 1`` and ``i``; the one of row 0 is not used.
        """
        left, right, end = at.copy(), at.copy(), self.table.shape[1] - 1
        for level in range(len(self.levels) - 1, -1, -1):
            step = 1 << level
            far = left - step >= 0
            far[far] = self.table[level, left[far] - step + 1] >= depth[far]
            left[far] -= step
            far = right + step <= end
            far[far] = self.table[level, right[far] + 1] >= depth[far]
            right[far] += step
        return left, right


class Block:
    """Sorted conversations: their ids, numbers of turns, and the digests and lengths of all turns in a row."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, keys: np.ndarray, chars: np.ndarray):
        self.ids, self.sizes, self.keys, self.chars = ids, sizes, keys, chars
        self.first = np.concatenate(([0], np.cumsum(sizes)))

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Block:
        ids, keys, chars = (batch.column(batch.schema.get_field_index(c)) for c in ("id", "keys", "chars"))
        sizes = np.asarray(keys.value_lengths()).astype(np.int64)
        joined = b"".join(keys.flatten().to_pylist())
        return cls(np.asarray(ids), sizes, np.frombuffer(joined, dtype="V16"), np.asarray(chars.flatten()).astype(np.int64))

    def __add__(self, other: Block) -> Block:
        return Block(*(np.concatenate((getattr(self, c), getattr(other, c))) for c in ("ids", "sizes", "keys", "chars")))

    def turns(self, row: int) -> np.ndarray:
        return self.keys[self.first[row] : self.first[row + 1]]

    def __len__(self) -> int:
        return max(len(self.ids), len(self.keys))


def shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many first turns two conversations share."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def _neighbour_lcps(block: Block) -> np.ndarray:
    """The LCP of each row with the one before; that of row 0 is 0."""
    shorter = np.minimum(block.sizes[1:], block.sizes[:-1])
    row = np.repeat(np.arange(1, len(block.ids)), shorter)
    turn = np.arange(len(row)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differ = block.keys[block.first[row] + turn] != block.keys[block.first[row - 1] + turn]
    lcps = np.concatenate(([0], shorter))
    np.minimum.at(lcps, row[differ], turn[differ])
    return lcps


def _prefix_digests(turns: np.ndarray) -> list[bytes]:
    """A digest of the first 0, 1, ... turns."""
    running = hashlib.md5(b"", usedforsecurity=False)
    digests = [running.digest()]
    for key in turns:
        running.update(key.tobytes())
        digests.append(running.copy().digest())
    return digests


def block_nodes(block: Block, before: int, after: int) -> pa.RecordBatch:
    """The nodes of one block, as ``NODES``.

    ``before`` and ``after`` are the LCPs with the rows around the block, -1 where there are none.
    Nodes that reach over an edge get a digest as ``node``, and sums over this block only.
    """
    rows, end = len(block.ids), len(block.ids) - 1
    lcps = _neighbour_lcps(block)
    written = np.concatenate(([0], np.cumsum(block.chars)))

    def chars_up_to(row: np.ndarray, turns: np.ndarray) -> np.ndarray:
        return written[block.first[row] + turns] - written[block.first[row]]

    # A row is the first of the nodes deeper than its LCP. Its entry at the LCP itself is there for the parent's interval.
    start = np.where(np.arange(rows) == 0, 0, lcps)
    count = block.sizes - start + 1
    at = np.repeat(np.arange(rows), count)
    depth = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count) + start[at]
    new = (depth > lcps[at]) | (at == 0)

    table = Minima(lcps)
    left, right = table.extents(at, depth)
    smallest = Minima(block.ids).least(left, right)
    over_left, over_right = (left == 0) & (depth <= before), (right == end) & (depth <= after)
    crossing = over_left | over_right

    leaf = np.append(lcps[1:], after) < block.sizes
    leaves = np.concatenate(([0], np.cumsum(leaf)))
    # A row repeats its shared turns; those above a node are outside of its subtree.
    repeated = np.cumsum(np.concatenate(([0], chars_up_to(np.arange(rows), lcps))))
    above = chars_up_to(at, np.maximum(depth - 1, 0))
    saved = repeated[right + 1] - repeated[left + 1] - (right - left) * above
    saved[over_left] += chars_up_to(np.array([0]), np.array([max(before, 0)]))[0] - above[over_left]

    def counted(keys: np.ndarray, depths: np.ndarray) -> np.ndarray:
        """How many of the sorted (depth, row) ``keys`` lie in each interval at ``depths``."""
        return np.searchsorted(keys, depths * rows + right, "right") - np.searchsorted(keys, depths * rows + left)

    children = counted(np.sort((depth * rows + at)[new & ~over_left]), depth + 1)
    ending = counted(np.sort(block.sizes * rows + np.arange(rows)), depth)

    out = np.flatnonzero(new)
    parent = np.maximum(out - 1, 0)  # the entry before is the same row's, one turn up
    digests = _prefix_digests(block.turns(0)[: max(before, 0)]), _prefix_digests(block.turns(end)[: max(after, 0)])

    def digest(entry: int) -> bytes | None:
        return digests[0 if over_left[entry] else 1][depth[entry]] if crossing[entry] else None

    texts, hashes = [None] * len(out), [NO_ENDS] * len(out)
    for i in np.flatnonzero(ending[out]):
        entry = out[i]
        text = ",".join(map(str, block.ids[left[entry] : left[entry] + ending[entry]].tolist()))
        if crossing[entry]:
            texts[i] = text
        else:
            hashes[i] = hashlib.sha256(text.encode()).hexdigest()
    root = depth[out] == 0
    columns = {
        "node": [digest(e) for e in out],
        "parent": [None if r else digest(e) for e, r in zip(parent, root)],
        "conv_id": smallest[out],
        "depth": depth[out],
        "parent_conv_id": pa.array(smallest[parent], mask=root | crossing[parent]),
        "n_convs": (right - left + 1)[out],
        "n_children": children[out],
        "n_leaves": (leaves[right + 1] - leaves[left])[out],
        "saved": saved[out],
        "first_end": pa.array(block.ids[left[out]], mask=np.array([t is None for t in texts], dtype=bool)),
        "ends": texts,
        "ends_sha256": hashes,
    }
    return pa.RecordBatch.from_arrays([pa.array(columns[c], k) for c, k in NODES.items()], list(NODES))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the rows of each ``node``, which stand together in the order of their ``first_end``."""
    held, running = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held is None or held["node"] != row["node"]:
                if held:
                    done.append(held | {"ends": None, "ends_sha256": running.hexdigest()})
                held, running, ended = row, hashlib.sha256(), False
            else:
                held["conv_id"] = min(held["conv_id"], row["conv_id"])
                for name in ("n_convs", "n_children", "n_leaves", "saved"):
                    held[name] += row[name]
            if row["ends"] is not None:
                running.update((("," if ended else "") + row["ends"]).encode())
                ended = True
        if done:
            yield pa.RecordBatch.from_pylist(done, pa.schema(NODES))
    if held:
        yield pa.RecordBatch.from_pylist([held | {"ends": None, "ends_sha256": running.hexdigest()}], pa.schema(NODES))


def sorted_conversations(
    turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str, role_col: str, text_col: str
) -> DataFrame:
    """``id``, ``keys`` (a digest per turn) and ``chars`` of each conversation, sorted by keys and id over all partitions."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    key = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text)))
    turn = F.struct(F.col(turn_col).alias("turn"), key.alias("key"), F.char_length(text).cast("long").alias("chars"))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), turn.alias("turn"))
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("id"))
        rows = rows.unionByName(ids.distinct().withColumn("turn", F.lit(None)), allowMissingColumns=True)
    gathered = rows.where("id IS NOT NULL").groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    listed = gathered.select("id", F.col("turns.key").alias("keys"), F.col("turns.chars").alias("chars"))
    return listed.repartitionByRange("keys", "id").sortWithinPartitions("keys", "id")


def _edges(rows: DataFrame) -> dict[int, tuple[int, int]]:
    """The LCPs over the lower and upper edge of each partition: two numbers per partition."""

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        for batch in batches:
            if batch.num_rows:
                first = first or batch.slice(0, 1)
                last = batch.slice(batch.num_rows - 1)
        if first:
            yield pa.RecordBatch.from_arrays([first["part"], first["keys"], last["keys"]], ["part", "first", "last"])

    found = rows.select("part", "keys").mapInArrow(ends, "part int, first array<binary>, last array<binary>")
    following = Window.orderBy("part")  # one row per partition
    pairs = found.select("part", "last", *(F.lead(c).over(following).alias(f"next_{c}") for c in ("part", "first")))
    same = F.zip_with("last", "next_first", lambda a, b: a.eqNullSafe(b))
    differs = F.array_position(same, F.lit(False))
    lcp = F.when(differs > 0, differs - 1).otherwise(F.size("last"))
    edges = {}
    for part, after, shared in pairs.where("next_part IS NOT NULL").select("part", "next_part", lcp).collect():
        edges[part] = (edges.get(part, (-1, -1))[0], shared)
        edges[after] = (shared, -1)
    return edges


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    block_size: int = BLOCK,
) -> DataFrame:
    """One row per node of the trie over the conversations in ``turns``.

    - ``conv_id``, ``depth``: the smallest member and the number of shared turns, which together name the node
    - ``parent_conv_id``: the smallest member of the node one turn up; null for the root
    - ``n_convs``, ``n_children``, ``n_leaves``: members, nodes one turn down, nodes without children below (or this one)
    - ``saved``: characters that need no second encoding if each node of the subtree is encoded once
    - ``ends_sha256``: SHA-256 of the comma-joined ids of members that have no further turn

    ``conversations`` may list more ids, of conversations without any turn; they are members of the root.
    Turns are ordered by ``turn_col``, null first, and equal ones by a digest of role and text. A null role
    or text is an empty one. Repeated rows are turns of their own; rows without an id belong to no conversation. Without
    any conversation there is no node.
    """
    checkpoint_dir(turns.sparkSession)
    rows = sorted_conversations(turns, conversations, id_col, turn_col, role_col, text_col).checkpoint()
    rows = rows.select(F.spark_partition_id().alias("part"), "id", "keys", "chars")
    edges = _edges(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before, after = None, -1, -1
        for batch in batches:
            if not batch.num_rows:
                continue
            block = Block.read(batch)
            if held is None:
                held, (before, after) = block, edges.get(batch["part"][0].as_py(), (-1, -1))
            elif len(held) >= block_size:
                edge = shared_turns(held.turns(len(held.ids) - 1), block.turns(0))
                yield block_nodes(held, before, edge)
                held, before = block, edge
            else:
                held = held + block
        if held is not None:
            yield block_nodes(held, before, after)

    nodes = rows.mapInArrow(run, SCHEMA).checkpoint()
    parts = nodes.where("node IS NOT NULL").repartition("node").sortWithinPartitions("node", "first_end")
    merged = parts.mapInArrow(_merged, SCHEMA).checkpoint()
    parents = merged.select(F.col("node").alias("of_node"), F.col("conv_id").alias("of_conv_id"))
    if merged.count() <= BROADCAST_NODES:
        parents = F.broadcast(parents)
    found = nodes.where("node IS NULL").union(merged)
    named = found.where("parent IS NOT NULL").join(parents, F.col("parent") == F.col("of_node"))
    named = named.withColumn("parent_conv_id", F.col("of_conv_id")).select(found.columns)
    return found.where("parent IS NULL").union(named).select(
        F.col("conv_id").alias(id_col), "depth", F.col("parent_conv_id").alias(f"parent_{id_col}"),
        "n_convs", "n_children", "n_leaves", "saved", "ends_sha256",
    )
