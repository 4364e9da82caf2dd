"""Finds passages of benchmark items in documents.

A set join with a prefix filter: a window of item words can only occur where
its rarest word does, so documents are probed with that one word per window,
rarity being counted over all documents. The word's place in the window gives
the place of a possible occurrence, which has to lie within the document, and
the words there are then compared with the whole window.

A small benchmark is sent to all executors. The windows of a larger one are
joined to the possible occurrences, which a bit table of bounded size picks, so
that documents are read twice whatever the size of the benchmark.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches, map_streams, words
from hearthcast.session import checkpoint_dir

#: Most bytes of benchmark text and ids that are sent to all executors.
BROADCAST_BYTES = 2_000_000

#: Least and most bits of the table that picks possible occurrences: 8 KB to 32 MB.
FEWEST_BITS, MOST_BITS = 1 << 16, 1 << 28

#: How far a word's bit moves with its place in the window and with the window's length.
PLACE_STEP, LENGTH_STEP = 40_503_001, 97_654_321

#: Windows in one Arrow batch.
BATCH_WINDOWS = 10_000


def windows(item: list[bytes], size: int) -> list[list[bytes]]:
    """Every run of ``size`` words; a shorter item is one window, an empty one has none."""
    return [item[i : i + size] for i in range(max(1, len(item) - size + 1))] if item else []


def count_words(texts: DataFrame, vocabulary: frozenset[bytes] | None = None) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts; of all words or those of ``vocabulary``."""
    wanted = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts: Counter[bytes] = Counter()
        for text in batch.column(0).to_pylist():
            found = words(text)
            counts.update(found if wanted.value is None else filter(wanted.value.__contains__, found))
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"]
        )

    return map_batches(texts.select("text"), run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def probe_table(items: list[tuple[str | None, list[bytes]]], counts: dict[bytes, int], size: int):
    """Rarest word of each window -> {(its place, window length): {window: item ids}}."""
    table: dict = defaultdict(lambda: defaultdict(lambda: defaultdict(set)))
    for item_id, item in items:
        for window in windows(item, size):
            place = min(range(len(window)), key=lambda i: (counts.get(window[i], 0), window[i], i))
            if counts.get(window[place]):
                table[window[place]][place, len(window)][b" ".join(window)].add(item_id)
    return {word: {at: dict(found) for at, found in places.items()} for word, places in table.items()}


def occurrences(text_words: list[bytes], table: dict) -> tuple[list[int], list[str]]:
    """Positions of words inside any window that occurs, and the ids of the items it comes from."""
    hit: set[int] = set()
    items: set[str | None] = set()
    if not table.keys().isdisjoint(text_words):
        for i, word in enumerate(text_words):
            for (place, length), found in table.get(word, {}).items():
                start = i - place
                if start < 0 or start + length > len(text_words):
                    continue
                ids = found.get(b" ".join(text_words[start : start + length]))
                if ids:
                    hit.update(range(start, start + length))
                    items |= ids
    return sorted(hit), sorted(items - {None})


def _search_small(texts: DataFrame, items: list[tuple[str | None, list[bytes]]], window: int) -> DataFrame:
    """Sends all windows of ``items`` to the texts."""
    counts = {bytes(r.word): r.n for r in count_words(texts, frozenset(w for _, item in items for w in item)).collect()}
    table = texts.sparkSession.sparkContext.broadcast(probe_table(items, counts, window))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n_words, hits, found = [], [], []
        for text in batch.column(1).to_pylist():
            text_words = words(text)
            hit, ids = occurrences(text_words, table.value)
            n_words.append(len(text_words))
            hits.append(hit)
            found.append(ids)
        arrays = [batch.column(0), pa.array(n_words, pa.int64())]
        arrays += [pa.array(hits, pa.list_(pa.int32())), pa.array(found, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(arrays, ["id", "n_words", "hit", "items"])

    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(texts, run, f"id {kind}, n_words long, hit array<int>, items array<string>")


def item_windows(entries: DataFrame, size: int) -> DataFrame:
    """The different windows of each ``item``, as words with spaces between them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, content in zip(*(c.to_pylist() for c in batch.columns)):
                found = words(content)
                starts = range(max(1, len(found) - size + 1)) if found else range(0)
                for at in range(0, len(starts), BATCH_WINDOWS):
                    part = [b" ".join(found[i : i + size]).decode() for i in starts[at : at + BATCH_WINDOWS]]
                    yield pa.RecordBatch.from_arrays([pa.array([item] * len(part), pa.string()), pa.array(part)], ["item", "window"])

    return map_streams(entries, run, "item string, window string").distinct()


def rarest_words(item_wins: DataFrame, counts: DataFrame) -> DataFrame:
    """``word``, ``place`` and ``length`` by which each window is looked for; windows with a word no text has are left out."""
    each = item_wins.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    known = counts.select(F.col("word").cast("string").alias("word"), "n")
    rarest = each.join(known, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "place")).alias("r"), F.count("*").alias("length")
    )
    return rarest.where("r.n > 0").select("r.word", "r.place", "length").distinct()


def probe_bits(probes: DataFrame) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """A bit table of the probes, of bounded size, and every place and length they have."""
    shapes = [(r.place, r.length) for r in probes.select("place", "length").distinct().collect()]
    bits = min(MOST_BITS, max(FEWEST_BITS, 1 << (16 * probes.count()).bit_length()))
    slot = (F.crc32(F.col("word")) + F.col("place") * PLACE_STEP + F.col("length") * LENGTH_STEP) % bits
    slots = probes.select(slot.alias("slot"))
    filled = slots.groupBy(F.floor(F.col("slot") / 32).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 32 AS int))")).alias("mask")
    ).toArrow()
    table = np.zeros(bits // 32, np.uint32)
    table[filled["at"].to_numpy()] = filled["mask"].to_numpy()
    return table, sorted(shapes)


def possible_starts(text_words: list[bytes], table: np.ndarray, shapes: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start and length of each run of words that may be a window."""
    hashes = np.fromiter(map(zlib.crc32, text_words), np.int64, len(text_words))
    for place, length in shapes:
        slots = (hashes + (place * PLACE_STEP + length * LENGTH_STEP)) % (32 * len(table))
        starts = np.flatnonzero((table[slots >> 5] >> (slots & 31).astype(np.uint32)) & 1) - place
        for start in starts[(starts >= 0) & (starts + length <= len(text_words))].tolist():
            yield start, length


def _search_large(texts: DataFrame, entries: DataFrame, window: int) -> DataFrame:
    """Joins the windows of ``entries`` to the runs of words that may be one of them."""
    checkpoint_dir(texts.sparkSession)
    item_wins = item_windows(entries, window).checkpoint()
    filters = texts.sparkSession.sparkContext.broadcast(probe_bits(rarest_words(item_wins, count_words(texts)).checkpoint()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def runs_of(row: int, starts: list[int], runs: list[str], ids: pa.DataType) -> pa.RecordBatch:
            columns = [pa.array([row] * len(runs)), pa.nulls(len(runs), ids), pa.nulls(len(runs), pa.int64())]
            return pa.RecordBatch.from_arrays([*columns, pa.array(starts, pa.int32()), pa.array(runs)], names)

        for batch in batches:
            sizes = []
            for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                text_words = words(text)
                sizes.append(len(text_words))
                starts, runs = [], []
                for start, length in possible_starts(text_words, *filters.value):
                    starts.append(start)
                    runs.append(b" ".join(text_words[start : start + length]).decode())
                    if len(runs) == BATCH_WINDOWS:
                        yield runs_of(row, starts, runs, batch.column(2).type)
                        starts, runs = [], []
                if runs:
                    yield runs_of(row, starts, runs, batch.column(2).type)
            empty = [pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.string())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), *empty], names)

    names = ["row", "id", "n_words", "start", "window"]
    # Rows are numbered, as ids may repeat. Each gives one row with its id and size, and one per run of words.
    numbered = texts.select(F.monotonically_increasing_id().alias("row"), "text", "id")
    kind = texts.schema["id"].dataType.simpleString()
    found = map_streams(numbered, run, f"row long, id {kind}, n_words long, start int, window string").checkpoint()
    last = F.col("start") + F.size(F.split("window", " ")) - 1
    matched = found.where("window IS NOT NULL").join(item_wins, "window").groupBy("row").agg(
        F.collect_set(F.struct("start", last.alias("last"))).alias("runs"), F.collect_set("item").alias("items")
    )
    places = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["last"])))
    return (
        found.where("window IS NULL")
        .select("row", "id", "n_words")
        .join(matched.select("row", F.array_sort(F.array_distinct(places)).alias("hit"), F.array_sort("items").alias("items")), "row", "left")
        .select(
            "id", "n_words", F.coalesce("hit", F.array().cast("array<int>")).alias("hit"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_words``, ``hit`` (word positions) and ``items`` (ids as sorted strings).

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    an item, or of the whole item if it is shorter. Words are lower-cased runs of
    letters, digits and non-ASCII characters. Documents and items that are null,
    empty or without words match nothing; an item without an id marks words but
    is not listed. A benchmark of over ``broadcast_bytes`` is joined instead of being sent
    to all executors, with the same result; rows that repeat an id stay separate rows.
    """
    entries = benchmark.select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).alias("content")
    ).where("content <> ''")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    size = entries.agg(F.sum(F.octet_length("content") + F.coalesce(F.octet_length("item"), F.lit(0)))).first()[0] or 0
    if size <= broadcast_bytes:
        found = _search_small(texts, [(r.item, words(r.content)) for r in entries.collect()], window)
    else:
        found = _search_large(texts, entries, window)
    return found.withColumnRenamed("id", id_col)
