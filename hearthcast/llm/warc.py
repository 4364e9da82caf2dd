"""Writes web pages as dictionary-compressed WARC archives, and reads them.

Each record is a Zstandard frame of its own, compressed with a dictionary built
from a sample of the records; every archive starts with a skippable frame that
holds the dictionary, so it can be read alone. Pages with the same payload are
archived once: the others become revisit records that name the page they repeat.
"""

from __future__ import annotations

import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches, sampled
from hearthcast.session import checkpoint_dir

#: Starts the skippable frame that holds an archive's dictionary.
DICTIONARY_MAGIC = 0x184D2A5D

#: An empty skippable frame. Spark's text writer ends each record with it, and decompressors pass over it.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

#: Rows, and bytes of each, that a dictionary is built from, and the largest dictionary.
SAMPLE_ROWS, SAMPLE_BYTES, DICTIONARY_BYTES = 1000, 16_384, 65_536

RECORDS = (
    "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
)


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit (``refers_to`` is given) has the payload's HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page_id is None else quote(str(page_id))}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:x-page:{quote(str(refers_to))}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples' own text where they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return (b"".join(samples) + b"WARC/1.1\r\nWARC-Type: response\r\n")[-DICTIONARY_BYTES:]


def read_records(archive: bytes) -> Iterator[dict]:
    """The records of one archive."""
    if not archive:
        return
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(archive[8 : 8 + size]) if magic == DICTIONARY_MAGIC else None
    frames = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(archive, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 16)
    while line := stream.readline():
        if line != b"WARC/1.1\r\n":
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in iter(stream.readline, b"\r\n"))
        block = stream.read(int(fields["Content-Length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        refers_to, digest = fields.get("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if refers_to is None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't match its digest")
        yield {
            "id": fields["WARC-Record-ID"][12:-1] or None,
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and refers_to[12:-1],
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
            "payload_digest": digest,
            "payload": payload if refers_to is None else None,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 1000,
    date: str | None = None,
) -> None:
    """Write one record per row of ``pages`` to archives in the new ``folder``, one archive per task.

    Of the rows with the same payload of at least ``min_revisit_bytes``, the one
    with the largest id is a response, and the others revisit it; smaller ones
    are all responses. A null payload is an empty one, a null url is left out. Rows
    without an id are responses. Rows that repeat an id are archived each.
    """
    spark = pages.sparkSession
    checkpoint_dir(spark)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(
        F.col(id_col).alias("id"),
        F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    )
    large = rows.where((F.octet_length("payload") >= min_revisit_bytes) & F.col("id").isNotNull())
    digests = large.select("id", F.sha1("payload").alias("digest"))
    # Written once, so that the join shuffles both of its sides and can split a payload with many copies.
    first = digests.groupBy("digest").agg(F.max("id").alias("first"), F.min("id").alias("last"))
    first = first.where("first <> last").select("digest", "first").checkpoint()
    revisits = digests.join(first, "digest").where("id <> first").distinct().withColumnRenamed("id", "revisit_id")
    same_page = (F.col("id") == F.col("revisit_id")) & (F.sha1("payload") == F.col("digest"))
    marked = rows.join(revisits, same_page, "left").select("id", "url", "payload", "first")

    picked = rows.where(sampled(F.xxhash64(F.lit("dictionary"), "id", "url"), SAMPLE_ROWS, rows.count()))
    sample = picked.select("id", "url", F.substring("payload", 1, SAMPLE_BYTES)).limit(2 * SAMPLE_ROWS).collect()
    texts = [record(i, u, bytes(p), hashlib.sha1(p).hexdigest(), None, date) for i, u, p in sample]
    dictionary = spark.sparkContext.broadcast(build_dictionary(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = dictionary.value
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(data))
        frames = [struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data]
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                digest = hashlib.sha1(payload).hexdigest()
                frames.append(compressor.compress(record(page_id, url, payload, digest, refers_to, date)))
            if len(frames) > 1:
                yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
                frames = []

    # The text writer copies the bytes as they are, to any file system that Spark can write.
    frames = marked.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", SEPARATOR).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives in ``folder``: see ``RECORDS``. ``payload`` is null for revisits.

    Raises an error where a payload doesn't match its digest.
    """
    archives = spark.read.format("binaryFile").load(folder).select("content")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = [r for content in batch.column(0) for r in read_records(content.as_py())]
        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

    return map_batches(archives, run, RECORDS)
