import glob
import hashlib

import zstandard
from pyspark.sql import functions as F

from hearthcast.llm.warc import DICTIONARY_MAGIC, read_archives, write_archives

LARGE = "<p>café</p>" * 200


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("mine"))


def test_round_trip_with_revisits(spark, tmp_path):
    rows = [(1, "http://a/ü x", LARGE), (2, None, LARGE), (3, "http://a/3", LARGE), (4, "http://a/4", "small"), (5, "http://a/5", "small")]
    rows += [(6, "u", None), (7, "u\r\nX: y", ""), (None, "http://a/8", LARGE), (9, "http://a/9", "long " * 400_000)]
    rows += [(2, "http://a/other", "another payload " * 100), (4, "http://a/4", "small")]
    write_archives(pages(spark, rows), f"{tmp_path}/archives")
    got = read_archives(spark, f"{tmp_path}/archives").collect()
    assert len(got) == len(rows)
    found = sorted(((r.id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in got), key=str)
    want = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = page_id in (1, 2) and html == LARGE
        want.append((
            None if page_id is None else str(page_id), "revisit" if revisit else "response", "3" if revisit else None,
            len(data), hashlib.sha1(data).hexdigest(),
        ))
    assert found == sorted(want, key=str)
    assert {r.id: r.payload.decode() for r in got if r.id in ("3", "6", "9")} == {"3": LARGE, "6": "", "9": "long " * 400_000}
    assert {r.url for r in got if r.id == "1"} == {"http://a/%C3%BC%20x"}


def test_each_archive_is_a_plain_zstandard_file_with_its_dictionary_first(spark, tmp_path):
    write_archives(pages(spark, [(i, f"http://a/{i}", f"page {i} " * 30) for i in range(300)]), f"{tmp_path}/archives")
    seen = 0
    for path in glob.glob(f"{tmp_path}/archives/part-*"):
        with open(path, "rb") as f:
            data = f.read()
        if not data:
            continue
        assert int.from_bytes(data[:4], "little") == DICTIONARY_MAGIC
        dictionary = zstandard.ZstdCompressionDict(data[8 : 8 + int.from_bytes(data[4:8], "little")])
        reader = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(data, read_across_frames=True)
        seen += reader.read().count(b"WARC-Type: response")
    assert seen == 300


def test_no_pages(spark, tmp_path):
    write_archives(pages(spark, [(1, "u", "x")]).where("false"), f"{tmp_path}/archives")
    assert read_archives(spark, f"{tmp_path}/archives").count() == 0
