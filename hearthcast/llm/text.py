"""Text rules and batch helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: The characters that separate words and are stripped from line ends.
SPACE = " \t\n\x0b\x0c\r"

#: Rows handed to a Python worker at once, so that a batch of long texts stays small.
BATCH_ROWS = 1024

#: Maps upper-case ASCII letters to lower case and every other ASCII character
#: that is no letter or digit to a space; bytes of other characters stay.
WORD_BYTES = bytes(
    ord(chr(b).lower()) if chr(b) in string.ascii_letters + string.digits or b > 127 else 32 for b in range(128)
) + bytes(range(128, 256))


def words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.encode("utf-8", "replace").translate(WORD_BYTES).split() if text else []


def lower_ascii(column: Column) -> Column:
    """A-Z in lower case, all other characters unchanged."""
    plain = F.octet_length(column) == F.char_length(column)
    return F.when(plain, F.lower(column)).otherwise(
        F.translate(column, string.ascii_uppercase, string.ascii_lowercase)
    )


def sampled(key: Column, wanted: int, of: int) -> Column:
    """Whether a row is among about ``wanted`` of ``of`` rows, by ``key``, a 64-bit hash.

    All bits of the hash count, so that no table is so large that nothing of it is picked.
    """
    return F.lit(True) if wanted >= of else key < F.lit(wanted * 2**64 // of - 2**63)


def map_streams(
    rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to each task's stream of Arrow batches of at most ``BATCH_ROWS`` rows."""
    conf = rows.sparkSession.conf
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= BATCH_ROWS:
        conf.set(key, str(BATCH_ROWS))
    return rows.mapInArrow(function, schema)


def map_batches(
    rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str | StructType
) -> DataFrame:
    """Apply ``function`` to Arrow batches of at most ``BATCH_ROWS`` rows inside the tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch)

    return map_streams(rows, run, schema)
