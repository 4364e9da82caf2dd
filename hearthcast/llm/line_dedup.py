"""Removes lines that recur across documents, such as menus and licence notes.

Lines are exploded with their positions and hashed; documents are counted per
hash, and the positions to drop travel back to their document, where the text
is put together again from the positions that stay. Only hashes and positions
are shuffled by line; each text is shuffled once, by document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import SPACE, lower_ascii
from hearthcast.session import checkpoint_dir


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 3,
    min_chars: int = 20,
    report: str = "line_report",
) -> DataFrame:
    """Drop each line found in ``min_docs`` documents or more, except in the document with the largest id.

    Lines are equal when they agree after white space is stripped at both ends
    and A-Z is lower-cased; lines of fewer than ``min_chars`` characters then
    always stay. Returns every row of ``docs`` with its other columns as they
    were, the kept lines as its text, and a struct ``report`` of ``n_lines``
    (before dropping) and ``n_dropped``.

    A null or empty text is one empty line and comes back as an empty text.
    Rows that share an id count as one document, but each loses only lines of its own text. Rows without an id don't
    count, and keep all their lines.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"))
    text = F.coalesce(F.col("row")[text_col], F.lit(""))
    split = F.split(text, "\n")
    # The hash tells rows with the same id apart; it is taken once per text, before the lines are exploded.
    keyed = (
        rows.select("row", F.xxhash64(text).alias("line_text"))
        .select(F.col("row")[id_col].alias("line_doc"), "line_text", F.posexplode(split).alias("pos", "line"))
        .select("line_doc", "line_text", "pos", lower_ascii(F.btrim("line", F.lit(SPACE))).alias("key"))
        .where((F.char_length("key") >= min_chars) & F.col("line_doc").isNotNull())
        .select("line_doc", "line_text", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    # Written once, so that the join below shuffles both of its sides and can split a hot line.
    repeated = (
        keyed.groupBy("h1", "h2")
        .agg(F.count_distinct("line_doc").alias("n_docs"), F.max("line_doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper")
        .checkpoint()
    )
    dropped = (
        keyed.join(repeated, ["h1", "h2"])
        .where(F.col("line_doc") < F.col("keeper"))
        .groupBy("line_doc", "line_text")
        .agg(F.collect_set("pos").alias("dropped"))
    )
    own = (F.col("row")[id_col] == F.col("line_doc")) & (F.xxhash64(text) == F.col("line_text"))
    joined = rows.join(dropped, own, "left").select("row", "dropped", split.alias("lines"))
    n_lines = F.size("lines")
    stay = F.array_except(F.sequence(F.lit(0), n_lines - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.coalesce(F.col("row")[text_col], F.lit(""))).otherwise(
        F.array_join(F.transform(stay, lambda i: F.get("lines", i)), "\n")
    )
    return joined.select(
        F.col("row").withField(text_col, kept).alias("row"),
        F.struct(
            n_lines.cast("long").alias("n_lines"),
            F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped")).cast("long").alias("n_dropped"),
        ).alias(report),
    ).select("row.*", report)
