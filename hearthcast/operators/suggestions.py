"""The nearest known city for requested names that match none.

Names within ``d`` edits of each other share a piece: cut the known name into
``d + 1`` pieces, and at least one of them stands unchanged in the other name,
at most ``d`` characters from its own place. Joining on such pieces finds every
pair within reach without comparing each name with each city; the edit distance
is then computed for the joined pairs only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.functions.keys import city_key

MAX_EDITS = 2
PIECE = ["length", "piece", "text"]


def requested_names(requests: DataFrame) -> DataFrame:
    """Normalised names of single-city and batch requests, with the number of distinct requests naming each."""
    single = requests.filter(F.col("kind") == "predict").select("request_id", F.col("city").alias("raw"))
    batch = requests.filter(F.col("kind") == "batch").select("request_id", F.explode("cities").alias("raw"))
    names = single.unionByName(batch).select("request_id", city_key("raw").alias("name")).filter(F.col("name") != "")
    return names.distinct().groupBy("name").agg(F.count(F.lit(1)).alias("requests"))


def _each(low: int, high: int):
    return F.explode(F.sequence(F.lit(low), F.lit(high)))


def _piece_start(piece, edits: int):
    return F.floor(piece * F.col("length") / F.lit(edits + 1)).cast("int")


def _with_piece_text(df: DataFrame, column: str, edits: int) -> DataFrame:
    """Add the text that ``column`` has ``shift`` characters from the place of a piece; places outside it go."""
    start = _piece_start(F.col("piece"), edits)
    size = _piece_start(F.col("piece") + 1, edits) - start
    at = start + F.col("shift")
    inside = (at >= 0) & (at + size <= F.char_length(column))
    return df.filter(inside).withColumn("text", F.substring(F.col(column), at + 1, size))


def nearest_known(names: DataFrame, known: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """For each ``name``, the ``city`` of ``known`` at the smallest edit distance up to ``edits``; ties go to the smaller.

    Names without a city that near have no row.
    """
    cities = known.select("city", F.char_length("city").alias("length"), F.lit(0).alias("shift"))
    pieces = _with_piece_text(cities.withColumn("piece", _each(0, edits)), "city", edits).select("city", *PIECE)
    lengths = names.select("name", _each(-edits, edits).alias("shift")).select(
        "name", (F.char_length("name") + F.col("shift")).alias("length")
    )
    places = lengths.withColumn("piece", _each(0, edits)).withColumn("shift", _each(-edits, edits))
    found = _with_piece_text(places, "name", edits).select("name", *PIECE).join(pieces, PIECE).select("name", "city")
    near = found.distinct().withColumn("distance", F.levenshtein("name", "city", edits)).filter(F.col("distance") >= 0)
    best = near.groupBy("name").agg(F.min(F.struct("distance", "city")).alias("best"))
    return best.select("name", F.col("best.city").alias("suggestion"), F.col("best.distance").alias("distance"))


def unknown_city_suggestions(requests: DataFrame, known: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Every requested name that equals no known ``city``, with its nearest known city or nulls."""
    unknown = requested_names(requests).join(known, F.col("name") == F.col("city"), "left_anti")
    return unknown.join(nearest_known(unknown.select("name"), known, edits), "name", "left").select(
        "name", "requests", "suggestion", "distance"
    )
