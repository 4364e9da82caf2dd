"""Answers to the request log from stored matrices and models, without reading raw prices."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.operators import features, mapping, model, scoring
from hearthcast.plans.refresh import read_matrix
from hearthcast.plans.training import PRICE_MODEL
from hearthcast.sources.stages import StageStore

ANSWER = ["city", "year", "horizon_years", "predicted_cagr"]


def _lists(records: DataFrame) -> DataFrame:
    """JSON list of each request's ``record`` texts by position; a list is as long as its request asks for."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("position", "record"))), lambda x: x["record"])
    return records.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("results"),
        F.count("error").alias("failed"),
        F.concat(F.lit("["), F.array_join(ordered, ","), F.lit("]")).alias("response"),
    )


def responses(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """The JSON answer of every request that has at least one result, with its counts of results and errors."""
    used = F.struct(F.col("used_price_level").alias("price_level"), F.col("used_momentum_3y").alias("price_momentum_3y"))
    single = scoring.predict_city(requests, scored).select(
        "request_id",
        F.lit(1).cast("bigint").alias("results"),
        F.lit(0).cast("bigint").alias("failed"),
        F.to_json(F.struct(*ANSWER, used.alias("used_features"))).alias("response"),
    )
    ranked = mapping.prediction_records(scoring.rank(requests, scored)).withColumn("error", F.lit(None).cast("string"))
    # A null field is left out, so each record has either a prediction or an error.
    batch = scoring.predict_batch(requests, scored).select(
        "request_id", "position", F.to_json(F.struct(*ANSWER, "error")).alias("record"), "error"
    )
    return reduce(DataFrame.unionByName, [single, _lists(ranked), _lists(batch)])


def answer_requests(requests: DataFrame, store: StageStore) -> DataFrame:
    """Answer every request from the stored matrices and models, write the answers and return them.

    Refused requests carry their status and message and no response; all
    others have status 200. A matrix or model that was never stored is an error.
    """
    matrices = features.stacked_matrices({h: read_matrix(store, h) for h in features.HORIZONS})
    scorers = {
        h: model.model_scorer(model.load_model(store, PRICE_MODEL, h), list(scoring.FEATURES)) for h in features.HORIZONS
    }
    refused = scoring.validation_errors(requests, matrices).drop("kind")
    answered = responses(requests, scoring.score_stacked(matrices, scorers))
    joined = requests.select("request_id", "kind").join(refused, "request_id", "left").join(answered, "request_id", "left")
    ok = F.col("status").isNull()
    store.write("request_answers", joined.select(
        "request_id",
        "kind",
        F.coalesce("status", F.lit(200)).alias("status"),
        "detail",
        F.when(ok, F.coalesce("results", F.lit(0))).cast("bigint").alias("results"),
        F.when(ok, F.coalesce("failed", F.lit(0))).cast("bigint").alias("failed"),
        F.when(ok, F.coalesce("response", F.lit("[]"))).alias("response"),
    ))
    return store.read("request_answers")
