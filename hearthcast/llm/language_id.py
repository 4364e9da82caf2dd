"""Names the language of a text by its nearest centroid.

Texts become normalised TF-IDF vectors of hashed two- and three-byte groups.
Each language has several centroids, found by clustering its training texts,
and a text gets the language of the centroid with the largest cosine. Texts
further from every centroid than texts of their length should be are rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches, sampled

#: Hash buckets of the two-byte groups, and as many of the three-byte groups.
BUCKETS = 2048
UNKNOWN = "und"

#: Lower-case ASCII letters and non-ASCII bytes stay; everything else is a space.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))

#: Bytes counted at once, so that very long texts need no more memory than others.
CHUNK = 1 << 18


def gram_counts(text: str) -> np.ndarray:
    """Counts of the byte groups of a whole text, by bucket."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(LETTER_BYTES) + b" ", dtype=np.uint8)
    counts = np.zeros(2 * BUCKETS, dtype=np.int64)
    for at in range(0, len(data) - 1, CHUNK):
        part = data[at : at + CHUNK + 2].astype(np.int64)
        two = part[:-1] * 31 + part[1:] * 1031
        three = two[:-1] + part[2:] * 5003
        counts[:BUCKETS] += np.bincount(two[:CHUNK] % BUCKETS, minlength=BUCKETS)
        counts[BUCKETS:] += np.bincount(three[:CHUNK] % BUCKETS, minlength=BUCKETS)
    # Pairs of spaces tell nothing about a language.
    counts[(32 * 31 + 32 * 1031) % BUCKETS] = 0
    return counts


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _length_band(counts: np.ndarray) -> np.ndarray:
    """Twice the binary logarithm of the number of byte groups."""
    return np.minimum(2 * np.log2(1 + counts.sum(axis=1)), 39).astype(int)


@dataclass
class LanguageModel:
    """``centroids`` (a row each) of ``languages``, and the least cosine accepted by length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts).astype(np.float32) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, cosine and whether it is too small, of each text."""
        known = np.array([has_letter(t) for t in texts], dtype=bool)
        counts = np.stack([gram_counts(t if k else "") for t, k in zip(texts, known)])
        cosine = self.vectors(counts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.where(known, np.clip(cosine.max(axis=1), 0, 1), 0.0)
        names = [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
        return names, score, ~known | (score < self.least[_length_band(counts)])


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    """Centroids of up to ``k`` groups by cosine."""
    centres = vectors[rng.choice(len(vectors), size=min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        own = (vectors @ centres.T).argmax(axis=1)
        groups = [vectors[own == i] for i in range(len(centres))]
        centres = _unit(np.stack([g.mean(axis=0) for g in groups if len(g)]))
    return centres


def fit(texts: list[str], languages: list[str], clusters: int = 4, slack: float = 0.4, seed: int = 42) -> LanguageModel:
    """Fit centroids on labelled texts; those without a letter are left out.

    A text is accepted down to ``slack`` times the median cosine that
    training texts of about its length have with their nearest centroid.
    """
    pairs = [(t, la) for t, la in zip(texts, languages) if has_letter(t)]
    if not pairs:
        return LanguageModel(np.ones(2 * BUCKETS, np.float32), np.zeros((1, 2 * BUCKETS), np.float32), [UNKNOWN], np.zeros(40))
    counts = np.stack([gram_counts(t).astype(np.int32) for t, _ in pairs])
    idf = (np.log((1 + len(pairs)) / (1 + (counts > 0).sum(axis=0))) + 1).astype(np.float32)
    model = LanguageModel(idf, np.empty(0), [], np.zeros(40))
    vectors, labels = model.vectors(counts), np.array([la for _, la in pairs])
    rng, centroids = np.random.default_rng(seed), []
    for language in sorted(set(labels.tolist())):
        centres = _cluster(vectors[labels == language], clusters, rng)
        centroids.append(centres)
        model.languages += [language] * len(centres)
    model.centroids = np.concatenate(centroids)
    nearest, bands = (vectors @ model.centroids.T).max(axis=1), _length_band(counts)
    model.least = np.array([slack * _usual_cosine(nearest, bands, b) for b in range(40)])
    return model


def _usual_cosine(nearest: np.ndarray, bands: np.ndarray, band: int, enough: int = 20) -> float:
    """The median cosine of a length band, or the least one if there are fewer than ``enough`` texts up to it.

    A median holds still when a few texts are odd or labelled wrongly. The longer
    a text, the closer it is to a centroid, so a band with few texts is filled from the next
    shorter ones, never from longer ones, which would ask too much of it.
    """
    for lowest in range(band, -1, -1):
        found = nearest[(bands >= lowest) & (bands <= band)]
        if len(found) >= enough:
            return float(np.median(found))
    return float(found.min()) if len(found) else 0.0


def training_rows(docs: DataFrame, chosen: Column, id_col: str, text_col: str, label_col: str, per_language: int):
    """Texts and labels of about ``per_language`` rows of each language, picked by the hash of their id."""
    labelled = docs.where(chosen & F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    picked, key = F.lit(False), F.xxhash64(F.lit("language sample"), id_col)
    for r in labelled.groupBy(label_col).count().collect():
        picked = F.when(F.col(label_col) == r[0], sampled(key, per_language, r["count"])).otherwise(picked)
    rows = labelled.where(picked)
    return [tuple(r) for r in rows.select(id_col, text_col, label_col).collect()]


def train_language_model(
    docs: DataFrame,
    chosen: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 800,
    clusters: int = 4,
) -> LanguageModel:
    """Fit on a bounded sample, about ``per_language`` texts of each language, of the rows that ``chosen`` allows."""
    rows = sorted(training_rows(docs, chosen, id_col, text_col, label_col, per_language), key=str)
    return fit([r[1] for r in rows], [r[2] for r in rows], clusters)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Every text with a letter gets the nearest language, also if it is rejected
    as too far from all of them. A text that is null, empty or without a letter
    is ``und`` with score 0, and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, score, rejected = shared.value.predict(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(names), pa.array(score.astype(float)), pa.array(rejected)],
            ["id", "lang_pred", "score", "rejected"],
        )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, lang_pred string, score double, rejected boolean").withColumnRenamed(
        "id", id_col
    )


def drop_unknown_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text ``predict_language`` doesn't reject."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array(~shared.value.predict(batch.column(at).to_pylist())[2]))

    return map_batches(docs, run, docs.schema)
