"""Scores texts for toxicity with a small convolutional network.

Words are embedded by hashing the word and two of its prefixes, filters of
several widths slide over the whole text, and the largest response of each
filter decides. The network is trained in numpy on a bounded sample of labelled
texts. Thresholds are calibrated by language, which is told from the text alone
by the words that training texts of each language use.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches, words

BUCKETS, DIMENSIONS, FILTERS, WIDTHS = 1 << 15, 8, 8, (1, 2, 3)
PREFIXES = (4, 6)

#: Buckets found in fewer training texts stay without meaning.
RARE = 4

#: Words that pass through the filters at once; longer texts go through in overlapping parts.
PART = 40_000


def word_buckets(vocabulary: list[bytes]) -> np.ndarray:
    """Hash buckets of each word and of its prefixes, a row per word."""
    hashed = [[crc32(w), *(crc32(w[:n], n) for n in PREFIXES)] for w in vocabulary]
    return np.array(hashed, dtype=np.int64).reshape(-1, 1 + len(PREFIXES)) % BUCKETS


@dataclass
class ToxicityModel:
    """Embeddings, a matrix per filter width and place, and the output layer on the pooled responses."""

    embedding: np.ndarray
    filters: dict[tuple[int, int], np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    languages: np.ndarray = field(default_factory=lambda: np.zeros((BUCKETS, 1), np.float32))
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))

    @classmethod
    def start(cls, rng: np.random.Generator) -> ToxicityModel:
        places = [(w, j) for w in WIDTHS for j in range(w)]
        n = len(WIDTHS) * FILTERS
        return cls(
            rng.normal(0, 0.3, (BUCKETS, DIMENSIONS)),
            {p: rng.normal(0, 0.5, (DIMENSIONS, FILTERS)) for p in places},
            np.zeros(n),
            rng.normal(0, 0.3, n),
        )

    def tables(self) -> np.ndarray:
        """Responses of every filter place to every bucket, so that scoring only looks them up."""
        return np.concatenate([self.embedding @ f for f in self.filters.values()], axis=1).astype(np.float32)

    def evidence(self, texts: list[str | None], tables: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of toxicity before calibration, and the number of the language, of each whole text."""
        pooled = np.full((len(texts), len(self.bias)), -np.inf, np.float32)
        language = np.zeros((len(texts), self.languages.shape[1]), np.float32)
        parts: list[tuple[int, int, list[bytes]]] = []
        size = 0
        for i, text in enumerate(texts):
            found = words(text)
            for at in range(0, max(1, len(found)), PART):
                # The words after the part's own ones only complete the filters' last places.
                own = min(PART, len(found) - at)
                parts.append((i, own, found[at : at + own + max(WIDTHS) - 1]))
                size += own
                if size >= PART:
                    self._respond(parts, tables, pooled, language)
                    parts, size = [], 0
        self._respond(parts, tables, pooled, language)
        return np.maximum(pooled + self.bias, 0) @ self.output + self.offset, language.argmax(axis=1)

    def _respond(self, parts, tables, pooled, language) -> None:
        if not parts:
            return
        codes: dict[bytes, int] = {b"": 0}  # the empty word stands after each part and answers nothing
        flat: list[int] = []
        starts, ends = [], []
        for _, own, part in parts:
            starts.append(len(flat))
            ends.append(len(flat) + max(own, 1))
            flat += [codes.setdefault(w, len(codes)) for w in part] or [0]
            flat += [0] * max(WIDTHS)
        buckets = word_buckets(list(codes))
        answers = tables[buckets].mean(axis=1)
        answers[0] = 0
        at, owners = np.array(flat), np.array([i for i, *_ in parts])
        edges = np.stack([starts, ends], axis=1).ravel()
        n = len(at) - max(WIDTHS) + 1
        column = 0
        for k, width in enumerate(WIDTHS):
            total = np.zeros((n, FILTERS), np.float32)
            for j in range(width):
                total += answers[:, column : column + FILTERS][at[j : n + j]]
                column += FILTERS
            best = np.maximum.reduceat(total, edges)[::2]
            np.maximum.at(pooled[:, k * FILTERS : (k + 1) * FILTERS], owners, best)
        told = self.languages[buckets[:, 0]]
        told[0] = 0
        np.add.at(language, owners, np.add.reduceat(told[at], edges)[::2])

    def scores(self, texts: list[str | None], tables: np.ndarray | None = None) -> np.ndarray:
        """From 0 to 1; at the threshold of the text's language it is 0.5."""
        evidence, language = self.evidence(texts, self.tables() if tables is None else tables)
        return 1 / (1 + np.exp(-np.clip(evidence - self.thresholds[language], -30, 30)))


def fit(
    texts: list[str], toxic: list[int], languages: list[str | None], steps: int = 500, batch: int = 32, seed: int = 42
) -> ToxicityModel:
    """Train with Adagrad on batches that hold as many toxic texts as others, then calibrate on every fifth text."""
    rng = np.random.default_rng(seed)
    model, label = ToxicityModel.start(rng), np.array(toxic, dtype=float)
    spare = np.arange(len(texts)) % 5 == 0
    groups = [np.flatnonzero((label == c) & ~spare) for c in (0, 1)]
    if not all(len(g) for g in groups):
        # Nothing tells toxic texts from others: every text gets a score near 0.
        model.output[:], model.offset = 0, -5.0
        return model
    split = [words(t) or [b""] for t in texts]
    buckets = [word_buckets(w + [b""] * (max(WIDTHS) - 1)) for w in split]
    # Buckets of words found in hardly any text could only learn those texts by heart.
    found_in = np.zeros(BUCKETS, dtype=int)
    for b in buckets:
        found_in[np.unique(b)] += 1
    # The padding stays a zero vector, as scoring takes it.
    found_in[word_buckets([b""])] = 0
    model.embedding[found_in < RARE] = 0
    tuned = [model.embedding, *model.filters.values(), model.bias, model.output]
    squares = [np.full(p.shape, 1e-6) for p in tuned]
    rate = 0.1
    for _ in range(steps):
        chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups])
        vectors = [model.embedding[buckets[i]].mean(axis=1) for i in chosen]
        pooled, peaks = np.empty((batch, len(model.bias))), np.empty((batch, len(model.bias)), dtype=int)
        for b, v in enumerate(vectors):
            n = len(v) - max(WIDTHS) + 1
            for k, width in enumerate(WIDTHS):
                answer = sum(v[j : n + j] @ model.filters[width, j] for j in range(width))
                at = slice(k * FILTERS, (k + 1) * FILTERS)
                peaks[b, at] = answer.argmax(axis=0)
                pooled[b, at] = answer.max(axis=0)
        active = np.maximum(pooled + model.bias, 0)
        error = (1 / (1 + np.exp(-np.clip(active @ model.output + model.offset, -30, 30))) - label[chosen]) / batch
        back = error[:, None] * model.output * (active > 0)
        steps_by_filter, rows, changes = [], [], []
        for (width, j), f in model.filters.items():
            at = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
            seen = np.stack([v[p + j] for v, p in zip(vectors, peaks[:, at])])
            steps_by_filter.append(np.einsum("bf,bfd->df", back[:, at], seen))
            rows.append(np.stack([buckets[i][p + j] for i, p in zip(chosen, peaks[:, at])]).reshape(-1, 1 + len(PREFIXES)))
            changes.append((back[:, at, None] * f.T[None]).reshape(-1, DIMENSIONS) / (1 + len(PREFIXES)))
        touched, place = np.unique(np.concatenate(rows), return_inverse=True)
        slope = np.zeros((len(touched), DIMENSIONS))
        np.add.at(slope, place.reshape(-1, 1 + len(PREFIXES)), np.concatenate(changes)[:, None, :])
        slope[found_in[touched] < RARE] = 0
        squares[0][touched] += slope**2
        model.embedding[touched] -= rate * slope / np.sqrt(squares[0][touched])
        for p, s, g in zip(tuned[1:], squares[1:], [*steps_by_filter, back.sum(axis=0), active.T @ error]):
            s += g**2
            p -= rate * 0.3 * g / np.sqrt(s)
        model.offset -= rate * error.sum()
    _learn_languages(model, split, languages)
    _calibrate(model, texts, label, spare)
    return model


def _learn_languages(model: ToxicityModel, split: list[list[bytes]], languages: list[str | None]) -> None:
    """Log-probability of each word bucket in each language."""
    names = sorted({la for la in languages if la is not None}) or [None]
    counts = np.full((BUCKETS, len(names)), 0.1)
    for found, language in zip(split, languages):
        if language is not None:
            counts[:, names.index(language)] += np.bincount(word_buckets(found)[:, 0], minlength=BUCKETS)
    model.languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)


def _calibrate(model: ToxicityModel, texts: list[str], label: np.ndarray, spare: np.ndarray) -> None:
    """Per language, the threshold with the best F1 on spare texts; that of all texts where toxic ones are few."""
    texts, label = [t for t, s in zip(texts, spare) if s], label[spare]
    evidence, language = model.evidence(texts, model.tables())

    def best(chosen: np.ndarray, otherwise: float) -> float:
        if not 5 <= label[chosen].sum() < chosen.sum():
            return otherwise
        order = np.argsort(-evidence[chosen])
        value, hits = evidence[chosen][order], np.cumsum(label[chosen][order])
        top = int(np.argmax(2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])))
        return float((value[top] + value[min(top + 1, len(value) - 1)]) / 2)

    overall = best(np.ones(len(label), dtype=bool), 0.0)
    model.thresholds = np.array([best(language == i, overall) for i in range(model.languages.shape[1])])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    chosen: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    language_col: str = "lang",
    per_label: int = 3000,
) -> ToxicityModel:
    """Fit on at most ``per_label`` toxic and as many other texts, of the labelled ids that ``chosen`` allows."""
    known = labels.where(chosen & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("labelled_id"), label_col)
    order = F.xxhash64(F.lit("toxicity sample"), "labelled_id")
    picked = [known.where(F.col(label_col) == c).orderBy(order, "labelled_id").limit(per_label) for c in (0, 1)]
    rows = docs.select(F.col(id_col), F.col(text_col), F.col(language_col).alias("language")).join(
        F.broadcast(picked[0].union(picked[1]).withColumnRenamed(label_col, "label")), F.col(id_col) == F.col("labelled_id")
    )
    sample = sorted(((r[0], r[1] or "", r["label"], r["language"]) for r in rows.collect()), key=lambda r: crc32(str(r).encode()))
    return fit([r[1] for r in sample], [r[2] for r in sample], [r[3] for r in sample])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``score`` from 0 to 1, toxic from 0.5 on. Null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables()))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        trained, tables = shared.value
        scores = trained.scores(batch.column(1).to_pylist(), tables).astype(float)
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, score double").withColumnRenamed("id", id_col)
