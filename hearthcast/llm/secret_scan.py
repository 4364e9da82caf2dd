"""Finds credentials in texts and sorts out false alarms with a random forest.

Every token of 16 characters or more that mixes letters and digits is a candidate, and so is
the value after a credential name such as ``password`` or ``api_key``, whatever its length and
characters. A forest trained from labelled findings tells credentials from checksums, serial numbers
and the like by the candidate's length, how ordinary its character transitions
are, how much of it dictionary words cover, the path it was found under and the
words beside it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from operator import itemgetter

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches, map_streams
from hearthcast.session import checkpoint_dir

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{16,}(?![A-Za-z0-9+/_-])")
WORD = re.compile(r"[^\W\d_]+")

#: A credential name in lower case, the rest of its identifier, and what separates it from its value. The identifier
#: is read up to the next name only, so that a long run of names is read once.
NAME = "(?:password|passwd|passphrase|pwd|token|secret|key)"
NAMED = re.compile(rf"""{NAME}(?:(?!{NAME})[\w-])*+[\\"'`*\])]*+(?:\s*+(?P<sign>[:=>]++|is\b)\s*+|[ \t]++)""")
#: Values in quotes, which may be escaped, end at the same quote in their line.
QUOTED = re.compile(r"""(["'`])((?:\\.|(?!\1)[^\\\n])++)\1|(\\+["'`])(.+?)\3""")
#: Other values end at white space, a closing tag or the next ``name=`` of a list.
PLAIN = re.compile(r"""["'`]*+((?:[^\s&;,<]|[&;,](?![\w.-]++=)|<(?!/))++)""")

#: Characters on either side of a candidate in which its neighbouring words are looked for, and their number.
REACH, NEIGHBOURS = 60, 3

#: Parts of a candidate in one Arrow batch.
PIECE = 50_000


def named_values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the value after each credential name; punctuation after a value without quotes isn't part of it."""
    seen = 0
    # The one letter whose lower case is longer is replaced, so that places stay the same.
    for name in NAMED.finditer(text.replace("\u0130", "i").lower()):
        if quoted := QUOTED.match(text, name.end()):
            yield quoted.span(2 if quoted[2] else 4)
        # A value may hold further names and signs, as in key=key=key=: they are part of it.
        elif not (name["sign"] and name.end() < seen) and (plain := PLAIN.match(text, name.end())):
            seen = plain.end() if name["sign"] else seen
            value = plain[1].rstrip(".,;&)]}>\"'`") or plain[1]
            yield plain.start(1), plain.start(1) + len(value)


def candidates(text: str | None) -> Iterator[tuple[int, str, list[str]]]:
    """Start, string and neighbouring words (nearest first, ``<`` before and ``>`` after) of each candidate.

    A token inside a longer value is a candidate of its own.
    """
    text = text or ""
    for start, end in sorted({*(m.span() for m in CANDIDATE.finditer(text)), *named_values(text)}):
        before = WORD.findall(text[max(0, start - REACH) : start].lower())[::-1][:NEIGHBOURS]
        after = WORD.findall(text[end : end + REACH].lower())[:1]
        yield start, text[start:end], [*(f"<{w}" for w in before), *(f">{w}" for w in after)]


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """A row per candidate: ``id``, ``path``, ``start`` (in characters), ``candidate`` and ``neighbours``."""
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, found = [], []
        for i, text in enumerate(batch.column(1).to_pylist()):
            for candidate in candidates(text):
                rows.append(i)
                found.append(candidate)
        start, strings, near = zip(*found) if found else ((), (), ())
        at = pa.array(rows, pa.int64())
        arrays = [batch.column(0).take(at), batch.column(2).take(at), pa.array(start, pa.int64())]
        arrays += [pa.array(strings, pa.string()), pa.array(near, pa.list_(pa.string()))]
        return pa.RecordBatch.from_arrays(arrays, ["id", "path", "start", "candidate", "neighbours"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(path_col).cast("string").alias("path"))
    return map_batches(rows, run, f"id {kind}, path string, start long, candidate string, neighbours array<string>")


@dataclass
class FindingFeatures:
    """What the features know from training: log-odds of words and path parts, and transitions."""

    words: dict[str, float]
    paths: dict[str, float]
    transitions: dict[str, float]

    def of(self, candidate: str, neighbours: list[str] | None, path: str | None, known: list[dict] | None) -> list[float]:
        """``known`` holds the longest dictionary word that starts ``at`` a place of the candidate, by its ``size``."""
        low = candidate.lower()
        pairs = [self.transitions.get(low[i : i + 2], -9.0) for i in range(len(low) - 1)]
        covered = end = 0
        for word in sorted(known or [], key=itemgetter("at")):
            if word["at"] >= end:
                covered += word["size"]
                end = word["at"] + word["size"]
        near = [self.words.get(w, 0.0) for w in neighbours or []]
        parts = [self.paths.get(p, 0.0) for p in re.findall(r"\w+", path or "")]
        return [
            float(len(candidate)),
            sum(pairs) / max(1, len(pairs)),
            covered / max(1, len(low)),
            sum(parts),
            near[0] if near else 0.0,
            max(near, default=0.0),
            min(near, default=0.0),
            sum(c.isdigit() for c in candidate) / max(1, len(candidate)),
            sum(c.isupper() for c in candidate) / max(1, len(candidate)),
        ]


def _log_odds(rows: list[tuple[list[str], int]]) -> dict[str, float]:
    """Smoothed log-odds of a finding being a secret, for each word that several findings have beside them."""
    counts = {label: Counter(w for words, y in rows if y == label for w in set(words)) for label in (0, 1)}
    total = {label: 1 + sum(y == label for _, y in rows) for label in (0, 1)}
    both = counts[0] + counts[1]
    return {
        w: math.log((counts[1][w] + 0.5) / total[1]) - math.log((counts[0][w] + 0.5) / total[0]) for w in both if both[w] >= 3
    }


def text_statistics(docs: DataFrame, text_col: str = "text") -> tuple[dict[str, float], DataFrame]:
    """Log-shares of the letter pairs, and a dictionary, from the words a-z of all texts.

    The dictionary is a table of every ``word`` of 4 to 12 letters that occurs three times or more.
    """
    checkpoint_dir(docs.sparkSession)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        words: Counter[str] = Counter()
        for text in batch.column(0).to_pylist():
            words.update(re.findall("[a-z]+", (text or "").lower()))
        parts = Counter({w: n for w, n in words.items() if 4 <= len(w) <= 12})
        for w, n in words.items():
            for i in range(len(w) - 1):
                parts[w[i : i + 2]] += n
        return pa.RecordBatch.from_arrays([pa.array(parts.keys(), pa.string()), pa.array(parts.values(), pa.int64())], ["part", "n"])

    counted = map_batches(docs.select(text_col), run, "part string, n long").groupBy("part").agg(F.sum("n").alias("n")).checkpoint()
    pairs = {r.part: r.n for r in counted.where(F.length("part") == 2).collect()}
    total = sum(pairs.values())
    words = counted.where((F.length("part") > 2) & (F.col("n") >= 3)).select(F.col("part").alias("word"))
    return {p: math.log(n / total) for p, n in pairs.items()}, words


def known_words(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per different candidate with a dictionary word in it: its ``digest``, and the longest word at each place as ``known``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for digest, candidate in zip(*(c.to_pylist() for c in batch.columns)):
                low = candidate.lower()
                places = [(m.start(), m.end()) for m in re.finditer("[a-z]{4,}", low)]
                parts = ((i, low[i : i + n]) for start, end in places for i in range(start, end - 3) for n in range(4, min(12, end - i) + 1))
                while piece := list(islice(parts, PIECE)):
                    at, words = zip(*piece)
                    columns = [pa.array([digest] * len(at)), pa.array(at, pa.int32()), pa.array(words)]
                    yield pa.RecordBatch.from_arrays(columns, ["digest", "at", "word"])

    different = findings.select(F.md5("candidate").alias("digest"), "candidate").distinct()
    found = map_streams(different, run, "digest string, at int, word string").join(dictionary, "word", "left_semi")
    longest = found.groupBy("digest", "at").agg(F.max(F.length("word")).alias("size"))
    return longest.groupBy("digest").agg(F.collect_list(F.struct("at", "size")).alias("known"))


@dataclass
class SecretModel:
    features: FindingFeatures
    dictionary: DataFrame
    forest: RandomForestClassificationModel | None


def _with_features(findings: DataFrame, features: FindingFeatures, dictionary: DataFrame) -> DataFrame:
    """``findings``, a stored table, with the ``features`` of each."""
    shared = findings.sparkSession.sparkContext.broadcast(features)
    known = known_words(findings, dictionary)
    findings = findings.join(known, F.md5("candidate") == F.col("digest"), "left").drop("digest")
    names = findings.columns
    at = [names.index(c) for c in ("candidate", "neighbours", "path", "known")]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = [shared.value.of(*row) for row in zip(*(batch.column(i).to_pylist() for i in at))]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.list_(pa.float64()))], [*names, "values"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in findings.schema)
    return map_batches(findings, run, f"{schema}, values array<double>").withColumn("features", array_to_vector("values")).drop("known")


def train_secret_model(
    labelled: DataFrame, docs: DataFrame, text_col: str = "text", most: int = 20_000, trees: int = 40, seed: int = 42
) -> SecretModel:
    """Train on at most ``most`` labelled findings: rows of ``find_candidates`` with a ``label`` of 1 (secret) or 0.

    Transitions and the dictionary come from all texts of ``docs``.
    If all labels agree, every finding later gets probability 1: nothing is sorted out.
    """
    order = F.xxhash64(F.lit(seed), "id", "start", "candidate")
    checkpoint_dir(docs.sparkSession)
    # Written once: the features and the forest both read it.
    sample = labelled.where("label IN (0, 1)").orderBy(order, "label").limit(most).checkpoint()
    rows = sample.select("neighbours", "path", "label").collect()
    transitions, dictionary = text_statistics(docs, text_col)
    features = FindingFeatures(
        _log_odds([(r.neighbours or [], r.label) for r in rows]),
        _log_odds([(re.findall(r"\w+", r.path or ""), r.label) for r in rows]),
        transitions,
    )
    if len({r.label for r in rows}) < 2:
        return SecretModel(features, dictionary, None)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    train = _with_features(sample, features, dictionary).select("features", "label")
    return SecretModel(features, dictionary, forest.fit(train))


def score_findings(findings: DataFrame, model: SecretModel) -> DataFrame:
    """``findings`` with the ``probability`` of each to be a secret."""
    if model.forest is None:
        return findings.withColumn("probability", F.lit(1.0))
    checkpoint_dir(findings.sparkSession)
    # Written once: the dictionary lookup and the features both read it.
    scored = model.forest.transform(_with_features(findings.checkpoint(), model.features, model.dictionary))
    return scored.select(*findings.columns, F.get(vector_to_array("probability"), F.lit(1)).alias("probability"))
