import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthcast.llm import toxicity
from hearthcast.llm.toxicity import fit, score_toxicity, train_toxicity_model
from tests.llm.helpers import by_id, documents

# Made-up words for the test: insults share a beginning in each language.
CLEAN = {"en": ["house", "tree", "river", "stone"], "de": ["haus", "baum", "fluss", "stein"]}
INSULT = {"en": "grumbol", "de": "schnorx"}


def sample(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        language = rng.choice(["en", "de"])
        text = [rng.choice(CLEAN[language]) + rng.choice(["", "s", "en"]) for _ in range(rng.randrange(4, 60))]
        if i % 4 == 0:
            text.insert(rng.randrange(len(text)), INSULT[language] + rng.choice(["", "a", "os", "ind"]))
        rows.append((" ".join(text), int(i % 4 == 0), language))
    return rows


@pytest.fixture(scope="module")
def model():
    return fit(*map(list, zip(*sample(600, 1))), steps=200)


def test_held_out_texts(model):
    texts, toxic, _ = zip(*sample(400, 2))
    right = [(s >= 0.5) == bool(t) for s, t in zip(model.scores(list(texts)), toxic)]
    assert sum(right) >= 0.97 * len(right)


def plain_evidence(model, text):
    """The network as training runs it: padded vectors, filters, maxima, one output."""
    padded = (toxicity.words(text) or [b""]) + [b""] * (max(toxicity.WIDTHS) - 1)
    vectors = model.embedding[toxicity.word_buckets(padded)].mean(axis=1)
    n = len(padded) - max(toxicity.WIDTHS) + 1
    answers = [sum(vectors[j : n + j] @ model.filters[w, j] for j in range(w)).max(axis=0) for w in toxicity.WIDTHS]
    return np.maximum(np.concatenate(answers) + model.bias, 0) @ model.output + model.offset


def test_scoring_runs_the_network_that_was_trained(model):
    texts = [t for t, *_ in sample(100, 4)] + ["", "grumbolos", "one grumbola"]
    got = model.evidence(texts, model.tables())[0]
    assert np.abs(got - [plain_evidence(model, t) for t in texts]).max() < 1e-4


def test_whole_text_counts(model, monkeypatch):
    clean = "house tree river " * 3000
    texts = [clean, clean + "grumbolos", None, "", "?"]
    whole = model.scores(texts)
    assert whole[0] < 0.5 <= whole[1] and whole[2] == whole[3] == whole[4] < 0.5
    monkeypatch.setattr(toxicity, "PART", 100)
    assert abs(model.scores(texts) - whole).max() < 1e-4


def test_training_and_scoring_tables(spark):
    rows = sample(300, 3)
    docs = documents(spark, [r[0] for r in rows], lang=[r[2] for r in rows]).withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, r[1]) for i, r in enumerate(rows)] + [(999, None)], "doc_id long, toxic int")
    trained = train_toxicity_model(docs, labels, F.lit(True), per_label=100)
    got = by_id(score_toxicity(docs, trained))
    assert sum((got[i]["score"] >= 0.5) == bool(r[1]) for i, r in enumerate(rows)) >= 0.9 * len(rows)
    assert score_toxicity(docs.where("false"), trained).count() == 0
    unlabelled = train_toxicity_model(docs, labels.where("toxic = 0"), F.lit(True))
    assert score_toxicity(docs, unlabelled).agg(F.max("score")).first()[0] < 0.5
