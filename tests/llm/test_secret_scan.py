import hashlib
import math
import random

import pytest
from pyspark.sql import functions as F

from hearthcast.llm.secret_scan import (
    FindingFeatures,
    candidates,
    find_candidates,
    known_words,
    score_findings,
    text_statistics,
    train_secret_model,
)
from tests.llm.helpers import documents


def made_up_texts(n, seed):
    """Random strings made up for the test, beside words that name a credential or a checksum."""
    rng = random.Random(seed)
    texts, labels = [], []
    for i in range(n):
        string = "".join(rng.choice("0123456789abcdef") for _ in range(rng.choice([20, 32, 40])))
        secret = i % 2
        name = rng.choice(["password", "api_key", "token"] if secret else ["checksum", "commit", "etag"])
        texts.append(f"some words before {name} = {string} and after")
        labels.append(secret)
    return texts, labels


def test_candidates_have_their_place_and_neighbours():
    text = "the key is abcdef0123456789abc, not abcdefghijklmnopqrstuvwxyz or 1234567890123456789"
    [(start, string, near)] = candidates(text)
    assert text[start : start + len(string)] == string == "abcdef0123456789abc"
    assert near == ["<is", "<key", "<the", ">not"]
    assert not [*candidates(None)] and not [*candidates("")]


def test_long_tokens_and_all_values_after_a_credential_name_are_candidates():
    # All credentials here are made up for the test.
    for size in (8, 400, 500_000):
        assert [c[:2] for c in candidates("see " + "a1" * size)] == [(4, "a1" * size)]
    values = {
        "password=Tr0ub4dor3": ["Tr0ub4dor3"],
        "İ DB_PASSWORD: hunter2, then": ["hunter2"],
        'config["api_key"] = "only letters here"': ["only letters here"],
        r'{\"secret\": \"p@ss,w0rd\"}': ["p@ss,w0rd"],
        r"token => 'it\'s'": [r"it\'s"],
        "login --password hunter2": ["hunter2"],
        "Server=a;Password=x!;Token=y;User=z": ["x!", "y"],
        "<password>x<y</password>": ["x<y"],
        "secret key: abc": ["key:", "abc"],
        "pwd=abcdefgh12345678$": ["abcdefgh12345678", "abcdefgh12345678$"],
        'the password="" and a keyboard': [],
    }
    assert {text: [c[1] for c in candidates(text)] for text in values} == values
    assert all(text[start:].startswith(string) for text in values for start, string, _ in candidates(text))


def test_runs_of_names_are_read_once():
    assert [len(c[1]) for c in candidates("key=" * 200_000)] == [4 * 199_999]
    assert not [*candidates("key" * 200_000)]


def test_forest_tells_secrets_from_checksums(spark):
    texts, labels = made_up_texts(600, 1)
    docs = documents(spark, texts + [None, ""]).withColumn("label", F.lit("clash"))
    truth = spark.createDataFrame(list(enumerate(labels)), "id long, label int")
    labelled = find_candidates(docs).join(truth, "id")
    model = train_secret_model(labelled.where("id < 400"), docs, trees=15)
    rows = score_findings(labelled.where("id >= 400"), model).collect()
    assert len(rows) == 200 and sum((r.probability >= 0.5) == bool(r.label) for r in rows) >= 190
    assert score_findings(find_candidates(docs.where("false")), model).count() == 0
    one_sided = train_secret_model(labelled.where("label = 1"), docs)
    assert {r.probability for r in score_findings(labelled, one_sided).collect()} == {1.0}


def test_statistics_cover_all_texts_and_only_plain_letters(spark):
    rows = [(None,), ("",), ("ÄÖ 12",), *[("of",)] * 1500, ("Zebra zebra, zebra of",), ("quagga quagga",)]
    pairs, dictionary = text_statistics(spark.createDataFrame(rows, "text string"))
    assert [r.word for r in dictionary.collect()] == ["zebra"]
    # 1501 times "of", four pairs in each of three zebras, five in each of two quaggas
    assert pairs["of"] == pytest.approx(math.log(1501 / (1501 + 12 + 10)))
    pairs, dictionary = text_statistics(spark.createDataFrame([], "text string"))
    assert pairs == {} and dictionary.count() == 0


def test_rare_words_of_a_large_corpus_cover_candidates(spark):
    texts = spark.createDataFrame([("of " * 200_000,), ("zebra stripe stripes",)] + [("zebra stripe stripes",)] * 2, "text string")
    found = ["Zebra_stripes9", "zebrastripez", "xxzebr4", "Zebra_stripes9", "a" * 200_000, ""]
    known = known_words(spark.createDataFrame([(c,) for c in found], "candidate string"), text_statistics(texts)[1])
    got = {r.digest: sorted(map(tuple, r.known)) for r in known.collect()}
    digest = {c: hashlib.md5(c.encode()).hexdigest() for c in found}
    assert got == {digest["Zebra_stripes9"]: [(0, 5), (6, 7)], digest["zebrastripez"]: [(0, 5), (5, 6)]}
    plain = FindingFeatures({}, {}, {})
    assert plain.of("zebrastripez", None, None, [{"at": 5, "size": 6}, {"at": 3, "size": 4}, {"at": 0, "size": 5}])[2] == 11 / 12
