import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hearthcast.llm.token_counts import TokenCounter, count_tokens, worker_counter
from tests.llm.helpers import by_id, documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as f:
        return TokenCounter(f.read(), cache_size=50)


PARTS = ["a", "the", " ", " ", "  ", "\n", "\t", "é", "▁", "</s>", "<0x0A>", "\x00", "　", "漢", "😀", ",", ".", "²."]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.lists(st.sampled_from(PARTS), max_size=9).map("".join), st.text(max_size=20)), max_size=4))
def test_counts_equal_direct_encoding(counter, texts):
    assert counter.count(texts) == [len(counter.processor.encode(t)) for t in texts]


def test_documents(spark, counter):
    texts = [None, "", "the end", "Straße  €", "word and " * 200_000, "x" * 20_000]
    got = by_id(count_tokens(documents(spark, texts), MODEL))
    assert [got[i]["n_tokens"] for i in range(6)] == [len(counter.processor.encode(t or "")) for t in texts]
    assert [got[i]["n_bytes"] for i in range(6)] == [len((t or "").encode()) for t in texts]
    assert count_tokens(documents(spark, ["a"]).where("false"), MODEL).count() == 0


def test_later_tasks_of_a_worker_find_its_cache(spark, counter):
    with open(MODEL, "rb") as f:
        shared = spark.sparkContext.broadcast((f.read(), counter.frequent))
    first = worker_counter("a", shared)
    first.count(["unheardofword"])
    assert worker_counter("a", shared) is first and "unheardofword" in first.table
    assert worker_counter("b", shared) is not first
