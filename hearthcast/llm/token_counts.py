"""Counts tokens without encoding each text as a whole.

No entry of the vocabulary goes on with a space after another character, so a
text's token count is the sum over its pre-tokens: the parts between single
spaces. Most are found in a table of the vocabulary's own whole words, the
frequent ones, which is broadcast once; the others are encoded and remembered
in a bounded cache of each Python worker. Pre-tokens never leave their task.
"""

from __future__ import annotations

import hashlib
import re
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm.text import map_batches

#: Stands for a space inside the vocabulary.
SPACE_PIECE = "▁"

#: Pre-tokens that a worker remembers before it starts anew.
CACHE_SIZE = 500_000

#: Characters of text that are looked up together.
CHUNK = 2_000_000

SPACED = re.compile(r" +[^ ]*")

#: The counter of the model last used in this Python worker, under the model's digest: later tasks find its cache filled.
_worker: dict[str, TokenCounter] = {}


class TokenCounter:
    """Counts tokens of whole texts with the SentencePiece ``model``; ``frequent`` has the counts of frequent pre-tokens."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None, cache_size: int = CACHE_SIZE):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.frequent = self._vocabulary_words() if frequent is None else frequent
        self.table = dict(self.frequent)
        self.cache_size = cache_size

    def _encoded(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.processor.encode(texts, num_threads=1)]

    def _vocabulary_words(self) -> dict[str, int]:
        """Counts of the words that the vocabulary holds with the space before them."""
        pieces = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        if any(SPACE_PIECE in p.lstrip(SPACE_PIECE) for p in pieces) or self._encoded(["  "]) != self._encoded(["▁ "]):
            raise ValueError("this tokenizer joins characters across spaces, or changes white space")
        words = [p[1:] for p in pieces if len(p) > 1 and p[0] == SPACE_PIECE != p[1]]
        # A space at the end of a text has no word after it.
        return dict(zip(words, self._encoded(words))) | {"": 1}

    def _parts(self, text: str) -> list[str]:
        # The tokenizer puts one space before a text, and so before every pre-token alone.
        if "  " in text or text[0] == " ":
            return [p[1:] for p in SPACED.findall(" " + text)]
        return text.split(" ")

    def count(self, texts: list[str | None]) -> list[int]:
        """Token counts of ``texts``, looking up those of some ``CHUNK`` characters at once."""
        counts: list[int] = []
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text or "")
            if size >= CHUNK or i == len(texts):
                counts += self._count(texts[start:i])
                start, size = i, 0
        return counts

    def _count(self, texts: list[str | None]) -> list[int]:
        # A text that holds the space piece itself can't be cut safely.
        whole = [t is not None and SPACE_PIECE in t for t in texts]
        parts = [self._parts(t) if t and not w else [] for t, w in zip(texts, whole)]
        new = list(set().union(*parts).difference(self.table))
        if len(self.table) + len(new) > len(self.frequent) + self.cache_size:
            self.table = dict(self.frequent)
            new = list(set().union(*parts).difference(self.table))
        self.table.update(zip(new, self._encoded(new)))
        known = self.table.__getitem__
        return [self._encoded([t])[0] if w else sum(map(known, p)) for t, w, p in zip(texts, whole, parts)]


def worker_counter(digest: str, shared: Broadcast) -> TokenCounter:
    """This worker's counter for the model with that ``digest``, made from ``shared`` if it has none."""
    if digest not in _worker:
        _worker.clear()
        _worker[digest] = TokenCounter(*shared.value)
    return _worker[digest]


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of its text in UTF-8 and ``n_tokens``.

    Tokens are those of the SentencePiece model in ``model_file``, a file the driver can
    read, without begin or end tokens. Null and empty texts have none.
    """
    model = Path(model_file).read_bytes()
    shared = docs.sparkSession.sparkContext.broadcast((model, TokenCounter(model).frequent))
    digest = hashlib.sha256(model).hexdigest()

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = pa.array(worker_counter(digest, shared).count(batch.column(1).to_pylist()), pa.int64())
        return pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), counts], ["id", "n_bytes", "n_tokens"])

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)
