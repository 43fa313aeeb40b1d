"""Encoding a corpus to token ids and back."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame

from babillard.llm import flat
from babillard.llm.tokenizer import Encoder, Vocabulary


class Tokens:
    """Encodes Arrow columns; a task keeps the words it has met.  The
    vocabulary reaches the tasks as a broadcast of fixed size."""

    def __init__(self, docs: DataFrame, vocabulary: str):
        self.shared, self.encoder = flat.Shared(docs.sparkSession, Vocabulary(vocabulary)), None

    def rows(self, column: pa.Array):
        """The ids of each text, in order, as uint32 arrays."""
        self.encoder = self.encoder or Encoder(self.shared.value)
        for _, data, offsets in flat.text_slices(column, flat.SHORT_BYTES):
            ids, at = self.encoder.encode(data, offsets)
            for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
                yield ids[a:b]


def encode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``ids`` (array of token ids) and ``decoded``, the text that
    they stand for.  ``vocabulary`` is the path of a byte-level BPE file on the
    driver.  A null or empty text has no ids and decodes to the empty text."""
    tokens = Tokens(docs, vocabulary)

    def compute(column: pa.Array) -> list:
        ids = [x.view("int32") for x in tokens.rows(column)]
        texts = [tokens.encoder.decode(x) for x in ids]
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(texts, pa.string())]

    return flat.add_columns(docs, "ids array<int>, decoded string", compute)


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with ``n_tokens``, ``ids_sha256`` (of the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (of the decoded text)."""
    tokens = Tokens(docs, vocabulary)

    def compute(column: pa.Array) -> list:
        counts, ids, texts = [], [], []
        for x in tokens.rows(column):
            counts.append(len(x))
            ids.append(hashlib.sha256(x.astype("<u4")).hexdigest())
            texts.append(hashlib.sha256(tokens.encoder.decode(x).encode()).hexdigest())
        return [pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]

    return flat.add_columns(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", compute)
