"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into pre-tokens, each distinct pre-token of the corpus is
encoded once (see :mod:`logtide.llm.word_exchange`), and the ids come back to
the documents by position.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm import word_exchange as exchange

#: The split pattern of the byte-level vocabularies; it covers every character of a text.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: one base64 token and one number a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def token_bytes(ranks: dict[bytes, int]) -> list[bytes]:
    """The token-byte table: the bytes of each id, empty for unused ones."""
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def join_bytes(packed: bytes, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens`` and ``ids``, the token ids as packed little-endian 32-bit integers.

    ``decoded_col`` adds the bytes that the ids decode to, to check the round
    trip while the ids are at hand.  A null text counts as empty and has no tokens.  Repeated rows and ids
    give repeated results; other columns are left out.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(ranks)
    id_ddl, id_type = exchange.column_type(docs, id_col)

    def answer(read: exchange.Reader) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        import tiktoken

        encode_word = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=vocabulary.value, special_tokens={}).encode_ordinary
        known: dict[str, list[int]] = {}
        for words, _ in read():
            for w in words:
                if w not in known:
                    known[w] = encode_word(w)
            found = [known[w] for w in words]
            yield np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], "<u4")

    def build(answers: dict[int, Any], bucket_of: np.ndarray, ids: list[Any], lengths: np.ndarray, numbers: np.ndarray, _: Any) -> Iterator[pa.RecordBatch]:
        starts, pieces, base = {}, [np.empty(0, "<u4")], 0
        for b, (sizes, flat) in answers.items():
            starts[b] = base + np.cumsum(sizes) - sizes
            pieces.append(flat)
            base += len(flat)
        start, size, flat = exchange.table(starts, bucket_of), exchange.table({b: a[0] for b, a in answers.items()}, bucket_of), np.concatenate(pieces)
        tokens_of = token_bytes(vocabulary.value) if decoded_col else []
        for first, stop, begin, end in exchange.chunks(lengths):
            words = numbers[begin:end]
            n = size[words]
            before = np.concatenate([[0], np.cumsum(n)])
            tokens = flat[np.repeat(start[words] - before[:-1], n) + np.arange(before[-1])].tobytes()
            at = before[np.concatenate([[0], np.cumsum(lengths[first:stop])])].tolist()
            packed = [tokens[4 * a : 4 * b] for a, b in zip(at, at[1:])]
            columns = [pa.array(ids[first:stop], id_type), pa.array(np.diff(at), pa.int64()), pa.array(packed, pa.binary())]
            if decoded_col:
                columns.append(pa.array([join_bytes(x, tokens_of) for x in packed], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [id_col, "n_tokens", "ids", *([decoded_col] if decoded_col else [])]
    ddl = f"`{id_col}` {id_ddl}, n_tokens long, ids binary" + (f", `{decoded_col}` binary" if decoded_col else "")
    packed = exchange.pack(docs, id_col, text_col, regex.compile(PATTERN).findall)
    return exchange.assemble(exchange.resolve(packed, answer), build, ddl)


def decode(spark: SparkSession, ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that packed token ids stand for, by a join with the token-byte table.

    The table has one entry per token of the vocabulary, so every task holds
    it.  Null ids give null.
    """
    shared = spark.sparkContext.broadcast(token_bytes(ranks))

    @F.pandas_udf("binary")
    def each(packed: pd.Series) -> pd.Series:
        return pd.Series([None if x is None else join_bytes(x, shared.value) for x in packed], dtype=object)

    return each(ids)
