"""Token counts of whole documents without making their token ids.

The pieces of each distinct pre-token are counted once for the corpus (see
:mod:`logtide.llm.word_exchange`), joined to the documents' pre-token
frequencies and summed.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from logtide.llm import word_exchange as exchange
from logtide.llm.byte_bpe import PATTERN


def read_tokenizer(path: str) -> str:
    """The JSON text of a byte-level BPE tokenizer.

    Other kinds are refused: their pieces depend on more than one pre-token,
    or on a pattern of their own.
    """
    with open(path, encoding="utf-8") as file:
        text = file.read()
    settings = json.loads(text)
    before = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
        raise ValueError(f"{path} has added tokens that take in their surroundings")
    return text


def splitter(tokenizer: str) -> Callable[[str], list[str]]:
    """Cuts a text into pre-tokens, with the tokenizer's added tokens whole, as the library finds them in a text."""
    added = sorted((t["content"] for t in json.loads(tokenizer)["added_tokens"]), key=len, reverse=True)
    words = regex.compile(PATTERN)
    if not added:
        return words.findall
    around = regex.compile("(" + "|".join(map(regex.escape, added)) + ")")

    def split(text: str) -> list[str]:
        if not any(a in text for a in added):
            return words.findall(text)
        return [w for i, part in enumerate(around.split(text)) for w in ([part] if i % 2 else words.findall(part))]

    return split


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, ``n_bytes`` of UTF-8 and ``n_tokens``.

    ``tokenizer`` is the text from :func:`read_tokenizer`.  A null text counts
    as empty.  Repeated rows and ids give repeated results; other columns are
    left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    id_ddl, id_type = exchange.column_type(docs, id_col)

    def answer(read: exchange.Reader) -> Iterator[np.ndarray]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        library, known = Tokenizer.from_str(shared.value), {}
        for words, _ in read():
            new = [w for w in words if w not in known]
            known.update(zip(new, (len(e) for e in library.encode_batch_fast(new, add_special_tokens=False))))
            yield np.array([(known[w], len(w.encode())) for w in words], np.int64)

    def build(answers: dict[int, Any], bucket_of: np.ndarray, ids: list[Any], lengths: np.ndarray, numbers: np.ndarray, times: np.ndarray) -> Iterator[pa.RecordBatch]:
        document = np.repeat(np.arange(len(ids)), lengths)
        sums = []
        for column in (1, 0):
            each = exchange.table({b: a[:, column] for b, a in answers.items()}, bucket_of)
            sums.append(np.bincount(document, each[numbers] * times, len(ids)).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *map(pa.array, sums)], [id_col, "n_bytes", "n_tokens"])

    packed = exchange.pack(docs, id_col, text_col, splitter(tokenizer), ordered=False)
    return exchange.assemble(exchange.resolve(packed, answer), build, f"`{id_col}` {id_ddl}, n_bytes long, n_tokens long")
