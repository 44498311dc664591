"""Keep the token ids of a corpus in compact files, in document order, and read them back.

The ids of all documents form one long row, as training reads them.  Blocks of
:data:`BLOCK` ids are packed by patched frame of reference: the block's
smallest id is subtracted, the rest is packed at a width that fits most of
it, and the few larger ones go to a list of exceptions.

A folder of token files holds two Parquet tables, so that any store Spark
writes to will do and a lost task is simply written again:

* ``runs``: each row has some whole documents (``ids``, ``lengths``), the bytes
  of their blocks (``packed``) and the index of where each block starts
  (``block_starts``).  ``shard`` and ``start`` give the place of the first token
  within its shard.
* ``shards``: the place of each shard's first token in the whole corpus.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.llm.piece_cache import text_encoder
from logtide.llm.word_exchange import column_type

#: Ids in a block.
BLOCK = 4096
#: Ids in a row of the files, unless one document has more.
RUN = 1 << 20
#: Of the ids of a block, so many per cent fit the packed width.
FITTING = 95
HEADER = struct.Struct("<IBH")


def pack_block(ids: np.ndarray) -> bytes:
    """Up to :data:`BLOCK` unsigned 32-bit ids as smallest id, width, number of exceptions, packed bits, places and high bits of the exceptions."""
    low = int(ids.min())
    above = ids - np.uint32(low)
    at = len(ids) * FITTING // 100 if len(ids) > 20 else len(ids) - 1
    width = int(np.partition(above, at)[at]).bit_length()
    high = above >> np.uint32(width) if width < 32 else np.zeros_like(above)
    places = np.flatnonzero(high)
    bits = (above[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    return HEADER.pack(low, width, len(places)) + np.packbits(bits).tobytes() + places.astype("<u2").tobytes() + high[places].astype("<u4").tobytes()


def unpack_block(packed: bytes, start: int, count: int) -> np.ndarray:
    """The ``count`` ids of the block that begins at byte ``start``."""
    low, width, exceptions = HEADER.unpack_from(packed, start)
    start += HEADER.size
    size = (count * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, size, start), count=count * width).reshape(count, width)
    ids = np.zeros(count, np.uint32)
    for i in range(width):
        ids |= bits[:, i].astype(np.uint32) << np.uint32(i)
    places = np.frombuffer(packed, "<u2", exceptions, start + size)
    ids[places] |= np.frombuffer(packed, "<u4", exceptions, start + size + 2 * exceptions) << np.uint32(width)
    return ids + np.uint32(low)


def pack(ids: np.ndarray) -> tuple[bytes, list[int]]:
    """All blocks of ``ids`` end to end, and the byte where each starts."""
    blocks = [pack_block(ids[i : i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    return b"".join(blocks), np.cumsum([0, *map(len, blocks)])[:-1].tolist()


def unpack(packed: bytes, block_starts: list[int], count: int, first: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from place ``first`` up to ``stop`` of ``count`` packed ones; only the blocks that hold them are read."""
    stop = count if stop is None else min(stop, count)
    if first >= stop:
        return np.empty(0, np.uint32)
    blocks = range(first // BLOCK, (stop - 1) // BLOCK + 1)
    ids = np.concatenate([unpack_block(packed, block_starts[b], min(BLOCK, count - b * BLOCK)) for b in blocks])
    return ids[first - blocks[0] * BLOCK : stop - blocks[0] * BLOCK]


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to the new folder ``path``, each document followed by ``end_id``.

    ``tokenizer`` is the text from :func:`logtide.llm.token_counts.read_tokenizer`.
    Documents stand in ascending order of their ids, null ids first and equal
    ids by a hash of their text.  A null text counts as empty and leaves just
    the end id.  Repeated rows are written each time, other columns are left
    out, and an empty table gives files without rows.

    Texts are sorted before they are encoded, so each is encoded once.  Equal
    ids may be any share of the rows; they are spread over tasks by text and
    then by row.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    id_ddl, id_type = column_type(docs, id_col)
    schema = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(id_type)), ("lengths", pa.list_(pa.int64())), ("block_starts", pa.list_(pa.int64())), ("packed", pa.binary())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = text_encoder(shared.value)
        end, shard, start = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId(), 0
        ids: list[Any] = []
        held: list[bytes] = []
        size = 0

        def row() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(held), "<u4")
            packed, block_starts = pack(tokens)
            return pa.RecordBatch.from_pylist([{"shard": shard, "start": start, "n_tokens": len(tokens), "ids": ids, "lengths": [len(x) // 4 for x in held], "block_starts": block_starts, "packed": packed}], schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                held.append(encode_text(text or "") + end)
                size += len(held[-1]) // 4
                if size >= RUN:
                    yield row()
                    start, size, ids, held = start + size, 0, [], []
        if ids:
            yield row()

    placed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("hash", F.xxhash64("text")).withColumn("row", F.monotonically_increasing_id())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["id", "hash", "row"]
    runs = placed.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("id", "text")
    runs.mapInArrow(encode, f"shard int, start long, n_tokens long, ids array<{id_ddl}>, lengths array<long>, block_starts array<long>, packed binary").write.parquet(f"{path}/runs")
    sizes = spark.read.parquet(f"{path}/runs").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row a shard: few enough for one task.
    sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("first")).write.parquet(f"{path}/shards")


def _runs(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the files with ``start`` counted over the whole corpus."""
    runs, shards = spark.read.parquet(f"{path}/runs"), spark.read.parquet(f"{path}/shards")
    return runs.join(F.broadcast(shards), "shard").withColumn("start", F.col("start") + F.col("first"))


def read_documents(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Each document of token files: its id, ``start`` (the tokens before it), ``n_tokens`` and ``ids`` as packed little-endian 32-bit integers."""
    runs = _runs(spark, path).select("start", "n_tokens", "ids", "lengths", "block_starts", "packed")
    id_type = runs.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, count, _, lengths, block_starts, packed = (c[i].as_py() for c in batch.columns)
                tokens = unpack(packed, block_starts, count).astype("<u4").tobytes()
                ends = np.cumsum([0, *lengths])
                texts = [tokens[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(2)[i].values, pa.array(start + ends[:-1]), pa.array(lengths, pa.int64()), pa.array(texts, pa.binary())], [id_col, "start", "n_tokens", "ids"])

    return runs.mapInArrow(decode, f"`{id_col}` {id_type}, start long, n_tokens long, ids binary")


def read_span(spark: SparkSession, path: str, first: int, stop: int) -> np.ndarray:
    """The ids at places ``first`` up to ``stop`` of the corpus, such as one training sequence.

    Only the blocks that hold them are unpacked.
    """
    wanted = _runs(spark, path).filter((F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > first)).orderBy("start")
    rows = wanted.select("start", "n_tokens", "block_starts", "packed").toLocalIterator()
    return np.concatenate([np.empty(0, np.uint32), *(unpack(bytes(r["packed"]), r["block_starts"], r["n_tokens"], max(first - r["start"], 0), stop - r["start"]) for r in rows)])
