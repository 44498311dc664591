"""Look every distinct word of a corpus up once and bring the answers back to the documents.

Encoding, counting and scoring all need something per distinct word (its
token ids, its number of pieces, its corpus count) and then something per
word position of each document.  A table of all words grows with the corpus,
so it can't be broadcast, and one shuffled row per word position would move
many times the input.  The exchange moves less:

1. :func:`pack` cuts documents into blocks and gives each distinct word of a
   block a number.  Documents become number sequences, and each word leaves
   the block once however often it occurs there, so a word that makes up a
   third of the corpus costs one entry per block.
2. :func:`resolve` shuffles the words by hash bucket, so that every distinct
   word meets one task, which answers for it once.
3. :func:`assemble` shuffles answers and sequences by block and rebuilds each
   document from its positions.

Blocks are numbered inside their partition, so the documents must come in a
repeatable order if a task runs again: read them from a table or checkpoint.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import Any
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Characters of text in a block.  A block and its distinct words are held in one task's memory.
BLOCK_CHARS = 1 << 25
WORDS, DOCUMENTS = 0, 1
PACKED = pa.schema([("target", pa.int64()), ("block", pa.int64()), ("kind", pa.int32()), ("bucket", pa.int32()), ("counted", pa.int64()), ("payload", pa.binary())])


def dump(value: Any) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(value, protocol=5))


def load(payload: bytes) -> Any:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(payload))


def _planes(numbers: np.ndarray) -> list[bytes]:
    """Unsigned 32-bit numbers as four byte planes, which compress better than the numbers in a row."""
    return [p.tobytes() for p in numbers.astype("<u4").view("u1").reshape(-1, 4).T]


def _numbers(planes: list[bytes]) -> np.ndarray:
    return np.stack([np.frombuffer(p, "u1") for p in planes], axis=1).view("<u4").ravel()


def column_type(df: DataFrame, column: str) -> tuple[str, pa.DataType]:
    """A column's type as Spark and Arrow name it."""
    kind = df.schema[column].dataType
    return kind.simpleString(), to_arrow_type(kind)


class _Block:
    """Documents of one task, collected until their texts fill a block."""

    def __init__(self) -> None:
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__
        self.ids: list[Any] = []
        self.sequences: list[np.ndarray] = []
        self.counted: list[bool] = []
        self.chars = 0

    def add(self, doc_id: Any, text: str | None, words: list[str], counted: bool) -> None:
        self.ids.append(doc_id)
        self.sequences.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
        self.counted.append(counted)
        self.chars += len(text or "") + 100

    def rows(self, block: int, buckets: int, ordered: bool) -> Iterator[dict[str, Any]]:
        """One row per word bucket, then one with the documents.

        Words are numbered by frequency, because small numbers compress well.
        The bucket of each number goes with the documents, so that the
        answers, which come bucket by bucket, find their places.
        """
        lengths = np.array([len(s) for s in self.sequences], np.int64)
        flat = np.concatenate([*self.sequences, np.empty(0, np.int32)])
        size = len(self.number)
        order = np.argsort(-np.bincount(flat, minlength=size), kind="stable")
        seen = np.bincount(flat[np.repeat(np.array(self.counted, bool), lengths)], minlength=size)
        words = list(self.number)
        bucket_of = np.fromiter((crc32(words[i].encode("utf-8", "surrogatepass")) % buckets for i in order.tolist()), np.min_scalar_type(buckets), size)
        by_bucket = np.argsort(bucket_of, kind="stable")
        ends = np.cumsum(np.bincount(bucket_of, minlength=buckets))
        for b, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if end > start:
                own = order[by_bucket[start:end]]
                yield {"target": b, "block": block, "kind": WORDS, "bucket": b, "counted": int(seen[own].sum()), "payload": dump(([words[i] for i in own.tolist()], seen[own]))}
        number = np.empty(size, np.uint32)
        number[order] = np.arange(size)
        numbers, times = number[flat], None
        if not ordered:
            pairs, times = np.unique(np.repeat(np.arange(len(lengths)), lengths) * max(size, 1) + numbers, return_counts=True)
            numbers, lengths = pairs % max(size, 1), np.bincount(pairs // max(size, 1), minlength=len(lengths))
        payload = dump((self.ids, lengths, bucket_of, _planes(numbers), None if times is None else _planes(times)))
        yield {"target": block, "block": block, "kind": DOCUMENTS, "bucket": -1, "counted": 0, "payload": payload}


def pack(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    split: Callable[[str], list[str]],
    counted: Callable[[Any], bool] = lambda _: False,
    ordered: bool = True,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Blocks of ``docs``: rows with the distinct words per hash bucket, and rows with the documents as word numbers.

    ``split`` turns a text (null: empty) into words; words of the documents
    whose id satisfies ``counted`` are counted for the corpus statistics.
    Where the order of words doesn't matter, ``ordered=False`` sends each
    document as distinct words with frequencies instead.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, block = TaskContext.get().partitionId() << 24, 0, _Block()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                block.add(doc_id, text, split(text or ""), counted(doc_id))
                if block.chars >= block_chars:
                    yield pa.RecordBatch.from_pylist(list(block.rows(first + number, buckets, ordered)), PACKED)
                    number, block = number + 1, _Block()
        if block.ids:
            yield pa.RecordBatch.from_pylist(list(block.rows(first + number, buckets, ordered)), PACKED)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(run, "target long, block long, kind int, bucket int, counted long, payload binary")


#: Reads a bucket's (words, counts) again from the start.
Reader = Callable[[], Iterator[tuple[list[str], np.ndarray]]]


def word_counts(read: Reader) -> dict[str, int]:
    """Each word of a bucket with its count over all blocks."""
    total: dict[str, int] = defaultdict(int)
    for words, counts in read():
        for w, c in zip(words, counts.tolist()):
            total[w] += c
    return total


def _by_bucket(packed: DataFrame) -> DataFrame:
    return packed.repartition(int(packed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "target")


def summarize(packed: DataFrame, summary: Callable[[Reader], Iterator[dict[str, Any]]], schema: pa.Schema, ddl: str) -> DataFrame:
    """Rows that ``summary`` makes of each task's distinct words and their counts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [p for batch in batches for p in batch.column("payload").to_pylist()]
        yield pa.RecordBatch.from_pylist(list(summary(lambda: map(load, held))), schema)

    return _by_bucket(packed.filter(F.col("kind") == WORDS)).mapInArrow(run, ddl)


def resolve(packed: DataFrame, answer: Callable[[Reader], Iterator[Any]]) -> DataFrame:
    """The packed rows with each word row's payload replaced by its answers.

    ``answer`` gets a reader over the word rows of a task and yields one
    answer for each, in order.  Document rows pass through.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict[str, Any]] = []
        for batch in batches:
            documents = batch.filter(pa.compute.equal(batch.column("kind"), DOCUMENTS))
            if documents.num_rows:
                yield documents
            held += batch.filter(pa.compute.equal(batch.column("kind"), WORDS)).to_pylist()
        answers = answer(lambda: (load(r["payload"]) for r in held))
        for row, found in zip(held, answers):
            yield pa.RecordBatch.from_pylist([row | {"payload": dump(found)}], PACKED)

    return _by_bucket(packed).mapInArrow(run, packed.schema)


#: Rebuilds documents: (answers by bucket, bucket of each word number, ids, lengths, word numbers, frequencies) to record batches.
Builder = Callable[[dict[int, Any], np.ndarray, list[Any], np.ndarray, np.ndarray, np.ndarray | None], Iterator[pa.RecordBatch]]


def assemble(resolved: DataFrame, build: Builder, ddl: str) -> DataFrame:
    """One row per document, made by ``build`` from its word numbers and its block's answers."""
    buckets = int(resolved.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, answers = None, {}
        for batch in batches:
            for row in range(batch.num_rows):
                at, kind, bucket, payload = (batch.column(c)[row].as_py() for c in ("block", "kind", "bucket", "payload"))
                if at != block:
                    block, answers = at, {}
                if kind == WORDS:
                    answers[bucket] = load(payload)
                else:
                    ids, lengths, bucket_of, numbers, times = load(payload)
                    yield from build(answers, bucket_of, ids, lengths, _numbers(numbers), None if times is None else _numbers(times))

    dealt = resolved.repartition(buckets, "block").sortWithinPartitions("block", "kind")
    return dealt.select("block", "kind", "bucket", "payload").mapInArrow(run, ddl)


def table(answers: dict[int, np.ndarray], bucket_of: np.ndarray) -> np.ndarray:
    """Per-bucket answers, one number per word, as one array indexed by word number."""
    out = np.zeros(len(bucket_of), np.int64)
    if answers:
        out[np.argsort(bucket_of, kind="stable")] = np.concatenate([answers[b] for b in sorted(answers)])
    return out


def chunks(lengths: np.ndarray, most: int = 1 << 18) -> Iterator[tuple[int, int, int, int]]:
    """Runs of documents with about ``most`` words: (first document, end, first word, end)."""
    ends = np.cumsum(lengths)
    start = begin = 0
    while start < len(lengths):
        stop = max(start + 1, int(np.searchsorted(ends, begin + most, "right")))
        yield start, stop, begin, int(ends[stop - 1])
        start, begin = stop, int(ends[stop - 1])
