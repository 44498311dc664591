"""Find benchmark passages inside training documents with Wu-Manber multi-pattern search.

Patterns are windows of consecutive words of the test items, and the search
steps over words.  A shift table tells, for the two words at a position, how
far the next possible end of a window lies; most pairs of words occur in no
test item and skip nearly a whole window.  Where a window may end, its last
two words select a bucket of windows, and comparing the words confirms one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.text import lower_ascii

#: Words of letters and digits: everything but ASCII punctuation, white space and control characters, after lower-casing A-Z.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
#: Words of test items that one search table holds; larger benchmarks take several tables and passes.
TABLE_WORDS = 1_000_000

FOUND = "n_words long, hits array<int>, items array<string>"


class Patterns:
    """Search tables for windows of one length."""

    def __init__(self, length: int) -> None:
        self.length, self.block = length, min(2, length)
        self.shift: dict[tuple[str, ...], int] = {}
        self.buckets: defaultdict[tuple[str, ...], dict[tuple[str, ...], set[str]]] = defaultdict(dict)

    def add(self, window: tuple[str, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = window[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        items = self.buckets[window[-self.block :]].setdefault(window, set())
        if item is not None:
            items.add(item)

    def search(self, words: list[str]) -> Iterator[tuple[int, set[str]]]:
        """Start and test items of each window that occurs."""
        n, length, b, skip = len(words), self.length, self.block, self.length - self.block + 1
        blocks = list(zip(words, words[1:])) if b == 2 else [(w,) for w in words]
        shift, end = self.shift.get, length
        while end <= n:
            block = blocks[end - b]
            step = shift(block, skip)
            if step:
                end += step
                continue
            items = self.buckets[block].get(tuple(words[end - length : end]))
            if items is not None:
                yield end - length, items
            end += 1


def build_tables(items: Iterable[tuple[object, str | None]], window: int = WINDOW, most: int = TABLE_WORDS) -> Iterator[list[Patterns]]:
    """Search tables for (id, text) test items, each list of them holding about ``most`` words.

    An item shorter than a window is one window of its own length; one without words has none.
    """
    tables: dict[int, Patterns] = {}
    held = 0
    for item, text in items:
        words = WORD.findall(lower_ascii(text or ""))
        length = min(window, len(words))
        if length:
            patterns = tables.setdefault(length, Patterns(length))
            for start in range(len(words) - length + 1):
                patterns.add(tuple(words[start : start + length]), None if item is None else str(item))
            held += len(words)
        if held >= most:
            yield list(tables.values())
            tables, held = {}, 0
    if tables:
        yield list(tables.values())


def find_passages(benchmark: DataFrame, text: Column, id_col: str = "item_id", text_col: str = "text", window: int = WINDOW, most: int = TABLE_WORDS) -> Column:
    """What each ``text`` shares with the test items: a struct of ``n_words``, ``hits`` and ``items``.

    ``hits`` are the numbers of the words inside occurring windows, ``items``
    the ids of their test items.  A null text has no words.  Test items are
    read one table's worth at a time, and each table is sent to the tasks
    once.  Items without an id count for ``hits`` only.
    """
    spark = benchmark.sparkSession
    rows = benchmark.select(id_col, text_col).toLocalIterator()
    found = [_searcher(spark.sparkContext.broadcast(tables))(text) for tables in build_tables(map(tuple, rows), window, most)]
    if not found:
        found = [_searcher(spark.sparkContext.broadcast([]))(text)]
    return reduce(
        lambda a, b: F.struct(a["n_words"].alias("n_words"), F.array_union(a["hits"], b["hits"]).alias("hits"), F.array_union(a["items"], b["items"]).alias("items")),
        found,
    )


def _searcher(shared):
    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        tables, rows = shared.value, []
        for text in texts:
            words = WORD.findall(lower_ascii(text or ""))
            hits: set[int] = set()
            items: set[str] = set()
            for patterns in tables:
                for start, of in patterns.search(words):
                    hits.update(range(start, start + patterns.length))
                    items |= of
            rows.append((len(words), sorted(hits), sorted(items)))
        return pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return search
