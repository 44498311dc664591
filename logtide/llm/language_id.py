"""Language identification by known words, backing off to character n-grams.

A word seen in training scores by its log frequency in each language.  An
unseen word scores by its longest character n-grams that training has seen,
falling back to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Runs of word characters without digits and underscores.
LETTERS = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
LONGEST = 4
#: Distinct words per language that a model holds.
MOST_WORDS = 20_000
#: Distinct words that a task counts before it passes the counts on.
COUNTED_TOGETHER = 200_000


@dataclass(frozen=True)
class Model:
    """Log frequencies by row and language; ``words`` and ``ngrams`` (by length) name the rows."""

    languages: list[str]
    words: dict[str, int]
    ngrams: list[dict[str, int]]
    table: np.ndarray

    def rows_of(self, word: str) -> list[int]:
        """The rows whose mean scores a word: its own, or else those of its longest known n-grams."""
        if word in self.words:
            return [self.words[word]]
        padded = f" {word} "
        for n in range(LONGEST, 0, -1):
            row = self.ngrams[n - 1]
            if found := [row[g] for g in (padded[i : i + n] for i in range(len(padded) - n + 1)) if g in row]:
                return found
        return []

    def score_words(self, words: list[str]) -> np.ndarray:
        """Log likelihood of each word in each language; 0 for one without any known character."""
        rows = [self.rows_of(w) for w in words]
        sizes = np.array([len(r) for r in rows], np.int64)
        flat = np.fromiter((i for r in rows for i in r), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(words)), sizes)
        sums = [np.bincount(word, column[flat], len(words)) for column in self.table.T]
        return np.array(sums).reshape(len(sums), len(words)).T / np.maximum(sizes, 1)[:, None]


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", most: int = MOST_WORDS) -> Model:
    """A model of the words of all labelled ``docs``.

    Rows without text or language are left out.  The word table keeps the
    ``most`` frequent words of each language, so its size is bounded.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()

    def packed(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array([*words], pa.string()), pa.array([*words.values()], pa.int64())], ["lang", "word", "n"])

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[lang].update(LETTERS.findall(text.as_py().lower()))
            if sum(map(len, counts.values())) > COUNTED_TOGETHER:
                yield from packed(counts)
                counts.clear()
        yield from packed(counts)

    counted = known.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("count"))
    # The most frequent words of a language are among those of each of its shares, so no task sorts all words.
    counted = counted.withColumn("share", F.pmod(F.hash("word"), F.lit(64)))
    for groups in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("count"), "word"))
        counted = counted.withColumn("place", place).filter(F.col("place") <= most).drop("place")
    rows = counted.select("lang", "word", "count").toPandas()
    languages = sorted(set(rows["lang"]))
    column = {lang: k for k, lang in enumerate(languages)}
    tables: list[dict[str, list[int]]] = [defaultdict(lambda: [0] * len(languages)) for _ in range(LONGEST + 1)]
    for lang, word, count in rows.itertuples(index=False):
        k, padded = column[lang], f" {word} "
        tables[0][word][k] += count
        for n in range(1, LONGEST + 1):
            for i in range(len(padded) - n + 1):
                tables[n][padded[i : i + n]][k] += count
    parts, numbered, start = [np.empty((0, len(languages)))], [], 0
    for table in tables:
        counts = np.array(list(table.values()), float).reshape(len(table), len(languages)) + 0.5
        parts.append(np.log(counts / counts.sum(0, keepdims=True)))
        numbered.append({key: start + i for i, key in enumerate(table)})
        start += len(table)
    return Model(languages, numbered[0], numbered[1:], np.concatenate(parts))


def identify(spark: SparkSession, text: Column, model: Model) -> Column:
    """Struct of ``lang``, a language of the model, and ``score``, its probability from 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is any
    text under a model without languages.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, number = shared.value, defaultdict()
        number.default_factory = number.__len__
        words, has_letter = [], []
        for text in texts:
            found = LETTERS.findall((text or "").lower())
            has_letter.append(any(c.isalpha() for w in found for c in w))
            words.append(np.fromiter(map(number.__getitem__, found), np.int32, len(found)))
        flat = np.concatenate([*words, np.empty(0, np.int32)])
        document = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) for w in words])
        scores = model.score_words(list(number))
        total = np.stack([np.zeros(len(words)), *(np.bincount(document, column[flat], len(words)) for column in scores.T)], axis=1)[:, 1:]
        rows = []
        for known, likelihood in zip(has_letter, total):
            if not known or not model.languages:
                rows.append((UNKNOWN, 0.0))
            else:
                best = int(likelihood.argmax())
                rows.append((model.languages[best], 1 / float(np.exp(np.maximum(likelihood - likelihood[best], -700)).sum())))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return predict(text)
