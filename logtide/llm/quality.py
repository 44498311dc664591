"""Quality filtering: fixed rules, then gradient-boosted trees over document statistics."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.llm.boosted_trees import Forest, train
from logtide.llm.text import SPACED_WORD

SYMBOLS = "#*$%&|<>"
#: What the trees look at, in the order of a feature row.  Shares are per word or per character.
FEATURES = [
    "log_words", "word_length", "symbol_share", "duplicate_line_share", "repeated_word_share", "distinct_word_share",
    "upper_share", "digit_share", "stop_share", "line_words", "comma_share", "longest_word",
]
#: Statistics that only ever lower the quality as they rise.
FALLING = ("symbol_share", "duplicate_line_share", "repeated_word_share")
#: Labelled documents that the trees are trained on.
SAMPLE_DOCS = 20_000
#: Texts with fewer words, or a larger share of words in repeated 3-word windows, fail without a look at the trees.
FEWEST_WORDS = 50
MOST_REPEATED = 0.5

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"
_UPPER, _DIGIT = re.compile(r"[A-Z]"), re.compile(r"[0-9]")


def repeated_words(numbers: np.ndarray) -> int:
    """Words that lie in a 3-word window found twice or more, given each word's number."""
    if len(numbers) < 4:
        return 0
    pairs = np.unique(numbers[:-1] * (numbers.max() + 1) + numbers[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * (numbers.max() + 1) + numbers[2:], return_inverse=True, return_counts=True)
    again, inside = times[window] > 1, np.zeros(len(numbers), bool)
    for i in range(3):
        inside[i : len(again) + i] |= again
    return int(inside.sum())


def measure(text: str | None) -> tuple:
    """Statistics of a whole text, in the order of ``STATISTICS``; a null text has no words."""
    text = text or ""
    words = SPACED_WORD.findall(text)
    number: dict[str, int] = {}
    numbers = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    lines = [x for x in text.split("\n") if SPACED_WORD.search(x)]
    chars, symbols = sum(map(len, words)), sum(map(text.count, SYMBOLS))
    duplicates, repeated = len(lines) - len(set(lines)), repeated_words(numbers)
    n, size = max(len(words), 1), max(chars, 1)
    features = [
        float(np.log1p(len(words))), chars / n, symbols / size, duplicates / max(len(lines), 1), repeated / n, len(number) / n,
        len(_UPPER.findall(text)) / size, len(_DIGIT.findall(text)) / size, text.count(".") / n, n / max(len(lines), 1),
        text.count(",") / n, float(max(map(len, number), default=0)),
    ]
    return len(words), chars, symbols, duplicates, repeated, features


def statistics(text: Column) -> Column:
    """Struct of a whole text's statistics and the feature row of the trees."""

    @F.pandas_udf(STATISTICS)
    def measure_all(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=[x.split()[0] for x in STATISTICS.split(", ")])

    return measure_all(text)


def fails_rules(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < FEWEST_WORDS) | (n_repeat_words > MOST_REPEATED * n_words)


def train_judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE_DOCS) -> Forest:
    """Trees fitted to at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows without id or label are left out.  With no labels, or only one kind,
    every text gets the same score.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).dropna().orderBy(F.xxhash64("id"), "label").limit(sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(chosen), "id").select("label", statistics(F.col("text"))["features"].alias("features")).toPandas()
    features = np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES))
    return train(features, rows["label"].to_numpy(float), {FEATURES.index(f): -1 for f in FALLING})


def judge(spark: SparkSession, features: Column, forest: Forest) -> Column:
    """Probability that a text is of good quality, from its ``features``."""
    shared = spark.sparkContext.broadcast(forest)

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(np.array(rows.tolist(), float).reshape(len(rows), len(FEATURES))))

    return score(features)
