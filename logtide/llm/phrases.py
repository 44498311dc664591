"""Mine collocations: word sequences that occur together far more often than apart, per language.

Phrases grow best first.  Words are counted first, then pairs of frequent
words.  A pair's counts bound the score of every longer phrase that begins
with it, so only the pairs whose bound reaches the score that a language's
last place needs are grown.  If too few phrases of a language survive above
that score, the score is lowered and more pairs are grown, until the last
place, ties included, is settled.

Every pass reads the corpus once and counts the phrases of a block of text
before anything is shuffled, so a phrase that makes up a third of the corpus
is one row a block.  What a pass must know of earlier ones comes as bit sets
of a fixed size.  Two phrases that share a bit only cost time: counts are
kept by the phrase itself and are exact.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.operators.lineage import materialize

#: Words, and the characters that no phrase crosses.
TOKEN = re.compile(rb"[^\x20\x09.,;:!?\x0A-\x0D]+|[.,;:!?\x0A-\x0D]+")
BREAKS = frozenset(b".,;:!?\n\v\f\r")
#: Bytes of text whose phrases are counted together in a task's memory.
BLOCK_BYTES = 1 << 24
#: Bits of a phrase's place in a bit set: 2**26 places are 8 MB.
PLACE_BITS = 26
SCORE_UNIT = 2_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def places(lang: str, *words: np.ndarray) -> np.ndarray:
    """The places in a bit set of phrases in ``lang``, given as one array of word hashes for each of their words."""
    mixed = np.uint64(xxhash.xxh64_intdigest(lang.encode()))
    for hashes in words:
        mixed = (mixed ^ hashes) * MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed * MIX >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def holds(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 6] >> (at & 63) & 1).astype(bool)


def bit_set(phrases: DataFrame) -> np.ndarray:
    """The places of ``phrases`` (columns ``lang`` and ``phrase``) as bits of 64-bit numbers, of the same size however many there are."""

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [int(places(lang, *hash_words(phrase.encode().split(b" "))[:, None])[0]) for lang, phrase in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["place"])

    found = phrases.select("lang", "phrase").mapInArrow(each, "place long")
    rows = found.groupBy(F.shiftright("place", 6).alias("at")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toPandas()
    bits = np.zeros(1 << PLACE_BITS - 6, np.int64)
    bits[rows["at"]] = rows["bits"]
    return bits


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], dict[str, np.ndarray]]]:
    """Distinct words and breaks of a block, and each language's texts as a row of their numbers."""
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__
    texts: defaultdict[str, list[np.ndarray]] = defaultdict(list)
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            tokens = TOKEN.findall(text.lower())
            tokens.append(b"\n")
            texts[lang].append(np.fromiter(map(number.__getitem__, tokens), np.int32, len(tokens)))
            size += len(text)
            if size >= BLOCK_BYTES:
                yield list(number), {k: np.concatenate(v) for k, v in texts.items()}
                number.clear()
                texts.clear()
                size = 0
    if texts:
        yield list(number), {k: np.concatenate(v) for k, v in texts.items()}


def _tally(numbers: np.ndarray, at: np.ndarray, length: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Of the phrases of ``length`` words that begin ``at`` some positions: one position of each distinct phrase, and how often it begins."""
    keys, limit = numbers[at].astype(np.int64), distinct
    for i in range(1, length):
        if limit > (1 << 62) // distinct:
            keys = np.unique(keys, return_inverse=True)[1]
            limit = len(at)
        keys, limit = keys * distinct + numbers[at + i], limit * distinct
    _, first, counts = np.unique(keys, return_index=True, return_counts=True)
    return at[first], counts


#: Chooses phrases to count: (language, word hashes, numbers, whether a position holds a word) to pairs of length and positions.
Chooser = Callable[[str, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, np.ndarray]]]


def count_phrases(texts: DataFrame, choose: Chooser) -> DataFrame:
    """``lang``, ``phrase`` and exact count ``f`` of the chosen phrases in ``texts`` with columns ``lang`` and ``text``.

    A null phrase stands for all words of a language.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, by_lang in _blocks(batches):
            is_word = np.array([w[0] not in BREAKS for w in words])
            names, hashes = pa.array(words, pa.binary()).cast(pa.string()), hash_words(words)
            for lang, numbers in by_lang.items():
                for length, at in choose(lang, hashes, numbers, is_word[numbers]):
                    if not length:
                        yield pa.RecordBatch.from_pydict({"lang": [lang], "phrase": pa.array([None], pa.string()), "n": [len(at)]})
                        continue
                    first, counts = _tally(numbers, at, length, len(words))
                    for i in range(0, len(first), 1 << 17):
                        part = first[i : i + (1 << 17)]
                        phrase = pc.binary_join_element_wise(*(names.take(pa.array(numbers[part + j])) for j in range(length)), " ")
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part)), phrase, pa.array(counts[i : i + (1 << 17)])], ["lang", "phrase", "n"])

    return texts.mapInArrow(each, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("f"))


def all_words(_: str, hashes: np.ndarray, numbers: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    at = np.flatnonzero(is_word)
    yield 0, at
    yield 1, at


def _pairs_of(frequent: np.ndarray) -> Chooser:
    """Pairs of words that are in the bit set ``frequent``."""

    def choose(lang: str, hashes: np.ndarray, numbers: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        good = is_word & holds(frequent, places(lang, hashes))[numbers]
        yield 2, np.flatnonzero(good[:-1] & good[1:])

    return choose


def _grown(frequent: np.ndarray, grown: np.ndarray, inner: np.ndarray) -> Chooser:
    """Phrases of three and four words that hold a pair in ``grown`` and only pairs in ``frequent``.

    Phrases of three that begin with a word in ``inner``, the second word of a
    grown pair, are counted too, since they end phrases of four.
    """

    def choose(lang: str, hashes: np.ndarray, numbers: np.ndarray, is_word: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        starts = np.flatnonzero(is_word[:-1] & is_word[1:])
        at = places(lang, hashes[numbers[starts]], hashes[numbers[starts + 1]])
        pair, best = np.zeros((2, len(numbers) + 2), bool)
        pair[starts], best[starts] = holds(frequent, at), holds(grown, at)
        begins = holds(inner, places(lang, hashes))[numbers]
        three, four = pair[:-3] & pair[1:-2], pair[:-3] & pair[1:-2] & pair[2:-1]
        yield 3, np.flatnonzero(three & (best[:-3] | best[1:-2] | begins[: len(three)]))
        yield 4, np.flatnonzero(four & (best[:-3] | best[1:-2] | best[2:-1]))

    return choose


def _part(start: str, length: str) -> str:
    return f"array_join(slice(words, {start}, {length}), ' ')"


def score_phrases(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """``phrases`` (``lang``, ``phrase``, ``f``) with the counts ``l`` and ``r`` of the two parts of the cut that scores lowest, and that ``score``.

    ``known`` holds the counts of all parts.  Of cuts with equal scores the
    first counts.  The product is taken in decimals, as it may pass 64 bits.
    """
    cuts = phrases.withColumn("words", F.split("phrase", " ")).withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
    cuts = cuts.select("lang", "phrase", "f", "k", F.expr(_part("1", "k")).alias("left"), F.expr(_part("k + 1", "size(words)")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("f").alias(count)), ["lang", side])
    ratio = F.expr(f"cast(f as decimal(20, 0)) * {SCORE_UNIT}BD div cast(l + r as decimal(20, 0))").alias("score")
    lowest = cuts.groupBy("lang", "phrase", "f").agg(F.min(F.struct(ratio, "k", "l", "r")).alias("cut"))
    return lowest.select("lang", "phrase", "f", "cut.l", "cut.r", "cut.score")


def _last_score(scored: DataFrame, place: int) -> DataFrame:
    """The score at ``place`` of each language, with 0 for languages with fewer phrases."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), "phrase")
    at = scored.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= place)
    return at.groupBy("lang").agg(F.when(F.count("*") == place, F.min("score")).otherwise(0).alias("least"))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", fewest: int = 30, top: int = 2000) -> DataFrame:
    """The best ``top`` phrases of two to four words in each language.

    A-Z count as lower case, and no phrase crosses punctuation or a line end.
    A phrase needs ``fewest`` occurrences; cutting it in two gives the score,
    its count over the counts of the parts, for the lowest cut.  Phrases that
    mostly (in 80 %) occur inside a longer one of as many occurrences are
    left out.  Columns are ``lang``, ``rank``, ``phrase``, its count ``a``,
    those of its parts ``l`` and ``r``, the language's words ``n`` and
    ``score``.  Equal scores are ordered by count, then phrase.

    A null language counts as ``und``, null texts hold no words, repeated rows
    count each time, and an empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text")).filter("text is not null")
    counted = materialize(count_phrases(texts, all_words).filter(f"phrase is null or f >= {fewest}"))
    words, totals = counted.filter("phrase is not null"), counted.filter("phrase is null").select("lang", F.col("f").alias("n"))
    pairs = count_phrases(texts, _pairs_of(bit_set(words))).filter(f"f >= {fewest}")
    pairs = materialize(score_phrases(pairs, words))
    frequent, found, place = bit_set(pairs), [], 2 * top
    unsettled = pairs
    while not unsettled.isEmpty():
        least = materialize(_last_score(unsettled, place))
        bound = F.expr(f"cast(f as decimal(20, 0)) * {SCORE_UNIT}BD div cast(l + f as decimal(20, 0))")
        grown = materialize(unsettled.join(least, "lang").filter(bound >= F.col("least")).select("lang", "phrase"))
        inner = grown.select("lang", F.substring_index("phrase", " ", -1).alias("phrase")).distinct()
        longer = materialize(count_phrases(texts, _grown(frequent, bit_set(grown), bit_set(inner))).filter(f"f >= {fewest}"))
        known = words.unionByName(pairs.select("lang", "phrase", "f")).unionByName(longer)
        begun = longer.join(grown.withColumnRenamed("phrase", "begin"), [longer["lang"] == grown["lang"], F.substring_index(longer["phrase"], " ", 2) == F.col("begin")], "left_semi")
        scored = unsettled.unionByName(score_phrases(begun, known)).join(least, "lang").filter("score >= least")
        inside = longer.withColumn("words", F.split("phrase", " ")).withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
        inside = inside.withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)"))).select("lang", F.expr(_part("start", "size")).alias("phrase"), F.col("f").alias("around"))
        around = inside.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        kept = scored.join(around, ["lang", "phrase"], "left").filter("around is null or around < f - f div 5")
        order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
        best = kept.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
        best = materialize(best)
        settled = best.groupBy("lang").count().join(least, "lang", "right").filter((F.col("least") == 0) | (F.col("count") >= top)).select("lang")
        found.append(best.join(settled, "lang", "left_semi"))
        unsettled = materialize(unsettled.join(settled, "lang", "left_anti"))
        place *= 4
    if not found:
        found.append(pairs.withColumn("rank", F.lit(0).cast("long")))
    columns = ["lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score"]
    return reduce(DataFrame.unionByName, [f.select("lang", "rank", "phrase", "f", "l", "r", "score") for f in found]).join(totals, "lang").select(*columns)
