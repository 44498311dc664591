"""Align the tokens of two vocabularies over a corpus.

Both tokenizers cut the same bytes.  Where a token of each ends at the same
byte, the two are linked, and the tokens between two such places form a group.
How often a pair of ids is linked in the whole corpus tells which ids stand
for each other, for example to carry embeddings from one vocabulary to another.

Texts are cut into parts, most of them words, and a task aligns each distinct
part once.  The tokens of many parts stand end to end in arrays, so places
where both vocabularies end are found for all of them together.

Most groups are one token on either side, with the same bytes.  An array of
the second vocabulary's id for each id of the first, made before the corpus is
read, recognises them, and they are counted in arrays as long as the
vocabulary.  Only the pairs of irregular groups are shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.piece_cache import byte_characters, byte_level_encoder, library, spaced_parts
from logtide.llm.word_exchange import column_type
from logtide.operators.lineage import materialize

#: Pairs of irregular groups that every task may hold; the occurrences of rarer ones are joined.
HELD_PAIRS = 1 << 20
#: Distinct parts of texts that a task keeps between batches.
KEPT_PARTS = 1 << 19
#: Characters of texts cut into parts at a time.
CHUNK_CHARS = 1 << 21


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; runs follow each other and may be empty."""
    total = np.concatenate([np.zeros_like(values[:1], shape=(1, *values.shape[1:])), np.cumsum(values, axis=0)])
    ends = np.cumsum(lengths)
    return total[ends] - total[ends - lengths]


def lists(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    """``values`` as lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()), values)


class Aligned(NamedTuple):
    """Tokens of some parts, end to end.

    ``a`` and ``b`` are the ids in both vocabularies, ``linked_a`` and
    ``linked_b`` the places in them of tokens that end together.  ``n_a``,
    ``n_b`` and ``n_links`` count them for each part, and ``same`` tells whether
    both tokenizers keep its bytes; if not, it has no tokens.
    """

    a: np.ndarray
    b: np.ndarray
    linked_a: np.ndarray
    linked_b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    same: np.ndarray

    def links(self) -> np.ndarray:
        """Linked pairs as ``a << 32 | b``."""
        return self.a[self.linked_a] << 32 | self.b[self.linked_b]


class Aligner:
    """Tokens of both vocabularies for parts of texts.

    Texts are cut before spaces that follow something visible.  No token of
    the first vocabulary crosses such a place, and none of the second if it
    has no piece with a space after something else.  The parts are then
    encoded as they would be in the whole text.
    """

    def __init__(self, tokenizer: str, model: bytes) -> None:
        import sentencepiece

        first, self.second = library(tokenizer), sentencepiece.SentencePieceProcessor(model_proto=model)
        self.spaced = byte_level_encoder(tokenizer).spaced
        byte_of = {c: i for i, c in enumerate(byte_characters())}
        self.bytes_a = [b""] * (1 + max(first.get_vocab(with_added_tokens=True).values()))
        for token, i in first.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(byte_of[c] for c in token) if byte_of.keys() >= set(token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace("\u2581", " ").encode() for i, p in enumerate(pieces)]
        self.sizes_a, self.sizes_b = (np.array([*map(len, of)], np.int64) for of in (self.bytes_a, self.bytes_b))
        self.cut = not any(re.search("[^\u2581]\u2581", p) for p in pieces)
        usable = {b: i for i, b in enumerate(self.bytes_b) if not (self.second.is_control(i) or self.second.is_unknown(i) or self.second.is_byte(i))}
        #: The second vocabulary's id with the same bytes as each id of the first, or -1.
        self.same = np.array([usable.get(a, -1) if a else -1 for a in self.bytes_a], np.int64)

    @cached_property
    def names(self) -> pa.Array:
        """Every id after a semicolon, then every id after a comma, then after a bar."""
        return pa.array([f"{before}{i}" for before in ";,|" for i in range(max(len(self.bytes_a), len(self.bytes_b)))])

    def parts(self, text: str | None) -> list[str]:
        """Parts that each stand for a space and what follows it."""
        return (spaced_parts(text) if self.cut else [text]) if text else []

    def align(self, parts: list[str]) -> Aligned:
        tokens_a, tokens_b = [*map(self.spaced.__getitem__, parts)], self.second.encode(parts, num_threads=1)
        kept = np.ones(len(parts), bool)
        for i, part in enumerate(parts):
            if b"".join(map(self.bytes_b.__getitem__, tokens_b[i])) != b" " + part.encode():
                kept[i], tokens_a[i], tokens_b[i] = False, b"", []
        n_a, n_b = (np.fromiter(map(len, tokens), np.int64, len(parts)) for tokens in (tokens_a, tokens_b))
        a, b = np.frombuffer(b"".join(tokens_a), np.uint32).astype(np.int64), np.fromiter(chain.from_iterable(tokens_b), np.int64, n_b.sum())
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        place = np.searchsorted(ends_b, ends_a)
        linked = np.zeros(len(a), np.int64)
        inside = place < len(b)
        linked[inside] = ends_b[place[inside]] == ends_a[inside]
        linked_a = np.flatnonzero(linked)
        return Aligned(a, b, linked_a, place[linked_a], n_a // 4, n_b, sums(linked, n_a // 4), kept)

    def groups(self, found: Aligned) -> pa.Array:
        """The groups of each part, each as ``;a1,a2|b1,b2``."""
        most = len(self.names) // 3
        group_a, group_b = (np.searchsorted(linked, np.arange(len(ids))) for linked, ids in ((found.linked_a, found.a), (found.linked_b, found.b)))
        first_a, first_b = (np.diff(group, prepend=-1) > 0 for group in (group_a, group_b))
        names = np.empty(len(found.a) + len(found.b), np.int64)
        # Before a token stand those before it in its own vocabulary, and those of the other one in earlier groups, or up to its own.
        names[np.arange(len(found.a)) + np.concatenate([[0], found.linked_b + 1])[group_a]] = found.a + np.where(first_a, 0, most)
        names[np.arange(len(found.b)) + found.linked_a[group_b] + 1] = found.b + np.where(first_b, 2 * most, most)
        return pc.binary_join(lists(found.n_a + found.n_b, self.names.take(pa.array(names))), "")


@lru_cache(maxsize=1)
def aligner_of(tokenizer: str, model: bytes) -> Aligner:
    """One aligner for all tasks of a Python worker."""
    return Aligner(tokenizer, model)


def chunks(texts: list[str | None]) -> Iterator[list[str | None]]:
    """``texts`` in runs of about :data:`CHUNK_CHARS` characters."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text or "")
        if size >= CHUNK_CHARS:
            yield run
            run, size = [], 0
    yield run


class Parts:
    """Numbers the distinct parts of texts and aligns each of them once."""

    def __init__(self, aligner: Aligner) -> None:
        self.aligner, self.same = aligner, np.empty(0, bool)
        self.number: defaultdict[str, int] = defaultdict()
        self.number.default_factory = self.number.__len__

    def add(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, Aligned]:
        """Numbers of the parts of all texts, how many each text has, and the tokens of parts not met before.

        A text of which a tokenizer changes any part has none.
        """
        parts, known = [*map(self.aligner.parts, texts)], len(self.number)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(parts)), np.int64, lengths.sum())
        found = self.aligner.align([*islice(self.number, known, None)])
        self.same = np.concatenate([self.same, found.same])
        kept = sums((~self.same[numbers]).astype(np.int64), lengths) == 0
        return numbers[np.repeat(kept, lengths)], lengths * kept, found


def count_links(docs: DataFrame, tokenizer: str, model: bytes, text_col: str = "text") -> tuple[np.ndarray, DataFrame]:
    """How often ids are linked: an array over the first vocabulary for pairs with the same bytes, and a table ``pair``, ``n`` for the rest."""
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, model))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = aligner_of(*shared.value)
        parts, times, links, n_links = Parts(aligner), np.empty(0, np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]

        def row() -> pa.RecordBatch:
            pairs, weights = np.concatenate(links), np.repeat(times, np.concatenate(n_links))
            plain = aligner.same[pairs >> 32] == pairs & 0xFFFFFFFF
            regular = np.bincount(pairs[plain] >> 32, weights[plain], len(aligner.same)).astype(np.int64)
            other = ~plain & (weights > 0)
            irregular, place = np.unique(pairs[other], return_inverse=True)
            counts = np.bincount(place, weights[other], len(irregular)).astype(np.int64)
            return pa.RecordBatch.from_pydict({"regular": pa.array([regular]), "pairs": pa.array([irregular], pa.list_(pa.int64())), "times": pa.array([counts], pa.list_(pa.int64()))})

        for run in chain.from_iterable(chunks(batch.column(0).to_pylist()) for batch in batches):
            if len(parts.number) > KEPT_PARTS:
                yield row()
                parts, times, links, n_links = Parts(aligner), np.empty(0, np.int64), [], []
            numbers, _, found = parts.add(run)
            links.append(found.links())
            n_links.append(found.n_links)
            more = np.bincount(numbers, minlength=len(parts.number))
            more[: len(times)] += times
            times = more
        yield row()

    texts = docs.select(F.col(text_col).alias("text")).filter("text != ''")
    counts = materialize(texts.mapInArrow(count, "regular array<long>, pairs array<long>, times array<long>"))
    totals = counts.select(F.posexplode("regular").alias("a", "n")).filter("n > 0").groupBy("a").agg(F.sum("n").alias("n")).toPandas()
    regular = np.zeros(int(totals["a"].max()) + 1 if len(totals) else 0, np.int64)
    regular[totals["a"]] = totals["n"]
    pairs = counts.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n"))
    return regular, materialize(pairs)


def _held(pairs: DataFrame, most: int) -> int:
    """The smallest count of pairs, in powers of two, so that at most ``most`` pairs have as many."""
    sizes = pairs.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    total, least = 0, 1 << 62
    for r in sizes:
        total += r["count"]
        if total > most:
            return least
        least = 1 << r["power"]
    return 0


def align_texts(docs: DataFrame, tokenizer: str, model: bytes, id_col: str = "doc_id", text_col: str = "text", held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Per row of ``docs``: its id and how its tokens of both vocabularies line up.

    ``tokenizer`` is the text of a byte-level tokenizer, which gets a space
    before the text, and ``model`` the bytes of a sentencepiece model, which
    adds that space itself.  Columns are the number of tokens ``n_a`` and
    ``n_b``, of ``n_groups`` and ``n_links``; ``n_best``, the links whose count
    in the corpus no other link of their second id exceeds; ``count_sum``, the
    sum of these counts; and ``groups``, the ids as ``a1,a2|b1;a3|b2``.

    Null and empty texts, and those whose bytes the second tokenizer changes,
    have no tokens: zeros, and an empty ``groups``.  Repeated rows count each
    time and other columns are left out.
    """
    spark = docs.sparkSession
    regular, pairs = count_links(docs, tokenizer, model, text_col)
    aligner = aligner_of(tokenizer, model)
    regular = np.pad(regular, (0, len(aligner.same) - len(regular)))
    best = np.zeros(len(aligner.bytes_b), np.int64)
    np.maximum.at(best, aligner.same[regular > 0], regular[regular > 0])
    by_b = pairs.groupBy(F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")).agg(F.max("n").alias("n")).toPandas()
    np.maximum.at(best, by_b["b"].to_numpy(np.int64), by_b["n"].to_numpy(np.int64))
    least = _held(pairs, held_pairs)
    held = pairs.filter(F.col("n") >= least).toPandas().sort_values("pair")
    # The last entry stands for pairs that aren't held.
    shared = spark.sparkContext.broadcast((tokenizer, model, regular, best, np.append(held["pair"].to_numpy(np.int64), -1), np.append(held["n"].to_numpy(np.int64), 0)))
    id_ddl, id_type = column_type(docs, id_col)
    numbers = ["n_a", "n_b", "n_groups", "n_best", "count_sum"]
    schema = pa.schema([("id", id_type), *((n, pa.int64()) for n in numbers), ("groups", pa.string()), ("rare", pa.list_(pa.int64()))])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, model, regular, best, held, held_counts = shared.value
        aligner = aligner_of(tokenizer, model)

        def measure(found: Aligned) -> tuple[np.ndarray, pa.Array, pa.Array]:
            """The numbers of each part, its groups, and its links whose counts aren't held."""
            links = found.links()
            a, b = links >> 32, links & 0xFFFFFFFF
            place = np.searchsorted(held[:-1], links)
            counts = np.where(aligner.same[a] == b, regular[a], np.where(held[place] == links, held_counts[place], 0))
            per_link = np.stack([(counts > 0) & (counts == best[b]), counts], axis=1)
            rare = lists(sums((counts == 0).astype(np.int64), found.n_links), pa.array(links[counts == 0]))
            return np.column_stack([found.n_a, found.n_b, found.n_links, sums(per_link, found.n_links)]), aligner.groups(found), rare

        parts, known = Parts(aligner), None
        for batch in batches:
            done = 0
            for run in chunks(batch.column(1).to_pylist()):
                if len(parts.number) > KEPT_PARTS:
                    parts, known = Parts(aligner), None
                at, lengths, found = parts.add(run)
                new = measure(found)
                known = (np.concatenate([known[0], new[0]]), *map(pa.concat_arrays, zip(known[1:], new[1:]))) if known else new
                rare = known[2].take(pa.array(at))
                groups = pc.utf8_slice_codeunits(pc.binary_join(lists(lengths, known[1].take(pa.array(at))), ""), 1)
                n_rare = sums(pc.list_value_length(rare).to_numpy(zero_copy_only=False).astype(np.int64), lengths)
                columns = [*map(pa.array, sums(known[0][at], lengths).T.copy()), groups, lists(n_rare, rare.flatten())]
                yield pa.RecordBatch.from_arrays([batch.column(0)[done : done + len(run)], *columns], schema=schema)
                done += len(run)

    ddl = f"id {id_ddl}, {', '.join(f'{n} long' for n in numbers)}, groups string, rare array<long>"
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(describe, ddl)
    if least:
        found = _with_rare(found, pairs.filter(F.col("n") < least), best)
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups")


def _with_rare(found: DataFrame, pairs: DataFrame, best: np.ndarray) -> DataFrame:
    """``found`` with the counts of the ``rare`` pairs, which no task holds, added to ``n_best`` and ``count_sum``."""
    tops = found.sparkSession.createDataFrame(pa.table({"b": np.flatnonzero(best), "top": best[best > 0]}))
    counts = pairs.withColumn("b", F.col("pair").bitwiseAND(0xFFFFFFFF)).join(F.broadcast(tops), "b").select("pair", "n", (F.col("n") == F.col("top")).cast("long").alias("is_best"))
    rows = materialize(found.withColumn("row", F.monotonically_increasing_id()))
    added = rows.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row").agg(F.sum("n").alias("more"), F.sum("is_best").alias("more_best"))
    zero = F.lit(0)
    return rows.join(added, "row", "left").withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", zero), "count_sum": F.col("count_sum") + F.coalesce("more", zero)})
