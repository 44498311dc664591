"""Remove lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are normalised and get keys, pairs of neighbouring words, so chosen that
near copies share one: always for lines of up to :data:`LONG` words, nearly
always for longer ones.  Lines that share a key are compared by
sketches of their words; groups of those that may be near copies are checked
word by word; and of each connected group only the first occurrence stays.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import components
from logtide.llm.text import broadcast_if_small, free_name
from logtide.operators.lineage import materialize
from logtide.session import run_folder

#: Words of letters and digits; case, punctuation and spacing don't tell lines apart.
WORD = re.compile(r"[^\W_]+")
#: The same for text of the first 256 characters, a byte each: words in lower case, all else as spaces.
PLAIN = "".join(c.lower() if WORD.match(c) else " " for c in map(chr, range(256))).encode("latin-1")
#: The same for texts of several lines.
PLAIN_LINES = PLAIN[: ord("\n")] + b"\n" + PLAIN[ord("\n") + 1 :]
#: Shorter lines only count as copies when all their words agree: with so few, one word makes another line.
FEWEST_WORDS = 5
#: Of the words of the longer line, near copies may differ in one of so many.
EDITED_ONE_IN = 5
#: 64-bit numbers in the sketch by which lines are compared first.
SKETCH = 4
#: Lines of at most so many words fill only the first one or two of them, and only those are shuffled.
WORDS_OF_NARROW = {1: 20, 2: 80}
#: Longer lines get an additional sketch that grows with them, as so many words fill the first one.
WORDS_OF_SKETCH = 160
#: Up to so many words, enough keys are taken that near copies must share one.  That number grows with the line, so longer lines get
#: :data:`DRAWS` keys, drawn alike for all lines.
LONG = 40
DRAWS = 16
#: Pairs of words this many doublings above the mean of :func:`count_word_pairs` are only drawn where no others are.
COMMON = 6
#: Counts of pairs of words, which share them by their hash, and the rows that hold them while they are summed.
PAIR_COUNTS = 1 << 20
SLICES = 16
#: Characters of lines that are fingerprinted together.
CHUNK = 1 << 17
#: Keys that a task collects before it deals them out, and about how many another one compares at once.
DEALT = 1 << 18
TOGETHER = 1_000_000
#: Columns of numbers that :func:`deal_keys` packs.
DEALT_COLUMNS = ["keys", "hashes", "sizes", "sketches", "long"]
#: Large odd numbers that spread a difference in one bit over all bits of a product.
MIXERS = np.array([0x9E3779B97F4A7C15, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53], np.uint64)


def normalize(line: str) -> list[str]:
    try:
        return line.encode("latin-1").translate(PLAIN).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(line.lower())


def normalize_lines(text: str) -> Iterator[list[str]]:
    """:func:`normalize` for each line of ``text``."""
    try:
        return map(str.split, text.encode("latin-1").translate(PLAIN_LINES).decode("latin-1").split("\n"))
    except UnicodeEncodeError:
        return map(normalize, text.split("\n"))


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base of :func:`word_hashes`, and the numbers that undo them in a product."""
    base = int(MIXERS[0])
    return tuple(np.cumprod(np.full(length, x, np.uint64)) for x in (base, pow(base, -1, 1 << 64)))


_usual_powers = lru_cache(maxsize=1)(_powers)


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, every one of them followed by one space.

    A word is read as the digits of a number in a large odd base, whose bits
    are then mixed, so all words of a text are hashed by a few array operations.
    """
    codes = np.frombuffer(text, np.uint8)
    starts = np.flatnonzero(codes == ord(" ")) + 1
    starts[1:], starts[:1] = starts[:-1].copy(), 0
    powers, inverse = _usual_powers(4 * CHUNK) if len(codes) <= 4 * CHUNK else _powers(len(codes))
    hashes = np.add.reduceat(codes * powers[: len(codes)], starts)
    # Digits were counted from the start of the text, not of their word.
    hashes[1:] *= inverse[starts[1:] - 1]
    for mixer in MIXERS[1:]:
        hashes = (hashes ^ hashes >> np.uint64(33)) * mixer
    return hashes ^ hashes >> np.uint64(33)


def allowed_edits(size):
    """Words that may be inserted, deleted or replaced between near copies, the longer of which has ``size`` words."""
    return size // EDITED_ONE_IN


def number_repeats(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The words of each line in order of their hash, the second occurrence of a word as another number, and so on.

    An edit changes one or two of these numbers, as it does with words.  In
    a sketch of the words themselves, those that a line repeats would cancel out.
    """
    line = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
    words = np.sort(line << np.uint64(44) | hashes >> np.uint64(20))
    again = np.flatnonzero(words[1:] == words[:-1]) + 1
    words &= np.uint64((1 << 44) - 1)
    if len(again):
        start = np.ones(len(again), bool)
        start[1:] = again[1:] != again[:-1] + 1
        place = np.arange(len(again))
        earlier = place - np.flatnonzero(start)[np.cumsum(start) - 1] + 1
        mixed = (words[again] ^ earlier.astype(np.uint64) * MIXERS[0]) * MIXERS[1]
        words[again] = mixed ^ mixed >> np.uint64(33)
    return words


def word_sketches(hashes: np.ndarray, sizes: np.ndarray, width: int, used: np.ndarray | None = None) -> np.ndarray:
    """A row of ``width`` 64-bit numbers for each line; every word flips the bit that its hash points to.

    ``hashes`` holds the lines' words end to end.  Lines that are some edits
    apart differ in at most twice as many bits.  ``used`` tells how many of
    its numbers each line fills.
    """
    bits = 64 * width
    hashes = number_repeats(hashes, sizes)
    filled = np.uint64(bits) if used is None else np.repeat(used * 64, sizes).astype(np.uint64)
    at = np.repeat(np.arange(len(sizes)) * bits, sizes) + (hashes % filled).astype(np.int64)
    odd = np.bincount(at, minlength=len(sizes) * bits).astype(np.uint8) & 1
    return np.packbits(odd.reshape(-1, bits), axis=1, bitorder="little").view(np.uint64)


def sketch_width(sizes: np.ndarray) -> np.ndarray:
    """How many numbers of a sketch lines of so many words fill."""
    return np.select([sizes <= words for words in WORDS_OF_NARROW.values()], [*WORDS_OF_NARROW], SKETCH)


def differing_bits(a: np.ndarray, b: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Bits in which the sketches of pairs of lines differ, the wider one folded to the ``width`` of the other."""
    bits, differing = a ^ b, np.empty(len(a), np.int64)
    for each in (SKETCH, *WORDS_OF_NARROW):
        rows = np.flatnonzero(width == each)
        folded = np.bitwise_xor.reduce(bits[rows].reshape(-1, SKETCH // each, each), axis=1)
        differing[rows] = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
    return differing


def long_width(size: int) -> int:
    """64-bit numbers in the long sketch of a line of so many words; short lines have none."""
    width = SKETCH
    while size * SKETCH > width * WORDS_OF_SKETCH:
        width *= 2
    return width if size > WORDS_OF_SKETCH else 0


def long_sketch(hashes: np.ndarray) -> bytes:
    """A sketch as in :func:`word_sketches` of one long line, of 1.6 to 3.2 bits a word."""
    bits = 64 * long_width(len(hashes))
    hashes = number_repeats(hashes, np.array([len(hashes)]))
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").tobytes()


def long_difference(a: np.ndarray, b: np.ndarray) -> int:
    """Bits in which two long sketches differ, the longer one folded to the length of the other."""
    length = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, length), axis=0) for x in (a, b))
    return int(np.bitwise_count(a ^ b).sum())


def word_pairs(hashes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and hash of every two neighbouring words of a line."""
    line = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.flatnonzero(line[1:] == line[:-1])
    pairs = (hashes[inside] * MIXERS[0] ^ hashes[inside + 1]) * MIXERS[1]
    return line[inside], pairs ^ pairs >> np.uint64(33)


def _in_order(line: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``line`` and the last 44 bits of ``values``, sorted by both; one sort of whole numbers is much faster than one by two columns."""
    both = np.sort(line.astype(np.uint64) << np.uint64(44) | values & np.uint64((1 << 44) - 1))
    return (both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1)


def sure_keys(line: np.ndarray, pairs: np.ndarray, common: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and value of keys, at least one of which any two near copies have in common.

    An edit breaks at most two pairs of neighbouring words.  When all lines
    put their pairs in the same order, the first ones, one more than can be
    missing from a near copy, can't all be missing.  Rare pairs come first,
    so few lines meet that aren't copies.
    """
    rarity = common[(pairs % np.uint64(len(common))).astype(np.int64)]
    line, keys = _in_order(line, rarity.astype(np.uint64) << np.uint64(39) | pairs >> np.uint64(25))
    new = np.ones(len(line), bool)
    new[1:] = line[1:] != line[:-1]
    place = np.arange(len(line)) - np.flatnonzero(new)[np.cumsum(new) - 1]
    new[1:] |= keys[1:] != keys[:-1]
    # A near copy with one word more may be allowed one edit more.
    broken = np.maximum(2 * allowed_edits(sizes), 2 * allowed_edits(sizes + 1) - 1)
    chosen = new & (place <= broken[line])
    return line[chosen], keys[chosen]


def drawn_keys(line: np.ndarray, pairs: np.ndarray, common: np.ndarray, lines: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and value of the smallest pair in each of :data:`DRAWS` classes of pairs.

    All lines share one order of pairs, so the smallest pair of a class in
    two lines together is one that both have as often as they are similar.
    The second occurrence of a pair in a line counts as another pair, and so
    on, or a few edits would outweigh all of a line that repeats itself.
    """
    line, pairs = _in_order(line, pairs)
    rarity = common[(pairs % np.uint64(len(common))).astype(np.int64)]
    first = np.ones(len(line), bool)
    first[1:] = (line[1:] != line[:-1]) | (pairs[1:] != pairs[:-1])
    earlier = np.arange(len(line)) - np.flatnonzero(first)[np.cumsum(first) - 1]
    pairs = (pairs ^ earlier.astype(np.uint64) << np.uint64(44)) * MIXERS[0]
    pairs ^= pairs >> np.uint64(33)
    keys = (rarity > COMMON).astype(np.uint64) << np.uint64(63) | pairs * MIXERS[2] >> np.uint64(1)
    least = np.full(lines * DRAWS, np.iinfo(np.uint64).max)
    np.minimum.at(least, line * DRAWS + ((pairs >> np.uint64(32)) % np.uint64(DRAWS)).astype(np.int64), keys)
    drawn = np.flatnonzero(least != np.iinfo(np.uint64).max)
    return drawn // DRAWS, least[drawn]


def line_keys(hashes: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Line and value of the keys by which near copies meet.

    ``common`` tells how common a pair of words is, see :func:`count_word_pairs`.
    Lines a little shorter than :data:`LONG` words get keys of both kinds, since their near copies may be longer.
    """
    line, pairs = word_pairs(hashes, sizes)
    short = ((sizes >= FEWEST_WORDS) & (sizes <= LONG))[line]
    long = (sizes >= LONG - allowed_edits(LONG))[line]
    sure = sure_keys(line[short], pairs[short], common, sizes)
    drawn = drawn_keys(line[long], pairs[long], common, len(sizes))
    line, keys = (np.concatenate(x) for x in zip(sure, drawn))
    keys = (keys ^ keys >> np.uint64(33)) * MIXERS[1]
    return line, keys ^ keys >> np.uint64(33)


def count_word_pairs(found: DataFrame) -> np.ndarray:
    """How common pairs of words are, by their hash modulo the length: doublings of the count, relative to its mean.

    Every task of :func:`find_lines` left its counts in slices, which are summed here.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), np.int32).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())], ["line", "pairs"])

    slices = found.filter("pairs is not null").select("line", "pairs").repartition(SLICES, "line")
    counts = np.zeros((SLICES, PAIR_COUNTS // SLICES))
    for part, total in slices.mapInArrow(add, "line int, pairs binary").collect():
        counts[part] = np.frombuffer(total, np.int64)
    shares = counts.ravel() * (PAIR_COUNTS / max(counts.sum(), 1))
    return np.minimum(np.ceil(np.log2(shares + 1)), 31).astype(np.uint8)


class _Lines:
    """Normalised lines of some documents, with their rows in the batch and their numbers in the text."""

    def __init__(self) -> None:
        self.rows: list[int] = []
        self.numbers: list[int] = []
        self.texts: list[str] = []
        self.sizes: list[int] = []
        self.length = 0

    def add(self, row: int, number: int, words: list[str]) -> None:
        self.rows.append(row)
        self.numbers.append(number)
        self.texts.append(" ".join(words))
        self.sizes.append(len(words))
        self.length += len(self.texts[-1])

    def line_hashes(self) -> np.ndarray:
        return np.array([xxhash.xxh64_intdigest(x) - (1 << 63) for x in self.texts], np.int64)

    def word_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        return word_hashes(" ".join([*self.texts, ""]).encode()), np.array(self.sizes)


def read_lines(batch: pa.RecordBatch) -> Iterator[_Lines]:
    """The lines with a word of a batch of ids and texts, some at a time; those whose numbers are in a third column are left out."""
    found = _Lines()
    for row, text in enumerate(batch.column(1)):
        skipped = set(batch.column(2)[row].as_py() or ()) if batch.num_columns > 2 else ()
        for n, words in enumerate(normalize_lines(text.as_py())):
            if words and n not in skipped:
                found.add(row, n, words)
                if found.length >= CHUNK:
                    yield found
                    found = _Lines()
    if found.rows:
        yield found


def find_lines(texts: DataFrame) -> DataFrame:
    """Number and hash of every line with a word, for ``texts`` with columns ``id`` and ``text``.

    Rows without an id hold counts for :func:`count_word_pairs`.
    """

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, id_type = np.zeros(PAIR_COUNTS, np.int32), None
        for batch in batches:
            id_type = batch.column(0).type
            for found in read_lines(batch):
                _, pairs = word_pairs(*found.word_hashes())
                # Adding a plain 1 would convert the type of every count.
                np.add.at(seen, (pairs % np.uint64(PAIR_COUNTS)).astype(np.int64), np.int32(1))
                columns = [batch.column(0).take(pa.array(found.rows)), pa.array(found.numbers, pa.int32()), pa.array(found.line_hashes())]
                yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(found.rows), pa.binary())], ["id", "line", "hash", "pairs"])
        if seen.any():
            slices = pa.array([part.tobytes() for part in seen.reshape(SLICES, -1)], pa.binary())
            columns = [pa.nulls(SLICES, id_type), pa.array(range(SLICES), pa.int32()), pa.nulls(SLICES, pa.int64()), slices]
            yield pa.RecordBatch.from_arrays(columns, ["id", "line", "hash", "pairs"])

    return texts.mapInArrow(each, f"id {texts.schema['id'].dataType.simpleString()}, line int, hash long, pairs binary")


def deal_keys(texts: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """The keys of all lines of ``texts``, in ``parts`` parts; lines that share a key meet in one of them.

    Each row holds many keys of a part, as columns of numbers: the keys'
    other bits, and hash, size and sketches of their lines.  ``texts`` may
    have a third column with the numbers of lines to leave out.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def deal(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, hashes, sizes, sketches, long = (np.concatenate(x) for x in zip(*held))
        part = ((keys >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        # Sizes in order take little room in a shuffle.
        order = np.argsort(part << 32 | sizes)
        part, keys, hashes, sizes = part[order], keys[order].astype(np.uint32), hashes[order], sizes[order].astype(np.int32)
        filled = np.arange(SKETCH) < sketch_width(sizes)[:, None]
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(part)]):
            narrow = sketches[order[a:b]][filled[a:b]]
            wide = b"".join(long[order[a + np.flatnonzero(sizes[a:b] > WORDS_OF_SKETCH)]].tolist())
            rows.append((keys[a:b].tobytes(), hashes[a:b].tobytes(), sizes[a:b].tobytes(), narrow.tobytes(), wide))
        return pa.RecordBatch.from_arrays([pa.array(part[starts], pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*rows))], ["part", *DEALT_COLUMNS])

    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for found in chain.from_iterable(map(read_lines, batches)):
            hashes, sizes = found.word_hashes()
            line, keys = line_keys(hashes, sizes, shared.value)
            ends, long = np.cumsum(sizes), np.full(len(sizes), None, object)
            for i in np.flatnonzero(sizes > WORDS_OF_SKETCH).tolist():
                long[i] = long_sketch(hashes[ends[i] - sizes[i] : ends[i]])
            sketches = word_sketches(hashes, sizes, SKETCH, sketch_width(sizes))
            held.append((keys, found.line_hashes()[line], sizes[line], sketches[line], long[line]))
            if sum(len(x[0]) for x in held) >= DEALT:
                yield deal(held)
                held = []
        if sum(len(x[0]) for x in held):
            yield deal(held)

    return texts.mapInArrow(each, f"part int, {', '.join(f'{name} binary' for name in DEALT_COLUMNS)}")


def may_be_near(sketches: np.ndarray, sizes: np.ndarray, a: np.ndarray, b: np.ndarray | int, narrow: bool = False) -> np.ndarray:
    """Whether the lines at ``a`` and ``b`` can be near copies, going by their sketches and sizes; never false for those that are.

    ``narrow`` is for sketches of which short lines fill only a part.
    """
    most = allowed_edits(np.maximum(sizes[a], sizes[b]))
    if narrow:
        bits = differing_bits(sketches[a], sketches[b], sketch_width(np.minimum(sizes[a], sizes[b])))
    else:
        bits = np.bitwise_count(sketches[a] ^ sketches[b]).sum(axis=1, dtype=np.int64)
    return (np.abs(sizes[a] - sizes[b]) <= most) & (bits <= 2 * most)


def near_pairs(group: np.ndarray, sketches: np.ndarray, sizes: np.ndarray, long: dict[int, np.ndarray]) -> np.ndarray:
    """Pairs of positions that connect the lines of each group that may be near copies.

    Rows of a group stand together, shorter lines first.  All pairs of similar
    length are compared, those one place apart first, but one is given only if
    it connects two parts.  ``long`` has the second sketches of long lines.
    """
    new = np.ones(len(group) + 1, bool)
    new[1:-1] = group[1:] != group[:-1]
    bounds, place = np.flatnonzero(new), np.cumsum(new[:-1]) - 1
    start, end = bounds[place], bounds[place + 1]
    part, first, step = np.arange(len(group)), np.arange(len(group)), 1
    pairs = [np.empty((0, 2), np.int64)]
    while len(first):
        first = first[first + step < end[first]]
        longer = sizes[first + step]
        first = first[longer - sizes[first] <= allowed_edits(longer)]
        apart = first[part[first] != part[first + step]]
        near = apart[may_be_near(sketches, sizes, apart, apart + step, narrow=True)]
        both = np.flatnonzero(sizes[near] > WORDS_OF_SKETCH)
        far = [at for at, i in zip(both.tolist(), near[both].tolist()) if long_difference(long[i], long[i + step]) > 2 * allowed_edits(sizes[i + step])]
        near = np.delete(near, far)
        if step == 1:
            # Neighbours form runs, each of which is one part.
            part[near + 1] = 0
            part = np.maximum.accumulate(part)
        else:
            connecting = []
            for i in near.tolist():
                if part[i] != part[i + step]:
                    connecting.append(i)
                    own = part[start[i] : end[i]]
                    own[own == part[i + step]] = part[i]
            near = np.array(connecting, np.int64)
        pairs.append(np.stack([near, near + step], axis=1))
        step += 1
    return np.concatenate(pairs)


def candidate_pairs(dealt: DataFrame, parts: int) -> DataFrame:
    """Pairs ``a``, ``b`` of line hashes that connect all lines that may be near copies, from what :func:`deal_keys` gave."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [*batches]
        if not rows:
            return
        types = (np.uint32, np.int64, np.int32, np.uint64, np.uint64)
        keys, hashes, sizes, packed, packed_long = (np.concatenate([np.frombuffer(x.as_buffer(), t) for b in rows for x in b.column(i)]) for i, t in enumerate(types))
        del rows
        order = np.argsort(keys.astype(np.uint64) << np.uint64(32) | sizes.astype(np.uint64))
        same = keys[order[1:]] == keys[order[:-1]]
        # Most keys belong to one line only.
        order = order[np.append(same, False) | np.append(False, same)]
        width = sketch_width(sizes)
        filled = np.arange(SKETCH) < width[order, None]
        sketches = np.zeros((len(order), SKETCH), np.uint64)
        sketches[filled] = packed[((np.cumsum(width) - width)[order, None] + np.arange(SKETCH))[filled]]
        rows = np.flatnonzero(sizes > WORDS_OF_SKETCH)
        ends = np.cumsum([0, *map(long_width, sizes[rows].tolist())])
        wanted = np.flatnonzero(sizes[order] > WORDS_OF_SKETCH)
        long = {i: packed_long[ends[at] : ends[at + 1]] for i, at in zip(wanted.tolist(), np.searchsorted(rows, order[wanted]).tolist())}
        pairs = hashes[order][near_pairs(keys[order], sketches, sizes[order], long)]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return dealt.repartitionById(parts, "part").select(DEALT_COLUMNS).mapInArrow(compare, "a long, b long").distinct()


def edit_distance(a: list, b: list) -> int:
    """Words to insert, delete or replace to turn ``a`` into ``b``; one column of the distance table is two whole numbers."""
    at: defaultdict = defaultdict(int)
    for i, word in enumerate(a):
        at[word] |= 1 << i
    every, last, distance = (1 << len(a)) - 1, 1 << max(len(a) - 1, 0), len(a)
    up, down = every, 0
    for word in b:
        same = at.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same
        more, less = down | ~(diagonal | up) & every, up & diagonal
        distance += bool(more & last) - bool(less & last)
        more, less = (more << 1 | 1) & every, less << 1 & every
        up, down = less | ~(same | down | more) & every, more & (same | down)
    return distance if a else len(b)


def turns_into(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether walking along both lines once, from edit to edit, turns ``a`` into ``b`` by ``most`` edits; if not, another way still may.

    For long lines with few edits this is much faster than their distance.
    """
    i = j = edits = 0
    while edits <= most:
        length = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + length] != b[j : j + length])
        same = int(differ[0]) if len(differ) else length
        i, j = i + same, j + same
        if same == length:
            return edits + len(a) - i + len(b) - j <= most
        ahead = {}
        for x, y in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
            n = min(len(a) - x, len(b) - y, 16)
            ahead[x, y] = np.count_nonzero(a[x : x + n] == b[y : y + n])
        i, j = max(ahead, key=ahead.get)
        edits += 1
    return False


def near_copies(lines: Iterable[list[str]]) -> Iterator[tuple[int, int]]:
    """Pairs of positions that connect all near copies among ``lines``; every pair given is one.

    Only a checked pair joins two parts, so two lines are left uncompared
    only if they are connected already or can't be near copies.  Of each line
    only the hashes of its words are held.
    """
    hashes: list[np.ndarray] = []
    held, length = [], 0
    for words in chain(lines, [None]):
        if words is not None:
            held.append(words)
            length += len(words)
        if held and (words is None or length >= CHUNK // 8):
            together = word_hashes(" ".join([*chain.from_iterable(held), ""]).encode())
            hashes += np.split(together, np.cumsum([*map(len, held)])[:-1])
            held, length = [], 0
    sizes, part = np.array([*map(len, hashes)]), np.arange(len(hashes))
    sketches = None
    if len(hashes) > 2:
        width = 1 + int(sizes.max()) // 16
        some = 1 + (1 << 14) // width
        sketches = np.concatenate([word_sketches(np.concatenate(hashes[i : i + some]), sizes[i : i + some], width) for i in range(0, len(hashes), some)])
    for i in range(1, len(hashes)):
        # Most lines are told apart by their sizes, which takes less than comparing sketches.
        others = np.flatnonzero(np.abs(sizes[:i] - sizes[i]) <= allowed_edits(np.maximum(sizes[:i], sizes[i])))
        if sketches is not None:
            others = others[may_be_near(sketches, sizes, others, i)]
        while len(others):
            j, others = int(others[0]), others[1:]
            most = allowed_edits(max(sizes[i], sizes[j]))
            # Many near copies are seen without their distance, which takes longer.
            near = sizes[i] == sizes[j] and np.count_nonzero(hashes[i] != hashes[j]) <= most
            near = near or sizes[i] > WORDS_OF_SKETCH and turns_into(hashes[i], hashes[j], most)
            if near or edit_distance(hashes[i].tolist(), hashes[j].tolist()) <= most:
                yield j, i
                part[part == part[i]] = part[j]
                others = others[part[others] != part[i]]


def _verified(docs: DataFrame, lines: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect the near copies within each group of candidates, read where they first occur."""
    named = lines.join(groups.withColumnRenamed("node", "hash"), "hash")
    places = named.groupBy(F.col("first.id").alias("id")).agg(F.collect_list(F.struct(F.col("first.line").alias("line"), "hash", "component")).alias("wanted"))
    found = docs.join(broadcast_if_small(materialize(places)), "id").select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("w"))
    texts = found.select("w.component", "w.hash", F.element_at("lines", F.col("w.line") + 1).alias("line"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2)) for b in batches)
        for _, group in groupby(rows, itemgetter(0)):
            # Rows with the same number hold the same line; texts are read one at a time.
            members: dict[int, None] = {}
            words = (normalize(line.as_py()) for _, number, line in group if number not in members and members.setdefault(number) is None)
            links = [*near_copies(words)]
            hashes = [*members]
            pairs = [(hashes[i], hashes[j]) for i, j in links]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs)], ["a", "b"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.repartition(parts, "component").sortWithinPartitions("component", "hash").mapInArrow(compare, "a long, b long")


def _with_numbers(docs: DataFrame, id_col: str, lines: DataFrame, name: str) -> DataFrame:
    """``docs`` with the numbers of those of their lines that are in ``lines``, as a new column."""
    key = free_name(docs, "marked")
    by_document = lines.groupBy(F.col("id").alias(key)).agg(F.collect_set("line").alias(name))
    return docs.join(broadcast_if_small(materialize(by_document)), docs[id_col] == F.col(key), "left").drop(key)


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", removed_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, in this or another document.

    Earlier means a smaller id, then a smaller line number.  All columns and
    rows stay; a document can end up empty.  ``removed_col`` adds the number
    of lines removed.  Null texts stay null.  Rows with the same id count as
    one document, and rows without an id are left as they are.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("id is not null and text is not null")
    path = f"{run_folder(docs.sparkSession, 'lines')}/found"
    find_lines(texts).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    occurrences = found.filter("id is not null").select("id", "line", "hash")
    lines = materialize(occurrences.groupBy("hash").agg(F.min(F.struct("id", "line")).alias("first"), F.count("*").alias("n")))
    repeats = broadcast_if_small(lines.filter("n > 1").select("hash", "first"))
    again = occurrences.join(repeats, "hash").filter("id != first.id or line != first.line")
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), lines.count() * DRAWS // TOGETHER)
    dealt = deal_keys(_with_numbers(texts, "id", again, "skipped"), count_word_pairs(found), parts)
    linked = components(_verified(texts, lines.select("hash", "first"), components(candidate_pairs(dealt, parts))))
    grouped = lines.join(linked.withColumnRenamed("node", "hash"), "hash", "left").withColumn("group", F.coalesce("component", "hash"))
    grouped = materialize(grouped.filter("n > 1 or component is not null"))
    kept = grouped.groupBy("group").agg(F.min("first").alias("kept"))
    repeated = grouped.join(kept, "group").select("hash", "kept")
    extra = occurrences.join(repeated, "hash").filter("id != kept.id or line != kept.line")
    marks = free_name(docs, "marks")
    joined = _with_numbers(docs, id_col, extra, marks)
    left = F.filter(F.split(F.col(text_col), "\n"), lambda _, i: ~F.array_contains(F.col(marks), i))
    text = F.when(F.col(marks).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if removed_col:
        columns.append(F.coalesce(F.array_size(marks), F.lit(0)).cast("long").alias(removed_col))
    return joined.select(columns)
