"""Score documents with a gated recurrent language model.

The vocabulary is every word of the training documents.  Frequent words are
symbols of their own; the others share a symbol with the words of similar
corpus count, inside which they keep their relative frequency.  A gated
recurrent network predicts the next symbol in two steps, first its class and
then the symbol within the class.  Words that training never saw are one more
event, so that the probabilities of all events sum to one.

The network first learns from a few documents.  From there every block of
documents trains a copy of its own on all its training documents, and the
network that scores is the mean of these copies, weighted by their words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm import word_exchange as exchange
from logtide.llm.text import SPACED_WORD, lower_ascii, sample_by_hash
from logtide.operators.lineage import materialize

#: Closes every document and counts as a word of it; no word holds white space.
END = "\n"
#: A word is a symbol of its own from this share of all training words on, which bounds their number.
FREQUENT = 1 / 2_000
#: Training documents that give the network its first weights, from which all training documents are then learned.
SAMPLE_DOCS = 1_500
HIDDEN = 32
WINDOW = 64


def split_words(text: str) -> list[str]:
    return [*SPACED_WORD.findall(lower_ascii(text)), END]


@dataclass
class Vocabulary:
    """Symbols of words by count: frequent words first, then one band for every doubling of the count."""

    tokens: int
    types: int
    frequent: dict[str, int]
    counts: np.ndarray
    band_tokens: np.ndarray
    unseen: float
    singles: int

    @property
    def size(self) -> int:
        return len(self.counts) + len(self.band_tokens)

    def code(self, word: str, count: int) -> int:
        """A frequent word's number below zero, or else the word's count."""
        number = self.frequent.get(word)
        return count if number is None else -1 - number

    def read(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbol, training count and log probability within the symbol for each code."""
        own = codes < 0
        count = np.where(own, self.counts[np.where(own, -1 - codes, 0)], codes)
        band = band_of(count)
        symbol = np.where(own, -1 - codes, len(self.counts) + band)
        inside = np.log(np.maximum(count, 1) / np.maximum(self.band_tokens[np.where(own, 0, band)], 1))
        rare = np.where(count > 0, np.log1p(-self.unseen) - np.log(max(self.singles, 1)), np.log(self.unseen))
        return symbol, count, np.where(own, 0.0, np.where(band == 0, rare, inside))


def band_of(count: np.ndarray) -> np.ndarray:
    """0 for words seen once or never, then one more for each doubling of the count."""
    return np.frexp(np.maximum(count, 1).astype(float))[1] - 1


COUNTED = pa.schema([("word", pa.string()), ("band", pa.int32()), ("count", pa.int64()), ("types", pa.int64())])


def read_vocabulary(packed: DataFrame, wanted: set[str]) -> tuple[Vocabulary, dict[str, int]]:
    """The vocabulary of all counted documents, and the corpus counts of the ``wanted`` words."""
    tokens = packed.filter(F.col("kind") == exchange.WORDS).agg(F.sum("counted")).first()[0] or 0
    shared, least = packed.sparkSession.sparkContext.broadcast(wanted), max(tokens * FREQUENT, 3)

    def summary(read: exchange.Reader) -> Iterator[dict[str, Any]]:
        total = exchange.word_counts(read)
        counts = np.fromiter(total.values(), np.int64, len(total))
        tail = counts[(counts > 0) & (counts < least)]
        band = band_of(tail)
        for b, (n, types) in enumerate(zip(np.bincount(band, tail), np.bincount(band))):
            yield {"band": b, "count": int(n), "types": int(types)}
        yield from ({"word": w, "count": c} for w, c in total.items() if c >= least or c and w in shared.value)
        yield {"band": -1, "count": int((counts == 2).sum()), "types": int((counts > 0).sum())}

    rows = exchange.summarize(packed, summary, COUNTED, "word string, band int, count long, types long")
    rows = rows.groupBy("word", "band").agg(F.sum("count").alias("count"), F.sum("types").alias("types")).collect()
    words = {r["word"]: r["count"] for r in rows if r["word"] is not None}
    frequent = sorted((w for w, c in words.items() if c >= least), key=lambda w: (-words[w], w))
    bands = {r["band"]: r for r in rows if r["word"] is None}
    band_tokens = np.zeros(max(int(band_of(np.array([least]))[0]) + 1, 1), np.int64)
    for b, r in bands.items():
        if b >= 0:
            band_tokens[b] = r["count"]
    singles, twice, types = int(band_tokens[0]), bands[-1]["count"] if -1 in bands else 0, bands[-1]["types"] if -1 in bands else 0
    counts = np.array([*(words[w] for w in frequent), *([0] if not frequent else [])], np.int64)
    unseen = (singles + 1) / (singles + 2 * twice + 2)
    return Vocabulary(tokens, types, {w: i for i, w in enumerate(frequent)}, counts, band_tokens, unseen, singles), words


def softmax(logits: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each column's events, and the log probability of its ``chosen`` one; overwrites ``logits``."""
    logits -= logits.max(0)
    odds = np.exp(logits, out=logits)
    odds /= odds.sum(0)
    return odds, np.log(odds[chosen, np.arange(len(chosen))] + 1e-30)


class Network:
    """A gated recurrent unit over symbols with a class-factored softmax.

    States of many places are computed together, one column for each place.
    """

    def __init__(self, frequency: np.ndarray, hidden: int = HIDDEN, seed: int = 7) -> None:
        """Symbols are put into about as many classes as a class has members, in order of ``frequency``."""
        draw, size = np.random.default_rng(seed), len(frequency)
        width = int(np.ceil(np.sqrt(size)))
        place = np.empty(size, np.int64)
        place[np.argsort(-frequency, kind="stable")] = np.arange(size)
        self.group, self.member = place // width, place % width
        classes = int(self.group.max()) + 1
        share = np.zeros((classes, width)) + 1e-9
        share[self.group, self.member] = (frequency + 1) / (frequency + 1).sum()
        normal = lambda *shape: draw.normal(0, 0.1, shape).astype(np.float32)
        self.weights = {
            "inputs": normal(3 * hidden, size), "state": normal(3 * hidden, hidden),
            "classes": normal(classes, hidden), "class_bias": np.log(share.sum(1)).astype(np.float32),
            "members": normal(classes, width, hidden), "member_bias": np.log(share / share.sum(1, keepdims=True)).astype(np.float32),
        }

    def step(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """Next state from the gates' ``inputs``, with what the way back needs."""
        h = len(state)
        from_state = self.weights["state"] @ state
        gates = inputs[: 2 * h] + from_state[: 2 * h]
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:h], gates[h:]
        new = np.tanh(inputs[2 * h :] + reset * from_state[2 * h :])
        return state + update * (new - state), update, reset, new, from_state[2 * h :]

    def log_probability(self, states: np.ndarray, symbols: np.ndarray, learn: dict[str, np.ndarray] | None = None) -> np.ndarray:
        """Log probability of each symbol after its state, a row of ``states``.

        With ``learn``, adds the weights' gradients of the summed log
        probability to it, and that of the states under ``states``.
        """
        w = self.weights
        order = np.argsort(self.group[symbols].astype(np.uint16), kind="stable")
        group, member, at = self.group[symbols[order]], self.member[symbols[order]], states.T.take(order, axis=1)
        odds, found = softmax(w["classes"] @ at + w["class_bias"][:, None], group)
        if learn is not None:
            np.negative(odds, out=odds)
            odds[group, np.arange(len(group))] += 1
            learn["classes"] += odds @ at.T
            learn["class_bias"] += odds.sum(1)
            back = w["classes"].T @ odds
        ends = np.cumsum(np.bincount(group, minlength=len(w["class_bias"])))
        for g, (start, end) in enumerate(zip([0, *ends[:-1]], ends)):
            if start == end:
                continue
            own = at[:, start:end]
            odds, inside = softmax(w["members"][g] @ own + w["member_bias"][g][:, None], member[start:end])
            found[start:end] += inside
            if learn is not None:
                np.negative(odds, out=odds)
                odds[member[start:end], np.arange(end - start)] += 1
                learn["members"][g] += odds @ own.T
                learn["member_bias"][g] += odds.sum(1)
                back[:, start:end] += w["members"][g].T @ odds
        result = np.empty(len(symbols), np.float32)
        result[order] = found
        if learn is not None:
            learn["states"] = np.empty_like(back)
            learn["states"][:, order] = back
        return result

    def fit(self, lengths: np.ndarray, symbols: np.ndarray, end: int, window: int = WINDOW // 2, passes: int = 2, rate: float = 0.01) -> None:
        """Truncated backpropagation through time over whole documents, laid end to end in ``symbols`` and dealt to parallel lanes."""
        if not len(symbols):
            return
        lanes = min(max(len(symbols) >> 14, 32), 256)
        steps = -(-len(symbols) // lanes)
        starts = np.cumsum(lengths) - lengths
        before, going_on = np.roll(symbols, 1), np.ones(len(symbols), bool)
        before[starts], going_on[starts] = end, False
        # The last lane is filled up with places that count for nothing.
        real = np.ones(len(symbols), bool)
        before, after, going_on, real = (np.ascontiguousarray(np.pad(x, (0, steps * lanes - len(x))).reshape(lanes, steps).T) for x in (before, symbols, going_on, real))
        w, count = self.weights, 0
        h, size = len(w["state"]) // 3, w["inputs"].shape[1]
        mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
        for _ in range(passes):
            state = np.zeros((h, lanes), np.float32)
            for start in range(0, steps, window):
                x, y, keep = (z[start : start + window] for z in (before, after, going_on))
                keep = keep.astype(np.float32)
                kept, states = [], np.empty((h, len(x), lanes), np.float32)
                for t, symbol in enumerate(x):
                    old = state * keep[t]
                    state, *parts = self.step(w["inputs"].take(symbol, axis=1), old)
                    kept.append((old, *parts))
                    states[:, t] = state
                learn = {k: np.zeros_like(v) for k, v in w.items()}
                used = real[start : start + window].ravel()
                counts = slice(None) if used.all() else np.flatnonzero(used)
                self.log_probability(states.reshape(h, -1)[:, counts].T, y.ravel()[counts], learn)
                outer, back = np.zeros((h, x.size), np.float32), np.zeros((h, lanes), np.float32)
                outer[:, counts] = learn.pop("states")
                outer, of_inputs = outer.reshape(h, len(x), lanes), np.empty((3 * h, len(x), lanes), np.float32)
                for t in range(len(x) - 1, -1, -1):
                    old, update, reset, new, from_state = kept[t]
                    d = outer[:, t] + back
                    d_new = d * update * (1 - new * new)
                    d_gates = of_inputs[:, t]
                    d_gates[:h] = d * (new - old) * update * (1 - update)
                    d_gates[h : 2 * h] = d_new * from_state * reset * (1 - reset)
                    d_gates[2 * h :] = d_new
                    d_state = np.concatenate([d_gates[: 2 * h], d_new * reset])
                    learn["state"] += d_state @ old.T
                    back = (d * (1 - update) + w["state"].T @ d_state) * keep[t]
                for row, grown in zip(learn["inputs"], of_inputs.reshape(3 * h, -1)):
                    row += np.bincount(x.ravel(), grown, size)
                count += 1
                for k, g in learn.items():
                    g = np.clip(g / y.size, -0.1, 0.1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    w[k] += rate * (mean[k] / (1 - 0.9**count)) / (np.sqrt(square[k] / (1 - 0.999**count)) + 1e-6)

    def score(self, lengths: np.ndarray, symbols: np.ndarray, end: int) -> np.ndarray:
        """Log probability of whole documents, laid end to end in ``symbols``; states carry over from window to window."""
        total, starts = np.zeros(len(lengths)), np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        before = np.concatenate([[end], symbols[:-1]])
        before[starts] = end
        state, inputs = np.zeros((self.weights["state"].shape[1], len(lengths)), np.float32), self.weights["inputs"]
        for start in range(0, int(lengths.max(initial=0)), WINDOW):
            states, places, owners = [], [], []
            for t in range(start, start + WINDOW):
                order = order[: int(np.searchsorted(-lengths[order], -t, "left"))]
                if not len(order):
                    break
                at = starts[order] + t
                state = self.step(inputs.take(before[at], axis=1), state[:, : len(order)])[0]
                states.append(state), places.append(at), owners.append(order)
            result = self.log_probability(np.concatenate(states, axis=1).T, symbols[np.concatenate(places)])
            total += np.bincount(np.concatenate(owners), result, len(lengths))
        return total


def learn_all(resolved: DataFrame, vocabulary: Vocabulary, network: Network, end: int, learn_from: Callable[[Any], bool]) -> Network:
    """``network`` after learning from every training document: the mean of the copies that each block of documents trained."""
    shared = resolved.sparkSession.sparkContext.broadcast((vocabulary, network))

    def train(answers: dict[int, Any], bucket_of: np.ndarray, ids: list[Any], lengths: np.ndarray, numbers: np.ndarray, _: Any) -> Iterator[pa.RecordBatch]:
        vocabulary, network = shared.value
        learned = np.fromiter(map(learn_from, ids), bool, len(ids))
        symbol = vocabulary.read(exchange.table(answers, bucket_of))[0].astype(np.uint16)
        symbols = symbol[numbers[np.repeat(learned, lengths)]]
        if len(symbols):
            own = deepcopy(network)
            own.fit(lengths[learned], symbols, end, passes=1)
            weights = np.concatenate([v.ravel() for v in own.weights.values()]).astype(float)
            yield pa.RecordBatch.from_pydict({"words": [len(symbols)], "weights": [weights]})

    copies = exchange.assemble(resolved, train, "words long, weights array<double>")
    places = copies.select("words", F.posexplode("weights").alias("place", "weight"))
    mean = places.groupBy("place").agg((F.sum(F.col("words") * F.col("weight")) / F.sum("words")).alias("weight")).toPandas()
    learned = deepcopy(network)
    if len(mean):
        flat = mean.sort_values("place")["weight"].to_numpy(np.float32)
        ends = np.cumsum([v.size for v in network.weights.values()])
        learned.weights = {k: part.reshape(v.shape) for (k, v), part in zip(network.weights.items(), np.split(flat, ends[:-1]))}
    return learned


def score_documents(docs: DataFrame, learn_from: Callable[[Any], bool], id_col: str = "doc_id", text_col: str = "text", sample: int = SAMPLE_DOCS) -> DataFrame:
    """Per row of ``docs``: its id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``learn_from`` tells by id which documents to learn from.  Both scores are
    log10 probabilities of the whole text and its end: ``base_score`` from
    smoothed word counts alone, ``score`` from the network.  A null text is an
    empty one.  Repeated rows give repeated results; other columns are left out.
    """
    spark = docs.sparkSession
    packed = materialize(exchange.pack(docs, id_col, text_col, split_words, learn_from))
    chosen = F.udf(lambda i: bool(learn_from(i)), "boolean")
    texts = sample_by_hash(docs.select(id_col, text_col).filter(chosen(id_col)), id_col, sample).select(text_col).toPandas()[text_col]
    read = [split_words(t or "") for t in texts]
    vocabulary, counts = read_vocabulary(packed, {w for words in read for w in words})
    codes = np.array([vocabulary.code(w, counts.get(w, 0)) for words in read for w in words], np.int64)
    frequency = np.concatenate([vocabulary.counts, vocabulary.band_tokens]).astype(float)
    end = int(vocabulary.read(np.array([vocabulary.code(END, counts.get(END, 0))]))[0][0])
    network = Network(frequency)
    network.fit(np.array([len(words) for words in read], np.int64), vocabulary.read(codes)[0], end)
    known = spark.sparkContext.broadcast(vocabulary)

    def answer(read: exchange.Reader) -> Iterator[np.ndarray]:
        code, total = known.value.code, exchange.word_counts(read)
        for words, _ in read():
            yield np.array([code(w, total[w]) for w in words], np.int64)

    resolved = materialize(exchange.resolve(packed, answer))
    shared = spark.sparkContext.broadcast((vocabulary, learn_all(resolved, vocabulary, network, end, learn_from), end))
    id_ddl, id_type = exchange.column_type(docs, id_col)

    def build(answers: dict[int, Any], bucket_of: np.ndarray, ids: list[Any], lengths: np.ndarray, numbers: np.ndarray, _: Any) -> Iterator[pa.RecordBatch]:
        vocabulary, network, end = shared.value
        symbol, count, inside = vocabulary.read(exchange.table(answers, bucket_of))
        base = np.log10(count + 0.1) - np.log10(vocabulary.tokens + 0.1 * (vocabulary.types + 1))
        for first, stop, begin, finish in exchange.chunks(lengths, 1 << 20):
            words, n = numbers[begin:finish], lengths[first:stop]
            document = np.repeat(np.arange(len(n)), n)
            total = lambda column: np.bincount(document, column[words], len(n))
            score = (network.score(n, symbol[words], end) + total(inside)) / np.log(10)
            columns = [n, total((count > 0).astype(float)).astype(np.int64), np.full(len(n), vocabulary.tokens), total(base), score]
            yield pa.RecordBatch.from_arrays([pa.array(ids[first:stop], id_type), *map(pa.array, columns)], [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    ddl = f"`{id_col}` {id_ddl}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return exchange.assemble(resolved, build, ddl)
