"""SimHash near-duplicate detection with BK-trees.

Texts that share most word shingles get 64-bit fingerprints that differ in
few bits.  A BK-tree keeps fingerprints by their distance to a parent, so a
search follows only the edges whose distance is within the radius of the
query's.  One tree of the whole corpus would have to be sent to every task;
instead, fingerprints are dealt out by pairs of bit blocks.  With five blocks
and at most three differing bits, two linked fingerprints agree on two blocks
at least, and so meet in a tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import components
from logtide.llm.text import SPACED_WORD, lower_ascii
from logtide.operators.lineage import materialize

#: Fingerprints in one tree.  Larger groups are split over several trees, each searched by the whole group.
TREE_SIZE = 4_000


def majority_bits(hashes: np.ndarray) -> int:
    """64 bits, each set if it is set in over half of the unsigned hashes; zero for none."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.astype("<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over the text's word shingles, repeats included; a shorter text is one shingle, and one without words gives zero."""
    words = SPACED_WORD.findall(lower_ascii(text or ""))
    if not words:
        return 0
    shingles = map(" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [" ".join(words)]
    digest = xxhash.xxh64_intdigest
    return majority_bits(np.fromiter((digest(s, 42) for s in shingles), np.uint64))


def fingerprints(text: Column, shingle: int) -> Column:
    """Fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return each(text)


class BKTree:
    """Distinct fingerprints; the children of a node are keyed by their distance to it."""

    def __init__(self, values: np.ndarray) -> None:
        self.values = values
        self.children: dict[int, dict[int, int]] = {}
        waiting = [np.arange(len(values))] if len(values) else []
        while waiting:
            node, below = waiting[-1][0], waiting.pop()[1:]
            distance = np.bitwise_count(values[below] ^ values[node])
            edges = self.children[int(node)] = {}
            for d in np.unique(distance).tolist():
                child = below[distance == d]
                edges[d] = int(child[0])
                waiting.append(child)

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """Nodes with the positions of the queries within ``radius`` of them."""
        waiting = [(0, np.arange(len(queries)))] if len(self.values) else []
        while waiting:
            node, asking = waiting.pop()
            distance = np.bitwise_count(queries[asking] ^ self.values[node]).astype(np.int64)
            near = asking[distance <= radius]
            if len(near):
                yield node, near
            for edge, child in self.children[node].items():
                follow = asking[np.abs(distance - edge) <= radius]
                if len(follow):
                    waiting.append((child, follow))


def spanning_links(group: np.ndarray, tree: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links between positions in ``group`` that connect what lies within ``radius``; ``tree`` marks the positions in this tree.

    Of the links inside a connected part only so many are given as connect it.
    """
    members = np.flatnonzero(tree)
    part = np.arange(len(group))
    for node, near in BKTree(group[members]).search(group, radius):
        own = members[node]
        parts, at = np.unique(part[near], return_index=True)
        for p, i in zip(parts.tolist(), at.tolist()):
            if p != part[own]:
                yield int(own), int(near[i])
                part[part == p] = part[own]


def links(nodes: DataFrame, radius: int = 3, blocks: int = 5, tree_size: int = TREE_SIZE) -> DataFrame:
    """Pairs ``a``, ``b`` of nodes that connect all fingerprints at most ``radius`` bits apart.

    ``nodes`` has ``node`` (a number) and ``print``, each pair once.
    """
    width = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << width[i + 1]) - (1 << width[i])) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keys = F.explode(F.array(*(F.struct(F.lit(i).alias("t"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks))))
    keyed = nodes.select("node", "print", keys.alias("k")).select("node", "print", "k.t", "k.bits")
    trees = F.ceil(F.count("*") / tree_size).cast("int")
    shared = keyed.groupBy("t", "bits").agg(F.count("*").alias("n"), trees.alias("trees")).filter("n > 1").drop("n")
    met = keyed.join(shared, ["t", "bits"]).withColumn("own", F.pmod(F.xxhash64("print", "node"), F.col("trees")).cast("int"))
    met = met.withColumn("tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)))

    def search(groups: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in _groups(groups):
            node, prints = columns["node"], columns["print"].view(np.uint64)
            found = list(spanning_links(prints, columns["own"] == columns["tree"], radius))
            if found:
                a, b = np.array(found).T
                yield pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = met.repartition(parts, "t", "bits", "tree").sortWithinPartitions("t", "bits", "tree", "print")
    return dealt.select("t", "bits", "tree", "own", "print", "node").mapInArrow(search, "a long, b long").distinct()


def _groups(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of each run of rows with the same ``t``, ``bits`` and ``tree``, also over the ends of batches."""
    held: dict[str, np.ndarray] | None = None
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
        if held:
            rows = {name: np.concatenate([held[name], column]) for name, column in rows.items()}
        new = np.zeros(max(batch.num_rows, len(rows["t"])) - 1, bool) if len(rows["t"]) else np.zeros(0, bool)
        for name in ("t", "bits", "tree"):
            new |= rows[name][1:] != rows[name][:-1]
        cuts = [0, *(np.flatnonzero(new) + 1).tolist()]
        for start, stop in zip(cuts, cuts[1:]):
            yield {name: column[start:stop] for name, column in rows.items()}
        held = {name: column[cuts[-1] :] for name, column in rows.items()}
    if held and len(held["t"]):
        yield held


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, radius: int = 3) -> DataFrame:
    """Per row of ``docs``: its id, ``print`` (the fingerprint) and ``component``, the smallest id reachable over links.

    Two texts are linked when their fingerprints differ in at most ``radius``
    bits.  Texts that are null or empty share fingerprint zero.  Ids are
    numbers; a row without one gets the component of its fingerprint.
    Repeated rows give repeated results; other columns are left out.
    """
    printed = materialize(docs.select(F.col(id_col).cast("long").alias("id"), fingerprints(F.col(text_col), shingle).alias("print")))
    nodes = materialize(printed.groupBy("print").agg(F.min("id").alias("node")))
    joined = components(links(nodes.filter("node is not null"), radius))
    found = nodes.join(joined, "node", "left").select("print", F.coalesce("component", "node").alias("component"))
    return printed.join(found, "print").select(F.col("id").alias(id_col), "print", "component")
