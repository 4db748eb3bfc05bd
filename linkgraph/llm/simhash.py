"""Near-duplicate documents by SimHash fingerprints and a Gray-ordered hierarchical index.

A document's fingerprint has 64 bits; each is the majority vote of the hashes of its word
shingles.  Documents whose fingerprints differ in at most ``max_bits`` bits are linked, and linked
documents form groups.

Finding the links: the 64 bits are cut into ``max_bits + 2`` blocks.  Two fingerprints that differ
in at most ``max_bits`` bits agree on at least two whole blocks, so every fingerprint is dealt to
one key for each pair of blocks and links are sought only inside a key.  Spark spreads the keys; a
task sorts its fingerprints by Gray rank, which brings similar patterns together, and builds a
tree over them.  A node keeps the bits that all fingerprints below it share, without those that its
parent already has.  A search adds up the differing bits on the way down and drops a whole
node as soon as they exceed ``max_bits``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.columns import free_name
from linkgraph.llm.groups import LocalGroups, smallest_linked_id
from linkgraph.session import checkpointed, stored

#: Children of a tree node, and fingerprints searched for at a time.
FANOUT, SEARCHES = 8, 4096


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a UTF-8 text, as a signed integer.

    A-Z count as a-z, words are split at ASCII white space, and every shingle votes as often as it
    occurs.  A text with fewer words than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[: len(words) - size]]).tolist()
    stops = (ends[size - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], 42) for i, j in zip(starts, stops, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part : part + (1 << 16)].view(np.uint8), bitorder="little")
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``bits``): the fingerprint of every document; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.int64())], ["doc_id", "bits"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(of_batches, "doc_id long, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence in which neighbours differ in one bit."""
    rank = codes.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def _tree(codes: np.ndarray, key_starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels from the leaves up: shared bits, their values, and each node's first child.

    A node spans children of one key only; the top level has one node for each key.
    """
    shared = np.full(len(codes), ~np.uint64(0))
    levels = [(shared, codes, np.arange(len(codes) + 1))]
    starts = key_starts
    while len(codes) > len(key_starts):
        sizes = np.diff(np.append(starts, len(codes)))
        nodes = -(-sizes // FANOUT)
        above = np.cumsum(nodes) - nodes
        first = np.repeat(starts, nodes) + FANOUT * (np.arange(nodes.sum()) - np.repeat(above, nodes))
        all_set = np.bitwise_and.reduceat(codes & shared, first)
        none_set = np.bitwise_and.reduceat(~codes & shared, first)
        shared, codes, starts = all_set | none_set, all_set, above
        levels.append((shared, codes, np.append(first, len(levels[-1][0]))))
    return levels


def link_within_keys(keys: np.ndarray, codes: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all codes of equal key which differ in at most ``max_bits`` bits.

    The edges span the groups; a link between two codes that are connected already is left out.
    """
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order].astype(np.uint64)
    start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    size = np.diff(np.append(start, len(keys)))
    codes = codes[np.repeat(size > 1, size)]  # a code alone under its key has no partner
    size = size[size > 1]
    if not len(size):
        return codes.astype(np.int64), codes.astype(np.int64)
    start = np.cumsum(size) - size
    levels = _tree(codes, start)
    groups = LocalGroups(len(codes))
    key_of = np.repeat(np.arange(len(size)), size)
    near = np.flatnonzero((np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits) & (key_of[1:] == key_of[:-1]))
    groups.link(near, near + 1)
    for at in range(0, len(codes), SEARCHES):
        item = np.arange(at, min(at + SEARCHES, len(codes)))
        node, differ = key_of[item], np.zeros(len(item), np.uint8)
        known = [(groups.label, groups.label)]  # smallest and largest group below each node
        for _, _, first in levels[1:]:
            known.append((np.minimum.reduceat(known[-1][0], first[:-1]), np.maximum.reduceat(known[-1][1], first[:-1])))
        above = np.zeros(len(item), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            shared, values, first = levels[depth]
            differ = differ + np.bitwise_count((codes[item] ^ values[node]) & shared[node] & ~above)
            own = groups.label[item]
            keep = (differ <= max_bits) & ~((known[depth][0][node] == own) & (known[depth][1][node] == own))
            item, node, differ = item[keep], node[keep], differ[keep]
            if depth:
                children = first[node + 1] - first[node]
                above = np.repeat(shared[node], children)
                below = np.repeat(first[node] - np.cumsum(children) + children, children) + np.arange(children.sum())
                item, differ, node = np.repeat(item, children), np.repeat(differ, children), below
        groups.link(item, node)
    a, b = groups.edges()
    return codes[a].astype(np.int64), codes[b].astype(np.int64)


def fingerprint_edges(codes: DataFrame, max_bits: int) -> DataFrame:
    """(``a``, ``b``) connecting all fingerprints in ``codes (bits)`` that differ in at most ``max_bits`` bits."""
    n = max_bits + 2
    edge = [round(64 * i / n) for i in range(n + 1)]
    block = [((1 << edge[i + 1]) - 1) ^ ((1 << edge[i]) - 1) for i in range(n)]
    masks = [int(np.uint64(block[i] | block[j]).astype(np.int64)) for i, j in combinations(range(n), 2)]
    dealt = codes.select(
        "bits", F.explode(F.array(*[F.struct(F.lit(i).alias("pair"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])).alias("k")
    ).select("bits", F.xxhash64("k.pair", F.col("bits").bitwiseAND(F.col("k.mask"))).alias("key"))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if parts:
            found = link_within_keys(np.concatenate([k for _, k in parts]), np.concatenate([c for c, _ in parts]), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["a", "b"])

    return dealt.repartition("key").mapInArrow(of_partition, "a long, b long")


def simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group near-duplicate documents: (``doc_id``, ``fingerprint``, ``component_id``).

    ``component_id`` is the smallest document id reachable over links, the document's own included;
    ``fingerprint`` is in 16 hexadecimal digits.  Null and empty texts have fingerprint zero and are
    linked like any other.  Equal rows stay as often as they occur; an empty table gives no rows.
    Columns other than the two named are ignored.
    """
    prints = checkpointed(fingerprints(docs, shingle_words, doc_id, text))
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("id"))
    edges = fingerprint_edges(distinct.select("bits"), max_bits)
    placed = smallest_linked_id(distinct.withColumnRenamed("bits", "node"), edges)
    return prints.join(placed.select(F.col("node").alias("bits"), "component_id"), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id.

    A null id comes after all others.  Of rows with equal ids in a group, one is kept at most; rows with equal
    ids in different groups are judged separately.
    """
    # Ids may be null or repeated, so rows are told apart by a key that is written with them.
    row = free_name(docs, "_row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    groups = simhash_groups(rows, shingle_words, max_bits, doc_id=row).select(F.col("doc_id").alias(row), "component_id")
    by_id = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(by_id).alias("first"))
    return rows.join(first.select(f"first.{row}"), row, "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])
