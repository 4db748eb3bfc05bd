"""Removing passages that repeat across documents, with a family of sorted string arrays.

Every byte goes that is covered by a string of ``LENGTH`` bytes which also starts in a document with
a smaller id.  To find those strings without sending the text of every position around, each string
is represented by its anchor, the short substring in it with the smallest hash: equal strings have
equal anchors.

1. Documents are dealt to blocks in compressed batches, and blocks report the hashes of their anchors, cut to 40 bits.
   Two anchors taken for one cost some text in step 3, no wrong result.
2. Anchors that occur in one document only are dropped; they are most of the text.
3. Blocks send the text around the other anchors to the anchor's bucket.
4. A bucket takes its texts in batches by document id.  The strings of a batch are sorted and looked up by
   binary search among those of all smaller ids; these are kept in sorted levels, and levels of like
   size are merged, so there are logarithmically many.
5. Blocks cut out what was found.

Blocks and buckets grow in number with the session's shuffle partitions, not in size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.bytes import flat_utf8, rolling_hash, sliding

#: Bytes of a repeated string, and of an anchor in it.
LENGTH, ANCHOR = 50, 24
#: Strings in a batch, about.
BATCH = 200_000
#: Low bits that a reported anchor hash lacks.
DROPPED_BITS = np.uint64(24)


_TEXTS = pa.schema([("doc_id", pa.int64()), ("text", pa.binary())])


def _anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For runs of string starts with one anchor: its hash, first and last start, and the text's number."""
    text = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
    hashes = rolling_hash(data, ANCHOR)
    least = sliding(hashes, LENGTH - ANCHOR + 1, np.minimum)
    if not len(least):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, none
    whole = text[: len(least)] == text[LENGTH - 1 :]
    # A run ends where the smallest hash changes or the text does.
    new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (text[1 : len(least)] != text[: len(least) - 1])]))
    last = np.concatenate([new[1:], [len(least)]]) - 1
    inside = whole[new]
    new, last = new[inside], last[inside]
    last = np.minimum(last, ends[text[new] + 1] - LENGTH)
    # Long runs, as of one letter, are cut so that a run's first and last string hold all its bytes.
    pieces = (last - new) // LENGTH + 1
    begin = np.repeat(new, pieces) + LENGTH * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    last = np.minimum(begin + LENGTH - 1, np.repeat(last, pieces))
    return least[begin], begin, last, text[begin]


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block in a batch as one compressed row."""
    for batch in batches:
        table = pa.Table.from_batches([batch]).sort_by("block")
        keys, begin = np.unique(table["block"].to_numpy(), return_index=True)
        blobs = []
        for a, b in zip(begin, [*begin[1:], table.num_rows], strict=True):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, _TEXTS) as stream:
                stream.write_table(table.slice(a, b - a).select(["doc_id", "text"]).cast(_TEXTS))
            blobs.append(zstandard.ZstdCompressor(level=3).compress(sink.getvalue()))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(blobs, pa.binary())], ["block", "texts"])


def _sorted_texts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, bytes and offsets of a block's documents, by id and text so that every pass sees the same order."""
    packed = zstandard.ZstdDecompressor()
    table = pa.concat_tables([pa.ipc.open_stream(packed.decompress(x.as_py())).read_all() for x in table["texts"]])
    table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    data, ends = flat_utf8(table["text"])
    return table["doc_id"].to_numpy(), data, ends


def _dealt(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that brings the hashes of each bucket together, the buckets, and where each begins and ends."""
    bucket = ((hashes >> np.uint64(8)) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    return order, np.arange(buckets), np.searchsorted(bucket[order], np.arange(buckets + 1))


def _packed(**arrays: np.ndarray) -> bytes:
    sizes = np.array([a.nbytes for a in arrays.values()], np.int64)
    return zstandard.ZstdCompressor(level=1).compress(sizes.tobytes() + b"".join(np.ascontiguousarray(a).tobytes() for a in arrays.values()))


def _unpacked(blob: bytes, *kinds: type) -> list[np.ndarray]:
    raw = zstandard.ZstdDecompressor().decompress(blob)
    at, out = 8 * len(kinds), []
    for size, kind in zip(np.frombuffer(raw, np.int64, len(kinds)), kinds, strict=True):
        out.append(np.frombuffer(raw[at : at + size], kind))
        at += size
    return out


def _packed_hashes(hashes: np.ndarray) -> bytes:
    """Ascending hashes as the steps between them, with like bytes together: the high ones are mostly zero."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return zstandard.ZstdCompressor(level=1).compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes())


def _unpacked_hashes(blob: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(blob), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").reshape(-1), dtype=np.uint64)


def _rows(to: str, keys: list[int], block: int | None, blobs: list[bytes]) -> pa.Table:
    columns = {to: pa.array(keys, pa.int64()), "data": pa.array(blobs, pa.binary())}
    if block is not None:
        columns = {to: columns[to], "block": pa.array([block] * len(keys), pa.int64()), "data": columns["data"]}
    return pa.table(columns)


class SuffixLevels:
    """Sorted arrays of strings; arrays of like size are merged, so there are few."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def holds(self, strings: np.ndarray) -> np.ndarray:
        """Which of the sorted ``strings`` some level has."""
        found = np.zeros(len(strings), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, strings), len(level) - 1)
            found |= level[at] == strings
        return found

    def add(self, strings: np.ndarray) -> None:
        """Take in sorted ``strings`` as a new level."""
        while self.levels and len(self.levels[-1]) < 2 * len(strings):
            strings = np.sort(np.concatenate([self.levels.pop(), strings]), kind="stable")
        if len(strings):
            self.levels.append(strings)


def repeated_strings(doc: np.ndarray, data: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Which strings also start in a document with a smaller id.

    ``doc`` ascends.  Text i has ``count[i]`` strings of ``LENGTH`` bytes, and the first starts at ``data[first[i]]``.
    The strings of all texts are numbered in a row.
    """
    above = np.concatenate([[0], np.cumsum(count)])
    out, levels, at = np.zeros(above[-1], bool), SuffixLevels(), 0
    while at < len(doc):
        to = max(int(np.searchsorted(above, above[at] + BATCH)), at + 1)
        to = int(np.searchsorted(doc, doc[min(to, len(doc)) - 1], "right"))  # a document stays in one batch
        n = count[at:to]
        starts = np.repeat(first[at:to] - above[at:to], n) + np.arange(above[at], above[to])
        owner = np.repeat(doc[at:to], n)
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[starts].reshape(-1).view(f"S{LENGTH}")
        order = np.argsort(strings, kind="stable")
        strings, owner = strings[order], owner[order]
        new = np.concatenate([[True], strings[1:] != strings[:-1]])
        group = np.cumsum(new) - 1
        earlier = levels.holds(strings[new])
        out[above[at] + order] = earlier[group] | (owner > owner[new][group])
        levels.add(strings[new][~earlier])
        at = to
    return out


def _report_anchors(buckets: int):
    def of_block(table: pa.Table) -> pa.Table:
        _, data, ends = _sorted_texts(table)
        hashes = np.unique(_anchors(data, ends)[0] >> DROPPED_BITS)
        order, keys, cut = _dealt(hashes, buckets)
        return _rows("bucket", keys.tolist(), table["block"][0].as_py(), [_packed_hashes(hashes[order[cut[k] : cut[k + 1]]]) for k in keys])

    return of_block


def _shared_anchors(table: pa.Table) -> pa.Table:
    """To each block, those of its anchors that another block has too."""
    own = [_unpacked_hashes(x.as_py()) for x in table["data"]]
    every, blocks = np.unique(np.concatenate(own), return_counts=True)
    shared = every[blocks > 1]
    return _rows("block", table["block"].to_pylist(), None, [_packed_hashes(x[np.isin(x, shared, assume_unique=True)]) for x in own])


def _send_texts(buckets: int):
    def of_block(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not table.num_rows:
            return _rows("bucket", [], 0, [])
        ids, data, ends = _sorted_texts(table)
        hashes, first, last, text = _anchors(data, ends)
        elsewhere = np.concatenate([np.zeros(0, np.uint64), *(_unpacked_hashes(x.as_py()) for x in shared["data"])])
        order = np.lexsort((ids[text], hashes))  # anchors that two documents of this block have
        h, d = hashes[order], ids[text][order]
        here = h[1:][(h[1:] == h[:-1]) & (d[1:] != d[:-1])]
        keep = np.isin(hashes >> DROPPED_BITS, np.concatenate([elsewhere, here >> DROPPED_BITS]))
        hashes, first, last, text = hashes[keep], first[keep], last[keep], text[keep]
        order, keys, cut = _dealt(hashes, buckets)
        blobs = []
        for k in keys:
            own = order[cut[k] : cut[k + 1]]
            size = last[own] - first[own] + LENGTH
            above = np.cumsum(size) - size
            around = data[np.repeat(first[own] - above, size) + np.arange(size.sum())]
            blobs.append(_packed(doc=ids[text[own]], start=first[own] - ends[text[own]], size=size.astype(np.int32), around=around))
        return _rows("bucket", keys.tolist(), table["block"][0].as_py(), blobs)

    return of_block


def _find_repeats(table: pa.Table) -> pa.Table:
    """To each block, the documents and places where repeated strings start, as runs."""
    parts = [_unpacked(x.as_py(), np.int64, np.int64, np.int32, np.uint8) for x in table["data"]]
    doc, start, size, data = (np.concatenate([p[i] for p in parts]) for i in range(4))
    block = np.repeat(table["block"].to_numpy(), [len(p[0]) for p in parts])
    first = np.cumsum(size, dtype=np.int64) - size
    # Equal texts around an anchor: only the one with the smallest id is looked at string by string.
    whole = rolling_hash(data, LENGTH)
    last = first + size - LENGTH
    mark = (whole[first] * np.uint64(31) + whole[last]) * np.uint64(31) + size.astype(np.uint64) if len(first) else whole
    order = np.lexsort((doc, mark))
    same = np.concatenate([[False], (mark[order][1:] == mark[order][:-1])]) if len(order) else np.zeros(0, bool)
    lead = order[np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))] if len(order) else order
    copy = np.zeros(len(doc), bool)
    copy[order] = same & (doc[order] > doc[lead])
    looked = np.flatnonzero(~copy)
    looked = looked[np.argsort(doc[looked], kind="stable")]
    count = (size[looked] - LENGTH + 1).astype(np.int64)
    hit = np.flatnonzero(repeated_strings(doc[looked], data, first[looked], count))
    above = np.cumsum(count) - count
    of = np.searchsorted(above, hit, "right") - 1
    at = start[looked][of] + hit - above[of]
    copies = np.flatnonzero(copy)
    out_block = np.concatenate([block[looked][of], block[copies]])
    out = [np.concatenate(x) for x in ((doc[looked][of], doc[copies]), (at, start[copies]), (np.ones(len(of), np.int64), size[copies] - LENGTH + 1))]
    order = np.argsort(out_block, kind="stable")
    keys, begin = np.unique(out_block[order], return_index=True)
    parts = np.split(order, begin[1:]) if len(keys) else []
    return _rows("block", keys.tolist(), None, [_packed(doc=out[0][p], start=out[1][p], count=out[2][p]) for p in parts])


def _cut_out(table: pa.Table, found: pa.Table) -> pa.Table:
    ids, data, ends = _sorted_texts(table) if table.num_rows else (np.zeros(0, np.int64), np.zeros(0, np.uint8), np.zeros(1, np.int64))
    change = np.zeros(len(data) + 1, np.int32)
    for blob in found["data"]:
        doc, start, count = _unpacked(blob.as_py(), np.int64, np.int64, np.int64)
        at = ends[np.searchsorted(ids, doc)] + start
        np.add.at(change, at, 1)
        np.add.at(change, at + count + LENGTH - 1, -1)
    gone = np.cumsum(change[:-1]) > 0
    rows = []
    for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)):
        if i and ids[i] == ids[i - 1]:
            rows.append(rows[-1])
            continue
        own = gone[a:b]
        kept = data[a:b][~own].tobytes()
        rows.append((int(ids[i]), int(b - a), int(own.sum()), int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()), kept))
    names, kinds = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"], [pa.int64()] * 4 + [pa.binary()]
    return pa.table([pa.array([r[i] for r in rows], kinds[i]) for i in range(5)], names)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``): texts without repeated passages.

    ``kept`` has the UTF-8 bytes that stay, ``n_spans`` counts the runs that went.  What repeats is judged on the
    texts as they were.  A null text is empty.  Rows with equal ids are one document and get the same
    result.  An empty table gives no rows; columns other than ``doc_id`` and ``text`` are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, buckets = 2 * partitions, partitions
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")
    )
    texts = texts.mapInArrow(_pack_texts, "block long, texts binary")
    by_block, to_bucket = "block long, data binary", "bucket long, block long, data binary"
    anchors = texts.groupBy("block").applyInArrow(_report_anchors(buckets), to_bucket)
    shared = anchors.groupBy("bucket").applyInArrow(_shared_anchors, by_block)
    around = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_texts(buckets), to_bucket)
    found = around.groupBy("bucket").applyInArrow(_find_repeats, by_block)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(_cut_out, schema)
