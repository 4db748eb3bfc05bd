"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern and each match is encoded by itself.  Merging works on a linked list
of byte ranges.  Every pair that the vocabulary can merge waits in a bucket for ranks near its own; a
bitmap says which buckets have entries, so that the lowest set bit leads to the next
merge.  Entries whose pair has changed meanwhile are skipped when they come up.  A match of n bytes
thus takes about n log n steps, also where a text is one run of letters without a break.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain
from uuid import uuid4

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: Splits words with their leading space, numbers, other signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Matches whose ids a worker remembers; and token ids in one output batch, about.
REMEMBERED, BATCH_IDS = 1 << 19, 1 << 21


class _MatchIds(dict):
    """Ids of each match met so far; starts anew when it has grown to ``REMEMBERED`` matches."""

    def __init__(self, tokenizer: BytePairTokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, match: str) -> tuple[int, ...]:
        piece = match.encode("utf-8", "replace")
        whole = self.tokenizer.ranks.get(piece)
        ids = self.tokenizer.merged(piece) if whole is None else (whole,)
        if len(self) >= REMEMBERED:
            self.clear()
        self[match] = ids
        return ids


class BytePairTokenizer:
    """Encodes and decodes with the merge ranks of a vocabulary; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.matches = regex.compile(pattern).findall
        self.bucket_bits = max(0, len(self.token_bytes).bit_length() - 5)  # some 30 buckets: their bitmap is a small number
        self.buckets: list[list[int]] = [[] for _ in range((len(self.token_bytes) >> self.bucket_bits) + 1)]
        self.match_ids = _MatchIds(self)

    def merged(self, piece: bytes) -> tuple[int, ...]:
        """Ids of the tokens left when no neighbours can be merged any more.

        A pair waits as the number ``rank * n + place``, so the lowest number is the next merge.  ``buckets``
        are heaps of such numbers for neighbouring ranks, and a bit of ``waiting`` says whether the bucket
        has entries.  The queue is empty before and after each call.
        """
        n, rank_of, buckets, width, waiting = len(piece), self.ranks.get, self.buckets, self.bucket_bits, 0
        after, before, pairs = list(range(1, n + 2)), list(range(-1, n)), [-1] * n
        for i in range(n - 1):
            rank = rank_of(piece[i : i + 2])
            if rank is not None:
                pairs[i] = pair = rank * n + i
                heappush(buckets[rank >> width], pair)
                waiting |= 1 << (rank >> width)
        while waiting:
            bucket = buckets[(waiting & -waiting).bit_length() - 1]
            pair = heappop(bucket)
            if not bucket:
                waiting &= waiting - 1
            i = pair % n
            if pairs[i] != pair:
                continue
            gone = after[i]
            end = after[i] = after[gone]
            before[end] = i
            pairs[gone] = pairs[i] = -1
            if end < n:
                rank = rank_of(piece[i : after[end]])
                if rank is not None:
                    pairs[i] = pair = rank * n + i
                    heappush(buckets[rank >> width], pair)
                    waiting |= 1 << (rank >> width)
            if i:
                start = before[i]
                rank = rank_of(piece[start:end])
                if rank is None:
                    pairs[start] = -1
                else:
                    pairs[start] = pair = rank * n + start
                    heappush(buckets[rank >> width], pair)
                    waiting |= 1 << (rank >> width)
        ids, i = [], 0
        while i < n:
            ids.append(self.ranks[piece[i : after[i]]])
            i = after[i]
        return tuple(ids)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.match_ids.__getitem__, self.matches(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of lines with a token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


#: The tokenizer that this worker used last, by its broadcast's key.
_in_use: dict[str, BytePairTokenizer] = {}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, text: str = "text") -> DataFrame:
    """``docs`` with ``ids array<int>`` in place of its text, and ``decoded binary``, the bytes that the ids stand for.

    The vocabulary must hold all 256 single bytes, so any text can be encoded.  Special tokens are
    ordinary text.  Null and empty texts give no ids; every row and every other column is kept, but
    columns named ``ids`` or ``decoded`` are replaced.
    """
    if missing := [b for b in range(256) if bytes([b]) not in ranks]:
        raise ValueError(f"the vocabulary lacks {len(missing)} single bytes")
    shared, key = docs.sparkSession.sparkContext.broadcast(ranks), uuid4().hex
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "ids", "decoded")]
    rows = docs.select(*rest, F.col(text).cast("string").alias("ids"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if key not in _in_use:  # a worker keeps the tokenizer for its next tasks
            _in_use.clear()
            _in_use[key] = BytePairTokenizer(shared.value, pattern)
        tokenizer = _in_use[key]
        for batch in batches:
            at, ids, ends, decoded = 0, array("i"), [0], []
            for i, value in enumerate(batch.column(batch.num_columns - 1)):
                found = tokenizer.encode(value.as_py() or "")
                ids.extend(found)
                ends.append(len(ids))
                decoded.append(tokenizer.decode(found))
                if len(ids) >= BATCH_IDS or i == batch.num_rows - 1:
                    lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.Array.from_buffers(pa.int32(), len(ids), [None, pa.py_buffer(ids)]))
                    columns = [c.slice(at, len(decoded)) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*columns, lists, pa.array(decoded, pa.binary())], [*batch.schema.names[:-1], "ids", "decoded"])
                    at, ids, ends, decoded = i + 1, array("i"), [0], []

    schema = rows.drop("ids").schema.add("ids", ArrayType(IntegerType())).add("decoded", BinaryType())
    return rows.mapInArrow(of_batches, schema)


def encoding_digest(encoded: DataFrame) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``) of documents encoded by :func:`encode_texts`."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
