"""Counting word pieces with a longest-match automaton.

A word is cut greedily: the longest piece of the vocabulary that it begins with, then the longest
that the rest begins with, and so on.  The automaton finds how many pieces that makes in one pass
without going back and without building them.  It is the trie of the pieces.  Where a letter has no
edge, the node's failure link leads to the node for what is left after the pieces that are certain
by then, and the link knows how many those are.  A word that comes to a node from where no piece fits
leads to a dead end.

All distinct words of a batch go through the automaton side by side, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The trie's root, the node of words that have only begun, and the dead end.
_ROOT, _FIRST, _DEAD = 0, 1, -1
#: Less than minus the pieces of any word.
_NONE = -(1 << 40)
#: Stands before a word in vocabularies that mark continuing pieces; no UTF-8 text has this byte.
_BEGIN = b"\xff"
_WORD = regex.compile(r"[\p{L}\p{M}\p{Nd}]+|\P{White_Space}")


class PieceCounter:
    """Counts the pieces of words.  Pieces that begin a word have the byte ``begin`` in front."""

    def __init__(self, pieces: list[bytes], begin: bytes):
        nodes: dict[tuple[int, int], int] = {(_ROOT, begin[0]): 1}
        parent, letter, piece = [-1, _ROOT], [0, begin[0]], [False, False]
        for word in pieces:
            node = _ROOT
            for byte in word:
                child = nodes.get((node, byte))
                if child is None:
                    child = nodes[node, byte] = len(parent)
                    parent.append(node)
                    letter.append(byte)
                    piece.append(False)
                node = child
            piece[node] = node != _ROOT
        depth = [0] * len(parent)
        for node in range(1, len(parent)):
            depth[node] = depth[parent[node]] + 1
        # Where a node's failure link leads, and the pieces that are certain when it is taken.
        fail, popped = [_DEAD] * len(parent), [0] * len(parent)
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            if piece[node]:
                fail[node], popped[node] = _ROOT, 1
                continue
            at, certain = fail[parent[node]], popped[parent[node]]
            while at != _DEAD and (at, letter[node]) not in nodes:
                at, certain = fail[at], certain + popped[at]
            if at != _DEAD:
                fail[node], popped[node] = nodes[at, letter[node]], certain
        # Pieces that a word still makes when it ends at a node; the last place is that of the dead end.
        ending = [0] * len(parent) + [_NONE]
        for node in sorted(range(1, len(parent)), key=depth.__getitem__):
            ending[node] = max(_NONE, popped[node] + ending[fail[node]])
        edges = np.array([(n << 8 | b, to) for (n, b), to in nodes.items()], np.int64)
        edges = edges[np.argsort(edges[:, 0])]
        self.edges, self.targets = np.ascontiguousarray(edges[:, 0]), np.ascontiguousarray(edges[:, 1])
        self.fail, self.popped, self.ending = (np.array(x, np.int64) for x in (fail, popped, ending))

    def counts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many pieces each word makes, 0 if none fits at some point; word i is ``data[ends[i] : ends[i + 1]]``."""
        length = np.diff(ends)
        order = np.argsort(-length, kind="stable")  # words that go on come first
        start, length = ends[:-1][order], length[order]
        node, count = np.full(len(order), _FIRST), np.zeros(len(order), np.int64)
        for i in range(int(length.max(initial=0))):
            going = int(np.searchsorted(-length, -i, "left"))
            byte = data[start[:going] + i].astype(np.int64)
            open_ = np.flatnonzero(node[:going] != _DEAD)
            while len(open_):
                wanted = node[open_] << 8 | byte[open_]
                at = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
                has = self.edges[at] == wanted
                node[open_[has]] = self.targets[at[has]]
                open_ = open_[~has]
                count[open_] += self.popped[node[open_]]
                node[open_] = self.fail[node[open_]]
                open_ = open_[node[open_] != _DEAD]
        out = np.empty(len(order), np.int64)
        out[order] = np.maximum(count + self.ending[node], 0)
        return out


def token_counts(docs: DataFrame, pieces: list[bytes], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``n_tokens`` in place of its text: words, and the pieces they are cut into.

    Words are split at ASCII white space.  Each is cut with a space before it, so pieces that begin with a
    space are those that begin words.  Null and empty texts have no words.  Every row and every other
    column is kept; columns named ``n_words`` or ``n_tokens`` are replaced.
    """
    if missing := 256 - len({p for p in pieces if len(p) == 1}):
        raise ValueError(f"the vocabulary lacks {missing} single bytes")
    return _counted(docs, PieceCounter(pieces, b" "), bytes.split, text, ["n_words", "n_tokens"])


def word_piece_counts(docs: DataFrame, pieces: list[str | None], text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``n_tokens`` and ``n_unknown`` in place of its text, for pieces marked as in BERT's vocabularies.

    A piece with ``##`` in front continues words, any other begins them; null and empty ones are ignored.
    Texts are put in lower case.  A word is a run of letters, combining marks and decimal digits, or any other
    character but white space.  A word that can't be cut whole is one unknown token.  Null and empty
    texts have no words.  Every row and every other column is kept; columns with the names of the
    counts are replaced.
    """
    marked = [p[2:].encode() if p.startswith("##") else _BEGIN + p.encode() for p in pieces if p]
    counter = PieceCounter([p for p in marked if p], _BEGIN)
    return _counted(docs, counter, _lower_case_words, text, ["n_words", "n_tokens", "n_unknown"])


def _lower_case_words(text: bytes) -> list[str]:
    return _WORD.findall(text.decode("utf-8", "replace").lower())


def _counted(docs: DataFrame, counter: PieceCounter, split: Callable[[bytes], list], text: str, names: list[str]) -> DataFrame:
    """``docs`` with the counts ``names`` in place of its text: words, tokens and, if it has a third name, unknown ones."""
    shared = docs.sparkSession.sparkContext.broadcast(counter)
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (text, *names)]
    rows = docs.select(*rest, F.col(text).cast("binary").alias("n_words"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[np.zeros(0, np.int64)] for _ in names]
            for at in range(0, batch.num_rows, 1000):
                texts = batch.column(batch.num_columns - 1).slice(at, 1000).to_pylist()
                lists = [split(t or b"") for t in texts]
                words = pa.array([w for own in lists for w in own], pa.large_binary())
                coded = pc.dictionary_encode(words)
                ends = np.frombuffer(coded.dictionary.buffers()[1], np.int64)[: len(coded.dictionary) + 1]
                flat = np.frombuffer(coded.dictionary.buffers()[2] or b"", np.uint8)
                each = shared.value.counts(flat, ends)[coded.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
                size = np.array([len(own) for own in lists])
                last = np.cumsum(size)
                columns[0].append(size)
                for column, values in zip(columns[1:], (np.maximum(each, 1), each == 0)):
                    total = np.concatenate([[0], np.cumsum(values)])
                    column.append(total[last] - total[last - size])
            counts = [pa.array(np.concatenate(column), pa.int64()) for column in columns]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *counts], [*batch.schema.names[:-1], *names])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]]
    return rows.mapInArrow(of_batches, ", ".join(schema + [f"{name} long" for name in names]))
