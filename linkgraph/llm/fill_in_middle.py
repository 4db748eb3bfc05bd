"""Rearranging documents so that a model learns to fill in their middle.

A document is cut in three at two random places.  Its prefix, suffix and middle are then put in another order, each
after a sentinel that names it; some documents stay as they are.  The text itself is never
moved: a document is a piece table, a list of pieces (buffer, start, end) of the text and of the sentinels.
Cutting splits a piece, an arrangement puts pieces in another order, and digests and outputs read them one
after the other.  The inverse order gives the text back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = SENTINELS = ("<P>", "<S>", "<M>")
#: The order of the parts in each form; each follows its sentinel.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Rows that are rearranged at once, so that a batch of long documents stays small.
ROWS = 256


@dataclass
class PieceTable:
    """A text as pieces of buffers that never change."""

    pieces: list[tuple[str, int, int]]

    @classmethod
    def of(cls, text: str) -> PieceTable:
        return cls([(text, 0, len(text))])

    def cut(self, at: int) -> tuple[PieceTable, PieceTable]:
        """What is before the character ``at``, and the rest."""
        before: list[tuple[str, int, int]] = []
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at < end - start:
                return PieceTable([*before, (buffer, start, start + at)]), PieceTable([(buffer, start + at, end), *self.pieces[i + 1 :]])
            before.append((buffer, start, end))
            at -= end - start
        return PieceTable(before), PieceTable([])

    def __add__(self, other: PieceTable) -> PieceTable:
        return PieceTable(self.pieces + other.pieces)

    def parts(self) -> Iterator[bytes]:
        for buffer, start, end in self.pieces:
            yield buffer[start:end].encode("utf-8", "surrogateescape")

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def arranged(prefix: PieceTable, middle: PieceTable, suffix: PieceTable, form: str) -> PieceTable:
    """The three parts in the order of ``form``, each after its sentinel."""
    parts = {PREFIX: prefix, MIDDLE: middle, SUFFIX: suffix}
    out = PieceTable([])
    for sentinel in FORMS[form]:
        out = out + PieceTable.of(sentinel) + parts[sentinel]
    return out


def restored(output: str, form: str) -> PieceTable:
    """The text behind ``output``, from the output and its form alone."""
    if form not in FORMS:
        return PieceTable.of(output)
    parts, at = {}, 0
    order = FORMS[form]
    for sentinel, following in zip(order, (*order[1:], None), strict=True):
        start = at + len(sentinel)
        at = output.index(following, start) if following else len(output)
        parts[sentinel] = (output, start, at)
    return PieceTable([parts[PREFIX], parts[MIDDLE], parts[SUFFIX]])


def rearranged(text: str, key: str, plain: int, spm: int) -> tuple[PieceTable, str, int | None, int | None]:
    """Output and form of ``text``, and the characters of its prefix and middle (None if it stays plain).

    The four random numbers are those of the SHA-256 digest of ``key``.
    """
    digest = hashlib.sha256(key.encode()).hexdigest()
    one, two, kind, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    whole = PieceTable.of(text)
    if not text or kind % 100 >= 100 - plain or any(s in text for s in SENTINELS):
        return whole, "plain", None, None
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    head, suffix = whole.cut(second)
    prefix, middle = head.cut(first)
    form = "spm" if order % 100 < spm else "psm"
    return arranged(prefix, middle, suffix, form), form, first, second - first


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, spm: int = 20) -> DataFrame:
    """``docs (doc_id, text, ...)`` with the rearranged text as ``output``, and how it came about.

    New columns: ``form`` (``plain``, ``psm`` or ``spm``), ``n`` (characters of the text), ``prefix_chars``,
    ``middle_chars`` (null if plain), ``output`` and ``output_sha256``.  Of all documents ``plain`` percent stay plain, and so do
    empty and null texts and those that hold a sentinel; of the others ``spm`` percent have the suffix first.  Cuts are
    between any two characters and depend on ``seed`` and ``doc_id`` only, so that a rerun gives the same and another seed gives another
    epoch.  Rows with equal ids are cut alike where their texts are as long; a null id counts as empty.  ``text`` goes, all
    other columns and all rows stay; columns with the names of the new ones are replaced.
    """
    new = ("form", "n", "prefix_chars", "middle_chars", "output", "output_sha256")
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (*new, "text")]
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    rows = docs.select(*rest, key.alias("_key"), F.col("text").cast("binary").alias("_text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                keys, texts = part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1).to_pylist()
                out: list[list] = [[] for _ in new]
                for k, data in zip(keys, texts, strict=True):
                    text = (data or b"").decode("utf-8", "surrogateescape")
                    table, *about = rearranged(text, k, plain, spm)
                    values = (about[0], len(text), about[1], about[2], b"".join(table.parts()), table.sha256())
                    for column, value in zip(out, values, strict=True):
                        column.append(value)
                types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
                columns = [pa.array(c, t) for c, t in zip(out, types, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], *columns], [*part.schema.names[:-2], *new])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-2]]
    schema += ["form string, n long, prefix_chars long, middle_chars long, output binary, output_sha256 string"]
    return rows.mapInArrow(of_batches, ", ".join(schema)).withColumn("output", F.col("output").cast("string"))


def with_restored_texts(rows: DataFrame) -> DataFrame:
    """``rows (output, form, ...)`` with ``text``, as it was before it was rearranged, in place of ``output``.

    All rows and other columns stay; a column named ``text`` is replaced.
    """
    rest = [F.col(f"`{c}`") for c in rows.columns if c not in ("output", "text")]
    inputs = rows.select(*rest, F.col("form").alias("_form"), F.col("output").cast("binary").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.slice(at, ROWS)
                forms, outputs = part.column(part.num_columns - 2).to_pylist(), part.column(part.num_columns - 1).to_pylist()
                texts = [
                    b"".join(restored((o or b"").decode("utf-8", "surrogateescape"), f).parts()) for f, o in zip(forms, outputs, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns[:-2], pa.array(texts, pa.binary())], [*part.schema.names[:-2], "text"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in inputs.schema[:-2]), "text binary"])
    return inputs.mapInArrow(of_batches, schema).withColumn("text", F.col("text").cast("string"))
