"""Packing tokenized documents into training sequences with a bounded number of open ones.

Every partition keeps a fixed number of open windows.  A document's end goes to the window
that it fills best.  When it fits none, the fullest window is topped off with the
document's beginning and emitted.  What is left open in the end is merged, first within
each partition and then across partitions, and the last window of a merge is cut into
sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendkit.llm.byte_bpe import encoder
from lendkit.llm.storage import checkpointed

ID_BYTES = 4
#: Partitions' leftovers (less than one window each) that one task of the final merge reads.
MERGED_WINDOWS = 256
#: Pieces that a task holds before it hands them on; each may have 4 KB of ids, and Arrow copies them.
BATCH_PIECES = 500


@dataclass
class Piece:
    """Part of a document: ``ids`` are its packed ids, ``start`` counts the ids before them."""

    doc_id: object
    start: int
    doc_tokens: int
    ids: memoryview

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        rest = Piece(self.doc_id, self.start + length, self.doc_tokens, self.ids[at:])
        return Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at]), rest


@dataclass
class Window:
    free: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.free -= len(piece)


class Packer:
    """Best-fit packing with at most ``most_open`` open windows."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open, self.open = size, most_open, []

    def place(self, piece: Piece) -> Iterator[list[Piece]]:
        """Place a piece; yields the sequences that this fills."""
        while len(piece) >= self.size:
            head, piece = piece.cut(self.size)
            yield [head]
        while len(piece):
            fitting = [w for w in self.open if w.free >= len(piece)]
            if fitting:
                window = min(fitting, key=lambda w: w.free)
            elif len(self.open) < self.most_open:
                self.open.append(window := Window(self.size))
            else:
                window = min(self.open, key=lambda w: w.free)
            head, piece = piece.cut(min(window.free, len(piece)))
            window.add(head)
            if not window.free:
                self.open.remove(window)
                yield window.pieces

    def merge(self) -> Iterator[list[Piece]]:
        """Merge the open windows into full ones; at most one stays open."""
        left, self.open = sorted(self.open, key=lambda w: w.free), []
        self.most_open = 1
        for window in left:
            for piece in window.pieces:
                yield from self.place(piece)


def _powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """Cut the pieces of one window into sequences whose lengths are powers of two."""
    waiting, left = list(reversed(pieces)), sum(map(len, pieces))
    while left:
        size = 1 << (left.bit_length() - 1)
        left -= size
        sequence = []
        while size:
            head, rest = waiting.pop().cut(size)
            sequence.append(head)
            size -= len(head)
            if len(rest):
                waiting.append(rest)
        yield sequence


def pack_documents(
    docs: DataFrame,
    definition_path: str,
    end_id: int = 0,
    size: int = 1024,
    most_open: int = 32,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack each text's ids, then ``end_id``, into sequences of ``size`` ids without padding.

    Returns a row per piece of a document: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` (all its ids), ``sequence_id``, ``offset`` (place in
    the sequence) and ``ids`` (little-endian unsigned 32-bit).  Every id is in one piece.

    A NULL or empty text is ``end_id`` alone.  Repeated rows are packed each, as documents of
    their own.  Other columns are left out.  An empty table gives no row.
    """
    with open(definition_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, start long, length long, doc_tokens long, sequence_id long, offset long,"
        " ids binary, open boolean"
    )
    end = end_id.to_bytes(ID_BYTES, "little")

    def packed(pieces: Iterator[Piece], ids: pa.DataType, last: bool) -> Iterator[pa.RecordBatch]:
        packer, task = Packer(size, most_open), TaskContext.get().partitionId()
        names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids", "open"]
        kinds = [ids, *[pa.int64()] * 5, pa.binary(), pa.bool_()]
        rows, sequences = [], 0

        def add(sequence: list[Piece], is_open: bool = False) -> None:
            nonlocal sequences
            at, number = 0, (task << 33) + 2 * sequences + last  # the two passes number apart
            for p in sequence:
                rows.append((p.doc_id, p.start, len(p), p.doc_tokens, number, at, bytes(p.ids), is_open))
                at += len(p)
            sequences += 1

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            rows.clear()
            return pa.RecordBatch.from_arrays(made, names)

        for piece in pieces:
            for sequence in packer.place(piece):
                add(sequence)
            if len(rows) >= BATCH_PIECES:
                yield batch()
        for sequence in packer.merge():
            add(sequence)
        for window in packer.open:
            for sequence in _powers_of_two(window.pieces) if last else [window.pieces]:
                add(sequence, is_open=not last)
        yield batch()

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(shared.value), next(batches, None)
        if first is None:
            return

        def pieces() -> Iterator[Piece]:
            for b in _chain(first, batches):
                for doc_id, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                    ids = encode(text.as_py() or "") + end
                    yield Piece(doc_id, 0, len(ids) // ID_BYTES, memoryview(ids))

        yield from packed(pieces(), first.schema.field(0).type, last=False)
        encoder.cache_clear()  # other jobs' tasks may run in this worker next

    def pack_leftovers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return

        def pieces() -> Iterator[Piece]:
            for b in _chain(first, batches):
                for row in b.to_pylist():
                    yield Piece(row["doc_id"], row["start"], row["doc_tokens"], memoryview(row["ids"]))

        yield from packed(pieces(), first.schema.field("doc_id").type, last=True)

    once = checkpointed(docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack_texts, schema))
    left = once.where("open")
    windows = (left.agg(F.sum("length")).first()[0] or 0) // size
    merged = left.repartition(1 + windows // MERGED_WINDOWS).mapInArrow(pack_leftovers, schema)
    return once.where("not open").unionByName(merged).drop("open")


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest
