"""Text columns of Arrow batches in pieces of bounded size."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that one piece holds at most, unless a single text is longer.
PIECE_BYTES = 16_000_000


def release_unused() -> None:
    """Give freed memory back to the system; a Python worker otherwise keeps it, also while it waits for its next task."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows, cut so that each piece has at most ``limit`` bytes in ``column``.

    Spark cuts batches by rows; with long texts one batch may hold far more
    than an average one.  Memory that earlier batches and tasks have freed goes back first.
    """
    release_unused()
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start, held = 0, 0
        for i, n in enumerate(lengths):
            if held + n > limit and i > start:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += n
        if batch.num_rows > start:
            yield batch.slice(start)
        del batch
        release_unused()


def merged(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Like ``pieces``, with small neighbours also joined up to ``limit`` bytes."""
    held: list[pa.RecordBatch] = []
    size = 0
    for piece in pieces(batches, column, limit):
        n = pc.sum(pc.binary_length(piece.column(column))).as_py() or 0
        if held and size + n > limit:
            yield pa.concat_batches(held)
            held, size = [], 0
        held.append(piece)
        size += n
    if held:
        yield pa.concat_batches(held)
