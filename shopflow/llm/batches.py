"""Feeding whole texts to column functions in pieces of bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 2 << 20


def pieces(texts: pa.Array, limit: int = PIECE_BYTES) -> Iterator[pa.Array]:
    """Cut a column between texts so that each piece holds about ``limit`` bytes.

    A text is never cut; one longer than the limit is a piece of its own.
    """
    if len(texts) == 0:
        return
    ends = pc.cumulative_sum(pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())).to_numpy()
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(ends.searchsorted(done + limit, "right")))
        yield texts.slice(first, last - first)
        first = last


def by_pieces(texts: pa.Array, kind: pa.DataType, function: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``function`` to the pieces of a column and join the results."""
    parts = [function(piece) for piece in pieces(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)
