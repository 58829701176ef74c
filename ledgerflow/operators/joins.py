"""Join helpers that keep lookups off the shuffle only when they are provably small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only below this many rows; every side broadcast here is
# a lookup, a calendar or a per-workbook or per-month summary of a few columns.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(side: DataFrame, bound: DataFrame | None = None, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``side`` for broadcast when its row count is at most ``max_rows``.

    ``bound`` is a cheaper table whose row count bounds the side's (for
    example the workbook table bounds a per-workbook summary); it defaults to
    the side itself.  Above the limit the side is returned unmarked, so the
    join falls back to a shuffle join that adaptive execution can still
    rewrite at run time.
    """
    rows = (bound if bound is not None else side).count()
    return F.broadcast(side) if rows <= max_rows else side
