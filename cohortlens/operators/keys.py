"""Keeping one row per key, and joining a side whose size is checked first.

``first_per_key`` is the one "latest row" primitive of the library. It is an
aggregate, ``min(struct(order..., payload...))``, not a ``row_number`` window:
Spark computes it partially on the map side, so a key that holds a third of all
rows still sends one row per map task through the shuffle instead of sorting
the whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sides with at most this many rows are broadcast to every task; larger ones
# are shuffled. Override with the session setting cohortlens.broadcastMaxRows.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the row smallest in ``order``.

    ``order`` is a list of ascending sort fields; express descending order and
    null placement in the fields themselves (see ``functions.columns``). The
    order must be total over distinct payloads for a deterministic result;
    rows equal in order and payload are interchangeable.
    """
    order_fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    pick = F.min(F.struct(*order_fields, *[F.col(p).alias(p) for p in payload])).alias("_first")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_first.{p}").alias(p) for p in payload])


def broadcast_max_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get("cohortlens.broadcastMaxRows", None)
    return int(value) if value else DEFAULT_BROADCAST_MAX_ROWS


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner", small_rows: int | None = None) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when its counted
    size is within the limit; otherwise a shuffle join, which adaptive query
    execution can still split for skewed keys.

    ``small`` should be materialized (see ``session.materialize``) so that
    counting it does not recompute its plan.
    """
    n = small.count() if small_rows is None else small_rows
    side = F.broadcast(small) if n <= broadcast_max_rows(small) else small
    return big.join(side, on, how)
