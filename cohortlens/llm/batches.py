"""Running a function over the rows of each task in Arrow batches.

Python runs inside the tasks that Spark partitions; these helpers hold what
all such functions share: reading the batches in pieces of bounded size, and
state that a Python worker keeps between tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Text handled at once inside a task, so that temporary arrays stay small.
PIECE_BYTES = 1_000_000

_STATE: dict = {}
_USER = ""


def start_operator(name: str) -> None:
    """Forget what this Python worker keeps for any other operator than ``name``, as workers live on between stages."""
    global _USER
    if name != _USER:
        _STATE.clear()
        pa.default_memory_pool().release_unused()
        _USER = name


def worker_state(key: str, build: Callable[[], object]):
    """The value that ``build`` made for ``key`` in this Python worker.

    Spark reuses a worker for many tasks; tokenizers and caches of bounded
    size are then built once. Only the newest few values are kept.
    """
    if key not in _STATE:
        while len(_STATE) >= 4:
            _STATE.pop(next(iter(_STATE)))
        _STATE[key] = build()
    return _STATE[key]


class Remembered:
    """Results of ``compute``, a function of a list of keys, kept for up to ``limit`` keys."""

    def __init__(self, compute: Callable[[list], Iterable], limit: int):
        self.compute = compute
        self.limit = limit
        self.known: dict = {}

    def results(self, keys: set) -> dict:
        """A dictionary that holds the result of each of ``keys``, and of others."""
        new = [key for key in keys if key not in self.known]
        if len(self.known) + len(new) > self.limit:
            self.known, new = {}, list(keys)
        self.known.update(zip(new, self.compute(new), strict=True))
        return self.known


def pieces(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most PIECE_BYTES of ``column``; a longer text is a slice alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > PIECE_BYTES:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield batch.slice(start)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """``function`` over pieces of the rows of ``df``, which needs a column ``text``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_operator(function.__module__)
        for batch in batches:
            for piece in pieces(batch):
                out = function(piece)
                if out is not None and out.num_rows:
                    yield out

    return df.mapInArrow(run, schema)
