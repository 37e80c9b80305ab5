"""Exact nearest neighbours of binary codes by Hamming distance.

A vector's code is the signs of its components. Queries and codes are dealt out
in blocks, so every task holds a bounded part of each. Within a block the search
is incremental multi-index hashing: codes are cut into segments and looked up by
segment values, first the equal ones, then those one bit away, and so on. Codes
not found so far must differ in more bits than a known bound; the search stops
when the k-th distance is within it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize

CODE_ROWS = 100_000
QUERY_ROWS = 20_000

_BITS = np.array([bin(i).count("1") for i in range(256)])
_BY_BITS = [np.flatnonzero(_BITS == n) for n in range(9)]


def sign_codes(vectors: DataFrame) -> DataFrame:
    """id and code (a bit for each component, set if it is above 0) from rows of id and vector.

    Rows without an id, a vector or a component are left out; repeated rows count once.
    A null or NaN component counts as not above 0.
    """

    def run(batches):
        for batch in batches:
            rows = [np.packbits(np.array([x is not None and x > 0 for x in vector])).tobytes() for vector in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_pydict({"id": batch.column("id"), "code": rows})

    known = vectors.select("id", "vector").where("id is not null and size(vector) > 0")
    return known.mapInArrow(run, f"id {vectors.schema['id'].dataType.simpleString()}, code binary").distinct()


class SegmentIndex:
    """Codes of equal length, looked up by the value of each of their bytes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.order = [np.argsort(column, kind="stable") for column in codes.T]
        self.starts = [np.searchsorted(column[order], np.arange(257)) for column, order in zip(codes.T, self.order, strict=True)]

    def _within(self, query: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """For growing bounds: the bound, and the rows newly looked up. All rows at a distance up to it are out by then."""
        segments = len(query)
        for radius in range(9):
            for i in range(segments):
                values = query[i] ^ _BY_BITS[radius]
                yield radius * segments + i, np.concatenate([self.order[i][self.starts[i][v] : self.starts[i][v + 1]] for v in values])

    def nearest(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the k nearest codes, and of all others at the k-th distance."""
        distances = np.full(len(self.codes), 255 * 255)
        for bound, rows in self._within(query):
            new = rows[distances[rows] == 255 * 255]
            distances[new] = _BITS[self.codes[new] ^ query].sum(axis=1)
            found = np.flatnonzero(distances <= bound)
            if len(found) >= k:
                break
        found = np.flatnonzero(distances < 255 * 255) if len(found) < k else found
        last = np.partition(distances[found], k - 1)[k - 1] if len(found) > k else distances[found].max(initial=0)
        found = found[distances[found] <= last]
        return found, distances[found]


def _search_block(queries: pa.Table, codes: pa.Table, k: int) -> pa.Table:
    """The k nearest codes of each query in this block, the query itself apart."""
    ids = np.array(codes.column("id").to_pylist())
    columns: dict[str, list] = {"query_id": [], "id": [], "distance": []}
    lengths = np.array([len(code) for code in codes.column("code").to_pylist()])
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        index = SegmentIndex(np.frombuffer(b"".join(codes.column("code").take(rows).to_pylist()), np.uint8).reshape(-1, length))
        for query_id, code in zip(queries.column("id").to_pylist(), queries.column("code").to_pylist(), strict=True):
            if len(code) != length:
                continue
            found, distances = index.nearest(np.frombuffer(code, np.uint8), k + 1)
            others = ids[rows[found]]
            best = [i for i in np.lexsort((others, distances)) if others[i] != query_id][:k]
            columns["query_id"] += [query_id] * len(best)
            columns["id"] += others[best].tolist()
            columns["distance"] += distances[best].tolist()
    return pa.table({"query_id": pa.array(columns["query_id"], codes.schema.field("id").type), "id": pa.array(columns["id"], codes.schema.field("id").type), "distance": pa.array(columns["distance"], pa.int64())})


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank (from 1), id and distance of the ``k`` codes nearest to each query.

    Both inputs have id and code. Ties go to the smaller id; a row isn't its own
    neighbour; codes are compared with those of equal length. With fewer than
    ``k`` other codes there are fewer rows.
    """
    queries, codes = materialize(queries), materialize(codes)
    query_blocks, code_blocks = (max(1, -(-df.count() // rows)) for df, rows in ((queries, QUERY_ROWS), (codes, CODE_ROWS)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(others - 1).cast("bigint"))))

    pairs = dealt(queries, "q", query_blocks, "c", code_blocks).groupBy("q", "c").cogroup(dealt(codes, "c", code_blocks, "q", query_blocks).groupBy("q", "c"))
    kind = codes.schema["id"].dataType.simpleString()
    found = pairs.applyInArrow(lambda left, right: _search_block(left, right, k), f"query_id {kind}, id {kind}, distance bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "distance")
