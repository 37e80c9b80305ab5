"""Hard negatives: rows of another label that score nearly as high for an anchor as rows of its own.

Vectors lie on disk in blocks along a Hilbert curve, so that a block holds
vectors near each other, and a zone map keeps the least and greatest value of
each dimension per block. Interval arithmetic over a zone bounds every inner
product with its block; only blocks that can hold a row of some window are read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize, scratch_dir

# Dimensions of widest spread that the curve runs through, and bits for each.
CURVE_DIMENSIONS = 6
CURVE_BITS = 10
# Rows of a block, anchors of a pack and zones of a page: what one task compares at a time.
BLOCK_BITS = 12
BLOCK_ROWS = 1 << BLOCK_BITS
PARTITION_BLOCKS = 16
# Queries whose scores with a whole block are held at once.
SCORED_AT_ONCE = 256
# Scores are 64-bit integers; larger ones count as this value.
GREATEST = 2**62

RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates from 0 to 2**bits - 1.

    From the largest cubes down, axes are mirrored or swapped so that the curve
    leaves each half where it enters the next (Skilling, 2004); the bits of the
    coordinates, taken in turn, are then the position as a Gray code.
    """
    axes = list(points.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i in range(len(axes)):
            upper = (axes[i] >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[i]) & below)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ np.where(upper, below, swap if i else 0)
    position, parity = np.zeros((2, len(points)), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ ((axis >> bit) & 1)
            position = (position << 1) | parity
    return position


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """id, label and vector (``scale`` times each component, rounded down) of the rows that take part.

    Rows with a null label, a null vector or a component that is null or not
    finite are left out. Shorter vectors are filled up with zeros.
    """
    component = F.transform("vector", lambda x: F.floor(scale * x.cast("double")).cast("double"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).select("id", "label", component.alias("vector"))
    longest = usable.agg(F.max(F.size("vector"))).first()[0] or 0
    return usable.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), F.lit(longest) - F.size("vector"))))


def along_curve(vectors: DataFrame) -> DataFrame:
    """``vectors`` with ``place``, their position on a Hilbert curve through the dimensions of widest spread."""
    found = vectors.agg(Summarizer.metrics("mean", "variance").summary(array_to_vector("vector")).alias("s")).first()["s"]
    mean, spread = found["mean"].toArray(), np.sqrt(found["variance"].toArray())
    widest = np.argsort(-spread, kind="stable")[:CURVE_DIMENSIONS]
    low, width = (mean - 3 * spread)[widest], np.maximum(6 * spread[widest], 1e-9)
    cells = 1 << CURVE_BITS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = (_matrix(batch.column("vector"))[:, widest] - low) / width
            place = hilbert_index(np.clip(points * cells, 0, cells - 1), CURVE_BITS)
            yield batch.append_column("place", pa.array(place))

    kind = vectors.schema["label"].dataType.simpleString()
    return vectors.mapInArrow(run, f"id bigint, label {kind}, vector array<double>, place bigint")


def in_groups(rows: DataFrame, count: int, name: str) -> DataFrame:
    """``rows`` in the order of the curve, written as Parquet: ``name`` numbers groups of at most BLOCK_ROWS neighbours."""
    parts = max(1, -(-count // (BLOCK_ROWS * PARTITION_BLOCKS)))
    order = rows.repartitionByRange(parts, "place", "id").sortWithinPartitions("place", "id")
    path = scratch_dir(rows.sparkSession, name)
    order.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    # The numbers start anew in each partition; the sizes of those before it, one row each, close the gaps.
    stored = rows.sparkSession.read.parquet(path).withColumn("part", F.shiftright("number", 33))
    sizes = stored.groupBy("part").agg(F.count("*").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = materialize(sizes.select("part", (before - F.shiftleft("part", 33)).alias("shift")))
    row = F.col("number") + F.col("shift")
    numbered = join_checked(stored, starts, "part").withColumns({f"{name}_row": row, name: F.shiftright(row, BLOCK_BITS)})
    return numbered.drop("part", "number", "shift")


def zone_map(blocks: DataFrame) -> DataFrame:
    """block, low and high: the least and greatest value of each dimension. A block may have several zones, for parts of it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                numbers, starts = np.unique(batch.column("block").to_numpy(), return_index=True)
                values = _matrix(batch.column("vector"))
                low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts)
                yield pa.RecordBatch.from_pydict({"block": numbers, "low": list(low), "high": list(high)})

    return blocks.select("block", "vector").mapInArrow(run, "block bigint, low array<double>, high array<double>")


def score_bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product that each of ``vectors`` can have with a vector inside each zone."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` greatest allowed scores of each row, the first columns among equal ones."""
    kept = np.where(allowed, scores, -GREATEST - 1)
    if k < kept.shape[1]:
        allowed = allowed & (kept >= np.partition(kept, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _compare(queries: pa.Table, rows: pa.Table, k: int, same_label: bool) -> pa.Table:
    """The best ``k`` of ``rows`` for each query: those with its label or another, scored from least to most."""
    rows = rows.sort_by([("id", "ascending"), ("block_row", "ascending")])
    values, labels, numbers = _matrix(rows.column("vector")), rows.column("label").to_numpy(), rows.column("block_row").to_numpy()
    found = []
    for start in range(0, queries.num_rows, SCORED_AT_ONCE):
        some = queries.slice(start, SCORED_AT_ONCE)
        scores = np.clip(_matrix(some.column("vector")) @ values.T, -float(GREATEST), float(GREATEST)).astype(np.int64)
        least, most, itself = (some.column(c).to_numpy()[:, None] for c in ("least", "most", "block_row"))
        allowed = (labels == some.column("label").to_numpy()[:, None]) == same_label
        row, column = best(scores, allowed & (scores >= least) & (scores <= most) & (numbers != itself), k)
        match = rows.select(["id", "block_row"]).take(column).rename_columns(["found_id", "found_row"])
        found.append(pa.table({"query": some.column("query").take(row), **dict(zip(match.column_names, match.columns, strict=True)), "score": scores[row, column]}))
    return pa.concat_tables(found)


FOUND = "query bigint, found_id bigint, found_row bigint, score bigint"


def search(queries: DataFrame, blocks: DataFrame, zones: DataFrame, k: int, same_label: bool) -> DataFrame:
    """query, found_id, found_row and score of the best ``k`` rows of ``blocks`` for every query.

    A query has its own number ``query``, the vector, label, block, block_row
    and pack of its anchor, and the window ``least`` to ``most`` of wanted scores. Its own block is searched
    first: the k-th best score there raises ``least``, and only blocks that can
    still hold a score in the window are compared afterwards.
    """

    def near(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _compare(queries, rows, k, same_label) if queries.num_rows and rows.num_rows else empty

    def needed(queries: pa.Table, zones: pa.Table) -> pa.Table:
        wanted = np.zeros(zones.num_rows, bool)
        if zones.num_rows:
            low, high = _matrix(zones.column("low")), _matrix(zones.column("high"))
            for start in range(0, queries.num_rows, SCORED_AT_ONCE):
                some = queries.slice(start, SCORED_AT_ONCE)
                least, most = score_bounds(_matrix(some.column("vector")), low, high)
                wanted |= ((most >= some.column("least").to_numpy()[:, None]) & (least <= some.column("most").to_numpy()[:, None])).any(axis=0)
        chosen = np.unique(zones.column("block").to_numpy()[wanted])
        return pa.table({"pack": np.full(len(chosen), queries.column("pack")[0].as_py() if queries.num_rows else 0), "block": chosen})

    empty = pa.table({name: pa.array([], pa.int64()) for name in ("query", "found_id", "found_row", "score")})
    columns = ["query", "pack", "block", "block_row", "label", "vector", "least", "most"]
    stored = blocks.select("block", "block_row", "id", "label", "vector")
    seen = queries.select(columns).groupBy("block").cogroup(stored.groupBy("block")).applyInArrow(near, FOUND)
    floor = seen.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("floor")).where(F.col("n") == k)
    raised = queries.select(columns).join(floor, "query", "left").withColumn("least", F.greatest("least", "floor")).select(columns)
    raised = materialize(raised)

    pages = max(1, -(-zones.count() // BLOCK_ROWS))
    asked = raised.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))))
    paged = zones.withColumn("page", F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int"))
    packs = raised.select(F.col("pack").alias("for_pack")).distinct()
    offered = packs.withColumn("on_page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(paged, F.col("on_page") == F.col("page"))
    pairs = asked.groupBy("pack", "page").cogroup(offered.groupBy("for_pack", "on_page")).applyInArrow(needed, "pack bigint, block bigint")
    pairs = materialize(pairs)

    left = raised.withColumnRenamed("block", "home").join(pairs, "pack").groupBy("pack", "block")
    right = stored.join(pairs.toDF("for_pack", "in_block"), F.col("block") == F.col("in_block")).groupBy("for_pack", "in_block")
    first = Window.partitionBy("query").orderBy(F.desc("score"), "found_id", "found_row")
    found = left.cogroup(right).applyInArrow(near, FOUND)
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """The hardest negatives of every anchor and each of its nearest positives.

    ``rows`` has id, label and vector; ``is_anchor`` says by id or label which
    of them are anchors. A score is the inner product of two vectors of whole
    numbers, ``scale`` times each component rounded down; it is exact below
    2**53. The positives of an anchor are the ``positives`` other rows of its
    label that score highest. For each, the result has the ``negatives`` rows of
    other labels with the highest scores from ``least`` to ``most`` percent of
    the positive's, ranked from 1: anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score. Equal scores are ranked by id.

    Rows without a label or with a vector that is missing or not finite take no
    part. Repeated rows count each. A positive that scores below 0 has no
    window, and an empty table gives no rows.
    """
    vectors = materialize(whole_vectors(rows.select(F.col("id").cast("bigint").alias("id"), "label", "vector"), scale))
    count = vectors.count()
    if not count:
        return rows.sparkSession.createDataFrame([], RESULT)
    blocks = in_groups(along_curve(vectors), count, "block")
    zones = materialize(zone_map(blocks))
    anchors = blocks.where(is_anchor)
    anchors = in_groups(anchors, anchors.count(), "pack")

    everything = anchors.withColumns({"query": F.col("pack_row"), "least": F.lit(-GREATEST), "most": F.lit(GREATEST)})
    near = materialize(search(everything, blocks, zones, positives, same_label=True))
    near = near.select(F.col("query").alias("pack_row"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))

    # Whole-number bounds: the least n with 100 n >= least * score, and the greatest with 100 n <= most * score.
    window = {"least": -F.floor(-least * F.col("positive_score") / 100), "most": F.floor(most * F.col("positive_score") / 100)}
    pairs = anchors.join(near, "pack_row").withColumn("query", F.monotonically_increasing_id())
    pairs = materialize(pairs.withColumns(window).where("least <= most"))
    found = search(pairs, blocks, zones, negatives, same_label=False)
    named = pairs.select("query", F.col("id").alias("anchor_id"), "positive_id", "positive_score")
    return named.join(found, "query").select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
