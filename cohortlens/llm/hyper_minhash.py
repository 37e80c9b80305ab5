"""Near copies found by HyperMinHash registers and confirmed on whole shingle sets.

Each set of word shingles is reduced to REGISTERS buckets. A bucket keeps the
least hash value that fell into it as 16 bits: the number of leading zeros and
the ten bits after them (Yu and Weber, 2017). Two sets agree in a register about
as often as they are similar. Sets that agree in all registers of some band meet;
the share of equal registers, less what chance explains, then estimates their
similarity, and only sets with a promising partner are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches
from cohortlens.llm.components import connected_components
from cohortlens.llm.jaccard import TILE_ROWS, compare, set_number, shingle_arrays, shingle_sets, with_component
from cohortlens.llm.selection import drop_documents
from cohortlens.llm.words import mix
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize

SHINGLE_WORDS = 5
PERCENT = 80

# Two sets of similarity 0.8 agree in one of 40 bands of 5 registers but for once in 8 million pairs.
BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
# Standard errors by which an estimate may fall short of the threshold before a pair is given up.
MARGIN = 5.5
# Bands by which a set is compared in the first round.
FIRST_BANDS = 2

# For each bucket, the order in which it looks for a filled one to copy when it is empty itself.
_LENDERS = np.argsort(np.random.Generator(np.random.PCG64(7)).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The registers of one set of 64-bit shingle hashes, which must not be empty.

    An empty bucket takes over the register of the first filled one in an order
    of its own, so small sets fill all registers too and still agree as often as
    they are similar.
    """
    spread = mix(shingles ^ np.uint64(0x9E3779B97F4A7C15))
    bucket = (spread >> np.uint64(44)) % np.uint64(REGISTERS)
    value = (spread & np.uint64((1 << 44) - 1)) + np.uint64(1)
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, bucket.astype(np.int64), value)
    filled = np.flatnonzero(least < np.iinfo(np.uint64).max)
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled)
        least[empty] = least[filled[_LENDERS[np.ix_(empty, filled)].argmin(axis=1)]]
    # The exponent of a floating-point number counts leading zeros; the highest bits of its fraction follow.
    return (least.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_id and registers (null without shingles) of every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        rows = {"doc_id": batch.column("doc_id"), "n_shingles": pa.array(list(map(len, sets)), pa.int64()), "set_id": pa.array(list(map(set_number, sets)), pa.int64())}
        return pa.RecordBatch.from_pydict(rows | {"registers": pa.array([registers(x).tobytes() if len(x) else None for x in sets], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_shingles bigint, set_id bigint, registers binary")


def bands(sets: DataFrame) -> DataFrame:
    """key and set_id: a number for the registers of each band of each set."""
    width = 2 * BAND_REGISTERS
    parts = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))))
    return sets.select("set_id", F.explode(parts).alias("key"))


def shared_bands(sets: DataFrame) -> DataFrame:
    """The rows of ``bands`` whose key several sets have."""
    keys = bands(sets)
    several = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high").select("key")
    return keys.join(several, "key").select("key", "set_id")


def tiles(members: DataFrame) -> DataFrame:
    """Deal the sets that share a key out to tiles in which every two of different components meet.

    ``members`` has key, set_id and component. Keys with the same sets make one
    tile, known by the sum of its members' hashes. Tiles of over TILE_ROWS sets
    are split into all pairs of blocks.
    """
    number = F.sum(F.shiftright(F.xxhash64("set_id"), 24)).alias("members")
    groups = members.groupBy("key").agg(number, F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    once = groups.groupBy("members").agg(F.min(F.struct("key", "size")).alias("one")).select("members", "one.*")
    dealt = members.join(once, "key").withColumn("blocks", F.ceil(F.col("size") / TILE_ROWS).cast("int"))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("members", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "set_id", "component")


def estimated_similarity(equal: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Similarity of sets of ``n`` and ``m`` shingles of which ``equal`` registers agree.

    Registers of unrelated sets agree by chance when two least values share their
    leading zeros and the bits kept after them; the share of such registers is
    taken out. 0.72 is the mean width of a register's range relative to its values.
    """
    chance = 0.72 * n * m / (n + m) ** 2 / 2**MANTISSA_BITS
    return (equal / REGISTERS - chance) / (1 - chance)


def with_promising_partner(sketch: np.ndarray, sizes: np.ndarray, components: np.ndarray, percent: int) -> np.ndarray:
    """Positions of the sets that may be similar to one of another component, by the estimate from their registers."""
    wanted = percent / 100
    least = wanted - MARGIN * np.sqrt(wanted * (1 - wanted) / REGISTERS)
    order = np.argsort(sizes, kind="stable")
    sketch, sizes, components = sketch[order], sizes[order], components[order]
    promising = np.zeros(len(sizes), bool)
    for i in range(1, len(sizes)):
        start = int(np.searchsorted(100 * sizes[:i], percent * sizes[i]))
        apart = components[start:i] != components[i]
        if promising[i]:
            apart &= ~promising[start:i]
        near = start + np.flatnonzero(apart)
        found = near[estimated_similarity((sketch[near] == sketch[i]).sum(axis=1), sizes[near], sizes[i]) >= least]
        promising[found] = True
        promising[i] |= len(found) > 0
    return order[promising]


def screen(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``dealt`` whose set may be similar to one of another component in its tile."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sketch = np.stack([np.frombuffer(x, np.uint16) for x in table.column("registers").to_pylist()])
        kept = with_promising_partner(sketch, table.column("n_shingles").to_numpy(), table.column("component").to_numpy(), percent)
        return table.select(["members", "x", "y", "set_id", "component"]).take(pa.array(kept))

    return dealt.join(sets.select("set_id", "n_shingles", "registers"), "set_id").groupBy("members", "x", "y").applyInArrow(run, dealt.schema)


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked if their sets of distinct shingles of
    ``shingle_words`` words (A-Z in lower case) have a Jaccard similarity of at
    least ``percent`` percent, 80 to 100; component_id is the least doc_id that
    links reach, or the document's own. Every link is confirmed on the whole
    sets; one of similarity 0.8 is missed once in 8 million pairs, more similar
    ones less often. A text with fewer words is a single shingle. Texts without
    words, null ones included, have no shingles and no links. Equal rows get
    equal results. A row without a doc_id has the least doc_id of its group, if
    it has near copies with one.
    """
    if not 80 <= percent <= 100:
        raise ValueError(f"percent must be 80 to 100, not {percent}")
    found = materialize(sketches(docs, shingle_words))
    sets = found.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("rows"), F.min("n_shingles").alias("n_shingles"), F.min("registers").alias("registers")
    )
    sets = materialize(sets)
    members = materialize(shared_bands(sets))
    wanted = materialize(members.select("set_id").distinct().join(sets, "set_id").select(F.col("first").alias("doc_id")).distinct())
    arrays = materialize(shingle_arrays(join_checked(docs.select("doc_id", "text"), wanted, "doc_id"), shingle_words))

    # Similar sets share most of their bands, so the ones with the least keys bring most of them together.
    place = F.row_number().over(Window.partitionBy("set_id").orderBy("key"))
    nearest = members.withColumn("place", place).where(F.col("place") <= FIRST_BANDS).select("key", "set_id", F.col("set_id").alias("component"))
    links = materialize(compare(screen(tiles(nearest), sets, percent), arrays, percent))
    dealt = tiles(with_component(members, connected_components(links)).select("key", "set_id", "component"))
    links = links.union(materialize(compare(screen(dealt, sets, percent), arrays, percent)))

    grouped = with_component(sets.select("set_id", "first", "rows"), connected_components(links))
    least = grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("rows").alias("rows")).where("rows > 1")
    groups = materialize(grouped.select("set_id", "component").join(least, "component").select("set_id", "component_id"))
    return join_checked(found, groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document, the one of least doc_id, of each group of linked ones. Rows without a doc_id stay."""
    return drop_documents(docs, link_documents(docs, shingle_words, percent).where("doc_id <> component_id"))
