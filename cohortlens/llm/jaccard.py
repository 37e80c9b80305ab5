"""Documents whose sets of word n-grams are nearly equal, found without comparing all pairs.

Two sets can only reach the threshold if they share several of a few shingles:
the first ones of each set in any fixed order. The order used puts rare shingles
first, by a sketch of shingle counts over all documents, so what only passages
and boilerplate share brings few documents together. Documents that meet are
compared in tiles of similar set size: bitmaps bound the overlap from above, and
only pairs that can still reach the threshold have their sorted arrays
intersected. Where few pairs can, the bitmaps travel to the tiles first, and the
arrays only of the sets that they leave.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, pieces, start_operator
from cohortlens.llm.components import connected_components
from cohortlens.llm.selection import drop_documents
from cohortlens.llm.words import mix, ngrams, words
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize

# Words of a shingle, and the least similarity in percent, unless the caller says otherwise.
SHINGLE_WORDS = 4
PERCENT = 85

SKETCH_CELLS = 1 << 20
_SKETCH_PARTS = 256
BITMAP_BITS = 2048
# Bits per shingle, at least, of the bitmaps by which the second round screens its tiles.
SCREEN_BITS = 8
# Members compared in one tile; larger groups are split into tiles of pairs of blocks.
TILE_ROWS = 2000
# Shared shingles by which a document is compared in the first round.
FIRST_KEYS = 2


def shingle_sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The distinct shingles of each text as ascending hashes; a text with fewer words is one shingle."""
    found = words(column, fold_case=True)
    out = []
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        size = min(shingle_words, b - a)
        out.append(np.unique(ngrams(found.hashes[a:b], size) ^ np.uint64(size)) if size else np.zeros(0, np.uint64))
    return out


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that equal sets share."""
    return int(mix(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else 0


def summarise(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles and set_id of every document, and rows with parts of the task's shingle counts."""

    def run(batches):
        start_operator(__name__)
        cells = np.zeros(SKETCH_CELLS, np.uint32)
        for batch in batches:
            for piece in pieces(batch):
                sets = shingle_sets(piece.column("text"), shingle_words)
                cells += np.bincount((np.concatenate(sets) % np.uint64(SKETCH_CELLS)).astype(np.int64), minlength=SKETCH_CELLS).astype(np.uint32)
                rows = {"doc_id": piece.column("doc_id"), "n_shingles": list(map(len, sets)), "set_id": pa.array(list(map(set_number, sets)), pa.int64())}
                yield pa.RecordBatch.from_pydict(rows | {"part": pa.nulls(len(sets), pa.int64()), "cells": pa.nulls(len(sets), pa.binary())})
        parts = [(i, part.tobytes()) for i, part in enumerate(np.split(cells, _SKETCH_PARTS)) if part.any()]
        if parts:
            none = pa.nulls(len(parts), pa.int64())
            rows = {"doc_id": pa.nulls(len(parts), docs_type), "n_shingles": none, "set_id": none}
            yield pa.RecordBatch.from_pydict(rows | {"part": [i for i, _ in parts], "cells": [pa.compress(data, "zstd", asbytes=True) for _, data in parts]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_shingles bigint, set_id bigint, part bigint, cells binary")


def shingle_counts(summary: DataFrame) -> np.ndarray:
    """Roughly how often the shingles of each cell occur over all documents, on a scale that fits a byte."""

    def add(table: pa.Table) -> pa.Table:
        size = 4 * SKETCH_CELLS // _SKETCH_PARTS
        parts = (pa.decompress(cells, size, "zstd", asbytes=True) for cells in table.column("cells").to_pylist())
        total = sum(np.frombuffer(cells, np.uint32).astype(np.uint64) for cells in parts)
        level = np.minimum(np.log1p(total) * 8, 255).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "cells": [level.tobytes()]})

    parts = summary.where("part is not null").select("part", "cells").groupBy("part").applyInArrow(add, "part bigint, cells binary")
    out = np.zeros((_SKETCH_PARTS, SKETCH_CELLS // _SKETCH_PARTS), np.uint8)
    for row in parts.collect():
        out[row["part"]] = np.frombuffer(row["cells"], np.uint8)
    return out.ravel()


def fewest_shared(n, percent: int):
    """How many of their first shingles two similar sets share, if the smaller one has ``n`` (a number or column).

    Any number up to the overlap is right; a third of the shingles that may differ keeps both the first ones and
    the sets that meet by chance few.
    """
    differ = n * (100 - percent)
    return 1 + (differ - differ % 300) / 300


def first_shingles(docs: DataFrame, counts: np.ndarray, shingle_words: int, percent: int) -> DataFrame:
    """key, place, set_id and n: the first shingles of each set, rarest first.

    If two sets overlap in at least o shingles, the first n - o + c of each have
    c in common, whatever the order; o is at least ``percent`` percent of either n.
    """
    sent = docs.sparkSession.sparkContext.broadcast(counts)

    def run(batches):
        start_operator(__name__)
        done: set[int] = set()
        for batch in batches:
            for piece in pieces(batch):
                keys, places, ids, sizes = [], [], [], []
                for shingles in shingle_sets(piece.column("text"), shingle_words):
                    number = set_number(shingles)
                    if not len(shingles) or number in done:
                        continue
                    done.add(number)
                    take = len(shingles) - (percent * len(shingles) + 99) // 100 + int(fewest_shared(len(shingles), percent))
                    order = np.lexsort((shingles, sent.value[(shingles % np.uint64(SKETCH_CELLS)).astype(np.int64)]))[:take]
                    take = len(order)
                    keys.append(shingles[order].view(np.int64))
                    places.append(np.arange(take))
                    ids.append(np.full(take, number))
                    sizes.append(np.full(take, len(shingles)))
                if keys:
                    yield pa.RecordBatch.from_pydict({"key": np.concatenate(keys), "place": np.concatenate(places), "set_id": np.concatenate(ids), "n": np.concatenate(sizes)})

    return docs.select("text").mapInArrow(run, "key bigint, place bigint, set_id bigint, n bigint")


def shared(first: DataFrame, percent: int) -> DataFrame:
    """The rows of ``first`` whose key another set of similar size has as well."""
    by_size = Window.partitionBy("key").orderBy("n", "set_id")
    smaller, larger = F.lag("n").over(by_size), F.lead("n").over(by_size)
    other_before = (F.lag("set_id").over(by_size) != F.col("set_id")) & (100 * smaller >= percent * F.col("n"))
    other_after = (F.lead("set_id").over(by_size) != F.col("set_id")) & (100 * F.col("n") >= percent * larger)
    return first.withColumn("other", other_before | other_after).where("other").drop("other")


def candidates(first: DataFrame, percent: int) -> DataFrame:
    """The shared rows of the sets that share enough of their first shingles to have a similar set at all."""
    several = shared(first, percent).dropDuplicates(["key", "set_id"])
    smallest = F.ceil(F.col("n") * percent / 100)
    enough = F.count("*").over(Window.partitionBy("set_id")) >= fewest_shared(smallest, percent)
    return shared(several.withColumn("enough", enough).where("enough").drop("enough"), percent)


def tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal the sets that share a key out to tiles in which every pair worth comparing meets.

    ``members`` has key, set_id, n and component. Similar sets lie in the same
    band of sizes or in neighbouring ones, so a tile holds two bands; sets that
    are already connected need no tile. Similar sets share many keys, so tiles
    with the same members are one: a tile is known by the sum of its members'
    hashes. Tiles of over TILE_ROWS sets are split into all pairs of blocks.
    """
    band = F.floor(F.log("n") / float(np.log(100 / (percent - 0.1)))).cast("int")
    tile = Window.partitionBy("key", "tile")
    dealt = members.withColumn("band", band).withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") - 1)))
    dealt = dealt.withColumns({
        "members": F.sum(F.shiftright(F.xxhash64("set_id"), 24)).over(tile),
        "low": F.min("band").over(tile),
        "connected": F.min("component").over(tile) == F.max("component").over(tile),
        "blocks": F.ceil(F.count("*").over(tile) / TILE_ROWS).cast("int"),
    })
    own = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = dealt.where((F.col("low") == F.col("tile")) & ~F.col("connected")).dropDuplicates(["members", "set_id"]).withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("members", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "set_id", "component")


def link_sets(sets: list[np.ndarray], components: np.ndarray, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Pairs (positions in ``sets``) of similar sets that connect different ``components``.

    Every similar pair ends up connected, but not every one is returned: pairs
    that are connected already are skipped.
    """
    sizes = np.array(list(map(len, sets)))
    order = np.argsort(sizes, kind="stable")
    sizes, sets = sizes[order], [sets[i] for i in order]
    _, root = np.unique(components[order], return_inverse=True)
    bits = np.zeros((len(sets), BITMAP_BITS), bool)
    for row, shingles in zip(bits, sets, strict=True):
        row[(shingles % np.uint64(BITMAP_BITS)).astype(np.int64)] = True
    bitmaps = np.packbits(bits, axis=1).view(np.uint64)
    links = []
    for i in range(1, len(sets)):
        start = int(np.searchsorted(100 * sizes[:i], percent * sizes[i]))
        near = start + np.flatnonzero(root[start:i] != root[i])
        if not len(near):
            continue
        # A bit that only one of the two has stands for at least one shingle that the other lacks.
        most = np.minimum(sizes[i] - np.bitwise_count(bitmaps[i] & ~bitmaps[near]).sum(axis=1), sizes[near] - np.bitwise_count(bitmaps[near] & ~bitmaps[i]).sum(axis=1))
        needed = -(-percent * (sizes[i] + sizes[near]) // (100 + percent))
        possible = near[most >= needed][np.argsort(-(most - needed)[most >= needed], kind="stable")]
        for j in possible:
            if root[j] == root[i]:
                continue
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                links.append((int(order[i]), int(order[j])))
                root[root == root[i]] = root[j]
    return links


def screen_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap of the shingles whose width, a power of two, grows with their number."""
    width = max(64, SCREEN_BITS << (len(shingles) - 1).bit_length())
    bits = np.zeros(width, bool)
    bits[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def folded(bitmaps: list[bytes]) -> np.ndarray:
    """The bitmaps as rows of 64-bit numbers, all folded to the width of the narrowest."""
    width = min(map(len, bitmaps))
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, np.uint64).reshape(-1, width // 8)) for b in bitmaps])


def with_possible_link(sizes: np.ndarray, components: np.ndarray, bitmaps: list[bytes], percent: int = PERCENT) -> np.ndarray:
    """Positions of the sets that may be similar to one of another component, as far as bitmaps tell."""
    order = np.argsort(sizes, kind="stable")
    sizes, components, rows = sizes[order], components[order], folded(bitmaps)[order]
    possible = np.zeros(len(sizes), bool)
    for i in range(1, len(sizes)):
        start = int(np.searchsorted(100 * sizes[:i], percent * sizes[i]))
        open_pairs = components[start:i] != components[i]
        if possible[i]:
            open_pairs &= ~possible[start:i]
        near = start + np.flatnonzero(open_pairs)
        most = np.minimum(sizes[i] - np.bitwise_count(rows[i] & ~rows[near]).sum(axis=1), sizes[near] - np.bitwise_count(rows[near] & ~rows[i]).sum(axis=1))
        found = near[(100 + percent) * most >= percent * (sizes[i] + sizes[near])]
        possible[found] = True
        possible[i] |= len(found) > 0
    return order[possible]


def screen(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The rows of ``dealt`` whose set may be similar to one of another component in its tile."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        kept = with_possible_link(table.column("n").to_numpy(), table.column("component").to_numpy(), table.column("bitmap").to_pylist(), percent)
        return table.select(["members", "x", "y", "set_id", "component"]).take(pa.array(kept))

    bitmaps = sets.select("set_id", "n", "bitmap")
    return dealt.join(bitmaps, "set_id").groupBy("members", "x", "y").applyInArrow(run, dealt.schema)


def widest(dealt: DataFrame) -> DataFrame:
    """The rows of ``dealt`` in the tiles that are the largest of any of their sets.

    A large family of similar sets meets in very many tiles; nearly all its
    links are found in these few.
    """
    tile = ["members", "x", "y"]
    sizes = dealt.join(dealt.groupBy(tile).agg(F.count("*").alias("size")), tile)
    best = sizes.groupBy("set_id").agg(F.max(F.struct("size", *tile)).alias("best")).select("best.*").select(tile).distinct()
    return dealt.join(best, tile, "left_semi").select(dealt.columns)


def unconnected(dealt: DataFrame, joined: DataFrame) -> DataFrame:
    """``dealt`` with the components of ``joined``, without the tiles that these connect."""
    tile = Window.partitionBy("members", "x", "y")
    rows = with_component(dealt.drop("component"), joined)
    apart = F.min("component").over(tile) < F.max("component").over(tile)
    return rows.withColumn("apart", apart).where("apart").select(dealt.columns)


def with_component(rows: DataFrame, joined: DataFrame) -> DataFrame:
    """``rows`` with the component of each set_id; a set without links is its own."""
    return rows.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))


def compare(dealt: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links a, b between similar sets that meet in a tile."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("set_id").to_numpy()
        arrays = [np.frombuffer(x, np.uint64) for x in table.column("shingles").to_pylist()]
        links = np.array(link_sets(arrays, table.column("component").to_numpy(), percent), np.int64).reshape(-1, 2)
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return dealt.join(sets.select("set_id", "shingles"), "set_id").groupBy("members", "x", "y").applyInArrow(run, "a bigint, b bigint")


def shingle_arrays(docs: DataFrame, shingle_words: int) -> DataFrame:
    """set_id, n, shingles (ascending 64-bit hashes) and bitmap of every text, each set once."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch.column("text"), shingle_words)
        columns = {"set_id": pa.array(list(map(set_number, sets)), pa.int64()), "n": pa.array(list(map(len, sets)), pa.int64())}
        return pa.RecordBatch.from_pydict(columns | {"shingles": [x.tobytes() for x in sets], "bitmap": list(map(screen_bitmap, sets))})

    return map_batches(docs.select("text"), run, "set_id bigint, n bigint, shingles binary, bitmap binary").dropDuplicates(["set_id"])


def link_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked if their sets of distinct shingles of
    ``shingle_words`` words (A-Z in lower case) have a Jaccard similarity of at
    least ``percent`` percent, 50 to 100; component_id is the least doc_id that links reach, or the
    document's own. A text with fewer words is a single shingle. Texts without
    words, null ones included, have no shingles and no links. A row without a
    doc_id gets a component only if its text has near copies with one. Equal rows get equal results.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be 50 to 100, not {percent}")
    summary = materialize(summarise(docs, shingle_words))
    found = summary.where("part is null").select("doc_id", "n_shingles", "set_id")
    by_set = found.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("rows"))
    by_set = materialize(by_set)

    members = materialize(candidates(first_shingles(docs, shingle_counts(summary), shingle_words, percent), percent))
    wanted = materialize(members.select("set_id").distinct().join(by_set, "set_id").select(F.col("first").alias("doc_id")).distinct())
    sets = materialize(shingle_arrays(join_checked(docs.select("doc_id", "text"), wanted, "doc_id"), shingle_words))

    place = F.row_number().over(Window.partitionBy("set_id").orderBy("place", "key"))
    nearest = members.withColumn("place", place).where(F.col("place") <= FIRST_KEYS).withColumn("component", F.col("set_id"))
    links = materialize(compare(tiles(nearest, percent), sets, percent))
    # One shared shingle brings a pair together, and the first n - o + 1 have one.
    first = members.where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * percent / 100))
    open_tiles = materialize(screen(tiles(with_component(first, connected_components(links)), percent), sets, percent))
    links = links.union(materialize(compare(widest(open_tiles), sets, percent)))
    open_tiles = materialize(screen(unconnected(open_tiles, connected_components(links)), sets, percent))
    links = links.union(materialize(compare(open_tiles, sets, percent)))

    by_set = with_component(by_set, connected_components(links))
    least = by_set.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("rows").alias("rows")).where("rows > 1")
    groups = materialize(by_set.select("set_id", "component").join(least, "component").select("set_id", "component_id"))
    return join_checked(found, groups, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, key: str = "doc_id") -> DataFrame:
    """``docs`` with one document, the one of least ``key``, of each group of linked ones."""
    linked = link_documents(docs.select(F.col(key).alias("doc_id"), "text"), shingle_words, percent)
    return drop_documents(docs, linked.where("doc_id <> component_id"), key)
