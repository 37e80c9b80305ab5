"""Passages that several documents share, found by hashes of a few word runs and then of whole passages.

Of all places in a text, only the minimisers are kept: the word run of least hash
among neighbouring ones. The choice depends on nothing but the words there, so
every passage of PASSAGE_WORDS words keeps the same place in each document that
has it. The suffixes that start there are grouped by the hash of their next
SUFFIX_WORDS words; one that no other document shares ends there. Around the
others, all passages of PASSAGE_WORDS words are grouped by their hash, and
overlapping ones are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, pieces
from cohortlens.llm.words import ngrams, text_bytes, words
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize, scratch_dir

PASSAGE_WORDS = 50
RUN_WORDS = 5
# Neighbouring runs of which the least is kept; a suffix has the rest of the passage in common.
NEIGHBOURS = 16
SUFFIX_WORDS = PASSAGE_WORDS - NEIGHBOURS + 1

# Bits that mark the shared suffixes; with more suffixes than bits, more passages are compared than needed.
MARKS = 1 << 26
_MARK_PARTS = 256


def passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every passage of PASSAGE_WORDS words: its text's index, its first word, its hash,
    and the hash of the suffix that is kept for it."""
    found = words(column)
    n = len(found.hashes) - PASSAGE_WORDS + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    text = np.repeat(np.arange(len(column)), found.counts)
    whole = np.flatnonzero(text[:n] == text[PASSAGE_WORDS - 1 :])
    runs = np.lib.stride_tricks.sliding_window_view(ngrams(found.hashes, RUN_WORDS), NEIGHBOURS)
    kept = whole + runs[whole].argmin(axis=1)
    return text[whole], whole - found.first[text[whole]], ngrams(found.hashes, PASSAGE_WORDS)[whole], ngrams(found.hashes, SUFFIX_WORDS)[kept]


def kept_suffixes(docs: DataFrame) -> DataFrame:
    """suffix and doc_id, a row for each suffix kept of a document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, _, _, suffix = passages(batch.column("text"))
        new = np.flatnonzero(np.concatenate([[True], (suffix[1:] != suffix[:-1]) | (text[1:] != text[:-1])])) if len(text) else text
        return pa.RecordBatch.from_pydict({"suffix": suffix[new].view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text[new]))})

    return map_batches(docs, run, f"suffix bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}")


def mark_shared(suffixes: DataFrame) -> np.ndarray:
    """MARKS bits, in which each suffix that several documents have sets one."""

    def mark(batches):
        bits = np.zeros(MARKS // 8, np.uint8)
        for batch in batches:
            bit = (batch.column("suffix").to_numpy().view(np.uint64) % np.uint64(MARKS)).astype(np.int64)
            np.bitwise_or.at(bits, bit >> 3, (128 >> (bit & 7)).astype(np.uint8))
        parts = [(i, part.tobytes()) for i, part in enumerate(np.split(bits, _MARK_PARTS)) if part.any()]
        if parts:
            yield pa.RecordBatch.from_pydict({"part": [i for i, _ in parts], "bits": [data for _, data in parts]})

    def join(table: pa.Table) -> pa.Table:
        joined = np.bitwise_or.reduce([np.frombuffer(bits, np.uint8) for bits in table.column("bits").to_pylist()])
        return pa.table({"part": table.column("part")[:1], "bits": [joined.tobytes()]})

    shared = suffixes.groupBy("suffix").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b").select("suffix")
    parts = shared.mapInArrow(mark, "part bigint, bits binary").groupBy("part").applyInArrow(join, "part bigint, bits binary")
    out = np.zeros((_MARK_PARTS, MARKS // 8 // _MARK_PARTS), np.uint8)
    for row in parts.collect():
        out[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def marked_passages(docs: DataFrame, marks: np.ndarray) -> DataFrame:
    """passage (its hash), doc_id and start (its first word) around every marked suffix."""
    sent = docs.sparkSession.sparkContext.broadcast(marks)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, start, passage, suffix = passages(batch.column("text"))
        bit = (suffix % np.uint64(MARKS)).astype(np.int64)
        near = np.flatnonzero((sent.value[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
        return pa.RecordBatch.from_pydict({"passage": passage[near].view(np.int64), "doc_id": batch.column("doc_id").take(pa.array(text[near])), "start": pa.array(start[near], pa.int32())})

    return map_batches(docs, run, f"passage bigint, doc_id {docs.schema['doc_id'].dataType.simpleString()}, start int")


def find_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, copied, start_word, end_word: the parts of documents that other documents have too.

    Every passage of PASSAGE_WORDS or more words (as written, white space apart)
    that at least two documents share is covered in each of them; nothing else
    is. ``copied`` says that a document of smaller doc_id has the passage, so
    what is not copied is where it stands first. Words count from 0 and
    ``end_word`` is the one after the last. Rows without a doc_id or a text take
    no part, and rows that share a doc_id count as one document.
    """
    known = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    found = marked_passages(known, mark_shared(kept_suffixes(known)))
    owners = found.groupBy("passage").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first <> last")
    # Read from a table, the owners are a plain side of the join: Spark broadcasts few and splits a very common passage of many.
    path = scratch_dir(docs.sparkSession, "passages")
    owners.select("passage", "first").write.parquet(path)
    rows = found.join(docs.sparkSession.read.parquet(path), "passage").select("doc_id", (F.col("doc_id") > F.col("first")).alias("copied"), "start")
    in_order = Window.partitionBy("doc_id", "copied").orderBy("start")
    apart = F.coalesce(F.col("start") > F.lag("start").over(in_order) + PASSAGE_WORDS, F.lit(True))
    parts = rows.withColumn("apart", apart.cast("int")).withColumn("part", F.sum("apart").over(in_order))
    return parts.groupBy("doc_id", "copied", "part").agg(F.min("start").alias("start_word"), (F.max("start") + PASSAGE_WORDS).alias("end_word")).drop("part")


def cut_words(texts: pa.Array, spans: list[list[dict] | None]) -> pa.Array:
    """Each text without its spans of words; the white space after a span goes with it."""
    data, bounds = text_bytes(texts)
    found = words(texts)
    out = []
    for i, cuts in enumerate(spans):
        at, kept = bounds[i], []
        for cut in sorted(cuts or [], key=lambda c: c["start_word"]):
            starts = found.starts[found.first[i] : found.first[i + 1]]
            kept.append(data[at : max(at, starts[cut["start_word"]])].tobytes())
            at = max(at, starts[cut["end_word"]] if cut["end_word"] < len(starts) else bounds[i + 1])
        out.append(b"".join([*kept, data[at : bounds[i + 1]].tobytes()]).decode())
    return pa.array(out, pa.string())


def remove_copies(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """``docs`` without the passages that a document of smaller ``key`` has already.

    Other columns stay as they are. Documents of which no word is left are dropped.
    """
    cuts = find_repeats(docs.select(F.col(key).alias("doc_id"), "text")).where("copied").groupBy("doc_id").agg(F.collect_list(F.struct("start_word", "end_word")).alias("spans"))
    cuts = materialize(cuts.select(F.col("doc_id").alias("id"), "spans"))
    rows = docs.select("text", F.struct(*map(docs.__getitem__, docs.columns)).alias("row"), F.col(key).alias("id"))
    rows = join_checked(rows, cuts, "id", "left").select("text", "row", "spans")

    def run(batches):
        for batch in batches:
            for piece in pieces(batch):
                spans = piece.column("spans").to_pylist()
                cut = [i for i, s in enumerate(spans) if s]
                texts = np.array(piece.column("text").to_pylist(), object)
                if cut:
                    texts[cut] = cut_words(piece.column("text").take(pa.array(cut)), [spans[i] for i in cut]).to_pylist()
                yield pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string()), "row": piece.column("row"), "was_cut": [bool(s) for s in spans]})

    row = rows.schema["row"].dataType.simpleString()
    left = rows.mapInArrow(run, f"text string, row {row}, was_cut boolean").where(r"not was_cut or text rlike '[^\\x20\\x09-\\x0D]'")
    return left.select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])
