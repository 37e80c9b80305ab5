"""Language identification by prediction by partial matching (PPM).

For each language a tree of byte contexts says how many bits the next byte
costs. A byte that was never seen after the longest known context costs an
escape from it, and is looked up after the next shorter one, down to the single
byte. The language that codes a text in the fewest bits wins. Counts are frozen
after training, so the cost of a text is a sum over its positions, looked up in
tables for a whole batch of texts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches
from cohortlens.llm.words import text_bytes

# Longest run of bytes in the tree: a byte and up to three before it.
LONGEST_RUN = 4
# Documents per language from which the tree is learned, and the most runs it keeps (the commonest).
DOCUMENTS_PER_LANGUAGE = 1000
MOST_RUNS = 60_000
FEWEST_SEEN = 2
UNDETERMINED = "und"


def count_runs(texts: DataFrame) -> DataFrame:
    """lang, length, run (its bytes as a number) and n, over rows of lang and text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for lang in batch.column("lang").unique().to_pylist():
            data, bounds = text_bytes(batch.column("text").filter(pc.equal(batch.column("lang"), lang)))
            codes, left = np.zeros(len(data), np.int64), np.diff(bounds)
            place = np.arange(len(data)) - np.repeat(bounds[:-1], left)
            for length in range(1, LONGEST_RUN + 1):
                codes = (np.concatenate([[0], codes[:-1]]) << 8 if length > 1 else codes) | data
                runs, counts = np.unique(codes[place >= length - 1], return_counts=True)
                out.append(pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(runs), pa.string()), "length": pa.array(np.full(len(runs), length)), "run": runs, "n": counts}))
        return pa.Table.from_batches(out).combine_chunks().to_batches()[0] if sum(x.num_rows for x in out) else None

    counts = map_batches(texts.select("lang", "text"), run, "lang string, length bigint, run bigint, n bigint")
    return counts.groupBy("lang", "length", "run").agg(F.sum("n").alias("n"))


@dataclass
class ContextTrees:
    """The tables that a batch of texts is scored with. Node 0 means that a run is not in the tree."""

    languages: list[str]
    child: np.ndarray  # by row and byte: the node of the run one byte longer
    row: np.ndarray  # by node: its row in ``child``; row 0 has no children, row 1 is the empty run
    bits: np.ndarray  # by language and node, what a position whose longest known run it is adds to the cost
    pending: np.ndarray  # by language and node, the part of ``bits`` that belongs to the next position

    def costs(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bits of each text (rows) in each language (columns)."""
        if not len(data):
            return np.zeros((len(bounds) - 1, len(self.languages)))
        starts = bounds[:-1][np.diff(bounds) > 0]
        node = longest = self.child[1][data]
        for _ in range(LONGEST_RUN - 1):
            rows = np.concatenate([[0], self.row[node[:-1]]])
            rows[starts] = 0
            node = self.child[rows, data]
            longest = np.where(node > 0, node, longest)
        out = np.zeros((len(bounds) - 1, len(self.languages)))
        filled, last = np.diff(bounds) > 0, longest[bounds[1:][np.diff(bounds) > 0] - 1]
        for i in range(len(self.languages)):
            out[filled, i] = np.add.reduceat(self.bits[i][longest], starts) - self.pending[i][last]
        return out


def build_trees(runs: list[tuple[int, int, dict[str, int]]], languages: list[str]) -> ContextTrees:
    """Trees from (length, run, count by language), which must hold every part of each run."""
    seen = {(1, byte): {} for byte in range(256)} | {(length, run): counts for length, run, counts in runs}
    keys = sorted(seen)
    number = {key: i + 1 for i, key in enumerate(keys)} | {(0, 0): len(keys) + 1}
    size, root = len(keys) + 2, len(keys) + 1
    before, shorter = np.zeros(size, int), np.zeros(size, int)
    counts = np.zeros((len(languages), size))
    parents = sorted({(length - 1, run >> 8) for length, run in keys})
    row = np.zeros(size, np.int64)
    row[[number[p] for p in parents]] = np.arange(1, len(parents) + 1)
    child = np.zeros((len(parents) + 1, 256), np.int32)
    for length, run in keys:
        i = number[length, run]
        before[i] = number[length - 1, run >> 8]
        shorter[i] = number[length - 1, run & ((1 << 8 * (length - 1)) - 1)]
        child[row[before[i]], run & 255] = i
        counts[:, i] = [seen[length, run].get(language, 0) for language in languages]
    total, distinct = np.zeros_like(counts), np.zeros_like(counts)
    for i in range(len(languages)):
        np.add.at(total[i], before[1:root], counts[i, 1:root])
        np.add.at(distinct[i], before[1:root], counts[i, 1:root] > 0)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0.0)
        direct = -np.log2(counts / (total + distinct)[:, before])
    cost, escapes = np.zeros_like(counts), np.zeros_like(counts)
    cost[:, root] = 8.0
    for i in range(1, root):  # shorter runs come first
        cost[:, i] = np.where(counts[:, i] > 0, direct[:, i], escape[:, before[i]] + cost[:, shorter[i]])
        escapes[:, i] = escape[:, i] + (escapes[:, shorter[i]] if shorter[i] != root else 0.0)
    # The longest run has no context role of its own: the next byte is sought after the run without its first byte.
    longest = np.array([0, *[length == LONGEST_RUN for length, _ in keys], 0], bool)
    pending = escapes[:, np.where(longest, shorter, np.arange(size))]
    return ContextTrees(languages, child, row, (cost - escapes[:, before] + pending).astype(np.float32), pending.astype(np.float32))


def learn(docs: DataFrame, may_learn: Column) -> ContextTrees | None:
    """Trees for every language of the documents for which ``may_learn`` holds; None if there are none.

    About DOCUMENTS_PER_LANGUAGE documents of each language are used, chosen by
    a hash of their ids. The tree keeps the MOST_RUNS commonest runs over all
    languages.
    """
    known = docs.where(may_learn & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return None
    part = F.lit(0.0)
    for lang, n in sizes.items():
        part = F.when(F.col("lang") == lang, DOCUMENTS_PER_LANGUAGE / n).otherwise(part)
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003)
    runs = count_runs(sample).groupBy("length", "run").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("counts"))
    kept = runs.where(F.col("total") >= FEWEST_SEEN).orderBy(F.desc("total"), "length", "run").limit(MOST_RUNS).collect()
    return build_trees([(row["length"], row["run"], row["counts"]) for row in kept], sorted(sizes))


def identify(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """doc_id, lang_pred and score of every document, from its text alone.

    The score is the language's share of the probability that all trees give
    the text. A null text, one without a letter, or any text if there are no
    trees is UNDETERMINED with score 0. Ties go to the first language in order.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if trees is None:
        return docs.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        known = sent.value
        costs = known.costs(*text_bytes(batch.column("text")))
        best = costs.argmin(axis=1)
        share = 1 / np.exp2(costs.min(axis=1)[:, None] - costs).sum(axis=1)
        letters = batch.column("has_letter").to_pylist()
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "lang_pred": [known.languages[i] if ok else UNDETERMINED for i, ok in zip(best, letters, strict=True)],
            "score": np.where(letters, share, 0.0),
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text", has_letter.alias("has_letter")), run, f"doc_id {kind}, lang_pred string, score double")
