"""Toxicity scores by the nearest labelled documents.

Documents are TF-IDF vectors over all terms of the labelled examples: words, and
beginnings of words, which catch inflected forms. Terms weigh more the more
often they come from toxic examples, but none is left out. A document's score is
the vote of the examples nearest by cosine, weighted by similarity and
calibrated on the examples themselves, each judged by the others. The search is
exact: examples lie in blocks, and the greatest weight of each term in a block
bounds the similarity of all its examples from above, so that blocks without a
possible neighbour are skipped.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import map_batches, start_operator, worker_state
from cohortlens.llm.words import words
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize, scratch_dir

# The classifier is fitted on about this many labelled documents of each label, chosen by a hash of their ids.
EXAMPLES_PER_LABEL = 4000
# Examples with the usual share of toxic ones that are added to those of each term, so that rare terms weigh less.
USUAL_EXAMPLES = 2.0
# Weight of terms that do not point to toxic examples at all.
LEAST_WEIGHT = 0.02
STEM = 4
NEAREST = 15
# Share of the examples from which on a term's weights are kept as a dense row.
DENSE_SHARE = 0.07
BLOCK_EXAMPLES = 64
# Similarities are rounded to so many digits, so that equal ones are ties.
DIGITS = 5
# Documents whose similarities with all examples are held at once.
SCORED_AT_ONCE = 512
_COUNT_PARTS = 64

_OTHERS = np.dtype([("example", np.int32), ("weight", np.float32)])
_EDGES = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum())


@dataclass
class WordTerms:
    """The terms of several texts.

    ``terms`` has those of all distinct words between spaces: first each in lower
    case without punctuation, then each one's first letters, empty where there is
    no such term. ``word`` has the place of each word of the texts, in order, and
    ``text`` its text.
    """

    terms: pa.Array
    word: np.ndarray
    text: np.ndarray
    n_texts: int

    def count(self, numbers: np.ndarray, n_numbers: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """The distinct numbers of each text, ascending, and how often each occurs.

        ``numbers`` has that of each of ``terms``, below ``n_numbers``; terms below 0 do not count.
        """
        found = numbers.reshape(2, -1)[:, self.word]
        keys, counts = np.unique((found + self.text * n_numbers)[found >= 0], return_counts=True)
        keys, bounds = (keys % n_numbers).astype(np.int32), np.searchsorted(keys, np.arange(self.n_texts + 1) * n_numbers)
        return [(keys[a:b], counts[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def word_terms(texts: pa.Array) -> WordTerms:
    """The terms of all words between spaces, found for the whole column at once."""
    # Python lower-cases letters by their place in a word, which Arrow does not.
    split = pc.utf8_split_whitespace(pa.array([(text or "").lower() for text in texts.to_pylist()], pa.string()))
    coded = split.flatten().dictionary_encode()
    whole = pc.ascii_trim(coded.dictionary, characters=_EDGES)
    stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(whole, 0, STEM), "*", "")
    stems = pc.if_else(pc.greater(pc.utf8_length(whole), STEM), stems, "")
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    return WordTerms(pa.concat_arrays([whole, stems]), coded.indices.to_numpy(), text, len(texts))


def example_terms(examples: DataFrame) -> pa.Table:
    """doc_id, label, terms (ascending) and counts of each example, in the order of their ids."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = word_terms(batch.column("text"))
        coded = found.terms.dictionary_encode()
        order = pc.sort_indices(coded.dictionary)
        numbers = np.argsort(order.to_numpy())[coded.indices.to_numpy()]
        numbers[pc.equal(found.terms, "").to_numpy(zero_copy_only=False)] = -1
        rows, names = found.count(numbers, len(order)), coded.dictionary.take(order)
        columns = {"terms": pa.array([names.take(pa.array(t)).to_pylist() for t, _ in rows], pa.list_(pa.string())), "counts": pa.array([n for _, n in rows], pa.list_(pa.int32()))}
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "label": batch.column("label")} | columns)

    kind = examples.schema["doc_id"].dataType.simpleString()
    found = map_batches(examples.select("doc_id", "label", "text"), run, f"doc_id {kind}, label double, terms array<string>, counts array<int>")
    return found.orderBy("doc_id", "label", "terms", "counts").toArrow()


def without_copies(examples: pa.Table) -> pa.Table:
    """The first of the examples that have the same label and the same set of terms: copies are one piece of evidence."""
    coded = pc.list_flatten(examples.column("terms")).combine_chunks().dictionary_encode().indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(examples.column("terms")).to_numpy())
    first: dict = {}
    for i, (label, terms) in enumerate(zip(examples.column("label").to_pylist(), np.split(coded, ends[:-1]), strict=True)):
        first.setdefault((label, terms.tobytes()), i)
    return examples.take(pa.array(list(first.values()), pa.int64()))


def term_hashes(terms: pa.Array) -> np.ndarray:
    """A 64-bit hash of each term; 0 for empty ones."""
    found, out = words(terms), np.zeros(len(terms), np.uint64)
    out[found.counts > 0] = found.hashes
    return out


class TermNumbers:
    """Numbers the terms of texts by their place in ``terms``; other terms are ignored."""

    def __init__(self, terms: list[str]):
        hashes, places = np.unique(term_hashes(pa.array(terms, pa.string())), return_index=True)
        self.n_terms, self.hashes, self.places = len(terms), pd.Index(hashes), np.append(places, -1)

    def count(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """The distinct terms of each text, ascending, and how often each occurs."""
        found = word_terms(texts)
        return found.count(self.places[self.hashes.get_indexer(term_hashes(found.terms))], self.n_terms)


def counted_terms(docs: DataFrame, numbers) -> DataFrame:
    """doc_id, terms and counts (32-bit numbers) of every document, written once and read for frequencies and scores."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = numbers().count(batch.column("text"))
        columns = {"terms": [t.astype(np.int32).tobytes() for t, _ in found], "counts": [n.astype(np.int32).tobytes() for _, n in found]}
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | columns)

    path = scratch_dir(docs.sparkSession, "terms")
    kind = docs.schema["doc_id"].dataType.simpleString()
    map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, terms binary, counts binary").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def document_frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each term occurs, and the number of documents at the end."""

    def run(batches):
        seen = np.zeros(n_terms + 1, np.int64)
        for batch in batches:
            seen[:-1] += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_terms)
            seen[-1] += batch.num_rows
        if seen[-1]:
            yield pa.RecordBatch.from_pydict({"part": np.arange(_COUNT_PARTS), "seen": [part.tobytes() for part in np.array_split(seen, _COUNT_PARTS)]})

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(seen, np.int64) for seen in table.column("seen").to_pylist())
        return pa.table({"part": table.column("part")[:1], "seen": [np.asarray(total).tobytes()]})

    parts = counted.select("terms").mapInArrow(run, "part bigint, seen binary").groupBy("part").applyInArrow(add, "part bigint, seen binary")
    return np.concatenate([np.frombuffer(row["seen"], np.int64) for row in sorted(parts.collect())])


def toxic_lift(terms: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """How much more often than usual the examples with each term are toxic, as a logarithm of at least LEAST_WEIGHT.

    ``terms`` holds the distinct terms of all examples in order; ``lengths`` and
    ``toxic`` how many each example has, and its label.
    """
    n, a = np.bincount(terms, minlength=n_terms), np.bincount(terms, np.repeat(toxic, lengths), n_terms)
    usual = toxic.mean()
    return np.maximum(np.log((a + USUAL_EXAMPLES * usual) / (n + USUAL_EXAMPLES) / usual), 0) + LEAST_WEIGHT


@dataclass
class ExampleIndex:
    """Unit vectors of labelled examples, by term.

    ``weights`` holds the weight of each term. Terms in many examples are rows of
    ``dense``, which holds one matrix per block of examples, and of ``highest``,
    their greatest weight in each block; ``others`` holds the examples and weights
    of the other terms, those of term t from ``first[t]`` to ``first[t + 1]``.
    Votes are raised to ``power``.
    """

    weights: np.ndarray
    ids: list
    labels: np.ndarray
    importance: np.ndarray
    usual_score: float
    row: np.ndarray = field(init=False)
    blocks: list[np.ndarray] = field(init=False)
    dense: list[np.ndarray] = field(init=False)
    highest: np.ndarray = field(init=False)
    first: np.ndarray = field(init=False)
    others: np.ndarray = field(init=False)
    power: float = 1.0

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weights[terms]
        return weights / np.sqrt((weights**2).sum())

    def fill(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Add the (terms, counts) of each example, in order."""
        terms = np.concatenate([t for t, _ in vectors])
        values = np.concatenate([self.vector(t, n) for t, n in vectors]).astype(np.float32)
        examples = np.repeat(np.arange(len(vectors), dtype=np.int32), [len(t) for t, _ in vectors])
        common = np.flatnonzero(np.bincount(terms, minlength=len(self.weights)) >= max(2, DENSE_SHARE * len(vectors)))
        self.row = np.full(len(self.weights), -1, np.int32)
        self.row[common] = np.arange(len(common))
        dense = np.zeros((len(common) + 1, len(vectors)), np.float32)
        inside = self.row[terms] >= 0
        dense[self.row[terms[inside]], examples[inside]] = values[inside]
        # Examples with the same label and strongest term are neighbours, which keeps the bounds close.
        alike = np.lexsort((dense.argmax(axis=0), self.labels))
        self.blocks = np.array_split(alike, -(-len(vectors) // BLOCK_EXAMPLES))
        self.dense = [np.ascontiguousarray(dense[:-1, block]) for block in self.blocks]
        self.highest = np.stack([dense[:-1, block].max(axis=1) for block in self.blocks], axis=1)
        order = np.flatnonzero(~inside)[np.argsort(terms[~inside], kind="stable")]
        self.others = np.empty(len(order), _OTHERS)
        self.others["example"], self.others["weight"] = examples[order], values[order]
        self.first = np.searchsorted(terms[order], np.arange(len(self.weights) + 1))

    def similarities(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """The cosine of each document (rows) with each example (columns), and a value that the NEAREST + 1 greatest of each document reach.

        The cosine is exact for these, and otherwise exact or too small.
        """
        common, out = np.zeros((len(vectors), len(self.highest)), np.float32), np.zeros((len(vectors), len(self.labels)), np.float32)
        for i, (terms, counts) in enumerate(vectors):
            weights, row = self.vector(terms, counts), self.row[terms]
            common[i, row[row >= 0]] = weights[row >= 0]
            terms, weights = terms[row < 0], weights[row < 0]
            start, n = self.first[terms], self.first[terms + 1] - self.first[terms]
            at = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
            # An example and its weight are read as one number, as reading memory costs the most here.
            found = self.others.view(np.int64).take(at).view(_OTHERS)
            out[i] = np.bincount(found["example"], found["weight"] * np.repeat(weights, n), out.shape[1])
        bound = common @ self.highest + np.stack([out[:, block].max(axis=1) for block in self.blocks], axis=1)
        # The most promising blocks first; what they hold then rules out most of the others.
        chosen = bound >= np.partition(bound, -min(2, bound.shape[1]), axis=1)[:, -min(2, bound.shape[1]), None]
        self._add(out, common, chosen)
        if out.shape[1] > NEAREST + 1:
            least = np.partition(out, -NEAREST - 1, axis=1)[:, -NEAREST - 1] - 2 * 10.0**-DIGITS
            self._add(out, common, ~chosen & (bound >= least[:, None]))
        else:
            least = np.zeros(len(out))
            self._add(out, common, ~chosen)
        return out, least

    def _add(self, out: np.ndarray, common: np.ndarray, chosen: np.ndarray) -> None:
        """Add the part of the terms in ``common`` to the similarities with the ``chosen`` blocks."""
        for i, block in enumerate(self.blocks):
            rows = np.flatnonzero(chosen[:, i])
            if len(rows):
                out[np.ix_(rows, block)] += common[rows] @ self.dense[i]

    def votes(self, vectors: list[tuple[np.ndarray, np.ndarray]], left_out: np.ndarray | None = None) -> list[tuple[float, list]]:
        """Score of each document, and the ids of the NEAREST examples that decided it; ties go to the first.

        ``left_out`` names an example for each document that has no vote.
        """
        found, reached = self.similarities(vectors)
        found = np.round(found, DIGITS)
        if left_out is not None:
            found[np.arange(len(found)), left_out] = 0
        out = []
        for similarity, least in zip(found, reached, strict=True):
            near = np.flatnonzero((similarity >= least) & (similarity > 0))
            near = near[np.argsort(-similarity[near], kind="stable")][:NEAREST]
            weights = similarity[near] * self.importance[near]
            # One vote for the usual score, so that a single distant example decides nothing.
            score = ((weights * self.labels[near]).sum() + 0.1 * self.usual_score) / (weights.sum() + 0.1)
            out.append((float(score) ** self.power, [self.ids[i] for i in near]))
        return out

    def calibrate(self, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Choose the power of votes that puts the best cut at one half: the one with the fewest errors when each example is judged by the others."""
        votes = []
        for start in range(0, len(vectors), BLOCK_EXAMPLES * 4):
            some = vectors[start : start + BLOCK_EXAMPLES * 4]
            votes += [score for score, _ in self.votes(some, np.arange(start, start + len(some)))]
        order = np.argsort(votes)
        votes, wrong = np.array(votes)[order], np.where(self.labels[order] == 1, 1.0, -1.0) * self.importance[order]
        # Examples below a cut count as clean: toxic ones are errors there, clean ones no longer are.
        errors = np.cumsum(wrong)
        errors[:-1][np.diff(votes) < 1e-6] = np.inf
        best = int(np.argmin(errors[:-1]))
        cut = min(max((votes[best] + votes[best + 1]) / 2, 0.05), 0.95)
        self.power = float(np.log(0.5) / np.log(cut))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, score (0 to 1) and neighbours (ids of the deciding examples) of every document.

    ``labels`` has doc_id and label, the rows to learn from. Only the text
    counts. Documents that share no term with any example, null and empty texts
    among them, score as if the usual share of toxic documents had voted. If all
    labelled documents are toxic every score is 1, if none is it is 0. Repeated
    rows get equal scores, and so does every row of an id that occurs twice if
    its texts are equal.
    """
    is_toxic = (F.col("label") >= 0.5).cast("double").alias("label")
    labels = labels.select("doc_id", is_toxic)
    sizes = {row["label"]: float(row["count"]) for row in labels.groupBy("label").count().collect()}
    part = F.when(F.col("label") == 1, EXAMPLES_PER_LABEL / sizes.get(1.0, 1.0)).otherwise(EXAMPLES_PER_LABEL / sizes.get(0.0, 1.0))
    sample = materialize(labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < part * 1_000_003))
    examples = example_terms(join_checked(docs.select("doc_id", "text"), sample, "doc_id"))
    examples = examples.filter(pc.greater(pc.list_value_length(examples.column("terms")), 0)).combine_chunks()
    examples = without_copies(examples).combine_chunks() if len(examples) else examples
    toxic = examples.column("label").to_numpy().copy()
    kind = docs.schema["doc_id"].dataType.simpleString()
    if not 0 < toxic.sum() < len(toxic):
        return docs.select("doc_id", F.lit(float(len(toxic) > 0 and toxic.all())).alias("score"), F.array().cast(f"array<{kind}>").alias("neighbours"))

    coded = pc.list_flatten(examples.column("terms")).combine_chunks().dictionary_encode()
    terms, found = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    lengths = pc.list_value_length(examples.column("terms")).to_numpy()
    counts, ids = pc.list_flatten(examples.column("counts")).to_numpy(), examples.column("doc_id").to_pylist()
    # The terms as text are the largest part by far and are not needed any more.
    del examples, coded
    pa.default_memory_pool().release_unused()
    sent_terms = docs.sparkSession.sparkContext.broadcast(terms)
    key = f"toxicity {hashlib.sha256(repr(terms).encode()).hexdigest()}"

    def numbers() -> TermNumbers:
        return worker_state(key, lambda: TermNumbers(sent_terms.value))

    n_terms = len(terms)
    counted = counted_terms(docs, numbers)
    seen = document_frequencies(counted, n_terms)
    weights = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1) * toxic_lift(found, lengths, toxic, n_terms)
    # The sample holds as many toxic as other documents; votes restore their true proportion.
    importance = np.where(toxic == 1, sizes[1.0] / toxic.sum(), sizes[0.0] / (1 - toxic).sum())
    index = ExampleIndex(weights, ids, toxic, importance / importance.max(), sizes[1.0] / (sizes[0.0] + sizes[1.0]))
    ends = np.cumsum(lengths)[:-1]
    vectors = list(zip(np.split(found, ends), np.split(counts, ends), strict=True))
    index.fill(vectors)
    index.calibrate(vectors)
    sent = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches):
        start_operator(f"{__name__} votes")
        for batch in batches:
            for start in range(0, batch.num_rows, SCORED_AT_ONCE):
                some = batch.slice(start, SCORED_AT_ONCE)
                terms, counts = ([np.frombuffer(x, np.int32) for x in some.column(c).to_pylist()] for c in ("terms", "counts"))
                compared = iter(sent.value.votes([v for v in zip(terms, counts, strict=True) if len(v[0])]) if any(map(len, terms)) else [])
                votes = [next(compared) if len(t) else (sent.value.usual_score**sent.value.power, []) for t in terms]
                neighbours = pa.array([ids for _, ids in votes], pa.list_(some.column("doc_id").type))
                yield pa.RecordBatch.from_pydict({"doc_id": some.column("doc_id"), "score": [s for s, _ in votes], "neighbours": neighbours})

    return counted.mapInArrow(run, f"doc_id {kind}, score double, neighbours array<{kind}>")
