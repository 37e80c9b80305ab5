"""Quality rules: repetition rules, and how well a public vocabulary fits a text.

A tokenizer trained on ordinary prose spends few tokens on it. Codes, shouting,
symbols and broken encodings need many short tokens, single bytes, or the same
few tokens again and again. A text is measured by its characters per token, its
share of byte tokens and the entropy of its tokens, and compared with the
middle of its own language: bands come from the quartiles of all documents.
"""

from __future__ import annotations

import hashlib
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.batches import Remembered, map_batches, worker_state
from cohortlens.llm.byte_bpe import REMEMBERED_WORDS
from cohortlens.llm.words import ngrams, text_bytes, words
from cohortlens.operators.keys import join_checked
from cohortlens.session import materialize

SYMBOLS = "#*$%&|<>"
FEWEST_WORDS = 10
REPEAT_WINDOW = 5
MOST_REPEATED_PERCENT = 20

# Up to so many tokens the entropy scatters with the length of a text; beyond, it differs more by document.
SCATTER_TOKENS = 40
# Width of the accepted band on each side of the median, in distances from the median to the quartile.
BAND_WIDTH = 6.0

_IS_SYMBOL = np.zeros(256, np.int64)
_IS_SYMBOL[list(SYMBOLS.encode())] = 1
_IS_FIRST_BYTE = np.array([(b & 0xC0) != 0x80 for b in range(256)], np.int64)
_IS_FIRST_BYTE[[0x20, *range(0x09, 0x0E)]] = 0

BASE = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"
FIT = "n_tokens bigint, chars_per_token double, byte_share double, token_entropy double"


def repeated_words(hashes: np.ndarray, window: int = REPEAT_WINDOW) -> int:
    """Words inside a window of ``window`` words that occurs twice or more in the same text."""
    grams = ngrams(hashes, window)
    _, which, counts = np.unique(grams, return_inverse=True, return_counts=True)
    change = np.zeros(len(hashes) + 1, np.int64)
    starts = np.flatnonzero(counts[which] > 1)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(change[:-1]) > 0))


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class VocabularyFit:
    """Measures texts by a sentencepiece vocabulary with byte tokens."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.processor.is_byte(i) for i in range(self.processor.get_piece_size())])
        self.words = Remembered(self._encode, REMEMBERED_WORDS)

    def _encode(self, found: list[bytes]) -> list[bytes]:
        encoded = self.processor.encode([word.decode("utf-8", "replace") for word in found], num_threads=1)
        return [array("I", ids).tobytes() for ids in encoded]

    def measure(self, texts: list[bytes], characters: list[int]) -> list[tuple]:
        """n_tokens, characters per token, share of byte tokens, and entropy: 1 if all tokens differ, 0 if all are the same."""
        split = [text.split() for text in texts]
        known = self.words.results(set().union(*split))
        return [self._fit(np.frombuffer(b"".join(map(known.__getitem__, found)), np.uint32), n) for found, n in zip(split, characters, strict=True)]

    def _fit(self, ids: np.ndarray, characters: int) -> tuple:
        if not len(ids):
            return 0, None, None, None
        counts = np.bincount(ids)
        share = counts[counts > 0] / len(ids)
        entropy = float(-(share * np.log2(share)).sum() / np.log2(len(ids))) if len(ids) > 1 else 1.0
        return len(ids), characters / len(ids), float(self.is_byte[ids].mean()), entropy


def measure_batch(batch: pa.RecordBatch, fit: VocabularyFit) -> dict:
    """The columns of BASE and FIT for each text."""
    data, bounds = text_bytes(batch.column("text"))
    found = words(batch.column("text"))

    def totals(table: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(table[data])])[bounds])

    texts = [data[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    characters = totals(_IS_FIRST_BYTE)
    columns = {
        "n_words": found.counts,
        "word_chars": characters,
        "n_symbols": totals(_IS_SYMBOL),
        "n_dup_lines": [repeated_lines(text) for text in texts],
        "n_repeat_words": [repeated_words(found.hashes[a:b]) for a, b in zip(found.first[:-1], found.first[1:], strict=True)],
    }
    columns = {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    n, *rates = zip(*fit.measure(texts, characters.tolist()), strict=True)
    names = ("chars_per_token", "byte_share", "token_entropy")
    return columns | {"n_tokens": pa.array(n, pa.int64())} | {name: pa.array(v, pa.float64()) for name, v in zip(names, rates, strict=True)}


def measure(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, lang, the counts of BASE and the measures of FIT for every document."""
    with open(model_path, "rb") as file:
        model = file.read()
    key = f"quality_rules {hashlib.sha256(model).hexdigest()}"
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        fit = worker_state(key, lambda: VocabularyFit(sent.value))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang": batch.column("lang")} | measure_batch(batch, fit))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "lang", "text"), run, f"doc_id {kind}, lang string, {BASE}, {FIT}")


def _bands(measured: DataFrame) -> DataFrame:
    """Per language, as a struct ``band``: the median of each measure and the median distance from it.

    A measure of n tokens scatters with 1 / sqrt(n), so distances are scaled by
    sqrt(n) and one band serves texts of every length. That of the entropy stops
    narrowing at SCATTER_TOKENS: longer texts repeat more of their tokens, and
    would all fall out of an ever narrower band.
    """
    judged = measured.where("n_tokens > 0")
    middle = judged.groupBy("lang").agg(*[F.percentile_approx(m, 0.5).alias(f"{m}_mid") for m in _LIMITS])
    middle = materialize(middle.select(F.struct("*").alias("band")))
    near = join_checked(judged, middle, F.col("lang").eqNullSafe(F.col("band.lang")))
    spread = near.groupBy("band").agg(*[F.greatest(F.percentile_approx(F.abs(_distance(m)), 0.5), F.lit(least)).alias(f"{m}_spread") for m, (_, least) in _LIMITS.items()])
    return materialize(spread.select(F.struct("band.*", *[f"{m}_spread" for m in _LIMITS]).alias("band")))


# Which side of the band is bad, and the least spread, for languages whose documents hardly differ.
_LIMITS = {"chars_per_token": (-1, 0.5), "byte_share": (1, 0.2), "token_entropy": (-1, 0.03)}


def _distance(name: str) -> Column:
    scale = F.sqrt(F.least(F.col("n_tokens") / SCATTER_TOKENS, F.lit(1.0))) if name == "token_entropy" else F.sqrt("n_tokens")
    return (F.col(name) - F.col(f"band.{name}_mid")) * scale


def judge(docs: DataFrame, model_path: str, band_width: float = BAND_WIDTH) -> DataFrame:
    """Measure every document and decide whether to keep it.

    Needs doc_id, lang and text. Returns doc_id, the counts of BASE,
    base_failed (fewer than FEWEST_WORDS words, or over
    MOST_REPEATED_PERCENT of them in repeated windows), the measures of FIT,
    misfit (more than ``band_width`` spreads on the bad side of its language's
    median; false for texts without tokens) and kept. Null and
    empty texts have no words and fail. Documents without a language are
    compared with one another.
    """
    measured = materialize(measure(docs, model_path))
    judged = join_checked(measured, _bands(measured), F.col("lang").eqNullSafe(F.col("band.lang")), "left")
    outside = [side * _distance(name) > band_width * F.col(f"band.{name}_spread") for name, (side, _) in _LIMITS.items()]
    misfit = F.coalesce(outside[0] | outside[1] | outside[2], F.lit(False))
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    names = [part.split()[0] for part in f"{BASE}, {FIT}".split(", ")]
    return judged.select("doc_id", *names[:5], failed.alias("base_failed"), *names[5:], misfit.alias("misfit"), (~failed & ~misfit).alias("kept"))
