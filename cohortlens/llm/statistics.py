"""Numeric statistics of texts: lengths, kinds of characters and repetition."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.batches import map_batches
from cohortlens.llm.words import ngrams, text_bytes, words

_KINDS = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "marks": "!?",
    "symbols": "#*$%&|<>@^~_=+\\/{}[]`",
    "quotes": "\"'()-",
    "spaces": " \t",
    "lines": "\n",
}
_TABLE = np.zeros((len(_KINDS) + 1, 256))
for _i, _characters in enumerate(_KINDS.values()):
    _TABLE[_i, list(_characters.encode())] = 1
_TABLE[-1, 128:] = 1

NAMES = ("log_words", "word_length", "distinct_words", "distinct_pairs", "distinct_fives", *_KINDS, "not_ascii", "byte_entropy")


def _statistics(data: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The values of NAMES for one text, from its bytes and word hashes; all 0 for an empty one."""
    n = max(len(hashes), 1)
    counts = np.bincount(data, minlength=256)
    share = counts[counts > 0] / max(len(data), 1)
    distinct = [len(np.unique(ngrams(hashes, k))) / max(len(hashes) - k + 1, 1) for k in (1, 2, 5)]
    kinds = np.sqrt(_TABLE @ counts / max(len(data), 1))
    return np.array([np.log1p(len(hashes)), np.log1p(len(data) / n), *distinct, *kinds, -(share * np.log2(share)).sum()])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats``, an array with the values of NAMES, for every document."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, bounds = text_bytes(batch.column("text"))
        found = words(batch.column("text"), fold_case=True)
        rows = [_statistics(data[bounds[i] : bounds[i + 1]], found.hashes[found.first[i] : found.first[i + 1]]) for i in range(batch.num_rows)]
        stats = pa.FixedSizeListArray.from_arrays(pa.array(np.concatenate(rows)), len(NAMES)).cast(pa.list_(pa.float64()))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "stats": stats})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, stats array<double>")
