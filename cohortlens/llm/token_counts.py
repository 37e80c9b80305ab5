"""Token counts of texts under a byte-level BPE tokenizer, without encoding most of them.

Most words of a text are vocabulary entries. Before any text is read, every
entry is encoded alone, which proves those that stay one token: a matching
piece of text then counts as one, and only the rest goes through the merges.
"""

from __future__ import annotations

import hashlib
import json

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.batches import Remembered, map_batches, worker_state
from cohortlens.llm.byte_bpe import REMEMBERED_WORDS, byte_characters, byte_level_tokenizer, split_words


def whole_tokens(tokenizer) -> set[str]:
    """The vocabulary strings that the tokenizer encodes, alone, as their own single token."""
    to_byte = {c: b for b, c in enumerate(byte_characters())}
    found = {}
    for token, number in tokenizer.get_vocab(with_added_tokens=False).items():
        try:
            found[bytes(map(to_byte.__getitem__, token)).decode()] = number
        except (KeyError, UnicodeDecodeError):
            continue  # part of a character: no piece of text equals it
    texts = list(found)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return {text for text, e in zip(texts, encoded, strict=True) if e.ids == [found[text]]}


class TokenCounter:
    """Counts the tokens of texts for one tokenizer."""

    def __init__(self, definition: str, whole: set[str]):
        from tokenizers import Tokenizer

        self.tokenizer = byte_level_tokenizer(Tokenizer.from_str(definition).model)
        self.whole = whole
        self.special = added_tokens(definition)
        self.after_space = Remembered(lambda words: self._count_apart([" " + word for word in words]), REMEMBERED_WORDS)

    def _count_apart(self, texts: list[str]) -> list[int]:
        rest = [text for text in texts if text not in self.whole]
        merged = iter(self.tokenizer.encode_batch_fast(rest, add_special_tokens=False))
        return [1 if text in self.whole else len(next(merged)) for text in texts]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        ordinary = iter(self._count_ordinary([part for text in parts for part in text]))
        return [len(text) - 1 + sum(next(ordinary) for _ in text) for text in parts]

    def _count_ordinary(self, texts: list[str]) -> list[int]:
        split = list(map(split_words, texts))
        starts = self._count_apart([words[0] for words in split])
        known = self.after_space.results(set().union(*(words[1:] for words in split)))
        return [start + sum(map(known.__getitem__, words[1:])) for start, words in zip(starts, split, strict=True)]


def added_tokens(definition: str):
    """A pattern for the strings that the tokenizer takes as special tokens wherever they stand, or None."""
    tokens = [t["content"] for t in json.loads(definition)["added_tokens"]]
    import regex

    return regex.compile("|".join(map(regex.escape, sorted(tokens, key=len, reverse=True)))) if tokens else None


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Tokens of every text under the byte-level BPE tokenizer in ``tokenizer_path``
    (a .json file of the ``tokenizers`` library): doc_id, n_bytes, n_tokens, and
    over_limit, which says that there are more than ``limit``.

    A null or empty text has none. Special tokens are not added, but their
    strings inside a text count as one token each, as the library does.
    Tokenizers with a normalizer or another split rule are refused.
    """
    from tokenizers import Tokenizer

    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in parts["added_tokens"])
    if parts["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not plain:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    key = f"token_counts {hashlib.sha256(definition.encode()).hexdigest()}"
    sent = docs.sparkSession.sparkContext.broadcast((definition, whole_tokens(Tokenizer.from_str(definition))))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = worker_state(key, lambda: TokenCounter(*sent.value))
        texts = [text or "" for text in batch.column("text").to_pylist()]
        counts = counter.count(texts)
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"),
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": pa.array(counts, pa.int64()),
            "over_limit": [n > limit for n in counts],
        })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")
