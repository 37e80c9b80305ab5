"""Byte-level BPE: encoding texts to token ids, and decoding ids to text.

The ``tokenizers`` library merges the tokens. A rank file gives the vocabulary
only; every way to split a token into two others becomes a merge of that
token's rank, which is the rule by which rank files are meant to be read. Bytes
are written as printable characters for the library, and read back by the same
table.

Words repeat a great deal, so a worker remembers the ids of those it saw last.
A text is cut at each space before a character that is not white space: no
token of the split pattern crosses such a place.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.batches import Remembered, map_batches, worker_state

# How texts are split before merging, as published with the byte-level vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

REMEMBERED_WORDS = 400_000

_CUT = re.compile(r" (?=\S)")
_SPACES_MEET = re.compile(r" (?=\s|\Z)")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next free one from U+0100."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


def split_words(text: str) -> list[str]:
    """``text`` cut before words; the space at each cut is left out."""
    return _CUT.split(text) if _SPACES_MEET.search(text) else text.split(" ")


def byte_level_tokenizer(model):
    """A tokenizer that splits texts by SPLIT_PATTERN and merges by ``model``, on the calling thread."""
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


def read_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        from tokenizers.models import BPE

        self.characters = byte_characters()
        to_byte = {c: b for b, c in enumerate(self.characters)}
        ordered = sorted(ranks, key=ranks.get)
        shown = {token: self.show(token) for token in ordered}
        merges = [(shown[t[:i]], shown[t[i:]]) for t in ordered for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        self.tokenizer = byte_level_tokenizer(BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges))
        self.token_bytes = {r: bytes(map(to_byte.__getitem__, shown[t])) for t, r in ranks.items()}
        self.after_space = Remembered(lambda words: self._encode_apart([" " + word for word in words]), REMEMBERED_WORDS)

    def show(self, data: bytes) -> str:
        return "".join(map(self.characters.__getitem__, data))

    def _encode_apart(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text as little-endian unsigned 32-bit integers."""
        split = list(map(split_words, texts))
        starts = self._encode_apart([words[0] for words in split])
        known = self.after_space.results(set().union(*(words[1:] for words in split)))
        return [start + b"".join(map(known.__getitem__, words[1:])) for start, words in zip(starts, split, strict=True)]

    def decode(self, ids: bytes) -> bytes:
        """The bytes of the tokens. They are whole UTF-8 only if the ids are those of a whole text."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def offsets(self, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First character of each token and the one after its last. Tokens that share a character all cover it."""
        tokens = [self.token_bytes[i] for i in np.frombuffer(ids, "<u4").tolist()]
        ends = np.cumsum([len(t) for t in tokens], dtype=np.int64)
        character = np.cumsum((np.frombuffer(b"".join(tokens), np.uint8) & 0xC0) != 0x80) - 1
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        return (character[starts], character[ends - 1] + 1) if tokens else (starts[:0], ends)


def _shared(df: DataFrame, ranks_path: str):
    """A function that gives a task its ByteBpe; the rank file travels with the job, not by path."""
    with open(ranks_path, "rb") as file:
        data = file.read()
    key = f"byte_bpe {hashlib.sha256(data).hexdigest()}"
    sent = df.sparkSession.sparkContext.broadcast(data)
    return lambda: worker_state(key, lambda: ByteBpe(read_ranks(sent.value)))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *values]).astype(np.int32)))


def encode(docs: DataFrame, ranks_path: str, offsets: bool = False) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, token_ids; with ``offsets`` also
    token_starts and token_ends, in characters.

    A null or empty text has no tokens. Repeated rows give repeated results.
    No special tokens are added or recognised.
    """
    codec = _shared(docs, ranks_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = codec()
        ids = bpe.encode([text or "" for text in batch.column("text").to_pylist()])
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
            "token_ids": _lists([np.frombuffer(x, "<u4") for x in ids]),
        }
        if offsets:
            places = [bpe.offsets(x) for x in ids]
            columns |= {"token_starts": _lists([p[0] for p in places]), "token_ends": _lists([p[1] for p in places])}
        return pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    more = ", token_starts array<int>, token_ends array<int>" if offsets else ""
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens bigint, token_ids array<int>{more}")


def decode(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """Texts of rows with doc_id and token_ids: doc_id, text.

    Ids cut in the middle of a character give U+FFFD there. Null ids are no
    ids; an id outside the vocabulary is an error.
    """
    codec = _shared(tokens, ranks_path)

    def run(batches):
        for batch in batches:
            ids = [np.array(x or [], "<u4").tobytes() for x in batch.column("token_ids").to_pylist()]
            texts = [codec().decode(x).decode("utf-8", "replace") for x in ids]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.string())})

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every text, decode the ids, and return digests of both, to compare
    vocabularies, versions and runs without keeping the tokens: doc_id,
    n_tokens, ids_sha256 (of the ids as little-endian unsigned 32-bit
    integers), decoded_sha256, and exact, which says that the text came back.
    """
    codec = _shared(docs, ranks_path)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = codec()
        texts = [text or "" for text in batch.column("text").to_pylist()]
        rows = []
        for text, ids in zip(texts, bpe.encode(texts), strict=True):
            data = bpe.decode(ids)
            rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(data).hexdigest(), data == text.encode()))
        n, ids, decoded, exact = zip(*rows, strict=True)
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_tokens": pa.array(n, pa.int64()), "ids_sha256": ids, "decoded_sha256": decoded, "exact": exact})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string, exact boolean")
