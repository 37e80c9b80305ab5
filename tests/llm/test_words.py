"""Words and word runs are hashed alike whatever the size of the blocks in which a text is read."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import words as W


def some_texts():
    rng = random.Random(1)
    texts = [None, "", " ", "a", "ab cd", "x" * 300, "  é中 \t\n b  "]
    return texts + ["".join(rng.choices("ab \n", k=rng.randint(0, 90))) for _ in range(60)] + ["y" * 40, "z" * 40 + " "]


@pytest.mark.parametrize("block", [8, 33, 64])
def test_blocks_do_not_change_the_hashes(monkeypatch, block):
    column = pa.array(some_texts())
    whole = W.words(column, fold_case=True)
    runs = W.ngrams(whole.hashes, 5)
    assert whole.counts.tolist() == [len((t or "").split()) for t in some_texts()]
    spelled = [w for t in some_texts() for w in (t or "").split()]
    assert len(set(spelled)) == len(set(whole.hashes.tolist()))
    monkeypatch.setattr(W, "BLOCK", block)
    blocks = W.words(column, fold_case=True)
    for name in ("hashes", "starts", "ends", "first"):
        assert (getattr(blocks, name) == getattr(whole, name)).all()
    assert (W.ngrams(whole.hashes, 5) == runs).all()


def test_temporary_memory_does_not_grow_with_the_text():
    text = pa.array(["some words of a long text " * 400_000])
    tracemalloc.start()
    found = W.words(text)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    kept = found.hashes.nbytes + found.starts.nbytes + found.ends.nbytes
    assert len(found.hashes) == 2_400_000 and peak < 2.2 * kept + 20_000_000
    assert np.isin(found.hashes[:6], found.hashes[-6:]).all()
