"""Near copies by sketches against a comparison of all pairs, and the estimate itself."""

import random

import numpy as np
import pytest

from cohortlens.llm import hyper_minhash
from cohortlens.llm.hyper_minhash import REGISTERS, estimated_similarity, keep_first, link_documents, registers


def groups(texts, words, percent):
    """Size of each text's shingle set and the least id that links reach, by comparing all pairs."""
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    least = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b) and least[i] != least[j]:
                    least[i] = least[j] = min(least[i], least[j])
                    changed = True
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, least, strict=True))]


def family_texts():
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " \n", "One", "one", "one two three"]
    for size in (6, 12, 40, 300):
        base = rng.choices(vocabulary, k=size)
        for _ in range(12):
            text = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                text[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(text[: size - rng.randint(0, size // 12)]))
    return texts + texts[-3:]


@pytest.mark.parametrize(("words", "percent"), [(4, 80), (5, 90)])
def test_equals_comparison_of_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(hyper_minhash, "TILE_ROWS", 5)
    texts = family_texts()
    df = spark.createDataFrame([(i, t, 1, b"x") for i, t in enumerate(texts)], "doc_id bigint, text string, n_shingles int, registers binary")
    assert sorted(map(tuple, link_documents(df, words, percent).collect())) == groups(texts, words, percent)


def test_keeps_one_of_each_group_and_rows_without_id(spark):
    text = " ".join(f"word{i}" for i in range(30))
    rows = [(3, text), (5, text), (None, text), (7, "another text"), (8, None)]
    kept = keep_first(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 3, 7, 8]
    assert link_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_estimate_follows_the_similarity(size):
    rng = np.random.default_rng(size)
    errors = []
    for _ in range(30):
        both, one, other = np.split(rng.integers(0, 2**63, size + size // 5, np.uint64), [size - size // 5, size])
        a, b = registers(np.concatenate([both, one])), registers(np.concatenate([both, other]))
        errors.append(estimated_similarity((a == b).sum(), size, size) - len(both) / (size + size // 5))
    assert abs(np.mean(errors)) < 0.025 and np.std(errors) < 3 / np.sqrt(REGISTERS)
