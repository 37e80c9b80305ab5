"""The terms of texts, the search over blocks of examples against comparing with every example, and scores without usable labels."""

import string
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import toxicity
from cohortlens.llm.toxicity import NEAREST, ExampleIndex, TermNumbers, example_terms, score_toxicity


# Made up for the test: letters that change with their place in a word, rare white space, punctuation and no words at all.
ODD_TEXTS = [
    "ΟΔΟΣ ΟΔΟΣ' (ΟΔΟΣ). ΣΑΣ Σ İstanbul ISTANBUL Straße STRASSE",
    "One\u00a0word two\u2003three\x1cfour\x85five\nfive\tFIVE  ",
    None,
    "",
    " \n\u3000",
    "... !!! don't 'quoted' a*b **bold** abcd abcd* abcde ABCDE,",
    "中文文本没有空格 \U0001f600\U0001f600\U0001f600\U0001f600\U0001f600 éclair Éclairs",
]


def plain_terms(text):
    found = Counter()
    for word in (text or "").split():
        word = word.strip(string.punctuation).lower()
        found.update([word] * (len(word) > 0) + [word[:4] + "*"] * (len(word) > 4))
    return dict(found)


def test_terms_equal_plain_definition(spark):
    examples = spark.createDataFrame([(i, 1.0, text) for i, text in enumerate(ODD_TEXTS)], "doc_id long, label double, text string")
    rows = example_terms(examples).to_pylist()
    assert [dict(zip(row["terms"], row["counts"], strict=True)) for row in rows] == [plain_terms(text) for text in ODD_TEXTS]
    assert all(row["terms"] == sorted(row["terms"]) for row in rows)
    known = sorted(set().union(*map(plain_terms, ODD_TEXTS)))[::2]
    for texts in (ODD_TEXTS, [None, ""], []):
        found = TermNumbers(known).count(pa.array(texts, pa.string()))
        assert [{known[t]: n for t, n in zip(*row, strict=True)} for row in found] == [{t: n for t, n in plain_terms(text).items() if t in known} for text in texts]


def test_words_cost_no_python_calls():
    numbers = TermNumbers([f"word{i}" for i in range(0, 20_000, 2)])
    texts = pa.array([" ".join(f"Word{i}," for i in range(start, start + 1000)) for start in range(0, 20_000, 1000)])
    calls = 0

    def called(*_):
        nonlocal calls
        calls += 1

    sys.setprofile(called)
    try:
        found = numbers.count(texts)
    finally:
        sys.setprofile(None)
    assert [len(terms) for terms, _ in found] == [500] * 20
    assert calls < 5000


@pytest.mark.parametrize("examples", [3, NEAREST + 1, 400])
def test_nearest_examples_equal_comparison_with_all(monkeypatch, examples):
    monkeypatch.setattr(toxicity, "BLOCK_EXAMPLES", 8)
    rng = np.random.default_rng(examples)
    n_terms = 300
    chance = 1 / np.arange(1, n_terms + 1)

    def some(n):
        terms = [np.unique(rng.choice(n_terms, rng.integers(1, 30), p=chance / chance.sum())) for _ in range(n)]
        return [(t, rng.integers(1, 4, len(t))) for t in terms]

    vectors, documents = some(examples), some(60)
    labels = (np.arange(examples) % 3 == 0).astype(float)
    index = ExampleIndex(rng.random(n_terms) + 0.1, list(range(examples)), labels, np.ones(examples), 0.3)
    index.fill(vectors)

    def matrix(rows):
        out = np.zeros((len(rows), n_terms))
        for i, (terms, counts) in enumerate(rows):
            out[i, terms] = index.vector(terms, counts)
        return out

    cosine = np.round(matrix(documents) @ matrix(vectors).T, 5)
    for row, (score, ids) in zip(cosine, index.votes(documents), strict=True):
        expected = [i for i in np.argsort(-row, kind="stable")[:NEAREST] if row[i] > 0]
        assert row[ids] == pytest.approx(row[expected], abs=2e-5)
        assert score == pytest.approx(((row[expected] * labels[expected]).sum() + 0.03) / (row[expected].sum() + 0.1), abs=0.01) or set(ids) != set(expected)


def test_scores_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text", 0.3), (2, None, 0.1), (None, "other text", 0.2)], "doc_id bigint, text string, score double")
    for label, expected in ((1.0, 1.0), (0.0, 0.0)):
        labels = spark.createDataFrame([(1, label)], "doc_id bigint, label double")
        assert [r.score for r in score_toxicity(docs, labels).collect()] == [expected] * 3
    labels = spark.createDataFrame([(1, 1.0)], "doc_id bigint, label double")
    assert score_toxicity(docs.limit(0), labels).count() == 0
