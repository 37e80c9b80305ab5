"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from cohortlens.llm.spelling import group_variants, near_pairs, word_counts


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def some_words(seed=5, letters="abé"):
    rng = random.Random(seed)
    return sorted({"".join(rng.choices(letters, k=rng.randint(1, 9))) for _ in range(300)})


def test_near_pairs_equal_comparison_of_all_pairs(spark):
    words = some_words()
    found = near_pairs(spark.createDataFrame([(w,) for w in words], "word string")).collect()
    assert sorted(map(tuple, found)) == sorted((a, b) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    words = {w: 10 ** (len(w) % 4) * (1 + i % 3) for i, w in enumerate(some_words(6))}
    form = {}
    for w in words:
        near = [x for x in words if one_edit(w, x)]
        commonest = min(near, key=lambda x: (-words[x], x), default=None)
        if commonest and words[commonest] >= 10 * words[w]:
            form[w] = commonest
    rows = [*words.items(), (None, 4)]
    for r in group_variants(spark.createDataFrame([(w, n, "x") for w, n in rows], "word string, n int, form string")).collect():
        root = r.word
        while root in form:
            root = form[root]
        assert (r.form, r.root, r.n, r.form_n) == (form.get(r.word), root, words[r.word], words.get(form.get(r.word)))
        assert r.n_near == sum(one_edit(r.word, x) for x in words)


def test_counts_only_lower_case_plain_letters(spark):
    texts = ["Größere größere GRÖSSERE", "größere x" + "y" * 50_000, None, "", "short größere2größere"]
    df = spark.createDataFrame([(t, 1, "w") for t in texts], "text string, n int, word string")
    assert {r.word: r.n for r in word_counts(df).collect()} == {"größere": 5}
    assert {r.word: r.n for r in word_counts(df, least_count=1).collect()} == {"größere": 5, "grÖssere": 1, "x" + "y" * 50_000: 1}


def test_empty_table_and_wrong_factor(spark):
    empty = spark.createDataFrame([], "word string, n bigint")
    assert group_variants(empty).count() == 0
    with pytest.raises(ValueError, match="at least 2"):
        group_variants(empty, times=1)
