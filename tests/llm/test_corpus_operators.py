"""The corpus operators against brute force, round trips and public tokenizers, on
small made-up texts with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cohortlens.llm import binary_codes, byte_bpe, components, jaccard, language, mixing, quality_classifier, quality_rules, repeated_passages, token_counts, toxicity
from cohortlens.session import materialize

TOKENIZERS = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(TOKENIZERS, "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position string, score string"
ODD_TEXTS = [None, "", " ", "\n \t", "a", "é 中\U0001f600 it's  12 <|endoftext|> x", "word " * 3000]


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(n)]


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, text, "en", sources[i % len(sources)], len(text or ""), "extra", "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    with open(RANKS, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    expected = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents(spark, ODD_TEXTS), RANKS, offsets=True).orderBy("doc_id")
    for row, text in zip(encoded.collect(), ODD_TEXTS, strict=True):
        assert row.token_ids == expected.encode_ordinary(text or "")
        assert row.n_tokens == len(row.token_starts) == len(row.token_ends)
    decoded = [row.text for row in byte_bpe.decode(encoded, RANKS).orderBy("doc_id").collect()]
    assert decoded == [text or "" for text in ODD_TEXTS]
    half = expected.encode_ordinary("\U0001f600")[:1]
    cut = spark.createDataFrame([(1, half)], "doc_id long, token_ids array<int>")
    assert byte_bpe.decode(cut, RANKS).first().text == "�"


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = token_counts.count_tokens(documents(spark, ODD_TEXTS), path).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == [len(tokenizer.encode(text or "", add_special_tokens=False).ids) for text in ODD_TEXTS]
    assert [row.over_limit for row in rows] == [row.n_tokens > 512 for row in rows]


def test_repeated_words_by_brute_force():
    text = words(1, 30) + words(1, 12) + words(2, 9)
    windows = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    numbers = np.unique(text, return_inverse=True)[1].astype(np.uint64)
    assert quality_rules.repeated_words(numbers) == len(inside) > 0
    assert quality_rules.repeated_words(numbers[:3]) == 0


def test_quality_rules_on_odd_rows(spark):
    texts = [*ODD_TEXTS, *[" ".join(words(i, 60)) for i in range(20)]]
    rows = quality_rules.judge(documents(spark, texts), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert [row.kept for row in rows[:7]] == [False] * 7
    assert all(row.kept for row in rows[7:])


def test_quality_rules_judge_short_texts(spark):
    # The codes and the broken encoding are made up for the test.
    junk = ["A9 X7 Q1 K8 Z3 V7 B4 M2 R5 T1", "#4f $$ %% 0x || ** 9a && 7c << >> ^^", "Ã¤ Ã¶ Ã¼ Ã§ Â§ Ã© Ã¨ Ã± Â° Â²"]
    prose = "the old man walked slowly down to the river and sat there until evening came while children played near their house with a small dog".split()
    texts = junk + [" ".join(random.Random(i).sample(prose, 12 + i % 8)) for i in range(40)]
    rows = quality_rules.judge(documents(spark, texts), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).orderBy("doc_id").collect()
    assert all(row.n_tokens < 40 and not row.base_failed for row in rows)
    assert [row.kept for row in rows] == [False] * 3 + [True] * 40


def test_near_copies_by_brute_force(spark):
    base = words(5, 150)
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base).upper(), "a b c", "A  B\nC"]
    for i in range(40):  # variants around the threshold
        changed = list(base)
        for place in random.Random(i).sample(range(150), i % 7):
            changed[place] = f"new{i}x{place}"
        texts.append(" ".join(changed))
    texts += [" ".join(words(100 + i, 40)) for i in range(20)]

    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = jaccard.link_documents(documents(spark, texts)).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in rows] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_corpus_keeps_one_of_two_texts_with_four_fifths_in_common(spark):
    base = words(31, 200)
    texts = [" ".join(base), " ".join(base + words(32, 40)), " ".join(base[:140] + words(33, 60))]
    docs = documents(spark, texts)
    assert {row.doc_id for row in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}
    assert jaccard.keep_first(docs).count() == 3


def test_bitmaps_miss_no_similar_set_of_another_component():
    rng = np.random.default_rng(11)
    sets = []
    for n in (1, 3, 60, 64, 65, 70, 300):  # families of sets around the threshold, and narrow beside wide bitmaps
        base = rng.integers(0, 2**63, n, dtype=np.uint64)
        for changed in (0, n // 20, n // 12, n // 4):
            sets.append(np.unique(np.concatenate([base[changed:], rng.integers(0, 2**63, changed, dtype=np.uint64)])))
    components = np.arange(len(sets)) // 2
    sizes = np.array(list(map(len, sets)))
    found = set(jaccard.with_possible_link(sizes, components, list(map(jaccard.screen_bitmap, sets))).tolist())
    linked = set()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            overlap = len(np.intersect1d(a, b))
            if components[i] != components[j] and 100 * overlap >= 85 * (len(a) + len(b) - overlap):
                linked |= {i, j}
    assert linked and linked <= found < set(range(len(sets)))


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (None, 3)], "a long, b long")
    found = {row.node: row.component for row in components.connected_components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 60, 61: 60}


@pytest.mark.parametrize(("partition_links", "most"), [(100, 1), (25, 3)])
def test_rounds_over_few_links_start_few_tasks(spark, monkeypatch, partition_links, most):
    monkeypatch.setattr(components, "PARTITION_LINKS", partition_links, raising=False)
    written = []
    monkeypatch.setattr(components, "materialize", lambda df: written.append(materialize(df)) or written[-1])
    links = spark.createDataFrame([(i, i + i % 3) for i in range(60)], "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {row.node: row.component for row in components.connected_components(links).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == {i: i for i in range(0, 60, 3)} | {i: 1 for i in range(62) if i % 3}
    assert len(written) > 2 and max(df.rdd.getNumPartitions() for df in written[1:]) <= most


def test_shared_passages_are_found_and_cut(spark):
    passage, short = words(7, 60), words(8, 49)
    texts = [" ".join(words(20, 30) + passage + words(21, 10)), " ".join(words(22, 5) + passage + short), " ".join(short), None, "", " ".join(passage)]
    docs = documents(spark, texts)
    found = {(r.doc_id, r.copied, r.start_word, r.end_word) for r in repeated_passages.find_repeats(docs).collect()}
    assert found == {(0, False, 30, 90), (1, True, 5, 65), (5, True, 0, 60)}
    kept = {row.doc_id: row.text for row in repeated_passages.remove_copies(docs).collect()}
    assert kept == {0: texts[0], 1: " ".join(words(22, 5) + short), 2: texts[2], 3: None, 4: ""}


def test_mix_meets_its_targets(spark):
    docs = documents(spark, [" ".join(words(i, 5 + i % 20)) for i in range(900)] + [None, ""], sources=("a", "a", "a", "a", "b", "c", None))
    plan = mixing.plan_mix(docs).toPandas()
    assert len(plan) == 902 and (plan.taken <= 3 * plan["size"]).all()
    totals = plan.groupby(plan.source.fillna("~")).agg(own=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(totals.target.sum() - totals.own.sum()) < 1e-6 * totals.own.sum()
    assert ((totals.taken - totals.target).abs() <= 25).all() and (totals.target <= 3 * totals.own + 1e-6).all()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.copies.sum()


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 64))
    vectors[50:90] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(0, vectors[0].tolist()), (900, None), (None, vectors[1].tolist())]
    codes = binary_codes.sign_codes(spark.createDataFrame(rows, "id long, vector array<double>"))
    found = binary_codes.nearest_codes(codes.where(F.col("id") % 100 == 0), codes, 5).orderBy("query_id", "rank").collect()
    for query in (0, 100, 200):
        distance = ((vectors > 0) != (vectors[query] > 0)).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(300), distance)) if i != query][:5]
        assert [(r.id, r.distance) for r in found if r.query_id == query] == [(i, distance[i]) for i in best]


def test_context_trees_code_texts_as_defined():
    trees = language.build_trees([(1, 97, {"x": 3}), (1, 98, {"x": 1}), (2, 97 << 8 | 97, {"x": 2})], ["x"])
    data = np.frombuffer(b"aab", np.uint8)
    # a: 3 of 4 + 2 escapes; a after a: 2 of 2 + 1 escape; b after a: an escape, then 1 of 4 + 2.
    expected = -np.log2(3 / 6) - np.log2(2 / 3) - np.log2(1 / 3) - np.log2(1 / 6)
    assert trees.costs(data, np.array([0, 3, 3]))[:, 0] == pytest.approx([expected, 0.0], abs=1e-5)


def test_classifiers_learn_and_take_odd_rows(spark):
    # The insults are made up for the test.
    good = [" ".join(words(i, 40)) for i in range(120)]
    bad = [" ".join([*words(500 + i, 40), "zzfool", "zzfool!!"]) + " ### $$$ %%%" * 6 for i in range(60)]
    docs = documents(spark, good + bad + ODD_TEXTS)
    labels = spark.createDataFrame([(i, float(i >= 120)) for i in range(0, 180, 2)], "doc_id long, label double")
    for scores in (quality_classifier.score_quality(docs, labels), toxicity.score_toxicity(docs, labels)):
        found = {row.doc_id: row.score for row in scores.collect()}
        assert len(found) == 187 and all(0 <= s <= 1 for s in found.values())
        assert all((found[i] >= 0.5) == (i >= 120) for i in range(1, 180, 2))
    none = labels.limit(0)
    assert quality_classifier.score_quality(docs, none).count() == toxicity.score_toxicity(docs, none).count() == 187
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs, F.lit(False))).collect()} == {"und"}


def test_toxic_words_of_few_examples_count(spark):
    # The insults are made up for the test. Each occurs in three labelled documents only.
    texts = [" ".join(words(i, 30)) for i in range(60)]
    texts += [" ".join([*words(700 + i, 30), *[f"zz{i % 5}fool"] * 2]) for i in range(20)]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, float(i >= 60)) for i in range(75)], "doc_id long, label double")
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    for i in range(75, 80):
        assert {60 + i % 5, 65 + i % 5, 70 + i % 5} <= set(rows[i].neighbours)
        assert rows[i].score > max(rows[j].score for j in range(60))


def test_examples_with_one_header_are_no_copies_but_equal_texts_are(spark):
    # The insults are made up for the test.
    header = " ".join(words(40, 20))
    texts = [" ".join([header, *words(800 + i, 30), *["zzfool"] * (2 * (i >= 60))]) for i in range(100)]
    texts += [texts[70]] * 20
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, float(i >= 60)) for i in range(120) if not 90 <= i < 100], "doc_id long, label double")
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    assert all(rows[i].score >= 0.5 for i in range(90, 100))
    assert rows[70].neighbours[0] == 70 and max(rows[70].neighbours) < 100


def test_corpus_tells_rows_apart_without_ids(spark):
    good = [" ".join(words(60 + i, 80)) for i in range(12)]
    rows = [(i, text) for i, text in enumerate(good)] * 2 + [(None, good[3]), (None, "too short"), (5, "too short"), (None, " ".join(words(90, 80)))]
    docs = spark.createDataFrame([(i, text, "en", "a", len(text), "", "") for i, text in rows], SCHEMA)
    for stage in (corpus_pipeline.apply_quality_rules, corpus_pipeline.drop_near_copies, corpus_pipeline.cut_shared_passages):
        docs = stage(spark, docs, "")
    assert sorted(row.text for row in docs.collect()) == sorted([*good, rows[-1][1]])


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert jaccard.link_documents(docs).count() == mixing.plan_mix(docs).count() == repeated_passages.find_repeats(docs).count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
