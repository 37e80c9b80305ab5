"""Spelling variants: words one edit apart, grouped under their much commoner form.

Of two words one edit apart, cut the shorter (or either, at equal length) into
two disjoint chunks: the edit leaves one of them whole, and the other word holds
it as a gram at the same position or one further on. Common chunks would bring
very many words together, so the half with the edit is cut into two chunks
likewise, of which again one stays whole. Words that share the half and the
chunk of the other half are then compared in full. Everything runs as DataFrame
expressions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize

# Runs of letters: A to Z and the accented range of Latin-1.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def word_counts(docs: DataFrame, pattern: str = LETTERS, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """word and n, its occurrences in all texts, for words of enough letters and occurrences. Only A-Z are lower-cased."""
    runs = F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
    found = docs.select(runs.alias("word")).where(F.char_length("word") >= least_length)
    words = found.select(F.translate("word", ascii_uppercase, ascii_lowercase).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _keys(word: Column, length: Column, own: Column) -> Column:
    """What two words one edit apart have in common, if the shorter has ``length`` letters.

    Each key is a whole half and a whole chunk of the other half. ``own`` is the
    number of letters of ``word`` itself: later chunks are found from its end,
    which moves them on by one place when it is the longer one.
    """
    half = F.floor(length / 2).cast("int")
    first_cut, last_cut = F.floor(half / 2).cast("int"), F.floor((length - half) / 2).cast("int")

    def head(n: Column) -> Column:
        return F.substring(word, F.lit(1), n)

    def tail(n: Column) -> Column:
        return F.substring(word, own - n + 1, n)

    rest = length - half
    edits = {
        "end": (head(half + last_cut), F.lit("")),
        "third quarter": (head(half), tail(rest - last_cut)),
        "second quarter": (head(first_cut), tail(rest)),
        "start": (F.lit(""), tail(rest + half - first_cut)),
    }
    return F.array(*[F.struct(F.lit(i).alias("edit"), length.alias("length"), a.alias("head"), b.alias("tail")) for i, (a, b) in enumerate(edits.values())])


def near_pairs(words: DataFrame) -> DataFrame:
    """word and near, both ways round, for all words that differ by one inserted, deleted or replaced letter.

    ``words`` has each word once.
    """
    own = F.char_length("word")
    chunks = words.select(F.col("word").alias("shorter"), F.explode(_keys(F.col("word"), own, own)).alias("key"))
    grams = F.concat(_keys(F.col("word"), own, own), _keys(F.col("word"), own - 1, own))
    longer = words.select(F.col("word").alias("longer"), F.explode(grams).alias("key"))
    met = chunks.join(longer, "key")
    in_order = (F.char_length("shorter") < F.char_length("longer")) | (F.col("shorter") < F.col("longer"))
    pairs = met.where(in_order & (F.levenshtein("shorter", "longer", 1) == 1)).select("shorter", "longer").distinct()
    both = F.array(F.struct(F.col("shorter").alias("word"), F.col("longer").alias("near")), F.struct(F.col("longer").alias("word"), F.col("shorter").alias("near")))
    return pairs.select(F.explode(both).alias("pair")).select("pair.*")


def with_roots(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that forms lead to.

    Every round doubles the steps taken, until no word gets further.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return forms.join(steps, "word")


def group_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word of ``words`` (word, n).

    Words are near if one letter is inserted, deleted or replaced between them;
    n_near counts a word's near words. Its form is the near word with the most
    occurrences, the first in code-point order among equal ones, if it occurs at
    least ``times`` times as often (more than once as often, so that forms lead
    to commoner words only); form and form_n are null otherwise. root is the
    last word reached by following forms, or the word itself. An empty table
    gives no rows; null words are left out, and repeated words are added up.
    """
    if times < 2:
        raise ValueError(f"times must be at least 2, not {times}")
    words = materialize(words.where("word is not null").groupBy("word").agg(F.sum("n").cast("bigint").alias("n")))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    commonest = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_pairs(words.select("word")).join(counts, "near").groupBy("word").agg(F.count("*").alias("n_near"), commonest.alias("first"))
    found = words.join(near, "word", "left")
    is_form = -F.col("first.minus_n") >= times * F.col("n")
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("first.near")).alias("form"), F.when(is_form, -F.col("first.minus_n")).alias("form_n"))
    found = materialize(found)
    roots = with_roots(found.where("form is not null").select("word", "form")).select("word", "root")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
