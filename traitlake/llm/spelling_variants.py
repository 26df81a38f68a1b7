"""Spelling variants: words of a corpus that differ from a more frequent word in one letter.

Two words are near when one inserted, deleted or replaced letter separates
them. One such edit leaves one of two disjoint chunks of a word intact, within
one place of where it stood. The same holds again inside the other chunk, and
so on until two letters are left. So a word is looked up by all it holds
beside such a pair of letters, and the other word offers what it holds beside
a gap of the same size, or one letter shorter. However many words begin or end
alike, those that meet can differ in a pair of letters alone.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import save

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: A task hands on its counts when it holds so many words.
MOST_HELD = 500_000
#: Letters that may differ between words that are compared.
GAP = 2


def count_words(documents: DataFrame, text: str = "text", letters: str = LETTERS) -> DataFrame:
    """(word, n): every longest stretch of ``letters`` in the texts, with A-Z as a-z, and its occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, seen = re.compile(letters).findall, Counter()
        for batch in batches:
            for body in batch["text"]:
                seen.update(find((body.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")))
                if len(seen) > MOST_HELD:
                    yield as_rows(seen)
                    seen.clear()
        yield as_rows(seen)

    def as_rows(seen: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n): each pair of near words of ``words`` (word, n) once."""

    def parts(letters_less: int):
        """What a word holds beside each gap of a word that is ``letters_less`` letters longer."""
        size = F.length("word") + letters_less
        beside = lambda at: F.struct(
            size.alias("size"), at.alias("at"),
            F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + GAP + 1 - letters_less, size)).alias("rest"),
        )
        return F.inline(F.transform(F.sequence(F.lit(0), size - 1, F.lit(GAP)), beside))

    longer = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), parts(0))
    equal = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.lit(True).alias("equal"), parts(0))
    shorter = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.lit(False).alias("equal"), parts(1))
    met = longer.join(equal.union(shorter), ["size", "at", "rest"]).where(~F.col("equal") | (F.col("a") < F.col("b")))
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where the forms lead in the end. Each round doubles the steps taken."""
    steps = save(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = save(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        steps = further.select("word", "root")
        if further.where("next IS NOT NULL").isEmpty():
            return steps


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """One row per word: word, form, root, n, n_near and form_n.

    ``words`` has the columns word and n, a word's occurrences; rows of one
    word are added up. Words of fewer than ``least_letters`` letters or
    ``least_count`` occurrences, and NULL, are left out. ``form`` is the most
    frequent of a word's ``n_near`` near words (the first in code-point order
    of several) if it occurs at least ``ratio`` times as often, with ``form_n``
    occurrences; else both are NULL. ``root`` is where the forms lead, the word
    itself if it has none.
    """
    if ratio <= 1:
        raise ValueError("forms must be more frequent than their variants")
    kept = save(
        words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "words"
    )
    pairs = save(near_words(kept), "near_words")
    both = pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n")
    )
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= ratio * F.col("n")
    chosen = save(
        kept.join(best, "word", "left").select(
            "word", F.when(frequent, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "word_forms",
    )
    roots = last_forms(chosen.where("form IS NOT NULL"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
