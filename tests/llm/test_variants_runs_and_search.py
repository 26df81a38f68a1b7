"""Spelling variants, periodic runs and vector search against plain versions, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from traitlake.llm import periodic_runs, spelling_variants, vector_search


def edits(a, b):
    """The number of inserted, deleted and replaced letters between two words."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def plain_variants(words, least_letters=5, least_count=3):
    words = {w: n for w, n in words.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in words if v != w and edits(v, w) == 1] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 2 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_spelling_variants(spark):
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randint(4, 8))): draw.choice([1, 3, 4, 7, 15, 40, 90]) for _ in range(400)}
    words |= {"x" * size: 3 * 2**size for size in range(4, 12)} | {"recieve": 5, "receive": 90, "deceive": 90}
    rows = [(w, n) for w, n in words.items()] + [(None, 9), ("", 9), ("aaaaa", 1), ("aaaaa", 2)]
    words["aaaaa"] = words.get("aaaaa", 0) + 3
    found = spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert {tuple(row) for row in found.collect()} == plain_variants(words)
    empty = spelling_variants.spelling_variants(spark.createDataFrame([], "word string, n long"))
    assert empty.count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Über ÜBER über don't", "x9y " * 50_000, "ABC abc×abc"]
    counts = {r.word: r.n for r in spelling_variants.count_words(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    # Only A-Z change case.
    assert counts == {"Über": 2, "über": 1, "don": 1, "t": 1, "x": 50_000, "y": 50_000, "abc": 1, "abc×abc": 1}


def longest_lyndon_word(codes, start):
    ends = range(start + 1, len(codes) + 1)
    return max(e - start for e in ends if all(codes[start:e] < codes[i:e] for i in range(start + 1, e)))


def plain_runs(words, least_words, least_periods):
    found = []
    for period in range(1, len(words) // least_periods + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                size = i - start
                smaller = any(s <= start and i <= s + n and period % p == 0 for s, n, p in found)
                if size >= max(least_words, least_periods * period) and not smaller:
                    found.append((start, size, period))
                start = i - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_and_lyndon_words():
    draw = random.Random(7)
    for _ in range(400):
        codes = [draw.randrange(draw.choice([1, 2, 3])) for _ in range(draw.randrange(25))]
        codes += (codes[: draw.randint(1, 6)] * 9)[: draw.randrange(40)]
        if codes:
            groups, lengths = periodic_runs.lyndon_groups(np.array(codes))
            assert lengths.tolist() == [longest_lyndon_word(codes, i) for i in range(len(codes))]
            assert len(set(groups)) == len({tuple(codes[i : i + n]) for i, n in enumerate(lengths)})
        for least in ((6, 4), (2, 2)):
            assert periodic_runs.runs_of_words(codes, *least) == plain_runs(codes, *least)


def test_texts_without_their_repetitions(spark):
    texts = [None, "", "  \n", "one", "go go go go go go!", "a b\ta b a b\na b a end", "x " * 200_000, "no no no no no no no yes"]
    rows = spark.createDataFrame([(i, t, "kept", "old") for i, t in enumerate(texts)], "doc_id long, text string, row string, runs string")
    found = periodic_runs.with_runs(rows)
    assert found.columns == ["doc_id", "text", "row", "runs", "collapsed"]
    result = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in found.collect()}
    assert result == {
        0: ([], ""), 1: ([], ""), 2: ([], ""), 3: ([], "one"), 4: ([], "go go go go go go!"), 5: ([(0, 9, 2)], "a b end"),
        6: ([(0, 200_000, 1)], "x"), 7: ([(0, 7, 1)], "no yes"),
    }


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, row string, shard string")


@pytest.mark.parametrize("shard_rows", [1_000_000, 300])
def test_vector_search_equals_a_full_comparison(spark, shard_rows):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(9, 6))
    values = (centres[draw.integers(9, size=1000)] + 0.1 * draw.normal(size=(1000, 6))).astype(np.float32)
    values[300:700] = values[300]
    rows = [(i, values[i].tolist(), "x", "y") for i in range(1000)]
    rows += [(1000, None, "x", "y"), (1050, [1.0, None], "x", "y"), (1100, [float("nan")] * 6, "x", "y"), (None, [1.0] * 6, "x", "y"),
             (1150, [float("inf")] * 6, "x", "y"), (1200, [], "x", "y"), (1250, [0.5], "x", "y"), rows[50]]
    found = vector_search.nearest_by_product(vectors(spark, rows), F.col("vec_id") % 50 == 0, shard_rows=shard_rows).collect()
    valid = [(i, np.floor(256 * np.array(v + [0.0] * (6 - len(v))))) for i, v, *_ in rows[:1000] + rows[-3:]]
    expected = []
    for at, (i, v) in enumerate(valid):
        if i % 50 == 0:
            best = sorted((-int(v @ w), j) for other, (j, w) in enumerate(valid) if other != at)[:5]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_vector_search_with_few_rows(spark):
    one = vectors(spark, [(0, [1.0], "x", "y")])
    assert vector_search.nearest_by_product(one, F.lit(True)).count() == 0
    assert vector_search.nearest_by_product(one.limit(0), F.lit(True)).count() == 0
    two = vectors(spark, [(0, [1.0], "x", "y"), (7, [-1.0], "x", "y")])
    assert [tuple(r) for r in vector_search.nearest_by_product(two, F.col("vec_id") == 0).collect()] == [(0, 1, 7, -65536)]
