"""Runs of words that repeat with a period, such as a menu or a sentence said over and over.

A run is found by its Lyndon roots. The first phase of Baier's suffix sorter
puts positions into groups whose texts begin with the same longest Lyndon word,
so equal neighbouring groups are copies of one root; done under an order of the
words and under its reverse, this meets the root of every run. Roots in a row
are then extended to both sides as far as the words still repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Least length and least number of periods of a run.
LEAST_WORDS, LEAST_PERIODS = 6, 4


def lyndon_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(group, length) per position: that of the longest Lyndon word starting there; equal words share a group.

    Groups are taken from the highest down. Each of a group's positions hands
    its word to the nearest position before it that is still open, and what
    received the same words the same number of times forms a new group just
    above its old one.
    """
    n = len(codes)
    kinds, first = np.unique(codes, return_inverse=True)
    group = first.tolist()
    order = np.argsort(first, kind="stable")
    members = [part.tolist() for part in np.split(order, np.searchsorted(first[order], np.arange(1, len(kinds))))]
    length = [1] * len(kinds)
    below, above = list(range(-1, len(kinds) - 1)), [*range(1, len(kinds)), -1]
    before, after = list(range(-1, n)), list(range(1, n + 2))
    current = len(kinds) - 1
    while current >= 0:
        received: dict[int, int] = {}
        for i in members[current]:
            if group[i] != current:
                continue
            left, right = before[i], after[i]
            before[right] = left
            if left >= 0:
                after[left] = right
                received[left] = received.get(left, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in received.items():
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            members.append(moved[times, old])
            length.append(length[old] + times * length[current])
            higher = above[old]
            below.append(old)
            above.append(higher)
            above[old] = new
            below[higher] = new
            for i in members[new]:
                group[i] = new
        current = below[current]
    groups = np.array(group, np.int64)
    return groups, np.array(length, np.int64)[groups]


def repeated_roots(codes: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(start, end, period) of every row of at least ``least`` equal Lyndon words."""
    group, length = lyndon_groups(codes)
    order = np.argsort(group, kind="stable")
    follows = (np.diff(group[order]) == 0) & (np.diff(order) == length[order[1:]])
    starts = np.flatnonzero(np.concatenate([[True], ~follows]))
    sizes = np.diff(np.append(starts, len(order)))
    for at, size in zip(starts[sizes >= least], sizes[sizes >= least]):
        period = int(length[order[at]])
        yield int(order[at]), int(order[at] + size * period), period


def same_from(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements of two equally long arrays are equal."""
    differ = np.flatnonzero(a != b)
    return int(differ[0]) if len(differ) else len(a)


def runs_in(codes: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by start and then period."""
    found = set()
    for ordered in (codes, -codes):
        # At both ends of a run, up to a period may lie outside its whole roots.
        for start, end, period in repeated_roots(ordered, max(least_periods - 1, 1)):
            room = min(start, period)
            left = same_from(codes[start - room : start][::-1], codes[start - room + period : start + period][::-1])
            right = same_from(codes[end : end + period], codes[end - period : end][: len(codes) - end])
            size = right + end - start + left
            if size >= max(least_words, least_periods * period):
                found.add((start - left, size, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def likely_stretches(codes: np.ndarray, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int]]:
    """(start, end) of stretches that together hold every run, with the word after it.

    Inside a run, each word comes again within one period. So for periods of up
    to 1, 2, 4, 8 ... words, only stretches of words that come again so soon are
    long enough to matter.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    again = np.full(n, n)
    same = np.diff(codes[order]) == 0
    again[order[:-1][same]] = np.diff(order)[same]
    spans, reach = [], 1
    while least_periods * (reach // 2 + 1) <= n:
        soon = np.concatenate([[False], again <= reach, [False]])
        edges = np.flatnonzero(np.diff(soon))
        starts, ends = edges[::2], edges[1::2]
        long = ends - starts >= (least_periods - 1) * (reach // 2 + 1)
        spans += zip(starts[long].tolist(), np.minimum(ends[long] + reach + 1, n).tolist())
        reach *= 2
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


def runs_of_words(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start and then period."""
    kinds: dict = {}
    codes = np.fromiter((kinds.setdefault(word, len(kinds)) for word in words), np.int64, len(words))
    found = []
    for start, end in likely_stretches(codes, least_periods):
        found += [(start + at, size, period) for at, size, period in runs_in(codes[start:end], least_words, least_periods)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def with_runs(
    documents: DataFrame, text: str = "text", least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS
) -> DataFrame:
    """``documents`` with columns ``runs`` and ``collapsed``.

    ``runs`` lists every run as (start, length, period), counted in words from
    0, by start and then period. A run is a stretch of at least ``least_words``
    words and ``least_periods`` smallest periods that cannot be extended.
    ``collapsed`` is the text's words, joined by single spaces, without those
    that stand in a run after its first period. Words are separated by white
    space and compared as they are. A NULL or empty text has no runs and
    collapses to an empty one; existing columns of these names are replaced.
    """

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            runs, collapsed = [], []
            for body in texts:
                words = (body.as_py() or "").encode("utf-8", "surrogatepass").split()
                found = runs_of_words(words, least_words, least_periods)
                if found:
                    keep = np.ones(len(words), bool)
                    for start, size, period in found:
                        keep[start + period : start + size] = False
                    words = [word for word, kept in zip(words, keep) if kept]
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                collapsed.append(b" ".join(words).decode("utf-8", "surrogatepass"))
            kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
            yield pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    result = F.arrow_udf(find, "runs array<struct<start: long, length: long, period: long>>, collapsed string")
    found = documents.select(F.struct("*").alias("row"), result(F.col(text)).alias("found"))
    others = [c for c in documents.columns if c not in ("runs", "collapsed")]
    return found.select(*[F.col("row").getField(c).alias(c) for c in others], "found.runs", "found.collapsed")
