"""Benchmark passages inside training documents.

For every benchmark item, windows of the item's own length slide over the
places of a document that share a shingle with it; a document shorter than the
item is one window, compared at once. Elsewhere a window and an item become
a candidate when their SimHash fingerprints agree in at least one block of
bits; as there is one block more than bits may differ, no fingerprint within
that radius is missed. Candidates are verified by the exact similarity of
their weighted shingles.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W_]+")
FOUND = "array<struct<item_id: long, start: long, n_words: long, distance: int, similarity: double>>"


@dataclass(frozen=True)
class Match:
    """How near a window must be to an item.

    The radius leaves room: at a similarity of 0.8, five-word windows differ in
    one word of forty at most, and fingerprints of their words in about 5 bits.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 15


def words_in(text: str | None) -> list[str]:
    """Letters and digits in runs, lower-cased; marks between them don't matter."""
    return WORD.findall((text or "").lower())


def _word_bits(words: list[str]) -> np.ndarray:
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=">u8", count=len(words))
    return np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).astype(np.int32)


@dataclass
class Index:
    """Benchmark items by shingle and by length and fingerprint block. Its size follows the items' texts."""

    match: Match
    shingles: dict[tuple[str, ...], list[int]] = field(default_factory=lambda: defaultdict(list))
    blocks: dict[tuple[int, int, int], list[int]] = field(default_factory=lambda: defaultdict(list))
    items: list[int | None] = field(default_factory=list)
    texts: list[tuple[list[str], int]] = field(default_factory=list)
    vocabulary: set[str] = field(default_factory=set)
    weights: dict[tuple[str, ...], float] = field(default_factory=dict)
    sizes: set[int] = field(default_factory=set)

    @classmethod
    def of(cls, items: list[tuple[int | None, str]], match: Match) -> Index:
        index = cls(match)
        for item, text in items:
            words = words_in(text)
            if words:
                fingerprint = int.from_bytes(np.packbits(2 * _word_bits(words).sum(axis=0) > len(words)).tobytes(), "big")
                number = len(index.items)
                index.items.append(item)
                index.texts.append((words, fingerprint))
                index.vocabulary.update(words)
                for shingle in set(index.cut(words)):
                    index.shingles[shingle].append(number)
                for block, value in enumerate(index.split(fingerprint)):
                    index.blocks[len(words), block, value].append(number)
        for shingle, holders in index.shingles.items():
            index.weights[shingle] = 1 + log(len(index.items) / len(holders))
            index.sizes.add(len(shingle))
        return index

    def cut(self, words: list[str]) -> list[tuple[str, ...]]:
        n = self.match.shingle_words
        return [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))]

    def split(self, fingerprint: int) -> list[int]:
        """The blocks of a fingerprint: one more than bits may differ."""
        edges = [64 * i // (self.match.radius + 1) for i in range(self.match.radius + 2)]
        return [fingerprint >> a & ((1 << (b - a)) - 1) for a, b in zip(edges, edges[1:])]

    def similarity(self, a: list[str], b: list[str]) -> float:
        """Weighted Jaccard similarity; shingles that the benchmark lacks weigh as much as its rarest."""
        x, y = Counter(self.cut(a)), Counter(self.cut(b))
        rare = 1 + log(len(self.items))
        weigh = lambda counts: sum(n * self.weights.get(s, rare) for s, n in counts.items())
        return weigh(x & y) / weigh(x | y)

    def search(self, text: str | None) -> list[tuple[int, int, int, int, float]]:
        """The best window for every item that the text holds: item, first word, words, distance, similarity."""
        words = words_in(text)
        known = np.fromiter(map(self.vocabulary.__contains__, words), dtype=np.int64, count=len(words))
        before = np.concatenate([[0], known.cumsum()])
        places: dict[int, list[int]] = defaultdict(list)
        for size in self.sizes:
            for i in np.flatnonzero(before[size:] - before[:-size] == size).tolist():
                for item in self.shingles.get(tuple(words[i : i + size]), ()):
                    places[item].append(i)
        found = []
        for item, starts in places.items():
            best = self._best_window(words, item, starts)
            if best:
                found.append((item, *best))
        return [(self.items[number], *best) for number, *best in sorted(found)]

    def _best_window(self, words: list[str], item: int, starts: list[int]) -> tuple[int, int, int, float] | None:
        item_words, fingerprint = self.texts[item]
        length, best = len(item_words), None
        if length > len(words):
            score = self.similarity(words, item_words)
            own = int.from_bytes(np.packbits(2 * _word_bits(words).sum(axis=0) > len(words)).tobytes(), "big")
            return (0, len(words), (own ^ fingerprint).bit_count(), score) if score >= self.match.similarity else None
        after = 0
        for place in starts:
            first, last = max(after, place - length + 1, 0), min(place, len(words) - length)
            if first > last:
                continue
            after = last + 1
            sums = np.vstack([np.zeros((1, 64), np.int32), _word_bits(words[first : last + length]).cumsum(axis=0)])
            majority = np.packbits(2 * (sums[length:] - sums[:-length]) > length, axis=1)
            for offset, row in enumerate(majority):
                window = int.from_bytes(row.tobytes(), "big")
                if not any(item in self.blocks.get((length, b, v), ()) for b, v in enumerate(self.split(window))):
                    continue
                distance = (window ^ fingerprint).bit_count()
                if distance > self.match.radius:
                    continue
                start = first + offset
                score = self.similarity(words[start : start + length], item_words)
                if score >= self.match.similarity and (best is None or score > best[3]):
                    best = (start, length, distance, score)
        return best


def benchmark_indexes(benchmark: DataFrame, match: Match = Match(), block_chars: int = 20_000_000) -> Iterator[Index]:
    """Indexes over blocks of the benchmark, each of about ``block_chars`` characters, one at a time."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield Index.of([(r.item_id, r.text) for r in rows], match)


def benchmark_hits(text: Column, index: Index) -> Column:
    """The items of ``index`` that a text holds, each with its best window."""

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        names = ("item_id", "start", "n_words", "distance", "similarity")
        return pd.Series([[dict(zip(names, hit)) for hit in index.search(t)] for t in texts])

    return search(text)


def leaks(documents: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, start and n_words (in words), distance, similarity.

    NULL and empty texts hold nothing, and items without a word are never
    found. An item shorter than a shingle is one shingle, found only where it
    stands word for word. Of equal windows the first counts; repeated rows
    report each time. A benchmark over the block size is searched in several
    passes over the documents.
    """
    found = None
    for index in benchmark_indexes(benchmark, match):
        part = documents.select("doc_id", F.explode(benchmark_hits(F.col("text"), index)).alias("hit")).select("doc_id", "hit.*")
        found = part if found is None else found.union(part)
    return found


def drop_leaks(documents: DataFrame, benchmark: DataFrame, match: Match = Match()) -> DataFrame:
    """The documents that hold no benchmark item; their columns stay as they are."""
    for index in benchmark_indexes(benchmark, match):
        documents = documents.where(F.size(benchmark_hits(F.col("text"), index)) == 0)
    return documents
