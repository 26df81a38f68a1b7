"""Near-duplicate documents by SimHash fingerprints.

Documents whose fingerprints differ in few bits are linked, and linked
documents form a group. Links are found through an inverted index of bytes and
their positions: a few differing bits leave most of a fingerprint's eight
bytes equal, so every posting list stands for as many equal positional bytes
as two linked fingerprints are bound to share. Only pairs that meet in such a
list are tallied and verified. A list's members differ in the remaining bytes
alone, which bounds its length however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import connected_groups, save

BITS = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of a text: bit by bit, the majority over its shingles' 64-bit hashes.

    Words are separated by white space, A-Z count as a-z and repeated shingles
    count each time. A text with fewer words than a shingle is one shingle; a
    text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*[words[i:] for i in range(shingle_words)]) if len(words) > shingle_words else [words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs), dtype=">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
    # Sums of up to 255 rows fit the bits' own small type.
    ones = np.add.reduceat(bits, np.arange(0, len(bits), 255), axis=0, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(bits)).tobytes(), "big", signed=True)


def with_fingerprints(documents: DataFrame, shingle_words: int, text: str = "text") -> DataFrame:
    """``documents`` with a column ``fingerprint``: the 64 bits as a signed number."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprints(F.col(text)))


def linked_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct values of ``fingerprint`` at ``max_bits`` or fewer differing bits."""
    shared = BITS // 8 - max_bits
    if shared < 1:
        raise ValueError("the byte index finds fingerprints at up to 7 differing bits")
    lists = []
    for kept in combinations(range(BITS // 8), shared):
        mask = sum(0xFF << (8 * byte) for byte in kept)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        lists.append(F.struct(F.lit(signed).alias("bytes"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("values")))
    postings = fingerprints.select("fingerprint", F.inline(F.array(*lists)))
    left = postings.select("bytes", "values", F.col("fingerprint").alias("a"))
    right = postings.select("bytes", "values", F.col("fingerprint").alias("b"))
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # The planner takes the postings to be as small as the fingerprints they come from, and would broadcast them.
    return left.join(right.hint("merge"), ["bytes", "values"]).where(near).select("a", "b").distinct()


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: its key, fingerprint and component_id, the smallest key in its group.

    Documents are linked when their fingerprints differ in ``max_bits`` bits
    at most; a group holds all that are connected by links. Exact copies share
    a fingerprint and are never compared with each other. NULL and empty texts
    have fingerprint 0 and link like any other. Repeated rows stay repeated. A
    NULL key stays NULL and lends no name to its group; a group without any
    key has component_id NULL.
    """
    marked = save(with_fingerprints(documents.select(key, text), shingle_words, text).select(key, "fingerprint"), "fingerprints")
    distinct = save(marked.groupBy("fingerprint").agg(F.min(key).alias("first_key")), "distinct_fingerprints")
    roots = connected_groups(save(linked_fingerprints(distinct, max_bits), "fingerprint_links"))
    grouped = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    names = grouped.groupBy("root").agg(F.min("first_key").alias("component_id"))
    components = save(grouped.join(names, "root").select("fingerprint", "component_id"), "fingerprint_groups")
    return marked.join(components, "fingerprint").select(key, "fingerprint", "component_id")


def keep_one_per_group(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near duplicates: of each group, one with the smallest doc_id stays.

    Columns stay as they are. Of several rows that share the smallest doc_id
    one stays; documents without a doc_id stay only where their whole group
    has none, one per group.
    """
    keyed = save(
        documents.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")), "numbered_documents"
    )
    ranked = keyed.select(F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "place").alias("rank"), "row.text")
    groups = near_duplicate_groups(ranked, shingle_words, max_bits, key="rank")
    kept = groups.select(F.col("component_id.place").alias("place")).distinct()
    return keyed.join(kept, "place", "left_semi").select("row.*")
