"""Training sequences that never cross a document.

A document's tokens are cut into as many full sequences as fit and then into
pieces whose lengths are the powers of two that make up the rest. Every piece
is a sequence of its own, and training batches are filled with sequences of one
length, so there is neither padding nor attention between documents.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from itertools import count

import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space of Unicode in runs that the expression above would take too many steps for.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")


class Encoder:
    """Token ids of texts under a byte-level BPE vocabulary in the ``tokenizers`` library's JSON format.

    Ids equal those of that library without special tokens, whose strings are
    ordinary text here.
    """

    def __init__(self, path: str):
        self.texts, self.gaps = load_encoding(path, SPLIT), load_encoding(path, r"(?s:.+)")

    def ids(self, text: str) -> list[int]:
        found, done = [], 0
        for gap in LONG_GAP.finditer(text):
            # A gap is one piece, but for its last character, which belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            found += self.texts.encode_ordinary(text[done : gap.start()]) + self.gaps.encode_ordinary(text[gap.start() : end])
            done = end
        return found + self.texts.encode_ordinary(text[done:])


def load_encoding(path: str, split: str):
    """The vocabulary as an encoding that merges bytes inside the matches of ``split``."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    special = {token["content"] for token in spec["added_tokens"]}
    # The format writes each byte as a printable character: itself where it is one, else the next from U+0100 on.
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding(base64.b16encode((split + path).encode()).decode(), pat_str=split, mergeable_ranks=ranks, special_tokens={})


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of a document's pieces: full sequences first, then falling powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(
    documents: DataFrame, tokenizer: str, longest: int = 1024, end: int = 0, key: str = "doc_id", text: str = "text", batch_tokens: int = 65_536
) -> DataFrame:
    """One row per sequence: key, start, length, ids, doc_tokens, batch_id and sequence_id.

    Each document's ids are followed by the id ``end``. ``start`` is the
    piece's place among them and ``doc_tokens`` their number; ``longest`` is a
    power of two. An empty or NULL text gives one sequence that holds ``end``
    alone. ``sequence_id`` is unique. Sequences that share a ``batch_id`` have
    one length and together at most ``batch_tokens`` tokens, and only the last
    batch of a length in each task has room left. ``tokenizer`` is the path of
    the vocabulary, which the driver reads. Documents are encoded a few at a
    time, so memory follows the longest text.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    encoder = documents.sparkSession.sparkContext.broadcast(Encoder(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_batch = count(TaskContext.get().partitionId() << 33)
        open_batches: dict[int, tuple[int, int]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                rows: dict[str, list] = {name: [] for name in ("key", "start", "length", "ids", "doc_tokens", "batch_id")}
                for name, body in zip(part["key"].to_pylist(), part["text"].to_pylist()):
                    ids = [*encoder.value.ids(body or ""), end]
                    start = 0
                    for length in piece_lengths(len(ids), longest):
                        batch_id, room = open_batches.get(length, (0, 0))
                        if room < length:
                            batch_id, room = next(new_batch), max(batch_tokens, length)
                        open_batches[length] = batch_id, room - length
                        for column, value in zip(rows, (name, start, length, ids[start : start + length], len(ids), batch_id)):
                            rows[column].append(value)
                        start += length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(rows["key"], part["key"].type), pa.array(rows["start"], pa.int64()), pa.array(rows["length"], pa.int64()),
                     pa.array(rows["ids"], pa.list_(pa.int32())), pa.array(rows["doc_tokens"], pa.int64()),
                     pa.array(rows["batch_id"], pa.int64())],
                    names=list(rows),
                )

    chosen = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = chosen.schema["key"].dataType.simpleString()
    pieces = chosen.mapInArrow(cut, f"key {kind}, start long, length long, ids array<int>, doc_tokens long, batch_id long")
    return pieces.withColumn("sequence_id", F.monotonically_increasing_id()).withColumnRenamed("key", key)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ids_crc32, the CRC-32 of the ids as little-endian 32-bit numbers, in place of the ids."""

    @F.pandas_udf("long")
    def checksum(ids: pd.Series) -> pd.Series:
        import zlib

        return ids.map(lambda x: zlib.crc32(x.astype("<u4").tobytes())).astype("int64")

    return pieces.withColumn("ids_crc32", checksum("ids")).drop("ids")
