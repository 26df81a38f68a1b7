"""A probabilistic suffix tree over words, for scoring texts.

The next word is predicted from the longest known context before it. A context
of the training texts is kept if it occurs a few times and predicts the words
after it better than its own suffix does, so contexts are as long as they are
informative. Each context's distribution is smoothed by its suffix's, and the
root's sets some probability aside for words never seen.

The tree is a table that grows with the texts. A run of words, written as one
64-bit hash, adds to a text's score what it changes as a context and its next
word, and what it takes from the words after it as a context. The sum of these
values over all runs of a text is the text's score, so one join by hash scores
all texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from traitlake.llm.shared import Scratch, save

#: The symbol after a text's last word; no word holds white space.
END = np.uint64(xxhash.xxh64_intdigest(b" "))
FACTOR, MIXER = np.uint64(0x9E3779B97F4A7C17), np.uint64(0xD6E8FEB86659FD93)
MOST_FILTER_BITS, FILTER_SHIFTS = 1 << 27, (0, 27, 37)
#: White space as zero, A-Z as a-z. The character zero takes the place of a tab.
LETTERS = bytes(0 if b in b" \t\n\v\f\r" else 9 if b == 0 else b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Longer words are hashed one by one.
LONG_WORD = 64
#: Text that is split at once.
TEXT_BYTES = 1 << 22
#: Runs whose values a task looks up itself.
MOST_COMMON = 1 << 20
#: Tokens of all texts for each bucket of runs, and the bytes of text that make up about one token.
BUCKET_TOKENS, TOKEN_BYTES = 1 << 21, 8
#: The sums of 2 ** BLOCK_BITS neighbouring texts travel together.
BLOCK_BITS = 11


@dataclass(frozen=True)
class Shape:
    """What the tree keeps.

    Contexts have up to ``depth`` words. ``least`` is the count from which a
    context is tested, and from which a next word has a share of its own in
    it. ``smoothing`` is the weight of the suffix in a context's distribution,
    and ``set_aside`` is taken off every word's count in favour of unseen words.
    """

    depth: int = 4
    least: int = 4
    smoothing: float = 100.0
    set_aside: float = 0.75


def hashes_of(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A hash of each word of ``data``, eight bytes at a time. Seven more bytes follow the last word."""
    eights = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,))
    result, left = sizes.astype(np.uint64) * FACTOR, np.flatnonzero(sizes <= LONG_WORD)
    for done in range(0, LONG_WORD, 8):
        more = np.minimum(sizes[left] - done, 8).astype(np.uint64)
        mixed = (result[left] ^ eights[starts[left] + done] << (np.uint64(64) - np.uint64(8) * more)) * MIXER
        mixed = (mixed ^ mixed >> np.uint64(32)) * FACTOR
        result[left] = mixed ^ mixed >> np.uint64(29)
        left = left[sizes[left] > done + 8]
        if not len(left):
            break
    for i in np.flatnonzero(sizes > LONG_WORD):
        result[i] = xxhash.xxh64_intdigest(data[starts[i] : starts[i] + sizes[i]])
    return result


def symbols_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every text's words (between white space, A-Z as a-z) and its end, as hashes; each one's text and its place there."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    bounds = np.concatenate([[0], lengths.cumsum(dtype=np.int64)])
    joined = b"".join(text.as_buffer() for text in texts.cast(pa.large_binary()) if text.is_valid)
    data = np.frombuffer(joined.translate(LETTERS) + bytes(8), np.uint8)
    filled = data != 0
    opens, closes = filled.copy(), filled.copy()
    opens[1:] &= ~filled[:-1]
    closes[:-1] &= ~filled[1:]
    # No word reaches over the end of its text.
    opens[bounds] = filled[bounds]
    closes[bounds[1:] - 1] = filled[bounds[1:] - 1]
    starts = np.flatnonzero(opens)
    first = np.searchsorted(starts, bounds)
    sizes = np.diff(first) + 1
    ends = sizes.cumsum() - 1
    symbols = np.full(sizes.sum(), END)
    is_word = np.ones(len(symbols), bool)
    is_word[ends] = False
    symbols[is_word] = hashes_of(data, starts, np.flatnonzero(closes) + 1 - starts)
    return symbols, np.repeat(np.arange(len(texts)), sizes), np.arange(len(symbols)) - np.repeat(ends - sizes + 1, sizes)


def longer(runs: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The runs that end at each symbol, one word longer than ``runs``."""
    return symbols + FACTOR * np.concatenate([runs[:1], runs[:-1]])


def hash_filter(runs: DataFrame) -> np.ndarray:
    """Bits for parts of the hashes in column ``run``. Their number is bounded; a run passes if all of its bits are set."""
    size = min(MOST_FILTER_BITS, 1 << (16 * runs.count() + 64).bit_length())
    slots = F.explode(F.array(*[F.shiftrightunsigned("run", shift).bitwiseAND(size - 1) for shift in FILTER_SHIFTS]))
    bits = F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))").alias("bits")
    words = runs.select(slots.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(bits).toArrow()
    result = np.zeros(size // 64, np.int64)
    result[words["at"].to_numpy()] = words["bits"].to_numpy()
    return result.view(np.uint8)


def passes(bits: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Whether each run may be one of those that set ``bits``."""
    result, left = np.zeros(len(runs), bool), np.arange(len(runs))
    for shift in FILTER_SHIFTS:
        slot = (runs[left] >> np.uint64(shift) & np.uint64(8 * len(bits) - 1)).view(np.int64)
        left = left[(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)]
    result[left] = True
    return result


def planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones: small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]


def small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of some megabytes of text, or of one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).cumsum(dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        end = max(int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + TEXT_BYTES, "right")), start + 1)
        yield batch.slice(start, end - start)
        start = end


def coded_texts(texts: DataFrame) -> DataFrame:
    """(kinds, codes): the symbols of column ``text``, many texts a row, as places in a list of those that occur."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in small_parts(batch):
                coded = pa.array(symbols_of(part["text"])[0]).dictionary_encode()
                row = planes(coded.dictionary.to_numpy()), planes(coded.indices.to_numpy().astype(np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array([value]) for value in row], names=["kinds", "codes"])

    return texts.select("text").mapInArrow(code, "kinds binary, codes binary")


def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """The symbols of each row of :func:`coded_texts`, after a hash that names the row."""
    for batch in batches:
        for kinds, codes in zip(batch["kinds"], batch["codes"]):
            name = xxhash.xxh64_intdigest(codes.as_buffer(), xxhash.xxh32_intdigest(kinds.as_buffer()))
            yield np.uint64(name), from_planes(kinds.as_py(), np.uint64)[from_planes(codes.as_py(), np.uint32)]


def count_words(coded: DataFrame) -> DataFrame:
    """(run, n): every word of the coded texts and the texts' ends, with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kinds, codes in zip(batch["kinds"], batch["codes"]):
                counts = np.bincount(from_planes(codes.as_py(), np.uint32))
                yield pa.RecordBatch.from_arrays([pa.array(from_planes(kinds.as_py(), np.int64)), pa.array(counts)], names=["run", "n"])

    return coded.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))


def runs_inside(symbols: np.ndarray, context_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(at, run, below): where a context and its next word end, and the runs that end at each symbol.

    ``below`` is the run without its first word, so ``below[at - 1]`` is the context.
    """
    run, inside, ends = symbols, np.ones(len(symbols), bool), symbols == END
    inside[:context_words] = False
    for back in range(1, context_words + 1):
        below, run = run, longer(run, symbols)
        # No run reaches over the end of the text before.
        inside[back:] &= ~ends[:-back]
    return np.flatnonzero(inside), run, below


def with_frequent_parts(at: np.ndarray, below: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The places of runs whose two parts are ``frequent``. A run with a rarer part can't be frequent itself."""
    at = at[passes(frequent, below[at])]
    return at[passes(frequent, below[at - 1])]


def bucket_bits(tokens: int) -> int:
    """How many bits of a hash tell its bucket."""
    return max((tokens // BUCKET_TOKENS).bit_length(), 6)


def in_buckets(bits: int, runs: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """``runs`` in rising order, and the values of each, as packed lists: one row for each bucket of hashes."""
    buckets = (runs >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    lists = {"runs": [planes(np.diff(part, prepend=np.uint64(0))) for part in np.split(runs, starts[1:])]}
    lists |= {name: [planes(part) for part in np.split(values, starts[1:])] for name, values in columns.items()}
    return pa.RecordBatch.from_pydict({"bucket": buckets[starts]} | {name: pa.array(parts, pa.binary()) for name, parts in lists.items()})


def runs_of(bucket: pa.Table) -> np.ndarray:
    """The runs of all lists of a bucket."""
    return np.concatenate([np.cumsum(from_planes(runs.as_py(), np.uint64), dtype=np.uint64) for runs in bucket["runs"]])


def values_of(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The values of all lists of a bucket, in the order of :func:`runs_of`."""
    return np.concatenate([from_planes(values.as_py(), kind) for values in column])


def count_runs(coded: DataFrame, context_words: int, frequent: np.ndarray, least: int, bits: int) -> DataFrame:
    """(run, n, source): the runs of a context and its next word that occur ``least`` times or more.

    ``source`` names one of the coded rows that have the run. Most runs are
    rare, so they travel as packed lists: the runs of a coded row, sorted and
    with their counts, in 2 ** ``bits`` buckets by hash.
    """
    shared = coded.sparkSession.sparkContext.broadcast(frequent)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source, symbols in decoded(batches):
            at, run, below = runs_inside(symbols, context_words)
            runs, counts = np.unique(run[with_frequent_parts(at, below, shared.value)], return_counts=True)
            if len(runs):
                packed = in_buckets(bits, runs, counts=counts.astype(np.uint32))
                yield packed.append_column("source", pa.array(np.full(packed.num_rows, source).view(np.int64)))

    def add_up(bucket: pa.Table) -> pa.Table:
        runs, counts = runs_of(bucket), values_of(bucket["counts"], np.uint32)
        sources = np.repeat(bucket["source"].to_numpy(), pc.binary_length(bucket["counts"]).to_numpy() // 4)
        order = np.argsort(runs)
        runs = runs[order]
        first = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
        sums = np.add.reduceat(counts[order], first, dtype=np.int64)
        kept = sums >= least
        return pa.table({"run": runs[first][kept].view(np.int64), "n": sums[kept], "source": sources[order[first[kept]]]})

    packed = coded.mapInArrow(find, "bucket long, runs binary, counts binary, source long")
    return packed.groupBy("bucket").applyInArrow(add_up, "run long, n long, source long")


def parts_of_runs(coded: DataFrame, context_words: int, frequent: np.ndarray, counts: DataFrame) -> DataFrame:
    """(run, context, below) for the runs of :func:`count_runs`, once each, and for some others.

    Only the coded row that is a run's source takes it apart, so that frequent
    runs don't travel from everywhere.
    """
    chosen = hash_filter(counts.select(F.col("run").bitwiseXOR(F.col("source")).alias("run")))
    shared = coded.sparkSession.sparkContext.broadcast((frequent, chosen))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, chosen = shared.value
        for source, symbols in decoded(batches):
            at, run, below = runs_inside(symbols, context_words)
            at = with_frequent_parts(at[passes(chosen, run[at] ^ source)], below, frequent)
            at = at[np.unique(run[at], return_index=True)[1]]
            found = run[at], below[at - 1], below[at]
            yield pa.RecordBatch.from_arrays([pa.array(part.view(np.int64)) for part in found], names=["run", "context", "below"])

    return coded.mapInArrow(find, "run long, context long, below long").dropDuplicates(["run"])


def grow(coded: DataFrame, words: DataFrame, tokens: int, shape: Shape, scratch: Scratch) -> Iterator[DataFrame]:
    """(run, n, score) of all kept contexts and their next words, one length after the other.

    ``words`` has the columns run, n and share for every single word of the
    coded texts, and ``tokens`` is how many words they have.
    """
    weight, lower = shape.smoothing, words
    # As many buckets of runs as keep each one small.
    bits = bucket_bits(tokens)
    n, before, whole, known = map(F.col, ("n", "before", "whole", "known"))
    for length in range(1, shape.depth + 1):
        frequent = hash_filter(lower.where(n >= shape.least))
        if not frequent.any():
            return
        shares = lower.select(F.col("run").alias("below"), F.col("share").alias("before"))
        # Most runs occur once: they are counted by hash alone, and only frequent ones are taken apart.
        counts = scratch.save(count_runs(coded, length, frequent, shape.least, bits))
        parts = parts_of_runs(coded, length, frequent, counts)
        nexts = scratch.save(counts.drop("source").join(parts, "run").join(shares, "below").drop("below"))
        # How well a context predicts each occurrence when it is left out of the counts, against the suffix.
        fit = n * F.log((n - 1 + weight * before) / before)
        sums = nexts.groupBy("context").agg(F.sum("n").alias("known"), F.sum("before").alias("before"), F.sum(fit).alias("fit"))
        rest = F.greatest(1 - (known + weight * before) / (whole + weight), F.lit(1e-12)) / F.greatest(1 - before, F.lit(1e-12))
        kept = scratch.save(
            sums.join(lower.select(F.col("run").alias("context"), n.alias("whole")), "context")
            .withColumn("rest", rest)
            .where((whole - known) * F.log("rest") + F.col("fit") - known * F.log(whole - 1 + weight) > 0)
            .select("context", "whole", "rest")
        )
        share = (n + weight * before) / (whole + weight)
        lower = scratch.save(
            nexts.join(kept, "context", "left").select(
                "run", "n", F.coalesce(share, before).alias("share"), F.log10(share / before / F.col("rest")).alias("score")
            )
        )
        yield lower.where("score IS NOT NULL").select("run", "n", "score")
        yield kept.select(F.col("context").alias("run"), whole.alias("n"), F.log10("rest").alias("score"))


def score_texts(documents: DataFrame, train: str, key: str = "doc_id", text: str = "text", shape: Shape = Shape()) -> DataFrame:
    """One row per document: key, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are a text's words and its end; those that no training text has are
    one unknown token. Tree and counts are learned from the documents where
    column ``train`` is true. ``base_score`` takes tokens one by one with 0.1
    added to each count, ``score`` is the tree's log10 probability of the text.
    An empty or NULL text is its end alone; repeated rows stay repeated.

    The most frequent runs of words are looked up where the text is; all
    others are joined, and none of them is frequent enough to crowd a task.
    Rows are told apart by their place, so ``documents`` should come from a
    stored table, which gives them in the same order if a task is repeated.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(F.col(train), F.lit(False)).alias("train"))
    kind = rows.schema["key"].dataType.simpleString()
    scratch = Scratch(documents.sparkSession, "suffix_tree")
    coded = scratch.save(coded_texts(rows.where("train")))
    counts = scratch.save(count_words(coded))
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("kinds")).first()
    tokens, kinds = sums.tokens, sums.kinds
    unseen = (shape.set_aside * kinds + 1) / (tokens + 1)
    unseen_base = log10(0.1 / (tokens + 0.1 * (kinds + 1)))

    n = F.col("n")
    words = counts.withColumn("share", (n - shape.set_aside) / (tokens + 1))
    # Relative to an unseen word, which every word is until it is found.
    single = words.select("run", "n", F.lit(1).alias("known"), F.log10((n + 0.1) / 0.1).alias("base"), F.log10(F.col("share") / unseen).alias("score"))
    parts = [p.select("run", "n", F.lit(0).alias("known"), F.lit(0.0).alias("base"), "score") for p in grow(coded, words, tokens, shape, scratch)]
    values = save(
        reduce(DataFrame.union, parts, single).groupBy("run").agg(F.max("n").alias("n"), *[F.sum(c).alias(c) for c in ("known", "base", "score")]),
        "run_values",
    )
    del coded, counts, words, single, parts
    scratch.close()
    # The most frequent runs, as many as a task can hold.
    sizes = values.groupBy("n").agg(F.count("*").alias("runs"))
    rarer = sizes.select("n", F.sum("runs").over(Window.orderBy(F.desc("n"))).alias("runs")).where(F.col("runs") > MOST_COMMON)
    least = (rarer.agg(F.max("n")).first()[0] or 0) + 1
    common = values.where(n >= least).toArrow()
    order = np.argsort(common["run"].to_numpy().view(np.uint64))
    found = [common["run"].to_numpy().view(np.uint64)[order], *(common[c].to_numpy()[order] for c in ("known", "base", "score"))]
    shared = documents.sparkSession.sparkContext.broadcast((found, hash_filter(values)))
    text_bytes = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = bucket_bits(text_bytes // TOKEN_BYTES)

    names = ["bucket", "row", "key", "n_tokens", "n_known", "base_score", "score", "runs", "rows"]
    sums_of = {"n_known": np.int64, "base_score": np.float64, "score": np.float64}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (runs, *gains), known = shared.value
        for batch in (part for whole in batches for part in small_parts(whole)):
            symbols, owner, place = symbols_of(batch["text"])
            size = np.bincount(owner, minlength=batch.num_rows)
            sums = [np.zeros(len(size)), size * unseen_base, size * log10(unseen)]
            run, left = symbols, []
            for length in range(1, shape.depth + 2):
                at = np.flatnonzero(place >= length - 1)
                at = at[passes(known, run[at])]
                # In order, neighbouring look-ups stay in the processor's cache.
                at = at[np.argsort(run[at])]
                spot = np.minimum(np.searchsorted(runs, run[at]), max(len(runs) - 1, 0))
                hit = runs[spot] == run[at] if len(runs) else np.zeros(len(at), bool)
                # Only single words count as known and have a base score.
                for total, gain in list(zip(sums, gains))[0 if length == 1 else 2 :]:
                    total += np.bincount(owner[at[hit]], gain[spot[hit]], len(size))
                at = at[~hit]
                left.append((owner[at], run[at]))
                run = longer(run, symbols)
            owners, rest = map(np.concatenate, zip(*left))
            own = [batch["key"], pa.array(size), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])]
            place_of = batch["row"].to_numpy()
            lists = [pa.nulls(len(size), pa.binary())] * 2
            yield pa.RecordBatch.from_arrays([pa.array(place_of % (1 << bits)), batch["row"], *own, *lists], names=names)
            if len(rest):
                order = np.argsort(rest)
                packed = in_buckets(bits, rest[order], rows=place_of[owners[order]])
                none = [pa.nulls(packed.num_rows, column.type) for column in (batch["row"], *own)]
                yield pa.RecordBatch.from_arrays([packed["bucket"], *none, packed["runs"], packed["rows"]], names=names)

    def look_up(texts: pa.Table, rarer: pa.Table) -> pa.Table:
        is_list = pc.is_valid(texts["runs"])
        own, lists = texts.filter(pc.invert(is_list)).select(names[1:-2]), texts.filter(is_list)
        blocks = pa.array(own["row"].to_numpy() >> BLOCK_BITS)
        own = own.add_column(0, "block", blocks)
        for name in ("rows", *sums_of):
            own = own.append_column(f"{name}_list", pa.nulls(own.num_rows, pa.binary()))
        if not lists.num_rows or not rarer.num_rows:
            return own
        known = rarer["run"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        known, runs = known[order], runs_of(lists)
        spot = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        hit = known[spot] == runs
        spot = order[spot[hit]]
        places, at = np.unique(values_of(lists["rows"], np.int64)[hit], return_inverse=True)
        sums = [np.bincount(at, rarer[c].to_numpy()[spot], len(places)) for c in ("known", "base", "score")]
        # One row for each block of texts, with the sums of all of its texts.
        starts = np.flatnonzero(np.diff(places >> BLOCK_BITS, prepend=-1))
        found = {"block": places[starts] >> BLOCK_BITS}
        for name, values in zip(("rows", *sums_of), (places, *sums)):
            parts = np.split(values.astype(sums_of.get(name, np.int64)), starts[1:])
            found[f"{name}_list"] = pa.array([planes(part) for part in parts if len(part)], pa.binary())
        found |= {name: pa.nulls(len(starts), own.schema.field(name).type) for name in names[1:-2]}
        return pa.concat_tables([own, pa.table(found).select(own.column_names).cast(own.schema)])

    def add_up(block: pa.Table) -> pa.Table:
        is_list = pc.is_valid(block["rows_list"])
        own, lists = block.filter(pc.invert(is_list)), block.filter(is_list)
        result = own.select(names[2:-2])
        if lists.num_rows:
            order = np.argsort(own["row"].to_numpy())
            at = order[np.searchsorted(own["row"].to_numpy(), values_of(lists["rows_list"], np.int64), sorter=order)]
            for name, kind in sums_of.items():
                more = np.bincount(at, values_of(lists[f"{name}_list"], kind), own.num_rows).astype(kind)
                result = result.set_column(result.column_names.index(name), name, pa.array(own[name].to_numpy() + more))
        return result

    columns = f"key {kind}, n_tokens long, n_known long, base_score double, score double"
    texts = rows.select("key", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        score, f"bucket long, row long, {columns}, runs binary, rows binary"
    )
    rarer = values.where(n < least).select(F.shiftrightunsigned("run", 64 - bits).alias("bucket"), "run", "known", "base", "score")
    lists = ", ".join(f"{name}_list binary" for name in ("rows", *sums_of))
    sums = texts.groupBy("bucket").cogroup(rarer.groupBy("bucket")).applyInArrow(look_up, f"block long, row long, {columns}, {lists}")
    whole = sums.groupBy("block").applyInArrow(add_up, columns).withColumnRenamed("key", key)
    return whole.select(key, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
