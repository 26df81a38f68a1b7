"""Secrets in texts, found through an index of trigrams.

From each rule's regular expression, the trigrams that every match must
contain are derived as a Boolean query. A document's posting lists every such
trigram that its text holds, and only documents whose postings satisfy a
rule's query are searched with its expression. A rule without a mandatory
trigram scans every text. The postings stay in the row of the document they
point to, so intersecting them needs no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as node
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import computed_once

#: Lists are built in blocks of so many elements, since appending one copies the list.
BLOCK = 500
#: A part of an expression is spelled out in at most so many ways.
MAX_SPELLINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, the group that holds the secret and its least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)


SPAN = "struct<start: int, rank: int, end: int, kind: string>"


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _spellings(parsed) -> set[str] | None:
    """Every lower-case string that the parsed nodes match, or None when there are too many."""
    found = {""}
    for kind, value in parsed:
        each = None
        if kind is node.LITERAL:
            each = {chr(value).lower()}
        elif kind is node.IN and all(k is node.LITERAL for k, _ in value):
            each = {chr(v).lower() for _, v in value}
        elif kind is node.SUBPATTERN:
            each = _spellings(value[-1])
        elif kind is node.BRANCH:
            options = [_spellings(option) for option in value[1]]
            each = None if None in options else set().union(*options)
        elif kind is node.MAX_REPEAT and value[1] == 1:
            each = _spellings(value[2])
            each = each and each | ({""} if value[0] == 0 else set())
        if each is None or len(found) * len(each) > MAX_SPELLINGS:
            return None
        found = {a + b for a in found for b in each}
    return found


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams a match must contain: of every part, all those of one alternative."""
    parts, run = [], []
    for item in [*_parser.parse(pattern), None]:
        if item is not None and _spellings([*run, item]) is not None:
            run.append(item)
            continue
        ways = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in _spellings(run)}
        if all(ways):
            parts.append(sorted((w for w in ways if not any(other < w for other in ways)), key=sorted))
        run = [item] if item is not None and _spellings([item]) is not None else []
    return parts


def _may_match(postings: Column, rule: Rule) -> Column:
    """Whether a document's postings satisfy the rule's trigram query."""
    holds = lambda way: reduce(operator.and_, [F.array_contains(postings, gram) for gram in sorted(way)])
    return reduce(
        operator.and_, [reduce(operator.or_, map(holds, part)) for part in trigram_query(rule.pattern)], F.lit(True)
    )


def _running(items: Column, begin: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` makes of each item, given the state that the item before left; NULLs are left out.

    ``step`` returns the next state and a result of type ``kind``.
    """
    none = lambda of: F.array().cast(f"array<{of}>").alias("out")

    def add(done: Column, item: Column) -> Column:
        state, out = step(done["state"], item)
        return F.struct(state.alias("state"), F.array_append(done["out"], out).alias("out"))

    def add_block(done: Column, block: Column) -> Column:
        part = F.aggregate(block, F.struct(done["state"].alias("state"), none(kind)), add)
        return once(part, lambda p: F.struct(p["state"].alias("state"), F.array_append(done["out"], p["out"]).alias("out")))

    once = lambda value, use: F.transform(F.array(value), use)[0]
    blocks = lambda all_items: F.transform(
        F.sequence(F.lit(0), F.floor(F.size(all_items) / BLOCK).cast("int")), lambda i: F.slice(all_items, i * BLOCK + 1, BLOCK)
    )
    start = F.struct(begin.alias("state"), none(f"array<{kind}>"))
    return F.array_compact(F.flatten(F.aggregate(once(items, blocks), start, add_block, lambda done: done["out"])))


def _matches(text: Column, rule: Rule, rank: int) -> Column:
    """The rule's matches from left to right, those with too short a secret left out."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"),
    )

    def step(at: Column, piece: Column) -> tuple[Column, Column]:
        start = at + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return end, F.when(F.length(piece["secret"]) >= rule.least, span)

    return _running(pieces, F.lit(0), step, SPAN)


def with_secrets(documents: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a column ``secrets``: every match, by start and then by the order of the rules.

    A match has start and end (code points, end exclusive), rank (the rule's
    place) and kind. Matches of different rules may overlap. A NULL text has
    none. An existing column ``secrets`` is replaced.
    """
    grams = sorted({g for r in rules for part in trigram_query(r.pattern) for way in part for g in way})
    body = F.coalesce(F.col(text), F.lit(""))
    held = F.transform(
        F.array(F.lower(body)), lambda low: F.filter(F.array(*map(F.lit, grams)), lambda gram: F.contains(low, gram))
    )[0]
    postings = F.col("secrets")
    found = [
        F.when(_may_match(postings, rule) & body.rlike(rule.pattern), _matches(body, rule, rank)).otherwise(_no_spans())
        for rank, rule in enumerate(rules)
    ]
    others = [c for c in documents.columns if c != "secrets"]
    return documents.withColumn("secrets", held).select(*others, computed_once(F.sort_array(F.concat(*found))).alias("secrets"))


def masked(text: str = "text", secrets: str = "secrets", mask: str = "[SECRET]") -> Column:
    """The text with each secret, or run of overlapping ones, replaced by ``mask``."""

    def step(covered: Column, secret: Column) -> tuple[Column, Column]:
        gap = F.struct(covered.alias("start"), secret["start"].alias("end"))
        return F.greatest(covered, secret["end"]), F.when(secret["start"] >= covered, gap)

    def replaced(body: Column) -> Column:
        # Every character takes four bytes here, so a piece is found without reading what comes before it. The
        # letter in front keeps a piece's first character from being taken for a byte-order mark.
        piece = lambda start, size: F.substring(
            F.decode(F.concat(F.lit(b"\0\0\0x"), F.substring(body, 4 * start + 1, 4 * size)), "UTF-32"), F.lit(2), size
        )
        gaps = _running(F.col(secrets), F.lit(0), step, "struct<start: int, end: int>")
        before = F.transform(gaps, lambda gap: F.concat(piece(gap["start"], gap["end"] - gap["start"]), F.lit(mask)))
        last = F.array_max(F.transform(secrets, lambda s: s["end"]))
        return F.array_join(F.array_append(before, piece(last, F.length(text) - last)), "")

    return F.when(F.size(secrets) > 0, F.transform(F.array(F.encode(text, "UTF-32")), replaced)[0]).otherwise(F.col(text))


def mask_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents with their secrets masked; ``n_chars``, where there is one, counts the new text.

    Other columns stay as they are, and so do texts without a secret.
    """
    columns = documents.columns
    found = with_secrets(documents.select(F.struct("*").alias("row"), "text"), "text", rules)
    clean = found.select("row", computed_once(masked()).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("text") == F.col("row.text"), F.col("row.n_chars")).otherwise(F.length("text")) if "n_chars" in columns else None}
    return clean.select(*[(new[c] if c in new else F.col("row").getField(c)).alias(c) for c in columns])
