"""Licences named in texts, found through a positional index of rare words.

The index holds, for the rarest words of every licence notice, where they stand
in it. The words of a file are looked up there, and the postings are
intersected by relative position, so that words count only when they keep the
notice's order and distance. A notice is reported where its key phrase stands,
whatever else the file says.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from traitlake.llm.shared import computed_once, save

#: Characters between words; words are digits, a-z and everything beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """How a licence is stated, and the phrase without which it isn't."""

    label: str
    text: str
    key_phrase: str


#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

NOTICES = (
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Notice("apache-2", "licensed under the apache license version 2 0", "apache license version 2"),
    Notice("gpl-2", "licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("lgpl-3", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    Notice("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Notice("cc-by", "licensed under cc by 4 0", "cc by 4"),
    Notice("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Notice("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


def _array(words: list[str]) -> str:
    return "array(" + ", ".join(f"'{w}'" for w in words) + ")"


def _places(phrase: str) -> str:
    """SQL for where a phrase's words stand consecutively in ``_words``."""
    words = phrase.split()
    last = f"size(_words) - {len(words)}"
    follows = " AND ".join(f"_words[i + {k}] = '{w}'" for k, w in enumerate(words))
    return f"CASE WHEN {last} >= 0 THEN filter(sequence(0, {last}), i -> {follows}) ELSE array() END"


def postings(weight: dict[str, float], rarest: int) -> dict[str, list[tuple[int, int, float]]]:
    """For each notice's ``rarest`` words and the rarest of its key phrase: notice, place and share of the notice's weight."""
    index: dict[str, list[tuple[int, int, float]]] = {}
    heaviest = max(weight.values(), default=1.0)
    weigh = lambda word: weight.get(word, heaviest)
    for i, notice in enumerate(NOTICES):
        words = notice.text.split()
        chosen = {*sorted(set(words), key=lambda w: (-weigh(w), w))[:rarest], max(notice.key_phrase.split(), key=weigh)}
        whole = sum(weigh(w) for w in words if w in chosen)
        for place, word in enumerate(words):
            if word in chosen:
                index.setdefault(word, []).append((i, place, weigh(word) / whole))
    return index


def _offset(notice: Notice) -> int:
    """The key phrase's place in its notice."""
    return len(notice.text[: notice.text.index(notice.key_phrase)].split())


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def word_positions(files: DataFrame, key: str, text: str) -> DataFrame:
    """Per file: n_words, the places of every phrase and key phrase, and those of the notices' words.

    Only files with a word of some notice's key phrase keep places.
    """
    body = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    split = files.select(key, F.array_remove(F.split(body, BETWEEN), "").alias("_words"))
    phrases = sorted({*PHRASES, *(n.key_phrase for n in NOTICES)})
    index_words = sorted({w for n in NOTICES for w in n.text.split()})
    # Every phrase holds one of these, so other files need no search for phrases.
    telling = {max(p.split(), key=len) for p in phrases} | {"cc"}
    seen = f"arrays_overlap(_words, {_array(sorted(telling))})"
    places = [F.expr(f"CASE WHEN {seen} THEN {_places(p)} ELSE array() END").alias(f"p{i}") for i, p in enumerate(phrases)]
    words = F.expr(f"""
        CASE WHEN {seen} THEN transform(
          filter(sequence(0, size(_words) - 1), i -> _words[i] IN ({", ".join(f"'{w}'" for w in index_words)})),
          i -> struct(_words[i] AS word, i AS place)) ELSE array() END""")
    found = F.struct(F.size("_words").cast("long").alias("n_words"), words.alias("words"), F.struct(*places).alias("phrases"))
    return split.select(key, computed_once(found).alias("found")).select(key, "found.*")


def scan_licenses(files: DataFrame, key: str = "doc_id", text: str = "text", rarest: int = 6) -> DataFrame:
    """One row per file: key, n_words, n_base, first_word, last_word, base_labels, labels and score.

    n_base counts the places of the naming phrases, first_word and last_word
    are the smallest and largest of them in words. ``labels`` adds the
    licences of all notices whose key phrase stands in the file. ``score`` is
    the weight of a notice's ``rarest`` words that stand at their places around
    it, as a share and for the best notice, and 1 where a naming phrase stands. Files without any have empty labels and score 0; a NULL text
    counts as an empty one, and repeated rows stay repeated.
    """
    phrases = sorted({*PHRASES, *(n.key_phrase for n in NOTICES)})
    column = {p: f"phrases.p{i}" for i, p in enumerate(phrases)}
    files = save(
        word_positions(files, key, text).withColumn("row", F.monotonically_increasing_id()), "license_words"
    )
    base = F.concat(*[F.col(column[p]) for p in PHRASES])
    base_labels = F.array_compact(F.array(*[F.when(F.size(column[p]) > 0, F.lit(label)) for p, label in PHRASES.items()]))

    named = files.where(F.size("words") > 0)
    spread = named.select("row", F.explode(F.array_distinct("words.word")).alias("word"))
    # At most one row for each word of the notices.
    rarity = spread.groupBy("word").agg(F.count("*").alias("files"))
    total = named.count()
    weight = {r.word: 1.0 + log(total / r.files) for r in rarity.collect()}
    entry = lambda posting: F.struct(*[F.lit(x).alias(name) for x, name in zip(posting, ("notice", "place", "share"))])
    index = F.create_map(*[x for word, found in postings(weight, rarest).items() for x in (F.lit(word), F.array(*map(entry, found)))])
    hits = (
        named.select("row", "phrases", F.explode("words").alias("at"))
        .select("row", "phrases", "at.place", F.explode(F.try_element_at(index, F.col("at.word"))).alias("posting"))
    )
    start = F.col("place") - F.col("posting.place")
    fits = hits.groupBy("row", F.col("posting.notice").alias("notice"), start.alias("start")).agg(
        F.least(F.lit(1.0), F.sum("posting.share")).alias("share"), F.first("phrases").alias("phrases")
    )
    keyed = F.coalesce(*[
        F.when(F.col("notice") == i, F.array_contains(column[n.key_phrase], F.col("start") + _offset(n)))
        for i, n in enumerate(NOTICES)
    ])
    label = F.element_at(F.array(*[F.lit(n.label) for n in NOTICES]), F.col("notice") + 1)
    added = fits.where(keyed).groupBy("row").agg(
        F.collect_set(label).alias("added"), F.max("share").alias("share")
    )
    labels = F.array_union("base", F.coalesce("added", F.array().cast("array<string>")))
    return (
        files.select("row", key, "n_words", base.alias("places"), base_labels.alias("base"))
        .join(added, "row", "left")
        .select(
            key, "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").cast("long").alias("first_word"),
            F.array_max("places").cast("long").alias("last_word"), _joined(F.col("base")).alias("base_labels"), _joined(labels).alias("labels"),
            F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
        )
    )
