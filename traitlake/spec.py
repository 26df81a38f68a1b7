"""Questionnaire definitions.

A :class:`Questionnaire` names the traits, their items, the answer scale, the
reverse key and the page order. Every operator takes one and generates its
column expressions from it, so the same code scores any Likert questionnaire
laid out as one column per item. :data:`BIG_FIVE` is the 50-item, five-trait
questionnaire of the raw store.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Trait:
    """One scale: ``n_items`` columns named ``<code>1 .. <code>n``."""

    code: str
    name: str
    reversed_items: tuple[int, ...]
    n_items: int = 10

    @property
    def items(self) -> tuple[str, ...]:
        return tuple(f"{self.code}{i}" for i in range(1, self.n_items + 1))

    @property
    def key(self) -> str:
        """Lower-case prefix of derived columns, e.g. ``ext_sum``."""
        return self.code.lower()


@dataclass(frozen=True)
class Questionnaire:
    traits: tuple[Trait, ...]
    scale_min: float = 1.0
    scale_max: float = 5.0
    page_order: tuple[str, ...] = field(default=())
    timing_suffix: str = "_E"

    @property
    def items(self) -> tuple[str, ...]:
        """All items, trait by trait, in column order."""
        return tuple(i for t in self.traits for i in t.items)

    @property
    def timings(self) -> tuple[str, ...]:
        return tuple(self.timing(i) for i in self.items)

    def timing(self, item: str) -> str:
        return f"{item}{self.timing_suffix}"

    @property
    def reversed(self) -> frozenset[str]:
        return frozenset(f"{t.code}{i}" for t in self.traits for i in t.reversed_items)

    def is_reversed(self, item: str) -> bool:
        return item in self.reversed

    def trait_of(self, item: str) -> Trait:
        for t in self.traits:
            if item in t.items:
                return t
        raise KeyError(item)

    def trait(self, code: str) -> Trait:
        for t in self.traits:
            if t.code == code:
                return t
        raise KeyError(code)

    @property
    def pages(self) -> tuple[str, ...]:
        """Items in the order they were shown; column order when unknown."""
        return self.page_order or self.items


def _interleaved(codes: tuple[str, ...], n: int) -> tuple[str, ...]:
    return tuple(f"{c}{i}" for i in range(1, n + 1) for c in codes)


# The five traits with their reverse-keyed item numbers (negatively worded items).
BIG_FIVE = Questionnaire(
    traits=(
        Trait("EXT", "extraversion", (2, 4, 6, 8, 10)),
        Trait("EST", "emotional stability", (1, 3, 5, 6, 7, 8, 9, 10)),
        Trait("AGR", "agreeableness", (1, 3, 5, 7)),
        Trait("CSN", "conscientiousness", (2, 4, 6, 8)),
        Trait("OPN", "openness", (2, 4, 6)),
    ),
    # Items were shown one of each trait in turn: EXT1, AGR1, CSN1, EST1, OPN1, EXT2, ...
    page_order=_interleaved(("EXT", "AGR", "CSN", "EST", "OPN"), 10),
)

# Non-questionnaire columns of a raw submission, in stored order.
RAW_META_COLUMNS = (
    "dateload",
    "screenw",
    "screenh",
    "introelapse",
    "testelapse",
    "endelapse",
    "IPC",
    "country",
    "lat_appx_lots_of_err",
    "long_appx_lots_of_err",
)


def raw_columns(spec: Questionnaire = BIG_FIVE) -> tuple[str, ...]:
    """The questionnaire columns of a raw submission: answers, timings, then metadata."""
    return spec.items + spec.timings + RAW_META_COLUMNS


def questionnaire_from_items(
    items: DataFrame, columns: Collection[str], scale_min: float = 1.0, scale_max: float = 5.0
) -> Questionnaire:
    """Build a spec from a definition table with one row per item.

    The table has ``item_code, trait_code, trait_name, item_no, page_position,
    reverse_keyed``. Every item is one of the ``columns`` of the raw submissions
    and is defined once; this is checked before the rows come to the driver, so
    there are never more of them than columns.
    """
    known = F.coalesce(F.col("item_code").isin(*columns), F.lit(False))
    size = items.agg(F.count(F.lit(1)).alias("rows"), F.count_if(~known).alias("unknown")).first()
    if size["unknown"]:
        raise ValueError(f"questionnaire definition has {size['unknown']} items without a column")
    if size["rows"] > len(columns):
        raise ValueError("questionnaire definition repeats items")
    rows = items.select("item_code", "trait_code", "trait_name", "item_no", "page_position", "reverse_keyed").collect()
    if not rows:
        raise ValueError("questionnaire definition is empty")
    by_trait: dict[str, list] = {}
    for r in rows:
        by_trait.setdefault(r["trait_code"], []).append(r)
    # Traits in the order of their first item's column position, as in BIG_FIVE.
    known = [t.code for t in BIG_FIVE.traits]
    order = sorted(by_trait, key=lambda c: (known.index(c) if c in known else len(known), c))
    traits = []
    for code in order:
        rs = sorted(by_trait[code], key=lambda r: r["item_no"])
        nos = [r["item_no"] for r in rs]
        if nos != list(range(1, len(rs) + 1)):
            raise ValueError(f"trait {code} items are not numbered 1..{len(rs)}")
        for r in rs:
            if r["item_code"] != f"{code}{r['item_no']}":
                raise ValueError(f"item {r['item_code']} does not match its trait and number")
        traits.append(
            Trait(code, rs[0]["trait_name"], tuple(r["item_no"] for r in rs if r["reverse_keyed"]), len(rs))
        )
    pages = tuple(r["item_code"] for r in sorted(rows, key=lambda r: r["page_position"]))
    return Questionnaire(tuple(traits), scale_min, scale_max, pages)
