"""The validity rules of a raw submission, as Boolean column expressions.

Each rule is a plain conjunction of comparisons: it compiles into the
generated code of the scan's stage and reaches Parquet and JDBC scans as
pushed filters. (A single ``forall`` over an answer array would plan faster
but is evaluated without generated code for every row, which costs more than
planning once the input is large.)

``*_ok`` expressions are three-valued like SQL: NULL input gives NULL, which a
``filter`` drops. ``rule_flags`` fold NULL to "fails" and never return NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from traitlake.spec import BIG_FIVE, Questionnaire

MIN_TEST_SECONDS = 60.0
MAX_TEST_SECONDS = 3600.0


def items_ok(spec: Questionnaire = BIG_FIVE) -> Column:
    """All answers within the scale, bounds inclusive; a NULL, 0 or NaN answer fails."""
    return reduce(and_, [F.col(c).between(spec.scale_min, spec.scale_max) for c in spec.items])


def duration_ok(lo: float = MIN_TEST_SECONDS, hi: float = MAX_TEST_SECONDS, col: str = "testelapse") -> Column:
    """Neither too fast nor abandoned: time on the question page within [lo, hi]."""
    return F.col(col).between(lo, hi)


def country_ok(col: str = "country") -> Column:
    """A country is present: not NULL and not empty once trailing spaces are removed."""
    return F.col(col).isNotNull() & (F.rtrim(F.col(col)) != F.lit(""))


def single_ip_ok(col: str = "IPC") -> Column:
    """Only submissions from an address with one record; NULL and 0 fail too."""
    return F.col(col) == F.lit(1)


def others_ok(spec: Questionnaire = BIG_FIVE) -> Column:
    """Every rule except the single-address rule."""
    return items_ok(spec) & duration_ok() & country_ok()


def valid(spec: Questionnaire = BIG_FIVE) -> Column:
    """The cleaning rule: all four checks pass."""
    return items_ok(spec) & duration_ok() & country_ok() & single_ip_ok()


def fails(rule: Column) -> Column:
    """True when a rule is false or unknown."""
    return ~F.coalesce(rule, F.lit(False))


def passes(rule: Column) -> Column:
    """True only when a rule is true."""
    return F.coalesce(rule, F.lit(False))


def rule_flags(spec: Questionnaire = BIG_FIVE) -> list[Column]:
    """``bad_items, bad_duration, bad_country, bad_ipc`` flags, never NULL."""
    return [
        fails(items_ok(spec)).alias("bad_items"),
        fails(duration_ok()).alias("bad_duration"),
        fails(country_ok()).alias("bad_country"),
        fails(single_ip_ok()).alias("bad_ipc"),
    ]
