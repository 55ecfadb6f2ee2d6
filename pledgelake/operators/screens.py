"""Prefilter a large table to a batch's keys before shuffling it.

Spark broadcasts a batch only if it knows in advance that the batch is small. Otherwise a join
shuffles the whole table, however few of its rows match. The prefilter is a plain predicate on the
typed key columns, so it is pushed down to the scan. Its min/max bounds let Parquet skip files and
row groups, and its Bloom filter drops nearly all other non-matching rows. The exact join that
follows removes the false positives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    col,
    expr,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from pledgelake.operators.joins import semi_join

# Each key sets three bits of one 64-bit word. Four keys per word gives a 1% false positive rate.
_BIT_SHIFTS = (46, 52, 58)
_KEYS_PER_WORD = 4

# The filter is sent to every task, so it is capped at 32 MB. More keys raise the false positive
# rate, and at `_SATURATION_LIMIT` keys per word it isn't worth building.
MAX_WORDS = 1 << 22
_SATURATION_LIMIT = 32

_WORDS_PER_RUN = 4096


class KeyBloomFilter:
    """Matches every row with one of `keys` (duplicates allowed), plus a few false positives."""

    def __init__(self, keys: DataFrame):
        self._keys = keys.dropna()

    def __call__(
        self, rows: DataFrame, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the rows whose `columns` (by default, the key columns) may match a key."""
        return apply_bloom_filters(rows, [(self, columns or self._keys.columns)])

    def may_hold(self, *values: Column) -> Column:
        """Return a non-null predicate: true if the values match a key, otherwise usually false."""
        fields, (count, *key_bounds) = self._keys.schema.fields, self._extent
        values = [
            value.try_cast(key.dataType)
            for value, key in zip(values, fields, strict=True)
        ]
        predicates = [
            value.between(
                *(lit(bound).cast("string").cast(key.dataType) for bound in bounds)
            )
            for value, key, bounds in zip(values, fields, key_bounds, strict=True)
            if isinstance(key.dataType, AtomicType)
        ]
        if self.has_filter:
            word_index, mask = self._place(values)
            predicates.append(
                bitwise_not(get(self._filter, word_index)).bitwiseAND(mask) == 0
            )
        not_null_checks = [value.isNotNull() for value in values]
        return reduce(operator.and_, not_null_checks + predicates, lit(count > 0))

    @property
    def has_filter(self) -> bool:
        """Whether the key count is non-zero and low enough not to saturate the Bloom filter."""
        return 0 < self._extent[0] < _SATURATION_LIMIT * MAX_WORDS

    @cached_property
    def _extent(self) -> Row:
        """The key count and each column's min/max, as bytes to avoid time zone or codec changes."""
        key_bounds = (array(F.min(name), F.max(name)) for name in self._keys.columns)
        as_bytes = (
            bounds.cast("array<string>").cast("array<binary>") for bounds in key_bounds
        )
        return self._keys.agg(F.count("*"), *as_bytes).first()

    @property
    def _words(self) -> int:
        return min(self._extent[0] // _KEYS_PER_WORD + 1, MAX_WORDS)

    @cached_property
    def _filter(self) -> Column:
        """The bitset as an array of words, sorted in chunks so that no task sorts them all."""
        zero_words = self._keys.sparkSession.range(self._words).selectExpr(
            "int(id)", "0L"
        )
        return (
            self._keys.select(*self._place(self._keys.columns))
            .union(zero_words)
            .toDF("word", "bits")
            .groupBy("word")
            .agg(expr("bit_or(bits) AS bits"))
            .groupBy(expr(f"word DIV {_WORDS_PER_RUN} AS run"))
            .agg(expr("sort_array(collect_list(struct(word, bits))).bits AS words"))
            .selectExpr("flatten(sort_array(collect_list(struct(run, words))).words)")
            .scalar()
        )

    def _place(self, values: Sequence[Column | str]) -> tuple[Column, Column]:
        hashed = xxhash64(*values)
        one = lit(1).cast("long")
        offsets = (
            shiftright(hashed, shift).bitwiseAND(63).cast("int")
            for shift in _BIT_SHIFTS
        )
        masks = (call_function("shiftleft", one, offset) for offset in offsets)
        return pmod(hashed, self._words).cast("int"), reduce(
            lambda a, b: a.bitwiseOR(b), masks
        )


def apply_bloom_filters(
    rows: DataFrame, filters: Iterable[tuple[KeyBloomFilter, Sequence[str]]]
) -> DataFrame:
    """Return the rows that pass any of the Bloom filters, each applied to its paired columns.

    A table small enough to broadcast is returned as is: it isn't worth the extra scans of the keys.
    """
    if not exceeds_broadcast_threshold(rows):
        return rows
    predicates = (
        bloom_filter.may_hold(*map(col, columns)) for bloom_filter, columns in filters
    )
    return rows.where(reduce(operator.or_, predicates))


def bloom_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter the large side of a join to the rows that match `keys`, plus false positives."""
    return KeyBloomFilter(keys)(rows)


def narrowed(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on `keys` after a Bloom prefilter, so the shuffle scales with the key count."""
    return semi_join(bloom_prefilter(rows, keys), keys)


def adaptive_prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply `bloom_prefilter` only if the materialized `keys` are too large to broadcast."""
    return bloom_prefilter(rows, keys) if exceeds_broadcast_threshold(keys) else rows


def adaptive_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on materialized `keys`, prefiltering only if they are too large to broadcast."""
    return semi_join(adaptive_prefilter(rows, keys), keys)


def adaptive_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join on `keys`, with a shuffle that scales with the key count.

    If the keys are too large to broadcast, a second scan selects the rows that the Bloom filter
    rejects. Those rows can't match, so they bypass the join.
    """
    bloom_filter = KeyBloomFilter(keys)
    columns = keys.columns
    if not (exceeds_broadcast_threshold(keys) and bloom_filter.has_filter):
        return rows.join(keys, columns, "left_anti")
    may_match = bloom_filter.may_hold(*map(col, columns))
    return (
        rows.where(may_match)
        .join(keys, columns, "left_anti")
        .unionByName(rows.where(~may_match))
    )


def exceeds_broadcast_threshold(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for `rows` exceeds the broadcast join threshold."""
    estimate = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) > max(
        rows.sparkSession._jconf.autoBroadcastJoinThreshold(), 0
    )
