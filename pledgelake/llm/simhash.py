"""SimHash fingerprints (Charikar, 2002) and near-duplicate search (Manku et al., 2007)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    collect_list,
    expr,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from pledgelake.operators.joins import lookup
from pledgelake.operators.lineage import materialize

FINGERPRINT_BITS = 64

# Two vote counters are packed into each long, one per half. A text's total term weight is at most
# its character count, so neither counter can overflow.
_HALF_BITS = 32


def compute_fingerprints(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` and the 64-bit SimHash `fingerprint` of each row's full `text`.

    Terms are lowercased words delimited by whitespace and ASCII punctuation. Each term casts a
    weighted vote for the set bits of its hash and against the unset bits. The weight is the term's
    length, which down-weights stop words, times the bit length of its term frequency. Ties resolve
    to 0, so a null text or one without words has fingerprint 0. Duplicate rows are preserved.

    Votes are aggregated map-side, so only their totals are shuffled. The words of a single text
    must fit in task memory. Empty input returns no rows.
    """
    words = regexp_extract_all(lower("text"), lit(r"[^\s\p{Punct}]+"), 0)
    # In the sorted array, a term occurs at least n times if it also appears n - 1 positions later.
    bit_length_cases = " ".join(
        f"WHEN NOT get(words, place + {(1 << num_bits) - 1}) <=> word THEN {num_bits}"
        for num_bits in range(1, 31)
    )
    terms = (
        docs.select(
            struct(*keep_cols).alias("row"), xxhash64("text"), sort_array(words)
        )
        .toDF("row", "content", "words")
        .selectExpr("*", "posexplode_outer(words) AS (place, word)")
        .where("word IS NULL OR NOT get(words, place - 1) <=> word")
        .withColumn("hash", xxhash64("word"))
        .withColumn(
            "weight",
            expr(f"bigint(coalesce(length(word) * CASE {bit_length_cases} END, 0))"),
        )
    )
    bit_pair_mask = 1 << _HALF_BITS | 1
    packed_vote_sums = (
        f"sum((shiftright(hash, {bit}) & {bit_pair_mask}) * weight)"
        for bit in range(_HALF_BITS)
    )
    votes = terms.groupBy("row", "content").agg(
        expr(f"array({', '.join(packed_vote_sums)}) AS in_favour"),
        expr("sum(weight) AS total"),
        expr("count_if(coalesce(place, 0) = 0) AS repeats"),
    )
    bit_votes_sql = f"shiftright(in_favour[bit % {_HALF_BITS}], bit - bit % {_HALF_BITS}) % {1 << _HALF_BITS}"
    fingerprint_sql = f"""aggregate(sequence({FINGERPRINT_BITS - 1}, 0), 0L,
        (bits, bit) -> shiftleft(bits, 1) + int(2 * ({bit_votes_sql}) > total))"""
    return (
        votes.withColumn("fingerprint", expr(fingerprint_sql))
        .withColumn("repeats", expr("explode(sequence(1, repeats))"))
        .select("row.*", "fingerprint")
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def build_table_masks(radius: int, blocks: int) -> list[int]:
    """Return one bitmask per hash table, selecting the `blocks - radius` blocks that form its key.

    `radius` differing bits affect at most that many blocks, so at least one key still matches.
    """
    if not 0 <= radius < blocks <= FINGERPRINT_BITS:
        raise ValueError(
            f"need 0 <= radius < blocks <= {FINGERPRINT_BITS}, got {radius} and {blocks}"
        )
    boundaries = [FINGERPRINT_BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    table_masks = map(sum, combinations(block_masks, blocks - radius))
    return [
        mask - (mask >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)
        for mask in table_masks
    ]


def find_hamming_neighbours(
    df: DataFrame, radius: int = 3, *, blocks: int = 6, tile_size: int = 1024
) -> DataFrame:
    """For each distinct `fingerprint`, find all others within Hamming distance `radius`.

    A fingerprint's `neighbours` may be split across several rows, with each neighbour in exactly
    one of them. Nulls and fingerprints without neighbours are omitted. Identical fingerprints are
    deduplicated first.

    Each hash table is keyed and partitioned by a different combination of blocks. Skewed buckets
    are split into tiles of about `tile_size`, and tile pairs are distributed across the cluster.
    Choose `blocks` so that a key has about log2(number of fingerprints) bits: the defaults give 20
    tables with 32-bit keys, and 8 blocks give 56 tables with 40-bit keys.
    """
    masks_sql = (
        f"array({', '.join(f'{mask}L' for mask in build_table_masks(radius, blocks))})"
    )
    bucket_cols = ["mask", "key"]
    entries = (
        df.select("fingerprint")
        .dropna()
        .distinct()
        .selectExpr("fingerprint", f"explode({masks_sql}) AS mask")
        .selectExpr("*", "fingerprint & mask AS key")
    )
    candidate_buckets = (
        entries.groupBy(*bucket_cols)
        .count()
        .where("count > 1")
        .selectExpr(*bucket_cols, f"ceil(count / {tile_size:d}) AS tiles")
    )
    tiles = materialize(
        lookup(entries, candidate_buckets, bucket_cols)
        .groupBy(
            *bucket_cols, "tiles", expr("pmod(xxhash64(fingerprint), tiles) AS tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    explode_tiles_sql = "explode(sequence(0, tiles - 1)) AS tile"
    probes = tiles.selectExpr(*bucket_cols, "members AS probes", explode_tiles_sql)
    # To avoid duplicates, emit each pair only from the first table in which it collides.
    is_neighbour_sql = f"""bit_count(probe ^ member) BETWEEN 1 AND {radius:d}
        AND filter({masks_sql}, each -> (probe ^ member) & each = 0)[0] = mask"""
    neighbour_lists_sql = f"""transform(probes, probe ->
        struct(probe AS fingerprint, filter(members, member -> {is_neighbour_sql}) AS neighbours))"""
    return probes.join(tiles, [*bucket_cols, "tile"]).selectExpr(
        f"inline(filter({neighbour_lists_sql}, found -> size(found.neighbours) > 0))"
    )
