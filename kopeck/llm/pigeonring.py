"""Find all pairs of 64-bit fingerprints within a Hamming distance using the pigeonring principle.

Split the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``t`` bits, some segment starts a
chain in which, for every ``l``, the first ``l`` segments differ in at most ``l * t / m`` bits (Qin and Xiao,
"Pigeonring", 2018). These thresholds allow few combinations of differing segments. Each defines a probe whose other
segments must match exactly, giving a 38-bit join key at ``t = 2``, versus 21 bits with the pigeonhole principle.
"""

from itertools import accumulate, combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kopeck.functions.columns import all_of
from kopeck.operators.joins import lookup_join, skew_join
from kopeck.scratch import stage, workspace

FINGERPRINT_BITS = 64
MAX_BUCKET_SIZE = 1024


class Probe(NamedTuple):
    """A mask of the bits that must match, and a (mask, maximum distance) pair for each prefix of the chain."""

    key_bits: int
    prefixes: tuple[tuple[int, int], ...]


def build_probes(max_distance: int) -> list[Probe]:
    """Build probes such that any two fingerprints within ``max_distance`` match at least one."""
    if not 0 <= max_distance <= FINGERPRINT_BITS - 3:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 3}")
    num_segments = max_distance + 3
    segment_masks = [
        (1 << FINGERPRINT_BITS * (i + 1) // num_segments)
        - (1 << FINGERPRINT_BITS * i // num_segments)
        for i in range(num_segments)
    ]
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments)
    ]
    probes = []
    for start in range(num_segments):
        chain = [
            segment_masks[(start + offset) % num_segments]
            for offset in range(num_segments - 1)
        ]
        for mismatches in combinations(range(len(chain)), thresholds[-1]):
            if all(
                thresholds[offset] > prior_mismatches
                for prior_mismatches, offset in enumerate(mismatches)
            ):
                key_bits = sum(
                    mask
                    for offset, mask in enumerate(chain)
                    if offset not in mismatches
                )
                probes.append(
                    Probe(key_bits, tuple(zip(accumulate(chain), thresholds)))
                )
    return probes


def find_hamming_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each pair ``low`` < ``high`` of distinct ``fingerprint`` values within ``max_distance``.

    Buckets larger than ``max_bucket_size`` are split so that their cost is linear rather than quadratic in their
    size. Splitting does not drop any matches.
    """
    probes = build_probes(max_distance)
    join_keys = F.array(
        *[
            F.col("fingerprint").bitwiseAND(_signed_long_literal(probe.key_bits))
            for probe in probes
        ]
    )
    keyed_df = fingerprints_df.select(
        "fingerprint", F.posexplode(join_keys).alias("probe", "key")
    )
    with workspace(fingerprints_df.sparkSession, "pigeonring") as materialize:
        bucket_sizes_df = materialize(
            keyed_df.groupBy("probe", "key")
            .agg(F.count("*").alias("size"))
            .where("size > 1")
        )
        candidates_df = materialize(
            _split_large_buckets(
                lookup_join(keyed_df, bucket_sizes_df, ["probe", "key"], "inner"),
                probes,
                max_distance,
                max_bucket_size,
            )
        )
        join_sides = [
            candidates_df.withColumnRenamed("fingerprint", name)
            for name in ("low", "high")
        ]
        diff_bits = F.col("low").bitwiseXOR(F.col("high"))
        # To avoid duplicates, emit each pair only from the first probe it matches.
        first_matching_probe = F.coalesce(
            *[
                F.when(_matches_probe(probe, diff_bits), i)
                for i, probe in enumerate(probes)
            ]
        )
        links_df = skew_join(*join_sides, ["probe", "key"]).where(
            (F.col("low") < F.col("high"))
            & (first_matching_probe == F.col("probe"))
            & (F.bit_count(diff_bits) <= max_distance)
        )
        return stage(links_df.select("low", "high").distinct(), "links")


def _matches_probe(probe: Probe, diff_bits: Column) -> Column:
    constraints = [(probe.key_bits, 0), *probe.prefixes]
    return all_of(
        F.bit_count(diff_bits.bitwiseAND(_signed_long_literal(mask))) <= threshold
        for mask, threshold in constraints
    )


def _split_large_buckets(
    bucketed_df: DataFrame, probes: list[Probe], max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Re-key each fingerprint in an oversized bucket by every value within ``ceil(max_distance / 2)`` bits of it.

    Any matching pair shares a key at its midpoint, and the number of fingerprints per key is bounded.
    """
    is_oversized = F.col("size") > max_bucket_size
    key_bits = F.array(*[_signed_long_literal(probe.key_bits) for probe in probes])[
        F.col("probe")
    ]
    bit_masks = F.array(
        _signed_long_literal(0),
        *[_signed_long_literal(1 << bit) for bit in range(FINGERPRINT_BITS)],
    )
    flip_masks = F.filter(bit_masks, lambda mask: mask.bitwiseAND(key_bits) == 0)
    neighbors = F.array("fingerprint")
    for _ in range((max_distance + 1) // 2):
        flipped = F.transform(
            neighbors,
            lambda value: F.transform(flip_masks, lambda mask: value.bitwiseXOR(mask)),
        )
        neighbors = F.array_distinct(F.flatten(flipped))
    join_keys = F.when(is_oversized, neighbors).otherwise(F.array("key"))
    return bucketed_df.select("probe", F.explode(join_keys).alias("key"), "fingerprint")


def _signed_long_literal(bits: int) -> Column:
    """Return a signed 64-bit literal with the given bit pattern."""
    return F.lit(bits - (bits >> FINGERPRINT_BITS - 1 << FINGERPRINT_BITS)).cast("long")
