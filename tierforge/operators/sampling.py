"""Exact class balancing and stratified folds.

Randomness comes from a seeded hash of the key, so samples are deterministic regardless of storage layout or
task retries. Keys must be unique integers, for which the hash has no collisions.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tierforge.functions.sql_text import sql_literals
from tierforge.operators.ordering import with_position

# Each pass of the threshold search resolves this many hash bits, counting rows in 2**bits buckets per class.
_BITS_PER_PASS = 10


def random_hash_expr(key: str, seed: int | str) -> str:
    """Return SQL for a seeded, uniformly distributed 64-bit hash of the key."""
    return f"xxhash64(bigint({seed}), bigint({key}))"


@dataclass(frozen=True)
class BalancedSample:
    """The SQL predicate that selects a balanced sample, and the class sizes before and after sampling."""

    kept: str
    before: dict[int, int]
    after: dict[int, int]


def balanced_draw(
    df: DataFrame,
    key: str,
    label: str,
    classes: Sequence[int],
    seed: int,
    ratio: int = 1,
    max_per_class: float = math.inf,
) -> BalancedSample:
    """Downsample each class without replacement to at most ``ratio`` times the smallest and ``max_per_class`` rows.

    Each class keeps the rows with the lowest hashes. Its threshold is found by counting rows in successively narrower
    hash buckets, which needs no sort or join and takes four scans of the key and label for 10^11 rows.
    """
    hash_expr = random_hash_expr(key, seed)
    hashed_df = df.selectExpr(f"{label} AS label", f"{hash_expr} AS number")

    def count_by_bucket(predicate: str, shift: int) -> list[tuple[int, int, int]]:
        buckets_df = hashed_df.filter(predicate).selectExpr(
            "label", f"shiftleft(shiftright(number, {shift}), {shift}) AS start"
        )
        return sorted(buckets_df.groupBy("label", "start").count().collect())

    shift = 64 - _BITS_PER_PASS
    bucket_counts = count_by_bucket(f"label IN ({sql_literals(classes)})", shift)
    class_sizes = Counter(dict.fromkeys(classes, 0))
    for class_id, _, n_rows in bucket_counts:
        class_sizes[class_id] += n_rows
    target_sizes = {
        class_id: min(size, ratio * min(class_sizes.values()), max_per_class)
        for class_id, size in class_sizes.items()
    }

    remaining, thresholds = dict(target_sizes), {}
    while any(remaining.values()):
        buckets_to_split = {}
        for class_id, start, n_rows in bucket_counts:
            end = start + 2**shift - 1
            if class_id in buckets_to_split or not remaining[class_id]:
                continue
            if n_rows <= remaining[class_id]:
                remaining[class_id] -= n_rows
                thresholds[class_id] = end
            else:
                buckets_to_split[class_id] = (
                    f"label = {class_id} AND number BETWEEN {start} AND {end}"
                )
        if buckets_to_split:
            if shift == 0:
                raise ValueError(
                    f"Balancing needs one row per {key}, but some {key} is repeated."
                )
            shift = max(shift - _BITS_PER_PASS, 0)
            bucket_counts = count_by_bucket(
                " OR ".join(buckets_to_split.values()), shift
            )

    sample_predicate = " OR ".join(
        f"({label}) = {class_id} AND {hash_expr} <= {end}"
        for class_id, end in thresholds.items()
    )
    return BalancedSample(
        f"({sample_predicate or 'false'})", dict(class_sizes), target_sizes
    )


def assign_stratified_folds(
    df: DataFrame, key: str, stratum_col: str, n_folds: int, seeds: Sequence[int]
) -> DataFrame:
    """Randomly split each stratum into ``n_folds`` folds whose sizes differ by at most one, once per seed.

    Returns ``repeat_no``, the key, the stratum and ``fold``. Fold numbering continues across repeats.
    """
    if n_folds < 2 or not seeds:
        raise ValueError("Cross-validation needs at least two folds and one repeat.")
    hashed_df = df.selectExpr(
        key,
        stratum_col,
        f"posexplode(array({sql_literals(seeds)})) AS (_repeat, _seed)",
    ).selectExpr(
        key, stratum_col, "_repeat", f"{random_hash_expr(key, '_seed')} AS _number"
    )
    return with_position(hashed_df, ["_repeat", stratum_col], ["_number"]).selectExpr(
        "_repeat + 1 AS repeat_no",
        key,
        stratum_col,
        f"int(_repeat * {n_folds} + (position - 1) % {n_folds} + 1) AS fold",
    )
