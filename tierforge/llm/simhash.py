"""Near-duplicate detection with SimHash, using the anchor points of a covering code to generate candidate pairs.

If fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` parts, some part differs in at most one
bit. Each part's space is covered by a Hamming code whose codewords are the anchors: every value has a *home* anchor
within the covering radius of 1. A fingerprint is replicated to every anchor within two bits (radius plus threshold),
so it reaches the home anchor of every near match. The default distance gives 2^27 anchors per half, which keeps
random collisions rare among billions of documents, at a replication factor of 17 per half.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat
from operator import add, xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tierforge.llm.batches import slice_by_weight, concat_ranges, rebatch_by_group
from tierforge.llm.components import connected_components
from tierforge.llm.frames import (
    MAX_ID,
    null_safe_id,
    pack_columns,
    stored,
    unpack_columns,
    to_utf8_bytes,
    with_group_aggregates,
)
from tierforge.operators.lookup import lookup_join

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**20


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint(text: str | Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in more than half of the shingles' XXH64 hashes.

    Repeated shingles count every time, and only A to Z are lower-cased. A text shorter than ``shingle_words`` is a
    single shingle. A null text, or one without words, has fingerprint 0.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(value.as_py(), shingle_words)
                    for value in texts
                ),
                np.int64,
            )
        )

    return compute_fingerprints(to_utf8_bytes(text))


def build_covering_code(width: int) -> tuple[list[int], list[list[int]]]:
    """Build a code of covering radius 1.

    Returns its parity checks and, for each syndrome, the flips of up to two bits that zero it, all as bit masks. A
    syndrome's first flip gives the home anchor. Bits beyond the longest Hamming code that fits are not checked.
    """
    n_checks = (width + 1).bit_length() - 1
    syndromes = [bit + 1 if bit + 1 < 2**n_checks else 0 for bit in range(width)]
    flips = [[] for _ in range(2**n_checks)]
    for n_flipped in range(3):
        for bits in combinations(range(width), n_flipped):
            flips[reduce(xor, [syndromes[bit] for bit in bits], 0)].append(
                sum(1 << bit for bit in bits)
            )
    checks = [
        sum(1 << bit for bit in range(width) if syndromes[bit] >> check & 1)
        for check in range(n_checks)
    ]
    return checks, flips


def _replicate_to_anchors(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each fingerprint to every anchor near one of its parts, flagging the ``home`` anchors."""
    n_parts = max_distance // 2 + 1
    width = min(63, 64 // n_parts)
    checks, flips = build_covering_code(width)
    parts = [
        F.shiftrightunsigned("fingerprint", part * width).bitwiseAND(2**width - 1)
        for part in range(n_parts)
    ]
    parities = [
        F.bit_count(F.col("value").bitwiseAND(mask)) % 2 * 2**check
        for check, mask in enumerate(checks)
    ]
    anchor_flips = F.from_json(F.lit(str(flips)), "array<array<long>>")[
        reduce(add, parities)
    ]
    return (
        nodes.select("*", F.posexplode(F.array(*parts)).alias("part", "value"))
        .select("*", F.posexplode(anchor_flips).alias("place", "flip"))
        .selectExpr(
            *nodes.columns,
            f"shiftleft(bigint(part), {width}) | (value ^ flip) AS anchor",
            "place = 0 AS home",
        )
    )


def _split_into_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split each anchor's cross join of home rows (``hosts``) and all rows (``guests``) into tiles of bounded size."""
    with_counts = with_group_aggregates(
        replicas,
        "anchor",
        "node",
        F.sum,
        hosts=F.col("home").cast("int"),
        guests=F.lit(1),
    )
    return (
        with_counts.filter("hosts > 0 AND guests > 1")
        .selectExpr(
            "*",
            f"ceil(hosts / {tile_size}) AS n_rows",
            f"ceil(guests / {tile_size}) AS n_columns",
        )
        .withColumn(
            "host", F.expr("explode(if(home, array(true, false), array(false)))")
        )
        .withColumn(
            "other", F.expr("explode(sequence(0, if(host, n_columns, n_rows) - 1))")
        )
        .withColumn(
            "own", F.expr("pmod(xxhash64(fingerprint), if(host, n_rows, n_columns))")
        )
        .withColumn(
            "tile",
            F.expr("xxhash64(anchor, if(host, own, other), if(host, other, own))"),
        )
        .select("tile", "host", "fingerprint", "node")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each ``left``/``right`` pair. ``roots`` maps each element to the smallest in its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's ``host`` rows with its probe rows, and yield a spanning forest instead of every edge."""
    for batch in rebatch_by_group(batches, "tile", 2**21):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        is_host = np.asarray(batch["host"])
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        host_rows = np.flatnonzero(is_host)
        probe_rows = np.flatnonzero(~is_host)
        probe_starts = np.searchsorted(tiles[probe_rows], tiles[host_rows])
        n_probes = (
            np.searchsorted(tiles[probe_rows], tiles[host_rows], "right") - probe_starts
        )
        roots = np.arange(len(nodes))
        for chunk in slice_by_weight(n_probes, _COMPARISONS_PER_BATCH):
            left = np.repeat(host_rows[chunk], n_probes[chunk])
            right = probe_rows[concat_ranges(probe_starts[chunk], n_probes[chunk])]
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = _union_sets(
                roots, node_indices[left[is_match]], node_indices[right[is_match]]
            )
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
        )


def fingerprint_components(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Add ``component``, the smallest id in each row's connected component. Needs non-null ``id``, ``fingerprint``."""
    if not 0 <= max_distance < 32:
        raise ValueError("The distance must be from 0 to 31 bits.")
    # Collapse equal fingerprints into one node, so a group of duplicates costs no more than a single document.
    nodes = stored(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("node"), F.count("*").alias("count")
        )
    )
    edges = (
        _split_into_tiles(
            _replicate_to_anchors(nodes.drop("count"), max_distance), tile_size
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            partial(_link_tiles, max_distance=max_distance), "node long, parent long"
        )
    )
    with_parents = nodes.join(connected_components(edges).hint("merge"), "node", "left")
    components = stored(
        with_parents.selectExpr(
            "fingerprint", "count", "coalesce(parent, node) AS component"
        )
    )
    return lookup_join(
        fingerprints, components, ["fingerprint"], "count", read_twice=True
    )


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int, key: str, text: str
) -> DataFrame:
    key_columns = null_safe_id(key).alias("id"), F.xxhash64(text).alias("variant")
    fingerprints = stored(
        docs.select(*key_columns, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    return fingerprint_components(fingerprints, max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``fingerprint`` and ``component_id``.

    Fingerprints match if they differ in at most ``max_distance`` bits, and no match is missed. A component is labelled
    with its smallest id. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate input rows
    are preserved. A null id sorts last, so it labels a component only if that component has no other id.
    """
    return _group_by_fingerprint(docs, shingle_words, max_distance, key, text).select(
        F.nullif("id", F.lit(MAX_ID)).alias(key),
        "fingerprint",
        F.nullif("component", F.lit(MAX_ID)).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the document with the smallest id in each of the :func:`near_duplicate_groups`, without duplicate rows."""
    canonical_keys = (
        _group_by_fingerprint(docs, shingle_words, max_distance, key, text)
        .filter("id = component")
        .select("id", "variant")
    )
    distinct_docs = pack_columns(
        docs, id=null_safe_id(key), variant=F.xxhash64(text)
    ).dropDuplicates(canonical_keys.columns)
    return unpack_columns(
        distinct_docs.join(canonical_keys.distinct(), canonical_keys.columns)
    )
