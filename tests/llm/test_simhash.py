import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import get_query_plan, table_to_tuples
from tierforge.llm import simhash
from tierforge.llm.components import connected_components
from tierforge.session import create_local_df


def signed(value):
    return value - (value >> 63 << 64)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3]
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def brute_force_components(ids, fingerprints, distance):
    fingerprints = np.array(fingerprints).view(np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= distance
    while not np.array_equal(
        labels, labels := np.where(adjacency, labels, 2**63 - 1).min(axis=1)
    ):
        pass
    return labels.tolist()


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "Two WORDS",
        "two\nwords",
        "ÉA b c",
        "éa b c",
        "go " * 40_000,
    ]
    for _ in range(10):
        article = generate_text(rng, 600)
        texts += [
            article,
            article.upper(),
            *[f"{article} {generate_text(rng, n_words)}" for n_words in (1, 3, 9)],
        ]
    return list(zip(rng.sample(range(-99, 99), len(texts)), texts))


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows = [*corpus, corpus[-1], (None, corpus[-1][1])]
    fingerprints = [fingerprint(text) for _, text in rows]
    groups = brute_force_components(
        [2**63 - 1 if key is None else key for key, _ in rows], fingerprints, 3
    )
    actual = table_to_tuples(
        simhash.near_duplicate_groups(with_clashing_columns(documents(spark, rows)))
    )
    assert Counter(actual) == Counter(
        zip([key for key, _ in rows], fingerprints, groups)
    )
    assert len(set(groups)) < len(set(fingerprints))


def test_drop_near_duplicates_keeps_one_document_per_group(spark, corpus):
    groups = brute_force_components(
        [key for key, _ in corpus], [fingerprint(text) for _, text in corpus], 3
    )
    deduplicated = simhash.drop_near_duplicates(
        with_clashing_columns(documents(spark, corpus * 2))
    ).collect()
    assert sorted(row[:2] for row in deduplicated) == sorted(
        row for row in corpus if row[0] in groups
    ) and clashing_columns_preserved(deduplicated)


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    row = (
        spark.range(1)
        .select(simhash.fingerprint(F.lit("Ab  ç")), F.xxhash64(F.lit("ab ç")))
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize(("distance", "tile_size"), [(3, 16), (6, 1024)])
def test_components_match_brute_force_at_threshold_and_with_skewed_anchors(
    spark, distance, tile_size
):
    rng, fingerprints = random.Random(2), []
    for n_flipped in [distance, distance + 1] * 150:
        value = rng.getrandbits(64)
        fingerprints += [
            value,
            value ^ sum(1 << bit for bit in rng.sample(range(64), n_flipped)),
        ]
    fingerprints = list(
        map(
            signed,
            fingerprints
            + [fingerprints[0] ^ rng.getrandbits(18) << 40 for _ in range(150)],
        )
    )
    fingerprints_df = create_local_df(
        spark, enumerate(fingerprints), "id long, fingerprint long"
    )
    actual = sorted(
        table_to_tuples(
            simhash.fingerprint_components(fingerprints_df, distance, tile_size)
        )
    )
    assert [row[2] for row in actual] == brute_force_components(
        range(len(fingerprints)), fingerprints, distance
    )


@pytest.mark.parametrize("width", [4, 7, 10])
def test_covering_code_flips_reach_every_anchor_within_two_bits(width):
    parity_checks, flips = simhash.build_covering_code(width)
    syndromes = sum(
        np.bitwise_count(np.arange(2**width) & mask) % 2 << bit
        for bit, mask in enumerate(parity_checks)
    )
    anchors = [value for value, syndrome in enumerate(syndromes) if not syndrome]
    for value, syndrome in enumerate(syndromes):
        assert flips[syndrome][0].bit_count() <= 1
        assert sorted(value ^ flip for flip in flips[syndrome]) == [
            a for a in anchors if (a ^ value).bit_count() <= 2
        ]


def test_chain_and_star_graphs_each_form_one_component(spark):
    chain = random.Random(3).sample(range(24), 24)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (999, leaf) for leaf in range(100, 400)
    ]
    actual = sorted(
        table_to_tuples(
            connected_components(
                create_local_df(spark, edges, "node long, parent long")
            )
        )
    )
    assert actual == [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in [*range(101, 400), 999]
    ]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []


def test_components_join_to_fingerprints_without_unbounded_broadcast(
    spark, monkeypatch
):
    plans, original_stored = [], simhash.stored
    monkeypatch.setattr(
        simhash,
        "stored",
        lambda df: plans.append(get_query_plan(df)) or original_stored(df),
    )
    fingerprints_df = create_local_df(
        spark, [(1, 0), (2, 7), (3, -1)], "id long, fingerprint long"
    )
    assert sorted(table_to_tuples(simhash.fingerprint_components(fingerprints_df))) == [
        (1, 0, 1),
        (2, 7, 1),
        (3, -1, 3),
    ]
    assert plans and not any("Broadcast" in plan for plan in plans)
