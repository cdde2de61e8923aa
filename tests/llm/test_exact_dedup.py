"""Test suffix-array and FM-index deduplication against brute-force reference implementations."""

import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix
from string import ascii_lowercase

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import table_to_tuples
from tierforge.llm import queries, windows
from tierforge.llm.fm_index import FMIndex, WaveletTree
from tierforge.llm.substring_dedup import remove_copied_words
from tierforge.llm.suffix_dedup import _is_passage, remove_repeated_bytes, sort_suffixes


def repeated_window_mask(tokens, window_size, is_repeat):
    mask = np.zeros(len(tokens), bool)
    for start in range(len(tokens) - window_size + 1):
        if is_repeat(tokens[start : start + window_size]):
            mask[start : start + window_size] = True
    return mask


def runs(mask):
    index_groups = (
        list(group)
        for flag, group in groupby(range(len(mask)), mask.__getitem__)
        if flag
    )
    return [(group[0], group[-1] + 1) for group in index_groups]


def find_repeated_bytes(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[start : start + window_size])
        for text in texts
        for start in range(len(text) - window_size + 1)
    )
    for text in texts:
        mask = repeated_window_mask(
            text, window_size, lambda window: counts[hash(window)] > 1
        )
        yield runs(mask), np.frombuffer(text, np.uint8)[~mask].tobytes()


def copied_words(rows, window_size):
    rows = [
        (2**63 if doc_id is None else doc_id, tuple((text or "").encode().split()))
        for doc_id, text in rows
    ]
    first_doc_ids = {}
    for doc_id, words in sorted(rows):
        for start in range(len(words) - window_size + 1):
            first_doc_ids.setdefault(words[start : start + window_size], doc_id)
    for doc_id, words in rows:
        mask = repeated_window_mask(
            words, window_size, lambda window: first_doc_ids[window] < doc_id
        )
        yield runs(mask), [word for word, flag in zip(words, mask) if not flag]


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows covering the deduplication edge cases.

    Includes exact and near duplicates, passages at the byte and word thresholds, periodic and very long
    texts, and one passage shared by 150 texts.
    """
    rng = random.Random(1)
    article = generate_text(rng, 300, "cc")
    shared_passage = generate_text(rng, 90)
    source_text = generate_text(rng, 400)
    words = source_text.split()
    texts = [
        *EDGE_CASE_TEXTS,
        article,
        article,
        article.replace(" ", "\n \t"),
        article[:700] + "Ø" + article[701:],
    ]
    texts += [
        source_text,
        *[f"<{source_text[:n]}>" for n in (399, 400)],
        f"[{source_text[900:1301]}]",
    ]
    texts += [
        " ".join(["first", *words[start : start + n], "last"])
        for start, n in ((250, 12), (280, 13), (310, 14))
    ]
    texts += [
        "a" * 400,
        "b" * 401,
        "ab " * 30_000,
        "ab " * 13,
        (generate_text(rng, 80) + " ") * 2,
    ]
    texts += [generate_text(rng, 40_000) + shared_passage]
    texts += [
        f"{generate_text(rng, rng.randint(0, 30))} {shared_passage} {generate_text(rng, rng.randint(0, 30))}"
        for _ in range(150)
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    duplicate_row = (2**62, generate_text(rng, 100))
    return [
        *zip(doc_ids, texts),
        duplicate_row,
        duplicate_row,
        (2**62, source_text[1500:]),
        (None, article[500:]),
        (None, generate_text(rng, 100)),
    ]


@pytest.fixture
def passes(monkeypatch):
    """Record the ``reach`` of each search pass that runs."""
    reaches = []
    original_search = windows._search_pass
    monkeypatch.setattr(
        windows,
        "_search_pass",
        lambda *args: reaches.append(args[2].reach) or original_search(*args),
    )
    return reaches


def test_repeated_bytes_match_brute_force_with_skewed_anchors(spark, corpus, passes):
    rows = remove_repeated_bytes(
        with_clashing_columns(documents(spark, corpus)), lane_documents=16
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        corpus
    ) and clashing_columns_preserved(rows)
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        find_repeated_bytes([row.text for row in rows], 400)
    )
    assert all(row.kept_text == (row.text or "") for row in rows if not row.removed)
    assert passes[:3] == [300, 16, 1]


def test_copied_words_match_brute_force_with_skewed_anchors(spark, corpus, passes):
    rows = remove_copied_words(
        with_clashing_columns(documents(spark, corpus)), lane_documents=16
    ).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        corpus
    ) and clashing_columns_preserved(rows)
    expected = list(copied_words([row[:2] for row in rows], 13))
    assert [(row.removed, row.kept_text.encode().split()) for row in rows] == expected
    assert all(row.kept_text == (row.text or "") for row in rows if not row.removed)
    assert passes[:2] == [9, 1]


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so every group reaches Python in multiple batches, as large groups do."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "500")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")


def test_dedup_matches_brute_force_on_two_symbol_alphabet(
    spark, tiny_batches, monkeypatch
):
    monkeypatch.setattr(windows, "_BLOCK_BYTES", 300)
    rng = random.Random(2)
    corpus = [
        (doc_id, " ".join(rng.choices("éè", k=rng.randint(0, 40))))
        for doc_id in range(60)
    ]
    rows = remove_repeated_bytes(documents(spark, corpus), 33).collect()
    assert [(row.removed, row.kept_bytes) for row in rows] == list(
        find_repeated_bytes([row.text for row in rows], 33)
    )
    assert all(set(row.kept_text) <= set("éè ") for row in rows)
    rows = remove_copied_words(documents(spark, corpus), 9).collect()
    assert [row.removed for row in rows] == [
        spans for spans, _ in copied_words([row[:2] for row in rows], 9)
    ]


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_copied_words])
def test_empty_table_and_null_text(spark, remove):
    assert remove(documents(spark, [])).collect() == []
    assert table_to_tuples(
        remove(documents(spark, [(1, None)])).select("removed", "kept_text")
    ) == [([], "")]


def test_byte_counts_and_digests_on_full_table(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    doc_ids, texts = zip(
        *table_to_tuples(
            queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
        )
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (spans, kept_bytes) in zip(
            doc_ids, texts, find_repeated_bytes(texts, 400)
        )
    ]
    expected = [
        (
            *row,
            sum(
                end - start
                for start, end in spans
                if _is_passage(text.encode(), start, end)
            ),
        )
        for row, text, (spans, _) in zip(
            expected, texts, find_repeated_bytes(texts, 101)
        )
    ]
    assert sorted(table_to_tuples(queries.repeated_bytes(spark, sf_dir))) == sorted(
        expected
    )


def test_reports_passages_over_50_words_even_below_400_bytes(spark, tmp_path):
    rng = random.Random(5)

    # Synthetic words made of random letters.
    def random_words(n_words, n_letters):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=n_letters)) for _ in range(n_words)
        )

    passages = [
        (random_words(51, 1), 0, 101),
        (random_words(60, 5), 0, 359),
        (random_words(1, 400), 400, 400),
        (random_words(50, 6), 0, 0),
    ]
    cases = [
        (f"{left}{passage}{right}", *byte_counts)
        for passage, *byte_counts in passages
        for left, right in ("<>", "[]")
    ]
    cases += [(text, 0, 0) for text in (random_words(200, 5), *EDGE_CASE_TEXTS)]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.repeated_bytes(spark, str(tmp_path)).collect())
    assert [row.n_removed for row in rows] == [n_removed for _, n_removed, _ in cases]
    assert [row.n_passage_bytes for row in rows] == [
        n_passage_bytes for *_, n_passage_bytes in cases
    ]


def test_suffix_sort_retries_on_hash_collision():
    data = bytes(random.Random(3).choices(b"ab", k=300))
    starts = np.arange(len(data))
    # With base 1 a hash is the sum of the bytes, so any two anagrams collide.
    bases = iter([1, 123_457])
    order, lcp = sort_suffixes(
        data, starts, len(data) - starts, np.zeros_like(starts), bases
    )
    assert next(bases, None) is None
    assert order.tolist() == sorted(starts, key=lambda start: data[start:])
    assert lcp.tolist() == [
        -1,
        *[len(commonprefix([data[a:], data[b:]])) for a, b in zip(order, order[1:])],
    ]


def test_wavelet_tree_range_count_and_range_minimum():
    rng = np.random.default_rng(4)
    values = rng.integers(37, size=256)
    targets = rng.integers(37, size=200)
    bounds = np.sort([rng.choice(257, 2, replace=False) for _ in targets]).T
    tree = WaveletTree(values)
    assert tree.smallest(bounds).tolist() == [values[a:b].min() for a, b in bounds.T]
    counts = np.diff(tree.follow(targets, bounds), axis=0)[0]
    assert counts.tolist() == [
        (values[a:b] == value).sum() for (a, b), value in zip(bounds.T, targets)
    ]


def test_matching_statistics_count_only_earlier_documents():
    rng = random.Random(5)
    texts = [bytes(rng.choices([1, 2, 3], k=19)) + b"\0" for _ in range(12)]
    symbols = np.frombuffer(b"".join(texts), np.uint8).astype(np.int32)
    doc_ids = np.repeat(np.arange(12), 20)
    positions = np.flatnonzero(symbols)
    match_lengths = FMIndex(symbols, doc_ids).matching_statistics(
        symbols, positions // 20 * 20, positions + 1, doc_ids[positions]
    )

    def longest_match_length(doc_id, end):
        return max(
            n
            for n in range(end + 1)
            if texts[doc_id][end - n : end] in b"".join(texts[:doc_id])
        )

    assert match_lengths.tolist() == [
        longest_match_length(pos // 20, pos % 20 + 1) for pos in positions
    ]
