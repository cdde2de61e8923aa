import random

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
from tierforge.llm import queries
from tierforge.llm.decontamination import (
    find_leaks,
    least_edits,
    compute_cgk_signatures,
)
from tierforge.session import create_local_df


def min_substring_edit_distance(item, text):
    column = list(range(len(item) + 1))
    min_distance = column[-1]
    for word in text:
        prev_column, column = column, [0]
        for i, item_word in enumerate(item):
            column.append(
                min(
                    prev_column[i] + (item_word != word),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [generate_text(rng, 1)], [words[pos], generate_text(rng, 1)]]
        )
    return " ".join(words)


def benchmark(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def test_bit_vector_edit_distance_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        item, text = (
            rng.choices(range(3), k=rng.randint(min_length, 20))
            for min_length in (1, 0)
        )
        assert least_edits(item, text) == min_substring_edit_distance(item, text)


def test_cgk_walks_resynchronize_after_insertion():
    item = np.arange(2, 42)
    original, shifted, unrelated = compute_cgk_signatures(
        np.array([item, np.insert(item, 3, 99)[:40], item + 100]), 200
    )
    assert (original == shifted).mean() > 0.25 and (original == unrelated).mean() < 0.02


def test_meets_target_recall_at_edit_threshold_without_false_positives(spark):
    rng = random.Random(2)
    items = [generate_text(rng, rng.randint(10, 60)) for _ in range(30)]
    injected = [
        (rng.randrange(30), edit_rate) for edit_rate in [0.2] * 400 + [0.45] * 50
    ]
    edited_items = [
        apply_random_edits(
            rng, items[item_id], int(edit_rate * len(items[item_id].split()))
        )
        for item_id, edit_rate in injected
    ]
    texts = [
        f"{generate_text(rng, rng.randint(0, 20))} {edited} {generate_text(rng, rng.randint(0, 20))}"
        for edited in edited_items
    ]
    item_words = [item.split() for item in items]
    distances = [
        (
            doc_id,
            item_id,
            min_substring_edit_distance(item_words[item_id], texts[doc_id].split()),
        )
        for doc_id, (item_id, _) in enumerate(injected)
    ]
    expected = {
        (doc_id, item_id, edits)
        for doc_id, item_id, edits in distances
        if 5 * edits <= len(item_words[item_id])
    }
    rows = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    ).collect()
    actual = {(row.doc_id, *leak) for row in rows for leak in row.leaks}
    assert actual <= expected and len(actual) >= 0.98 * len(expected) > 390


def test_edge_case_documents_and_items_across_multiple_passes(spark):
    rng = random.Random(3)
    item = generate_text(rng, 20)
    long_item = generate_text(rng, 200)
    cjk_item = "这是一个为了测试而编造的句子"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (3, long_item),
        (None, cjk_item),
        (5, None),
        (6, ""),
        (7, "x"),
    ]
    halves = " ".join(item.split()[:10]), " ".join(item.split()[10:])
    expected_leaks = {
        item.upper().replace(" ", ",\n"): [(1, 0), (2, 0)],
        f"{generate_text(rng, 60_000)} {item}": [(1, 0), (2, 0)],
        " ".join(item.split()[2:-1]): [(1, 3), (2, 3)],
        " ".join(long_item.split()[90:]): [(3, 0)],
        f"前面{cjk_item}。": [(None, 0)],
        "x": [(7, 0)],
    }
    texts = [*halves, *EDGE_CASE_TEXTS, *expected_leaks, *expected_leaks]
    input_df = with_clashing_columns(
        create_local_df(
            spark, [(None, text) for text in texts], "doc_id long, text string"
        )
    )
    rows = find_leaks(
        input_df.coalesce(1), benchmark(spark, items), bytes_per_pass=1000
    ).collect()
    assert len(rows) == len(texts) and clashing_columns_preserved(rows)
    assert all(row.leaks == expected_leaks.get(row.text, []) for row in rows)


def test_short_items_require_exact_word_match(spark):
    items = {
        n_words: [f"w{n_words}n{i}" for i in range(n_words)] for n_words in range(1, 9)
    }
    cases = []
    for n_words, words in items.items():
        exact_leaks = [(n_words, 0), (100 + n_words, 0)]
        cases += [
            (" ".join(words), exact_leaks),
            (f"Before {', '.join(words).upper()}. After", exact_leaks),
        ]
        one_edit_leaks = [(8, 1), (108, 1)] if n_words == 8 else []
        cases += [
            (" ".join(words) + "s", one_edit_leaks),
            (" ".join(words[:-1]), one_edit_leaks),
        ]
        cases += [(words[-1], exact_leaks if n_words == 1 else [])]
    item_rows = [
        (id_offset + n_words, " ".join(words))
        for n_words, words in items.items()
        for id_offset in (0, 100)
    ]
    input_df = create_local_df(
        spark, enumerate(text for text, _ in cases), "doc_id long, text string"
    ).coalesce(1)
    assert [
        (row.text, row.leaks)
        for row in sorted(find_leaks(input_df, benchmark(spark, item_rows)).collect())
    ] == cases


def test_empty_tables(spark):
    assert table_to_tuples(
        find_leaks(documents(spark, [(1, "text")]), benchmark(spark, []))
    ) == [(1, "text", [])]
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "word " * 9)])).collect()
        == []
    )


def test_flags_all_verbatim_leaks_in_full_table(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    items = [
        text
        for _, text in table_to_tuples(queries.read_table(spark, sf_dir, "benchmark"))
    ]
    docs = table_to_tuples(
        queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    verbatim_ids = {
        doc_id for doc_id, text in docs if any(item in text for item in items)
    }
    flags = dict(
        table_to_tuples(
            queries.benchmark_leaks(spark, sf_dir).select("doc_id", "contaminated")
        )
    )
    assert (
        len(flags) == len(docs)
        and verbatim_ids
        and all(flags[doc_id] for doc_id in verbatim_ids)
    )
    assert sum(flags.values()) == pytest.approx(len(verbatim_ids), rel=0.15)
