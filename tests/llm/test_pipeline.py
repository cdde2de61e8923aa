"""End-to-end pipeline tests on injected cases, and parity tests for queries that have a SQL equivalent."""

import random
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    clashing_columns_preserved,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows
from tierforge.llm import queries, queries_sql, stages
from tierforge.llm.frames import stored
from tierforge.session import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.copied_words, queries_sql.COPIED_WORDS_SQL),
        (queries.url_verdicts, queries_sql.URL_VERDICTS_SQL),
    ],
    ids=["copied_words", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, data_root, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{data_root}/sf0.01/{table}.parquet'"
            )
        assert_same_rows(
            query(spark, f"{data_root}/sf0.01"), pa.table(connection.sql(statement))
        )


def test_each_stage_handles_its_injected_case_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_docs = {
        doc_id: (generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(list(SYLLABLES) * 20)
    }
    item = generate_text(rng, 30)
    passage = generate_text(rng, 120)
    article = generate_text(rng, 5000)
    unique_text = generate_text(rng, 200)
    injected_docs = {
        100: None,
        101: "12 34",
        102: article,
        103: article,
        104: f"{article} more",
    }
    injected_docs |= {
        105: f"{unique_text}<{passage}",
        106: passage,
        107: f"{generate_text(rng, 50)} {item}",
    }
    rows = [
        (doc_id, text, lang, ("a", "b", None)[doc_id % 3], len(text))
        for doc_id, (text, lang) in clean_docs.items()
    ]
    rows += [
        rows[0],
        *[(doc_id, text, None, "b", None) for doc_id, text in injected_docs.items()],
    ]
    docs = with_clashing_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    ).selectExpr("*", "1 AS leaks", "1 AS ambiguous")
    create_local_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, str(tmp_path)))
        stage_outputs.append(docs.collect())
    remaining_ids = [sorted(row.doc_id for row in rows) for rows in stage_outputs[:4]]
    assert remaining_ids[0] == [0, *clean_docs, 102, 103, 104, 105, 106, 107]
    assert remaining_ids[1:] == [
        [*clean_docs, 102, 105, 106, 107],
        [*clean_docs, 102, 105, 107],
        [*clean_docs, 102, 105],
    ]
    expected = {doc_id: text for doc_id, (text, _) in clean_docs.items()} | {
        102: article,
        105: f"{unique_text}<",
    }
    assert {row.doc_id: row.text for row in stage_outputs[3]} == expected
    assert (
        next(row.n_chars for row in stage_outputs[3] if row.doc_id == 105)
        == len(unique_text) + 1
    )
    source_a_share = sum(
        len(row.text.split()) for row in stage_outputs[4] if row.source == "a"
    ) / (80 * 200 + 5200)
    assert source_a_share == pytest.approx(
        1 / 6, abs=0.01
    ) and clashing_columns_preserved(stage_outputs[4])


def test_removes_only_repeats_of_at_least_51_words_or_400_bytes(spark):
    rng = random.Random(2)

    def random_words(n_words, n_letters):
        return " ".join(
            "".join(rng.choices(ascii_lowercase, k=n_letters)) for _ in range(n_words)
        )

    long_passages, short_passages, cases = (
        [random_words(51, 1), random_words(60, 5), random_words(1, 400)],
        [random_words(50, 1), random_words(50, 6), random_words(1, 399)],
        [],
    )
    for passage in long_passages + short_passages:
        for left, right in ("<>", "[]"):
            text = f"{left}{passage}{right}"
            cases.append((text, left + right if passage in long_passages else text))
    # The words before and after these 50 share only a suffix or prefix, so they must not count as repeated words.
    fifty_words = random_words(50, 3)
    cases += [
        (text, text)
        for text in (f"cats {fifty_words} then", f"dogs {fifty_words} that")
    ]
    passage, phrase = random_words(51, 2), random_words(30, 4)
    cases += [
        (f"{passage}{separator}{phrase}", f"{separator}{phrase}") for separator in ".!"
    ]
    rows = [
        (doc_id, text, None, None, len(text)) for doc_id, (text, _) in enumerate(cases)
    ]
    deduplicated_rows = stages.cut_repeated_passages(
        spark, create_local_df(spark, rows, DOCUMENTS_SCHEMA), ""
    ).collect()
    assert [(row.text, row.n_chars) for row in sorted(deduplicated_rows)] == [
        (expected, len(expected)) for _, expected in cases
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    mixed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        mixed_df.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
        and mixed_df.isEmpty()
    )
