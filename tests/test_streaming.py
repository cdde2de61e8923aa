"""Tests that streaming results match batch SQL despite incremental, out-of-order or duplicate input and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_rows import EDGE_CASE_ROWS, RUN
from tests.support import (
    add_input_file,
    assert_same_rows,
    table_to_tuples,
    run_sql,
    write_inputs,
)
from tierforge.streaming import (
    cards,
    cards_sql,
    ingest,
    ingest_sql,
    scoring,
    scoring_sql,
)


@pytest.mark.parametrize(
    ("job", "statement", "streamed", "stopped_table"),
    [
        (
            cards.stream_new_transactions,
            cards_sql.STREAM_NEW_TRANSACTIONS,
            "card_batches",
            "clean_ledger",
        ),
        (
            cards.stream_card_features,
            cards_sql.STREAM_CARD_FEATURES,
            "card_ledger",
            "features/card",
        ),
        (
            cards.stream_daily_tier_spend,
            cards_sql.STREAM_DAILY_TIER_SPEND,
            "card_ledger",
            "daily",
        ),
        (cards.stream_card_state, cards_sql.STREAM_CARD_STATE, "card_ledger", "state"),
        (
            scoring.stream_submission_scores,
            scoring_sql.STREAM_SUBMISSION_SCORES,
            "tier_submissions",
            "confusion",
        ),
        (
            ingest.stream_file_ingest,
            ingest_sql.STREAM_FILE_INGEST,
            "raw_lines",
            "quarantine",
        ),
    ],
    ids=[
        "new_transactions",
        "card_features",
        "daily_spend",
        "card_state",
        "submission_scores",
        "file_ingest",
    ],
)
def test_stream_resumes_after_interruption(
    spark, tmp_path, stop_before_publishing, job, statement, streamed, stopped_table
):
    rows = random.Random(2).sample(
        EDGE_CASE_ROWS[streamed], len(EDGE_CASE_ROWS[streamed])
    )
    data_dir = write_inputs(
        tmp_path, EDGE_CASE_ROWS | {streamed: rows[: len(rows) // 2]}
    )
    work_dir = f"{tmp_path}/work"
    assert_same_rows(job(spark, data_dir, work_dir), run_sql(data_dir, statement))

    add_input_file(data_dir, streamed, rows[len(rows) // 4 :])
    stop_before_publishing(f"/{stopped_table}/")
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        job(spark, data_dir, work_dir)
    assert_same_rows(job(spark, data_dir, work_dir), run_sql(data_dir, statement))


def test_submission_scores_use_highest_predicted_tier(spark, tmp_path):
    data_dir = write_inputs(tmp_path, {"subsidy_train": [(1, 1500)]})
    scores = []
    for predicted_tier in (1000, 1500, 0):
        add_input_file(data_dir, "tier_submissions", [(1, predicted_tier, RUN, 1)])
        scores += table_to_tuples(
            scoring.stream_submission_scores(spark, data_dir, f"{tmp_path}/work")
        )
    assert scores == [(RUN, 1, 0, 0), (RUN, 1, 1, 1), (RUN, 1, 1, 1)]
