import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import table_to_tuples
from tierforge.plans.ingest import load_text_table
from tierforge.session import get_checkpoint_dir, create_local_df
from tierforge.sources import tables
from tierforge.sources.inputs import SchemaError, read_input
from tierforge.sources.tables import VersionedTable


def make_pairs_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, x int")


def test_interrupted_write_preserves_previous_version(
    spark, tmp_path, stop_before_publishing
):
    VersionedTable(spark, str(tmp_path)).replace(make_pairs_df(spark, (1, 1)))
    stop_before_publishing()
    with pytest.raises(InterruptedError):
        VersionedTable(spark, str(tmp_path)).replace(make_pairs_df(spark, (2, 2)))
    table = VersionedTable(spark, str(tmp_path))
    assert table_to_tuples(table.read()) == [(1, 1)]
    table.replace(make_pairs_df(spark, (3, 3)))
    assert table_to_tuples(table.read()) == [(3, 3)]
    assert len(table.unused_folders()) == 2


def test_append_is_idempotent_per_tag(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(make_pairs_df(spark, (1, 1)), "day 1/2")
    table.append(make_pairs_df(spark), "empty day")
    assert table_to_tuples(table.append(make_pairs_df(spark, (9, 9)), "day 1/2")) == [
        (1, 1)
    ]
    assert table_to_tuples(table.read()) == [(1, 1)]


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_ADDITIONS_PER_REWRITE", 2)
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in [0, 1, 2, 3, 1]:
        table.upsert(
            make_pairs_df(spark, (batch_id, batch_id), (batch_id + 1, batch_id)),
            ["id"],
            str(batch_id),
        )
    assert sorted(table_to_tuples(table.read(["id"]))) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 3),
    ]
    assert table.unused_folders()


def test_read_input_validates_schema(spark, tmp_path):
    spark.range(1).selectExpr("string(id) AS id").write.parquet(
        f"{tmp_path}/subsidy_train.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="id should be bigint but is string; money should be int but is missing",
    ):
        read_input(spark, str(tmp_path), "subsidy_train")


def read_exported_ids(export_dir: Path) -> list[int]:
    ids = []
    for part_file in sorted(export_dir.glob("*.csv")):
        header, *lines = part_file.read_text().splitlines()
        assert header == "studentid,subsidy"
        ids += [int(line.split(",")[0]) for line in lines]
    return ids


def test_loads_text_files_from_train_and_test_directories(spark, tmp_path):
    # Synthetic files, one with a byte-order mark, CRLF line endings and a misplaced header row.
    contents = {
        "train": "\ufeff1,2,3\r\nid,academy,rank\r\n1,2,3\r\n",
        "test": "1,2,3\n4,,",
    }
    for split, content in contents.items():
        (tmp_path / split).mkdir()
        (tmp_path / split / f"score_{split}.txt").write_bytes(content.encode())
    scores_df = load_text_table(spark, str(tmp_path), f"{tmp_path}/work", "scores")
    assert sorted(table_to_tuples(scores_df)) == [
        (1, 2, 3, 2, 1),
        (4, None, None, 0, 1),
    ]
    rejected_df = VersionedTable(spark, f"{tmp_path}/work/quarantine/scores").read()
    assert table_to_tuples(rejected_df) == [
        ("score_train.txt", "id,academy,rank", "id")
    ]
    with pytest.raises(FileNotFoundError, match="card_train.txt"):
        load_text_table(spark, str(tmp_path), f"{tmp_path}/work", "ledger")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_sessions_share_default_checkpoint_dir():
    def resolve_checkpoint_dir(current_dir):
        context = SimpleNamespace(
            master="local[2]",
            getCheckpointDir=lambda: current_dir,
            setCheckpointDir=print,
        )
        return get_checkpoint_dir(
            SimpleNamespace(
                sparkContext=context, conf={"spark.sql.warehouse.dir": "/data"}
            )
        )

    assert (
        resolve_checkpoint_dir(None)
        == resolve_checkpoint_dir("/data/_shared/1234")
        == "/data/_shared"
    )


def test_compaction_bounds_active_version_count(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    max_active_versions = 0
    for batch_id in range(40):
        table.compact()
        table.append(make_pairs_df(spark, (batch_id, 0)), f"batch {batch_id}")
        max_active_versions = max(
            max_active_versions,
            len(list(tmp_path.glob("version=*"))) - len(table.unused_folders()),
        )
    assert max_active_versions <= 12 and len(table.tags()) == 40
    assert sorted(table_to_tuples(table.read())) == [
        (batch_id, 0) for batch_id in range(40)
    ]
    assert (3, 0) in table_to_tuples(table.read_since("batch 3")) and len(
        table_to_tuples(table.read_since("batch 38"))
    ) == 2
