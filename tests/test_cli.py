import pytest

from tierforge.cli import main


def test_runs_job_with_options_and_writes_output(spark, campus, tmp_path):
    main(
        [
            "stratified_folds",
            campus,
            "--repeats",
            "1",
            "--folds",
            "3",
            "--output",
            f"{tmp_path}/folds",
        ]
    )
    assert {row.fold for row in spark.read.parquet(f"{tmp_path}/folds").collect()} == {
        1,
        2,
        3,
    }


def test_help_lists_jobs_with_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert (
        "text_files_to_predictions" in help_text
        and "The whole prediction job" in help_text
    )
