"""CLI tests, run in-process with the shared test SparkSession."""

from pathlib import Path

import pytest

from featuresieve.cli import main
from featuresieve.sources.tables import external_table
from featuresieve.sources.workspace import shared_folder
from tests.support import read_csv_rows


def test_backward_prints_and_writes_selected_features(
    spark, candidates_path, tmp_path, capsys
):
    options = "--output cli_output --step 1 --num-trees 10 --max-depth 3".split()
    with external_table(spark, candidates_path) as table_name:
        main(
            ["backward", "--input", table_name, "--report-dir", str(tmp_path), *options]
        )

    assert capsys.readouterr().out.splitlines()[-1] == "income_amt"
    assert spark.read.table("cli_output").columns[3:] == ["income_amt"]
    assert len(list(tmp_path.glob("rfe-*.csv"))) == 2


def test_forward_accepts_custom_key_and_label_columns(
    candidate_table, tmp_path, capsys
):
    renamed_df = candidate_table.withColumnsRenamed(
        {"epk_id": "client", "target": "churned"}
    )
    renamed_df.write.parquet(path := str(tmp_path / "input"))
    options = "--keys client,report_dt --label churned --subsample 200_000 --scorer cells".split()

    main(["forward", "--input", path, "--report-dir", str(tmp_path), *options])

    assert capsys.readouterr().out.splitlines() == ["income_amt"]


def test_prints_report_path(spark, candidates_path, capsys):
    main(
        [
            "forward",
            "--input",
            candidates_path,
            *"--subsample 500 --scorer cells".split(),
        ]
    )

    report_type, path = capsys.readouterr().err.splitlines()[-1].split(": file:")
    assert (
        report_type == "selected-features"
        and read_csv_rows(Path(path))[1][0] == "income_amt"
    )
    assert Path(path).parent.name == "reports"
    assert not Path(path).is_relative_to(shared_folder(spark).removeprefix("file:"))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("forward --input x", "--subsample"),
        (
            "backward --input x --output y --max-depth 31",
            "max_depth must be from 0 to 30",
        ),
        ("backward --input x --output y --step nan", "step must be from 0 to 1"),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, complaint):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments.split())
    assert exc_info.value.code == 2 and complaint in capsys.readouterr().err
