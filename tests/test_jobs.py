"""End-to-end tests for the role-driven jobs on CSV files, and for the CLI."""

import json
from types import SimpleNamespace

import pytest

from tabwright import cli
from tabwright.operators.targets import DuplicateKeyError
from tabwright.plans import datasets
from tabwright.plans.datasets import build_modeling_dataset, build_validation_dataset
from tabwright.runtime import get_shared_folder
from tests.support import assert_same_rows, with_read_counter

ROLES_CSV = "field_nm,type\nid,id\nyn,flag_yn\nplan,cat\nauto,flag_default_false\nrating,num_model\nage,num\ngone,num\n"
CSV_HEADER = "id,plan,age,rating,auto,yn,absenc_days\n"


@pytest.fixture
def inputs(stored, tmp_path):
    """Write the features, targets and roles and return their paths. The truncated CSV line is intentional."""
    (tmp_path / "features").mkdir()
    (tmp_path / "features/a.csv").write_text(
        CSV_HEADER + "1,Gold Plus,1,0.5,1,Y,3\n2,$9.99+,4,,,y,3\n3,,,2,,,3\n4,cut\n"
    )
    (tmp_path / "roles.csv").write_text(ROLES_CSV)
    targets_path = stored(
        "targets",
        "id long, left int, __index_level_0__ long",
        [(1, 1, 0), (1, 0, 1), (2, None, 2)],
    )
    return str(tmp_path / "features"), targets_path, str(tmp_path / "roles.csv")


def test_builds_training_dataset_from_csv_files(spark, inputs, tmp_path, caplog):
    output_dir = tmp_path / "out"
    training_df, _ = build_modeling_dataset(spark, *inputs, str(output_dir), "id")
    assert training_df.columns == [
        "id",
        "age",
        "rating",
        "auto",
        "enc_plan_Gold_Plus",
        "enc_plan_9_99",
        "flg_yn",
        "left",
    ]
    assert_same_rows(
        spark.read.parquet(str(output_dir / "training")),
        [
            (1, 1, 0.5, 1, 1, 0, 1, 1),
            (1, 1, 0.5, 1, 1, 0, 1, 0),
            (2, 4, 1.0, 0, 0, 1, 0, 0),
            (3, 2, 2.0, 0, 1, 0, 0, 0),
        ],
    )
    assert (
        spark.read.parquet(str(output_dir / "intake/intake=quarantine"))
        .first()
        .raw_text
        == "4,cut"
    )
    assert spark.read.parquet(str(output_dir / "repeated_target_keys")).collect() == [
        (1, 2)
    ]
    assert json.loads((output_dir / "rules/modes.json").read_text()) == {
        "plan": "Gold Plus"
    }
    assert "['gone']" in caplog.text
    with pytest.raises(DuplicateKeyError):
        build_modeling_dataset(spark, *inputs, str(output_dir), "id", strict=True)


def test_invalid_number_quarantines_row_and_keeps_numeric_column(
    spark, inputs, tmp_path
):
    (tmp_path / "features/b.csv").write_text(CSV_HEADER + "5,Gold Plus,n/a,1,,,3\n")
    training_df, _ = build_modeling_dataset(spark, *inputs, str(tmp_path / "out"), "id")
    assert (
        dict(training_df.dtypes)["age"] == "int"
        and training_df.filter("id = 5").isEmpty()
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "out/intake/intake=quarantine"))
    assert quarantine_df.filter("intake_status = 'bad_number'").count() == 1


def test_string_column_with_numeric_role_is_logged(spark, inputs, tmp_path, caplog):
    (tmp_path / "roles.csv").write_text("field_nm,type\nplan,num\nage,num\n")
    training_df, _ = build_modeling_dataset(spark, *inputs, str(tmp_path / "out"), "id")
    assert (training_df.columns, training_df.count()) == (["id", "age", "left"], 4)
    assert "does not suit their role: ['plan']" in caplog.text


def test_features_and_targets_are_joined_once(spark, inputs, tmp_path, monkeypatch):
    row_counter = spark.sparkContext.accumulator(0)
    original_attach = datasets.attach_targets
    monkeypatch.setattr(
        datasets,
        "attach_targets",
        lambda *args: with_read_counter(original_attach(*args), row_counter),
    )
    training_df, _ = build_modeling_dataset(spark, *inputs, str(tmp_path / "out"), "id")
    assert training_df.count() == row_counter.value == 4


def test_run_sql_and_align_write_to_requested_paths(spark, stored, tmp_path):
    control_path = stored("jan-1.parquet", "a int, b string", [(1, "x")])
    test_path = stored("feb", "b int, a long", [(2, 3)])
    (tmp_path / "query.sql").write_text(
        "SELECT sum(a) AS total FROM (SELECT a FROM `jan-1` UNION SELECT a FROM feb);"
    )
    table_args = f"--table-paths {control_path} {test_path}"
    cli.main(
        f"run-sql --query-path {tmp_path}/query.sql {table_args} --save-to {tmp_path}/sum".split()
    )
    cli.main(
        f"align --control-path {control_path} --test-path {test_path} --output-folder {tmp_path}".split()
    )
    output_rows = [
        spark.read.parquet(f"{tmp_path}/{name}").first()
        for name in ("sum", "control", "test")
    ]
    assert output_rows == [(4,), (1,), (3,)]


def test_validation_dataset_keeps_training_columns_under_schema_drift(
    spark, stored, inputs, tmp_path
):
    base_path = stored(
        "base",
        "id long, plan string, age int, yn string",
        [(1, "a", 2, "Y"), (2, "b", 4, "N")],
    )
    drifted_path = stored(
        "later", "id long, age string, plan string", [(3, "old", "unseen")]
    )
    training_df, validation_df, _ = build_validation_dataset(
        spark, base_path, drifted_path, *inputs[1:], str(tmp_path / "out"), "id"
    )
    assert (
        validation_df.columns
        == training_df.columns
        == ["id", "age", "enc_plan_a", "enc_plan_b", "flg_yn", "left"]
    )
    assert validation_df.collect() == [(3, 3, 0, 0, 0, 0)]


@pytest.mark.parametrize("job", cli.JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0 and f"tabwright {job}" in capsys.readouterr().out


def test_cli_pipeline_runs_end_to_end(spark, stored, inputs, tmp_path):
    features_path, targets_path, roles_path = inputs
    (tmp_path / "features/b.csv").write_text(CSV_HEADER + "5,Gold Plus,n/a,1,,,3\n")
    raw_rows = [
        (7, "unseen", None, None, "Y"),
        (8, None, 9, 1, None),
        (9, "$9.99+", 0, 0, "N"),
    ]
    raw_path = stored(
        "raw", "id long, plan string, age int, auto int, yn string", raw_rows
    )
    options = {
        "settings": {"rounds": 1, "min_leaf_rows": 1},
        "grid": {},
        "patience": None,
    }
    (tmp_path / "options.json").write_text(json.dumps(options))
    commands = [
        f"build-dataset --features-path {features_path} --targets-path {targets_path} --roles-path {roles_path}"
        f" --output-folder {tmp_path} --key id --exclude rating",
        f"train --training-path {tmp_path}/training --package-path {tmp_path}/package --model-name leavers"
        f" --ids id --targets left --label left --options {tmp_path}/options.json --rule-folder {tmp_path}/rules",
        f"score --package-path {tmp_path}/package --input-path {raw_path} --output-path {tmp_path}/scores",
        f"score --package-path {tmp_path}/package --input-path {raw_path} --output-path {tmp_path}/inputs --with-inputs",
        f"fit-rules --input-path {tmp_path}/scores --rule-folder {tmp_path}/more --exclude id"
        f" --save-to {tmp_path}/wide",
    ]
    for command in commands:
        cli.main(command.split())
    wide_df = spark.read.parquet(str(tmp_path / "wide"))
    assert (wide_df.count(), wide_df.columns) == (
        3,
        ["id", "score", "y_pred", "scl_score", "scl_y_pred"],
    )
    scored_inputs_df = spark.read.parquet(str(tmp_path / "inputs"))
    assert_same_rows(
        scored_inputs_df.drop("score", "y_pred"),
        [(7, 2, 0, 0, 0, 1), (8, 9, 1, 1, 0, 0), (9, 0, 0, 0, 1, 0)],
    )
    assert_same_rows(
        scored_inputs_df.select("id", "score"), wide_df.select("id", "score")
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
