import pytest

from scoreloom.cli import main
from scoreloom.sources.versions import get_current_folder
from tests.support import rows


def test_dry_run_produces_valid_workbooks(spark, tmp_path, capsys):
    lines = [f"{i},None,{i >= 15}" for i in range(20)]
    (tmp_path / "prompts.csv").write_text(
        "\n".join(["prompt_id,question,stream", *lines])
    )
    infer_args = [
        "infer",
        f"{tmp_path}/prompts.csv",
        f"{tmp_path}/run",
        "--model",
        "m",
        "--dry-run",
    ]
    assert main(infer_args, spark) == 0
    workbooks_dir = f"{capsys.readouterr().out.splitlines()[-1]}/workbooks"

    validate_args = ["validate", workbooks_dir, f"{tmp_path}/verdicts"]
    assert main(validate_args, spark) == 0
    assert main([*validate_args, "--expect", "streamed", "4", "stream"], spark) == 1


def test_report_writes_model_stats(spark, tmp_path, capsys):
    (tmp_path / "scores.csv").write_text("model,score\na,1\n")
    assert main(["report", f"{tmp_path}/scores.csv", f"{tmp_path}/out"], spark) == 0
    stats_df = spark.read.parquet(f"{capsys.readouterr().out.strip()}/model_stats")
    assert rows(stats_df) == [("a", 1.0, 0)]


def test_runs_job_by_name_with_parameters(spark, odd_dir, tmp_path):
    assert (
        main(
            ["run", "head_rows", odd_dir, "--set", "n=2", "--save", str(tmp_path)],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(get_current_folder(spark, str(tmp_path))).count() == 2


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert main(["report", f"{tmp_path}/absent", f"{tmp_path}/out"], spark) == 2
    assert capsys.readouterr().err == f"scoreloom: no input at {tmp_path}/absent\n"


@pytest.mark.parametrize(
    ("job", "setting", "exit_code"),
    [
        ("group_stats", "by=model", 0),
        ("pass_at_k", "tries=3", 0),
        ("validate_results", 'expectations={"minimum_success_rate": 0.5}', 0),
        ("validate_results", 'expectations={"row_counts": [["n", 5, "streem"]]}', 2),
    ],
)
def test_job_parameters_are_coerced_to_expected_types(
    spark, odd_dir, job, setting, exit_code
):
    assert main(["run", job, odd_dir, "--set", setting], spark) == exit_code


def test_lists_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    assert "model_stats: What each model achieves" in capsys.readouterr().out
