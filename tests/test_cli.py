import pytest

from daywatch.cli import COMMANDS, build_parser, main
from daywatch.operators.rules import Thresholds


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0 and "--" in capsys.readouterr().out


def test_generates_printable_documents_from_activity_log(
    spark, odd_dir, tmp_path, capsys
):
    activity_arg = f"--activity={odd_dir}/activity_log.parquet"
    output_arg = f"--output={tmp_path}"
    main(
        [
            "features",
            activity_arg,
            f"--catalog={odd_dir}/file_catalog.parquet",
            f"{output_arg}/features",
        ]
    )
    model_args = [f"--model={odd_dir}", "--model-type=autoencoder"]
    main(
        [
            "score",
            f"--features={tmp_path}/features",
            *model_args,
            f"{output_arg}/scored",
        ]
    )
    main(
        [
            "documents",
            f"--scored={tmp_path}/scored",
            activity_arg,
            f"{output_arg}/documents",
        ]
    )
    capsys.readouterr()

    main(["print-document", f"--documents={tmp_path}/documents", "--user-id=u3"])
    html = capsys.readouterr().out
    assert html.startswith("<!DOCTYPE html>") and "(u3)" in html
    main(
        [
            "export-documents",
            f"--documents={tmp_path}/documents",
            f"{output_arg}/to print",
        ]
    )
    files = list((tmp_path / "to print").iterdir())
    assert (
        len(files)
        == int(capsys.readouterr().out)
        == spark.read.json(f"{tmp_path}/documents").count()
    )
    assert [
        file.read_text(encoding="utf-8") + "\n"
        for file in files
        if file.name.startswith("u3-")
    ] == [html]

    with pytest.raises(SystemExit):
        main(
            ["print-document", f"--documents={tmp_path}/documents", "--user-id=nobody"]
        )
    assert "Unknown user 'nobody'" in capsys.readouterr().err


def test_runs_stream_and_query_by_name(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "live-dedupe-alerts",
            f"--source={odd_dir}/alert_log.parquet",
            f"--output={tmp_path}/stream",
        ]
    )
    assert "alert_count" in capsys.readouterr().out
    main(
        [
            "query",
            "--name=login_hour_histogram",
            f"--data={odd_dir}",
            f"--output={tmp_path}/hours",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/hours").count() == 24


def test_rule_thresholds_can_be_set():
    path_args = [
        f"--{name}=somewhere"
        for name in ("source", "output", "history", "catalog", "employees")
    ]
    args = build_parser().parse_args(
        ["live-rules", *path_args, '--thresholds={"final_days": 14}']
    )
    assert args.thresholds == Thresholds(final_days=14)
