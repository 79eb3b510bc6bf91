"""End-to-end tests that run the jobs through the CLI."""

import uuid
from datetime import date, datetime

import pytest

from kilnhouse.cli import COMMANDS, build_parser, main
from kilnhouse.entities import CUSTOMER, ORDER
from kilnhouse.plans.history import DimensionHistory
from kilnhouse.plans.mart import Mart
from kilnhouse.plans.warehouse import Warehouse
from kilnhouse.sources.extracts import read_extracts
from kilnhouse.sources.json_lines import export_extracts
from kilnhouse.streaming.totals import OrderProgressJob
from tests.builders import make_source_order
from tests.support import append_to_feed, values, write_tables


def test_initial_load_report_build_nightly_run_and_export(spark, tmp_path):
    first_input = write_tables(
        tmp_path / "first",
        src1_wide=[make_source_order("Ann"), make_source_order("Bob")],
    )
    second_input = write_tables(
        tmp_path / "second",
        src1_wide=[
            make_source_order("Ann"),
            make_source_order("Bob", order_status="done"),
            make_source_order("Cy"),
        ],
    )
    output_dir = str(tmp_path / "out")

    main(
        [
            "first-load",
            "--input",
            first_input,
            "--output",
            output_dir,
            "--run-time",
            "2022-05-01T05:00+02:00",
        ]
    )
    main(["build-report", "--input", first_input, "--output", output_dir])
    main(
        [
            "nightly",
            "--input",
            second_input,
            "--output",
            output_dir,
            "--run-time",
            "2022-05-02T03:00",
            "--changed-only",
        ]
    )
    main(["export", "--input", second_input, "--output", output_dir])

    mart = Mart(spark, output_dir)
    assert set(values(mart.read(), "customer_name", "count_order_done")) == {
        ("Ann", 0),
        ("Bob", 1),
        ("Cy", 0),
    }
    assert set(values(mart.log.table.read())) == {
        (1, date(2022, 5, 1)),
        (2, date(2022, 5, 2)),
    }
    load_times = values(Warehouse(spark, output_dir).read(ORDER), "load_dttm")
    assert load_times == {(datetime(2022, 5, 1, 3),): 1, (datetime(2022, 5, 2, 3),): 2}
    partition_dirs = (tmp_path / "out/flat_orders").glob("*/report_period=*")
    assert [path.name for path in partition_dirs] == ["report_period=2022-03"]


def test_queries_audits_models_and_history_reflect_stored_tables_across_two_runs(
    spark, tmp_path, capsys
):
    first_input = write_tables(
        tmp_path / "first",
        src1_wide=[make_source_order("Ann", order_completion_date=date(2022, 3, 5))],
    )
    second_input = write_tables(
        tmp_path / "second",
        src1_wide=[
            make_source_order("Ann", customer_address="New Row"),
            make_source_order("Bob"),
        ],
    )
    output_args = ["--output", f"{tmp_path}/out"]
    model_args = ["--models", f"{tmp_path}/models"]
    first_run_args = ["--run-time", "2022-05-01"]
    second_run_args = ["--run-time", "2022-05-02T03:00"]

    def run_and_read(*command):
        result_dir = f"{tmp_path}/results/{uuid.uuid4().hex}"
        main([*command, "--input", second_input, *output_args, "--save-to", result_dir])
        return spark.read.parquet(result_dir)

    for command in (["full"], ["history"], ["train", *model_args]):
        main([*command, "--input", first_input, *output_args, *first_run_args])
    for command in ("load", "history"):
        main(
            [
                command,
                "--input",
                second_input,
                *output_args,
                *second_run_args,
                "--sources",
                "src1",
            ]
        )
    main(["score", *output_args, *model_args, *second_run_args])

    assert run_and_read("query", "--name", "changed_customers").count() == 2
    assert run_and_read(
        "query", "--name", "changed_customers", "--set", "watermark=2022-05-03"
    ).isEmpty()
    assert values(run_and_read("audit", "--name", "drift"), "finding") == {
        ("stale",): 1,
        ("missing",): 1,
    }
    main(["update-report", "--input", second_input, *output_args, *second_run_args])
    assert (
        "|mart|1|1|1|0|0|2|2022-05-01|2022-05-02|"
        in capsys.readouterr().out.replace(" ", "")
    )
    assert values(
        run_and_read("audit", "--name", "control_totals"), "reported_orders", "balanced"
    ) == {(2, True): 1}
    history_df = DimensionHistory(spark, f"{tmp_path}/out", CUSTOMER).table.read()
    assert set(values(history_df, "customer_name", "version")) == {
        ("Ann", 1),
        ("Ann", 2),
        ("Bob", 1),
    }
    [score] = spark.read.parquet(f"{tmp_path}/out/order_scores").collect()
    assert (score.customer_name, score.predicted_type, round(score.predicted_days)) == (
        "Bob",
        "jewelry",
        4,
    )


def test_loads_json_lines_files(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables",
        src1_wide=[make_source_order("Ann"), make_source_order("Bob")],
    )
    export_extracts(spark, read_extracts(spark, input_dir), input_dir)
    main(["load-files", "--input", input_dir, "--output", f"{tmp_path}/out"])
    assert Warehouse(spark, f"{tmp_path}/out").read(ORDER).count() == 2


def test_full_job_handles_empty_tables(spark, tmp_path):
    main(
        [
            "full",
            "--input",
            write_tables(tmp_path),
            "--output",
            f"{tmp_path}/out",
            "--run-time",
            "2022-05-01",
        ]
    )
    mart = Mart(spark, f"{tmp_path}/out")
    assert mart.read().isEmpty()
    assert mart.log.watermark() == date(2022, 5, 1)


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    append_to_feed(tmp_path, "src1_wide", [make_source_order(), make_source_order()])
    main(
        [
            "stream",
            "--job",
            "order-progress",
            "--input",
            str(tmp_path),
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert values(
        OrderProgressJob(spark, str(tmp_path), f"{tmp_path}/out").result(), "row_count"
    ) == {(2,): 1}


def test_saves_named_query_result(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "tables", src1_wide=[make_source_order(), make_source_order()]
    )
    main(
        [
            "query",
            "--name",
            "stage_sources",
            "--input",
            input_dir,
            "--save-to",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1


def test_lists_queries_with_descriptions(capsys):
    main(["queries"])
    assert "The orders of all four sources in one shape" in capsys.readouterr().out


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"kilnhouse {command}" in capsys.readouterr().out
