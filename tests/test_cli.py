from datetime import date

from tests.support import collect_sorted_rows, write_lines
from weirline import cli
from weirline.plans.retail.exports import convert_export
from weirline.streaming.runs import get_table_stream_path


def run(spark, *args) -> int:
    return cli.run(spark, cli.build_parser().parse_args(map(str, args)))


def test_report_accepts_parameters_as_cli_options(spark, small_tables, tmp_path):
    assert (
        run(
            spark,
            "retail",
            "priciest-products",
            "--data-dir",
            small_tables,
            "--k",
            2,
            "--save",
            tmp_path / "out",
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_cli_awaits_streaming_job_termination(spark, small_tables, tmp_path):
    records_path = get_table_stream_path(small_tables, "click_records")
    run(
        spark,
        "clicks",
        "start-enrichment",
        "--records",
        records_path,
        "--output",
        tmp_path / "out",
        "--checkpoint",
        tmp_path / "cp",
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == spark.read.parquet(records_path).count()
    )


def test_missing_inputs_return_not_ready_exit_code(spark, tmp_path):
    path_args = [
        "--landing",
        tmp_path / "in",
        "--output",
        tmp_path / "out",
        "--archive",
        tmp_path / "archive",
    ]
    assert run(spark, "shop", "publish-summaries", *path_args) == cli.EXIT_NOT_READY


def test_dates_are_parsed():
    args = "flights extract-day --table flights --day 2024-06-06 --source db --landing out".split()
    assert cli.build_parser().parse_args(args).day == date(2024, 6, 6)


def test_log_levels_are_counted_from_files(spark, tmp_path):
    write_lines(
        tmp_path / "logs" / "a" / "app.log",
        "INFO: up",
        "INFO: at: noon",
        "info: quiet",
        "ERROR: down",
        "no level",
    )
    run(
        spark,
        "quality",
        "count-log-files",
        "--logs",
        tmp_path / "logs",
        "--save",
        tmp_path / "out",
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "out"))) == [
        ("ERROR", 1),
        ("INFO", 2),
        ("WARNING", 0),
    ]


def test_column_types_are_inferred_from_all_files(spark, tmp_path):
    write_lines(
        tmp_path / "in" / "1.csv", "a,b,c,d,e,f", "1,1,2024-06-01 10:00:00,true,1,"
    )
    write_lines(tmp_path / "in" / "2.csv", "a,b,c,d,e,f", "2,1.5,,false,x,")
    run(
        spark,
        "quality",
        "inspect-csv",
        "--files",
        tmp_path / "in",
        "--save",
        tmp_path / "out",
    )
    inferred_types = [
        row[2:]
        for row in collect_sorted_rows(spark.read.parquet(str(tmp_path / "out")))
    ]
    assert inferred_types == [
        ("integer", 2),
        ("number", 2),
        ("time", 1),
        ("boolean", 2),
        ("text", 2),
        ("text", 0),
    ]


def test_export_is_converted_to_json_lines_and_csv(spark, tmp_path):
    schema_registry = '{"t": [{"column_name": "id", "column_position": 1}, {"column_name": "name", "column_position": 2}]}'
    write_lines(tmp_path / "schemas.json", schema_registry)
    write_lines(tmp_path / "t" / "part-00000", '1,"a,b"')
    converted_df = convert_export(
        spark, str(tmp_path), "t", str(tmp_path / "schemas.json"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(converted_df) == [("1", "a,b")]
    assert collect_sorted_rows(
        spark.read.text(str(tmp_path / "out" / "json" / "t"))
    ) == [('{"id":"1","name":"a,b"}',)]
