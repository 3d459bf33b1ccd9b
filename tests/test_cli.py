import pytest

from shopsignal.cli import COMMANDS, main
from shopsignal.jobs.console import run_print
from shopsignal.plans.items_sql import ITEM_MEAN_EVENT_TIME
from shopsignal.sources.outputs import Table
from shopsignal.streaming.job import Schedule
from tests.support import assert_same_rows, sql


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: shopsignal {command}" in capsys.readouterr().out


def test_list_prints_query_descriptions(capsys):
    main(["list"])
    assert "hot_items: The three most viewed items" in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, shop_dir, tmp_path):
    main(["query", "item_mean_event_time", shop_dir, "--output", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "item_mean_event_time")).drop("batch")
    assert_same_rows(result_df, sql(shop_dir, ITEM_MEAN_EVENT_TIME))


def test_streaming_job_applies_cli_options(spark, tmp_path):
    (tmp_path / "logins.txt").write_text('1,"a","fail",10\n1,a,fail,14\n1,a,fail,19\n')
    source = str(tmp_path / "logins.txt")
    output = str(tmp_path / "out")
    main(["consecutive-failures", source, output, "--gap", "5", "--until", "caught_up"])
    warnings_df = spark.read.parquet(f"{output}/warning").drop("batch")
    assert_same_rows(warnings_df, [(1, 10, 14, "在5秒内连续两次登录失败。")])


def test_print_outputs_reports_in_order_with_label(spark, tmp_path, capsys):
    (tmp_path / "views.csv").write_text("1,10,1,pv,0\n")
    main(["hot-items", str(tmp_path / "views.csv"), str(tmp_path / "out")])
    main(["print", str(tmp_path / "out" / "reports"), "--labels", "items"])
    output_lines = capsys.readouterr().out.splitlines()
    assert len(output_lines) == 12 * 5
    assert output_lines[:5] == [
        "items> ",
        "=" * 27,
        "时间:1970-01-01 00:05:00.0",
        "No1:商品ID：10浏览量：1",
        "=" * 47,
    ]


def test_print_started_before_first_write_outputs_every_row(spark, tmp_path, capsys):
    results_df = spark.range(250).selectExpr(
        "id AS order_id", "'timeout' AS result_msg"
    )
    table = Table(spark, str(tmp_path / "unpaid"), results_df.schema)
    job = run_print(
        spark, [table.folder.path], schedule=Schedule("stopped", interval=0)
    )
    try:
        table.append(results_df)
        job.process_available()
    finally:
        job.stop()
    expected = [f"unpaid> OrderResult({order_id},timeout)" for order_id in range(250)]
    assert capsys.readouterr().out.splitlines() == expected
