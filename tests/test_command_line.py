import pytest

from eventlake.__main__ import main
from eventlake.jobs import get_all_jobs
from eventlake.sources.lake import Lake
from tests.support import day, event, order, collect_sorted


def test_lists_all_jobs_without_arguments(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )


def test_report_accepts_parameters_and_saves_output(spark, tables, out):
    tables.add("activities_raw", event(1, day(0), "score_change", score_delta=10))
    main(
        [
            "lead_score_crossings",
            "--data",
            tables.path,
            "--out",
            out,
            "--save",
            "--set",
            "threshold=10",
        ]
    )
    report_df = (
        Lake(spark, tables.path, out).table("reports/lead_score_crossings").read()
    )
    assert collect_sorted(report_df, "lead_id", "final_score") == [(1, 10)]


def test_stream_limits_files_per_batch_and_prints_output(spark, tables, out, capsys):
    for _ in range(2):
        tables.add("shop_orders", order("10:00", amount=1.25))
    main(
        [
            "stream_revenue_by_category",
            "--data",
            tables.path,
            "--out",
            out,
            "--files-per-batch",
            "1",
        ]
    )
    assert "2.5" in capsys.readouterr().out
    assert (
        Lake(spark, tables.path, out)
        .table("shop/revenue_by_category")
        .bookmark("batch")
        == 1
    )


@pytest.mark.parametrize(
    "arguments",
    [["no_such_job"], ["event_mix"], ["event_mix", "--data", "x", "--live"]],
)
def test_invalid_arguments_exit_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
