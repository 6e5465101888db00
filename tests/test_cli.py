"""Tests for the CLI, input table configuration, and Spark session utilities."""

import datetime as dt
import inspect
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support.books import MONTH, month
from tests.support.compare import to_multiset, collect_rows
from tieout.catalog import discover_jobs
from tieout.cli import build_parser, main
from tieout.plans.variances import member_variance
from tieout.session import run_concurrently, tune_session
from tieout.sources.tables import Tables
from tieout.workspace import is_file, materialize, shared_folder, short_lived_stages


def test_every_job_is_documented_in_help_and_readme():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    help_text = build_parser().format_help()
    for name, job in discover_jobs().items():
        assert inspect.getdoc(job) and name in help_text and f"`{name}`" in readme


def test_option_types_match_job_parameters():
    arguments = (
        "month_end_close in --ledger-dir out --stop-after 3 --no-resume --month 2024-08"
    )
    options = build_parser().parse_args(arguments.split())
    assert (options.stop_after, options.resume, options.month) == (3, False, [MONTH])
    assert options.run_date == dt.date.today()


def test_command_filters_by_scope_and_hides_data_by_default(
    spark, books, tmp_path, capsys
):
    for employer_id, offset in ((1, 0), (1, 1), (2, 0)):
        books.deduction(1, None, employer_id=employer_id, bill_month=month(offset))
    scope_args = ["--employer", "1", "--month", "2024-08"]
    output_args = ["--output-dir", f"{tmp_path}/out", "--save", f"{tmp_path}/saved"]
    main(["payroll_row_validation", books.write(tmp_path), *scope_args, *output_args])
    assert capsys.readouterr().out == "1 rows\n"
    saved_df = spark.read.parquet(f"{tmp_path}/saved")
    assert collect_rows(
        saved_df, "employer_id", "bill_month", "no_total"
    ) == to_multiset([(1, MONTH, True)])
    main(["read", f"{tmp_path}/out/quarantine", "--show", "5"])
    assert "first.xlsx" in capsys.readouterr().out


def test_scope_and_benefit_filters_are_pushed_down(spark, samples, settings, capsys):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    tables = Tables(spark, str(samples / "sf0.001")).only([3], [MONTH])
    member_variance(spark, tables).explain("formatted")
    pushed_filters = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert len(pushed_filters) == 2
    assert all(
        "EqualTo(employer_id,3), EqualTo(bill_month,2024-08-01)" in line
        for line in pushed_filters
    )
    assert "EqualTo(deduction_benefit_code,MED02)" in pushed_filters[1]


def test_unknown_and_missing_tables_raise(spark):
    with pytest.raises(ValueError, match="Not an input table: payroll"):
        Tables(spark, payroll=spark.range(1))
    with pytest.raises(ValueError, match="medical_invoice was not given"):
        member_variance(spark, Tables(spark))


def test_tune_session_preserves_existing_config(spark, settings):
    config_key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    settings({config_key: "false"})
    tune_session(spark)
    assert spark.conf.get(config_key) == "false"


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_short_lived_stages_are_cleaned_up(spark):
    with short_lived_stages():
        temp_file = materialize(spark.range(1)).inputFiles()[0]
        assert is_file(spark, temp_file)
    retained_file = materialize(spark.range(1)).inputFiles()[0]
    assert not is_file(spark, temp_file) and is_file(spark, retained_file)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="Set spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_returns_results_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(3).count) == [2, 3]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
