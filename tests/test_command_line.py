"""End-to-end tests for the CLI, plus tests for shared scratch storage."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    make_admission,
    frame,
    make_raw_record,
    update,
    values,
    write_csv,
)
from wardlight import scratch
from wardlight.cli import main
from wardlight.jobs.summaries import read_monthly_summary
from wardlight.schema import RAW_FIELDS, UPDATE_SCHEMA
from wardlight.sources import catalog, editions


@pytest.fixture
def wardlight(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to the test's temporary directory and returns stdout."""

    def run_cli(command_line):
        main([arg.replace("@", f"{tmp_path}/") for arg in command_line.split()])
        return capsys.readouterr().out

    write_csv(
        tmp_path / "raw/a.csv",
        RAW_FIELDS,
        [make_raw_record(), make_raw_record(name="Pat Two"), make_raw_record(age="?")],
    )
    return run_cli


def test_clean_load_and_deduplicate(spark, wardlight, table):
    with pytest.raises(SystemExit, match="age unreadable"):
        wardlight("clean @raw @clean --strict")
    assert "clean_rows=2" in wardlight("clean @raw @clean")
    wardlight(f"create-table {table}")
    assert "stored_rows=2" in wardlight(f"load @clean {table}")
    wardlight(f"load @clean {table} --strict")
    wardlight(f"remove-copies {table}")
    assert "0 rows appended" in wardlight(f"load-new @clean {table} @quarantine")
    assert spark.table(table).count() == 2
    wardlight(f"summarize {table} @summary")
    assert "added" in wardlight("add-to-summary @clean monday @summary")


def test_rebuild_merge_and_point_in_time_analysis(spark, wardlight, table, tmp_path):
    updates = [
        update(1, "admit", hour=1, name="Pat Three"),
        update(2, "void", hour=3, name="Pat Three"),
    ]
    frame(spark, [*updates, update(3, "void", hour=3)], UPDATE_SCHEMA).write.parquet(
        str(tmp_path / "feed")
    )
    wardlight(f"rebuild @raw {table} @quarantine")
    wardlight(f"merge-updates @feed {table}")
    assert values(spark.table(table), "name") == ["Pat Two"]
    wardlight("history @feed @history")
    wardlight("analyse-as-of @history 2026-01-01T02:00 @reports")
    assert values(
        editions.read_published(spark, str(tmp_path / "reports"), "risk_segments"),
        "name",
    ) == ["Pat Three"]


@pytest.mark.parametrize("command", ["rebuild", "run"])
def test_end_to_end_jobs_accept_cleaning_options(
    spark, wardlight, table, tmp_path, command
):
    record = make_raw_record(admission_date="01/31/2024", medication="day 1\nday 2")
    write_csv(tmp_path / "mixed/a.csv", RAW_FIELDS[::-1], [record])
    wardlight(
        f"{command} @mixed {table} @first --strict --multiline --dates MM/dd/yyyy"
    )
    write_csv(tmp_path / "unloadable/a.csv", RAW_FIELDS, [make_raw_record(doctor="")])
    for raw_dir, reason in {
        "raw": "age unreadable",
        "unloadable": "doctor null",
    }.items():
        with pytest.raises(SystemExit, match=reason):
            wardlight(f"{command} @{raw_dir} {table} @after-{raw_dir} --strict")
    assert values(spark.table(table), "admission_date", "medication") == [
        (date(2024, 1, 31), "day 1\nday 2")
    ]


def test_load_commands_support_multiline_csv(spark, wardlight, table, tmp_path):
    write_csv(
        tmp_path / "broken/a.csv",
        RAW_FIELDS,
        [make_raw_record(hospital="North,\nEast")],
    )
    wardlight("clean @broken @clean --multiline")
    assert "refused" not in wardlight(f"load-files @clean {table} @files --multiline")
    assert "0 rows appended" in wardlight(
        f"load-new @clean {table} @quarantine --multiline"
    )
    wardlight(f"summarize {table} @summary")
    wardlight("add-to-summary @clean monday @summary --multiline")
    summary_df = read_monthly_summary(spark, str(tmp_path / "summary"))
    assert values(summary_df, "hospital", "admissions") == [("North,\nEast", 2)]


def test_star_schema_close_months_and_superseded_commands(
    spark, wardlight, table, tmp_path
):
    frame(spark, [update(1, "void")], UPDATE_SCHEMA).write.parquet(
        str(tmp_path / "feed")
    )
    wardlight(f"rebuild @raw {table} @quarantine --clean @clean")
    wardlight(f"star-schema {table} @star")
    assert (
        editions.read_published(spark, str(tmp_path / "star"), "patient").count() == 2
    )
    assert "2026-01-01" in wardlight(f"close-months {table} @feed 2026-01-31 @closes")
    wardlight(f"merge-updates @feed {table}")
    assert wardlight(f"superseded {table}").split() == []
    assert wardlight(f"superseded {table} --keep 1").split() == [
        catalog.versions(spark, table)[1]
    ]


def test_stream_commands(spark, wardlight, tmp_path):
    assert "2 rows stored" in wardlight("stream-raw @raw @live")
    write_csv(
        tmp_path / "raw/b.csv",
        RAW_FIELDS,
        [make_raw_record(), make_raw_record(name="Pat Three")],
    )
    assert "3 rows stored" in wardlight("stream-raw @raw @live")
    frame(spark, [update(1, "admit")], UPDATE_SCHEMA).write.parquet(
        str(tmp_path / "feed")
    )
    assert "1 rows stored" in wardlight("stream-updates current-stays @feed @stays")
    with pytest.raises(SystemExit, match="needs --table"):
        wardlight("stream-updates open-stays @feed @open")


def test_train_then_predict(spark, wardlight, table, tmp_path):
    catalog.create_table(spark, table)
    catalog.append_rows(
        frame(
            spark, [make_admission(stay=4)] * 50 + [make_admission(day=400, stay=None)]
        ),
        table,
    )
    wardlight(f"train length-of-stay {table} 2025-01-01 @model")
    wardlight(f"predict length-of-stay {table} 2025-01-01 @model @predicted")
    assert values(
        spark.read.parquet(str(tmp_path / "predicted")), "predicted_stay"
    ) == [pytest.approx(4, rel=0.01)]


def test_runs_query_by_name(wardlight, data_root):
    assert "CRITICAL" in wardlight(f"query risk_distribution {data_root}/sf0.001")


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_data(spark):
    def get_data_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    unscoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_dir = get_data_dir(scratch.materialize(spark.range(3)))
    assert unscoped_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    scratch_table = scratch.store(spark.range(3))
    scratch_file = Path(scratch_table.frame.inputFiles()[0].removeprefix("file://"))
    scratch.release(external_df, scratch_table)
    assert external_df.count() == 3 and not scratch_file.exists()
