"""Tests for batch job idempotency and recovery after interruption."""

from datetime import date, timedelta
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_TIMESTAMP,
    make_admission,
    assert_same_rows,
    parametrize_query,
    make_clean_row,
    frame,
    make_raw_record,
    stopping,
    update,
    values,
    write_csv,
)
from wardlight.jobs import (
    closing,
    full_run,
    loading,
    maintenance,
    publishing,
    summaries,
)
from wardlight.jobs.dimensions import DIMENSIONS
from wardlight.plans.risk import risk_segments
from wardlight.plans.updates import stays_as_of
from wardlight.schema import COLUMNS, FIELDS, RAW_FIELDS, TABLE_SCHEMA, UPDATE_SCHEMA
from wardlight.sources import catalog, csv_files, editions
from wardlight.sources.dataset import SCHEMAS


@pytest.fixture
def filled(spark, table, tmp_path):
    """Create a table with two identical Pat One rows and one Pat Two row, and return its name."""
    catalog.create_table(spark, table, str(tmp_path / "ward's tables, 100%"))
    catalog.append_rows(
        frame(
            spark, [make_admission(), make_admission(), make_admission(name="Pat Two")]
        ),
        table,
    )
    return table


def names(spark, table):
    return sorted(values(catalog.scan_table(spark, table), "name"))


def make_clean_extract(spark, *rows):
    return frame(spark, rows, SCHEMAS["clean_extract"])


def test_append_matches_columns_by_name_and_scan_is_a_snapshot(spark, filled):
    snapshot_df = catalog.scan_table(spark, filled)
    catalog.append_rows(
        frame(spark, [make_admission(name="Pat Three")]).select(*reversed(COLUMNS)),
        filled,
    )
    assert snapshot_df.count() == 3
    assert names(spark, filled) == ["Pat One", "Pat One", "Pat Three", "Pat Two"]


def test_recreated_table_is_empty_with_declared_schema(spark, filled):
    catalog.recreate_table(spark, filled)
    assert spark.table(filled).schema == TABLE_SCHEMA
    assert names(spark, filled) == []


def test_scan_restores_a_partition_column(spark, table):
    admissions_df = frame(spark, [make_admission(0), make_admission(1)])
    admissions_df.write.partitionBy("admission_date").saveAsTable(table)
    assert_same_rows(catalog.scan_table(spark, table), admissions_df)


def test_view_can_be_scanned_but_not_replaced(spark, filled):
    spark.table(filled).filter("name = 'Pat Two'").createOrReplaceTempView(
        "only_pat_two"
    )
    assert names(spark, "only_pat_two") == ["Pat Two"]
    with pytest.raises(ValueError, match="unpartitioned Parquet"):
        maintenance.deduplicate_table(spark, "only_pat_two")


def test_load_new_rows_is_idempotent(spark, filled, tmp_path):
    new_rows = [
        make_clean_row(name="New", bill=bill, medication=None)
        for bill in (5.001, 5.002)
    ]
    clean_df = make_clean_extract(spark, make_clean_row(bill=100.004), *new_rows)
    quarantine_dir = str(tmp_path / "quarantine")
    assert values(loading.load_new_rows(clean_df, filled, quarantine_dir), "name") == [
        "New"
    ]
    assert loading.load_new_rows(clean_df, filled, quarantine_dir).isEmpty()
    assert names(spark, filled) == ["New", "Pat One", "Pat One", "Pat Two"]


@pytest.mark.parametrize("after_writing", [False, True])
def test_atomic_file_load_resumes_without_loading_a_file_twice(
    spark, table, tmp_path, after_writing
):
    initial_rows = [make_clean_row(1, name="One")] * 2 + [
        make_clean_row(2, name="Two"),
        make_clean_row(2, name=None),
    ]
    full_extract_df = make_clean_extract(
        spark, *initial_rows, make_clean_row(3, name="Three", bill=None)
    )
    destinations = table, str(tmp_path / "ledger"), str(tmp_path / "quarantine")
    loading.load_files_atomically(
        make_clean_extract(spark, *initial_rows), *destinations
    )
    with stopping(catalog, "replace_files", after_writing):
        loading.load_files_atomically(full_extract_df, *destinations)
    for _ in range(2):
        assert sorted(
            values(loading.load_files_atomically(full_extract_df, *destinations))
        ) == [
            (1, 2, 0, "loaded", 2, D(200)),
            (2, 2, 1, "refused", 0, None),
            (3, 1, 0, "loaded", 1, None),
        ]
        assert names(spark, table) == ["One", "One", "Three"]


def test_corrected_file_loads_under_same_name_and_table_supports_merge_and_deduplication(
    spark, table, tmp_path
):
    def write_and_load(filename, *rows):
        clean_df = csv_files.read_clean_csv(
            spark, write_csv(tmp_path / "clean" / filename, FIELDS, rows)
        )
        ledger_df = loading.load_files_atomically(
            clean_df, table, str(tmp_path / "ledger"), str(tmp_path / "quarantine")
        )
        return sorted(values(ledger_df, "status"))

    assert write_and_load("a.csv", make_clean_row(), make_clean_row(name="")) == [
        "refused"
    ]
    assert write_and_load("a.csv", make_clean_row(), make_clean_row()) == [
        "loaded",
        "refused",
    ]
    maintenance.deduplicate_table(spark, table)
    maintenance.merge_updates(
        frame(spark, [update(1, "admit", name="Pat Two")], UPDATE_SCHEMA), table
    )
    snapshot_df = catalog.scan_table(spark, table)
    assert write_and_load("b.csv", make_clean_row(name="Pat Three")) == [
        "loaded",
        "loaded",
        "refused",
    ]
    assert (
        names(spark, table)
        == sorted(values(spark.table(table), "name"))
        == ["Pat One", "Pat Three", "Pat Two"]
    )
    assert snapshot_df.count() == 2


def test_atomic_file_load_rejects_regular_table_without_modifying_it(
    spark, filled, tmp_path
):
    with pytest.raises(ValueError, match="by file"):
        loading.load_files_atomically(
            make_clean_extract(spark, make_clean_row()),
            filled,
            str(tmp_path / "l"),
            str(tmp_path / "q"),
        )
    assert len(names(spark, filled)) == 3


def test_failed_replace_preserves_existing_table(spark, filled):
    failing_df = spark.table(filled).withColumn(
        "age", F.when(F.col("name") == "Pat Two", F.raise_error(F.lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        catalog.replace_rows(
            failing_df.withColumn("age", F.col("age").cast("int")), filled
        )
    assert names(spark, filled) == ["Pat One", "Pat One", "Pat Two"]


def test_merge_updates_is_idempotent(spark, filled):
    updates = [
        update(1, "amend", hour=2, bill=7),
        update(2, "void", hour=1),
        update(3, "void", name="Pat Two"),
        update(4, "void", name="Nobody"),
    ]
    for _ in range(2):
        maintenance.merge_updates(frame(spark, updates, UPDATE_SCHEMA), filled)
        assert values(spark.table(filled), "name", "billing_amount") == [("Pat One", 7)]


def test_merge_ignores_late_arriving_stale_updates(spark, filled):
    def merge_and_read(*updates):
        maintenance.merge_updates(frame(spark, updates, UPDATE_SCHEMA), filled)
        return sorted(
            values(catalog.scan_table(spark, filled), "name", "billing_amount")
        )

    assert merge_and_read(
        update(1, "discharge", 5, bill=7), update(2, "void", 5, name="Pat Two")
    ) == [("Pat One", 7)]
    maintenance.deduplicate_table(spark, filled)
    assert merge_and_read(update(3, "admit", 1, stay=None, bill=None)) == [
        ("Pat One", 7)
    ]
    assert merge_and_read(
        update(4, "admit", 1, name="Pat Two"), update(5, "amend", 5, bill=8)
    ) == [("Pat One", 8)]


def test_expiry_deletes_old_and_uncommitted_versions_and_purge_deletes_all(
    spark, filled, tmp_path
):
    def list_stored_versions():
        return sorted(
            path.name.split("-")[1] for path in tmp_path.glob(f"*/{filled}-*")
        )

    with stopping(catalog.folders, "create"):
        maintenance.deduplicate_table(spark, filled)
    for _ in range(2):
        maintenance.deduplicate_table(spark, filled)
    assert list_stored_versions() == ["v1", "v2", "v2", "v3"]
    for _ in range(2):
        assert catalog.expire_versions(
            spark, filled, keep=2
        ) == [] and list_stored_versions() == ["v2", "v3"]
        retained_dirs = catalog.versions(spark, filled).values()
        assert [names(spark, path) for path in retained_dirs] == [
            ["Pat One", "Pat Two"]
        ] * 2
    assert catalog.drop_table(spark, filled, purge=True) == list_stored_versions() == []


def test_expiry_reports_external_directories_without_deleting_them(
    spark, table, tmp_path
):
    frame(spark, [make_admission()] * 2).write.saveAsTable(
        table, path=str(tmp_path / "theirs")
    )
    maintenance.deduplicate_table(spark, table)
    for skipped_dirs in (
        catalog.expire_versions(spark, table, keep=1),
        catalog.drop_table(spark, table, purge=True),
    ):
        assert [Path(path).name for path in skipped_dirs] == ["theirs"]
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"] and len(
        names(spark, str(tmp_path / "theirs"))
    ) == 2


def test_close_months_is_incremental_and_ignores_stale_updates(spark, tmp_path):
    # An update's id is also its arrival offset in days from January 1.
    updates = [
        update(1, "amend", 5, bill=70),
        update(40, "admit", 1, bill=5),
        update(70, "void", 9),
    ]
    admissions_df = frame(
        spark, [make_admission(), make_admission(), make_admission(1)]
    )
    updates = frame(spark, updates, UPDATE_SCHEMA)
    january_row = (date(2026, 1, 1), "North", date(2024, 1, 1), 3, 2, 300, 170)
    assert values(
        closing.close_months(
            admissions_df, updates, str(tmp_path), through=date(2026, 2, 28)
        )
    ) == [january_row]
    january_files = set(tmp_path.glob("2026-01-01/**/*"))
    march_row = (date(2026, 3, 1), "North", date(2024, 1, 1), 2, 1, 170, 100)
    assert sorted(
        values(closing.close_months(admissions_df, updates, str(tmp_path)))
    ) == [january_row, march_row]
    assert set(tmp_path.glob("2026-01-01/**/*")) == january_files


@parametrize_query("build_star_schema")
def test_star_schema_preserves_admissions_and_has_one_key_per_dimension_value(
    spark, dataset, result
):
    admissions_df = frame(spark, dataset.admissions)
    assert_same_rows(result.select(*COLUMNS), admissions_df)
    assert_same_rows(
        result.select("name", "risk_tier"),
        risk_segments(admissions_df).select("name", "risk_tier"),
    )
    for dimension, columns in DIMENSIONS.items():
        rows = set(values(result, f"{dimension}_key", *columns))
        assert (
            len(rows)
            == len({row[0] for row in rows} - {None})
            == len({row[1:] for row in rows})
        )


def test_deduplicate_table_is_idempotent(spark, filled):
    assert values(
        maintenance.deduplicate_table(spark, filled), "rows_before", "rows_after"
    ) == [(3, 2)]
    assert values(
        maintenance.deduplicate_table(spark, filled), "rows_before", "rows_after"
    ) == [(2, 2)]
    assert spark.table(filled).schema == TABLE_SCHEMA


def test_history_supports_point_in_time_queries(spark, tmp_path):
    updates = [
        update(1, "admit", 1, bill=1),
        update(2, "amend", 2, bill=2),
        update(3, "void", 3),
        update(4, "amend", 4),
    ]
    history_df = maintenance.publish_history(
        frame(spark, updates, UPDATE_SCHEMA), str(tmp_path)
    )
    snapshots = [
        stays_as_of(history_df, F.lit(BASE_TIMESTAMP + timedelta(hours=hour)))
        for hour in range(5)
    ]
    assert [values(snapshot_df, "billing_amount") for snapshot_df in snapshots] == [
        [],
        [1],
        [2],
        [],
        [100],
    ]
    assert snapshots[0].schema == TABLE_SCHEMA


def test_summary_counts_batch_exactly_once_after_interruption(spark, tmp_path):
    summary_dir = str(tmp_path)
    clean_df = make_clean_extract(
        spark,
        make_clean_row(bill=50.0),
        make_clean_row(bill=None),
        make_clean_row(name="NA"),
    )
    summaries.create_monthly_summary(frame(spark, [make_admission()]), summary_dir)
    with stopping(editions.folders, "mark_complete"):
        summaries.add_to_monthly_summary(clean_df, "monday", summary_dir)
    assert [
        summaries.add_to_monthly_summary(clean_df, "monday", summary_dir)
        for _ in range(2)
    ] == [True, False]
    assert values(
        summaries.read_monthly_summary(spark, summary_dir), "admissions", "avg_billing"
    ) == [(3, 75)]


def test_dashboard_refresh_is_atomic(spark, filled, tmp_path, monkeypatch):
    def read_admissions_kpi():
        return values(
            editions.read_published(spark, dashboard_dir, "kpi_summary"), "admissions"
        )

    dashboard_dir = str(tmp_path / "dashboard")
    publishing.refresh_dashboard(spark, filled, dashboard_dir)
    catalog.append_rows(frame(spark, [make_admission()]), filled)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="no_column"):
        patch.setitem(
            publishing.PANELS,
            "insurer_billing",
            publishing.Panel(lambda df: df.select("no_column"), ""),
        )
        publishing.refresh_dashboard(spark, filled, dashboard_dir)
    assert read_admissions_kpi() == [3]
    publishing.refresh_dashboard(spark, filled, dashboard_dir)
    assert read_admissions_kpi() == [4]


def test_full_run_resumes_after_interruption_in_each_stage(
    spark, filled, tmp_path, monkeypatch
):
    records = [
        make_raw_record(),
        make_raw_record(),
        make_raw_record(name="Pat Two"),
        make_raw_record(age=""),
        make_raw_record(doctor=""),
    ]
    run_args = (
        spark,
        write_csv(tmp_path / "raw/a.csv", RAW_FIELDS, records),
        filled,
        str(tmp_path / "run"),
    )
    completed_stage = None
    for stage in ("clean_csv_files", "reload_table", "publish_analyses"):
        with stopping(full_run, stage, after_it=True):
            full_run.run_from_raw_files(*run_args)
        if completed_stage:
            monkeypatch.setattr(
                full_run,
                completed_stage,
                lambda *_: pytest.fail("A finished stage ran again."),
            )
        completed_stage = stage

    counts = dict(values(full_run.run_from_raw_files(*run_args)))
    assert list(counts.values())[:6] == [5, 1, 1, 3, 1, 2]
    assert (len(counts), counts["risk_segments"], counts["billing_anomalies"]) == (
        16,
        2,
        0,
    )
    assert names(spark, filled) == ["Pat One", "Pat Two"]
    assert (
        "z_score"
        in editions.read_published(
            spark, str(tmp_path / "run/reports"), "billing_anomalies"
        ).columns
    )
