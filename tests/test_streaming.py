"""Tests that streaming jobs match the reference SQL across out-of-order input, micro-batches and restarts."""

import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    frame,
    run_sql,
    settings,
    stopping,
    update,
    values,
)
from wardlight.sources.dataset import SCHEMAS, read_admissions, stream_parquet
from wardlight.streaming import sql
from wardlight.streaming.alerts import BillingAlerts, CriticalAlerts, ReadmissionAlerts
from wardlight.streaming.ingest import CleanAndLoad
from wardlight.streaming.keyed_table import KeyedTable, build_clustering_key
from wardlight.streaming.live_tables import (
    CurrentStays,
    EmergencyWindows,
    MonthlyRevenue,
    OpenStays,
)

EXPECTED_SQL = {
    CleanAndLoad: sql.CLEAN_AND_LOAD,
    CurrentStays: sql.CURRENT_STAYS,
    MonthlyRevenue: sql.MONTHLY_REVENUE,
    OpenStays: sql.OPEN_STAYS,
    EmergencyWindows: sql.EMERGENCY_WINDOWS,
    CriticalAlerts: sql.CRITICAL_ALERTS,
    BillingAlerts: sql.BILLING_ALERTS,
    ReadmissionAlerts: sql.READMISSION_ALERTS,
}


class StreamInputFolder:
    """Input directory for a file stream source. Each file is one micro-batch."""

    def __init__(self, spark, folder, table="admission_updates"):
        folder.mkdir()
        self.folder, self.schema = folder, SCHEMAS[table]
        self.stream = stream_parquet(spark, str(folder), self.schema, batch_bytes=1)

    def deliver(self, *rows):
        staging_path = self.folder / "_arriving"
        pq.write_table(make_arrow_table(rows, self.schema), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def delete_last_commit(job_dir):
    """Delete each checkpoint's last commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in job_dir.glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type", EXPECTED_SQL, ids=lambda job_type: job_type.__name__
)
def test_order_batching_restarts_and_replays_do_not_change_the_result(
    spark, tmp_path, job_type
):
    tables = generate_edge_case_tables(seed=1)
    data_dir = write_dataset(tmp_path, tables)
    table = "raw_admissions" if job_type is CleanAndLoad else "admission_updates"
    source = StreamInputFolder(spark, tmp_path / "inbox", table)
    rows = random.Random(0).sample(tables[table], len(tables[table]))
    static_dfs = (
        [read_admissions(spark, data_dir)]
        if job_type in (OpenStays, BillingAlerts)
        else []
    )

    source.deliver(*rows[0::4])
    source.deliver(*rows[1::4])
    job_type(spark, str(tmp_path / "job"), *static_dfs).run(source.stream)
    delete_last_commit(tmp_path / "job")
    source.deliver(*rows[2::4])
    source.deliver(*rows[3::4])
    # State initialized from the static table on the first run must survive later changes to that table.
    resumed_job = job_type(
        spark,
        str(tmp_path / "job"),
        *(admissions.limit(0) for admissions in static_dfs),
    )

    expected = run_sql(data_dir, EXPECTED_SQL[job_type])
    assert expected.num_rows > 0
    assert_same_rows(resumed_job.run(source.stream), expected)
    if job_type is CleanAndLoad:
        violations = {
            reason.violation
            for reasons in values(resumed_job.rejected(), "reasons")
            for reason in reasons
        }
        assert violations == {"null", "unreadable", "too_long", "out_of_range"}
        assert (
            resumed_job.rejected()
            .groupBy("row_id")
            .count()
            .filter("count > 1")
            .isEmpty()
        )


def test_voided_stay_is_restored_only_by_newer_update(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox")
    job = CurrentStays(spark, str(tmp_path / "job"))
    steps = [(update(1, "admit", 1), [1]), (update(2, "void", 3), [])]
    steps += [(update(3, "amend", 2), []), (update(4, "amend", 3), [4])]
    for change, expected_ids in steps:
        source.deliver(change)
        assert values(job.run(source.stream), "update_id") == expected_ids


def test_job_with_trigger_interval_keeps_processing_new_files(spark, tmp_path):
    source = StreamInputFolder(spark, tmp_path / "inbox")
    job = CurrentStays(spark, str(tmp_path / "job"))
    (query,) = job.start(source.stream, every="1 second")
    try:
        for update_id in (1, 2):
            source.deliver(update(update_id, "amend"))
            # Wait twice: the first call can return after a directory listing that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert values(job.result(), "update_id") == [update_id]
    finally:
        query.stop()


def test_revenue_retracts_superseded_values_across_restart(spark, tmp_path):
    def run_and_get_totals():
        return values(
            job.run(source.stream), "insurance_provider", "admissions", "total_billing"
        )

    source = StreamInputFolder(spark, tmp_path / "inbox")
    job = MonthlyRevenue(spark, str(tmp_path / "job"))
    source.deliver(update(1, "admit", 1, bill=100))
    assert run_and_get_totals() == [("Payer 1", 1, 100)]
    source.deliver(update(2, "amend", 2, bill=None))
    with stopping(KeyedTable, "merge", after_it=True):
        run_and_get_totals()
    assert run_and_get_totals() == [("Payer 1", 1, None)]
    source.deliver(update(3, "amend", 3, bill=7, insurance_provider=None))
    assert run_and_get_totals() == [(None, 1, 7)]
    source.deliver(update(4, "void", 4))
    assert run_and_get_totals() == []


def test_readmission_alert_uses_latest_discharge_with_out_of_order_events(
    spark, tmp_path
):
    source = StreamInputFolder(spark, tmp_path / "inbox")
    job = ReadmissionAlerts(spark, str(tmp_path / "job"))
    steps = [(update(1, "admit", day=40), []), (update(2, "discharge", stay=10), [30])]
    steps += [
        (update(3, "discharge", stay=39), [1]),
        (update(4, "discharge", stay=20), [1]),
    ]
    for change, expected_gaps in steps:
        source.deliver(change)
        assert values(job.run(source.stream), "gap_days") == expected_gaps


def test_keyed_table_matches_reference_dict_across_snapshots(spark, tmp_path):
    rng, expected = random.Random(0), {}
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], batches_per_fold=3
    )
    assert table.read().isEmpty()
    for batch_id in range(6):
        previous_rows = sorted(expected.items())
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        table.merge(
            frame(spark, changes, "key int, value int, deleted boolean"), batch_id
        )
        expected = {
            key: value
            for key, value in expected.items()
            if key not in [change[0] for change in changes]
        }
        expected |= {key: value for key, value, deleted in changes if not deleted}
        assert sorted(values(table.read())) == sorted(expected.items())
    assert sorted(values(table.read(before=5))) == previous_rows
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 2


def test_small_changes_are_compacted_without_rewriting_large_partitioned_snapshot(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key int, value int",
        ["key"],
        build_clustering_key(["key"]),
        2,
        slice_rows=100,
    )
    expected = dict.fromkeys(range(1000), 0)
    table.replace(frame(spark, expected.items(), table.schema), 0)
    for batch_id in range(1, 5):
        changes = [(0, batch_id, False), (batch_id, None, True)]
        table.merge(frame(spark, changes, f"{table.schema}, deleted boolean"), batch_id)
        expected = {
            key: value for key, value in expected.items() if key != batch_id
        } | {0: batch_id}
    assert sorted(values(table.read())) == sorted(expected.items())
    assert sorted(
        values(table.read(4, frame(spark, [(0,), (3,), (4,)], "key int")))
    ) == [(0, 3), (4, 0)]
    assert len(list(tmp_path.glob("*-snapshot-*"))) == 1 and len(table._parts()) == 2


@pytest.mark.parametrize(
    ("job_type", "kept", "changed"),
    [
        (MonthlyRevenue, "stays", "total_billing = 199907"),
        (OpenStays, "stays", "open_stays = 19"),
        (ReadmissionAlerts, "events", "gap_days = 3"),
    ],
)
def test_small_batch_prunes_files_of_large_state_table(
    spark, tmp_path, monkeypatch, job_type, kept, changed
):
    source = StreamInputFolder(spark, tmp_path / "inbox")
    job = job_type(
        spark,
        str(tmp_path / "job"),
        *([frame(spark, [])] if job_type is OpenStays else []),
    )
    setattr(job, kept, replace(getattr(job, kept), slice_rows=100))
    source.deliver(
        *(
            update(n, "admit", name=f"Pat {n}", hospital=f"H{n % 100}", stay=None)
            for n in range(2000)
        )
    )
    job.run(source.stream)

    original_scan = KeyedTable._scan
    scanned_files = set()

    def record_scan(table, *args):
        df = original_scan(table, *args)
        scanned_files.update(
            file.removeprefix("file://")
            for file in df.inputFiles()
            if f"/job/{kept}/" in file
        )
        return df

    monkeypatch.setattr(KeyedTable, "_scan", record_scan)
    day = -5 if job_type is ReadmissionAlerts else 0
    source.deliver(
        update(2000, "discharge", name="Pat 7", hospital="H7", day=day, bill=7)
    )
    assert job.run(source.stream).filter(changed).count() == 1
    assert 0 < sum(pq.read_metadata(file).num_rows for file in scanned_files) <= 400
