"""One-off runs of the streaming jobs. Each streams an entire table from a dataset directory to scratch storage."""

from pyspark.sql import DataFrame, SparkSession

from wardlight.scratch import scratch_path
from wardlight.sources.dataset import read_admissions, stream_table
from wardlight.streaming.alerts import BillingAlerts, CriticalAlerts, ReadmissionAlerts
from wardlight.streaming.ingest import CleanAndLoad
from wardlight.streaming.live_tables import (
    CurrentStays,
    EmergencyWindows,
    MonthlyRevenue,
    OpenStays,
)


def stream_clean_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load the raw records as a stream and return the resulting table."""
    return CleanAndLoad(spark, _stream_scratch_path(spark)).run(
        stream_table(spark, data_dir, "raw_admissions")
    )


def stream_current_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current version of every stay in the update feed."""
    return CurrentStays(spark, _stream_scratch_path(spark)).run(
        _stream_updates(spark, data_dir)
    )


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's stay counts and revenue by month and insurer, net of corrections and voids."""
    return MonthlyRevenue(spark, _stream_scratch_path(spark)).run(
        _stream_updates(spark, data_dir)
    )


def stream_open_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open stay counts per hospital, combining the stored table with the update feed."""
    return OpenStays(
        spark, _stream_scratch_path(spark), read_admissions(spark, data_dir)
    ).run(_stream_updates(spark, data_dir))


def stream_emergency_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's admission counts and emergency share per condition over 7-day sliding windows."""
    return EmergencyWindows(spark, _stream_scratch_path(spark)).run(
        _stream_updates(spark, data_dir)
    )


def stream_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for stays in the feed that reached the critical risk tier."""
    return CriticalAlerts(spark, _stream_scratch_path(spark)).run(
        _stream_updates(spark, data_dir)
    )


def stream_billing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for bills in the feed that are anomalous relative to the stored table's peer statistics."""
    return BillingAlerts(
        spark, _stream_scratch_path(spark), read_admissions(spark, data_dir)
    ).run(_stream_updates(spark, data_dir))


def stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for admissions in the feed within 30 days of a discharge."""
    return ReadmissionAlerts(spark, _stream_scratch_path(spark)).run(
        _stream_updates(spark, data_dir)
    )


def _stream_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "admission_updates")


def _stream_scratch_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
