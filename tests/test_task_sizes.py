"""Tests that task count, rather than task size, grows with the input. All patient data is synthetic."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_admission, assert_same_rows, frame, settings, values
from wardlight.operators.skew import apply_per_group
from wardlight.plans import billing, readmissions
from wardlight.session import HOT_KEY_ROWS, TASK_ROWS

SMALL_TASK_CONF = {TASK_ROWS: "100", "spark.sql.shuffle.partitions": "2"}


@pytest.fixture
def admissions(spark):
    """Return 2,000 admissions: four for each of 400 patients, and 400 sharing a placeholder name."""
    names = [f"Pat {i % 400}" for i in range(1600)] + ["Unknown"] * 400
    rows = [
        make_admission(i // 20, name=name, hospital=f"Ward {i % 3}")
        for i, name in enumerate(names)
    ]
    return frame(spark, rows).coalesce(2)


def assert_parallelized_with_same_result(spark, report, admissions):
    sc = spark.sparkContext
    expected = report(admissions).toArrow()
    sc.setLocalProperty("spark.jobGroup.id", report.__name__)
    try:
        with settings(spark, SMALL_TASK_CONF):
            assert_same_rows(report(admissions), expected)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(report.__name__))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    assert max(stage.numTasks for stage in stages) >= 20


def test_non_skewed_groups_are_distributed_when_hot_key_is_present(spark, admissions):
    def select_partition_id(df):
        return df.select(F.spark_partition_id().alias("task"))

    with settings(spark, SMALL_TASK_CONF | {HOT_KEY_ROWS: "100"}):
        partition_ids = apply_per_group(
            admissions,
            ["name"],
            ordinary=select_partition_id,
            hot=lambda df: select_partition_id(df).limit(0),
        )
        sizes = values(partition_ids.groupBy("task").count(), "count")
    assert sum(sizes) == 1600 and max(sizes) < 200


def test_billing_cube_parallelism_scales_with_row_count(spark, admissions):
    assert_parallelized_with_same_result(spark, billing.billing_cube, admissions)


def test_readmission_rates_parallelism_scales_with_row_count(spark, admissions):
    assert_parallelized_with_same_result(
        spark, readmissions.readmission_rates, admissions
    )


def test_care_episodes_parallelism_scales_with_row_count(spark, admissions):
    assert_parallelized_with_same_result(spark, readmissions.care_episodes, admissions)
