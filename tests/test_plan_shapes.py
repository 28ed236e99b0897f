"""Tests for physical plan properties that result checks on small datasets cannot verify."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from wardlight.cli import QUERIES
from wardlight.jobs.publishing import ANALYSES


@pytest.fixture
def plans_of(spark, data_root, monkeypatch, capsys):
    """Return a function that lists the physical plans of a query's intermediate writes, then of its result."""
    original_write = DataFrameWriter.parquet
    captured_dfs = []

    def record_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    def get_plans(query):
        captured_dfs.append(QUERIES[query](spark, f"{data_root}/sf0.001"))
        for df in captured_dfs:
            df.explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return get_plans


@pytest.mark.parametrize("analysis", ANALYSES)
def test_analysis_prunes_columns_and_stays_in_the_jvm(plans_of, analysis):
    plans = "".join(plans_of(analysis))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plans)
    assert re.search(r"FileScan parquet \[(.*?)\]", plans)[1].count(",") < 8


@pytest.mark.parametrize(
    "query", ["doctor_scorecard", "hospital_efficiency", "patient_cost_deciles"]
)
def test_providers_and_patients_are_not_shuffled_to_single_partition(plans_of, query):
    for exchange_child in re.findall(
        r"Exchange SinglePartition.*\n(.*)", "".join(plans_of(query))
    ):
        assert re.search(
            r"HashAggregate\(keys=\[(total_patients|decile)#\w+\]", exchange_child
        )


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [("care_episodes", 1), ("readmission_rates", 2), ("negative_bills", 0)],
)
def test_number_of_shuffles(plans_of, query, shuffles):
    assert plans_of(query)[-1].count("Exchange") == shuffles


def test_filter_is_pushed_down_to_scan(plans_of):
    assert "LessThan(billing_amount,0.00)" in plans_of("negative_bills")[-1]


def test_top_doctors_applies_window_group_limit_before_shuffle(plans_of):
    assert re.search(
        r"WindowGroupLimit .*Partial", plans_of("top_doctors_per_hospital")[-1]
    )


def test_doctor_ranking_reuses_range_partitioning(plans_of):
    assert not re.search(r"Exchange \w+\(_slice", "".join(plans_of("doctor_scorecard")))


def test_hospital_quartiles_sort_only_measures_and_names(plans_of):
    plans = "".join(plans_of("hospital_efficiency"))
    assert re.findall(r"rangepartitioning\((\w+)#", plans) == [
        "measure",
        "total_patients",
    ]
