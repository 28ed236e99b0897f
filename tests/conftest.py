import os
import uuid
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from tests.awkward import generate_edge_case_tables, write_dataset
from tests.support import LARGE_SCALE_CONF, settings
from wardlight.cli import QUERIES
from wardlight.session import build_session
from wardlight.sources import catalog
from wardlight.sources.dataset import table_path


class Dataset(NamedTuple):
    folder: str
    admissions: list[dict]
    results: dict[str, Future]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "wardlight-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "checkpoints"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the datasets sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def prepared_datasets():
    return {}


@pytest.fixture(params=["realistic", "awkward at scale", "empty"])
def dataset(request, spark, data_root, tmp_path_factory, prepared_datasets):
    """A dataset with cached results for every `query` parameter the selected tests pair with it.

    A query on so few rows barely uses one core, so all queries run concurrently on first use.
    """
    kind = request.param
    if kind not in prepared_datasets:
        if kind == "realistic":
            folder = f"{data_root}/sf0.01"
        else:
            folder = write_dataset(
                tmp_path_factory.mktemp("dataset"),
                {} if kind == "empty" else generate_edge_case_tables(),
            )
        cases = [
            item.callspec.params
            for item in request.session.items
            if hasattr(item, "callspec")
        ]
        query_names = {
            case["query"]: None
            for case in reversed(cases)
            if case.get("dataset") == kind
        }
        with settings(
            spark, LARGE_SCALE_CONF if "at scale" in kind else {}
        ), ThreadPoolExecutor(6) as pool:
            results = {
                name: pool.submit(
                    lambda run_query: run_query(spark, folder).toArrow(), QUERIES[name]
                )
                for name in query_names
            }
        prepared_datasets[kind] = Dataset(
            folder, pq.read_table(table_path(folder, "admissions")).to_pylist(), results
        )
    return prepared_datasets[kind]


@pytest.fixture
def result(spark, dataset, query):
    """The result of running `query` on `dataset`, as a DataFrame."""
    return spark.createDataFrame(dataset.results[query].result())


@pytest.fixture
def table(spark):
    """A unique table name. The table is dropped on teardown."""
    name = f"admissions_{uuid.uuid4().hex}"
    yield name
    catalog.drop_table(spark, name)
