"""The Spark session and the data sets that the tests share."""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from skilltide.builtin_rules import default_rules
from skilltide.dataset import Dataset
from skilltide.feeds import FEEDS
from skilltide.plans.warehouse import Warehouse
from skilltide.rules import Rulebook
from skilltide.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_same_result,
    collect_sorted_rows,
    reference_sql_result,
)
from tests.support.tables import write_dataset


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """A local session. Its time zone is far from UTC, which no result may depend on."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rules() -> Rulebook:
    return default_rules()


@pytest.fixture
def run(spark, tmp_path_factory):
    """A query's rows on the given tables, once its SQL statement is seen to agree with it."""

    def rows(query, **tables):
        folder = write_dataset(tmp_path_factory.mktemp("rows"), **tables)
        result = query(spark, folder).toArrow()
        assert_same_result(result, reference_sql_result(query.__name__, folder))
        return collect_sorted_rows(result)

    return rows


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Tables full of ties, nulls, late rows and broken values, with one very hot posting."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The rules, and not a single posting."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def warehouse_dir(
    spark, rules, awkward_dir, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """The awkward history as a warehouse, half rebuilt and half merged, with further tables."""
    dataset = Dataset(spark, awkward_dir)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("warehouse"))
    for feed in FEEDS:
        warehouse.bronze(feed).adopt(dataset.bronze_path(feed))
    warehouse.silver.rebuild(
        dataset.sightings().filter("day(ingestion_date) > 15"), rules
    )
    warehouse.silver.merge(dataset.sightings())
    warehouse.update_gold()
    for name in ("posting_reviews", "skill_drafts", "landing_lines", "feed_responses"):
        shutil.copy(dataset.path(name), warehouse.folder)
    return warehouse.folder
