"""Shared test fixtures: a Spark session and input tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.tables import SCHEMAS
from tests.awkward_rows import make_edge_case_tables
from tests.support import CLUSTER_LIKE_SETTINGS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallyhouse-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    with session_settings(spark, CLUSTER_LIKE_SETTINGS):
        yield


def _to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


@pytest.fixture(scope="session")
def table(spark: SparkSession) -> Callable[[list[tuple], str], DataFrame]:
    """Build a DataFrame from tuples and a DDL schema or the name of an input table."""
    return lambda rows, schema: spark.createDataFrame(_to_arrow_table(rows, schema))


@pytest.fixture(scope="session")
def write_table(spark: SparkSession) -> Callable[[list[tuple], str, Path], None]:
    """Write tuples as one Parquet file with the schema of an input table."""
    return lambda rows, name, path: pq.write_table(_to_arrow_table(rows, name), path)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(write_table, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in make_edge_case_tables().items():
        write_table(rows, name, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_dir(write_table, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table([], name, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
