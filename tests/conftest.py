import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from bibliomart.session import build_session, overridden
from tests.building import write_tables
from tests.odd_corpus import generate_edge_case_corpus

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "4g",
        # Use small pages: every sort and aggregation zeroes a memory page first, regardless of row count.
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={temp_dir}",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied() -> str:
    """Return the path to the supplied dataset at the smallest scale factor that exercises every job."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> str:
    """Write small edge-case tables with nulls, duplicates, orphaned references, extreme values and malformed pages."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_corpus())


@pytest.fixture(params=["supplied", "odd"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes the given rows as tables in a new directory. Unspecified tables are empty."""
    counter = count()
    return lambda **rows_by_table: write_tables(
        tmp_path / f"tables-{next(counter)}", **rows_by_table
    )


@pytest.fixture
def plans_of(monkeypatch, capsys) -> Callable[[DataFrame], str]:
    """Return a function that captures the physical plans of a DataFrame and of all intermediate writes."""
    original_writer = ClassicDataFrame.write.fget

    def explain_and_get_writer(df: DataFrame) -> DataFrameWriter:
        df.explain()
        return original_writer(df)

    def capture_plans(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    monkeypatch.setattr(ClassicDataFrame, "write", property(explain_and_get_writer))
    return capture_plans


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(overridden(spark, settings))
