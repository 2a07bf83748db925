"""Shared fixtures for the Spark session and fleet test datasets."""

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from odograph.session import start_session
from odograph.sources.inputs import Inputs
from odograph.sources.keyed_table import KeyedTable
from odograph.warehouse import Warehouse
from tests import fleets
from tests.settings import LARGE_DATA_CONF, changed_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    derby_log = tmp_path_factory.mktemp("derby") / "derby.log"
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of generated classes would overflow the default code cache.
        "spark.driver.extraJavaOptions": (
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m "
            f"-Dderby.stream.error.file={derby_log}"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the time zone, so use one with a half-hour offset and DST.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_fleet(
        tmp_path_factory.mktemp("messy"), **fleets.generate_dirty_fleet()
    )


@pytest.fixture
def messy(spark: SparkSession, messy_dir: str) -> Warehouse:
    return Warehouse.over(spark, messy_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return fleets.write_fleet(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Warehouse]:
    """Return a factory that builds a warehouse from pings. Vehicles default to one LCV, V1."""

    def build_warehouse(pings: list[dict], **tables: list[dict]) -> Warehouse:
        tables = {"vehicles": [fleets.vehicle()], **tables, "telemetry_events": pings}
        data_dir = fleets.write_fleet(tmp_path_factory.mktemp("fleet"), **tables)
        return Warehouse(Inputs(spark, data_dir))

    return build_warehouse


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that injects and expects a failure before ``table`` is written.

    The failure occurs in ``batch`` if given, otherwise in any batch.
    """

    @contextmanager
    def inject_failure(table: str, batch: str | None = None) -> Iterator[None]:
        original_write = KeyedTable._write

        def write_or_fail(
            self: KeyedTable, version: int, batch_name: str, changes: DataFrame
        ) -> None:
            if self.path.endswith(table) and batch in (None, batch_name):
                raise RuntimeError("stopped on purpose")
            original_write(self, version, batch_name, changes)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(KeyedTable, "_write", write_or_fail)
            yield

    return inject_failure
