"""Shared pytest fixtures."""

import os
from contextlib import ExitStack

import pytest

from courselake.session import build_session, changed_settings
from courselake.sources.lake import Lake
from tests.awkward import write_edge_case_tables
from tests.support import get_physical_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.default.parallelism": "8",
        "spark.driver.memory": "6g",
        "spark.log.level": "FATAL",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request):
    """Run the test once with default settings and once with ``as_if_large``."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def largest_batch_bytes(spark, monkeypatch, tmp_path_factory):
    """Return a function that reports the largest ``mapInArrow`` input batch size in bytes."""
    dataframe_cls = type(spark.range(0))
    sizes_dir = tmp_path_factory.mktemp("batches")
    map_in_arrow = dataframe_cls.mapInArrow

    def record_batch_size(batch):
        (sizes_dir / str(batch.nbytes)).touch()
        return batch

    def patched_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(record_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", patched_map_in_arrow)
    return lambda: max(int(size_file.name) for size_file in sizes_dir.iterdir())


@pytest.fixture
def plans_run(spark, monkeypatch):
    """Capture the physical plan of each DataFrame the test collects or writes to Parquet."""
    dataframe_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    plans = []
    collect = dataframe_cls.collect
    parquet = writer_cls.parquet
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: plans.append(get_physical_plan(df)) or collect(df),
    )
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda writer, path: plans.append(get_physical_plan(writer._df))
        or parquet(writer, path),
    )
    return plans


@pytest.fixture
def lake(spark):
    return Lake.temporary(spark)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "awkward-large", "empty"])
def data_dir(request, configure):
    """Return each input directory. The large variant also changes ANSI mode and the time zone."""
    name, _, variant = request.param.partition("-")
    if variant:
        request.getfixturevalue("as_if_large")
        configure(
            {
                "spark.sql.ansi.enabled": "false",
                "spark.sql.session.timeZone": "America/Los_Angeles",
            }
        )
    return request.getfixturevalue(f"{name}_dir")
