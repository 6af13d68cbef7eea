from contextlib import contextmanager

import pytest

from spendlens import build_session
from spendlens.operators import drilldown, joins, ranking
from spendlens.storage import files
from tests.odd_inputs import generate_edge_case_tables
from tests.support import data_dir, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    """Force the large-table code paths: range partitioning, salting and many shuffle partitions."""
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 0)
    monkeypatch.setattr(joins, "MAX_VIEW_BYTES", 0)
    monkeypatch.setattr(drilldown, "MAX_LISTED_VIEWS", 0)
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    ):
        yield


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory with saved views and requests, but no lines or export files."""
    tables = generate_edge_case_tables()
    query_tables = {
        name: tables[name] for name in tables if name.endswith(("views", "requests"))
    }
    return write_inputs(tmp_path_factory.mktemp("empty"), **query_tables)


@pytest.fixture(scope="session", params=["given", "odd"])
def folder(request):
    """Return a data directory, parametrized over the sample and edge-case datasets."""
    return (
        data_dir("sf0.01")
        if request.param == "given"
        else request.getfixturevalue("odd_dir")
    )


@pytest.fixture
def stop_publishing():
    """Return a context manager that fails a job after it writes a table's rows, before the commit."""

    @contextmanager
    def fail_before_commit(table_name: str):
        original_create_text = files.create_text

        def create_text_or_fail(spark, path: str, text: str) -> None:
            if f"/{table_name}/_versions/" in path:
                raise RuntimeError("stopped by the test")
            original_create_text(spark, path, text)

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "create_text", create_text_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return fail_before_commit
