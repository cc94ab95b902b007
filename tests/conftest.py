import pytest
from pyspark.sql import DataFrameWriter

from goalcast.session import build_session
from goalcast.sources.tables import SCHEMAS
from tests.odd_rows import make_edge_case_tables
from tests.support import data_dir, read_rows, write_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        # On tiny inputs the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def shuffled(configure, monkeypatch) -> list[int]:
    """Record the size in bytes of each shuffle in a test's writes, with auto-broadcast off to simulate large tables."""
    configure(
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    shuffle_sizes = []

    def record_shuffles(plan) -> None:
        if plan.nodeName() == "Exchange":
            shuffle_sizes.append(plan.metrics().apply("dataSize").value())
        for i in range(plan.children().size()):
            record_shuffles(plan.children().apply(i))

    def instrument_write(write):
        def wrapper(writer, *args, **kwargs):
            execution = writer._df._jdf.queryExecution()
            execution.toRdd().count()
            record_shuffles(execution.executedPlan())
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter, name, instrument_write(getattr(DataFrameWriter, name))
        )
    return shuffle_sizes


@pytest.fixture
def scanned(spark, monkeypatch) -> list[str]:
    """Record each scan in a test's writes, counts and collects: a file path, or a cached relation's column names."""
    sources = []

    def record_scans(df) -> None:
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        for leaf in map(leaves.apply, range(leaves.size())):
            if leaf.nodeName() == "LogicalRelation":
                sources.append(leaf.relation().location().rootPaths().head().toString())
            elif leaf.nodeName() == "InMemoryRelation":
                sources.append(" ".join(leaf.schema().fieldNames()))

    def instrument_action(action):
        def wrapper(instance, *args, **kwargs):
            record_scans(
                instance._df if isinstance(instance, DataFrameWriter) else instance
            )
            return action(instance, *args, **kwargs)

        return wrapper

    dataframe_cls = type(spark.range(0))
    for cls, name in [
        (DataFrameWriter, "parquet"),
        (dataframe_cls, "collect"),
        (dataframe_cls, "count"),
    ]:
        monkeypatch.setattr(cls, name, instrument_action(getattr(cls, name)))
    return sources


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a data directory with the smallest sample tables plus handwritten edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    edge_cases = make_edge_case_tables()
    for table in SCHEMAS:
        write_rows(
            folder / f"{table}.parquet",
            table,
            read_rows(data_dir("sf0.001"), table) + edge_cases.get(table, []),
        )
    return str(folder)
