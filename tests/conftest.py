import pytest

from recallgap.session import session_builder
from recallgap.sources.store import Store
from recallgap.sources.versions import VersionedFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("recallgap-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def crash_before_commit(monkeypatch):
    """Return a function that makes a table's next commit fail after its files are written."""
    original_commit = VersionedFolder.commit
    paths_to_fail = set()

    def commit_or_fail(table, draft):
        if table.path in paths_to_fail:
            paths_to_fail.remove(table.path)
            raise RuntimeError("simulated crash")
        return original_commit(table, draft)

    monkeypatch.setattr(VersionedFolder, "commit", commit_or_fail)
    return lambda table: paths_to_fail.add(table.path)
