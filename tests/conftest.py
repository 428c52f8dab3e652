import os
from pathlib import Path

import pytest

from staylens.session import get_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.driver.memory": "8g",
        # Disable the optimising JIT compiler: hundreds of tiny jobs gain nothing from it, and it competes for cores.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def job_folder(tmp_path, monkeypatch) -> str:
    """Redirect the output of jobs run by queries to a temporary directory that tests can inspect."""
    for module_name in ("evaluation", "models", "segments", "streams", "tuning"):
        monkeypatch.setattr(
            f"staylens.queries.{module_name}.scratch_folder",
            lambda spark: f"{tmp_path}/job",
        )
    return f"{tmp_path}/job"


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory) -> str:
    """Return the path to a copy of the small dataset with skewed keys, nulls, ties and unusual text injected."""
    output_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(small_data, output_dir)
    return output_dir
