import os
import shutil
from pathlib import Path

import pytest

from ridegain import Settings
from ridegain.outputs import Outputs
from ridegain.plans.population import ride_fact_build
from ridegain.session import build_session
from tests.made_up import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", options)


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def sample_fact_dir(spark, sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("sample-fact")
    ride_fact_build(spark, sample_dir, Settings(output_dir=str(output_dir)))
    return output_dir


@pytest.fixture
def with_sample_fact(sample_fact_dir, tmp_path):
    """Return settings whose output directory contains only the ride fact table built from the sample data."""
    return Settings(
        output_dir=str(shutil.copytree(sample_fact_dir, tmp_path / "outputs"))
    )


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, str(tmp_path / "outputs"))
