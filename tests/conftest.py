import os
from pathlib import Path

import pytest

from fieldtoll.session import get_session

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        # Mimic a cluster, where executors cannot import the library from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
    }
    return get_session("local[*]", settings)


@pytest.fixture(scope="session")
def datasets() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(datasets) -> str:
    return str(datasets / "sf0.01")
