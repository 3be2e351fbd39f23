from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from panier.session import build_session

    conf = {"spark.driver.memory": "6g", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="panier-tests-")}
    spark = build_session("local[4]", 8, "panier-tests", **conf)
    yield spark
    spark.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="panier-run-")
