import os

import pytest

from rxflow.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="rxflow-tests")
    yield session


@pytest.fixture(scope="session")
def data_root():
    # The folder holding sf0.001, sf0.01 and sf0.1 (and the odd-rows copy).
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root):
    return os.path.join(data_root, "sf0.01")
