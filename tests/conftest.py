import os

import pytest

from tickline.runtime import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=8, shuffle_partitions=8, app="tickline-tests")
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.1")


@pytest.fixture()
def dirs(tmp_path):
    src, stage, run = tmp_path / "src", tmp_path / "stage", tmp_path / "run"
    for d in (src, stage, run):
        d.mkdir()
    return str(src), str(stage), str(run)


@pytest.fixture()
def one_file_each(spark):
    spark.conf.set("tickline.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("tickline.stream.maxFilesPerTrigger")
