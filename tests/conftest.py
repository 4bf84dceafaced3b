import pytest

from tests.awkward import write_edge_case_datasets
from tests.support import LARGE_DATA_CONF, settings, start_session, write_datasets
from tillstar.sources.datasets import DATASET_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    return start_session()


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_datasets(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(DATASET_SCHEMAS, ())
    )
