"""Shared fixtures. The TEST_DATA_DIR environment variable points to the sample data."""

from __future__ import annotations

import pytest

from stumpline.session import with_settings
from tests.support.documents import write_edge_case_raw_tables, write_raw_tables
from tests.support.messy_tables import make_messy_tables, write_stored_tables
from tests.support.sessions import LARGE_SCALE_CONF, local_session, sample_dir


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture
def as_if_large(spark):
    with with_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def sample():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory):
    """Return a data directory of synthetic, deliberately dirty tables."""
    folder = tmp_path_factory.mktemp("messy")
    write_edge_case_raw_tables(folder)
    return write_stored_tables(folder, make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_raw_tables(folder, [], {}, [])
    return write_stored_tables(folder, {})


@pytest.fixture
def messy_as_if_large(messy, as_if_large):
    return messy


@pytest.fixture(params=["sample", "messy_as_if_large", "empty"])
def data_dir(request):
    """Run a test on realistic data with small-table query plans, dirty data with large-table plans, and empty data."""
    return request.getfixturevalue(request.param)
