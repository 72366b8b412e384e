"""Shared fixtures.  Every row built in these tests is invented for them."""

from __future__ import annotations

import os

import pytest

from capstan import session as S


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = S.build_session("local[4]", app_name="capstan-tests", shuffle_partitions=4,
                              checkpoint_dir=str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01 and sf0.1 tables."""
    return os.environ["TEST_DATA_DIR"]
