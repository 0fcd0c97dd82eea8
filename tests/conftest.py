import os

import pytest

from loanshelf.session import build_session

# Folder holding the sf0.001, sf0.01, sf0.1 and odd table sets.
DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    yield session
    session.stop()
