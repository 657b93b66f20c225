"""Shared fixtures: one local session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os

import pytest

from qoscube.session import build_session
from qoscube.sources.logs import read_messages, valid_records


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = build_session("local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": str(root / "checkpoints"),
                                   "spark.sql.warehouse.dir": str(root / "warehouse")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(os.path.normpath(data_root)), "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with odd rows next to the test tables")
    return path


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def folder(request):
    """The smallest tables, then those with odd rows."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, folder):
    """The valid messages of a topic in ``folder``, each once."""
    kept = {}

    def read(topic):
        if topic not in kept:
            kept[topic] = valid_records(read_messages(spark, folder), topic).collect()
        return kept[topic]
    return read


@pytest.fixture(scope="module")
def fields(records):
    """Each valid message of a topic with its line cut into fields; field 0 tells its kind."""
    return lambda topic: [(r, r["line"].split("\x7f" if topic == "qos_sample" else "|")) for r in records(topic)]
