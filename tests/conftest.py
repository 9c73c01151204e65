from contextlib import chdir

import pytest

from smeltery.runtime.session import get_local_session
from smeltery.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_datasets
from tests.helpers import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC session in which even tiny inputs span multiple shuffle partitions.

    It starts outside the repository so that, as on a cluster, workers cannot import this package.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    overrides = {
        "spark.checkpoint.dir": str(work_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with chdir(work_dir):
        session = get_local_session(4, overrides)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark):
    return Warehouse.temporary(spark)
