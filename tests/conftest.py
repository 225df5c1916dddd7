import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from contrail.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="contrail-tests-")
    session = build_session(master="local[*]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": scratch})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    """The smallest scale of the input tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def rules(spark, tables):
    from contrail.operators.quality import load_rules
    from contrail.sources.tables import read_table

    return load_rules(read_table(spark, tables, "quality_rules"))
