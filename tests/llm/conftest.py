import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """The shared session with fewer shuffle partitions, since each may launch a Python task."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
