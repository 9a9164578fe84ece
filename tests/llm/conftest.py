"""Fixtures that provide corpus data directories."""

from collections.abc import Iterator
from pathlib import Path

import pytest

from tests.llm.corpus import write_edge_case_corpus
from tests.rows import write_table
from ticklake.llm.joins import MAX_BROADCAST_SETTING
from ticklake.llm.tables import CORPUS_TABLES
from ticklake.session import settings


@pytest.fixture(scope="session")
def sample_corpus(medium_market) -> str:
    return medium_market


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("empty_corpus"))
    for table in CORPUS_TABLES:
        write_table(Path(table.path(data_dir)), [], table.schema)
    return data_dir


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Force shuffle joins, as when the smaller side exceeds the broadcast threshold."""
    thresholds = {
        MAX_BROADCAST_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, thresholds):
        yield
