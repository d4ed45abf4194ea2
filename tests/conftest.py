from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache
from pathlib import Path

import pytest

from pitlake.plans.cleaning.cleaners import CLEANERS
from pitlake.sources.processed import write_processed
from pitlake.sources.tables import read_entity
from tests.support import large_table_session, start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def at_scale(spark):
    return large_table_session(spark)


@pytest.fixture(scope="session")
def processed(spark, data_dir, tmp_path_factory) -> Callable[[str], str]:
    """Provide a function that builds the processed layer once per scale factor and returns its path."""

    @cache
    def build_processed_layer(scale_factor: str) -> str:
        output_dir = str(tmp_path_factory.mktemp("processed"))
        for cleaner in CLEANERS:
            raw_df = read_entity(spark, str(data_dir / scale_factor), cleaner.entity)
            write_processed(cleaner.clean(raw_df), output_dir, cleaner.entity)
        return output_dir

    return build_processed_layer
