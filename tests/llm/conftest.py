"""Shared configuration for the corpus tests."""

import pytest

from ratingscope.llm import workspace
from ratingscope.session import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_tasks(spark):
    """Use three tasks per stage to exercise partitioning while keeping small stages fast."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(workspace, "parallelism", lambda _: 3)
        with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
            yield
