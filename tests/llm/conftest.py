from __future__ import annotations

import pytest

from tillbook.session import child_session


@pytest.fixture(scope="session")
def small_batches(cluster_like):
    """A session that splits even small inputs across many partitions and Arrow batches."""
    return child_session(
        cluster_like, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
