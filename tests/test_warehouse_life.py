"""Tests for running jobs sequentially against a shared warehouse."""

import json

import pytest

from forecourt.jobs import JOBS
from forecourt.sources.tables import DAILY_KPIS, ITEM_CHANGES, ORDERS, SALES


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_streaming_job_requires_append_only_source(spark, warehouse, name):
    with pytest.raises(ValueError, match="only gains files"):
        JOBS[name](spark, warehouse, warehouse)
    assert not warehouse.root.has("checkpoints")
