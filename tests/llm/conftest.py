"""Fixtures for the corpus operators."""

import pytest

from civitally import settings
from civitally.llm import blocks


@pytest.fixture
def small_limits(configure):
    """Lower the size thresholds so a small corpus exercises the large-scale code paths."""
    configure(blocks.BLOCK_BYTES.key, 20_000)
    configure(blocks.KEYS_PER_SHARD.key, 5_000)
    configure(settings.BROADCAST_ROWS.key, 0)
    configure(settings.HOT_KEY_ROWS.key, 60)
    configure(settings.EDGES_PER_TASK.key, 400)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
