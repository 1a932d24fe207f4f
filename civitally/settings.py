"""Size thresholds that select execution strategies. They affect speed and memory, never results.

Set them like any Spark setting, for example ``--conf spark.civitally.broadcastRows=200000``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting with a default value."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum row count for broadcasting a narrow lookup table.
BROADCAST_ROWS = IntSetting("spark.civitally.broadcastRows", 1_000_000)

# A join key with more rows than this is treated as skewed and split into buckets of about this size.
HOT_KEY_ROWS = IntSetting("spark.civitally.hotKeyRows", 100_000)

# Number of graph edges that one task contracts in memory.
EDGES_PER_TASK = IntSetting("spark.civitally.edgesPerTask", 500_000)

# Maximum number of state store partitions for a streaming aggregation, applied on its first start.
STATE_PARTITIONS = IntSetting("spark.civitally.statePartitions", 16)

# The neighbour search bisects bounding boxes until both the points in each box and the average
# comparisons per pair of boxes are within this limit.
COMPARISONS_PER_PAIR = IntSetting("spark.civitally.comparisonsPerPair", 2000)

# An incremental aggregate table is compacted into a single load when its load count exceeds this.
MAX_LOADS_BEFORE_COMPACTION = IntSetting("spark.civitally.loadsBeforeFolding", 100)
