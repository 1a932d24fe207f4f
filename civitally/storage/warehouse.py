"""The warehouse directory of tables, and their views, maintained by the jobs."""

from pyspark.sql import SparkSession

from civitally.storage.paths import SharedPath
from civitally.storage.scratch import scratch_folder
from civitally.storage.tables import Table
from civitally.storage.views import Views

KEYED_TABLE = "complaints"
PARTITIONED_TABLE = "partitioned_complaints"


class Warehouse:
    """Tables under one root directory. A table's registered views are refreshed on every write."""

    def __init__(self, spark: SparkSession, root: str, views: Views | None = None):
        self.spark = spark
        self.root = SharedPath(spark, root)
        self.views = views or Views(spark)
        self._tables: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse that lasts for the lifetime of the application."""
        return cls(spark, str(scratch_folder(spark)), Views.private(spark))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return self._tables.setdefault(name, Table(self.root / name, self.views.follow))

    @property
    def keyed(self) -> Table:
        """The first load target and the source for the models: one row per complaint number."""
        return self.table(KEYED_TABLE)

    @property
    def partitioned(self) -> Table:
        """The second load target: complaints partitioned by load date."""
        return self.table(PARTITIONED_TABLE)
