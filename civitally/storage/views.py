"""Named views in Spark's catalog."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from civitally.functions.names import quoted
from civitally.storage.paths import SharedPath
from civitally.storage.tables import Table

_WITH_HELPERS_SUFFIX = "_with_helpers"


class Views:
    """Manage permanent views in ``database``, or temporary views if no database is given.

    A view is stored as SQL text, which Spark resolves on every query. It therefore reflects changes
    to its source, whereas a DataFrame is pinned to the file listing taken when it was created.
    """

    def __init__(
        self, spark: SparkSession, database: str | None = None, prefix: str = ""
    ):
        self._spark = spark
        self._database = database
        self._prefix = prefix
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")

    @classmethod
    def private(cls, spark: SparkSession) -> "Views":
        """Create a temporary view namespace with a unique prefix to avoid name collisions."""
        return cls(spark, prefix=f"civitally_{uuid4().hex}_")

    def sql_name(self, view_name: str) -> str:
        """Return the view's quoted SQL identifier, including any database and prefix."""
        name = quoted(self._prefix + view_name)
        return f"{quoted(self._database)}.{name}" if self._database else name

    def exists(self, view_name: str) -> bool:
        """Return whether the view exists in the catalog."""
        return self._spark.catalog.tableExists(self.sql_name(view_name))

    def read(self, view_name: str) -> DataFrame:
        """Return the view's current contents."""
        return self._spark.table(self.sql_name(view_name))

    def publish(self, view_name: str, query: str) -> str:
        """Create or replace a view and return its SQL name."""
        view_type = "VIEW" if self._database else "TEMPORARY VIEW"
        self._spark.sql(
            f"CREATE OR REPLACE {view_type} {self.sql_name(view_name)} AS {query}"
        )
        return self.sql_name(view_name)

    def attach(self, view_name: str, df: DataFrame) -> str:
        """Register a DataFrame as a temporary view and return its SQL name."""
        if self._database:
            raise ValueError(
                "permanent views cannot read a DataFrame; store it as a table first"
            )
        df.createOrReplaceTempView(self.sql_name(view_name))
        return self.sql_name(view_name)

    def expose(self, table: Table) -> str:
        """Register a table as a view of the same name and return its SQL name."""
        return self._expose(table.name, table, table.read())

    def expose_with_helpers(self, table: Table) -> str:
        """Register a separate view that includes the helper columns used for data skipping."""
        return self._expose(
            table.name + _WITH_HELPERS_SUFFIX, table, table.read(with_helpers=True)
        )

    def follow(self, table: Table) -> None:
        """Refresh any views registered for a table so they show its current contents."""
        if self.exists(table.name):
            self.expose(table)
        if self.exists(table.name + _WITH_HELPERS_SUFFIX):
            self.expose_with_helpers(table)

    def _expose(self, view_name: str, table: Table, df: DataFrame) -> str:
        if not self._database:
            return self.attach(view_name, df)
        if df.isEmpty():
            # Spark SQL infers the schema from the Parquet files, and an empty table may have none.
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in df.dtypes
            )
            return self.publish(
                view_name, f"SELECT {', '.join(null_exprs)} WHERE FALSE"
            )
        columns = ", ".join(map(quoted, df.columns))
        path = quoted(SharedPath(self._spark, table.location).qualified())
        return self.publish(view_name, f"SELECT {columns} FROM parquet.{path}")
