"""Read and write tables registered in the Spark catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Database:
    """Resolves unqualified table names without changing the session's current database.

    ``name`` may include the catalog. A table name containing a dot is treated as qualified.
    """

    spark: SparkSession
    name: str

    @classmethod
    def ensure(cls, spark: SparkSession, name: str, location: str) -> "Database":
        """Return the database, creating it at ``location`` if it does not exist."""
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        statement = f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION '{escaped_location}'"
        spark.sql(statement, args={"name": name})
        return cls(spark, name)

    def resolve(self, table: str) -> str:
        return table if "." in table else f"{self.name}.{table}"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.table(self.resolve(table))

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the saved table."""
        df.write.mode("overwrite").saveAsTable(self.resolve(table))
        return self.read(table)
