"""Plain Parquet tables that are overwritten in full and readable by external tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.session import map_concurrently
from blotter.storage.files import Journal


class TableFolder:
    """A folder with one sub-folder for each named table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.journal = Journal(spark, root)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(f"{self.root}/{name}")

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(f"{self.root}/{name}", partitionBy=partition_by)
        return self.read(name, df.schema)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.overwrite(name, tables[name]), tables
        )
