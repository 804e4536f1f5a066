"""Intermediate tables in the shared folder, so that later steps survive the loss of an executor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowlens.sources.tables import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once under the session's `spark.checkpoint.dir` and read back."""
    return _written(df, f"{run_folder(df.sparkSession, name)}/table")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """The tables that one run of an operator writes on its way to a result."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folder = run_folder(spark, f"{name}-steps")
        self.tables: list[DataFrame] = []

    def stored(self, df: DataFrame) -> DataFrame:
        self.tables.append(_written(df, f"{self.folder}/{len(self.tables)}"))
        # Spark deletes the shuffle files of a finished step once its plan is collected on the driver.
        self.spark._jvm.System.gc()
        return self.tables[-1]

    def delete(self, *tables: DataFrame) -> None:
        """Free the space of tables that no later step reads."""
        for table in tables:
            self._delete(f"{self.folder}/{next(i for i, own in enumerate(self.tables) if own is table)}")

    def finished(self, result: DataFrame) -> DataFrame:
        """The result, stored; the tables of the steps before it are deleted."""
        kept = stored(result, self.name)
        self._delete(self.folder)
        return kept

    def _delete(self, path: str) -> None:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(place, True)
