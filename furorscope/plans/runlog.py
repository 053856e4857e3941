"""A log of finished runs, kept beside the table they write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

RUN = "_run"


class RunLog:
    """Rows of finished runs under ``path``. A run that is written again replaces its own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = spark
        self.path = path
        self.schema = schema

    def write(self, rows: DataFrame | list[tuple], run: str, spread: bool = False) -> None:
        """Write the rows of ``run``, in one file unless they are to be ``spread``."""
        if isinstance(rows, list):
            rows = self.spark.createDataFrame(rows, self.schema)
        (
            (rows if spread else rows.coalesce(1))
            .withColumn(RUN, F.lit(run))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN)
            .parquet(self.path)
        )

    def read(self, run: str | None = None) -> DataFrame:
        """All rows so far, or those of one run; none before the first run."""
        rows = self._rows()
        return (rows if run is None else rows.where(F.col(RUN) == run)).select(*self.schema.fieldNames())

    def before(self, number: int) -> DataFrame:
        """The rows of runs with a lower number, for logs whose runs are numbered."""
        return self._rows().where(F.col(RUN).cast("bigint") < number).select(*self.schema.fieldNames())

    def _rows(self) -> DataFrame:
        known = StructType([*self.schema, StructField(RUN, StringType())])
        if not folder_exists(self.spark, self.path):
            return self.spark.createDataFrame([], known)
        return self.spark.read.schema(known).parquet(self.path)


def _place(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def folder_exists(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    files, place = _place(spark, path)
    return files.getFileStatus(place).isDirectory()
