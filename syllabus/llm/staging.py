"""Intermediate tables of one run, kept in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syllabus.session import scratch_path


BATCH_BYTES = 8 << 20


def limit_batches(spark: SparkSession) -> None:
    """Makes Spark hand texts to Python in small batches, which a task holds several times."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


class Staging:
    """Writes intermediate results once as Parquet and reads them back.

    Written tables cut the lineage: a lost executor repeats only the work since the
    last one.  ``drop`` deletes a table that this object wrote and nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, {}
        limit_batches(spark)

    def save(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = (table, path)
        return table

    def drop(self, table: DataFrame) -> None:
        _, path = self.paths.pop(id(table))
        location = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(location, True)
