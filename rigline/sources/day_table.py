"""Tables kept by vehicle and day in the catalog, whose days can be replaced one by one."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigline.session import shared_folder
from rigline.sources.sinks import path_exists

KEY = ["vehicle", "day"]


class DayTable:
    """Rows with the columns vehicle and day; for each vehicle-day those of the newest run count.

    A run only adds files, so readers and a run that fails disturb nothing.
    Its rows count from the moment its one row in the table of runs is there;
    rows of runs that never got that far are ignored.  The table is partitioned
    by day and bucketed by vehicle, so joins of such tables on the vehicle need
    no shuffle.
    """

    def __init__(self, spark: SparkSession, name: str, path: str, buckets: int = 16):
        self.spark, self.name, self.path, self.buckets = spark, name, path.rstrip("/"), buckets
        self.runs_path = f"{self.path}-runs"

    def exists(self) -> bool:
        """Whether the table has rows; one that another session wrote is entered in this session's catalog."""
        if not path_exists(self.spark, self.runs_path):
            return False
        if not self.spark.catalog.tableExists(self.name):
            schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.spark.read.parquet(self.path).schema)
            self.spark.sql(
                f"CREATE TABLE {self.name} ({schema}) USING parquet PARTITIONED BY (day) "
                f"CLUSTERED BY (vehicle) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
            )
            self.spark.catalog.recoverPartitions(self.name)
        return True

    def _runs(self) -> DataFrame:
        return self.spark.read.schema("run string").parquet(self.runs_path)

    def write(self, rows: DataFrame) -> None:
        """Replace the vehicle-days of ``rows``; all others stay as they are."""
        number = self._runs().count() if self.exists() else 0
        run = f"{number:08d}-{uuid.uuid4().hex}"
        (
            rows.withColumn("run", F.lit(run))
            .repartition(self.buckets, "vehicle")  # one file for each bucket and day
            .sortWithinPartitions("day", "vehicle")
            .write.mode("append")
            .format("parquet")
            .partitionBy("day")
            .bucketBy(self.buckets, "vehicle")
            .option("path", self.path)
            .saveAsTable(self.name)
        )
        self.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").parquet(self.runs_path)

    def read(self, first=None, last=None, every_run: bool = False) -> DataFrame:
        """The newest rows of the days from ``first`` to ``last``, or those of ``every_run``; only their partitions are read."""
        if not self.exists():
            raise ValueError(f"{self.name} has no rows yet")
        rows = self.spark.table(self.name)
        if first is not None:
            rows = rows.filter(F.col("day") >= first)
        if last is not None:
            rows = rows.filter(F.col("day") <= last)
        rows = rows.join(self._runs(), "run", "left_semi")
        if every_run:
            return rows.drop("run")
        newest = rows.groupBy(*KEY).agg(F.max("run").alias("run"))
        return rows.join(newest, [*KEY, "run"], "left_semi").drop("run")


def new_table(spark: SparkSession, name: str) -> DayTable:
    """An empty table in the session's shared folder."""
    unique = f"{name}_{uuid.uuid4().hex}"
    return DayTable(spark, unique, f"{shared_folder(spark)}/{unique}")
