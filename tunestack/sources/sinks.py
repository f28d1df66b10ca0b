"""Writers: catalog tables that change together, clustered fact layout, areas partitioned by file."""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestack.operators.layout import interleaved


@dataclass
class Warehouse:
    """Two catalog databases (silver and gold) whose tables live under ``location``.

    Every load writes a table's new content to a folder of its own and then points the table at it.
    A rerun therefore never adds duplicates, members absent from the new input vanish, and readers
    see the old content or the new, never a part. Folders of earlier loads stay until whoever runs
    the warehouse expires them; their names begin with the time of the load.
    """

    spark: SparkSession
    silver: str
    gold: str
    location: str

    def ensure(self) -> "Warehouse":
        for db in (self.silver, self.gold):
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.location}/{db}.db'")
        return self

    def table(self, db: str, name: str) -> DataFrame | None:
        """A table's content as it is now, None before its first load."""
        return self.spark.table(f"`{db}`.`{name}`") if self.spark.catalog.tableExists(f"`{db}`.`{name}`") else None

    def replace_table(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Replace the content of ``db.name`` with ``df``, which may read that table; returns it read back by name."""
        release = Release(self)
        release.write(df, db, name)
        release.publish()
        return self.table(db, name)

    def replace_view(self, db: str, name: str, select_sql: str) -> DataFrame:
        """Create or replace the persistent view ``db.name`` as ``select_sql``."""
        self.spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {select_sql}")
        return self.spark.table(f"`{db}`.`{name}`")


class Release:
    """Tables that readers get to see together: all are written first, then the catalog is pointed at them.

    Tables may be written for several loads at once, told apart by the column ``load``. Readers then
    get to see the rows of the load ``shown``, without that column; those of the others stay beside them.
    """

    def __init__(self, warehouse: Warehouse, load: str | None = None, shown: str | None = None):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.load, self.shown = load, shown
        stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.folder = f"{warehouse.location}/loads/{stamp}-{uuid.uuid4().hex[:12]}"
        self.written: dict[tuple[str, str], DataFrame] = {}

    def write(self, df: DataFrame, db: str, name: str) -> DataFrame:
        """Write the new content of ``db.name`` out of readers' sight and return it as read back."""
        path = self._path(db, name)
        if self.load:
            df.withColumn("shown", F.col(self.load) == F.lit(self.shown)).write.mode("errorifexists").partitionBy("shown").parquet(path)
        else:
            df.write.mode("errorifexists").parquet(path)
        self.written[db, name] = self.spark.read.schema(df.schema).parquet(path).select(*df.columns)
        return self.written[db, name]

    def _path(self, db: str, name: str) -> str:
        return f"{self.folder}/{db}/{name}"

    def publish(self) -> None:
        """Point all tables at their new content; if one can't be, those before it go back to their old one."""
        before = []
        try:
            for (db, name), new in self.written.items():
                path = self._path(db, name) + ("/shown=true" if self.load else "")
                schema = T.StructType([f for f in new.schema if f.name != self.load])
                before.append((db, name, self._point(db, name, path, schema)))
        except Exception:
            for db, name, old in before:
                if old:
                    self._point(db, name, *old)
            raise

    def _point(self, db: str, name: str, path: str, schema: T.StructType) -> tuple[str, T.StructType] | None:
        """Let a table read ``path``, a change of the catalog only; returns where and how it read before."""
        full, old = f"`{db}`.`{name}`", None
        if self.spark.catalog.tableExists(full):
            detail = {r["col_name"]: r["data_type"] for r in self.spark.sql(f"DESCRIBE TABLE EXTENDED {full}").collect()}
            old = detail["Location"], self.spark.table(full).schema
            if [(f.name, f.dataType) for f in old[1]] == [(f.name, f.dataType) for f in schema]:
                self.spark.sql(f"ALTER TABLE {full} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(full)
                return old
            self.spark.sql(f"DROP TABLE {full}")  # the catalog's entry; the files are external and stay
        self.spark.catalog.createTable(full, path=path, source="parquet", schema=schema)
        return old


def clustered_write(df: DataFrame, path: str, partition_by: str, cluster_by: Sequence[str],
                    bloom_columns: Sequence[str] = (), files: int | None = None) -> DataFrame:
    """Write ``df`` partitioned by ``partition_by``, laid out so that a lookup by any cluster key reads few files.

    Rows are dealt to files by their interleaved cluster keys (:func:`interleaved`), so a file holds a
    narrow range of each key and its min/max statistics rule it out for most lookups; a large
    partition is spread over many files. Within a file rows are ordered by the keys. Bloom filters
    are added for id columns. ``files`` fixes how many tasks write; by default Spark decides by size.
    Returns the table read back in the original column order.
    """
    keyed = df.withColumn("__cell", interleaved(df, cluster_by))
    dealt = [partition_by, "__cell", *cluster_by]
    ranged = keyed.repartitionByRange(files, *dealt) if files else keyed.repartitionByRange(*dealt)
    writer = ranged.drop("__cell").sortWithinPartitions(partition_by, *cluster_by).write.mode("errorifexists").partitionBy(partition_by)
    for c in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_partitions_by_file(df: DataFrame, path: str, partition_by: Sequence[str], files: DataFrame | None = None) -> None:
    """Write ``df`` replacing only the partitions of the files in this run (dynamic partition overwrite).

    ``files`` lists the partition values of all files in the run. Each gets one row with nothing but
    those values, so that a file without rows this time loses those of its earlier run as well;
    :func:`read_partitions_by_file` leaves these rows out. Rows are dealt by partition, small ones
    into one file and large ones into several.
    """
    if files is not None:
        df = df.unionByName(files.select(*partition_by).distinct(), allowMissingColumns=True)
    dealt = df.hint("rebalance", *[F.col(c) for c in partition_by])
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def read_partitions_by_file(spark: SparkSession, path: str, schema: T.StructType | str, row_id: str = "line_no") -> DataFrame:
    """Rows written by :func:`write_partitions_by_file`; ``row_id`` is a column that real rows never leave null."""
    return spark.read.schema(schema).parquet(path).filter(F.col(row_id).isNotNull())
