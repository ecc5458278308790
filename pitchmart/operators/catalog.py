"""Table storage: create, rewrite, append, tag and publish.

Tables are plain Parquet catalog tables.  A rewrite (upsert, type-2 history,
full replace) writes the next contents into a new version folder and then
points the table at it with ``ALTER TABLE ... SET LOCATION``, so a reader
never sees a half-written table and the table being read is never the one
being overwritten.  Old version folders are left in place.

Tables that take frequent small upserts are partitioned instead, and only
the partitions a batch touches are replaced: the next contents of those
partitions are staged first, then written with dynamic partition overwrite.
Partition columns start with ``_`` and are hidden by :meth:`Warehouse.read`.
"""

from __future__ import annotations

import os
import re
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pitchmart.sources.tables import TABLE_COMPRESSION


def work_dir(spark: SparkSession) -> str:
    """Shared folder for this application's scratch data.

    It is the cluster's ``spark.checkpoint.dir`` when one is configured;
    otherwise a folder below the SQL warehouse is registered as the checkpoint
    directory, so checkpoints and scratch tables share one location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    base = configured or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints")
    sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """While this holds, an overwriting insert replaces only the partitions it has rows for.

    Hold it around jobs that write several tables at once: the setting belongs to
    the session, so one of them must not end it for the others.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def side_by_side(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> list:
    """Run steps that write different tables at the same time; the first failure is raised."""
    if len(steps) < 2:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool, replacing_partitions(spark):
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]]


def raw_table_name(source_name: str) -> str:
    """``raw_<name>``, with every character outside [a-zA-Z0-9_] made '_'."""
    return "raw_" + re.sub(r"[^a-zA-Z0-9_]", "_", source_name)


class Warehouse:
    """A database of versioned Parquet tables plus the session's views."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location or os.path.join(work_dir(spark), database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.location}'")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty database for one run."""
        token = f"{int(time.time() * 1000):x}{uuid.uuid4().hex[:6]}"
        return cls(spark, f"{label}_{token}")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read_all(self, name: str) -> DataFrame:
        """The table with its hidden partition columns."""
        return self.spark.table(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        df = self.read_all(name)
        hidden = [c for c in df.columns if c.startswith("_")]
        return df.drop(*hidden) if hidden else df

    def folder(self, name: str) -> str:
        """Where the table's files lie now; appended files join them there."""
        rows = self.spark.sql(f"DESCRIBE FORMATTED {self.qualified(name)}").where("col_name = 'Location'")
        return rows.first().data_type

    def _new_version_path(self, name: str) -> str:
        stamp = f"v{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:6]}"
        return os.path.join(self.location, name, stamp)

    def create(
        self, df: DataFrame, name: str, layer: str | None = None, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Create a table from ``df``; fails if it already exists."""
        if partition_by:
            # Gather each partition in few tasks, so it gets few files; adaptive
            # execution still splits the busy ones.
            df = df.hint("rebalance", *partition_by)
        writer = df.write.format("parquet").options(path=self._new_version_path(name), compression=TABLE_COMPRESSION)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.qualified(name))
        if layer:
            self.tag(name, layer)
        return self.read(name)

    def replace_partitions(self, df: DataFrame, name: str) -> DataFrame:
        """Replace exactly the partitions present in ``df`` (which may read the table).

        ``df`` is staged to this warehouse's scratch area first, so the table is
        never overwritten while it is being read.
        """
        staged = self.scratch_path(f"{name}_{int(time.time() * 1000):013d}_{uuid.uuid4().hex[:6]}")
        columns = self.read_all(name).columns
        df.select(*columns).write.parquet(staged, compression=TABLE_COMPRESSION)
        return self.overwrite_partitions(self.spark.read.schema(self.read_all(name).schema).parquet(staged), name)

    def overwrite_partitions(self, rows: DataFrame, name: str) -> DataFrame:
        """Like :meth:`replace_partitions`, for rows that do not read the table."""
        columns = self.read_all(name).columns
        hidden = [c for c in columns if c.startswith("_")]
        with replacing_partitions(self.spark):
            rows.select(*columns).hint("rebalance", *hidden).write.insertInto(self.qualified(name), overwrite=True)
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)

    def rewrite(self, df: DataFrame, name: str, layer: str | None = None) -> DataFrame:
        """Replace a table's contents with ``df`` (which may read the table).

        The new contents of a partitioned table must hold its hidden columns;
        its catalog entry is made anew, as its partitions lie in other folders.
        """
        if not self.exists(name):
            return self.create(df, name, layer)
        path = self._new_version_path(name)
        current = self.read_all(name)
        hidden = [c for c in current.columns if c.startswith("_")]
        rows = df.select(*current.columns)
        if not hidden:
            rows.write.mode("errorifexists").parquet(path, compression=TABLE_COMPRESSION)
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET LOCATION '{path}'")
        else:
            return self.partition(rows, name, hidden, layer)
        self.spark.catalog.refreshTable(self.qualified(name))
        if layer:
            self.tag(name, layer)
        return self.read(name)

    def partition(self, rows: DataFrame, name: str, by: list[str], layer: str | None = None) -> DataFrame:
        """Replace a table by ``rows`` (which may read it), partitioned by the hidden columns ``by``, its last ones."""
        path = self._new_version_path(name)
        rows.hint("rebalance", *by).write.partitionBy(*by).parquet(path, compression=TABLE_COMPRESSION)
        layer = layer or self.layer_of(name)
        fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
        self.spark.sql(f"DROP TABLE {self.qualified(name)}")
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({fields}) USING parquet OPTIONS (compression '{TABLE_COMPRESSION}') "
            f"PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'"
        )
        self.spark.catalog.recoverPartitions(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        if layer:
            self.tag(name, layer)
        return self.read(name)

    def append(
        self, df: DataFrame, name: str, layer: str | None = None, partition_by: list[str] | None = None
    ) -> DataFrame:
        """Append rows; the first append creates the table."""
        if not self.exists(name):
            return self.create(df, name, layer, partition_by)
        current = self.read_all(name)
        df.select(*current.columns).write.insertInto(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))
        return self.read(name)

    def tag(self, name: str, layer: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} SET TBLPROPERTIES ('layer' = '{layer}')")

    def layer_of(self, name: str) -> str | None:
        props = {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)}").collect()}
        return props.get("layer")

    def publish_view(self, name: str, select: str, layer: str) -> DataFrame:
        """Keep a view in the catalog, where every session that shares it can read it.

        ``select`` is Spark SQL in which ``{db}`` stands for this database.
        """
        query = select.format(db=f"`{self.database}`")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ('layer' = '{layer}') AS {query}")
        return self.spark.table(self.qualified(name))

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to this warehouse's scratch area and read it back."""
        path = self.scratch_path(f"{name}_{uuid.uuid4().hex[:12]}")
        df.write.parquet(path, compression=TABLE_COMPRESSION)
        return self.spark.read.schema(df.schema).parquet(path)

    def scratch_path(self, name: str) -> str:
        return os.path.join(self.location, "_scratch", name)
