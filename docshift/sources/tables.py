"""Writable relational tables: the load target, its snapshots, trial and quarantine tables.

Two kinds share one small interface (``read``, ``append``, ``overwrite``):

* :class:`ParquetTable` -- a table of Spark's catalogue whose rows are Parquet files. It generates the ``id`` key itself: new
  rows get ``max(id) + 1 + monotonically_increasing_id()``, unique and rising within a load, with gaps between write tasks
  (like a database sequence with a cache). Spark's file commit protocol makes every append all-or-nothing per
  job, and retried tasks never leave duplicate files.
* :class:`JdbcTable` -- a database table written through Spark's JDBC writer; the database generates the key, so
  ``id`` is never sent. Writes commit per partition, so a failed job can leave part of a load behind; the load jobs
  in :mod:`docshift.operators.loads` are written to be rerun safely on top of that.

Replacing a Parquet table writes the new rows once, to a new folder, and then sets the table's location to it. Readers find the
table by its name, so a replacement that fails at any point leaves the table as it was, and the new rows may be computed from
the table they replace.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from docshift.session import checkpoint_root, session_with


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never call it on an input path)."""
    fs, p = _hadoop_fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to exactly ``schema``'s columns, in order; absent columns become NULL."""
    have = set(df.columns)
    return df.select(
        *[
            (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def with_generated_keys(df: DataFrame, start_after: int, key: str = "id") -> DataFrame:
    """Give every row a new unique key greater than ``start_after`` without a shuffle or a global sort."""
    return df.withColumn(key, F.lit(start_after + 1) + F.monotonically_increasing_id())


BUCKET_COLUMN = "key_bucket"
"""Folder column of a key-bucketed Parquet table: ``pmod(xxhash64(key), buckets)``."""

BATCH_COLUMN = "load_batch"
"""Folder column of a batched Parquet table: the number of the batch that loaded a row, 0 for rows of no batch."""


class ParquetTable:
    """A table of Spark's catalogue, called ``name``, with its files below ``path`` and a generated bigint key column.

    Anything that reads catalogue tables can read it. The catalogue must outlive the application if the table is to be found by
    later ones. Without a name, the table is named after its path.

    With ``bucket_by`` and ``buckets``, rows are laid out in folders by a hash bucket of that column, so a job that
    changes a few keys rewrites only their buckets (:meth:`read_buckets`, :meth:`replace_buckets`) instead of the
    whole table. Every write is rebalanced on the bucket first: about one file per bucket, and a bucket holding a
    hot key is split across several writers rather than left to one task.

    With ``batched``, every load batch has a folder of its own, so one job loads many batches and a batch loaded again
    replaces its own rows only (:meth:`load_batches`).

    The bucket or batch is an ordinary partition column, which Spark finds in the folder names.

    One job may write to a table at a time. After a replacement the contents before it stay readable; folders
    replaced earlier are removed if this object wrote them.
    """

    keys_assigned_by_spark = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = "id",
        bucket_by: str | None = None,
        buckets: int = 0,
        name: str | None = None,
        batched: bool = False,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or f"{re.sub(r'[^a-z0-9]+', '_', self.path.rsplit('/', 1)[-1].lower())}_{zlib.crc32(self.path.encode()):08x}"
        self.schema = schema
        self.key = key
        if (bucket_by is None) != (buckets <= 0):
            raise ValueError("bucket_by and a positive number of buckets go together")
        if batched and bucket_by is not None:
            raise ValueError("a table is laid out by buckets or by batches, not both")
        self.bucket_by = bucket_by
        self.buckets = buckets
        self.batched = batched
        self.folder_column = BATCH_COLUMN if batched else BUCKET_COLUMN if bucket_by is not None else None
        self._replaced: list[str] = []
        self._written: set[str] = set()

    @property
    def bucketed(self) -> bool:
        return self.bucket_by is not None

    def bucket_of(self, value) -> Column:
        """The bucket a value of ``bucket_by`` is stored in."""
        return F.pmod(F.xxhash64(value), F.lit(self.buckets)).cast("int")

    def _publish(self, folder: str) -> None:
        """Make ``folder`` the table's whole contents."""
        before = self.live_folder()
        if before is None:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)
            part = self.folder_column
            layout = f", {part} int) USING parquet PARTITIONED BY ({part})" if part else ") USING parquet"
            # Spark then finds the bucket and batch folders itself instead of asking the catalogue for a list.
            creator = session_with(self.spark, {"spark.sql.hive.manageFilesourcePartitions": "false"})
            creator.sql(f"CREATE TABLE {self.name} ({columns}{layout} LOCATION '{folder}'")
        else:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(self.name)
        for old in self._replaced:
            remove_own_folder(self.spark, old)
        self._replaced = [before] if before in self._written else []

    def live_folder(self) -> str | None:
        """The folder holding the table's present rows, None before the first write."""
        if not self.spark.catalog.tableExists(self.name):
            return None
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").where("col_name = 'Location'")
        return details.first()["data_type"]

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.name).select(*self.schema.names)

    def read_buckets(self, bucket_ids: list[int]) -> DataFrame:
        """The rows of the given buckets only; the folder filter prunes every other bucket from the scan."""
        if not self.bucketed:
            raise ValueError("read_buckets needs a bucketed table")
        if not bucket_ids or not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.table(self.name).where(F.col(BUCKET_COLUMN).isin(*bucket_ids)).select(*self.schema.names)

    def max_key(self) -> int:
        """Largest key in the table, 0 when empty; reads only the key column."""
        if self.key is None or not self.exists():
            return 0
        row = self.read().agg(F.max(self.key)).first()
        return int(row[0]) if row and row[0] is not None else 0

    def _write(
        self, rows: DataFrame, folder: str, batch_size: int | None = None, writers: int | None = None, replace_folders: bool = False
    ) -> None:
        df = conform(rows, self.schema)
        part = self.folder_column
        if self.bucketed:
            df = df.withColumn(part, self.bucket_of(F.col(self.bucket_by)))
        if self.batched:
            df = conform(rows, StructType([*self.schema.fields, StructField(part, IntegerType())])).fillna(0, [part])
        if part:
            df = df.hint("rebalance", part)
        if writers is not None:
            df = df.repartition(writers, *[part] * bool(part))
        w = df.write.mode("append")
        if replace_folders:
            w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if part:
            w = w.partitionBy(part)
        if batch_size is not None:
            w = w.option("maxRecordsPerFile", str(batch_size))
        w.parquet(folder)

    def _write_new(self, rows: DataFrame, batch_size: int | None = None, writers: int | None = None) -> None:
        """Write a new folder and publish it as the table's whole contents."""
        folder = f"{self.path}/{uuid.uuid4().hex}"
        try:
            self._write(rows, folder, batch_size, writers)
        except Exception:
            remove_own_folder(self.spark, folder)
            raise
        self._publish(folder)
        self._written.add(self.live_folder())

    def _add(self, rows: DataFrame, batch_size: int | None = None, writers: int | None = None) -> None:
        folder = self.live_folder()
        if folder is None:
            self._write_new(rows, batch_size, writers)
        else:
            self._write(rows, folder, batch_size, writers)
            self.spark.catalog.refreshTable(self.name)

    def _with_new_keys(self, rows: DataFrame, start_after: int) -> DataFrame:
        return rows if self.key is None else with_generated_keys(rows, start_after, self.key)

    def append(self, rows: DataFrame, batch_size: int | None = None, writers: int | None = None) -> int:
        """Append rows, generating keys; returns the key high-water mark before the append.

        Rows added by this call are exactly those with ``key > returned value``.
        """
        before = self.max_key()
        self._add(self._with_new_keys(rows, before), batch_size, writers)
        return before

    def append_exact(self, rows: DataFrame) -> None:
        """Append rows as given, keys included (used to restore snapshots and to seed copies)."""
        self._add(rows)

    def added_since(self, high_water: int) -> DataFrame:
        """Rows appended after the given key high-water mark (filter pushed to the Parquet scan)."""
        return self.read().where(F.col(self.key) > F.lit(high_water))

    def overwrite(self, rows: DataFrame, keep_keys: bool = False) -> None:
        """Replace all rows, keeping the table's columns and types; a failed call changes nothing.

        New keys are generated above the old maximum unless ``keep_keys``. The rows may be computed from this table.
        """
        self._write_new(rows if keep_keys else self._with_new_keys(rows, self.max_key()))

    def replace_buckets(self, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` fall in with ``rows`` (keys as given); other buckets stay as they are.

        ``rows`` must hold the complete new contents of every bucket it touches, and a bucket it holds no row of is
        not touched. They may be computed from the buckets they replace: Spark swaps the bucket folders only once
        every task has written, so a failing task changes nothing.
        """
        if not self.bucketed:
            raise ValueError("replace_buckets needs a bucketed table")
        folder = self.live_folder()
        if folder is None:
            self._write_new(rows)
        else:
            self._write(rows, folder, replace_folders=True)
            self.spark.catalog.refreshTable(self.name)

    def last_batch(self) -> int:
        """The highest batch number in use, 0 if there is none."""
        if not self.batched:
            raise ValueError("last_batch needs a batched table")
        if not self.exists():
            return 0
        return self.spark.table(self.name).agg(F.max(BATCH_COLUMN)).first()[0] or 0

    def load_batches(self, rows: DataFrame) -> None:
        """Load the batches that ``rows`` names in the column ``load_batch``, in one job, with new keys.

        What such a batch loaded before goes; all other rows stay where they are. Spark swaps a batch's folder only once
        every task has written, so a failing task changes nothing.
        """
        if not self.batched:
            raise ValueError("load_batches needs a batched table")
        keyed = self._with_new_keys(rows, self.max_key())
        folder = self.live_folder()
        if folder is None:
            self._write_new(keyed)
        else:
            self._write(keyed, folder, replace_folders=True)
            self.spark.catalog.refreshTable(self.name)

    def batch_counts(self, after: int) -> DataFrame:
        """``load_batch, count`` of the batches numbered above ``after``; no other folder is read."""
        if not self.exists():
            return self.spark.createDataFrame([], f"{BATCH_COLUMN} int, count bigint")
        return self.spark.table(self.name).where(F.col(BATCH_COLUMN) > after).groupBy(BATCH_COLUMN).count()

    def save_snapshot(self, folder: str) -> None:
        """Write every row, keys included, to a new folder in the table's own layout."""
        self._write(self.read(), folder)

    def restore_snapshot(self, folder: str) -> None:
        """Make a snapshot the table's contents again by moving the table to its folder; no row is copied."""
        self._publish(folder)


class JdbcTable:
    """A database table reached through Spark's JDBC reader and writer; the database generates the key.

    ``array_literals`` (``"plain"`` or ``"quoted"``) writes array columns as array-literal text, for databases or
    drivers without an array type; by default arrays are sent as arrays.
    """

    keys_assigned_by_spark = False

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str,
        schema: StructType,
        properties: Mapping[str, str] | None = None,
        key: str | None = "id",
        array_literals: str | None = None,
    ):
        self.spark = spark
        self.url = url
        self.table = table
        self.schema = schema
        self.key = key
        self.array_literals = array_literals
        props = {"stringtype": "unspecified"}
        props.update(properties or {})
        self.properties = props

    def read(self) -> DataFrame:
        return self.spark.read.jdbc(self.url, self.table, properties=dict(self.properties))

    def writer_options(self, batch_size: int | None = None, writers: int | None = None, truncate: bool = False) -> dict[str, str]:
        opts = dict(self.properties)
        if batch_size is not None:
            opts["batchsize"] = str(batch_size)
        if writers is not None:
            opts["numPartitions"] = str(writers)
        if truncate:
            opts["truncate"] = "true"
        return opts

    def _encode(self, rows: DataFrame) -> DataFrame:
        if self.array_literals is None:
            return rows
        from docshift.operators.mapping import encode_array_columns

        return encode_array_columns(rows, quote=self.array_literals == "quoted")

    def _payload(self, rows: DataFrame, keep_keys: bool = False) -> DataFrame:
        cols = [f for f in self.schema.fields if keep_keys or f.name != self.key]
        return self._encode(conform(rows, StructType(cols)))

    def max_key(self) -> int:
        """Largest key, 0 when empty; the aggregate runs in the database."""
        query = f"SELECT max({self.key}) AS m FROM {self.table}"
        row = self.spark.read.jdbc(self.url, f"({query}) max_key", properties=dict(self.properties)).first()
        return int(row[0]) if row and row[0] is not None else 0

    def append(self, rows: DataFrame, batch_size: int | None = None, writers: int | None = None) -> int:
        """Append rows, keys generated by the database; returns the key high-water mark before the append."""
        before = self.max_key()
        self._payload(rows).write.jdbc(self.url, self.table, "append", self.writer_options(batch_size, writers))
        return before

    def append_exact(self, rows: DataFrame) -> None:
        """Append rows with their keys as given (restoring snapshots)."""
        self._payload(rows, keep_keys=True).write.jdbc(self.url, self.table, "append", self.writer_options())

    def added_since(self, high_water: int) -> DataFrame:
        """Rows whose key is above the high-water mark; the comparison is pushed to the database."""
        return self.read().where(F.col(self.key) > F.lit(high_water))

    def overwrite(self, rows: DataFrame, keep_keys: bool = False) -> None:
        """Replace all rows; ``truncate`` keeps the table definition where the database supports it.

        The new rows are first materialised with a reliable checkpoint, because the truncate happens before they
        are written and they may have been computed from this very table.
        """
        checkpoint_root(self.spark)
        payload = self._payload(rows, keep_keys=keep_keys).checkpoint(eager=True)
        payload.write.jdbc(self.url, self.table, "overwrite", self.writer_options(truncate=True))

    def save_snapshot(self, folder: str) -> None:
        """Write every row, keys included, to a new folder."""
        self.read().write.mode("errorifexists").parquet(folder)

    def restore_snapshot(self, folder: str) -> None:
        """Replace the table's rows with the snapshot's, keys included."""
        self.overwrite(self.spark.read.schema(self.schema).parquet(folder), keep_keys=True)
