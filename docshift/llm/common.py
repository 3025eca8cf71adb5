"""Helpers shared by the training-data operators: kept intermediate tables, held-out folds and bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docshift.session import new_work_folder, table_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(table_path(folder, name))


def keep_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later jobs then start from files that every executor reaches, so a lost executor costs no recomputation of the
    plan behind ``df`` and several readers do not run it several times.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of the documents that no classifier learns from (CRC-32 of the id as text, modulo 4, is 2)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def keyed_sample(df: DataFrame, key: str, share: Column | float) -> DataFrame:
    """Rows whose hashed key falls into ``share`` of the hash range: the same rows on every run and every cluster."""
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1_000_000)) < share * F.lit(1_000_000))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], members: str) -> DataFrame:
    """``rows`` with the columns of their group; ``members`` is the number of rows in a group.

    Groups with over a thousandth of all rows, of which there are fewer than 1,000, are broadcast. So no task gets all rows
    of a large group, whatever its share.
    """
    total = groups.agg(F.sum(members)).first()[0] or 0
    large = F.col(members) * 1000 > total
    others = rows.join(F.broadcast(groups.where(large).select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(groups.where(large)), keys).unionByName(others.join(groups.where(~large), keys))
