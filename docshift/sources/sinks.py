"""File sinks for mapped rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str],
    spread_by: Sequence[str] = (),
    mode: str = "overwrite",
    max_records_per_file: int | None = None,
) -> None:
    """Write ``df`` as Parquet partitioned by ``by``.

    Rows are range-partitioned on ``by`` and then ``spread_by`` first, so each task writes a contiguous run of
    partition values (few files per value), and a value holding a large share of rows is still split across tasks
    by the ``spread_by`` columns. NULL partition values go to the default partition folder.
    """
    order = [F.col(c).asc_nulls_first() for c in (*by, *spread_by)]
    w = df.repartitionByRange(*order).write.mode(mode).partitionBy(*by)
    if max_records_per_file is not None:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.parquet(path)
