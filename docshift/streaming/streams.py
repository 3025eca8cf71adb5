"""Structured Streaming versions of the load: continuous mapping, deduplication, upsert, progress and JSON lines.

Every query keeps its progress in a checkpoint folder, so a stopped query resumes where it left off. Sinks are
either Spark's file sink (exactly-once through its commit log) or ``foreachBatch`` writers that are idempotent per
batch id, so a batch replayed after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType, TimestampType

from docshift.functions.columns import month_start, utc_date
from docshift.operators import loads
from docshift.plans.jobs import parse_json_export
from docshift.plans.rate_push import KEYED_COLUMNS, STORED_DOCUMENT_SCHEMA, map_rate_pushes
from docshift.sources.tables import ParquetTable


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream; ``path`` may be a folder or a glob of files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_map_documents(
    spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Map newly arrived documents into a Parquet sink, processing what is available now, then stopping."""
    docs = read_stream(spark, source, STORED_DOCUMENT_SCHEMA, max_files_per_trigger)
    q = (
        map_rate_pushes(docs)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(q)
    return q


KEPT_SCHEMA = "source_key long, arrived_at timestamp"


def stream_dedup_documents(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    delay_seconds: int = 3600,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Drop redelivered documents by key, keeping each key's earliest arrival.

    Per micro-batch each key is reduced to its earliest arrival (combined map-side). That row is dropped if the sink holds a row
    of the same key that arrived at most ``delay_seconds`` before it. So the sink itself is the memory: it is laid out by arrival
    month, and a batch reads only the months it reaches back to. Documents without a key cannot be matched and are all kept.

    A key's earliest row is kept even if it is read after a later one, which is then in the sink already. Each batch writes its
    own folders and looks only at those of earlier batches, so a batch replayed after a restart writes the same rows.
    """
    docs = read_stream(spark, source, STORED_DOCUMENT_SCHEMA, max_files_per_trigger)
    keyed = docs.select(F.col("_id.k").alias("source_key"), "arrived_at")
    layout = ["arrival_month", "batch"]
    month = month_start(utc_date("arrived_at")).alias("arrival_month")
    # An empty write makes the folder, so that the first batch can read it too.
    empty = spark.createDataFrame([], KEPT_SCHEMA).select("*", month, F.lit(0).cast("long").alias("batch"))
    empty.write.mode("append").partitionBy(*layout).parquet(sink)

    def dedup(batch: DataFrame, batch_id: int) -> None:
        has_key = F.col("source_key").isNotNull()
        first = batch.where(has_key).groupBy("source_key").agg(F.min("arrived_at").alias("arrived_at")).persist()
        try:
            earliest, latest = first.agg(F.min("arrived_at") - F.expr(f"interval {delay_seconds} seconds"), F.max("arrived_at")).first()
            kept = batch.sparkSession.read.schema(f"{KEPT_SCHEMA}, arrival_month date, batch long").parquet(sink).where(
                (F.col("batch") < batch_id)
                & F.col("arrival_month").between(*[month_start(utc_date(F.lit(t))) for t in (earliest, latest)])
            )
            kept = kept.select(F.col("source_key").alias("known_key"), F.unix_micros("arrived_at").alias("known_us"))
            ahead = F.unix_micros("arrived_at") - F.col("known_us")
            repeated = (F.col("source_key") == F.col("known_key")) & ahead.between(0, delay_seconds * 1_000_000)
            new = first.join(kept, repeated, "left_anti").unionByName(batch.where(~has_key))
            writer = new.select("*", month, F.lit(batch_id).alias("batch")).hint("rebalance", *layout).write.partitionBy(*layout)
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(sink)
        finally:
            first.unpersist()

    q = keyed.writeStream.foreachBatch(dedup).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return q


DAY_COUNTS_SCHEMA = StructType(
    [
        StructField("arrival_day", DateType()),
        StructField("rows", LongType()),
        StructField("is_final", BooleanType()),
        StructField("last_arrival", TimestampType()),
    ]
)
"""Columns of the table that :func:`stream_load_progress` keeps."""

MERGED_KEYS_SCHEMA = StructType(
    [
        StructField("source_key", LongType()),
        StructField("modified_timestamp", TimestampType()),
        StructField("arrived_at", TimestampType()),
    ]
)


def stream_upsert_target(
    spark: SparkSession,
    source: str,
    target,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    merged_keys: str | None = None,
) -> StreamingQuery:
    """Merge arriving documents into the target by source key, each key ending with its latest version.

    Per micro-batch the latest version of each key is taken (by modification time, then arrival). A small key table
    (``merged_keys``, next to the checkpoint by default) remembers the version the stream last wrote for each key:
    a key the stream has not written yet always takes the arriving version, replacing whatever row the target held
    before the stream; a key it has written takes the arriving version only if it is not older. The target is
    written before the key table, so a batch replayed after a restart writes the same rows again.

    For a Parquet target bucketed by ``source_key`` the key table is bucketed alike, and only the buckets of the batch's
    keys are read and rewritten in both; any other target is rewritten whole.
    """
    bucketed = getattr(target, "bucket_by", None) == "source_key"
    layout = {"bucket_by": "source_key", "buckets": target.buckets} if bucketed else {}
    keys_path = merged_keys or f"{checkpoint.rstrip('/')}-merged-keys"
    keys_table = ParquetTable(spark, keys_path, MERGED_KEYS_SCHEMA, key=None, **layout)
    docs = read_stream(spark, source, STORED_DOCUMENT_SCHEMA, max_files_per_trigger)
    mapped = map_rate_pushes(docs, keep=("arrived_at",))

    version = [F.col("modified_timestamp"), F.col("arrived_at")]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Computed once per batch: the two writes below and the list of buckets all start from the same rows.
        latest = loads.latest_per_key(batch, "source_key", version).persist()
        try:
            # At most one id per bucket reaches the driver.
            touched = [r[0] for r in latest.select(target.bucket_of("source_key")).distinct().collect()] if bucketed else []
            known = keys_table.read_buckets(touched) if bucketed else keys_table.read()
            seen = known.select("source_key", F.struct(*version).alias("_seen_version"), F.lit(True).alias("_seen"))
            wins = F.col("_seen").isNull() | (F.struct(*version) >= F.col("_seen_version"))
            winners = latest.join(seen, "source_key", "left").where(wins).drop("_seen", "_seen_version")
            remembered = loads.latest_per_key(known.unionByName(winners.select("source_key", *version)), "source_key", version)
            held = target.read_buckets(touched) if bucketed else target.read()
            merged = loads.merge_by_key(held, winners.drop("arrived_at"), "source_key", "id", target.max_key())
            if bucketed:
                target.replace_buckets(merged)
                keys_table.replace_buckets(remembered)
            else:
                target.overwrite(merged, keep_keys=True)
                keys_table.overwrite(remembered, keep_keys=True)
        finally:
            latest.unpersist()

    q = mapped.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return q


def stream_load_progress(
    spark: SparkSession, source: str, days, checkpoint: str, delay_days: int = 1, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Documents taken in per UTC arrival day, kept in the small table ``days`` updated after every micro-batch.

    Days are event-time windows on ``arrived_at`` with a watermark of ``delay_days``. A day is final once a document has
    arrived that long after its end. Spark's watermark lags by one micro-batch, so a batch may still bring documents for a day
    that is final; they are left out, and the row of a final day never changes. The day table is rewritten from the query's
    running counts, so a replayed batch writes the same rows.
    """
    docs = read_stream(spark, source, STORED_DOCUMENT_SCHEMA, max_files_per_trigger)
    per_day = (
        docs.select("arrived_at")
        .withWatermark("arrived_at", f"{delay_days} days")
        .groupBy(F.window("arrived_at", "1 day"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max("arrived_at").alias("last_arrival"))
        .select(utc_date(F.col("window.start")).alias("arrival_day"), "rows", "last_arrival")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            known = days.read()
            closed = known.where("is_final")
            counted = batch.join(closed.select("arrival_day"), "arrival_day", "left_anti")
            others = known.where("not is_final").drop("is_final").join(batch.select("arrival_day"), "arrival_day", "left_anti")
            latest_day = known.select("last_arrival").union(batch.select("last_arrival")).agg(F.max(utc_date("last_arrival"))).first()[0]
            final = F.datediff(F.lit(latest_day), "arrival_day") > delay_days
            counts = counted.unionByName(others).withColumn("is_final", final).unionByName(closed)
            # One file. Merging the partitions without a shuffle would let one task hold the working memory of them all.
            days.overwrite(counts.repartition(1), keep_keys=True)
        finally:
            batch.unpersist()

    q = per_day.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    return q


def stream_json_lines(
    spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Stream export lines into a mapped sink and unreadable lines into a quarantine sink.

    Two file-sink queries over the same line stream, each with its own checkpoint, so each output is exactly-once.
    """
    schema = "line_no long, file_name string, body string"
    lines = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        lines = lines.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = lines.parquet(source)
    mapped, bad = parse_json_export(stream)
    q1 = (
        mapped.select("line_no", *KEYED_COLUMNS)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", f"{checkpoint}/mapped")
        .trigger(availableNow=True)
        .start()
    )
    _run(q1)
    q2 = (
        bad.writeStream.format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .trigger(availableNow=True)
        .start()
    )
    _run(q2)
    return q1, q2
