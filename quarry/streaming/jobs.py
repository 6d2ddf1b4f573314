"""Streaming jobs over tables that arrive as Parquet files in a landing folder.

Each job is one Structured Streaming query with its own checkpoint folder:
source offsets and aggregation state live there, so a stopped query restarts
where it left off.  Running aggregates are emitted in *update* mode and merged
into a keyed table by ``foreachBatch``; a merge replaces the stored row of
every updated key, so replaying a micro-batch after a failure writes the same
table again.  Appending jobs write each micro-batch into its own
``batch_id=N`` folder with overwrite, which makes a replay idempotent too.

The ``start_*`` functions return the running ``StreamingQuery``; ``trigger``
is passed through (for example ``{"availableNow": True}`` to process what has
arrived and stop, or ``{"processingTime": "1 minute"}``).  The functions of
``(spark, root)`` at the end run a query over the tables under ``root`` until
it has caught up and return the published table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.text import space_tokens
from quarry.operators.ranking import top_k_per_group
from quarry.plans.access import label_provinces, load_requests, usable_requests
from quarry.plans.courses import split_visits
from quarry.plans.movies import rated, valid
from quarry.session import lasting_dir
from quarry.sinks.keyed import merge_keyed, read_keyed
from quarry.sources.tables import SCHEMAS, read_table, read_table_stream

DEFAULT_TRIGGER = {"availableNow": True}


def _start(
    df: DataFrame, checkpoint: str, mode: str, handler, trigger: dict | None, name: str
) -> StreamingQuery:
    # A short suffix keeps names readable in monitoring while letting the
    # same job run twice in one session (for example on two landing folders).
    return (
        df.writeStream.queryName(f"{name}-{uuid.uuid4().hex[:8]}")
        .outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def _merge_into(table: str, keys: list[str], newer: list[str] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_keyed(batch, table, keys, newer=newer or (), seq=batch_id)

    return handle


def _append_batch(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return handle


def start_word_count(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count of every space-separated token of ``text_lines``."""
    lines = read_table_stream(spark, landing, "text_lines", file_glob, max_files_per_trigger)
    counts = lines.select(F.explode(space_tokens(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    return _start(counts, checkpoint, "update", _merge_into(table, ["word"]), trigger, "stream_word_count")


def start_teacher_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running visit count of every (subject, teacher) page."""
    visits = read_table_stream(spark, landing, "course_visits", file_glob, max_files_per_trigger)
    counts = split_visits(visits).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(
        counts, checkpoint, "update", _merge_into(table, ["subject", "teacher"]), trigger, "stream_teacher_counts"
    )


def start_teacher_top_per_subject(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None, k: int = 2,
) -> StreamingQuery:
    """Two most visited teachers per subject, republished after each batch.

    Page counts are merged into ``{table}/counts``; the subjects a batch
    touched are re-ranked from those counts and their rows replace the old
    ones in ``{table}/ranking``, keyed by (subject, rnk).  Counts only grow,
    so a subject never loses a rank it once had.
    """
    counts_table, ranking_table = f"{table}/counts", f"{table}/ranking"
    visits = read_table_stream(spark, landing, "course_visits", file_glob, max_files_per_trigger)
    counts = split_visits(visits).groupBy("subject", "teacher").agg(F.count(F.lit(1)).alias("cnt"))
    schema = T.StructType(
        [T.StructField("subject", T.StringType()), T.StructField("teacher", T.StringType()), T.StructField("cnt", T.LongType())]
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        merge_keyed(batch, counts_table, ["subject", "teacher"], seq=batch_id)
        stored = read_keyed(batch.sparkSession, counts_table, schema)
        touched = batch.select("subject").distinct()
        ranked = top_k_per_group(
            stored.join(touched, "subject", "left_semi"), ["subject"], [F.desc("cnt"), F.asc("teacher")], k
        )
        merge_keyed(ranked.select("subject", "teacher", "cnt", "rnk"), ranking_table, ["subject", "rnk"], seq=batch_id)
        batch.unpersist()

    return _start(counts, checkpoint, "update", handle, trigger, "stream_teacher_top_per_subject")


def start_movie_rating_stats(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running count, sum and mean rating per film (null ratings skipped)."""
    ratings = read_table_stream(spark, landing, "movie_ratings", file_glob, max_files_per_trigger)
    stats = (
        rated(ratings)
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("cnt"), F.sum("rating").cast("bigint").alias("total"))
        .withColumn("mean_rating", F.col("total") / F.col("cnt"))
    )
    return _start(stats, checkpoint, "update", _merge_into(table, ["movie_id"]), trigger, "stream_movie_rating_stats")


def start_ratings_latest(
    spark: SparkSession, landing: str, table: str, checkpoint: str, trigger: dict | None = None, file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Each user's current rating per film, upserted into a table keyed by
    (user_id, movie_id); a late row with an older ``rated_at`` never replaces
    a newer one."""
    ratings = read_table_stream(spark, landing, "movie_ratings", file_glob, max_files_per_trigger)
    best = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "rating"))
    latest = (
        valid(ratings)
        .groupBy("user_id", "movie_id")
        .agg(best.alias("_b"))
        .select("user_id", "movie_id", "_b.rating", "_b.rated_at")
    )
    return _start(
        latest,
        checkpoint,
        "update",
        _merge_into(table, ["user_id", "movie_id"], newer=["rated_at", "rating"]),
        trigger,
        "stream_ratings_latest",
    )


def start_ip_province_counts(
    spark: SparkSession, landing: str, ranges: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Running requests per province; every arriving row counts.  The static
    range table is joined to each micro-batch (broadcast when small)."""
    log = read_table_stream(spark, landing, "access_log", file_glob, max_files_per_trigger)
    labelled = label_provinces(usable_requests(log).select("ip_num"), ranges)
    counts = labelled.groupBy("province").agg(F.count(F.lit(1)).alias("cnt"))
    return _start(counts, checkpoint, "update", _merge_into(table, ["province"]), trigger, "stream_ip_province_counts")


def start_access_log_load(
    spark: SparkSession, landing: str, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
    file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Continuous load: a ``req_id`` seen before is dropped however late it
    comes (its id stays in the query state); valid requests are appended to
    ``table`` and rejected rows, with a reason, to ``quarantine``.

    Keeping every id forever is what "however late" needs, so the state grows
    with the log.
    """
    log = read_table_stream(spark, landing, "access_log", file_glob, max_files_per_trigger)
    first_seen = log.dropDuplicates(["req_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good, bad = load_requests(batch)
        good.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        batch.unpersist()

    return _start(first_seen, checkpoint, "append", handle, trigger, "stream_access_log_load")


def start_province_hourly_windows(
    spark: SparkSession, landing: str, ranges: DataFrame, table: str, checkpoint: str, lateness: str = "2 hours",
    trigger: dict | None = None, file_glob: str | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Requests per province and hour of ``log_time``.  An hour is published
    once the watermark (latest event time seen minus ``lateness``) passes its
    end; rows arriving later than that for a closed hour are not counted."""
    log = read_table_stream(spark, landing, "access_log", file_glob, max_files_per_trigger)
    labelled = label_provinces(usable_requests(log).select("log_time", "ip_num"), ranges)
    hourly = (
        labelled.withWatermark("log_time", lateness)
        .groupBy(F.window("log_time", "1 hour"), "province")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "province", "cnt"
        )
    )
    return _start(hourly, checkpoint, "append", _append_batch(table), trigger, "stream_province_hourly_windows")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _places(spark: SparkSession, job: str) -> tuple[str, str]:
    run = lasting_dir(spark, job)
    return f"{run}/table", f"{run}/checkpoint"


def _landing(root: str, name: str) -> tuple[str, str]:
    """Path and file pattern of a table that is one file or a folder of them.  A
    stream lists a pattern's matches, files and folders alike, where it takes a
    plain path for a folder."""
    return f"{root.rstrip('/')}/{name}.parque[t]", "*.parquet"


def _keyed_table(spark: SparkSession, table: str, fields: list[tuple[str, T.DataType]]) -> DataFrame:
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    stored = read_keyed(spark, table, schema)
    return stored if stored is not None else spark.createDataFrame([], schema)


def stream_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Running token counts of ``text_lines`` read as a stream."""
    table, ck = _places(spark, "stream_word_count")
    landing, glob = _landing(root, "text_lines")
    _run(start_word_count(spark, landing, table, ck, file_glob=glob))
    return _keyed_table(spark, table, [("word", T.StringType()), ("cnt", T.LongType())])


def stream_teacher_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running visit counts per page of ``course_visits`` read as a stream."""
    table, ck = _places(spark, "stream_teacher_counts")
    landing, glob = _landing(root, "course_visits")
    _run(start_teacher_counts(spark, landing, table, ck, file_glob=glob))
    return _keyed_table(
        spark, table, [("subject", T.StringType()), ("teacher", T.StringType()), ("cnt", T.LongType())]
    )


def stream_teacher_top_per_subject(spark: SparkSession, root: str) -> DataFrame:
    """The published top-two teachers per subject after the stream caught up."""
    table, ck = _places(spark, "stream_teacher_top_per_subject")
    landing, glob = _landing(root, "course_visits")
    _run(start_teacher_top_per_subject(spark, landing, table, ck, file_glob=glob))
    return _keyed_table(
        spark,
        f"{table}/ranking",
        [("subject", T.StringType()), ("teacher", T.StringType()), ("cnt", T.LongType()), ("rnk", T.IntegerType())],
    )


def stream_movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Running count, sum and mean rating per film."""
    table, ck = _places(spark, "stream_movie_rating_stats")
    landing, glob = _landing(root, "movie_ratings")
    _run(start_movie_rating_stats(spark, landing, table, ck, file_glob=glob))
    return _keyed_table(
        spark,
        table,
        [("movie_id", T.LongType()), ("cnt", T.LongType()), ("total", T.LongType()), ("mean_rating", T.DoubleType())],
    )


def stream_ratings_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current rating per (user, film), upserted batch by batch."""
    table, ck = _places(spark, "stream_ratings_latest")
    landing, glob = _landing(root, "movie_ratings")
    _run(start_ratings_latest(spark, landing, table, ck, file_glob=glob))
    return _keyed_table(
        spark,
        table,
        [("user_id", T.LongType()), ("movie_id", T.LongType()), ("rating", T.IntegerType()), ("rated_at", T.TimestampType())],
    )


def stream_ip_province_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running request counts per province."""
    table, ck = _places(spark, "stream_ip_province_counts")
    landing, glob = _landing(root, "access_log")
    ranges = read_table(spark, root, "ip_ranges")
    _run(start_ip_province_counts(spark, landing, ranges, table, ck, file_glob=glob))
    return _keyed_table(spark, table, [("province", T.StringType()), ("cnt", T.LongType())])


def stream_access_log_load(spark: SparkSession, root: str) -> DataFrame:
    """Continuously loaded valid requests, once per ``req_id``."""
    run = lasting_dir(spark, "stream_access_log_load")
    landing, glob = _landing(root, "access_log")
    _run(start_access_log_load(spark, landing, f"{run}/requests", f"{run}/quarantine", f"{run}/checkpoint", file_glob=glob))
    fields = SCHEMAS["access_log"].fields
    schema = T.StructType(fields[:3] + [T.StructField("ip_num", T.LongType())] + fields[3:])
    return spark.read.schema(schema).parquet(f"{run}/requests").select(*schema.names)


def stream_province_hourly_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request counts per province, published once each hour closes."""
    table, ck = _places(spark, "stream_province_hourly_windows")
    landing, glob = _landing(root, "access_log")
    ranges = read_table(spark, root, "ip_ranges")
    _run(start_province_hourly_windows(spark, landing, ranges, table, ck, file_glob=glob))
    schema = T.StructType(
        [
            T.StructField("window_start", T.TimestampType()),
            T.StructField("window_end", T.TimestampType()),
            T.StructField("province", T.StringType()),
            T.StructField("cnt", T.LongType()),
        ]
    )
    return spark.read.schema(schema).parquet(table).select(*schema.names)
