"""Stream jobs over topic records and arriving log files.

Every job keeps its state and source progress in a checkpoint folder, so
a stopped job resumes where it left off: counts and offsets together.
Functions taking ``(spark, tables_dir)`` run a job over the records of a
table folder (``log_messages.parquet`` or ``access_log.parquet`` treated
as files that have landed) until everything is processed, and return the
published result as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.functions.tokens import token_count
from loglens.operators import parse
from loglens.operators.messages import distinct_records, word_counts
from loglens.operators.ranges import seen_with, unseen_records
from loglens.plans.report_jobs import read_request_table
from loglens.session import new_work_dir
from loglens.sinks.files import write_day_partitioned
from loglens.sinks.snapshots import batch_folder, publish_batch, publish_counts
from loglens.sources.snapshots import current_counts, load_snapshot, newest_version
from loglens.sources.streams import LINE_SCHEMA, MESSAGE_SCHEMA, kafka_messages, landed_files, socket_lines
from loglens.streaming import transforms as T
from loglens.streaming.runner import latest_per_key, publisher, read_versions, run_to_end, start


def _landed_table(tables_dir: str, name: str) -> str:
    """A glob that matches the table whether it is one file or a folder of files; a plain path must be a folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_files(spark, _landed_table(tables_dir, "log_messages"), MESSAGE_SCHEMA)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_files(spark, _landed_table(tables_dir, "access_log"), LINE_SCHEMA)


# ---- word counts ------------------------------------------------------------------

def publish_running_counts(messages: DataFrame, checkpoint: str, snapshots: str, topic: str = T.NOTES_TOPIC):
    """Running count per word, published after every batch; every record counts.

    A batch writes the words it has, and the totals are kept by
    :func:`publish_counts`, so the job holds no streaming state and its work
    follows the batch, not the vocabulary.  Read them with :func:`load_snapshot`.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        publish_counts(word_counts(batch), snapshots, batch_id, "n")

    return run_to_end(T.of_topic(messages, topic), checkpoint, "append", foreach_batch=step)


def stream_running_word_count(spark: SparkSession, tables_dir: str, topic: str = T.NOTES_TOPIC) -> DataFrame:
    """Running word counts of the topic's records, returned as the newest published snapshot."""
    work = new_work_dir(spark, "running-words")
    publish_running_counts(_messages(spark, tables_dir), f"{work}/checkpoint", f"{work}/snapshots", topic)
    return load_snapshot(spark, f"{work}/snapshots")


RECORD_SERIES = ["topic", "partition"]
LINE_SERIES = ["log_file"]
_SERIES_TYPES = {"topic": "STRING", "partition": "INT", "log_file": "STRING"}


def _seen_ranges(spark: SparkSession, folder: str, before_batch: int, series: list[str] = RECORD_SERIES) -> DataFrame:
    """Ranges of numbers already passed on in each series, as published after the newest earlier batch."""
    schema = "".join(f"{c} {_SERIES_TYPES[c]}, " for c in series) + "from_offset BIGINT, to_offset BIGINT"
    return newest_version(spark, folder, schema, before_batch)


def new_records_step(marks: str, use, series: list[str] = RECORD_SERIES, number: str = "offset", deal: bool = False):
    """foreachBatch step that hands ``use`` the records not seen in earlier batches, once each, with the batch id.

    ``marks`` is the folder that keeps the ranges of numbers seen.  Everything
    comes from the batch and from what earlier ones published, so a batch that
    runs again does the same.

    With ``deal``, for large batches, records are dealt out by number once
    before they are kept.  The parts then follow the number of shuffle
    partitions and not the files that arrived, and no later step moves whole records again.
    """
    def step(batch: DataFrame, batch_id: int) -> None:
        if deal:
            batch = batch.repartition(int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions")), *series, number)
        batch = batch.persist()
        try:
            seen = _seen_ranges(batch.sparkSession, marks, batch_id, series)
            use(unseen_records(batch, seen, series, number), batch_id)
            publish_batch(seen_with(seen, batch, series, number), marks, batch_id)
        finally:
            batch.unpersist()

    return step


def topic_word_count_batch(snapshots: str, offsets: str, marks: str | None = None):
    """foreachBatch step of the topic job: report offsets, add the batch's words to the published totals.

    With ``marks`` (a folder), repeated deliveries are recognised by the
    ranges of offsets seen so far, so the job holds no streaming state at all.
    Every output is a version named by the batch id and built only from
    versions of earlier batches, so a replayed batch writes exactly what it
    wrote before.
    """
    def count(records: DataFrame, batch_id: int) -> None:
        publish_counts(word_counts(records), snapshots, batch_id, "n")

    counted = new_records_step(marks, count) if marks is not None else count

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            publish_batch(T.batch_offsets(batch, batch_id), offsets, batch_id)
            counted(batch, batch_id)
        finally:
            batch.unpersist()

    return step


def run_topic_word_count_job(messages: DataFrame, checkpoint: str, snapshots: str, offsets: str,
                             topic: str = T.NOTES_TOPIC, marks: str | None = None):
    """Subscribe to ``topic``, count each record once, publish full counts and partition offsets per batch.

    Repeated deliveries are dropped by the ranges of offsets seen, kept in
    ``marks``, or, without ``marks``, by streaming de-duplication state that
    remembers every record id.
    """
    records = T.of_topic(messages, topic)
    if marks is None:
        records = distinct_records(records)
    return run_to_end(records, checkpoint, "append", foreach_batch=topic_word_count_batch(snapshots, offsets, marks))


def topic_running_word_count_job(spark: SparkSession, tables_dir: str, topic: str = T.NOTES_TOPIC) -> DataFrame:
    """The topic job over the records of a table folder, in whatever order they arrive."""
    work = new_work_dir(spark, "topic-words")
    run_topic_word_count_job(_messages(spark, tables_dir), f"{work}/checkpoint", f"{work}/snapshots",
                             f"{work}/offsets", topic, marks=f"{work}/seen")
    return load_snapshot(spark, f"{work}/snapshots")


def batch_word_counts_step(folder: str):
    """foreachBatch step counting the words of each batch alone; nothing carries over."""

    def step(batch: DataFrame, batch_id: int) -> None:
        counts = word_counts(batch).select(F.lit(batch_id).cast("bigint").alias("batch_id"), "word", "n")
        publish_batch(counts, folder, batch_id)

    return step


def socket_batch_word_count(spark: SparkSession, tables_dir: str, topic: str = T.NOTES_TOPIC) -> DataFrame:
    """Per-batch word counts of a line stream (here the topic's records stand in for socket lines)."""
    work = new_work_dir(spark, "batch-words")
    lines = T.of_topic(_messages(spark, tables_dir), topic).select("value")
    run_to_end(lines, f"{work}/checkpoint", "append", foreach_batch=batch_word_counts_step(f"{work}/counts"))
    counts = spark.read.schema("word STRING, n BIGINT, batch_id BIGINT").parquet(f"{work}/counts")
    return counts.select("batch_id", "word", "n")


def stream_token_total(spark: SparkSession, tables_dir: str, topic: str = T.NOTES_TOPIC) -> DataFrame:
    """Running token total of the topic's records: one row."""
    work = new_work_dir(spark, "token-total")
    run_to_end(T.token_total(_messages(spark, tables_dir), topic), f"{work}/checkpoint", "complete",
               foreach_batch=publisher(f"{work}/totals"))
    versions = read_versions(spark, f"{work}/totals", "tokens BIGINT")
    return latest_per_key(versions.withColumn("_k", F.lit(0)), ["_k"], ["tokens"]).select("tokens")


def start_socket_word_count(spark: SparkSession, host: str, port: int, folder: str, checkpoint: str,
                            interval: str = "1 second"):
    """Count the words of each micro-batch of socket lines (nothing carries over); publish per batch.

    A socket cannot be replayed, so this is for monitoring; exact counts
    need a replayable source such as a topic or landed files.
    """
    lines = socket_lines(spark, host, port)
    return start(lines, checkpoint, "append", foreach_batch=batch_word_counts_step(folder), available_now=False,
                 processing_time=interval)


def start_topic_word_count_job(spark: SparkSession, bootstrap_servers: str, topic: str, snapshots: str, offsets: str,
                               checkpoint: str, interval: str = "5 seconds", starting_offsets: str = "latest"):
    """The topic word-count job on a Kafka subscription, one micro-batch per ``interval``; returns the running query.

    A new checkpoint starts from ``starting_offsets``; a restart resumes
    from the checkpoint's offsets with the counts it had published.
    """
    messages = kafka_messages(spark, bootstrap_servers, topic, starting_offsets)
    marks = f"{snapshots.rstrip('/')}_seen"
    return start(messages, checkpoint, "append", foreach_batch=topic_word_count_batch(snapshots, offsets, marks),
                 available_now=False, processing_time=interval)


# ---- windows, offsets, dedup ------------------------------------------------------

def final_window_counts(messages: DataFrame, folder: str, checkpoint: str, topic: str = T.ACCESS_TOPIC,
                        lateness: str = "3 hours", length: str = "30 seconds"):
    """Emit each window's count once, after the watermark passes it (append mode).

    Records later than ``lateness`` behind the newest timestamp are dropped,
    and windows still open when the input ends are not emitted; use
    :func:`stream_window_count` when every record must count.
    """
    stream = T.window_counts(messages, topic, length, lateness)
    return run_to_end(stream, checkpoint, "append", foreach_batch=publisher(folder))


def stream_window_count(spark: SparkSession, tables_dir: str, topic: str = T.ACCESS_TOPIC) -> DataFrame:
    """Records per 30-second window of their timestamp, late ones included however late.

    While records arrive, any window can still change, and changed counts are
    published after each batch.  Once all have been read, the final count of
    every window is written, and returned.
    """
    work = new_work_dir(spark, "window-count")
    run_to_end(T.window_counts(_messages(spark, tables_dir), topic), f"{work}/checkpoint", "update",
               foreach_batch=publisher(f"{work}/changes"))
    return publish_final_windows(spark, f"{work}/changes", f"{work}/final")


def publish_final_windows(spark: SparkSession, changes: str, final: str) -> DataFrame:
    """Write the last count of each window of a finished run to the new folder ``final``, and return what was written."""
    schema = "window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT"
    latest_per_key(read_versions(spark, changes, schema), ["window_start"], ["window_end", "records"]).write.parquet(final)
    return spark.read.schema(schema).parquet(final)


def offsets_step(folder: str):
    """foreachBatch step publishing each batch's first and last offset per topic partition."""
    def step(batch: DataFrame, batch_id: int) -> None:
        publish_batch(T.batch_offsets(batch, batch_id), folder, batch_id)

    return step


def stream_batch_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch and topic partition: the first offset read (the resume point), last offset and records."""
    work = new_work_dir(spark, "batch-offsets")
    run_to_end(_messages(spark, tables_dir), f"{work}/checkpoint", "append", foreach_batch=offsets_step(f"{work}/offsets"))
    schema = "topic STRING, partition INT, start_offset BIGINT, end_offset BIGINT, records BIGINT, batch_id BIGINT"
    return spark.read.schema(schema).parquet(f"{work}/offsets").select(
        "batch_id", "topic", "partition", "start_offset", "end_offset", "records"
    )


MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def dedup_messages_step(records: str, marks: str):
    """foreachBatch step passing on the batch's records not seen before, once each."""
    return new_records_step(marks, lambda new, batch_id: publish_batch(new.select(*MESSAGE_COLUMNS), records, batch_id))


def run_dedup_messages(messages: DataFrame, records: str, checkpoint: str, marks: str | None = None):
    """Pass each (topic, partition, offset) on once into ``records``.

    With ``marks`` the job keeps the ranges of offsets seen per topic
    partition and publishes one version per batch.  Without it, streaming de-duplication
    state remembers every record id, and an exactly-once Parquet sink
    commits each batch.
    """
    if marks is None:
        return run_to_end(distinct_records(messages), checkpoint, "append", sink_format="parquet", path=records)
    return run_to_end(messages, checkpoint, "append", foreach_batch=dedup_messages_step(records, marks))


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass each (topic, partition, offset) of the folder's records once; return what was passed on."""
    work = new_work_dir(spark, "dedup-messages")
    run_dedup_messages(_messages(spark, tables_dir), f"{work}/records", f"{work}/checkpoint", marks=f"{work}/marks")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(f"{work}/records").select(*MESSAGE_COLUMNS)


# ---- access lines on a topic ------------------------------------------------------

def delta_counts_step(totals: str, marks: str, count_batch, value: str):
    """foreachBatch step adding one batch's counts to the published totals.

    Repeated deliveries are dropped by the ranges of offsets seen, so the
    job keeps no streaming state.  ``count_batch`` turns the batch's unseen
    records into keyed counts, with the count in column ``value``.
    """
    return new_records_step(marks, lambda new, batch_id: publish_counts(count_batch(new), totals, batch_id, value))


# Batch counts each access-line delta job appends: keys, count column, and how to count unseen records.
ACCESS_DELTAS = {
    "failed_requests": (["url"], "hits", lambda fresh: T.failed_url_counts(fresh, dedup=False)),
    "ip_hits": (["ip"], "hits", lambda fresh: T.ip_counts(fresh, dedup=False)),
    "hourly_page_views": (["hour_start", "url"], "views", lambda fresh: T.hourly_page_views(fresh, dedup=False)),
}


def run_access_deltas(messages: DataFrame, kind: str, deltas: str, marks: str, checkpoint: str):
    """Running counts over access lines on the topic (``kind`` of :data:`ACCESS_DELTAS`) added up batch by batch.

    Bounded state: ranges of offsets seen replace record dedup
    state, and the counts live in published versions instead of a state
    store.  Read the totals with :func:`access_delta_totals`.
    """
    _, value, count = ACCESS_DELTAS[kind]
    return run_to_end(T.of_topic(messages, T.ACCESS_TOPIC), checkpoint, "append",
                      foreach_batch=delta_counts_step(deltas, marks, count, value))


def access_delta_totals(spark: SparkSession, kind: str, deltas: str) -> DataFrame:
    """Current totals of an access-line delta job."""
    keys, value, _ = ACCESS_DELTAS[kind]
    types = {"url": "STRING", "ip": "STRING", "hour_start": "TIMESTAMP"}
    schema = ", ".join([f"{k} {types[k]}" for k in keys] + [f"{value} BIGINT"])
    return current_counts(spark, deltas, schema, value)


def run_failed_requests_deltas(messages: DataFrame, deltas: str, marks: str, checkpoint: str):
    """Failed requests per URL over access lines on the topic, kept as per-batch deltas with bounded state."""
    return run_access_deltas(messages, "failed_requests", deltas, marks, checkpoint)


def _access_delta_run(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    work = new_work_dir(spark, kind.replace("_", "-"))
    run_access_deltas(_messages(spark, tables_dir), kind, f"{work}/deltas", f"{work}/seen", f"{work}/checkpoint")
    return access_delta_totals(spark, kind, f"{work}/deltas")


def stream_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running failed-request counts per URL over access lines on the topic, each record once."""
    return _access_delta_run(spark, tables_dir, "failed_requests")


def stream_ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running request counts per client IP over access lines on the topic, each record once."""
    return _access_delta_run(spark, tables_dir, "ip_hits")


def stream_hourly_page_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful views per UTC hour of request time and URL over access lines on the topic."""
    return _access_delta_run(spark, tables_dir, "hourly_page_views")


# ---- incremental ingest ------------------------------------------------------------

def run_incremental_ingest(lines: DataFrame, table_dir: str, quarantine_dir: str, checkpoint_dir: str,
                           report_tz: str = "UTC") -> None:
    """Append arriving lines to the day-partitioned request table and the quarantine, each line once.

    Each batch writes its own folders, ``batch_id=N/day=D`` in the table, and a
    batch that runs again after a stop writes the same ones again.  Lines
    shipped again are recognised by the ranges of line numbers seen in each
    file, kept next to the checkpoint.
    """
    def append(new: DataFrame, batch_id: int) -> None:
        long_enough = token_count("value") >= F.lit(parse.MIN_ACCESS_TOKENS)
        typed = parse.parse_access_log(new.where(long_enough), report_tz).select(*parse.PARSED_COLUMNS)
        write_day_partitioned(typed, batch_folder(table_dir, batch_id), mode="overwrite")
        publish_batch(new.where(~long_enough).select("log_file", "line_no", "value"), quarantine_dir, batch_id)

    run_to_end(lines, f"{checkpoint_dir}/lines", "append",
               foreach_batch=new_records_step(f"{checkpoint_dir}/seen", append, LINE_SERIES, "line_no", deal=True))


def access_log_incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incremental ingest of the folder's ``access_log`` as arriving files; returns the table."""
    work = new_work_dir(spark, "incremental-ingest")
    run_incremental_ingest(_lines(spark, tables_dir), f"{work}/requests", f"{work}/quarantine", f"{work}/checkpoint")
    return read_request_table(spark, f"{work}/requests")
