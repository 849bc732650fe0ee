"""Streaming jobs that monitor CRM imports through the tag links they create."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchwright.functions.times import to_micros, time_bucket
from batchwright.operators.cases import get_approval_timestamps, import_marks
from batchwright.operators.joins import lookup_join
from batchwright.operators.tags import join_tag_details, filter_links_by_type
from batchwright.operators.timelines import max_as_of, merge_intervals
from batchwright.sources.tables import Source, open_tables
from batchwright.storage.folders import resolve_output_folder
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable
from batchwright.streaming.runtime import (
    AVAILABLE_NOW,
    Pace,
    for_each_micro_batch,
    read_or_empty,
    run_streams,
    open_stream_table,
)
from batchwright.vocabulary import BATCH_CATEGORY, CASE, CONTACT

CONFIRMATION_WINDOW = timedelta(days=30)
SESSION_GAP = timedelta(minutes=30)

_CONFIRMATION_SCHEMA = (
    "id long, received_at timestamp, case_id string, confirmed_at timestamp"
)
_SERIES_KEY = ["model_type", "tag_id"]
_SESSION_SCHEMA = (
    "model_type string, tag_id long, started_at timestamp, ended_at timestamp, "
    "batch_name string, n_links long"
)


def stream_import_confirmation(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Match approvals to tag links to confirm which were imported into the CRM within 30 days.

    The `confirmations` table has one row per active case and approval time; `confirmed_at` is null
    until an import tags the case. Either side can arrive first, with unbounded delay, so both are
    persisted and each micro-batch recomputes the affected cases.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    marks_table = open_stream_table(
        spark, output, "import_marks", ["id", "created_at"], "id"
    )
    confirmations_table = open_stream_table(
        spark, output, "confirmations", ["id", "received_at"], "id"
    )

    def upsert_confirmations(micro_batch: DataFrame, _: int) -> None:
        new_marks = micro_batch.select("id", "created_at").dropna().distinct()
        marks_table.merge(new_marks)
        approval_times = get_approval_timestamps(tables, micro_batch)
        if confirmations_table.exists():
            affected_approvals = _read_matching_cases(
                confirmations_table, new_marks
            ).drop("confirmed_at")
            approval_times = approval_times.unionByName(affected_approvals).distinct()
        approval_times = stage(approval_times)
        confirmations_table.merge(
            _match_confirmations(
                approval_times, _read_matching_cases(marks_table, approval_times)
            )
        )

    approvals = tables.stream("approvals", pace.files_per_delivery).select(
        "case_id", "received_at"
    )
    links = import_marks(
        tables.stream("model_tags", pace.files_per_delivery), tables.tags
    )
    events = approvals.unionByName(links, allowMissingColumns=True)
    run_streams(
        output,
        pace,
        import_confirmation=for_each_micro_batch(events, upsert_confirmations),
    )
    return read_or_empty(confirmations_table, _CONFIRMATION_SCHEMA)


def stream_import_sessions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Detect bulk imports by sessionizing each batch tag's links with a 30-minute inactivity gap.

    State is one row per tag and 30-minute bucket, regardless of link count, because links in the
    same bucket always belong to one session. Each micro-batch re-sessionizes the buckets of the
    affected tags, so a late link can merge two sessions. Only changed sessions are written to the
    `import_sessions` table.
    """
    tables = open_tables(spark, source)
    output = resolve_output_folder(spark, output)
    links = filter_links_by_type(
        tables.stream("model_tags", pace.files_per_delivery), CASE, CONTACT
    )
    batch_tags = tables.tags.where(F.col("tag_category_id") == BATCH_CATEGORY)
    bucket_stream = (
        join_tag_details(links.where(F.col("created_at").isNotNull()), batch_tags)
        .withColumn("slot", time_bucket(F.col("created_at"), SESSION_GAP))
        .groupBy(*_SERIES_KEY, "tag_name", "slot")
        .agg(
            F.min(F.unix_micros("created_at")).alias("start"),
            F.max(F.unix_micros("created_at")).alias("end"),
            F.count("*").alias("weight"),
        )
    )
    buckets_table = open_stream_table(
        spark, output, "import_slots", [*_SERIES_KEY, "slot"], "tag_id"
    )
    sessions_table = open_stream_table(
        spark, output, "import_sessions", [*_SERIES_KEY, "started_at"], "tag_id"
    )

    def upsert_sessions(updates: DataFrame, _: int) -> None:
        current = stage(
            _sessionize(_read_matching_series(buckets_table.merge(updates), updates))
        )
        previous = (
            _read_matching_series(sessions_table, updates)
            if sessions_table.exists()
            else current.limit(0)
        )
        stale_sessions = previous.join(current, sessions_table.keys, "left_anti")
        sessions_table.merge(current.subtract(previous), remove=stale_sessions)

    run_streams(
        output,
        pace,
        import_sessions=for_each_micro_batch(bucket_stream, upsert_sessions, "update"),
    )
    return read_or_empty(sessions_table, _SESSION_SCHEMA)


def _sessionize(buckets: DataFrame) -> DataFrame:
    return merge_intervals(
        buckets.drop("slot"), [*_SERIES_KEY, "tag_name"], max_gap=to_micros(SESSION_GAP)
    ).select(
        *_SERIES_KEY,
        F.timestamp_micros("start").alias("started_at"),
        F.timestamp_micros("end").alias("ended_at"),
        F.col("tag_name").alias("batch_name"),
        F.col("weight").alias("n_links"),
    )


def _read_matching_series(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    return table.read_around(keys_df).join(
        keys_df.select(_SERIES_KEY).distinct(), _SERIES_KEY, "left_semi"
    )


def _read_matching_cases(table: StoredTable, keys_df: DataFrame) -> DataFrame:
    return lookup_join(
        table.read_around(keys_df), keys_df.select("id").distinct(), "id"
    )


def _match_confirmations(approval_times: DataFrame, marks: DataFrame) -> DataFrame:
    """Find the first import mark at or after each approval, via an as-of join on negated time."""
    negated_mark_time = -F.unix_micros("created_at")
    matched = max_as_of(
        approval_times.withColumn("at", -F.unix_micros("received_at")),
        marks.select(
            "id", negated_mark_time.alias("at"), negated_mark_time.alias("value")
        ),
        ["id"],
    )
    is_within_window = F.col("at") - F.col("value") <= to_micros(CONFIRMATION_WINDOW)
    confirmed_at = F.when(is_within_window, F.timestamp_micros(-F.col("value")))
    return matched.select(
        "id", "received_at", "case_id", confirmed_at.alias("confirmed_at")
    )
