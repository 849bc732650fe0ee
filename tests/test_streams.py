"""Test that streaming results are independent of arrival order, micro-batch size and restarts."""

import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from batchwright import Tables
from batchwright.plans.upkeep.profiles import tag_profile
from batchwright.sources.schemas import SCHEMAS
from batchwright.sources.sheets import read_sheet_stream
from batchwright.streaming.exports import stream_case_export, stream_contact_export
from batchwright.streaming.imports import (
    stream_import_confirmation,
    stream_import_sessions,
)
from batchwright.streaming.runtime import Pace
from batchwright.streaming.sheets import stream_approval_files
from batchwright.streaming.tags import (
    stream_latest_batch,
    stream_tag_activity,
    stream_tag_profile,
)
from tests.sheet_files import make_csv_file
from tests.small_crm import CREATED_AT, link
from tests.support import SimulatedStop, build_arrow_table, assert_tables_equal, rows

ONE_FILE_PER_TRIGGER = Pace(files_per_delivery=1)
STREAMED_TABLES = {
    stream_case_export: ["approvals"],
    stream_contact_export: ["approvals"],
    stream_tag_profile: ["model_tags"],
    stream_latest_batch: ["model_tags"],
    stream_tag_activity: ["model_tags"],
    stream_import_confirmation: ["approvals", "model_tags"],
    stream_import_sessions: ["model_tags"],
}


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create a source directory with an empty landing folder for each table."""
    for name in SCHEMAS:
        (tmp_path / "inbox" / f"{name}.parquet").mkdir(parents=True)
    return tmp_path / "inbox"


@pytest.fixture
def stopped_after(monkeypatch):
    """Return a runner that fails a job after it writes a given micro-batch, before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def run_until_failure(fail_after_batch_id, job):
        def failing_foreach_batch(writer, process_batch):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                if batch_id == fail_after_batch_id:
                    raise SimulatedStop

            return original_foreach_batch(writer, process_then_fail)

        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="SimulatedStop"):
                job()

    return run_until_failure


def send(inbox: Path, **tables: list[tuple]) -> None:
    for name, table_rows in tables.items():
        folder = inbox / f"{name}.parquet"
        file_index = len(list(folder.iterdir()))
        pq.write_table(
            build_arrow_table(name, table_rows), folder / f"{file_index}.parquet"
        )


def test_sheets_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, output, stopped_after
):
    folder = tmp_path / "sheets"
    folder.mkdir()

    def run_stream():
        tables = Tables(
            spark, approval_files=read_sheet_stream(spark, folder, files_per_delivery=1)
        )
        return stream_approval_files(spark, tables, output=output)

    (folder / "revisión 1.csv").write_bytes(
        make_csv_file("1#1,2024,1,2", "1#1,2024,1,2")
    )
    (folder / "notes.txt").write_bytes(b"no sheet")
    stopped_after(0, run_stream)
    (folder / "again.csv").write_bytes(make_csv_file("1#1,2024,1,2"))
    expected = [("again.csv", 1), ("revisión 1.csv", 1), ("revisión 1.csv", 2)]
    assert rows(run_stream(), "file_name", "row_no") == expected
    assert rows(spark.read.parquet(f"{output}/quarantine"), "file_name") == [
        ("notes.txt",)
    ]


def test_export_batch_numbers_are_stable_across_restarts(spark, crm, inbox, output):
    approvals = crm.pop("approvals")
    send(inbox, **crm)
    assert stream_case_export(spark, str(inbox), output=output).isEmpty()
    send(inbox, approvals=approvals, model_tags=[link("Entity", 4, 105)])
    exported_df = stream_case_export(spark, str(inbox), output=output)
    assert set(rows(exported_df, "country", "batch")) == {
        ("Japan", 10),
        ("Peru", 3),
        ("UAE", 3),
    }


def test_late_arriving_link_merges_two_sessions(spark, crm, inbox, output):
    def stream_links_at(*minutes):
        timestamps = [CREATED_AT + timedelta(minutes=minute) for minute in minutes]
        send(
            inbox, model_tags=[link("Case", 1, 101, created_at=ts) for ts in timestamps]
        )
        return rows(stream_import_sessions(spark, str(inbox), output=output), "n_links")

    send(inbox, tags=crm["tags"])
    assert stream_links_at(0, 60) == [(1,), (1,)]
    assert stream_links_at(30) == [(3,)]


def test_micro_batch_writes_only_changed_sessions(spark, crm, inbox, output):
    def stream_links_at(*hours):
        timestamps = [CREATED_AT + timedelta(hours=hour) for hour in hours]
        send(
            inbox, model_tags=[link("Case", 1, 101, created_at=ts) for ts in timestamps]
        )
        return stream_import_sessions(spark, str(inbox), output=output)

    send(inbox, tags=crm["tags"], model_tags=[link("Contact", 1, 101)])
    assert stream_links_at(*range(200)).count() == 201
    sessions_df = stream_links_at(-0.25)
    assert sessions_df.count() == 201
    assert rows(sessions_df.where("n_links = 2"), "started_at") == [
        (CREATED_AT - timedelta(minutes=15),)
    ]
    latest_version = pq.read_table(max(Path(output, "import_sessions").iterdir()))
    assert rows(latest_version, "n_links") == [(2,), (None,)]


def test_streams_from_partitioned_table(spark, crm, inbox, output):
    send(inbox, tags=crm["tags"])
    links = build_arrow_table("model_tags", crm["model_tags"])
    pq.write_to_dataset(
        links, inbox / "model_tags.parquet", partition_cols=["model_type"]
    )
    streamed_df = stream_tag_profile(spark, str(inbox), output=output)
    assert_tables_equal(streamed_df, tag_profile(spark, str(inbox)))
    assert streamed_df.count() == 15


def test_links_with_null_timestamp_are_quarantined(spark, crm, inbox, output):
    undated_link = link("Case", 1, 1, created_at=None)
    send(inbox, tags=crm["tags"], model_tags=[undated_link, link("Case", 1, 1)])
    assert rows(stream_tag_activity(spark, str(inbox), output=output), "n_links") == [
        (1,)
    ]
    assert rows(spark.read.parquet(f"{output}/undated_links")) == [undated_link]
