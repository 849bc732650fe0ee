"""Test that sinks round-trip values and row order, however the output is split across files."""

import io
import zipfile
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from batchwright import ExportSettings, InputError
from batchwright.sinks import workbooks
from batchwright.sinks.csv_outputs import read_outputs, write_outputs
from batchwright.sinks.layouts import CONTACT_LAYOUT
from batchwright.sinks.workbooks import publish_workbooks, read_workbooks
from tests.sheet_files import workbook_grid
from tests.support import configured, read_csv_rows, rows

SETTINGS = ExportSettings()

# Synthetic strings that a file format could corrupt through quoting, escaping or encoding.
EDGE_CASE_STRINGS = [
    "plain",
    None,
    " padded ",
    'a "quote", a comma',
    "line\nbreak\r\nand\rreturn",
    'back\\slash\\"',
    "<b> & ]]>",
    "_x0041_ _x005F_",
    "_x0041\x01 bell\x07 📌",
    "=1+1",
    "#確認\t",
    '"',
]


def create_contacts_df(spark, texts, country="Peru"):
    records = [
        (country, 3, n // 2, 10**15 - 2 + n, text) for n, text in enumerate(texts)
    ]
    schema = "country string, batch long, entity_id long, contact_id long, contact_tags string"
    return spark.createDataFrame(records[::-1], schema)


def create_batch_plan_df(spark, *countries):
    return spark.createDataFrame(
        [(name, 3) for name in countries], "country string, batch long"
    )


def test_csv_outputs_round_trip_text(spark, output):
    country = "Côte d'Or / 100%"
    texts = [*EDGE_CASE_STRINGS, ""]
    contacts_df = create_contacts_df(spark, texts, country)
    write_outputs(
        contacts_df,
        create_batch_plan_df(spark, country),
        CONTACT_LAYOUT,
        output,
        SETTINGS,
    )
    actual_df = read_outputs(spark, CONTACT_LAYOUT, output)
    assert rows(actual_df, "row_no", "contact_tags") == list(enumerate(texts, start=1))
    assert set(rows(actual_df, "country", "batch")) == {(country, 3)}


def test_large_output_is_written_in_parallel_and_preserves_order(spark, output):
    contacts_df = create_contacts_df(spark, ["tags"] * 4000).withColumn(
        "entity_id", F.lit(1)
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_outputs(
            contacts_df,
            create_batch_plan_df(spark, "Peru"),
            CONTACT_LAYOUT,
            output,
            SETTINGS,
        )
    partition_dir = Path(output, "contacts/country=Peru/batch=3")
    ids = [int(line[0]) for line in read_csv_rows(partition_dir)[1:]]
    assert len(list(partition_dir.glob("*.csv"))) == 8
    assert [(n,) for n in ids] == rows(contacts_df, "contact_id")
    numbered_rows = rows(
        read_outputs(spark, CONTACT_LAYOUT, output), "row_no", "contact_id"
    )
    assert numbered_rows == list(enumerate(ids, start=1))


def test_workbooks_split_at_row_limit_and_round_trip_text(spark, output):
    contacts_df = create_contacts_df(spark, EDGE_CASE_STRINGS)
    plan_df = create_batch_plan_df(spark, "Peru", "日本")
    files_df = publish_workbooks(
        contacts_df, plan_df, CONTACT_LAYOUT, output, SETTINGS, rows_per_file=6
    )
    assert rows(files_df, "file_name", "n_rows") == [
        ("Export - Peru - Batch 3 - Contacts (2).xlsx", 6),
        ("Export - Peru - Batch 3 - Contacts.xlsx", 6),
        ("Export - 日本 - Batch 3 - Contacts.xlsx", 0),
    ]
    for file_name, n_rows in rows(files_df, "file_name", "n_rows"):
        header, *body = workbook_grid(Path(output, file_name).read_bytes())
        assert (header, len(body)) == ({0: "contact.id", 1: "contact.tags"}, n_rows)
    actual_df = read_workbooks(files_df, CONTACT_LAYOUT, output)
    assert rows(actual_df, "row_no", "contact_tags") == list(
        enumerate(EDGE_CASE_STRINGS, start=1)
    )
    assert rows(actual_df, "contact_id") == rows(contacts_df, "contact_id")

    first_workbook = io.BytesIO(
        Path(output, "Export - Peru - Batch 3 - Contacts.xlsx").read_bytes()
    )
    sheet_xml = (
        zipfile.ZipFile(first_workbook).read("xl/worksheets/sheet1.xml").decode()
    )
    assert "<v>999999999999999</v>" in sheet_xml
    assert ">1000000000000000</t>" in sheet_xml


def test_workbook_overwrite_is_atomic(spark, output, monkeypatch):
    def publish(text):
        contacts_df = create_contacts_df(spark, [text])
        publish_workbooks(
            contacts_df,
            create_batch_plan_df(spark, "Peru"),
            CONTACT_LAYOUT,
            output,
            SETTINGS,
        )

    def read_published_tags():
        return [
            workbook_grid(file.read_bytes())[1][1]
            for file in Path(output).glob("*.xlsx")
        ]

    def fail_mid_write(file, *_):
        file.write(b"PK")
        raise OSError("stopped")

    publish("first")
    with monkeypatch.context() as patch, pytest.raises(
        PythonException, match="stopped"
    ):
        patch.setattr(workbooks, "write_workbook", fail_mid_write)
        publish("second")
    assert read_published_tags() == ["first"]
    publish("third")
    assert read_published_tags() == ["third"]


def test_smaller_rerun_empties_stale_workbook_parts(spark, output):
    for country, size in (("UAE", 3), ("Peru", 3), ("Peru", 1)):
        contacts_df = create_contacts_df(spark, ["tags"] * size, country)
        plan_df = create_batch_plan_df(spark, country)
        publish_workbooks(
            contacts_df, plan_df, CONTACT_LAYOUT, output, SETTINGS, rows_per_file=2
        )
    published_files = Path(output).glob("*.xlsx")
    assert {
        file.stem: len(workbook_grid(file.read_bytes())) - 1 for file in published_files
    } == {
        "Export - Peru - Batch 3 - Contacts": 1,
        "Export - Peru - Batch 3 - Contacts (2)": 0,
        "Export - UAE - Batch 3 - Contacts": 2,
        "Export - UAE - Batch 3 - Contacts (2)": 1,
    }


def test_rejects_path_traversal_in_file_name(spark, output):
    contacts_df = create_contacts_df(spark, ["tags"])
    settings = ExportSettings(file_prefix="../Export")
    with pytest.raises(InputError, match="path separator"):
        publish_workbooks(
            contacts_df,
            create_batch_plan_df(spark, "Peru"),
            CONTACT_LAYOUT,
            output,
            settings,
        )
