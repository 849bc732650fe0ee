"""Decode the client's approval sheets (XLSX or CSV) in parallel, without a shuffle.

The input is a batch or streaming DataFrame of `file_name`, `received_at` and `content`. A file is
accepted if it decodes completely and its first row has the four `SHEET_HEADERS`, in any order.
A rejected file produces no data rows and never fails the job.
"""

import csv
import io
import itertools
import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from batchwright.functions.text import parse_count
from batchwright.sources.schemas import LONG, SCHEMAS, TEXT, columns
from batchwright.storage.staging import stage
from batchwright.storage.stored_table import StoredTable
from batchwright.storage.xlsx import DECODING_ERRORS, read_workbook

# Maps columns of the approvals table to their headers in the client's sheets.
SHEET_HEADERS = {
    "case_id": "case.id",
    "machines_approved_for_engagement": "machines_approved_for_engagement",
    "approved_machines_quantity": "approved_machines_quantity",
    "all_time_machines": "all_time_machines",
}
ACCEPTED_STATUSES = ("ok", "empty")

_COUNT_COLUMNS = ("approved_machines_quantity", "all_time_machines")
_DECODED_SCHEMA = columns(
    status=TEXT,
    reason=TEXT,
    n_rows=LONG,
    row_no=LONG,
    **dict.fromkeys(SHEET_HEADERS, TEXT),
)
_DECODED_ARROW_SCHEMA = to_arrow_schema(_DECODED_SCHEMA)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_ROWS_PER_BATCH = 10_000
# Only LF and CRLF terminate a record. A lone CR is hidden from the CSV reader by replacing it
# with a surrogate that never occurs in decoded UTF-8.
_LONE_CR = re.compile(r"\r(?!\n)")
_CR_PLACEHOLDER = "\ud800"


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as an `approval_files` table, using modification time as `received_at`."""
    return _to_approval_files(spark.read.format("binaryFile").load(str(folder)))


def read_sheet_stream(
    spark: SparkSession, folder: str, files_per_delivery: int
) -> DataFrame:
    """Stream the files arriving in `folder`, with the same schema as `read_sheet_folder`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_approval_files(
        reader.load(str(folder), maxFilesPerTrigger=files_per_delivery)
    )


def detect_sheet_format(file_name: Column) -> Column:
    """Return `xlsx` or `csv` from the case-insensitive file extension, or else an empty string."""
    return F.lower(F.regexp_extract(file_name, r"(?i)\.(xlsx|csv)\z", 1))


def decode_sheets(files: DataFrame, keys_only: bool = False) -> DataFrame:
    """Decode each file once. Split the result with `get_file_statuses` and `sheet_rows`.

    All columns of `files` except `content` are passed through. With `keys_only`, headers are not
    validated: the first column is read as `case_id` and all others are ignored.
    """
    schema = StructType([*files.drop("content").schema, *_DECODED_SCHEMA])
    files_with_format = files.withColumn(
        "format", detect_sheet_format(F.col("file_name"))
    )
    return files_with_format.mapInArrow(partial(_decode_partition, keys_only), schema)


def get_file_statuses(decoded: DataFrame) -> DataFrame:
    """Return one row per file with its `status`, rejection `reason` and `n_rows`."""
    return decoded.where(F.col("row_no").isNull()).drop("row_no", *SHEET_HEADERS)


def get_rejected_files(decoded: DataFrame) -> DataFrame:
    """Return the status rows of rejected files."""
    return (
        get_file_statuses(decoded)
        .where(~F.col("status").isin(*ACCEPTED_STATUSES))
        .drop("n_rows")
    )


def sheet_rows(decoded: DataFrame) -> DataFrame:
    """Return the typed rows of accepted files. Malformed counts become null and set `bad_count`."""
    quantity, total = (F.col(name) for name in _COUNT_COLUMNS)

    def is_malformed(cell: Column) -> Column:
        return cell.isNotNull() & parse_count(cell).isNull()

    return decoded.where(F.col("row_no").isNotNull()).select(
        "file_name",
        "row_no",
        "received_at",
        "case_id",
        "machines_approved_for_engagement",
        *[parse_count(F.col(name)).alias(name) for name in _COUNT_COLUMNS],
        (is_malformed(quantity) | is_malformed(total)).alias("bad_count"),
    )


def load_sheets(files: DataFrame, output: str, keys_only: bool = False) -> DataFrame:
    """Return the `sheet_rows` of `files` and record rejected files in `<output>/quarantine`."""
    decoded = stage(decode_sheets(files, keys_only))
    StoredTable(files.sparkSession, output, "quarantine").replace(
        get_rejected_files(decoded)
    )
    return sheet_rows(decoded)


def load_approvals(files: DataFrame, output: str) -> DataFrame:
    """Run `load_sheets` and project the result onto the `approvals` schema."""
    return load_sheets(files, output).select(SCHEMAS["approvals"].names)


def _to_approval_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        "content",
    )


def _decode_partition(
    keys_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield decoded batches of about `_ROWS_PER_BATCH` rows, regardless of file size."""
    for files in batches:
        passthrough = pa.table(files).drop_columns(["content", "format"])
        file_indices: list[int] = []
        decoded_batches: list[pa.RecordBatch] = []
        for index, (file_format, content) in enumerate(
            zip(files["format"], files["content"])
        ):
            for batch in _decode_file(file_format.as_py(), content.as_py(), keys_only):
                file_indices += [index] * batch.num_rows
                decoded_batches.append(batch)
            if len(file_indices) >= _ROWS_PER_BATCH or index == files.num_rows - 1:
                left = passthrough.take(file_indices)
                right = pa.Table.from_batches(decoded_batches).combine_chunks()
                names = left.column_names + right.column_names
                yield from pa.table(left.columns + right.columns, names).to_batches(
                    _ROWS_PER_BATCH
                )
                file_indices, decoded_batches = [], []


def _decode_file(
    file_format: str, content: bytes, keys_only: bool
) -> list[pa.RecordBatch]:
    """Return a file's status row, followed by its data rows if the file is accepted.

    Rows are buffered because the status is only known once the whole file has been read.
    """

    def build_status_batch(
        status: str, reason: str | None = None, n_rows: int = 0
    ) -> pa.RecordBatch:
        fields = {"status": status, "reason": reason, "n_rows": n_rows}
        return pa.RecordBatch.from_pylist([fields], _DECODED_ARROW_SCHEMA)

    if not file_format:
        return [
            build_status_batch("unsupported", "the name ends in neither .xlsx nor .csv")
        ]
    try:
        raw_rows = (
            _read_csv(content)
            if file_format == "csv"
            else read_workbook(io.BytesIO(content))
        )
        header = next(raw_rows, [])
        rows = _iter_non_empty_rows(
            [SHEET_HEADERS["case_id"]] if keys_only else header, raw_rows
        )
        batches = []
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            batches.append(pa.RecordBatch.from_pylist(chunk, _DECODED_ARROW_SCHEMA))
    except (*DECODING_ERRORS, csv.Error) as error:
        return [build_status_batch("unreadable", f"{type(error).__name__}: {error}")]
    missing = [text for text in SHEET_HEADERS.values() if text not in header]
    if missing and not keys_only:
        return [
            build_status_batch(
                "bad_header", f"the first row lacks {', '.join(missing)}"
            )
        ]
    return [
        build_status_batch("ok" if batches else "empty", n_rows=sum(map(len, batches))),
        *batches,
    ]


def _iter_non_empty_rows(
    header: list[str], raw_rows: Iterator[list[str]]
) -> Iterator[dict]:
    """Yield the rows that have a value in any `SHEET_HEADERS` column, numbered from 1."""
    column_indices = {
        name: header.index(text)
        for name, text in SHEET_HEADERS.items()
        if text in header
    }
    row_numbers = itertools.count(1)
    for cells in raw_rows:
        values = {
            name: cells[i]
            for name, i in column_indices.items()
            if i < len(cells) and cells[i]
        }
        if values:
            yield {"row_no": next(row_numbers), **values}


def _read_csv(content: bytes) -> Iterator[list[str]]:
    csv.field_size_limit(max(csv.field_size_limit(), len(content)))
    lines = io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig", newline="\n")
    records = csv.reader(_LONE_CR.sub(_CR_PLACEHOLDER, line) for line in lines)
    return (
        [cell.replace(_CR_PLACEHOLDER, "\r") for cell in record] for record in records
    )
