"""Write named XLSX workbooks on the executors, for import through the CRM's upload form.

A sheet holds about a million rows, so larger outputs are split across workbooks. That limit also
bounds how much one task writes. Spark numbers, serializes and sorts the rows; Python only streams
them into the XLSX archive. The output folder must be accessible through `pyarrow.fs`.
"""

import itertools
import uuid
from collections.abc import Iterator
from functools import partial
from operator import itemgetter
from string import ascii_uppercase

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchwright.errors import InputError, raise_if_any_rows
from batchwright.functions.labels import format_export_file_name, output_name
from batchwright.operators.ordered import add_row_numbers, with_row_ids
from batchwright.settings import ExportSettings
from batchwright.sinks.layouts import OUTPUT_KEY, ExportLayout
from batchwright.sinks.manifest import count_output_rows, record_outputs
from batchwright.sources.schemas import TEXT
from batchwright.storage.folders import list_child_names, get_qualified_uri
from batchwright.storage.staging import pin
from batchwright.storage.xlsx import read_workbook, write_workbook

MAX_DATA_ROWS = 1_048_575

# Spreadsheets have 15 digits of precision, so longer numbers are written as text.
_MAX_EXACT_NUMBER = 10**15 - 1
_ILLEGAL_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]"
_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_COLUMN_LETTERS = [
    first + last for first in ("", *ascii_uppercase) for last in ascii_uppercase
]
_FILE_NAME_SCHEMA = "file_name string"
_ROWS_PER_BATCH = 10_000
_ROWS_PER_TASK = 5_000
_FILE_OPEN_COST_ROWS = 100


def list_workbooks(outputs: DataFrame, rows_per_file: int = MAX_DATA_ROWS) -> DataFrame:
    """Expand the result of `count_output_rows` to one row per workbook.

    Each row has the output key, `file_name`, `n_rows` and the row offset `rows_before`.
    """
    part = F.col("part")
    last_part = _part_number(F.greatest("n_rows", F.lit(1)), rows_per_file)
    rows_before = (part - 1) * rows_per_file
    return outputs.withColumn(
        "part", F.explode(F.sequence(F.lit(1), last_part))
    ).select(
        *OUTPUT_KEY,
        format_export_file_name(F.col("output_name"), part).alias("file_name"),
        F.least(F.col("n_rows") - rows_before, F.lit(rows_per_file)).alias("n_rows"),
        rows_before.alias("rows_before"),
    )


def assign_workbooks(
    records: DataFrame,
    layout: ExportLayout,
    prefix: str,
    rows_per_file: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Number the records per country and batch, then apply `assign_workbook_positions`."""
    name = output_name(prefix, F.col("country"), F.col("batch"), layout.kind)
    return assign_workbook_positions(
        add_row_numbers(records, OUTPUT_KEY, layout.order), name, rows_per_file
    )


def assign_workbook_positions(
    numbered: DataFrame, name: Column, rows_per_file: int = MAX_DATA_ROWS
) -> DataFrame:
    """Add `file_name` and `line` based on each record's `row_no` within the output `name`.

    Lines start at 2 because line 1 is the header.
    """
    part = _part_number(F.col("row_no"), rows_per_file)
    line = F.col("row_no") - (part - 1) * rows_per_file + 1
    return numbered.withColumns(
        {"file_name": format_export_file_name(name, part), "line": line}
    )


def publish_workbooks(
    records: DataFrame,
    plan: DataFrame,
    layout: ExportLayout,
    output: str,
    settings: ExportSettings,
    rows_per_file: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write the workbooks for each output in `plan`, update the manifest and list the files."""
    if not 1 <= rows_per_file <= MAX_DATA_ROWS:
        raise InputError(
            f"a workbook holds from 1 to {MAX_DATA_ROWS} rows, not {rows_per_file}"
        )
    records = with_row_ids(records)
    outputs = pin(count_output_rows(records, plan, layout, settings.file_prefix))
    assigned = assign_workbooks(records, layout, settings.file_prefix, rows_per_file)
    files = write_workbooks(
        layout.fill(assigned, settings), outputs, layout, output, rows_per_file
    )
    record_outputs(outputs, output)
    return files


def write_workbooks(
    assigned: DataFrame,
    outputs: DataFrame,
    layout: ExportLayout,
    output: str,
    rows_per_file: int = MAX_DATA_ROWS,
) -> DataFrame:
    """Write the `assigned` records to the workbooks of `outputs` and return the file list.

    Each workbook is written to a temporary file and renamed once complete, overwriting any
    existing file. An empty output gets a header-only workbook. Stale parts from an earlier, larger
    run of the same output are truncated to the header so that their rows are not imported twice.
    """
    files = pin(list_workbooks(outputs, rows_per_file))
    invalid_names = files.where(F.col("file_name").rlike(r"[/\\]")).select("file_name")
    raise_if_any_rows(
        invalid_names, InputError, "workbook names must not contain a path separator"
    )

    cells = [
        _build_cell_xml(F.col(column.name), column.dataType == TEXT)
        for column in layout.schema
    ]
    header = [_build_inline_string_xml(F.lit(text)) for text in layout.headers]
    file_names = (
        files.select("file_name")
        .union(_list_existing_parts(outputs, output))
        .distinct()
    )
    header_lines = _build_row_elements(file_names.withColumn("line", F.lit(1)), header)
    lines = header_lines.union(_build_row_elements(assigned, cells))

    _write_files(lines.repartition(_estimate_task_count(files), "file_name"), output)
    return files


def read_workbooks(files: DataFrame, layout: ExportLayout, output: str) -> DataFrame:
    """Read the `files` from `publish_workbooks`, with `row_no` continuous within each output."""
    read_partition = partial(
        _read_partition, get_qualified_uri(files.sparkSession, output)
    )
    rows = (
        files.select("file_name", "rows_before")
        .repartition(_estimate_task_count(files), "file_name")
        .mapInArrow(
            read_partition, "file_name string, row_no long, cells array<string>"
        )
    )
    typed_columns = [
        F.nullif(F.get("cells", index), F.lit(""))
        .cast(column.dataType)
        .alias(column.name)
        for index, column in enumerate(layout.schema)
    ]
    return rows.select("file_name", "row_no", *typed_columns)


def _list_existing_parts(outputs: DataFrame, output: str) -> DataFrame:
    """Return the `file_name` of each existing part of `outputs`, excluding first parts."""
    spark = outputs.sparkSession
    existing_files = spark.createDataFrame(
        pa.table({"file_name": list_child_names(spark, output)}), _FILE_NAME_SCHEMA
    )
    base_name = F.regexp_extract("file_name", r"(?s)\A(.*) \([0-9]+\)\.xlsx\z", 1)
    return existing_files.join(outputs, base_name == F.col("output_name"), "left_semi")


def _part_number(row_no: Column, rows_per_file: int) -> Column:
    return F.call_function("div", row_no - 1, F.lit(rows_per_file)) + 1


def _estimate_task_count(files: DataFrame) -> int:
    """Estimate the number of tasks needed to process `files`.

    Tasks outnumber large workbooks to reduce hash collisions. Small workbooks share tasks.
    """
    tasks_per_file = F.least(
        (F.col("n_rows") + _FILE_OPEN_COST_ROWS) / _ROWS_PER_TASK, F.lit(2.0)
    )
    return int(files.agg(F.sum(tasks_per_file)).first()[0] or 0) + 1


def _build_row_elements(rows: DataFrame, cells: list[Column]) -> DataFrame:
    """Serialize each row as a `<row>` XML element, omitting null cells.

    Each item in `cells` is the part of a `<c>` element that follows its cell reference.
    """
    line = F.col("line").cast("string")
    cell_elements = [
        F.concat(F.lit(f'<c r="{letters}'), line, F.lit('"'), cell)
        for letters, cell in zip(_COLUMN_LETTERS, cells)
    ]
    element = F.concat_ws(
        "", F.lit('<row r="'), line, F.lit('">'), *cell_elements, F.lit("</row>")
    )
    return rows.select("file_name", "line", element.cast("binary").alias("element"))


def _build_cell_xml(value: Column, is_text: bool) -> Column:
    if is_text:
        return _build_inline_string_xml(_escape_xml(value))
    digits = value.cast("string")
    is_exact = value.between(-_MAX_EXACT_NUMBER, _MAX_EXACT_NUMBER)
    number_xml = F.concat(F.lit("><v>"), digits, F.lit("</v></c>"))
    return F.when(is_exact, number_xml).otherwise(_build_inline_string_xml(digits))


def _build_inline_string_xml(escaped: Column) -> Column:
    opening_tags = F.lit(' t="inlineStr"><is><t xml:space="preserve">')
    return F.concat(opening_tags, escaped, F.lit("</t></is></c>"))


def _escape_xml(text: Column) -> Column:
    """Escape cell text, using `_xHHHH_` for illegal XML characters and entities for markup."""

    def escape_illegal_char(character: Column) -> Column:
        escape_sequence = F.format_string("_x%04X_", F.ascii(character))
        return F.when(character.rlike(_ILLEGAL_XML_CHARS), escape_sequence).otherwise(
            character
        )

    escaped = F.regexp_replace(text, "_(?=x[0-9A-Fa-f]{4})", "_x005F_")
    for character, entity in _XML_ENTITIES.items():
        escaped = F.replace(escaped, F.lit(character), F.lit(entity))
    fully_escaped = F.array_join(
        F.transform(F.split(escaped, ""), escape_illegal_char), ""
    )
    return F.when(text.rlike(_ILLEGAL_XML_CHARS), fully_escaped).otherwise(escaped)


def _write_files(lines: DataFrame, output: str) -> None:
    file_window = Window.partitionBy("file_name").orderBy("line")
    unbounded_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    write_partition = partial(
        _write_partition, get_qualified_uri(lines.sparkSession, output)
    )
    (
        lines.withColumn("n_bytes", F.sum(F.length("element")).over(unbounded_window))
        .sortWithinPartitions("file_name", "line")
        .mapInArrow(write_partition, _FILE_NAME_SCHEMA)
        .write.format("noop")
        .mode("append")
        .save()
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(uri)
    lines = itertools.chain.from_iterable(
        zip(*batch.select(["file_name", "n_bytes", "element"]).to_pydict().values())
        for batch in batches
    )
    for (file_name, n_bytes), file_lines in itertools.groupby(
        lines, key=itemgetter(0, 1)
    ):
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.unfinished"
        with file_system.open_output_stream(temp_path) as file:
            write_workbook(file, map(itemgetter(2), file_lines), n_bytes)
        file_system.move(temp_path, f"{folder}/{file_name}")
        yield pa.record_batch({"file_name": [file_name]})


def _read_partition(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = _resolve_filesystem(uri)
    for file_info in itertools.chain.from_iterable(
        batch.to_pylist() for batch in batches
    ):
        with file_system.open_input_file(f"{folder}/{file_info['file_name']}") as file:
            numbered_rows = enumerate(
                read_workbook(file), start=file_info["rows_before"]
            )
            next(numbered_rows)
            while chunk := list(itertools.islice(numbered_rows, _ROWS_PER_BATCH)):
                row_numbers, cells = zip(*chunk)
                file_names = [file_info["file_name"]] * len(chunk)
                yield pa.record_batch(
                    {"file_name": file_names, "row_no": row_numbers, "cells": cells}
                )
