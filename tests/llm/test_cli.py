"""Tests for the corpus CLI, chaining commands so that each reads the previous one's output."""

import itertools

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from batchwright.llm.cli import COMMANDS, build_parser, main
from tests.llm.corpora import make_text
from tests.support import rows


@pytest.fixture
def new_path(tmp_path):
    counter = itertools.count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def table(new_path):
    def write_table(**columns: list) -> str:
        pq.write_table(pa.table(columns), path := new_path())
        return path

    return write_table


@pytest.fixture
def run(spark, new_path):
    def run_command(name: str, input_path: str, *options: str) -> str:
        assert main([name, input_path, output_path := new_path(), *options], spark) == 0
        return output_path

    return run_command


def test_deduplicates_crawl_against_all_previous_crawls(table, run):
    history_path = run("remember", table(doc_id=[1], text=["first"]))
    history_path = run(
        "remember", table(doc_id=[2], text=["second"]), "--history", history_path
    )
    crawl_path = table(doc_id=[3, 4, 5], text=["First", "second", "third"])
    assert rows(pq.read_table(run("dedup", crawl_path, "--history", history_path))) == [
        (5, "third")
    ]


def test_mix_encode_shard_decode_round_trip(table, run):
    docs_path = table(
        doc_id=range(6),
        text=[make_text(n, 9) for n in range(6)],
        source=["web", "ads"] * 3,
    )
    mixed_path = run("mix", docs_path, "--weights", '{"web": 1}', "--epochs", "9")
    sharded_path = run("shard", run("encode", mixed_path), "--shards", "3")
    actual = rows(pq.read_table(run("decode", sharded_path)), "doc_id", "decoded")
    assert len(actual) == len(pq.read_table(mixed_path))
    assert set(actual) == {(n, make_text(n, 9).encode()) for n in (0, 2, 4)}


def test_saved_language_identifier_filters_another_table(table, run):
    model_path = run(
        "learn-languages", table(doc_id=[1], text=[make_text(1, 40)], lang=["aa"])
    )
    filtered_path = run(
        "keep-identified",
        table(doc_id=[7, 8], text=["abc", "123"]),
        "--model",
        model_path,
    )
    assert rows(pq.read_table(filtered_path)) == [(7, "abc")]


def test_reports_input_errors_before_writing_output(spark, table, tmp_path, capsys):
    docs_path = table(doc_id=[1], text=["a"])
    output_path = tmp_path / "result"
    error_cases = {
        "exists already": ["dedup", docs_path, docs_path],
        "no table": ["dedup", f"{docs_path}-missing", str(output_path)],
        "no toxicity model": [
            "grade-toxicity",
            docs_path,
            str(output_path),
            "--model",
            docs_path,
        ],
    }
    for message, argv in error_cases.items():
        assert main(argv, spark) == 1
        assert message in capsys.readouterr().err
    assert not output_path.exists()


def test_help_lists_every_command():
    help_text = build_parser().format_help()
    assert all(command.__name__.replace("_", "-") in help_text for command in COMMANDS)
