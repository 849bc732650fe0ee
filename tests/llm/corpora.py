"""Small synthetic corpora and brute-force reference implementations for the tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = (
    "row digest place node rank tie key origin count first label rate data cuts size draw block"
    " shard slot copy score kept kept_bytes token_ids severity _key_hash _slice"
).split()


def make_df(
    spark: SparkSession, rows: list[tuple], schema="doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows`, with extra columns to test name conflicts."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(struct))
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    return spark.createDataFrame(table, struct).coalesce(3).withColumns(extra_columns)


def words(seed: int, count: int, letters: str = "abcdefghijklmnop") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def make_text(seed: int, count: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join(words(seed, count, letters))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = text.split(" ")
    positions = random.Random(seed).sample(range(len(tokens)), n_edits)
    for position, word in zip(positions, words(seed, n_edits, "qrstuvw")):
        tokens[position] = word
    return " ".join(tokens)


def make_edge_case_docs() -> list[tuple]:
    """Return edge-case documents.

    Covers null, empty, blank, non-ASCII and very long texts, null and duplicate IDs, and
    duplicate rows.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "Straße İstanbul ÀÉ 日本語 🙂 a\x00b\x1cc"),
        (9005, make_text(9005, 30_000)),
        (None, make_text(9006, 40)),
        (None, make_text(9007, 40)),
        (None, None),
        (9008, make_text(9008, 40)),
        (9008, make_text(9008, 40)),
        (9009, make_text(9009, 40)),
        (9009, make_text(9010, 40)),
        (-(2**63), "x" * 700),
    ]


def reference_components(n_nodes: int, edges) -> list[int]:
    """Return the root of each node's connected component, using union-find."""
    parent = list(range(n_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(n_nodes)]


def min_ids_by_group(ids: list, groups: list[int]) -> list:
    """Return the smallest non-null ID in each row's group."""
    min_ids: dict[int, int] = {}
    for doc_id, group in zip(ids, groups):
        if doc_id is not None:
            min_ids[group] = min(doc_id, min_ids.get(group, doc_id))
    return [min_ids.get(group) for group in groups]


def reference_substring_dedup(ordered_docs: list[tuple], window: int) -> list[tuple]:
    """Return the removed spans and remaining bytes of each `(doc_id, text)`, in corpus order."""
    seen, results = set(), {}
    for doc in dict.fromkeys(ordered_docs):
        data = (doc[1] or "").encode()
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] in seen:
                duplicate_mask[offset : offset + window] = b"x" * window
            seen.add(data[offset : offset + window])
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results[doc] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return [results[doc] for doc in ordered_docs]
