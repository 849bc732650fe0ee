"""A five-stage pipeline that turns raw documents into shuffled token IDs.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages but the last preserve the input columns, whatever their names. Texts are never truncated,
every column is nullable, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from batchwright.llm.bpe import Tokenizer
from batchwright.llm.corpus import read_table
from batchwright.llm.exact_dedup import drop_exact_duplicates
from batchwright.llm.jobs import tokenise_and_check
from batchwright.llm.language_id import fit_language_identifier
from batchwright.llm.mixing import mix_sources
from batchwright.llm.near_dedup import drop_near_duplicates
from batchwright.llm.scratch import scratch


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the corpus languages.

    The model is trained on rows with a `lang` label. Null and empty texts are dropped. Prediction
    uses only the text, so duplicate rows are all kept or all dropped. Unknown languages are
    detected by spelling, so a text that is very short or resembles a known language may be kept.
    """
    return fit_language_identifier(docs).keep_identified(docs, drop_foreign=True)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text, keeping a single row with the largest ID.

    Null and empty texts are treated as equal, and null IDs rank last.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingle similarity of at least 80%).

    A single row with the smallest ID is kept, and null IDs rank last. Texts without words never
    match.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and shuffle documents, weighting each source by the square root of its size.

    Null is treated as its own source, and duplicate rows get the same number of copies.
    """
    return mix_sources(docs, numbered=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and a digest of the decoded tokens.

    No rows are dropped. A null text has no tokens, and added columns overwrite input columns with
    the same name.
    """
    return tokenise_and_check(docs, Tokenizer.load()).drop("text")


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", remove_copies),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the `documents` table, writing each result to Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
