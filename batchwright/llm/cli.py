"""Command-line interface: `python -m batchwright.llm <command> <input> <output> ...`.

Each command reads one Parquet table and writes a table or a model to a new folder. Its options are
the keyword-only parameters of the function with the same name.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from batchwright.errors import BatchwrightError, InputError
from batchwright.llm.bpe import (
    MULTILINGUAL_RANKS_FILE,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from batchwright.llm.embedding_dedup import find_similar_vectors
from batchwright.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from batchwright.llm.language_id import (
    MIN_SCORE,
    LanguageIdentifier,
    fit_language_identifier,
)
from batchwright.llm.lm.model import NgramModel, NgramSettings
from batchwright.llm.minhash import MinHash
from batchwright.llm.mixing import mix_sources
from batchwright.llm.near_dedup import drop_near_duplicates
from batchwright.llm.sharding import build_uniform_tree, write_shards
from batchwright.llm.substring_dedup import WINDOW_BYTES, remove_duplicate_substrings
from batchwright.llm.toxicity import ToxicityModel, fit_toxicity_model
from batchwright.session import build_session
from batchwright.storage.folders import exists


def learn_languages(docs: DataFrame, output: str) -> None:
    """Train a language identifier on the `text` and `lang` columns."""
    fit_language_identifier(docs).save(docs.sparkSession, output)


def keep_identified(
    docs: DataFrame, output: str, *, model: str, min_score: float = MIN_SCORE
) -> None:
    """Keep the documents that are in one of the model's languages."""
    identifier = LanguageIdentifier.load(docs.sparkSession, model)
    identifier.keep_identified(docs, min_score).write.parquet(output)


def learn_toxicity(
    docs: DataFrame, output: str, *, labels: str, grade: str = "grade"
) -> None:
    """Train a toxicity model on a label table that maps each `doc_id` to a zero-based grade."""
    spark = docs.sparkSession
    fit_toxicity_model(docs, spark.read.parquet(labels), grade).save(spark, output)


def grade_toxicity(docs: DataFrame, output: str, *, model: str) -> None:
    """Add each document's expected toxicity severity and grade."""
    ToxicityModel.load(docs.sparkSession, model).grade(docs).write.parquet(output)


def learn_ngrams(
    docs: DataFrame, output: str, *, order: int = NgramSettings.order
) -> None:
    """Train an n-gram language model on all documents."""
    NgramModel.fit(docs, output, NgramSettings(order))


def score(docs: DataFrame, output: str, *, model: str) -> None:
    """Compute each document's log10 probability under a language model."""
    NgramModel.load(docs.sparkSession, model).score(docs).write.parquet(output)


def remember(docs: DataFrame, output: str, *, history: str = "") -> None:
    """Build a deduplication index of the texts, optionally extending an existing history index."""
    if history:
        DigestIndex.load(docs.sparkSession, history).extended(docs).save(output)
    else:
        DigestIndex.build(docs).save(output)


def dedup(docs: DataFrame, output: str, *, history: str = "") -> None:
    """Drop exact duplicates within the input and, optionally, against a history index."""
    history_index = DigestIndex.load(docs.sparkSession, history) if history else None
    drop_exact_duplicates(docs, history_index).write.parquet(output)


def near_dedup(
    docs: DataFrame, output: str, *, shingle_words: int = MinHash.shingle_words
) -> None:
    """Keep one document per group of near duplicates (shingle overlap of 80% or more)."""
    drop_near_duplicates(docs, MinHash(shingle_words)).write.parquet(output)


def cut_repeats(docs: DataFrame, output: str, *, window: int = WINDOW_BYTES) -> None:
    """Add each text's duplicate substring spans and the bytes left after removing them."""
    remove_duplicate_substrings(docs, window).write.parquet(output)


def group_vectors(vectors: DataFrame, output: str, *, min_cosine: float = 0.9) -> None:
    """Group rows of `vec_id` and `embedding` by cosine similarity."""
    find_similar_vectors(vectors, min_cosine).write.parquet(output)


def mix(
    docs: DataFrame,
    output: str,
    *,
    weights: str = "",
    epochs: float = 1.0,
    seed: int = 0,
) -> None:
    """Resample and shuffle documents to match source weights, e.g. {"web": 3, "books": 1}."""
    source_weights = json.loads(weights) if weights else None
    mix_sources(docs, source_weights, epochs=epochs, seed=seed).write.parquet(output)


def encode(
    docs: DataFrame,
    output: str,
    *,
    ranks: str = MULTILINGUAL_RANKS_FILE,
    tokenizers: str = "",
) -> None:
    """Add each text's token ids, using a BPE ranks file from the tokenizers folder."""
    encode_documents(docs, Tokenizer.load(ranks, tokenizers)).write.parquet(output)


def decode(
    encoded: DataFrame,
    output: str,
    *,
    ranks: str = MULTILINGUAL_RANKS_FILE,
    tokenizers: str = "",
) -> None:
    """Add the bytes decoded from each row's token ids."""
    decode_documents(encoded, Tokenizer.load(ranks, tokenizers)).write.parquet(output)


def shard(docs: DataFrame, output: str, *, shards: int) -> None:
    """Partition the documents into one subfolder per shard."""
    write_shards(docs, build_uniform_tree(shards), output)


COMMANDS = [
    learn_languages,
    keep_identified,
    learn_toxicity,
    grade_toxicity,
    learn_ngrams,
    score,
    remember,
    dedup,
    near_dedup,
    cut_repeats,
    group_vectors,
    mix,
    encode,
    decode,
    shard,
]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(build_parser().parse_args(argv))
    command, input_path, output_path = map(options.pop, ("command", "input", "output"))
    spark = spark or build_session(f"batchwright {command.__name__}")
    try:
        if not exists(spark, input_path):
            raise InputError(f"there is no table at {input_path}")
        # Fail fast: Spark also rejects an existing folder, but only after most of the work is done.
        if exists(spark, output_path):
            raise InputError(f"{output_path} exists already")
        command(spark.read.parquet(input_path), output_path, **options)
    except (BatchwrightError, json.JSONDecodeError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per function in `COMMANDS`."""
    parser = argparse.ArgumentParser(prog="batchwright.llm")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description.replace("%", "%%"), description=description
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="Parquet table to read")
        subparser.add_argument("output", help="new folder to write")
        for param in inspect.signature(command).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    type=param.annotation,
                    default=param.default,
                    required=required,
                    help=None if required else "default: %(default)r",
                )
    return parser
