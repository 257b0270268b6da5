"""A command for each corpus operator. Each reads one input and writes to a new folder."""

from __future__ import annotations

import argparse
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from holdfast.llm import (
    chat,
    decontamination,
    divergence,
    neighbours,
    packing,
    pii,
    secret_scan,
    sharding,
    simhash,
    warc,
)
from holdfast.llm.collocations import PhraseRules, find_collocations
from holdfast.llm.quality import drop_low_quality, fit_language_profiles
from holdfast.llm.token_files import write_token_files
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.session import start_session


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    options = _build_parser().parse_args(arguments)
    options.run(start_session(), options)


def filter_quality(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that pass the quality rules."""
    references = fit_language_profiles(
        spark.read.parquet(options.trusted or options.input)
    )
    kept = drop_low_quality(spark.read.parquet(options.input), references=references)
    kept.write.parquet(options.output)


def deduplicate(spark: SparkSession, options: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    documents = spark.read.parquet(options.input)
    kept = simhash.drop_near_duplicates(
        documents, options.shingle_words, options.max_distance
    )
    kept.write.parquet(options.output)


def decontaminate(spark: SparkSession, options: Namespace) -> None:
    """Keep the documents that quote no item of a benchmark."""
    documents, benchmark = map(spark.read.parquet, (options.input, options.benchmark))
    decontamination.drop_contaminated(documents, benchmark).write.parquet(
        options.output
    )


def redact_secrets(spark: SparkSession, options: Namespace) -> None:
    """Put a placeholder in the place of each credential."""
    secret_scan.redact_secrets(spark.read.parquet(options.input)).write.parquet(
        options.output
    )


def pseudonymise(spark: SparkSession, options: Namespace) -> None:
    """Replace personal data by keyed look-alikes."""
    key = options.key_file.read_bytes()
    pii.replace_personal_data(spark.read.parquet(options.input), key).write.parquet(
        options.output
    )


def pack(spark: SparkSession, options: Namespace) -> None:
    """Tokenise the documents and write one row per training sequence."""
    documents = spark.read.parquet(options.input)
    pieces = packing.pack_documents(
        documents, _tokenizer(options), options.tokens, options.end_id
    )
    packing.assemble_sequences(pieces).write.parquet(options.output)


def shard(spark: SparkSession, options: Namespace) -> None:
    """Deal the documents into folders of nearly equal bytes, tokens and rows."""
    documents = spark.read.parquet(options.input)
    sharded = sharding.shard_documents(documents, _tokenizer(options), options.shards)
    sharding.write_shards(sharded, options.output)


def tokenise(spark: SparkSession, options: Namespace) -> None:
    """Write the documents as binary token files."""
    documents = spark.read.parquet(options.input)
    write_token_files(documents, options.output, _tokenizer(options), options.end_id)


def format_chats(spark: SparkSession, options: Namespace) -> None:
    """Write logged messages and their tool calls as canonical JSON, a conversation to a row."""
    tools = json.loads(options.tools.read_bytes())
    formatted = chat.format_conversations(spark.read.parquet(options.input), tools)
    formatted.write.parquet(options.output)


def derive_warc(spark: SparkSession, options: Namespace) -> None:
    """Turn a folder of web archives into archives of metadata and plain-text records."""
    archive = warc.read_warc(spark, options.input, strict=not options.keep_going)
    warc.write_warc(
        warc.derive_records(archive, options.max_body_bytes), options.output
    )


def mine_phrases(spark: SparkSession, options: Namespace) -> None:
    """List each language's set phrases, the most tightly bound first."""
    rules = PhraseRules(options.max_words, options.min_count, per_language=options.top)
    find_collocations(spark.read.parquet(options.input), rules).write.parquet(
        options.output
    )


def audit_sources(spark: SparkSession, options: Namespace) -> None:
    """Compare the vocabulary of each source with that of the others in its language."""
    documents = spark.read.parquet(options.input)
    report = divergence.audit_sources(documents, options.min_documents, options.top)
    report.write.parquet(options.output)


def index_vectors(spark: SparkSession, options: Namespace) -> None:
    """Index a table of vec_id and embedding for find-neighbours."""
    embeddings = spark.read.parquet(options.input)
    if options.index:
        index = neighbours.extend_index(
            neighbours.CodeIndex.read(spark, options.index), embeddings
        )
    else:
        index = neighbours.index_embeddings(embeddings)
    index.write(options.output)


def find_neighbours(spark: SparkSession, options: Namespace) -> None:
    """Find the indexed vectors nearest to each row of a table of vec_id and embedding."""
    index = neighbours.CodeIndex.read(spark, options.index)
    search = (
        neighbours.measure_recall if options.recall else neighbours.nearest_neighbours
    )
    found = search(
        index, spark.read.parquet(options.input), options.top, options.confidence
    )
    found.write.parquet(options.output)


def _tokenizer(options: Namespace) -> str:
    return options.tokenizer or resolve_tokenizer_path()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m holdfast.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, tokenises: bool = False) -> Callable:
        """Add a command, and return the function that gives it further options."""
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        own.set_defaults(run=run)
        own.add_argument("input", help="the table or folder to read")
        own.add_argument("output", help="a new folder")
        if tokenises:
            own.add_argument("--tokenizer", help="its file on every executor")
        return own.add_argument

    option = command(derive_warc)
    option("--keep-going", action="store_true", help="salvage damaged files")
    option(
        "--max-body-bytes", type=int, help="only report the bodies that expand to more"
    )
    command(filter_quality)(
        "--trusted", help="documents to fit the language references on"
    )
    option = command(deduplicate)
    option("--shingle-words", type=int, default=simhash.SHINGLE_WORDS)
    option("--max-distance", type=int, default=simhash.MAX_DISTANCE, help="in bits")
    command(decontaminate)(
        "--benchmark", required=True, help="a table of item_id and text"
    )
    command(redact_secrets)
    command(pseudonymise)(
        "--key-file", type=Path, required=True, help="holds the secret key"
    )
    command(format_chats)(
        "--tools", type=Path, required=True, help="JSON: schemas by tool name"
    )
    option = command(pack, tokenises=True)
    option(
        "--tokens",
        type=int,
        default=packing.SEQUENCE_TOKENS,
        help="the most in a sequence",
    )
    option("--end-id", type=int, required=True, help="the id after each document")
    command(shard, tokenises=True)("--shards", type=int, required=True)
    option = command(tokenise, tokenises=True)
    option("--end-id", type=int, required=True, help="the id after each document")
    option = command(mine_phrases)
    option("--max-words", type=int, default=PhraseRules.max_words)
    option("--min-count", type=int, default=PhraseRules.min_count)
    option(
        "--top", type=int, default=PhraseRules.per_language, help="phrases per language"
    )
    option = command(audit_sources)
    option(
        "--min-documents",
        type=int,
        default=divergence.MIN_DOCUMENTS,
        help="to keep a term",
    )
    option(
        "--top", type=int, default=divergence.TERMS_PER_SOURCE, help="terms per source"
    )
    command(index_vectors)(
        "--index", help="an earlier index, whose rows and codes are kept"
    )
    option = command(find_neighbours)
    option("--index", required=True, help="the folder that index-vectors wrote")
    option(
        "--top",
        type=int,
        default=neighbours.NUM_NEIGHBOURS,
        help="neighbours per query",
    )
    option(
        "--confidence",
        type=float,
        default=neighbours.CONFIDENCE_MULTIPLIER,
        help="bounds, in deviations",
    )
    option(
        "--recall",
        action="store_true",
        help="write each query's recall against brute force",
    )
    return parser
