"""Predefined reports over a directory of corpus tables, with no sampling or text truncation.

Large operator outputs, such as token ids, are reported as checksums.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.expressions import is_in
from holdfast.llm.collocations import find_collocations
from holdfast.llm.decontamination import build_contamination_report
from holdfast.llm.divergence import audit_sources
from holdfast.llm.neighbours import index_embeddings, nearest_neighbours
from holdfast.llm.packing import split_into_pieces, place_pieces
from holdfast.llm.pii import replace_personal_data
from holdfast.llm.quality import assess_quality
from holdfast.llm.secret_kinds import GENERIC_KINDS, ISSUER_KINDS
from holdfast.llm.secret_scan import find_secrets
from holdfast.llm.sharding import shard_documents
from holdfast.llm.simhash import near_duplicate_groups
from holdfast.llm.token_files import read_token_files, write_token_files
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.sources.scratch import new_scratch_path

SHARDS = 40
TOKEN_FILE_END_ID = 2
# The nearest-neighbour report queries every embedding whose id is a multiple of this value.
QUERY_SPACING = 50

# Spark config key for the secret used to generate PII surrogates. The default is public: it makes
# demo runs reproducible but provides no privacy protection.
SURROGATE_KEY_SETTING = "spark.holdfast.surrogateSecret"
_DEMO_SURROGATE_KEY = "for demonstration only"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read all columns of ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into the fewest 2,048-token sequences and return each piece's position."""
    pieces_df = split_into_pieces(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path()
    )
    return place_pieces(
        pieces_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest for the generic kinds.

    Generic kinds report the full regex match, so an assignment's span starts at its keyword.
    """

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    generic_names = [kind.name for kind in GENERIC_KINDS]
    generic_spans = f"filter(spans, s -> {is_in('s.kind', generic_names)})"
    kinds = [
        *(replace(kind, whole_match=True) for kind in GENERIC_KINDS),
        *ISSUER_KINDS,
    ]
    return find_secrets(read_corpus_table(spark, data_dir), kinds).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in generic_names
        ),
        f"sha2({format_spans(generic_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards balanced by byte size.

    ``law`` names the balanced metric. ``grown_shard`` is null because adding a shard requires
    reassigning all documents.
    """
    return shard_documents(
        read_corpus_table(spark, data_dir), resolve_tokenizer_path(), SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "tokens",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return build_contamination_report(read_corpus_table(spark, data_dir), benchmark_df)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and report each document."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        path,
        resolve_tokenizer_path(),
        TOKEN_FILE_END_ID,
    )
    return read_token_files(spark, path).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, distances from its language profile and filter result."""
    return assess_quality(read_corpus_table(spark, data_dir))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, _DEMO_SURROGATE_KEY).encode()
    return replace_personal_data(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), key
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to five words for each language."""
    return find_collocations(read_corpus_table(spark, data_dir))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-language pairwise source divergence and each source's top 200 distinctive terms."""
    return audit_sources(read_corpus_table(spark, data_dir))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is a multiple of 50."""
    embeddings_df = read_corpus_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(f"vec_id % {QUERY_SPACING} = 0")
    return nearest_neighbours(index_embeddings(embeddings_df), queries_df)
