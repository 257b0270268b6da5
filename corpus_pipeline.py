"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
columns, regardless of their names. Every stage processes full texts without truncation and returns
an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER [--work WORK_FOLDER]
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm.decontamination import drop_contaminated
from holdfast.llm.packing import assemble_sequences, pack_documents
from holdfast.llm.quality import drop_low_quality
from holdfast.llm.queries import read_corpus_table
from holdfast.llm.secret_scan import redact_secrets
from holdfast.llm.simhash import drop_near_duplicates
from holdfast.llm.tokens import resolve_tokenizer_path
from holdfast.session import start_session
from holdfast.sources.scratch import new_scratch_path
from holdfast.sources.warehouse import Warehouse


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules.

    Null and empty texts are dropped. Documents with a null language are checked against the
    character classes of all languages. Duplicate rows are kept or dropped together, and a document
    exactly at a threshold is kept.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Null, empty and blank texts form a single cluster. Duplicate rows are reduced to one, and a null
    id is kept only if its cluster has no non-null id.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from the ``benchmark`` table in ``sf_dir``.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, without dropping any documents.

    Null texts, empty texts and duplicate rows are preserved. Overlapping secrets are merged.
    """
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return one row per document chunk.

    Each row holds the chunk's position in its sequence, its token ids and their CRC-32. A null or
    empty text yields only the end-of-text token, and duplicate rows are packed separately. Length
    ties are broken by a hash of the document id. Other input columns are dropped.
    """
    return pack_documents(docs, resolve_tokenizer_path()).selectExpr(
        *("doc_id", "piece", "start", "length"),
        "crc32(ids) AS ids_crc32",
        *("sequence_id", "offset", "ids"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", scrub_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, checkpointing each to Parquet."""
    *_, packed_df = run_stages(
        spark, sf_dir, new_scratch_path(spark, "corpus")
    ).values()
    return packed_df


def run_stages(
    spark: SparkSession, sf_dir: str, work_folder: str
) -> dict[str, DataFrame]:
    """Run the stages and return their outputs by stage name, checkpointed in ``work_folder``.

    Reusing the folder of an interrupted run skips the completed stages. Checkpoints are keyed by a
    fingerprint of the input file listing, so changing the inputs reruns every stage.
    """
    checkpoints = Warehouse(spark, f"{work_folder}/{_input_fingerprint(spark, sf_dir)}")
    docs = read_corpus_table(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        if not checkpoints.exists(name):
            output_df = stage(spark, docs, sf_dir)
            checkpoints.publish_files(
                name, partial(output_df.write.parquet, compression="zstd")
            )
        docs = results[name] = checkpoints.read(name)
    return results


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [f"{sf_dir}/{table}.parquet" for table in ("documents", "benchmark")]
    files_df = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files_df.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def main(arguments: list[str] | None = None) -> None:
    """Run the pipeline, write one row per training sequence, and print each stage's row count."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--work", help="a folder for the stages' results; name it again to resume"
    )
    options = parser.parse_args(arguments)
    spark = start_session()
    results = run_stages(
        spark, options.data, options.work or new_scratch_path(spark, "corpus")
    )
    assemble_sequences(results["best_fit_packing"]).write.parquet(options.output)
    for name, df in {
        "documents": read_corpus_table(spark, options.data),
        **results,
    }.items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
