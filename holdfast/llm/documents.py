"""Shared helpers for operators on document tables.

A document is a row with an integer ``doc_id`` and a ``text``. Null text is treated as empty. Ids
should be unique, but no operator relies on that: rows are keyed by id and a digest of the text, so
rows with a null or duplicate id are evaluated on their own text like any other row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, xxhash64

from holdfast.sources.scratch import broadcast_if_small


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, the text's ``digest``, and ``text`` with nulls replaced by ``""``."""
    text = coalesce(documents["text"].cast("string"), lit("")).alias("text")
    return documents.select(*_key_columns(documents), text)


def document_key(documents: DataFrame) -> Column:
    """Return a struct of ``doc_id`` and ``digest`` for use as a null-safe join key."""
    # Match the stored key's type so that joins need no cast, which would hide its partitioning.
    return struct(*_key_columns(documents)).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def semi_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` and ``digest`` are in ``keys``, with all columns."""
    return _join_on_document_key(documents, keys, "left_semi")


def anti_join_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents not in ``keys``. No text is shuffled if ``keys`` can be broadcast."""
    return _join_on_document_key(documents, keys, "left_anti")


def refresh_char_count(documents: DataFrame) -> DataFrame:
    """Recompute ``n_chars``, if the column exists, after the text has been rewritten."""
    if "n_chars" not in documents.columns:
        return documents
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    return documents.withColumn("n_chars", coalesce(length, "n_chars"))


def _key_columns(documents: DataFrame) -> list[Column]:
    digest = xxhash64(coalesce(documents["text"].cast("string"), lit("")))
    return [documents["doc_id"].cast("bigint").alias("doc_id"), digest.alias("digest")]


def _join_on_document_key(documents: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(
        keys.selectExpr("struct(doc_id, digest) AS key").distinct()
    )
    return documents.join(keys, document_key(documents) == keys["key"], how)
