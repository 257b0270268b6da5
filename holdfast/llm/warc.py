"""Derive metadata and plain-text records from the response records in a web archive.

Each response yields a ``metadata`` record whose JSON block contains the original WARC and HTTP
headers, the digests and their verification results, and the page's title, meta tags and links. A
response with text also yields a ``conversion`` record. Both reference the response in
``WARC-Refers-To`` and each other in ``WARC-Concurrent-To``. Record ids are derived from the
response, so reruns and task retries produce byte-identical output. No shuffle is required.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import itertools
import json
import uuid
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import html_text, warc_format
from holdfast.llm.files import new_file, open_file, part_file_name, require_empty_folder
from holdfast.llm.html_text import ParsedPage
from holdfast.llm.tasks import (
    BATCH_BYTES,
    Batches,
    TaskOutput,
    map_partitions,
    flat_map_rows,
    row_values,
)
from holdfast.llm.warc_format import (
    MalformedRecordError,
    Message,
    verify_digest,
    compute_digest,
)
from holdfast.sources.scratch import materialize

_HTML_TYPES = ("text/html", "application/xhtml+xml", "")
_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_MAGIC = b"\x1f\x8b"
_DERIVED_RECORDS_SCHEMA = (
    "record_type string, record_id string, refers_to string, target_uri string, "
    "source_digest string, block_digest string, problems array<string>, record binary"
)
_to_json = json.JSONEncoder(ensure_ascii=False, separators=(",", ":")).encode


def derive_records(archive: DataFrame, max_body_bytes: int | None = None) -> DataFrame:
    """Derive metadata and conversion records from WARC responses in the binary ``record`` column.

    Output columns: ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, ``source_digest``
    (the response's payload digest), the new ``block_digest``, ``problems`` and the full ``record``.

    Non-response records are skipped. A null, empty or malformed record yields only a metadata
    record reporting the problem, as does a response whose body cannot be decoded. A mismatched
    digest is preserved and reported. An empty page yields an empty conversion, and long pages are
    not truncated. Duplicate rows yield duplicate records. Other columns are ignored, and empty
    input produces no rows.

    Set ``max_body_bytes`` to guard against decompression bombs: a compressed body that expands
    beyond it is reported as ``oversized_body`` and not converted.
    """
    records = archive.selectExpr("CAST(record AS binary)")
    return flat_map_rows(
        records,
        lambda data: _derive_from_record(data, max_body_bytes),
        _DERIVED_RECORDS_SCHEMA,
    )


def read_warc(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Stream all plain or gzipped WARC files under ``path`` into rows of ``file`` and ``record``.

    A truncated or non-WARC file raises an error naming the file. If ``strict`` is false, it instead
    yields the records before the corruption and then one null ``record``, which ``derive_records``
    reports as malformed. Storage errors always propagate so that Spark retries the task.
    """

    def read_partition(batches: Batches) -> Iterator[TaskOutput]:
        rows, size = [], 0
        for (uri,) in itertools.chain.from_iterable(map(row_values, batches)):
            for record in _read_file_records(uri, strict):
                rows.append((uri, record))
                if (size := size + len(record or b"")) >= BATCH_BYTES:
                    yield rows
                    rows, size = [], 0
        yield rows

    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_partitions(
        files.select("_metadata.file_path"),
        read_partition,
        "file string, record binary",
    )


def write_warc(records: DataFrame, path: str, file_bytes: int = 1 << 30) -> DataFrame:
    """Write the non-null ``record`` values to a new or empty directory, each as a gzip member.

    A task rolls over to a new file once the current one reaches ``file_bytes``. Returns each file's
    ``name``, ``records`` and ``bytes``.
    """
    folder = require_empty_folder(records.sparkSession, path)

    def write_partition(batches: Batches) -> Iterator[TaskOutput]:
        rows = itertools.chain.from_iterable(map(row_values, batches))
        for file_index, first_row in enumerate(rows):
            name = part_file_name(file_index, ".warc.gz")
            count = 0
            size = 0
            with new_file(folder, name) as stream:
                for (record,) in itertools.chain([first_row], rows):
                    count += 1
                    size += stream.write(
                        gzip.compress(record, compresslevel=6, mtime=0)
                    )
                    if size >= file_bytes:
                        break
            yield [(name, count, size)]

    non_null_df = records.select("record").filter("record IS NOT NULL")
    return materialize(
        map_partitions(
            non_null_df, write_partition, "name string, records bigint, bytes bigint"
        )
    )


def _read_file_records(uri: str, strict: bool) -> Iterator[bytes | None]:
    with open_file(uri) as file:
        stream = io.BufferedReader(file, BATCH_BYTES)
        if stream.peek().startswith(_GZIP_MAGIC):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from warc_format.split_records(stream)
        except (MalformedRecordError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            if strict:
                raise MalformedRecordError(f"{uri} is damaged: {error}") from error
            yield None


def _derive_from_record(
    data: bytes | None, max_body_bytes: int | None
) -> Iterator[tuple]:
    try:
        source = warc_format.parse_record(data or b"")
    except MalformedRecordError:
        source = warc_format.parse_message(data or b"")
        metadata, text = {"problems": ["malformed_record"]}, None
    else:
        if (source.get("WARC-Type") or "").lower() != "response":
            return
        metadata, text = _analyse_response(source, max_body_bytes)

    envelope = {
        "warc": {"version": source.first_line, "headers": source.fields},
        **metadata,
    }
    blocks = {"metadata": _to_json(envelope).encode()}
    if text is not None:
        blocks["conversion"] = text.encode()
    source_hash = hashlib.sha256(data or b"").hexdigest()
    ids = {
        kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_hash}#{kind}').urn}>"
        for kind in blocks
    }
    refers_to = source.get("WARC-Record-ID")
    uri = source.get("WARC-Target-URI")
    for kind, block in blocks.items():
        digests = (source.get("WARC-Payload-Digest"), compute_digest(block))
        fields = [
            ("WARC-Type", kind),
            ("WARC-Record-ID", ids[kind]),
            ("WARC-Date", source.get("WARC-Date") or _UNKNOWN_DATE),
            ("WARC-Target-URI", uri),
            ("WARC-Refers-To", refers_to),
            *(("WARC-Concurrent-To", ids[other]) for other in ids if other != kind),
            ("WARC-Block-Digest", digests[1]),
            ("Content-Type", _CONTENT_TYPES[kind]),
        ]
        record = warc_format.format_record(fields, block)
        yield kind, ids[kind], refers_to, uri, *digests, metadata["problems"], record


def _analyse_response(
    source: Message, max_body_bytes: int | None
) -> tuple[dict, str | None]:
    """Return a response's metadata and its extracted text, or None if it has no text."""
    http = warc_format.parse_message(source.body)
    if not http.first_line.startswith("HTTP/"):
        return {"problems": ["not_http"]}, None
    payload = warc_format.extract_payload(http)
    declared_digest = source.get("WARC-Payload-Digest")
    verified = {
        "block": verify_digest(source.get("WARC-Block-Digest"), source.body),
        # Crawlers differ on whether the payload digest includes the chunked framing.
        "payload": verify_digest(declared_digest, payload)
        or verify_digest(declared_digest, http.body),
    }
    problems = [
        f"{name}_digest_mismatch" for name, valid in verified.items() if valid is False
    ]
    metadata = {
        "http": {"status_line": http.first_line, "headers": http.fields},
        "payload": {
            "length": len(payload),
            "digest": declared_digest or compute_digest(payload),
        },
        "digests_verified": verified,
        "problems": problems,
    }
    try:
        page = _parse_page(http, payload, max_body_bytes)
    except warc_format.OversizedBodyError:
        return metadata | {"problems": [*problems, "oversized_body"]}, None
    except MalformedRecordError:
        return metadata | {"problems": [*problems, "undecodable_body"]}, None
    if page is None:
        return metadata, None
    page_metadata = {"title": page.title, "metas": page.metas, "links": page.links}
    return metadata | {"page": page_metadata}, page.text


def _parse_page(
    http: Message, payload: bytes, max_body_bytes: int | None
) -> ParsedPage | None:
    content_type = http.get("Content-Type") or ""
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in (*_HTML_TYPES, "text/plain"):
        return None
    content = warc_format.decompress_payload(
        payload, http.get("Content-Encoding"), max_body_bytes
    )
    text = html_text.decode(content, content_type)
    return (
        html_text.parse_page(text)
        if media_type in _HTML_TYPES
        else ParsedPage(text, None, [], [])
    )
