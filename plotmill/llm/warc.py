"""Write web pages to WARC archives, and read archives back into complete payloads.

Duplicate payloads are stored once, and the other pages get *revisit* records. Large records are
split into *segments*, which may be written to different files. The reader groups continuation
records by origin ID, sorts them, and validates their segment numbers and total length. Chunked
transfer encoding is decoded only after reassembly, because chunks can span segments.
"""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from plotmill import storage
from plotmill.llm import warc_records
from plotmill.llm.batches import (
    MAX_BATCH_BYTES,
    Columns,
    as_bytes,
    map_batches,
    map_bounded_batches,
    with_arrow_columns,
)
from plotmill.llm.warc_records import MalformedDataError
from plotmill.operators.joins import lookup, broadcast_if_small, union_all
from plotmill.session import run_concurrently
from plotmill.sources.file_access import open_file

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Approximate maximum uncompressed size of an output file.
FILE_BYTES = 256 * 2**20
MAX_SEGMENT_BYTES = 8 * 2**20

# Spark's binaryFile source loads each file as a single value, so tasks stream larger files directly.
WHOLE_FILE_BYTES = 64 * 2**20

# Maps each parsed column to its WARC header field.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "page_id": "page-id",
    "content_type": "content-type",
    "stated_digest": "warc-payload-digest",
    "original_id": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment_number": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_NUMERIC_FIELDS = ("page_id", "segment_number", "total_length")


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 * 1024,
    chunk_bytes: int = 4096,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.gz`` files in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id gets a
    response record and the others get revisit records. Ties are broken by URL, null ids sort last,
    and identical rows produce identical records. Null html becomes an empty payload and a null URL
    becomes ``about:blank``. Characters not allowed in a URI are percent-encoded. ``captured_at`` is
    in UTC and defaults to the current time.
    """
    if not 0 < segment_bytes <= MAX_SEGMENT_BYTES or chunk_bytes < 1:
        raise ValueError(
            f"Chunks and segments need a size, segments one of at most {MAX_SEGMENT_BYTES}."
        )
    spark = pages.sparkSession
    captures = pages.selectExpr(
        "struct(page_id IS NULL AS unnamed, bigint(page_id) AS page_id, coalesce(url, 'about:blank') AS url) AS page",
        "coalesce(html, '') AS text",
    ).withColumn("digest", expr("unhex(sha2(text, 256))"))
    originals = (
        captures.where(f"octet_length(text) >= {min_revisit_bytes}")
        .groupBy("digest")
        .agg(expr("min(page) AS original"), expr("count(*) AS n_pages"))
        .where("n_pages > 1")
        .drop("n_pages")
    )
    encode = partial(
        _encode_records,
        date=f"{captured_at or datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
        segment_bytes=segment_bytes,
        chunk_bytes=chunk_bytes,
    )
    captures = lookup(
        captures,
        broadcast_if_small(originals, "96 + octet_length(original.url)"),
        ["digest"],
    )
    gzip_members = map_bounded_batches(captures, encode, "member binary")

    # The text sink commits safely on any file system but appends a separator to each row. A gzip member
    # under 16 MB always ends in a zero byte, so strip that byte and let the sink write it as the separator.
    rows = gzip_members.selectExpr("string(substring(member, 1, length(member) - 1))")
    rows.write.options(
        lineSep="\0", maxRecordsPerFile=FILE_BYTES // segment_bytes
    ).text(output_dir, compression="none")
    part_files = storage.list_paths(spark, f"{output_dir}/part-*.txt")
    run_concurrently(
        spark,
        (
            partial(storage.rename, spark, path, f"{path.removesuffix('.txt')}.warc.gz")
            for path in part_files
        ),
    )


def read_warc(
    spark: SparkSession, path: str, scratch: storage.ScratchSpace
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``path`` into one row per reassembled record.

    Returns ``archive``, ``record_id``, ``record_type``, ``url``, ``captured_at``, ``page_id``,
    ``payload``, ``refers_to`` and ``problem``. A revisit gets the referenced record's payload, with
    that record's page id in ``refers_to``. If segments are missing, or a length, framing or SHA-256
    check fails, the payload is null and ``problem`` holds the reason. A corrupt file yields the
    records before the corruption plus one error row. Duplicate segments count once.

    Each file is parsed sequentially by one task. The result is valid for the lifetime of ``scratch``.
    """
    files = spark.read.load(
        path, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    schema = ", ".join(
        [
            *(f"{name} string" for name in ("archive", *_FIELDS)),
            "payload binary, problem string",
        ]
    )
    is_small = f"length <= {WHOLE_FILE_BYTES}"
    sources = [
        files.where(is_small).select("path", "content"),
        files.where(f"NOT {is_small}").select("path"),
    ]
    parsed = map_batches(union_all(sources), _parse_batches, schema)
    records = scratch.keep(
        parsed.withColumns(
            {name: col(name).try_cast("bigint") for name in _NUMERIC_FIELDS}
        )
    )

    is_segment = "segment_number IS NOT NULL"
    complete_records = union_all(
        [
            records.where(f"NOT {is_segment}"),
            scratch.keep(_reassemble_segments(records.where(is_segment))),
        ]
    )
    return _resolve_revisits(complete_records).select(
        "archive",
        "record_id",
        "record_type",
        "url",
        "captured_at",
        "page_id",
        "payload",
        "refers_to",
        "problem",
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Join first segments with their continuations and decode them. The input ``payload`` holds raw blocks."""
    is_continuation = "record_type <=> 'continuation'"
    continuations = (
        segments.where(is_continuation)
        .groupBy(expr("coalesce(origin_id, record_id) AS record_id"))
        .agg(
            expr(
                "array_sort(collect_set(struct(segment_number, total_length, string(payload) AS block))) AS rest"
            ),
            expr("min(archive) AS continued_in"),
        )
    )
    validation_sql = """CASE
        WHEN NOT segment_number <=> 1 THEN 'first segment missing'
        WHEN exists(transform(rest, (part, n) -> part.segment_number != n + 2), wrong -> wrong)
            THEN 'segment missing or ambiguous'
        WHEN stated_length IS NULL THEN 'last segment missing'
        WHEN stated_length != length(block) THEN 'total length differs'
    END"""
    joined = (
        segments.where(f"NOT {is_continuation}")
        .join(continuations, "record_id", "full")
        .withColumns(
            {
                "archive": expr("coalesce(archive, continued_in)"),
                "block": expr("concat(payload, binary(concat_ws('', rest.block)))"),
                "stated_length": expr(
                    "if(rest IS NULL, total_length, element_at(rest, -1).total_length)"
                ),
            }
        )
        .withColumn("problem", expr(validation_sql))
    )
    input_cols = "block", "content_type", "stated_digest", "problem"
    return with_arrow_columns(
        joined, _decode_blocks, "payload binary, problem string", *input_cols
    ).select(segments.columns)


def _resolve_revisits(records: DataFrame) -> DataFrame:
    is_revisit = "record_type <=> 'revisit'"
    revisits = records.where(is_revisit)
    non_revisits = records.where(f"NOT {is_revisit}")
    originals = (
        non_revisits.where("problem IS NULL")
        .selectExpr("record_id AS original_id", "payload", "page_id AS refers_to")
        .join(
            broadcast_if_small(revisits.select("original_id").distinct()),
            "original_id",
            "left_semi",
        )
        .dropDuplicates(["original_id"])
    )
    resolved = lookup(revisits.drop("payload"), originals, ["original_id"])
    return union_all(
        [
            non_revisits,
            resolved.withColumn(
                "problem", expr("if(payload IS NULL, 'original missing', NULL)")
            ),
        ]
    )


def _record_id(*parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts)).urn}>"


def _encode_records(
    captures: pa.RecordBatch, date: str, segment_bytes: int, chunk_bytes: int
) -> Columns:
    gzip_members = []
    metadata_columns = (
        captures[name].to_pylist() for name in ("page", "original", "digest")
    )
    for payload, page, original, digest in zip(
        as_bytes(captures["text"]), *metadata_columns
    ):
        common_fields = {
            "WARC-Target-URI": quote(page["url"], string.punctuation),
            "WARC-Date": date,
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": _record_id(page, digest, date),
            **common_fields,
            "WARC-Payload-Digest": f"sha256:{digest.hex()}",
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page["page_id"],
        }
        if original in (None, page):
            block = warc_records.RESPONSE_HEAD + warc_records.encode_chunked(
                payload, chunk_bytes
            )
            records = _split_into_segments(fields, common_fields, block, segment_bytes)
        else:
            fields["WARC-Type"], fields["WARC-Profile"] = "revisit", REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(original, digest, date)
            records = [(fields, warc_records.RESPONSE_HEAD)]
        gzip_members += [warc_records.encode_gzip_record(*record) for record in records]
    return [gzip_members]


def _split_into_segments(
    fields: dict, common_fields: dict, block: bytes, segment_bytes: int
) -> Iterator[tuple[dict, bytes]]:
    if len(block) <= segment_bytes:
        yield fields, block
        return
    yield fields | {"WARC-Segment-Number": 1}, block[:segment_bytes]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(fields["WARC-Record-ID"], segment_number),
            **common_fields,
            "WARC-Segment-Origin-ID": fields["WARC-Record-ID"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield continuation, block[start : start + segment_bytes]


def _parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for fields, payload, error in _decode_archive(path, content.as_py()):
                rows.append((path, *map(fields.get, _FIELDS.values()), payload, error))
                n_bytes += 1024 + len(payload or b"")
                if n_bytes >= MAX_BATCH_BYTES:
                    yield list(zip(*rows))
                    rows, n_bytes = [], 0
    if rows:
        yield list(zip(*rows))


def _decode_archive(
    path: str, content: bytes | None
) -> Iterator[tuple[dict, bytes | None, str | None]]:
    """Yield ``(fields, payload, error)`` per record. Complete records are decoded here so only segments are shuffled."""
    try:
        with open_file(path) if content is None else io.BytesIO(content) as file:
            for fields, block in warc_records.parse_archive(file):
                if (
                    fields.get("warc-segment-number", "").isdecimal()
                    or fields.get("warc-type") == "revisit"
                ):
                    yield fields, block, None
                else:
                    yield fields, *_decode_block(
                        block,
                        fields.get("content-type"),
                        fields.get("warc-payload-digest"),
                    )
    except MalformedDataError as error:
        yield {}, None, str(error)


def _decode_blocks(*columns: pa.Array) -> Columns:
    decoded = [
        (None, error) if error else _decode_block(block, content_type, digest)
        for block, content_type, digest, error in zip(
            *(column.to_pylist() for column in columns)
        )
    ]
    return list(zip(*decoded))


def _decode_block(
    block: bytes, content_type: str | None, stated_digest: str | None
) -> tuple[bytes | None, str | None]:
    """Decode and validate a complete block, returning ``(payload, None)`` or ``(None, error)``."""
    try:
        payload = (
            warc_records.extract_http_payload(block)
            if (content_type or "").startswith("application/http")
            else block
        )
    except MalformedDataError as error:
        return None, str(error)
    algorithm, _, expected_hex = (stated_digest or "").lower().partition(":")
    if (
        algorithm == "sha256"
        and len(expected_hex) == 64
        and expected_hex != hashlib.sha256(payload).hexdigest()
    ):
        return None, "payload digest differs"
    return payload, None
