"""Read and write WACZ web archives: ZIP packages with stored WARC members and a CDXJ index.

Packages are never extracted. One task per package reads the central directory and index to get
each record's byte offset. Records are then repartitioned by offset, so a large package is read by
many tasks in parallel, and filtering on the index reads only the required byte ranges.

Tasks access files through PyArrow, on a mounted directory, HDFS, S3 or GCS.
"""

from __future__ import annotations

import hashlib
import json
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession

from barlane.functions.sql import (
    with_columns,
    identifier,
    comma_separated,
    to_aliased_columns,
)
from barlane.llm.arrays import slice_batches
from barlane.llm.frames import columns_except, materialize, get_shuffle_partitions
from barlane.llm.warc import GZIP_WBITS, REVISIT_PROFILE, format_record, parse_record
from barlane.llm.zip_directory import (
    STORED,
    BadArchiveError,
    Member,
    content,
    read_data_offset,
    iter_members,
    read_range,
)
from barlane.sources.files import Folder

MIN_REVISIT_BYTES = 100
RECORDS_PER_PACKAGE = 100_000

_WARC_NAME = "data.warc.gz"
_READ_CHUNK_BYTES = 1 << 20
_MAX_GAP_BYTES = 32 << 10
_ROWS_PER_BATCH = 4096
_LOCATION_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "position": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    package_records: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row; return a (`package`, `records`) manifest.

    The manifest is also saved to `<folder>/manifest`. Each task attempt writes its own files, and
    only those from the successful attempt are listed. Payloads of 100 bytes or more are
    deduplicated: the row with the smallest `page_id` is a response, and the rest are revisits.

    A null `html` becomes an empty payload and a null `url` becomes `about:blank`. Rows tied for the
    smallest id are all responses, and null ids sort last. Other columns are ignored, and empty
    input produces no packages.
    """
    output_dir = Folder(pages.sparkSession, folder)
    output_dir.make()
    payload_expr = "binary(nvl(string(html), ''))"
    hashed = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        f"{payload_expr} AS payload",
        f"unhex(sha2({payload_expr}, 256)) AS digest",
    )
    candidates = hashed.filter(f"octet_length(payload) >= {MIN_REVISIT_BYTES}")
    digest_stats = candidates.groupBy("digest").agg(
        *to_aliased_columns(first_id="min(page_id)", pages="count(*)")
    )
    records = hashed.join(
        materialize(digest_stats.filter("pages > 1")), "digest", "left"
    )
    records = with_columns(
        records, revisited="if(first_id <=> page_id, NULL, first_id)"
    ).selectExpr(
        "page_id",
        "url",
        "digest",
        "revisited",
        "octet_length(payload) AS size",
        "if(revisited IS NULL, payload, X'') AS payload",
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    manifest = records.mapInArrow(
        partial(_write, output_dir.path, capture_time, package_records),
        "package string, records long",
    )
    return materialize(manifest, f"{output_dir.path}/manifest")


def find_packages(spark: SparkSession, pattern: str) -> DataFrame:
    """List the `package` paths matching a glob, for archives that have no manifest."""
    return spark.read.format("binaryFile").load(pattern).selectExpr("path AS package")


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the `package`, `position`, `length` and `url` of every indexed record.

    If a package is corrupt, has no index, or has ZIP-compressed WARC members, the job fails with
    the package's path, since its records could otherwise be silently dropped.
    """
    repartitioned = packages.select("package").repartition(
        get_shuffle_partitions(packages), "package"
    )
    return repartitioned.mapInArrow(
        _read_record_locations, "package string, position long, length long, url string"
    )


def read_records(locations: DataFrame) -> DataFrame:
    """Read `page_id`, `url`, `record_id`, `record_type`, `refers_to_record` and the stored `payload`
    of each record in `locations`. Revisits have an empty payload; see `resolve_revisits`.
    """
    ranges = locations.selectExpr(
        "package", f"position DIV {_READ_CHUNK_BYTES} AS stretch", "position", "length"
    )
    # Location rows are far smaller than their records, so Spark would coalesce them into few tasks.
    repartitioned = ranges.repartition(
        get_shuffle_partitions(locations), "package", "stretch"
    )
    return repartitioned.sortWithinPartitions(*ranges.columns).mapInArrow(
        _read,
        "page_id long, url string, record_id string, record_type string, "
        "refers_to_record string, payload binary",
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Join revisits to their response, copying `inherited_cols` and its `page_id` as `refers_to`.

    These columns are null if the response is not in `records`.
    """
    columns = [identifier(name) for name in inherited_cols]
    base_records = records.selectExpr(*columns_except(records, "refers_to", "response"))
    responses = base_records.filter("record_type = 'response'").selectExpr(
        "record_id AS refers_to_record",
        f"struct(page_id, {comma_separated(columns)}) AS response",
    )
    revisits = base_records.filter("record_type = 'revisit'")
    referenced_ids = revisits.select("refers_to_record").distinct()
    responses = responses.join(referenced_ids, "refers_to_record").dropDuplicates(
        ["refers_to_record"]
    )
    revisits = with_columns(
        revisits.join(materialize(responses), "refers_to_record", "left"),
        refers_to="response.page_id",
        **{name: f"response.{column}" for name, column in zip(inherited_cols, columns)},
    )
    non_revisits = base_records.filter("NOT record_type <=> 'revisit'")
    return non_revisits.unionByName(revisits.drop("response"), allowMissingColumns=True)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path to a PyArrow filesystem and the path within it."""
    scheme, _, rest = path.partition(":")
    if path.startswith("/") or scheme == "file":
        return LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _write(
    folder: str, when: datetime, package_records: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_batches(batches, "payload")
    )
    for _, group in groupby(
        enumerate(pages), lambda entry: entry[0] // package_records
    ):
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_output_stream(fs_path, None, _READ_CHUNK_BYTES) as file:
            with zipfile.ZipFile(file, "w") as package:
                record_count = _write_package_contents(
                    package, map(itemgetter(1), group), when
                )
        yield pa.record_batch({"package": [path], "records": [record_count]})


def _write_package_contents(
    package: zipfile.ZipFile, pages: Iterable[dict], when: datetime
) -> int:
    date = f"{when:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{when:%Y%m%d%H%M%S}"
    index: list[str] = []

    def iter_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = quote(page["url"] or "about:blank", string.punctuation)
            record = format_record(
                _build_warc_headers(page, url, date), page["payload"], page["size"]
            )
            entry = {
                "url": url,
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            index.append(f"{_surt_key(url)} {timestamp} {json.dumps(entry)}\n")
            offset += len(record)
            yield record

    resources = [_write_member(package, f"archive/{_WARC_NAME}", iter_records())]
    resources.append(
        _write_member(package, "indexes/index.cdxj", map(str.encode, sorted(index)))
    )
    descriptor = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "resources": resources,
    }
    package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index)


def _write_member(package: zipfile.ZipFile, path: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for `datapackage.json`."""
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            size += member.write(chunk)
            digest.update(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_warc_headers(page: dict, url: str, date: str) -> dict[str, object]:
    digest = page["digest"].hex()
    is_revisit = page["revisited"] is not None

    def build_record_id(page_id: int | None) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id} {digest}')}>"

    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Refers-To": build_record_id(page["revisited"]) if is_revisit else None,
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
    }


def _surt_key(url: str) -> str:
    """Return the SURT index sort key, e.g. `com,example)/page` for `http://example.com/page`."""
    host, _, path = url.lower().split("://", 1)[-1].partition("/")
    return f"{','.join(reversed(host.split('.')))})/{path}"


def _read_record_locations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["package"].to_pylist() for batch in batches):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            try:
                for entries in batched(
                    _iter_index_entries(file, path), _ROWS_PER_BATCH
                ):
                    yield pa.RecordBatch.from_pylist(entries, _LOCATION_SCHEMA)
            except (ValueError, LookupError, zlib.error) as error:
                raise BadArchiveError(
                    f"cannot read the index of {path}: {error!r}"
                ) from error


def _iter_index_entries(file: pa.NativeFile, path: str) -> Iterator[dict]:
    members = list(iter_members(file))
    data_offsets = {
        member.name.removeprefix("archive/"): read_data_offset(file, member)
        for member in members
        if member.name.startswith("archive/") and member.method == STORED
    }
    indexes = [
        member
        for member in members
        if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    if not indexes:
        raise BadArchiveError("there is no index")
    for line in chain.from_iterable(
        _iter_member_lines(file, index) for index in indexes
    ):
        if line.strip() and not line.startswith(b"!meta "):
            entry = json.loads(line.split(b" ", 2)[2])
            if entry["filename"] not in data_offsets:
                raise BadArchiveError(f"{entry['filename']} is not a stored member")
            position = data_offsets[entry["filename"]] + int(entry["offset"])
            length = entry["length"]
            yield dict(
                package=path,
                position=position,
                length=int(length),
                url=entry.get("url"),
            )


def _iter_member_lines(file: pa.NativeFile, member: Member) -> Iterator[bytes]:
    chunks, remainder = content(file, member), b""
    for chunk in _decompress_gzip(chunks) if member.name.endswith(".gz") else chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(GZIP_WBITS)
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(GZIP_WBITS)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    locations = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in batches
    )
    for (path, _), group in groupby(locations, itemgetter(0, 1)):
        fs, fs_path = _resolve_filesystem(path)
        with fs.open_input_file(fs_path) as file:
            try:
                rows = list(
                    map(
                        _parse_record_row,
                        _read_ranges(file, [location[2:] for location in group]),
                    )
                )
            except BadArchiveError as error:
                raise BadArchiveError(
                    f"cannot read a record of {path}: {error}"
                ) from error
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> Iterator[bytes]:
    """Read each (position, length) range in order, coalescing nearby ranges into one request."""
    groups: list[list[tuple[int, int]]] = []
    for position, length in ranges:
        if not groups or position > sum(groups[-1][-1]) + _MAX_GAP_BYTES:
            groups.append([])
        groups[-1].append((position, length))
    for group in groups:
        start = group[0][0]
        data = read_range(file, start, max(map(sum, group)) - start)
        yield from (
            data[position - start : position - start + length]
            for position, length in group
        )


def _parse_record_row(stored: bytes) -> dict:
    record = parse_record(stored)
    page_id = record.headers.get("warc-page-id", "")
    return {
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": record.headers.get("warc-target-uri"),
        "record_id": record.headers.get("warc-record-id"),
        "record_type": record.headers.get("warc-type"),
        "refers_to_record": record.headers.get("warc-refers-to"),
        "payload": record.payload,
    }
