"""Tests for web archive round trips and packages built with `zipfile`. All pages are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zipfile

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from barlane.llm import plans
from barlane.llm.warc import parse_record
from barlane.llm.web_archives import (
    find_packages,
    locate_records,
    read_records,
    resolve_revisits,
    write_packages,
)
from barlane.llm.zip_directory import BadArchiveError, content, iter_members
from tests.comparing import assert_same_rows
from tests.llm.corpora import read_table_rows, add_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_RESOURCE_RECORD = b"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"


def make_zip_archive(files, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.comment = comment
        for name, data, compression in files:
            archive.writestr(name, data, compression)
    return buffer.getvalue()


def test_stored_pages_round_trip(spark, medium_dir):
    pages = [
        (page_id, html.encode())
        for page_id, html in read_table_rows(medium_dir, "pages", "page_id", "html")
    ]
    expected = [
        (page_id, len(html), hashlib.sha256(html).hexdigest())
        for page_id, html in pages
    ]
    result_df = plans.archived_pages(spark, medium_dir)
    assert_same_rows(
        result_df.select("page_id", "payload_bytes", "payload_digest"), expected
    )


def test_edge_case_pages_and_revisits_round_trip(spark, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    delimiter_html = "\r\n\r\nWARC/1.1\r\nPK\x05\x06" * 200_000
    cases = [
        ((3, "http://a.example/x y\r\nWARC-Type: z", large_html), -1),
        ((-1, None, large_html), None),
        ((-1, "http://b.example/", large_html), None),
        ((None, "", large_html), -1),
        ((None, "", "y" * 100), None),
        ((None, "", "y" * 100), None),
        *(
            ((page_id, "u", html), None)
            for page_id, html in enumerate(
                [small_html, small_html, None, "", delimiter_html], 4
            )
        ),
        *[((9, "u", delimiter_html), 8)] * 2,
    ]
    pages_df = add_conflicting_columns(
        spark.createDataFrame([page for page, _ in cases], PAGE_SCHEMA), "payload"
    )
    packages_df = write_packages(pages_df, str(tmp_path / "a b%20"), package_records=2)
    records_df = resolve_revisits(read_records(locate_records(packages_df)))
    assert_same_rows(
        records_df.select("page_id", "payload", "record_type", "refers_to"),
        [
            (
                page_id,
                (html or "").encode(),
                "response" if original_id is None else "revisit",
                original_id,
            )
            for (page_id, _, html), original_id in cases
        ],
    )
    for path in (tmp_path / "a b%20").glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1"
            )


def test_reads_only_selected_records_from_external_package(spark, tmp_path):
    locations = [("damaged", 0, 50), ("wanted", 50, len(WARC_RESOURCE_RECORD))]
    entries = [
        dict(url=url, offset=str(offset), length=str(length), filename="a.warc")
        for url, offset, length in locations
    ]
    index = b"".join(
        gzip.compress(f"key 2024 {json.dumps(entry)}\n".encode()) for entry in entries
    )
    files = [
        ("indexes/index.cdx.gz", index, 8),
        ("archive/a.warc", b"?" * 50 + WARC_RESOURCE_RECORD, 0),
    ]
    (tmp_path / "a.wacz").write_bytes(make_zip_archive(files))
    locations_df = locate_records(find_packages(spark, f"{tmp_path}/*.wacz"))
    selected_df = read_records(locations_df.filter("url = 'wanted'")).select(
        "record_type", "payload"
    )
    assert_same_rows(selected_df, [("resource", b"a\r\n\r\nb")])
    with pytest.raises(PythonException, match="cannot read a record of .*a.wacz"):
        read_records(locations_df).collect()


@pytest.mark.parametrize("wide", [False, True])
def test_reads_central_directory_with_and_without_zip64(monkeypatch, wide):
    if wide:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    files = [("a", b"x" * 3_000_000, 0), ("é/b", b"y" * 5000, 8), ("empty", b"", 0)]
    data = make_zip_archive(files, b"PK\x05\x06" + bytes(30))
    assert (b"PK\x06\x06" in data) == wide
    file = pa.BufferReader(data)
    assert [
        (m.name, b"".join(content(file, m)), m.method) for m in iter_members(file)
    ] == files


def test_member_count_can_exceed_16_bit_limit():
    data = make_zip_archive((str(i), b"", 0) for i in range(66_000))
    assert sum(1 for _ in iter_members(pa.BufferReader(data))) == 66_000


def test_rejects_corrupt_archives_and_records():
    data = make_zip_archive([("a", b"some content", 0)])
    for corrupt_data in (b"", data[:-1], data[10:], data.replace(b"some", b"SOME")):
        with pytest.raises(BadArchiveError), pa.BufferReader(corrupt_data) as file:
            [list(content(file, member)) for member in iter_members(file)]
    for corrupt_data in (
        WARC_RESOURCE_RECORD[:-6],
        gzip.compress(WARC_RESOURCE_RECORD)[:-1],
    ):
        with pytest.raises(BadArchiveError):
            parse_record(corrupt_data)


def test_empty_input_returns_no_rows(spark, tmp_path):
    packages_df = write_packages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_records(locate_records(packages_df))).collect() == []
