"""Web archive tests using exact round trips and an independent WARC parser. All pages and URLs are synthetic."""

import gzip
import re
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col

from carestrata.llm import jobs
from carestrata.llm.capture_index import to_surt_key
from carestrata.llm.warc import WebArchive
from tests.llm.corpus import generate_text, query_duckdb, with_conflicting_columns
from tests.support import assert_same_rows, evaluate_expression, settings, table

SHARED, SMALL = "é" * 50, "x" * 99
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
PAGES = [
    *(
        (key, f"https://site{key % 7}.example.org/{key}", generate_text(key, 30))
        for key in range(100)
    ),
    *(
        (key, "http://hot.example.com/", SHARED if key % 2 else SMALL)
        for key in range(160, 100, -1)
    ),
    (200, None, None),
    (201, "http://example.org/a b\r\nPage-ID: 5", FAKE_WARC_HEADER),
    *[(202, "http://example.org/ü ", generate_text(1, 300_000, "east"))] * 2,
    (None, "", SHARED),
]


def pages(spark, rows):
    return with_conflicting_columns(
        table(spark, "page_id long, url string, html string", rows)
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("web archive")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        options = {
            "captured_at": datetime(2030, 1, 2, tzinfo=UTC),
            "max_file_bytes": 9000,
            "block_lines": 5,
        }
        WebArchive(spark, str(archive_dir)).write(pages(spark, PAGES), **options)
    return archive_dir


def test_all_pages_round_trip_through_index(spark, folder):
    fetched_df = WebArchive(spark, str(folder)).fetch(pages(spark, PAGES))
    expected = [
        (
            (key, "revisit", 101, html)
            if key in range(103, 160, 2)
            else (key, "response", None, html or "")
        )
        for key, _, html in PAGES
    ]
    assert_same_rows(
        fetched_df.selectExpr("page_id", "record_type", "refers_to", "string(payload)"),
        expected,
    )


def test_writes_valid_warc_files(folder):
    records = {}
    files = list((folder / "records").iterdir())
    for path in files:
        data = gzip.decompress(path.read_bytes())
        record_types = []
        while data:
            header_bytes, data = data.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            fields = BytesHeaderParser().parsebytes(header_bytes)
            length = int(fields["Content-Length"])
            assert (
                data[length : length + 4] == b"\r\n\r\n"
                and fields["WARC-Date"] == "2030-01-02T00:00:00Z"
            )
            records[fields["WARC-Record-ID"]], data = (fields, data[:length]), data[
                length + 4 :
            ]
            record_types.append(fields["WARC-Type"])
        assert path.name.endswith(".warc.gz") and record_types[0] == "warcinfo"
    revisits = [
        (fields, block)
        for fields, block in records.values()
        if fields["WARC-Type"] == "revisit"
    ]
    assert len(files) > 4 and len(revisits) == 29
    for fields, block in revisits:
        assert records[fields["WARC-Refers-To"]][1] == block + SHARED.encode()


def test_searches_by_url_host_and_domain(spark, folder):
    index = WebArchive(spark, str(folder)).index
    prefixes = table(
        spark,
        "prefix string",
        [("org,example,site3)",), ("com,",), ("com,",), ("net",), ("~",), (None,)],
    )
    expected = [(key,) for key in (*range(3, 100, 7), *range(101, 161))]
    assert_same_rows(index.search(prefixes).select("page_id"), expected)
    urls = table(
        spark,
        "url string",
        [("http://WWW.Site1.example.org:80/1#top",), ("https://site1.example.org/",)],
    )
    assert_same_rows(index.lookup(urls).select("page_id"), [(1,)])


def test_lookup_reads_only_matching_index_block(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages(spark, PAGES[:100]), block_lines=5)
    for shard in (tmp_path / "index").glob("*.cdxj.gz"):
        # Corrupt the first block so that any lookup that reads it fails.
        shard.write_bytes(bytes(40) + shard.read_bytes()[40:])
    assert archive.fetch(pages(spark, [PAGES[6]])).first().page_id == 6
    with pytest.raises(PythonException, match=re.escape("zlib")):
        archive.fetch(pages(spark, [PAGES[0]])).collect()


def test_converts_urls_to_surt_keys(spark):
    cases = {
        "https://user@www.Blog.Example.org:443/A?b=2&a=1#top": "org,example,blog)/A?a=1&b=2",
        "http://example.org.:8080": "org,example:8080)/",
        "example.org?to=me@example.com": "org,example)/?to=me@example.com",
        None: ")/",
    }
    assert evaluate_expression(spark, to_surt_key(col("x")), cases) == list(
        cases.values()
    )


def test_index_lookups_match_full_scan(spark, folder):
    data = b"".join(
        gzip.decompress(path.read_bytes()) for path in (folder / "records").iterdir()
    )
    headers = map(
        BytesHeaderParser().parsebytes,
        re.findall(rb"WARC-Type: re.*?\r\n\r\n", data, re.DOTALL),
    )
    captures = [
        (str(header["WARC-Target-URI"]), header["Page-ID"], header["WARC-Type"])
        for header in headers
    ]
    archived_urls = {url for _, url, _ in PAGES[:160:3]}
    lookup_urls = (
        archived_urls
        | {f"{url}0" for url in archived_urls}
        | {"http://a.aaa/", "http://z.zzz/"}
    )
    fetched_df = WebArchive(spark, str(folder)).fetch(
        table(spark, "url string", [(url,) for url in lookup_urls])
    )
    expected = [capture for capture in captures if capture[0] in lookup_urls]
    assert_same_rows(
        fetched_df.selectExpr("url", "string(page_id)", "record_type"), expected
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    archive.write(pages(spark, []))
    assert archive.fetch(pages(spark, PAGES[:3])).isEmpty()


def test_archived_pages_job_matches_duckdb(spark, small_tables):
    assert_same_rows(
        jobs.archived_pages(spark, small_tables),
        query_duckdb(small_tables, "pages", jobs.ARCHIVED_PAGES_SQL),
    )
