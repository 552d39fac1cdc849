"""Archiving pages in bundles and reading them back."""

import hashlib
import os

import pytest
import zstandard

from logweave.llm import warc

LONG = "<p>é story</p>" * 200


@pytest.fixture(scope="module")
def rows():
    made = [(1, "http://a/", LONG), (2, None, LONG), (9, "http://b/\r\nX: y", LONG), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "\r\n\r\n" * 400), (None, "n", LONG)]
    many = [(100 + i, f"http://many/{i}", f"<p>page {i}</p>" * (100 + i % 50)) for i in range(600)]
    return made + made[:1] + many


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    folder = str(tmp_path_factory.mktemp("warc") / "bundles")
    warc.write_archive(pages.repartition(3), folder)
    return folder


def test_round_trip(spark, rows, archive):
    read = warc.read_archive(spark, archive, payloads=True).collect()
    assert len(read) == len(rows)
    largest = {}
    for page_id, _, html in rows:
        if page_id is not None and len((html or "").encode()) >= warc.REVISIT_BYTES:
            largest[html] = max(page_id, largest.get(html, 0))
    want = []
    for page_id, url, html in rows:
        payload, first = (html or "").encode(), largest.get(html)
        revisit = page_id is not None and first not in (None, page_id)
        url = url and url.replace("\r", "%0D").replace("\n", "%0A")
        want.append((str(page_id), url, "revisit" if revisit else "response", hashlib.sha1(payload).hexdigest(), len(payload), str(first) if revisit else None, b"" if revisit else payload))
    got = [(str(r.page_id), *tuple(r)[1:6], bytes(r.payload)) for r in read]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_one_record_by_its_place(spark, archive):
    places = warc.record_places(spark, archive)
    assert places.agg({"frame": "max"}).first()[0] > 0
    found = warc.fetch_records(spark, archive, places.filter("page_id in ('123', '9')")).collect()
    assert {r.page_id: bytes(r.payload).decode() for r in found} == {"123": "<p>page 23</p>" * 123, "9": LONG}


def test_bundles_are_plain_zstandard(archive):
    """Reading all frames in a row, as the command-line tool does, gives the WARC file."""
    for name in os.listdir(archive):
        if name.startswith("part-"):
            with open(os.path.join(archive, name), "rb") as file:
                text = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
            assert text.startswith(b"WARC/1.1\r\n") and text.endswith(b"\r\n\r\n")


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "none")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read_archive(spark, folder).count() == 0
