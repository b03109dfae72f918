"""Archives by an exact round trip, and by what gzip itself makes of them."""

import base64
import gzip
import hashlib
import io
import os
import zlib

import pytest
from pyspark.sql import functions as F

from trendline.llm import warc

PAGE = "page_id long, url string, html string"


def _made_up_pages(prose):
    return [(1, "http://a.example/x y", "<p>żółć</p>"), (2, None, None), (3, "", ""), (4, "http://b.example", "<p>żółć</p>"), (None, "u", "<p>żółć</p>"),
            (5, "u\nv", "a\r\n\r\nWARC/1.1\r\n\r\nb"), (6, "u", prose(200_000)), (7, "u", "alone"), (7, "u", "alone"), (None, "u", "no id")]


def _read_back(pages, folder, least=0):
    archives = warc.write_archives(pages, f"{folder}/whole", least)
    index = warc.normalise(archives, f"{folder}/records")
    return archives, index, warc.read_records(index)


def test_round_trip(spark, workdir, prose):
    pages = _made_up_pages(prose)
    archives, index, read = _read_back(spark.createDataFrame(pages, PAGE).repartition(3), f"file:{workdir}")
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest, bytes(r.payload or b"").decode())
                 for r in read.collect())
    newest, want = {"<p>żółć</p>": 4, "": 3, "alone": 7}, []
    for number, _, html in pages:
        html = html or ""
        own = newest.get(html, number) == number
        want.append((f"<urn:page:{'' if number is None else number}>", "response" if own else "revisit", "" if own else f"<urn:page:{newest[html]}>",
                     len(html.encode()), base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(), html * own))
    assert got == sorted(want)
    assert archives.agg(F.sum("records")).first()[0] == index.count() == len(pages)


def test_records_are_members_of_their_own(spark, workdir, prose):
    archives, index, _ = _read_back(spark.createDataFrame(_made_up_pages(prose), PAGE), workdir)
    for row in archives.collect():
        with open(row.path, "rb") as file:
            unpacker = zlib.decompressobj(warc.GZIP)
            unpacker.decompress(file.read())
            assert unpacker.eof and not unpacker.unused_data  # one stream for the whole file
    for path in {r.path for r in index.collect()}:
        entries = [line.rstrip("\n").split("\t") for line in open(path + warc.INDEX)]
        with open(path, "rb") as file:
            data = file.read()
        assert sum(int(length) for _, length, _ in entries) == len(data)
        for offset, length, record_id in entries:
            one = gzip.decompress(data[int(offset):int(offset) + int(length)])
            assert one.startswith(b"WARC/1.1\r\n") and record_id.encode() in one
        assert len(list(warc.records(warc.inflated(io.BytesIO(data))))) == len(entries)


def test_small_payloads_are_all_responses(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer"), (4, "u", "longer")], PAGE)
    got = {r.record_id[10:-1]: r.record_type for r in _read_back(pages, workdir, least=5)[2].collect()}
    assert got == {"1": "response", "2": "response", "3": "revisit", "4": "response"}


def test_broken_archives_are_refused():
    record = warc.Record({"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\nbody").write()
    assert len(list(warc.records([record[:9], record[9:] + record]))) == 2
    for broken in (record[:-9], record[:20], b"other" + record):
        with pytest.raises(ValueError):
            list(warc.records([broken]))


def test_no_pages(spark, workdir):
    pages = spark.createDataFrame([], PAGE + ", path string")
    assert _read_back(pages, workdir)[2].count() == 0
    assert not os.path.exists(f"{workdir}/records")
