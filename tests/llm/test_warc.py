"""Web archives: an exact round trip, and damaged archives."""

import struct

import pytest
import zstandard

from tristat.llm import warc


def test_round_trip(spark, tmp_path):
    html = [f"<p>{'é' * (i % 7)} page {i % 40}</p>" * (i % 9) for i in range(400)] + [None, "", "x" * 300_000]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nY: z" if i % 2 else None, h, "e") for i, h in enumerate(html)], "page_id int, url string, html string, refers_to string")
    warc.write_archives(pages.repartition(4), str(tmp_path / "w"), "2026-03-01T00:00:00Z", least_bytes=5)
    got = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert sorted(got) == list(range(len(html)))
    payloads = [(h or "").encode() for h in html]
    largest = {p: i for i, p in enumerate(payloads)}
    for i, p in enumerate(payloads):
        keeper = largest[p] if len(p) >= 5 else i
        row = got[i]
        assert (row.payload_bytes, row.payload_digest, row.error) == (len(p), warc.digest(p), None)
        if keeper == i:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, p)
        else:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", f"urn:page:{keeper}", None)


def test_archives_are_plain_zstandard_streams(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>a</p>"), (2, "u", "<p>b</p>")], "page_id int, url string, html string").coalesce(1)
    warc.write_archives(pages, str(tmp_path / "w"), "2026-03-01T00:00:00Z")
    data = next(p for p in (tmp_path / "w").iterdir() if p.name.startswith("part-")).read_bytes()
    text = zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 2


def test_damaged_archives_give_errors():
    # Made-up records, damaged on purpose.
    good = warc.record("urn:page:1", "http://x", "2026-03-01T00:00:00Z", b"abc", None)
    assert warc.parse(good)["payload"] == b"abc"
    for bad in (b"", good[:-1], good + b"x", good.replace(b"abc", b"abd"), good.replace(b"WARC/1.1", b"HTTP/1.1"), good.replace(b"WARC-Date", b"Other")):
        with pytest.raises(ValueError):
            warc.parse(bad)
    frame = zstandard.ZstdCompressor().compress(good)
    dictionary = struct.pack("<II", warc.DICTIONARY_FRAME, 3) + b"abc"
    assert list(warc.frames(dictionary + frame + frame)) == [good, good]
    for cut in (frame[:-3], frame + b"\x00" * 5, frame + b"nonsense"):
        with pytest.raises(ValueError):
            list(warc.frames(cut))


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), "2026-03-01T00:00:00Z")
    assert warc.read_archives(spark, str(tmp_path / "w")).count() == 0
