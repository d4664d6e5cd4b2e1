"""WARC archives: round trip, revisits, and every record read once wherever the splits fall."""

import tempfile

from scrutin.llm import warc

PAGES = [(1, "http://a.example/x y", "same"), (5, "http://b.example/\nz", "same"), (3, None, "other 🙂\r\n\r\nWARC/1.1"), (4, "u", None), (6, "u", ""),
         (None, "u", "same"), (7, "u", "x" * 70_000), (8, "u", "lone")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 0) for p in PAGES], "page_id long, url string, html string, bytes int").repartition(2)
    files = warc.write_archives(pages, tempfile.mkdtemp(prefix="scrutin-warc-"))
    for split in (97, 1000, 1 << 20):
        got = {r["page_id"]: r for r in warc.read_archives(files, split).collect()}
        assert len(got) == len(PAGES)
        for page_id, _, html in PAGES:
            body = (html or "").encode()
            r = got[page_id]
            assert (r["payload_bytes"], r["payload_digest"]) == (len(body), warc.digest(body))
            to = {1: 5, None: 5, 4: 6}.get(page_id)
            assert (r["record_type"], r["refers_to"]) == (("revisit", to) if to else ("response", None))
            assert r["payload"] is None if to else bytes(r["payload"]) == body


def test_short_payloads_and_empty_tables(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="scrutin-warc-")
    kinds = {r["page_id"]: r["record_type"] for r in warc.read_archives(warc.write_archives(pages, folder, min_bytes=5)).collect()}
    assert set(kinds.values()) == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder)).count() == 0
