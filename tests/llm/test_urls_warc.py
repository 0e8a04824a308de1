"""URL verdicts agree with trying every rule, and archives give back what was written."""

import base64
import hashlib
import io

import pytest

from shoplytics.llm import urls, warc


def brute(url, rules):
    rest = url.partition("://")[2] if url and "://" in url else ""
    host = min((rest.split(c)[0] for c in "/?#"), key=len)
    path = min((rest[len(host):].split(c)[0] for c in "?#"), key=len)
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(-len(h + p), h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h) or not h) and path.startswith(p)]
    return (host, path, min(fits)[1], min(fits)[2]) if fits else (host, path, None, "allow")


def test_verdicts_match_trying_every_rule(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("www.a.com", "/en/", "allow"), ("net", "/e", "block"),
             ("b+c.org", "/x.y/(", "block"), ("org", "/\\E", "block")]
    names = ["http://A.com/en/1?q=/en/", "x://www.a.com/en/", "http://ba.com/en/", "http://a.com", "http://q.net/english",
             "http://b+c.org/x.y/(1", "http://bbc.org/x.y/(1", "http://o.org/\\E?", "no scheme.com/", "", None, "u://?a://b",
             "http://a.com/en/1#x", "http://a.com/en/1#x", "http://É.com/", "http://net/e"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(names)], "page_id long, url string, host string")
    got = urls.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: brute(u, rules) for i, u in enumerate(names)}
    assert len(got) == len(names)


def test_archives_round_trip(spark):
    # Made-up pages: repeated payloads, nulls and a long one.
    page = "<p>\r\n\r\né</p>"
    rows = [(1, "http://a/ b%", page), (5, None, page), (3, "u\u00a0", page), (7, "u", None), (6, "u", ""), (None, "u", "x"),
            (9, "u\n", "long " * 60_000), (4, "u", "y")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    for page_id, url, html in rows:
        data, row = (html or "").encode(), got[page_id]
        assert (row.uri, row.payload_bytes) == (url, len(data))
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload == (html or "" if row.record_type == "response" else None)
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {1: 5, 3: 5, 6: 7}
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_damaged_archives_are_refused():
    whole = warc.record(1, "u", b"payload", None)
    assert [r[0] for r in warc.read_records(io.BytesIO(whole * 3))] == [1, 1, 1]
    with pytest.raises(warc.BadRecord):
        list(warc.read_records(io.BytesIO(whole[:-12])))
    import gzip
    with pytest.raises(warc.BadRecord):
        list(warc.read_records(io.BytesIO(gzip.compress(gzip.decompress(whole).replace(b"payload", b"pAyload")))))
