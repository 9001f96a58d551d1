"""Archives of made-up pages: exact round trips, revisits, and damage that is noticed."""

import hashlib

import pytest

from prospecta.llm import web_archive as wa


def test_round_trip(spark, scratch_dir):
    big, other = "<p>Größe</p>" * 200, "<b>x</b>" * 130
    rows = [(1, "http://a/", big), (9, "http://b/", big), (9, "http://b/", big), (4, None, big), (5, "http://c/ü \r\nX: y", other), (6, "", "small"), (7, "u", "small"), (8, "v", None), (None, "n", other), (-3, "w", ""), ((1 << 60) + 1, "z", "")]
    rows += [(100 + k, f"http://many/{k}", f"<html>{k} {'text ' * (k % 60)}{k * k}</html>") for k in range(900)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    got = wa.page_archive(spark, scratch_dir).collect()
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        keeper = {big: 9, other: 5}.get(html)
        refers_to = keeper if keeper != page_id else None
        expected.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if refers_to else "response", refers_to))
    fields = lambda r: (r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
    assert sorted(map(fields, got), key=repr) == sorted(expected, key=repr)


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert wa.page_archive(spark, scratch_dir).count() == 0


def test_damage_is_noticed():
    page = b"<html>hello</html>"
    good = wa.record(1, "http://a/", page, hashlib.sha1(page).hexdigest(), len(page), None, "2026-01-01T00:00:00Z")
    assert wa.parse(good)[0] == 1 and wa.parse(good)[-1] == page
    for bad in (good.replace(b"hello", b"jello"), good[:-1], good + b"x", good.replace(b"Content-Length: 18", b"Content-Length: 17")):
        with pytest.raises(ValueError):
            wa.parse(bad)
    import zstandard

    archive = zstandard.compress(good)
    assert list(wa.records(archive + archive)) == [good, good]
    with pytest.raises(ValueError):
        list(wa.records(archive[:-3]))


def test_archives_from_elsewhere(spark, scratch_dir):
    """Made-up records as other tools write them, under a dictionary that is compressed."""
    import base64

    import zstandard

    def made(kind, block, *fields):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{len(block):032x}>", *fields, f"Content-Length: {len(block)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http, answer = "Content-Type: application/http; msgtype=response", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    digest = "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(b"<p>hi</p>").digest()).decode()
    found = [
        made("warcinfo", b"software: made-up\r\n", "Content-Type: application/warc-fields"),
        made("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request"),
        made("response", answer + b"<p>hi</p>", http, digest),
        made("revisit", answer, http, digest),
        made("revisit", b"", http, digest),
        made("response", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n", http, digest),
        made("response", b"example.com 300 IN A 192.0.2.1", "Content-Type: text/dns"),
    ]
    trained = wa.dictionary_frame([f"<html>{k} {k * k} text</html>".encode() * 9 for k in range(2000)])[1]
    small = zstandard.compress(trained.as_bytes())
    encoder = zstandard.ZstdCompressor(dict_data=trained)
    with open(f"{scratch_dir}/a.warc.zst", "wb") as file:
        file.write((0x184D2A5D).to_bytes(4, "little") + len(small).to_bytes(4, "little") + small + b"".join(map(encoder.compress, found)))
    rows = wa.read_archives(spark.createDataFrame([(f"{scratch_dir}/a.warc.zst",)], "path string")).collect()
    assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "revisit", "revisit", "response", "response"]
    assert {r.page_id for r in rows} == {None} and rows[2].payload == b"<p>hi</p>"
    assert {r.payload_digest for r in rows[2:5]} == {hashlib.sha1(b"<p>hi</p>").hexdigest()}
    with pytest.raises(ValueError):
        wa.parse(found[2].replace(b"hi", b"ho"))
