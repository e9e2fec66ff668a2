import base64
import gzip
import hashlib
import io

from pyspark.sql import functions as F

from linesight.llm import web_archive as wa


def arc_file(version, records):
    """A made-up ARC file of (url, date, block)."""
    fields = "URL IP-address Archive-date Content-type " + "Result-code Checksum Location Offset Filename " * (version == 2)
    info = f"{version} 0 Test\n{fields}Archive-length\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 2001 text/plain %d\n%s\n" % (len(info), info)
    for url, date, block in records:
        more = b" 200 - - 0 t.arc" if version == 2 else b""
        out += b"%s 192.0.2.7 %s text/html%s %d\n%s\n" % (url, date, more, len(block), block)
    return out


def http(body, page=0):
    return b"HTTP/1.1 200 OK\r\nX-Page: %d\r\n\r\n%s" % (page, body)


LONG = "<p>été</p>\r\n\r\nWARC/1.1\r\n".encode() * 60


def test_both_versions_and_odd_records():
    blocks = [http(LONG), http(b""), b"10.0.0.1 dns answer", http(b"\x00\xff binary"), b"HTTP/1.1 500 cut off", b""]
    for version in (1, 2):
        data = arc_file(version, [(b"http://a.example/with space", b"20020304050607", b) for b in blocks])
        halves = gzip.compress(data[:700]) + gzip.compress(data[700:])
        for content in (data, halves):
            got = list(wa.arc_records(io.BufferedReader(wa.Unpacked(content), 64), "t"))
            assert [r[1] for r in got] == ["warcinfo", "response", "response", "resource", "response", "response", "resource"]
            assert [r[6] + r[7] for r in got[1:]] == blocks
            assert got[1][2:5] == ("http://a.example/with space", "192.0.2.7", "2002-03-04T05:06:07Z")
            assert got[0][4] == "2001-00-00T00:00:00Z" and len({r[0] for r in got}) == 7


def test_conversion_keeps_every_payload_once(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    bodies = [LONG, b"short", LONG, b"short", LONG + b"x", b"", b"\xff\xfe" * 700]
    half = [(b"http://a.example/%d" % i, b"20020304050607", http(b, i)) for i, b in enumerate(bodies)]
    (tmp_path / "arc/one.arc").write_bytes(arc_file(1, half[:3]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc_file(2, half[3:])))
    (tmp_path / "arc/none.arc").write_bytes(b"")
    page = F.regexp_extract(F.col("http_header").cast("string"), r"X-Page: (\d+)", 1).cast("int")
    wa.convert(spark, f"{tmp_path}/arc", f"{tmp_path}/warc", page)
    got = {r.page: r for r in wa.read_warc(spark, f"{tmp_path}/warc").where("type <> 'warcinfo'").withColumn("page", page).collect()}
    assert got.keys() == set(range(7))
    assert [got[i].type for i in range(7)] == ["revisit"] + ["response"] * 6
    assert got[0].refers_to == got[2].record_id and not got[0].payload
    for i, body in enumerate(bodies):
        assert got[i].payload_sha1 == hashlib.sha1(body).hexdigest()
        assert i == 0 or got[i].payload == body


def test_digests_in_base_32(spark):
    digests = [hashlib.sha1(bytes([i])).hexdigest() for i in range(50)] + ["0" * 40, "f" * 40]
    got = spark.createDataFrame([(d,) for d in digests], "d string").select("d", wa.base32("d").alias("b")).collect()
    assert all(r.b == base64.b32encode(bytes.fromhex(r.d)).decode() for r in got) and len(got) == 52
