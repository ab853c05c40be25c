import hashlib
import os

from shelfwatch.llm import warc


def test_round_trip(spark, tmp_path, monkeypatch):
    long, short = "<p>Größe</p>" * 20, "x" * 99
    pages = [(i, f"http://example.com/{i}?q=a b\n", f"<html>page {i}" + "<br>same footer" * 30) for i in range(300)]
    pages += [(1000 + i, None, long) for i in range(50)] + [(2000, "http://a/", short), (2001, "http://a/", short), (2002, "u", None), (2003, "u", ""),
                                                            (-5, "u", "P*M\x18\0\0\0\0" * 20), (None, "u", long), (3000, "u", "y" * 3_000_000)]
    pages += [pages[0]]
    monkeypatch.setattr(warc, "ARCHIVE", 20_000)
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, first int").repartition(4), path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(pages) - 1
    texts = {i: (html or "").encode() for i, _, html in pages if i is not None}
    for r in rows:
        assert (r.payload_bytes, r.payload_digest) == (len(texts[r.page_id]), hashlib.sha256(texts[r.page_id]).hexdigest())
        revisit = 1000 < r.page_id < 2000
        assert (r.record_type, r.refers_to) == (("revisit", 1000) if revisit else ("response", None))
        assert r.payload == (None if revisit else texts[r.page_id])
    assert next(r.url for r in rows if r.page_id == 7) == "http://example.com/7?q=a%20b%0A"
    assert len([f for f in os.listdir(path) if f.endswith(".txt")]) > 4


def test_records_are_single_frames_behind_a_dictionary():
    import zstandard

    records = [warc.record(7, "2026-01-01T00:00:00Z", i, "http://a/", b"<html>" + b"text " * i, "0" * 64, None) for i in range(200)]
    data = warc.archive(records)
    assert data[:4] == bytes.fromhex("5D2A4D18")
    size = int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    rest, found = data[8 + size:], []
    while rest:
        one = reader.decompressobj()
        found.append(one.decompress(rest))
        rest = one.unused_data
    assert found == records


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
