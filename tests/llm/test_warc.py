"""Archives keep every page, and damaged ones lose no more than the damaged records."""

from ledgerlens.llm import warc

PAGE = "<p>" + "same content " * 20


def pages(spark):
    rows = [(3, "http://a/3", PAGE, 1), (1, "http://a/ 1", PAGE, 1), (2, None, "short", 1), (4, "http://a/4", "short", 1), (5, "http://a/5", None, 1), (6, "http://a/6", "ü\r\n\r\nWARC/1.0" * 50, 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, path int")


def test_round_trip(spark):
    rows = {r["page_id"]: r for r in warc.read_archives(warc.write_archives(pages(spark))).collect()}
    assert {i: (r["type"], r["refers_to"]) for i, r in rows.items()} == {i: ("revisit", 1) if i == 3 else ("response", None) for i in range(1, 7)}
    for page in pages(spark).collect():
        html = (page["html"] or "").encode()
        assert rows[page["page_id"]]["payload_bytes"] == len(html)
        assert page["page_id"] == 3 or bytes(rows[page["page_id"]]["payload"]) == html
    assert rows[1]["payload_digest"] == rows[3]["payload_digest"]
    assert warc.read_archives(warc.write_archives(pages(spark).limit(0))).count() == 0


def test_damaged_records_are_skipped_and_reported(spark, tmp_path):
    import gzip

    records = [warc.record_bytes(i, f"http://a/{i}", f"{PAGE}{i}".encode(), None, "2024-01-01T00:00:00Z") for i in range(5)]
    for name, parts in (("packed", [gzip.compress(r) for r in records]), ("plain", records)):
        broken = parts[1][: len(parts[1]) // 2] + b"?" + parts[1][len(parts[1]) // 2 + 1 :]
        data = b"".join([parts[0], broken, parts[2], b"noise", parts[3], parts[4][:-9]])
        (tmp_path / name).write_bytes(data)
        rows = warc.read_archives(spark.createDataFrame([(str(tmp_path / name),)], "path string")).orderBy("start").collect()
        assert [r["page_id"] for r in rows] == [0, None, 2, None, 3, None]
        assert [r["type"] for r in rows if r["page_id"] is None] == ["quarantined"] * 3
        assert [rows[0]["start"], *[r["end"] for r in rows]] == [0, *[r["start"] for r in rows[1:]], len(data)]
