"""Landing-folder readers on files the test writes (all content made up for the test)."""

from __future__ import annotations

import hashlib

from ledgermatch.sources import landing


def test_feed_lines_number_every_line_per_file(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    first = [f"line {n:05d}".ljust(40, "x") for n in range(1, 2001)]
    (folder / "agentfeed_a.txt").write_bytes("\r\n".join(first).encode() + b"\r\n")
    (folder / "agentfeed_b.txt").write_bytes(b"one\n\xff\xfe bad bytes\nthree\n")
    (folder / "notes.pdf").write_bytes(b"%PDF")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = landing.feed_lines(spark, str(folder)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    a = sorted((r["line_no"], r["line"]) for r in rows if r["file_name"] == "agentfeed_a.txt")
    assert [n for n, _ in a] == list(range(1, 2001))
    assert all(text == first[n - 1] for n, text in a)
    b = {r["line_no"]: r["line"] for r in rows if r["file_name"] == "agentfeed_b.txt"}
    assert b[1] == "one" and b[3] == "three" and "�" in b[2]


def test_file_arrivals_digest_the_bytes(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    content = b"same bytes"
    (folder / "brokersheet_1.xlsx").write_bytes(content)
    (folder / "brokersheet_1 (1).xlsx").write_bytes(content)
    (folder / "fundledger_2.xlsx").write_bytes(b"other")
    rows = {r["file_name"]: r for r in landing.file_arrivals(spark, str(folder)).collect()}
    assert rows["brokersheet_1.xlsx"]["content_digest"] == hashlib.sha256(content).hexdigest()
    assert rows["brokersheet_1.xlsx"]["content_digest"] == rows["brokersheet_1 (1).xlsx"]["content_digest"]
    assert rows["fundledger_2.xlsx"]["byte_count"] == 5
    assert len({r["arrival_id"] for r in rows.values()}) == 3


def test_sheet_export_rows(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    (folder / "brokersheet_1.csv").write_text("type,customer,isin,units,amount,price_date\nSubscription,TEST,NO1,1.5,10,2026-01-02\n")
    rows = landing.sheet_export(
        spark, str(folder), schema="type string, customer string, isin string, units double, amount double, price_date date"
    ).collect()
    assert rows[0]["source_file"] == "brokersheet_1.csv" and rows[0]["row_no"] == 1 and rows[0]["units"] == 1.5
