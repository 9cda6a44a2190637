"""Streaming ingestion gives the batch result in any batching and across a restart."""

import os
import tempfile
import time

import duckdb
import pandas as pd
import pytest
from strata.streaming.extracts import ExtractStreams


def _land(source_dir, landing, parts, first, last):
    """Write slices ``first``..``last`` of the landing log, in arrival order, as separate files."""
    src = os.path.join(source_dir, "sales_extract_lines.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ordered AS SELECT *, row_number() OVER (ORDER BY received_at, file_name, line_no) AS rn FROM read_parquet('{src}')")
    total = con.execute("SELECT count(*) FROM ordered").fetchone()[0]
    size = -(-total // parts)
    for i in range(first, last):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        con.execute(
            f"COPY (SELECT file_name, line_no, line, received_at FROM ordered WHERE rn > {i * size} AND rn <= {(i + 1) * size} ORDER BY rn) "
            f"TO '{path}' (FORMAT parquet)"
        )
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def _delivery(file_name, received, amounts):
    """Made-up lines of one delivered file: a header, then one order line per amount."""
    lines = ["header", *(f"SO{i},P-1,7,20240102,20240109,20240114,{a},1,{a}" for i, a in enumerate(amounts))]
    return [(file_name, i, line, pd.Timestamp(received)) for i, line in enumerate(lines, 1)]


def _write_landed(path, rows, modified):
    frame = pd.DataFrame(rows, columns=["file_name", "line_no", "line", "received_at"]).astype({"line_no": "int32"})
    frame.to_parquet(path, index=False, coerce_timestamps="us")
    os.utime(path, (modified, modified))


@pytest.mark.parametrize("files_per_trigger", [1, 100])
def test_earliest_delivery_wins_whatever_the_order_of_landed_parts(spark, tmp_path, files_per_trigger):
    landing = tmp_path / "landing"
    landing.mkdir()
    early = _delivery("a.csv", "2024-01-03", [10, 20])
    _write_landed(landing / "1.parquet", _delivery("a.csv", "2024-02-01", [99, 99, 99]), 1_000)
    _write_landed(landing / "2.parquet", early, 2_000)
    _write_landed(landing / "3.parquet", early + _delivery("b.csv", "2024-01-04", [30]), 3_000)
    streams = ExtractStreams(spark, str(landing), str(tmp_path / "streams"), files_per_trigger)
    streams.run_raw()
    found = sorted((r.file_name, r.line_no, r.sls_sales) for r in streams.raw_rows().collect())
    assert found == [("a.csv", 2, 10), ("a.csv", 3, 20), ("b.csv", 2, 30)]


def test_lines_added_to_a_rewritten_landing_file_are_read_once(spark, tmp_path):
    landing = tmp_path / "lines.parquet"
    first, second = _delivery("a.csv", "2024-01-03", [10]), _delivery("b.csv", "2024-01-04", [30, 40])
    for rows, modified, expected in [(first, 1_000, [10]), (first + second, 2_000, [10, 30, 40])]:
        _write_landed(landing, rows, modified)
        streams = ExtractStreams(spark, str(landing), str(tmp_path / "streams"))
        streams.run_raw()
        streams.run_cleansed()
        streams.publish_raw("bronze.streamed_test_rows")
        assert sorted(r.sls_sales for r in streams.cleansed_rows().collect()) == expected
        assert sorted(r.sls_sales for r in spark.table("bronze.streamed_test_rows").collect()) == expected
