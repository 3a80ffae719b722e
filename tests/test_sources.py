"""Table and topic readers."""

from __future__ import annotations

from tickvault.sources.tables import read_csv


def test_read_csv_with_schema_and_inference(spark, tmp_path):
    path = tmp_path / "bars.csv"
    # made-up bars; 'nan' marks a missing value as in the lake files
    path.write_text("timestamp,open,close\n2024-12-01 00:00:00,1.5,2\n2024-12-01 00:01:00,nan,3\n")
    typed = read_csv(spark, str(path), "timestamp string, open double, close double", nanValue="nan")
    rows = typed.collect()
    assert rows[0].open == 1.5 and rows[1].open != rows[1].open and rows[1].close == 3.0
    inferred = read_csv(spark, str(path))
    assert dict(inferred.dtypes)["close"] in ("int", "bigint", "double")
