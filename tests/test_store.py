"""Stored tables and CSV files give back what was written, and nothing older."""

from panelkpi.sources.store import read_csv, write_csv, write_table


def test_rewriting_a_table_leaves_no_earlier_partition(spark, tmp_path):
    months = spark.createDataFrame([("2023-04", 1), ("2023-05", 2)], "month string, n int")
    write_table(months, str(tmp_path), "panel", ("month",))
    path = write_table(months.where("n = 1"), str(tmp_path), "panel", ("month",))
    assert [r.n for r in spark.read.parquet(path).collect()] == [1]


def test_csv_keeps_padding_and_quotes(spark, tmp_path):
    # Made-up names.
    rows = [(" padded ", 'St "Mary", North'), ("tab\t", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    back = read_csv(spark, write_csv(df, str(tmp_path / "out")), df.schema)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
