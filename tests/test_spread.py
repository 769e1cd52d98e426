"""Scans whose rows sit in a few of many splits are dealt over all cores."""

from pyspark.sql import functions as F

from panelkpi.sources.submissions import read_submissions, slice_scan, spread_scan


def _held(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


def test_one_row_group_in_many_splits_is_spread(spark, tmp_path):
    path, cores = str(tmp_path / "lines"), spark.sparkContext.defaultParallelism
    spark.range(20_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text")).coalesce(1).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        scan = spark.read.parquet(path)
        assert scan.rdd.getNumPartitions() > cores and len(_held(scan)) == 1
        spread = spread_scan(scan)
        assert max(_held(spread)) * cores < 20_000
        assert spread.agg(F.count_distinct("id")).first()[0] == spread.count() == 20_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_an_even_scan_is_left_alone(spark, tmp_path):
    path, cores = str(tmp_path / "lines"), spark.sparkContext.defaultParallelism
    spark.range(0, 8_000 * cores, 1, 8 * cores).write.parquet(path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        scan = spark.read.parquet(path)
        assert spread_scan(scan) is scan
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_of_one_row_group_are_shared_without_a_shuffle(spark, tmp_path):
    cores, rows = spark.sparkContext.defaultParallelism, 1_000_000
    spark.range(0, rows, 1, 1).selectExpr("'a.csv' AS source_file", "array(string(id), null) AS cells").write.parquet(f"{tmp_path}/submission_lines.parquet")
    spark.range(1).selectExpr("'a.csv' AS source_file").write.parquet(f"{tmp_path}/submission_files.parquet")
    lines = read_submissions(spark, str(tmp_path)).lines
    assert max(_held(lines)) * cores <= rows
    assert "Exchange" not in lines._jdf.queryExecution().executedPlan().toString()
    assert spread_scan(lines) is lines
    found = lines.selectExpr("count(*) AS n", "count(DISTINCT cells[0]) AS texts", "sum(CAST(cells[0] AS bigint)) AS total").first()
    assert (found.n, found.texts, found.total) == (rows, rows, rows * (rows - 1) // 2)


def test_slices_keep_repeated_rows_of_several_files_and_empty_tables(spark, tmp_path):
    path = str(tmp_path / "lines")
    for rows in (0, 5, 3_000):
        spark.range(0, rows, 1, 1).selectExpr("id % 7 AS id").write.mode("append").parquet(path)
        sliced = slice_scan(spark.read.parquet(path), min_rows=0)
        held = {r.id: r["count"] for r in sliced.groupBy("id").count().collect()}
        assert held == {r.id: r["count"] for r in spark.read.parquet(path).groupBy("id").count().collect()}
