"""Submission tables: each delivered file's header and its lines, all text.

``submission_files`` holds one row per delivered CSV file (``source_file``,
``received_at``, ``header``); ``submission_lines`` one row per line after the header
(``source_file``, ``cells``).  Binding a line's cells to column names uses its own
file's header, so files with reordered, padded, missing or extra columns line up.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkpi.config import CLEAN_NAMES, LABEL_HEADERS, PUBLISHED_HEADERS
from panelkpi.functions.text import null_if_token, trim_white_space
from panelkpi.functions.cache import cache_per_context
from panelkpi.operators.joins import broadcast_if_small, broadcast_limit
from panelkpi.session import keep_methods_compiled


NAMED_FILES = 1000  # an error names at most so many files


class MissingLabelHeaderError(ValueError):
    """A delivered file lacks one of the four label headers."""


@dataclass(frozen=True)
class Submissions:
    """The raw submission tables of one load."""

    files: DataFrame
    lines: DataFrame


def stack_submissions(*loads: Submissions) -> Submissions:
    """Several loads as one: files and lines stacked by column name, duplicates kept.

    A column that one load lacks is null in its rows, so loads from different sources
    (stored tables, a CSV folder) combine.  Lines find their header by the file's name, so a name
    that occurs in two loads is an error.
    """
    names = [load.files.select("source_file").distinct() for load in loads]
    shared = reduce(DataFrame.unionAll, names).groupBy("source_file").count().where("count > 1").orderBy("source_file").limit(NAMED_FILES).collect()
    if shared:
        raise ValueError(f"files of the same name in several loads: {', '.join(r.source_file for r in shared)}")
    files, lines = loads[0].files, loads[0].lines
    for more in loads[1:]:
        files = files.unionByName(more.files, allowMissingColumns=True)
        lines = lines.unionByName(more.lines, allowMissingColumns=True)
    return Submissions(files=files, lines=lines)


def read_submissions(spark: SparkSession, folder: str) -> Submissions:
    """Read ``submission_files`` and ``submission_lines`` from a folder of Parquet tables."""
    root = folder.rstrip("/")
    return Submissions(
        files=spark.read.parquet(f"{root}/submission_files.parquet"),
        lines=slice_scan(spark.read.parquet(f"{root}/submission_lines.parquet")),
    )


def read_expected_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Typed-in headline figures (``metric``, ``expected``) to reconcile against."""
    return spark.read.parquet(f"{folder.rstrip('/')}/expected_figures.parquet")


def trimmed_header(header: Column) -> Column:
    return F.transform(header, trim_white_space)


def header_layout(files: DataFrame) -> DataFrame:
    """Per file, the 1-based position of each published column in its header (0 if absent).

    One row per file: ``source_file``, ``received_at`` and ``pos_<clean name>``.
    """
    th = trimmed_header(F.col("header"))
    return files.select(
        "source_file",
        "received_at",
        *[F.array_position(th, h).cast("int").alias(f"pos_{n}") for h, n in zip(PUBLISHED_HEADERS, CLEAN_NAMES)],
    )


def _lacking_labels() -> Column:
    label_names = CLEAN_NAMES[: len(LABEL_HEADERS)]
    return F.filter(
        F.array(*[F.when(F.col(f"pos_{n}") == 0, F.lit(h)) for h, n in zip(LABEL_HEADERS, label_names)]),
        lambda x: x.isNotNull(),
    )


def layout_stats(layout: DataFrame) -> tuple[int, int]:
    """One pass over the layout: how many files, and how many lack a label header."""
    row = layout.agg(F.count(F.lit(1)).alias("files"), F.count_if(F.size(_lacking_labels()) > 0).alias("bad")).first()
    return int(row.files), int(row.bad)


def check_label_headers(layout: DataFrame, bad: int | None = None) -> None:
    """Raise naming the files (up to 1,000) that lack any of the four label headers."""
    if bad is None:
        bad = layout_stats(layout)[1]
    if not bad:
        return
    rows = layout.select("source_file", _lacking_labels().alias("lacking")).where(F.size("lacking") > 0)
    sample = rows.orderBy("source_file").limit(NAMED_FILES).collect()
    detail = "; ".join(f"{r.source_file}: {', '.join(r.lacking)}" for r in sample)
    raise MissingLabelHeaderError(f"{bad} submission file(s) lack label headers: {detail}")


TASKS_PER_CORE = 4
UNEVEN = 1.25  # a task may hold so many times a core's share of the rows


def spread_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that leaves cores idle: too few partitions, or most rows in a few of them.

    A Parquet file is cut by size, but all rows of a row group go to one of its splits, so a
    large file can arrive in many splits of which most are empty.  Rows are therefore counted
    by partition, which reads no cells.  An even input is left alone.  Rows are dealt round-robin, so
    even a large group of identical copied lines is spread evenly (a content hash would send
    all copies to one task); Spark sorts each split first, so a retry deals the same way.
    """
    if df.isStreaming:
        return df
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df
    if partitions < cores or _uneven(df, cores):
        # A few tasks per core, so uneven rows and stragglers even out.
        return df.repartition(cores * TASKS_PER_CORE)
    return df


SLICED_ROWS = 1_000_000  # fewer are dealt faster than so many scans are planned
SLICES_PER_CORE = 2
MOST_SLICES = 64  # each is a scan of its own in the plan
SLICED_BYTES = 8 << 30  # a task holds its row group's compressed pages, so large files get fewer slices


def slice_scan(scan: DataFrame, min_rows: int = SLICED_ROWS) -> DataFrame:
    """Let several tasks share the row groups of a Parquet scan that would leave cores idle.

    Only one task can read a row group's rows, and dealing them to others costs that task far more
    than decoding them.  So the table is scanned in slices, each keeping every n-th row of a
    file: every slice decodes all rows, but passes on only its own.  An even scan is left alone,
    and so is one where no task has ``min_rows`` rows.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    held = scan.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("size"))
    row = held.agg(F.max("rows").alias("most"), F.sum("rows").alias("rows"), F.max("size").alias("size")).first()
    if not row.rows or row.most < min_rows or row.most * cores <= row.rows * UNEVEN:
        return scan
    slices = min(-(-row.most * cores * SLICES_PER_CORE // row.rows), MOST_SLICES, max(1, SLICED_BYTES // row.size))
    place = F.col("_metadata.row_index") % slices
    return reduce(DataFrame.unionAll, [scan.where(place == i) for i in range(slices)])


def _uneven(df: DataFrame, cores: int) -> bool:
    """Whether one partition holds clearly more rows than a core's share."""
    held = df.groupBy(F.spark_partition_id()).count().agg(F.max("count").alias("most"), F.sum("count").alias("rows")).first()
    return bool(held.rows) and held.most * cores > held.rows * UNEVEN


def bind_cells(
    lines: DataFrame, layout: DataFrame, files: int | None = None, broadcast_max_rows: int | None = None
) -> DataFrame:
    """Name each line's cells by its file's header: ``source_file`` plus the 22 clean columns, all text.

    A column the file lacks, or a trailing cell a ragged line lacks, is null; so is an
    empty cell or a null token.  Other cells are kept verbatim.  The layout (one row per
    file) is broadcast when it has at most ``broadcast_max_rows`` rows; beyond that the
    join shuffles on ``source_file`` and adaptive execution splits very large files.
    Reading a line whose file has no row in the layout fails with an error that names the file.
    """
    keep_methods_compiled(lines.sparkSession)
    layout = layout.withColumn("_known", F.lit(True))
    if files is None:
        side = broadcast_if_small(layout, broadcast_max_rows)
    else:
        limit = broadcast_limit(lines.sparkSession) if broadcast_max_rows is None else broadcast_max_rows
        side = F.broadcast(layout) if files <= limit else layout
    unknown = F.concat(F.lit("no header row for the lines of "), F.coalesce("source_file", F.lit("an unnamed file")))
    joined = spread_scan(lines).join(side, "source_file", "left").where(F.coalesce("_known", F.raise_error(unknown).cast("boolean")))
    return joined.select("source_file", *_named_cells(lines.sparkSession))


@cache_per_context
def _named_cells() -> list[Column]:
    cells = F.col("cells")
    return [
        null_if_token(F.get(cells, F.col(f"pos_{n}") - 1)).alias(n)  # null for position 0
        for n in CLEAN_NAMES
    ]


def raw_submissions(subs: Submissions, check_labels: bool = True) -> DataFrame:
    """Every submitted line as text under clean column names, stacked across files.

    Repeated lines and total lines are kept.  Raises if a file lacks a label header.
    """
    layout = header_layout(subs.files)
    files, bad = layout_stats(layout)
    if check_labels:
        check_label_headers(layout, bad)
    return bind_cells(subs.lines, layout, files)
