"""Run the monthly reporting cycle from the command line.

    python -m panelkpi --input <folder of submission tables> --store <output folder> [--csv <folder of CSV files>] [--focus T00000]

Prints one status line per step: ingest and publish, reports, audit and reconciliation, chart data.
"""

from __future__ import annotations

import argparse

from panelkpi.config import FOCUS_CODE
from panelkpi.plans.jobs import monthly_reporting_run
from panelkpi.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="panelkpi", description="Monthly provider performance reporting on Spark")
    parser.add_argument("--input", required=True, help="folder with expected_figures, submission_files, submission_lines")
    parser.add_argument("--csv", default=None, help="folder of CSV files to read instead of the two submission tables")
    parser.add_argument("--store", required=True, help="folder the published tables are written to")
    parser.add_argument("--focus", default=FOCUS_CODE, help="provider code of the focus provider")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    log = monthly_reporting_run(spark, args.input, args.store, args.focus, args.csv).collect()
    for row in log:
        print(f"{row.step}: {row.status} - {row.detail}")
    return 0 if all(r.status == "ok" for r in log) else 1


if __name__ == "__main__":
    raise SystemExit(main())
