"""Fixed vocabulary of the submission format and the reporting defaults."""

from __future__ import annotations

import datetime as dt

# The 22 published CSV headers, in published order (the `hs` spelling is part of the format).
PUBLISHED_HEADERS = (
    "Period",
    "Org Code",
    "Parent Org",
    "Org name",
    "A&E attendances Type 1",
    "A&E attendances Type 2",
    "A&E attendances Other A&E Department",
    "A&E attendances Booked Appointments Type 1",
    "A&E attendances Booked Appointments Type 2",
    "A&E attendances Booked Appointments Other Department",
    "Attendances over 4hrs Type 1",
    "Attendances over 4hrs Type 2",
    "Attendances over 4hrs Other Department",
    "Attendances over 4hrs Booked Appointments Type 1",
    "Attendances over 4hrs Booked Appointments Type 2",
    "Attendances over 4hrs Booked Appointments Other Department",
    "Patients who have waited 4-12 hs from DTA to admission",
    "Patients who have waited 12+ hrs from DTA to admission",
    "Emergency admissions via A&E - Type 1",
    "Emergency admissions via A&E - Type 2",
    "Emergency admissions via A&E - Other A&E department",
    "Other emergency admissions",
)

# Clean column names for the published headers, in the same order.
CLEAN_NAMES = (
    "period",
    "org_code",
    "parent_org",
    "org_name",
    "att_type1",
    "att_type2",
    "att_other",
    "att_booked_type1",
    "att_booked_type2",
    "att_booked_other",
    "over4hr_type1",
    "over4hr_type2",
    "over4hr_other",
    "over4hr_booked_type1",
    "over4hr_booked_type2",
    "over4hr_booked_other",
    "wait_4_12hr_dta",
    "wait_12hr_plus_dta",
    "emerg_adm_type1",
    "emerg_adm_type2",
    "emerg_adm_other",
    "emerg_adm_other2",
)

HEADER_TO_NAME = dict(zip(PUBLISHED_HEADERS, CLEAN_NAMES))

LABEL_COLUMNS = CLEAN_NAMES[:4]
LABEL_HEADERS = PUBLISHED_HEADERS[:4]
MEASURE_COLUMNS = CLEAN_NAMES[4:]

# Row totals derived from the measures (booked appointments are not part of them).
ATTENDANCE_PARTS = ("att_type1", "att_type2", "att_other")
BREACH_PARTS = ("over4hr_type1", "over4hr_type2", "over4hr_other")
ADMISSION_PARTS = ("emerg_adm_type1", "emerg_adm_type2", "emerg_adm_other", "emerg_adm_other2")

DERIVED_COLUMNS = ("date", "total_attendances", "total_over4hr", "type1_4hr_pct", "total_emerg_adm")
PANEL_COLUMNS = CLEAN_NAMES + DERIVED_COLUMNS

NATIONAL_COLUMNS = (
    "date",
    "total_attendances",
    "total_over4hr",
    "total_emerg_adm",
    "wait_12hr_plus_dta",
    "type1_att",
    "type1_over4hr",
    "national_4hr_pct",
)

# Cell texts that mean "no value" in a submission.
NULL_TOKENS = ("", "NA", "N/A", "NULL")

# Marker of the per-file total line.
TOTAL_MARKER = "TOTAL"

# Full English month names, January first.
MONTH_NAMES = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)

# Reporting defaults.
TARGET_PCT = 95.0
MIN_ATTENDANCES = 500          # league-table floor, inclusive
CHECK_MIN_ATTENDANCES = 500    # quality-check floor, strict
LOW_RATE = 50.0
MAX_RATE = 100.0
MIN_MONTHS = 18
TOP_K = 10
NAME_WIDTH = 45
FY_CUTOVER = dt.date(2024, 4, 1)
FOCUS_CODE = "T00000"
LONG_WAIT_THRESHOLD = 50000
RECONCILE_TOLERANCE = 1e-6
APPROX_DISTINCT_RSD = 0.01

# Largest dimension table joined by broadcast without a further check.
BROADCAST_MAX_ROWS = 200_000
