"""Default reporting periods for the jobs."""

from datetime import date

YEAR = 2024
BASE_YEAR = YEAR - 1

CALENDAR_START = date(BASE_YEAR, 1, 1)
YEAR_START = date(YEAR, 1, 1)
SECOND_HALF_START = date(YEAR, 7, 1)
THIRD_QUARTER_END = date(YEAR, 9, 30)
LAST_QUARTER_START = date(YEAR, 10, 1)
YEAR_END = date(YEAR, 12, 31)

FIRST_COHORT = f"{BASE_YEAR}-01"
LAST_COHORT = f"{BASE_YEAR}-09"
NEW_HIRES_FROM = date(2022, 1, 1)
RECENT_CHANGES_FROM = date(YEAR, 12, 1)
