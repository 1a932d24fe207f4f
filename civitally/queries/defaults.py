"""Default dates, study area and read filters for queries."""

from datetime import date, datetime

from civitally.functions.clock import Days
from civitally.functions.geo import BoundingBox

# The latest scheduled run: the date it covers, its load date and its start timestamp.
RUN_DATE = date(2025, 5, 31)
LOAD_DATE = date(2025, 6, 1)
RUN_TS = datetime(2025, 6, 1, 1)

# The initial load of a new warehouse.
FIRST_RUN_DATE = date(2025, 6, 30)
FIRST_LOAD_DATE = date(2025, 7, 1)

# Date ranges of the stored tables and fetched API pages, and the catch-up time for those pages.
HISTORY = Days(date(2024, 1, 1), RUN_DATE)
FETCHED_DAYS = Days(date(2025, 3, 1), date(2025, 6, 30))
CATCH_UP_TS = datetime(2025, 7, 1, 1)

# Load date cutoffs for the incremental runs before the final run.
LOAD_CUTOFFS = (date(2024, 12, 31), date(2025, 3, 31))

# Dates of the mart rebuilds before the latest build.
MART_BUILDS = (date(2025, 4, 1), date(2025, 5, 1))

# Reporting periods and study area.
AS_OF = date(2025, 5, 30)
ROLLOVER_DAYS = Days(date(2025, 5, 29), date(2025, 6, 7))
REPORT_MONTH = Days(date(2025, 5, 1), date(2025, 5, 31))
MONITORED_DAYS = Days(date(2024, 1, 29), RUN_DATE)
TRAINING_DAYS = Days(date(2024, 1, 1), date(2025, 4, 30))
STUDY_AREA = BoundingBox(south=41.0, north=41.375, west=-38.5, east=-38.0)

# Typical keyed table filters by name: (start, exclusive end, complaint type). None means no filter.
READ_FILTERS = {
    "day": (datetime(2025, 1, 21), datetime(2025, 1, 22), None),
    "month": (datetime(2025, 5, 1), datetime(2025, 6, 1), None),
    "night": (datetime(2025, 5, 31, 18), datetime(2025, 6, 1, 6), None),
    "type": (None, None, "Blocked Driveway"),
    "type_week": (datetime(2025, 5, 28), datetime(2025, 6, 4), "Noise"),
}
