"""Report views, defined as Spark SQL templates over a ``{source}`` table or view.

Rankings break ties by label, so results are deterministic.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc

from civitally.functions.clock import Days
from civitally.storage.views import Views

TOP_REPORT_ROWS = 50

# Reports over the staging view, where complaint types are lowercase.
STAGED_REPORTS = {
    "summary_daily": """
        SELECT complaint_type, CAST(created_date AS DATE) AS complaint_day,
               count(*) AS complaint_count
        FROM {source} GROUP BY ALL""",
    "trend_daily": """
        SELECT CAST(CAST(created_date AS DATE) AS TIMESTAMP_NTZ) AS day, complaint_type,
               count(*) AS total
        FROM {source} GROUP BY ALL ORDER BY day""",
    "top_types": f"""
        SELECT complaint_type, count(*) AS total
        FROM {{source}} GROUP BY ALL
        ORDER BY total DESC, complaint_type NULLS LAST LIMIT {TOP_REPORT_ROWS}""",
}

# Reports over all rows as stored. These also support tables whose timestamps are still strings.
PASS_THROUGH_REPORTS = {
    "summary_by_type": "SELECT complaint_type, count(*) AS total FROM {source} GROUP BY ALL",
    "trend_monthly": """
        SELECT CAST(trunc(try_cast(created_date AS DATE), 'month') AS TIMESTAMP_NTZ) AS month,
               count(*) AS total
        FROM {source} GROUP BY ALL""",
    "top_type_descriptor": f"""
        SELECT complaint_type, descriptor, count(*) AS total
        FROM {{source}} GROUP BY ALL
        ORDER BY total DESC, complaint_type NULLS LAST, descriptor NULLS LAST
        LIMIT {TOP_REPORT_ROWS}""",
}

# Reports over the partitioned table: daily counts, and points for maps.
PARTITIONED_REPORTS = {
    "view_summary": STAGED_REPORTS["summary_daily"],
    "view_location": "SELECT latitude, longitude, complaint_type FROM {source}",
}


def publish_reports(views: Views, reports: Mapping[str, str], source: str) -> None:
    """Publish each report as a view over ``source``, the SQL identifier of a table or view."""
    for name, query in reports.items():
        views.publish(name, query.format(source=source))


def top_types_loaded(complaints: DataFrame, days: Days, n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent raw complaint types among the rows loaded on ``days``."""
    totals = (
        complaints.filter(days.has_day("load_date")).groupBy("complaint_type").count()
    )
    return totals.orderBy(desc("count"), asc_nulls_last("complaint_type")).limit(n)
