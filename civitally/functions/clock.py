"""Wall-clock arithmetic on ``TIMESTAMP_NTZ`` columns.

``date_trunc``, ``timestampdiff`` and the ``unix_*`` functions convert through the session time zone
and shift timestamps that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    dayofweek,
    explode,
    expr,
    floor,
    hour,
    lit,
    make_dt_interval,
    minute,
    sequence,
    unix_date,
)

from civitally.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1)
MICROS_PER_MINUTE = 60_000_000
FIRST_RUN_HISTORY_DAYS = 365

_MAX_LISTED_DAYS = 10


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``TIMESTAMP_NTZ`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_day(day: Column | date) -> Column:
    """Return the timestamp of midnight at the start of ``day``."""
    return lit(day).cast("timestamp_ntz")


def created_day() -> Column:
    """Return the date on which a complaint was filed."""
    return col("created_date").cast("date")


def day_column_name(ts_col: str = "created_date") -> str:
    """Return the name of the stored date column derived from ``ts_col``."""
    return f"day_of_{ts_col}"


def prune_days_before(
    df: DataFrame, cutoff: Column, ts_col: str = "created_date"
) -> DataFrame:
    """Add a pushdown filter that skips dates before the literal ``cutoff``.

    Has no effect unless ``df`` has the column named by ``day_column_name``.
    """
    date_col = day_column_name(ts_col)
    return (
        df.filter(col(date_col) >= cutoff.cast("date"))
        if date_col in df.columns
        else df
    )


def weekday(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(timestamp) - 1


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference from ``start`` to ``end`` in microseconds."""
    return call_function("div", end - start, expr("INTERVAL 1 MICROSECOND"))


def to_epoch_millis(timestamp: Column) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding toward negative infinity."""
    return floor_div(micros_between(timestamp_ntz_literal(EPOCH), timestamp), 1000)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ``."""
    return timestamp_ntz_literal(EPOCH) + expr("INTERVAL 1 MILLISECOND") * millis


def minutes(count: int) -> Column:
    """Return an interval of ``count`` minutes."""
    return make_dt_interval(mins=lit(count))


def time_slot(timestamp: Column, slot_minutes: int) -> Column:
    """Return the timestamp's slot index. Timestamps in a slot are under ``slot_minutes`` apart."""
    epoch_days = unix_date(timestamp.cast("date")).cast("bigint")
    return floor(
        (epoch_days * 1440 + hour(timestamp) * 60 + minute(timestamp)) / slot_minutes
    )


@dataclass(frozen=True)
class Days:
    """An inclusive range of calendar days."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first is None or self.last is None:
            raise ValueError("a date range needs both a start and an end")
        if self.first > self.last:
            raise ValueError(
                f"the range starts on {self.first}, after its end on {self.last}"
            )

    @classmethod
    def ending(cls, end_date: date, num_days: int) -> "Days":
        """Return the range of ``num_days`` days ending on ``end_date``, inclusive."""
        return cls(end_date - timedelta(days=num_days - 1), end_date)

    @classmethod
    def of_run(cls, run_date: date, first_run: bool = False) -> "Days":
        """Return a run's date range: the run date, plus the preceding year on a first run."""
        return cls.ending(run_date, 1 + (FIRST_RUN_HISTORY_DAYS if first_run else 0))

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    @property
    def until(self) -> date:
        """The exclusive end date: the first day after the range."""
        return self.last + timedelta(days=1)

    def preceding(self, num_days: int) -> "Days":
        """Return the ``num_days`` days immediately before this range."""
        return Days.ending(self.first - timedelta(days=1), num_days)

    def has_time(self, ts_col: str = "created_date") -> Column:
        """Return a timestamp range predicate. It does not enable data skipping; see ``has_day``."""
        return (col(ts_col) >= start_of_day(self.first)) & (
            col(ts_col) < start_of_day(self.until)
        )

    def has_day(self, date_col: str) -> Column:
        """Return a date range predicate that Parquet scans can use for data skipping."""
        return expr(self.has_day_sql(date_col))

    def has_day_sql(self, date_col: str) -> str:
        """Return ``has_day`` as SQL. Short ranges use an IN list to enable Parquet dictionary
        filtering, since one outlier date would make a row group's min/max statistics useless.
        """
        if len(self) > _MAX_LISTED_DAYS:
            return f"{date_col} BETWEEN DATE '{self.first}' AND DATE '{self.last}'"
        date_literals = (f"DATE '{day}'" for day in self)
        return f"{date_col} IN ({', '.join(date_literals)})"

    def each(self) -> Column:
        """Explode the range into one row per date."""
        return explode(sequence(lit(self.first), lit(self.last)))
