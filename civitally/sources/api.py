"""A Spark data source for the paginated complaints HTTP API.

Pages are fetched on the executors. Each task requests one time slice of one day, so long date
ranges run in parallel and high-volume days can be split further. Responses are returned unchanged,
including errors; ``sources.pages`` decodes and validates them.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from http.client import HTTPException
from itertools import count
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from civitally.functions.clock import Days
from civitally.schemas import API_PAGE, KEY
from civitally.sources.pages import FIRST_ERROR_STATUS

# Status code recorded when a request receives no HTTP response.
NO_RESPONSE_STATUS = 599

_TIMEOUT_SECONDS = 120
_PAGE_IDS_PER_SLICE = 1_000_000


@dataclass
class _TimeSlice(InputPartition):
    since: datetime
    until: datetime


class PagedApiSource(DataSource):
    """Data source that returns one row per API response.

    Options: ``url``, ``first_day``, ``last_day``, ``page_size`` and ``slices_per_day``.
    """

    @classmethod
    def name(cls) -> str:
        return "complaint_pages"

    def schema(self) -> StructType:
        return API_PAGE

    def reader(self, schema: StructType) -> DataSourceReader:
        return _PageReader(type(self), self.options)

    @staticmethod
    def get(url: str) -> tuple[int, str]:
        """Fetch ``url`` and return the status and body. Override to add credentials or a proxy."""
        try:
            with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
                return response.status, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException) as error:
            return NO_RESPONSE_STATUS, str(error)


class _PageReader(DataSourceReader):
    def __init__(self, source: type[PagedApiSource], options: Mapping[str, str]):
        self._source = source
        self._url = options["url"]
        self._days = Days(
            *(date.fromisoformat(options[key]) for key in ("first_day", "last_day"))
        )
        self._page_size = int(options["page_size"])
        self._slices_per_day = int(options["slices_per_day"])

    def partitions(self) -> list[_TimeSlice]:
        start = datetime.combine(self._days.first, time())
        boundaries = [
            start + timedelta(seconds=index * 86_400 // self._slices_per_day)
            for index in range(len(self._days) * self._slices_per_day + 1)
        ]
        return [
            _TimeSlice(since, until) for since, until in zip(boundaries, boundaries[1:])
        ]

    def read(self, partition: _TimeSlice) -> Iterator[tuple]:
        # Page IDs increase by slice start time, then by page, regardless of task execution order.
        first_page_id = (
            (partition.since - datetime.min)
            // timedelta(seconds=1)
            * _PAGE_IDS_PER_SLICE
        )
        offset = 0
        for page_id in count(first_page_id):
            status, body = self._source.get(self._page_url(partition, offset))
            fetched_at = datetime.now(UTC).replace(tzinfo=None)
            yield page_id, partition.since.date(), fetched_at, status, body
            # The server may cap the page size, so only an empty page signals the end of the results.
            record_count = _count_records(body) if status < FIRST_ERROR_STATUS else 0
            if not record_count:
                return
            offset += record_count

    def _page_url(self, partition: _TimeSlice, offset: int) -> str:
        since = partition.since.isoformat()
        until = partition.until.isoformat()
        query = {
            "$where": f"created_date >= '{since}' AND created_date < '{until}'",
            "$order": KEY,
            "$limit": self._page_size,
            "$offset": offset,
        }
        return f"{self._url}{'&' if '?' in self._url else '?'}{urlencode(query)}"


def _count_records(body: str) -> int:
    try:
        records = json.loads(body)
    except ValueError:
        return 0
    return len(records) if isinstance(records, list) else 0


def fetch_pages(
    spark: SparkSession,
    url: str,
    days: Days,
    page_size: int = 10_000,
    slices_per_day: int = 1,
    source: type[PagedApiSource] = PagedApiSource,
) -> DataFrame:
    """Return all pages of complaints created on ``days``. Each Spark action refetches them."""
    if page_size < 1 or not 1 <= slices_per_day <= 86_400:
        raise ValueError(
            "page_size must be positive, and a slice at least a second long"
        )
    spark.dataSource.register(source)
    return spark.read.format(source.name()).load(
        url=url,
        first_day=days.first.isoformat(),
        last_day=days.last.isoformat(),
        page_size=page_size,
        slices_per_day=slices_per_day,
    )
