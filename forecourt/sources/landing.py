"""Sort keys for arrival order, and landing time ranges."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# IDs are not chronological, so they only break ties between deliveries with the same landing time.
FILE_ORDER = ("landed_at", "file_id")
LINE_ORDER = ("landed_at", "file_id", "line_no")
MESSAGE_ORDER = ("landed_at", "message_id")
# File and message IDs are only unique within a source.
SOURCE_ORDER = ("landed_at", "source", "file_id")


def to_aware_datetime(moment: datetime | str) -> datetime:
    """Convert a datetime or ISO string to a timezone-aware datetime, treating naive values as UTC."""
    moment = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


@dataclass(frozen=True)
class LandingRange:
    """A landing time range from `start` (inclusive) to `end` (exclusive). Both bounds are optional."""

    start: datetime | str | None = None
    end: datetime | str | None = None

    def __str__(self) -> str:
        return f"{self.start or ''}..{self.end or ''}"

    def select(self, df: DataFrame, timestamp_col: str = "landed_at") -> DataFrame:
        if self.start:
            df = df.where(col(timestamp_col) >= to_aware_datetime(self.start))
        if self.end:
            df = df.where(col(timestamp_col) < to_aware_datetime(self.end))
        return df


ALL_TIME = LandingRange()
