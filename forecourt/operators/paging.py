"""Paginate ordered results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, row_number

from forecourt.functions.base import ColumnOrName
from forecourt.operators.ordered import with_row_numbers
from forecourt.session import rows_per_task

FULL_PAGE = 1000


def paginate(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName], page_size: int
) -> DataFrame:
    """Add `position` (within the page), `page`, `total_records`, `total_pages` and `has_next_page` to every row.

    Each key is paginated separately, starting at page 1.
    """
    size = _validate_page_size(page_size)
    numbered = with_row_numbers(df, key, order)
    return numbered.selectExpr(
        "* EXCEPT (row_no, group_rows)",
        f"int((row_no - 1) % {size} + 1) AS position",
        f"int((row_no - 1) DIV {size} + 1) AS page",
        "group_rows AS total_records",
        f"int((group_rows - 1) DIV {size} + 1) AS total_pages",
    ).withColumn("has_next_page", expr("page < total_pages"))


def get_page(
    df: DataFrame, order: Sequence[ColumnOrName], page: int, page_size: int
) -> DataFrame:
    """Return a single page of rows with `position` and `has_next_page`.

    Early pages use a top-k query, which avoids a shuffle. Deep pages require numbering all rows.
    """
    if page < 1:
        raise ValueError("pages count from 1")
    size = _validate_page_size(page_size)
    end = page * size
    if end > rows_per_task(df.sparkSession):
        return (
            paginate(df, [], order, size)
            .where(col("page") == page)
            .drop("page", "total_records", "total_pages")
        )

    window = Window.orderBy(*order)
    fetched_count = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        df.orderBy(*order)
        .limit(end + 1)
        .withColumns(
            {
                "position": row_number().over(window) - (end - size),
                "has_next_page": fetched_count > end,
            }
        )
        .where(col("position").between(1, size))
    )


def _validate_page_size(page_size: int) -> int:
    if page_size < 1:
        raise ValueError("a page holds at least one row")
    return page_size
