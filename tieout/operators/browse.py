"""Filtering, faceting and pagination for serving reports. Only the requested page is collected from the cluster."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, row_number, struct

from tieout.functions.counting import count_pairs
from tieout.functions.grading import priority_rank
from tieout.functions.ratios import integer_divide
from tieout.plans.ordering import SortKey, with_rank, with_row_number
from tieout.plans.skew import salted_lookup_join, with_totals_by_broadcast
from tieout.schemas import LONG

PAGE_SIZE = 20

# Pages ending within this many rows use a top-k query, whose final stage holds all k rows in a single task.
TOP_K_ROWS = 10_000

# Allowed values per column: a collection, a single-column DataFrame for potentially large sets, or None for no filter.
Facets = Mapping[str, Collection[str] | DataFrame | None]


def _matches_all_facets(facets: Mapping[str, Collection[str]]) -> Column:
    return reduce(
        and_,
        (col(column).isin(list(values)) for column, values in facets.items()),
        lit(True),
    )


def filter_facets(rows: DataFrame, facets: Facets) -> DataFrame:
    """Return the rows that match every facet filter. An empty list matches no rows."""
    df_filters = {
        column: values
        for column, values in facets.items()
        if isinstance(values, DataFrame)
    }
    list_filters = {
        column: values
        for column, values in facets.items()
        if column not in df_filters and values is not None
    }
    filtered = rows.filter(_matches_all_facets(list_filters))
    for column, values in df_filters.items():
        filtered = salted_lookup_join(
            filtered, values.toDF(column).distinct(), [column], "left_semi"
        )
    return filtered.select(*rows.columns)


def select_existing_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` in the given order, skipping any that are missing from ``rows``."""
    return rows.select(*(column for column in columns if column in rows.columns))


def facet_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct filter values for each of ``columns``, ranked in ascending order."""
    values = rows.unpivot([], list(columns), "facet", "facet_value").distinct()
    numbered = with_row_number(values, ["facet", "facet_value"], "place")
    # There is only one group per column, so the totals are small enough to broadcast.
    numbered = with_totals_by_broadcast(numbered, ["facet"], {"first": F.min("place")})
    return numbered.select(
        "facet", "facet_value", (col("place") - col("first") + 1).alias("list_rank")
    )


def selection_counts(
    rows: DataFrame,
    selections: Mapping[str, Mapping[str, Collection[str]]],
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Count the rows and pages of each named selection in a single pass. The page count is always at least one."""
    counts = [
        struct(
            lit(name).alias("selection"),
            count_pairs(rows, _matches_all_facets(facets)).alias("selected_rows"),
        )
        for name, facets in selections.items()
    ]
    totals = rows.agg(
        array(*counts).alias("counts"), count_pairs(rows).alias("total_rows")
    )
    return with_page_count(totals.select(inline("counts"), "total_rows"), page_size)


def with_page_count(counts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``page_count``, the number of pages needed for ``selected_rows``, with a minimum of one."""
    pages = integer_divide(col("selected_rows") + (page_size - 1), lit(page_size))
    return counts.withColumn("page_count", greatest(pages, lit(1)))


def page(
    rows: DataFrame,
    sort_keys: Sequence[SortKey],
    page_number: int,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the page at the 1-based ``page_number``, with each row's global position as ``row_no``."""
    if page_number < 1 or size < 1:
        raise ValueError("page numbers and sizes start at 1")
    sort_order = [key.order() for key in sort_keys]
    last_row = page_number * size
    if last_row <= TOP_K_ROWS:
        top_k = rows.orderBy(*sort_order).limit(last_row)
        numbered = top_k.withColumn(
            "row_no", row_number().over(Window.orderBy(*sort_order)).cast(LONG)
        )
    else:
        numbered = with_row_number(rows, sort_order, "row_no")
    return numbered.filter(col("row_no").between(last_row - size + 1, last_row)).select(
        "row_no", *rows.columns
    )


def recent_breaks(
    report: DataFrame, facets: Facets, columns: Sequence[str]
) -> DataFrame:
    """Filter breaks by ``facets``, rank them latest trade first, and select the display ``columns`` that exist."""
    ranked = with_rank(
        filter_facets(report, facets), [SortKey(col("traded_at"), descending=True)]
    )
    return select_existing_columns(ranked, [*columns, "list_rank"])


def triage_sort_keys() -> list[SortKey]:
    """Return sort keys that order by highest priority, then oldest trade."""
    return [SortKey(priority_rank(col("priority"))), SortKey(col("traded_at"))]


def rank_for_triage(breaks: DataFrame) -> DataFrame:
    """Rank report or queue rows by ``triage_sort_keys``."""
    return with_rank(breaks, triage_sort_keys())
