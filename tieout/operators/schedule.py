"""Map timestamps to scheduled end-of-day runs without a range join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
)

from tieout.functions.clock import as_micros
from tieout.functions.ratios import integer_divide
from tieout.plans.frames import create_literal_df
from tieout.plans.lineage import checkpoint_to_storage
from tieout.plans.ordering import with_row_number
from tieout.plans.skew import salted_lookup_join
from tieout.settings import get_broadcast_bytes

# A span is a half-open range of run numbers: [first_run, end_run).
SPAN_COLUMNS = ["first_run", "end_run"]

# Upper bound on hash table size per run, given an average of two rows per run in the time bin table.
_BYTES_PER_RUN = 200


class Schedule:
    """A schedule of any number of runs, numbered chronologically from 0.

    The time range is split into as many equal-width bins as there are runs. Each run is listed in every bin that
    overlaps the interval since the previous run, so timestamps can be mapped to runs with an equi-join.
    """

    def __init__(self, runs_df: DataFrame) -> None:
        numbered_df = with_row_number(
            runs_df.select("run_at").distinct(), ["run_at"], "run", start=0
        )
        self._runs = numbered_df.withColumn("run", col("run").cast("int"))
        ends_df = self._runs.select("run", as_micros(col("run_at")).alias("until"))
        self._count, min_micros, max_micros = ends_df.agg(
            count("*"), F.min("until"), F.max("until")
        ).first()
        self._first = min_micros or 0
        self._past_last = (max_micros or 0) + 1
        self._cell_width = lit(
            (self._past_last - self._first) // max(self._count, 1) + 1
        )

        starts_df = ends_df.selectExpr("run + 1 AS run", "until + 1 AS since")
        first_start_df = create_literal_df(
            runs_df.sparkSession, [(0, self._first)], "run int, since long"
        )
        intervals_df = starts_df.union(first_start_df).join(ends_df, "run", "left")
        intervals_df = intervals_df.withColumn(
            "until", coalesce("until", lit(self._past_last))
        )
        bins = sequence(
            *(
                integer_divide(col(bound), self._cell_width)
                for bound in ("since", "until")
            )
        )
        self._cells = checkpoint_to_storage(
            intervals_df.select(
                explode(bins).alias("_cell"), struct("*").alias("_wait")
            )
        )

    def __len__(self) -> int:
        return self._count

    def _join(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, how: str
    ) -> DataFrame:
        if len(self) * _BYTES_PER_RUN <= get_broadcast_bytes(df.sparkSession):
            return df.join(broadcast(lookup_df), join_key, how)
        return salted_lookup_join(df, lookup_df, [join_key], how)

    def with_first_run(
        self, df: DataFrame, timestamp_col: str, output_col: str
    ) -> DataFrame:
        """Add the number of the first run at or after ``timestamp_col``.

        Timestamps that are null or after the last run map to the last run number plus one.
        """
        clamped_micros = greatest(
            least(as_micros(col(timestamp_col)), lit(self._past_last)), lit(self._first)
        )
        binned_df = df.withColumn(
            "_cell", integer_divide(clamped_micros, self._cell_width)
        )
        joined_df = self._join(binned_df, self._cells, "_cell", "inner")
        joined_df = joined_df.filter(
            clamped_micros.between(col("_wait.since"), col("_wait.until"))
        )
        return joined_df.select(*df.columns, col("_wait.run").alias(output_col))

    def with_time(self, df: DataFrame, run_col: str, output_col: str) -> DataFrame:
        """Add the timestamp for the run number in ``run_col``, or null if the number is past the last run."""
        return self._join(
            df,
            self._runs.select(
                col("run").alias(run_col), col("run_at").alias(output_col)
            ),
            run_col,
            "left",
        )

    def whole_span(self) -> DataFrame:
        """Return a single row whose span covers all runs."""
        return create_literal_df(
            self._runs.sparkSession, [(0, len(self))], "first_run int, end_run int"
        )

    def spread(self, spans_df: DataFrame) -> DataFrame:
        """Explode each span into one row per ``run``, with that run's ``run_at``."""
        run_numbers = sequence(col("first_run"), col("end_run") - 1)
        exploded_df = spans_df.filter(col("first_run") < col("end_run")).withColumn(
            "run", explode(run_numbers)
        )
        return self.with_time(exploded_df.drop(*SPAN_COLUMNS), "run", "run_at")
