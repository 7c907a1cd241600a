"""Export selections of the break report to one folder, with a manifest of control totals."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from tieout.functions.counting import total
from tieout.operators.browse import Facets, filter_facets
from tieout.plans.frames import create_literal_df, union_all
from tieout.plans.parallel import parallel_map
from tieout.schemas import BREAK_REPORT, EXPORT_MANIFEST, MONEY_TOTAL
from tieout.sources.exports import Export, export_csv


def export_selections(
    report: DataFrame, selections: Mapping[str, Facets], folder: str, as_of: datetime
) -> None:
    """Export each named selection of a stored report to CSV, superseding earlier exports of those selections only."""

    def export_selection(name: str) -> None:
        export_csv(filter_facets(report, selections[name]), folder, as_of, name)

    parallel_map(report.sparkSession, selections, export_selection)


def write_manifest(
    spark: SparkSession, selections: Iterable[str], folder: str, as_of: datetime
) -> DataFrame:
    """Write and return the day's manifest.

    Control totals are computed from the exported files, so recipients can use them to verify their copies.
    """
    manifest_dfs = [create_literal_df(spark, [], EXPORT_MANIFEST)]
    for selection in selections:
        export = Export.of_report(spark, folder, as_of, selection)
        control_totals = export.read(BREAK_REPORT).agg(
            lit(selection),
            lit(export.location().rpartition("/")[2]),
            count("*"),
            count_distinct("trade_id"),
            *(
                total(col(name).cast(MONEY_TOTAL))
                for name in ("broker_value", "difference")
            ),
        )
        manifest_dfs.append(control_totals.toDF(*EXPORT_MANIFEST.names))
    manifest = Export(spark, folder, f"manifest_{as_of:%Y%m%d}")
    # A single partition is enough: there is only one row per selection.
    manifest.write(
        union_all(manifest_dfs).repartition(1).sortWithinPartitions("selection")
    )
    return manifest.read(EXPORT_MANIFEST)
