"""Queries that suggest matches between orphans: trades reported by only one feed."""

from pyspark.sql import DataFrame, SparkSession

from tieout.models import linkage
from tieout.operators import counterparts, explanations, fills, orphans
from tieout.plans.lineage import checkpoint_to_storage
from tieout.queries.inputs import compare_dataset, compute_current_orphans
from tieout.sources.dataset import Dataset


def orphan_pair_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pair missing trades that have identical terms and close timestamps.

    Returns one row per pair of ids. A trade booked under two ids causes two breaks, and the pair explains both.
    """
    return orphans.pair_candidates(compute_current_orphans(spark, folder))


def orphan_one_to_one(spark: SparkSession, folder: str) -> DataFrame:
    """Select at most one candidate for each missing trade, closest in time first.

    Returns one row per selected pair. This disambiguates identical slices of an order, which are all candidates for
    each other.
    """
    return counterparts.match_one_to_one(compute_current_orphans(spark, folder))


def orphan_case_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group missing trades connected by candidate pairs into cases.

    Returns one row per missing id with its case, so trades competing for the same counterparts can be assigned to one
    person.
    """
    return orphans.group_into_cases(compute_current_orphans(spark, folder))


def mistyped_id_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pair missing trades whose ids differ only in formatting or by a single typo.

    Returns one row per pair of ids. Case, spaces and hyphens are ignored, and no other columns are compared.
    """
    return orphans.find_mistyped_id_pairs(compute_current_orphans(spark, folder))


def split_fill_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match orphan broker trades to simultaneous exchange fills.

    Returns one row per fill. The broker books an order as a single trade, while the exchange reports each fill.
    """
    return fills.match_split_fills(compute_current_orphans(spark, folder))


def fill_subset_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match exchange fills spread over time to the broker trades that they sum to.

    Returns one row per exchange orphan, with its broker trade or null. Each match uses two to four fills within a
    minute of the trade. The matching is maximal: no further trade can be matched from the remaining fills.
    """
    return fills.match_fill_subsets(compute_current_orphans(spark, folder))


def missing_trade_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Find the best explanation for each missing trade, so the desk only has to investigate the unexplained ones.

    Returns one row per missing id. If several explanations apply, the one with the strongest evidence is used.
    """
    tally = checkpoint_to_storage(compare_dataset(spark, folder).tally())
    return explanations.explain_missing(tally, Dataset(spark, folder).raw_feeds())


def learned_orphan_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Use probabilistic record linkage to match missing trades despite differences in id, time, price or quantity.

    Returns one row per link with its differences and match probability. The model finds matches that the exact rules
    miss and needs no labelled data.
    """
    return linkage.link_orphans(compute_current_orphans(spark, folder))
