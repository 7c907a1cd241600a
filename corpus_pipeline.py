"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last preserve the input columns, and every stage supports empty input.
"""

from argparse import ArgumentParser
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tieout.llm import curriculum, decontamination, language, sharding, simhash
from tieout.llm.corpus import stored, stored_briefly
from tieout.llm.queries import SCHEDULES, SHARDS, read_table
from tieout.settings import open_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language prototypes from labelled documents and drop texts that are null, have no letters or match none.

    If there are no labelled documents, no rows are dropped.
    """
    return language.filter_by_language(docs, language.learn_prototypes(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the row with the lowest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every document that contains a benchmark passage, since the surrounding text may include the answer."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times according to its source's weight, then sort into training order."""
    plan = curriculum.plan_mix(docs, curriculum.cycle_schedules(docs, SCHEDULES))
    return curriculum.apply_training_order(docs, plan)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Slots preserve the training order within each shard."""
    return sharding.assign_shards(docs, SHARDS, keep_order=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Intermediate results are written as Parquet and deleted once consumed, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as stack:
        for stage in intermediate_stages:
            with stack.pop_all():
                docs = stack.enter_context(stored_briefly(stage(spark, docs, sf_dir)))
        return stored(final_stage(spark, docs, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write one directory per shard."""
    parser = ArgumentParser(description="Turn documents into training shards.")
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    sharding.write_shards(run(open_session(), args.input), args.output)


if __name__ == "__main__":
    main()
