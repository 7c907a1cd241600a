"""Helpers for building small synthetic corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tieout.plans.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
BENCHMARK_SCHEMA = "item_id long, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka ki ku ta to na ni shi ro mo".split(),
    "vl": "vla brz sko dje pro zna strv ždi".split(),
    "ел": "ла ми но рус те во да жи".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row key point arc stretch rank count size identity position score spans keys new root block total".split()


def random_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def edge_case_texts() -> list[str | None]:
    """Return null, empty and blank texts, unusual characters, a very long word and a multi-megabyte text."""
    long_text = random_text(random.Random(1), 2_000) + "\n"
    return [
        None,
        "",
        " \t\r\n",
        "?!",
        "one",
        "İẞ É 😀\x00\x1c\x85",
        "x" * 200_000,
        long_text * 400,
    ]


def make_texts_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id long, text string").coalesce(2)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(name) for name in (*CONFLICTING_COLUMNS, "odd.name")}
    )


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)
