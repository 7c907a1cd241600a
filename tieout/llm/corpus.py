"""Helpers for passing documents through joins and windows while preserving their other columns."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, xxhash64

from tieout.plans.broadcasts import broadcast_join_if_small
from tieout.sources.folders import passing_folder, make_temp_folder

_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def _write_and_reload(rows: DataFrame, folder: str, **options: int) -> DataFrame:
    rows.write.options(**options).parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def stored(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` as a Parquet table on shared storage, so the result survives executor loss."""
    return _write_and_reload(rows, make_temp_folder(rows.sparkSession, "corpus"))


def materialize_large_rows(rows: DataFrame) -> DataFrame:
    """Materialize rows of up to megabytes each, in small row groups because readers decode a whole group at once."""
    return _write_and_reload(
        rows, make_temp_folder(rows.sparkSession, "corpus"), **_SMALL_ROW_GROUPS
    )


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large intermediate table and delete it when the context exits."""
    with passing_folder(
        rows.sparkSession, f"{make_temp_folder(rows.sparkSession, 'corpus')}/"
    ) as folder:
        yield _write_and_reload(rows, folder)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a non-null join key that matches only rows with the same id and text. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def key_texts_by_document(docs: DataFrame) -> DataFrame:
    """Select the texts with ``document_key`` as ``doc_id``, so an operator's results join back to the right rows."""
    return docs.select(document_key().alias("doc_id"), "text")


def pack_rows(docs: DataFrame, **helper_columns: Column) -> DataFrame:
    """Nest each row in a single ``row`` struct alongside ``helper_columns`` to avoid column name collisions."""
    return docs.select(
        struct("*").alias("row"),
        *(value.alias(name) for name, value in helper_columns.items()),
    )


def unpack_rows(
    rows: DataFrame, new_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by ``pack_rows`` and add ``new_columns``, overwriting any with the same name."""
    row = col("row")
    for name, value in (new_columns or {}).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose ``document_key`` does not appear as a ``doc_id`` in ``excluded``."""
    excluded_keys = excluded.select("doc_id").distinct()
    return unpack_rows(
        broadcast_join_if_small(
            pack_rows(docs, doc_id=document_key()),
            excluded_keys,
            ["doc_id"],
            "left_anti",
        )
    )
