from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, substring_index

from tests.support import row_multiset
from tieout.llm.token_counts import TokenFormat, count_tokens, list_token_files
from tieout.plans.frames import create_literal_df

EOS_TOKEN = 0x0700

# Adjacent tokens 7 and 0 contain the EOS byte pattern at an unaligned (odd) offset.
FILES = {
    "random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN, 7, 0, 1, 2, 3], 400)
    .tolist(),
    "one long document %20.bin": [5] * 300 + [EOS_TOKEN],
    "only separators.bin": [EOS_TOKEN] * 20,
    "no separator.bin": [5] * 21,
    "empty.bin": [],
}


def split_documents(file_name, tokens):
    start = doc_index = 0
    for offset, token in enumerate(tokens):
        if token == EOS_TOKEN:
            yield file_name, doc_index, start, offset - start, True
            start, doc_index = offset + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


EXPECTED = Counter(
    row for name, tokens in FILES.items() for row in split_documents(name, tokens)
)


def write_files(folder, dtype):
    for name, tokens in FILES.items():
        (folder / name).write_bytes(
            np.array(tokens, dtype).tobytes() + b"\x07" * name.startswith("no")
        )
    return str(folder)


def rows_by_file_name(counts_df):
    return row_multiset(counts_df.withColumn("path", substring_index("path", "/", -1)))


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), ("<u4", 20), (">u2", 10_000)]
)
def test_counts_are_independent_of_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    files_df = list_token_files(spark, write_files(tmp_path, dtype))
    assert (
        rows_by_file_name(
            count_tokens(files_df, TokenFormat(EOS_TOKEN, dtype), block_tokens)
        )
        == EXPECTED
    )


def test_binary_file_source_gives_same_counts(spark, tmp_path):
    files_df = spark.read.format("binaryFile").load(write_files(tmp_path, "<u2"))
    assert (
        rows_by_file_name(count_tokens(files_df, TokenFormat(EOS_TOKEN), 7)) == EXPECTED
    )


def test_ignores_duplicates_nulls_and_extra_columns(spark, tmp_path):
    files_df = list_token_files(spark, write_files(tmp_path, "<u2"))
    nulls_df = create_literal_df(
        spark, [(None, 4), ("file:/nowhere", None)], "path string, length long"
    )
    dirty_df = (
        files_df.union(files_df)
        .union(nulls_df)
        .withColumns({"first": lit("x"), "content": lit("x")})
    )
    assert rows_by_file_name(count_tokens(dirty_df, TokenFormat(EOS_TOKEN))) == EXPECTED


def test_empty_folder_returns_no_documents(spark, tmp_path):
    assert count_tokens(
        list_token_files(spark, str(tmp_path)), TokenFormat(EOS_TOKEN)
    ).isEmpty()
