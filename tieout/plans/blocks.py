"""Sequential logic over sorted blocks of rows, for the few steps that no built-in expresses."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000


def scan_blocks(
    rows: DataFrame,
    block: Sequence[str],
    columns: Sequence[str],
    scan: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType,
) -> DataFrame:
    """Stream each block through ``scan`` as tuples of ``columns``, sorted by them, and gather what it yields.

    Many blocks share one Arrow batch, so tiny blocks cost no more per row than large ones. The caller bounds the
    size of a block. ``scan`` is shipped with the tasks and may import nothing else of this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[scan.__module__])
    arrow_schema = to_arrow_schema(schema)
    width = len(block)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            record
            for batch in batches
            for record in zip(*(column.to_pylist() for column in batch.columns))
        )
        blocks = groupby(records, key=lambda record: record[:width])
        results = (
            result
            for _, members in blocks
            for result in scan(record[width:] for record in members)
        )
        while chunk := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                [list(values) for values in zip(*chunk)], schema=arrow_schema
            )

    arranged = (
        rows.select(*block, *columns)
        .repartition(*block)
        .sortWithinPartitions(*block, *columns)
    )
    return arranged.mapInArrow(scan_partition, schema)
