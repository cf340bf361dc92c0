"""Running numpy code in tasks, on Arrow batches of a bounded size."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import cabstand

Batches = Iterable[pa.RecordBatch]

# Arrays over this much text stay in the processor's cache.
CHUNK_BYTES = 1 << 20

_ROW_OVERHEAD_BYTES = 64
_ROWS_PER_BATCH = 1_024


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Iterable[Sequence]], columns: str
) -> DataFrame:
    """Run ``function`` over each partition's batches. It yields batches as sequences of the ``columns``."""
    _add_package_to_worker_path(rows.sparkSession)
    schema = StructType.fromDDL(columns)
    fields = to_arrow_schema(schema)

    def run(batches: Batches) -> Iterator[pa.RecordBatch]:
        for values in function(batches):
            yield pa.record_batch(
                [pa.array(value, field.type) for value, field in zip(values, fields)],
                fields,
            )

    run.__name__ = getattr(function, "func", function).__name__
    return rows.mapInArrow(run, schema)


def make_text_udf(
    spark: SparkSession, function: Callable[[pa.Array], Sequence], fields: str
) -> Callable[[Column], Column]:
    """A column function that gives a struct per text. ``function`` gets a chunk of texts and returns the ``fields``."""
    _add_package_to_worker_path(spark)
    schema = StructType.fromDDL(fields)

    def run(texts: pa.Array) -> pa.Array:
        parts = split_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                pa.StructArray.from_arrays(function(part["text"]), schema.names)
                for part in parts
            ]
        )

    run.__name__ = function.__name__
    return arrow_udf(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[Iterator[dict]], Iterable[Sequence]],
    columns: str,
    order: Sequence[str] = (),
    yields_rows: bool = False,
) -> DataFrame:
    """Run ``function`` over each group's rows, in ``order``. It yields batches, or single rows if ``yields_rows``.

    Unlike ``applyInArrow`` this streams a group, and sends no batch of its own for each of many small ones.
    """

    def each_group(batches: Batches) -> Iterator[Sequence]:
        records = (record for batch in batches for record in _iter_records(batch))
        results = (
            result
            for _, group in groupby(records, itemgetter(*keys))
            for result in function(group)
        )
        return rows_to_batches(results) if yields_rows else results

    each_group.__name__ = getattr(function, "func", function).__name__
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order), each_group, columns
    )


def rows_to_batches(rows: Iterable[Sequence]) -> Iterator[Sequence]:
    """Turn rows into batches of columns."""
    rows = iter(rows)
    while batch := list(islice(rows, _ROWS_PER_BATCH)):
        yield list(zip(*batch))


def split_batches(
    batches: Batches, limit: int = CHUNK_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes in ``column``, or one longer value."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        starts = find_run_starts((np.cumsum(sizes) - sizes) // limit).tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and the offsets at which each starts and the last one ends."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def array_from_buffer(
    data: bytes, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """The inverse of ``concatenated``. The bytes are not copied."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def pack_by_bucket(
    records: np.ndarray, buckets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Each bucket that occurs, and its records as one binary value; ``buckets`` must be sorted.

    A shuffle costs far more per row than per byte, so small records travel in bulk.
    """
    starts = find_run_starts(buckets)
    return buckets[starts], array_from_buffer(
        records.tobytes(), np.append(starts, len(records)) * records.itemsize
    )


def _iter_records(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch, of which only about a chunk are Python objects at any time."""
    step = max(len(batch) * CHUNK_BYTES // max(batch.nbytes, 1), 1)
    for start in range(0, len(batch), step):
        yield from batch.slice(start, step).to_pylist()


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Have Python workers look for this package where the session found it, besides where it is installed."""
    environment = spark.sparkContext.environment
    here = str(Path(cabstand.__file__).parents[1])
    folders = [*filter(None, environment.get("PYTHONPATH", "").split(os.pathsep)), here]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(folders))
