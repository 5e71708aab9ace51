"""Helpers for passing texts and models to Python workers with bounded memory usage."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

CHUNK_CHARS = 250_000
"""Target characters per chunk, small enough for the derived arrays to fit in the CPU cache."""

_ROW_OVERHEAD_CHARS = (
    250  # Fixed cost per row, so chunks of short texts are bounded too.
)
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches in bytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def sanitize_utf8(text: Column | str) -> Column:
    """Make text safe for Python by replacing invalid UTF-8 and mapping null to an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_chunk_slices(
    texts: Sequence[str], chars: int = CHUNK_CHARS
) -> Iterator[slice]:
    """Yield consecutive slices of `texts`, ending each once its size reaches `chars`."""
    start = chunk_size = 0
    for end, text in enumerate(texts, 1):
        chunk_size += len(text) + _ROW_OVERHEAD_CHARS
        if chunk_size >= chars or end == len(texts):
            yield slice(start, end)
            start, chunk_size = end, 0


def map_texts(
    spark: SparkSession,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    chunk_chars: int = CHUNK_CHARS,
) -> Column:
    """Apply `func` to the `text` column in an Arrow UDF, broadcasting `func` and its state."""
    limit_arrow_batch_size(spark)
    broadcast_func = spark.sparkContext.broadcast(cloudpickle.dumps(func))

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _release_freed_memory()
        worker_func = cloudpickle.loads(broadcast_func.value)
        for batch in batches:
            texts = batch.to_pylist()
            yield pa.concat_arrays(
                [
                    worker_func(texts[chunk])
                    for chunk in iter_chunk_slices(texts, chunk_chars)
                ]
            )
            pa.default_memory_pool().release_unused()
        del worker_func
        _release_freed_memory()

    # Mark the UDF nondeterministic so Catalyst does not duplicate it in each filter on its result.
    return process_batches.asNondeterministic()(sanitize_utf8("text"))


def _release_freed_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators to the OS.

    The allocators cannot reuse each other's memory, and workers are reused across tasks, so a
    worker would otherwise retain the combined peak usage of different jobs.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
