"""Stream sources, idempotent appends and running a stream over everything that has landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


#: Bytes of files taken at once. Every batch reads the tables it adds to, so there should be few.
BATCH_BYTES = 2 << 30


def table_glob(base: str, name: str) -> str:
    """A glob that matches one table's Parquet file or folder in `base`."""
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, base: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A table of `base` read as a stream of files, oldest first, however many make up `batch_bytes`."""
    schema = spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet").schema
    return (spark.readStream.schema(schema)
            .option("basePath", base)
            .option("maxBytesPerTrigger", batch_bytes)
            .parquet(table_glob(base, name)))


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def not_in_table(rows: DataFrame, current: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose key is not in `current`.

    Keys such as file names take few bytes in files and very many in memory, so Spark would take a large
    table for a small one and send it whole through the driver.
    """
    return rows.join(current.select(*keys).hint("merge"), keys, "left_anti")


def append_new(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Appends the rows whose key is not yet in the table at `path` (created on first use)."""
    current = read_table(rows.sparkSession, path)
    if current is not None:
        rows = not_in_table(rows, current, keys)
    rows.write.mode("append").parquet(path)


def run_until_caught_up(stream: DataFrame, batch: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Processes everything available now, in micro-batches, then stops."""
    query = (stream.writeStream.foreachBatch(batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
