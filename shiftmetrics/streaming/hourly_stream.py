"""Structured Streaming over arriving count rows.

Each micro-batch goes to ``HourlyState.apply`` through ``foreachBatch``. Re-uploads
replace earlier versions and late rows update their own dates: nothing is dropped
for lateness, because results are kept per team and date, not in time windows with
a watermark. The stream's checkpoint records which files each batch covered; a
batch repeated after a restart replaces what its first attempt stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftmetrics.plans.incremental import HourlyState
from shiftmetrics.sources.tables import stream_source


def hourly_counts_stream(spark: SparkSession, folder: str, file_glob: str = "hourly_counts*.parquet",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of count rows landing in ``folder``, as a stream."""
    schema = spark.read.parquet(f"{folder.rstrip('/')}/{file_glob}").schema
    source, names = stream_source(spark, folder, file_glob)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_hourly_stream(stream: DataFrame, state: HourlyState, checkpoint: str,
                      available_now: bool = True):
    """Apply a stream of count rows to ``state``; returns the started query.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running on new files.
    """
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: state.apply(df, batch_id))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
