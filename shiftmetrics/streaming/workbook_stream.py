"""Decoding workbooks continuously as new files land in the upload folder.

Each micro-batch of new files is decoded (``mapInPandas``, see
``sources.workbooks``) and its rows and unreadable files are written to
folders named after the batch id, replacing any earlier attempt of the same
batch. Structured Streaming's checkpoint assigns every file to exactly one
batch id and replays an unfinished batch with the same files after a restart,
so no file is lost or ingested twice, whatever the batch sizes or stops.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftmetrics.plans import storage
from shiftmetrics.sources import workbooks
from shiftmetrics.sources.tables import stream_source
from shiftmetrics.sources.workbook_table import FILE_NAMES

LISTING_SCHEMA = "path string, modified_at timestamp_ntz, length bigint, content binary"
FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def upload_listing_stream(spark: SparkSession, folder: str, file_glob: str = "workbook_files*.parquet",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files of a binary upload listing landing in ``folder``."""
    source, names = stream_source(spark, folder, file_glob)
    reader = spark.readStream.schema(LISTING_SCHEMA).option("pathGlobFilter", names)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def upload_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
                         ) -> DataFrame:
    """Workbook files themselves landing in ``folder`` (Spark's binaryFile source)."""
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("pathGlobFilter", FILE_NAMES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(folder)
            .select("path", F.col("modificationTime").alias("modified_at"), "length", "content"))


class WorkbookIngest:
    """Decoded rows and unreadable files, stored per micro-batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def apply(self, files: DataFrame, batch_id: int) -> None:
        committed = _dt.datetime.now().replace(microsecond=0)
        decoded = workbooks.decode_files(files).persist()
        try:
            rows = (workbooks.ingest_workbooks(decoded)
                    .withColumn("loaded_at", F.lit(committed).cast("timestamp_ntz")))
            rows.write.mode("overwrite").parquet(f"{self.root}/rows/batch_id={batch_id}")
            (workbooks.workbook_errors(decoded)
             .write.mode("overwrite").parquet(f"{self.root}/errors/batch_id={batch_id}"))
        finally:
            decoded.unpersist()

    def run(self, stream: DataFrame, available_now: bool = True):
        writer = (stream.writeStream.foreachBatch(self.apply)
                  .option("checkpointLocation", f"{self.root}/stream_checkpoint"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def rows(self) -> DataFrame:
        df = storage.read_stored(self.spark, f"{self.root}/rows")
        return df.drop("batch_id").select(*workbooks.ROW_COLUMNS, "loaded_at")

    def errors(self) -> DataFrame:
        return storage.read_stored(self.spark, f"{self.root}/errors").drop("batch_id")
