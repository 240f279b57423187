"""Validate feed files as they arrive, before any load reads them.

A ``foreachBatch`` handler takes the arrivals of each micro-batch, scans the
new gzip TSV files once, writes their failing lines to a quarantine table
and their quality row to a report table. Both writes are keyed by the
micro-batch id and overwrite that key, so a micro-batch replayed after a
restart rewrites the same rows and no file is reported twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.plans import reports
from chemledger.sources.catalog import describe_files
from chemledger.sources.store import is_missing
from chemledger.sources.tsv import read_headers, scan_feed_tsv, stage_lines, type_compound_fields

QUALITY_SCHEMA = (
    "path string, modified_at timestamp, data_rows bigint, missing_column boolean, "
    "bad_ids bigint, long_keys bigint, null_inchis bigint, null_keys bigint"
)


class FeedValidation:
    """The ``foreachBatch`` handler of the validation stream."""

    def __init__(self, spark: SparkSession, root: str, state_dir: str):
        self.spark = spark
        self.root = root
        self.state_dir = state_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrived = describe_files(batch.select("path", "modified_at")).where(
            F.col("path").endswith(".tsv.gz")
        ).select("path", "modified_at")
        paths = sorted(r.path for r in arrived.select("path").distinct().collect())
        if not paths:
            return
        lines = stage_lines(self.spark, self.root, paths)
        headers = read_headers(self.spark, self.root, paths, lines)
        typed = type_compound_fields(scan_feed_tsv(self.spark, self.root, paths, lines))
        reports.quarantine_lines(typed).write.mode("overwrite").parquet(
            f"{self.state_dir}/quarantine/batch_id={batch_id}"
        )
        quality = reports.file_quality(arrived.select("path"), typed, headers)
        quality.join(arrived, "path").select(
            "path", "modified_at", "data_rows", "missing_column", "bad_ids", "long_keys",
            "null_inchis", "null_keys",
        ).write.mode("overwrite").parquet(f"{self.state_dir}/quality/batch_id={batch_id}")

    def quality(self) -> DataFrame:
        try:
            return self.spark.read.schema(QUALITY_SCHEMA).parquet(f"{self.state_dir}/quality").drop("batch_id")
        except AnalysisException as exc:  # nothing has arrived yet
            if not is_missing(exc):
                raise
            return self.spark.createDataFrame([], QUALITY_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.state_dir}/quarantine")

    def run(self, source: DataFrame, checkpoint: str):
        """Validate everything available now, then stop; restartable from ``checkpoint``."""
        query = (
            source.writeStream.foreachBatch(self)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query
