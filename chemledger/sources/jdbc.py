"""Registry import from and export to a relational database over JDBC.

Spark can append to or overwrite a JDBC table but not upsert, so the merge
always happens in Spark and the finished registry is exported whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chemledger.operators.registry import REGISTRY_COLUMNS, current_registry

INCHIKEY_MAX_LENGTH = 27


def read_registry_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a registry table in parallel ranges of ``compound_id``.

    The key's bounds are read first; each of ``num_partitions`` tasks then
    reads one range (rows with a NULL id go to the first range), so every
    stored row is read exactly once whatever the number of ranges.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(compound_id) AS lo, MAX(compound_id) AS hi FROM {table}) b",
        properties=props,
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url,
        table,
        column="compound_id",
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=max(1, num_partitions),
        properties=props,
    )


def export_registry_jdbc(
    stored: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    batch_size: int = 100_000,
) -> None:
    """Replace a database table with the deduplicated registry.

    The latest stored row per id is exported. A key over 27 characters fails
    before anything is written, so the target keeps its previous rows; the
    target is created when absent (Spark's overwrite drops and recreates it,
    with ``truncate`` kept off so the key definition follows the data).
    """
    registry = current_registry(stored).select(*REGISTRY_COLUMNS)
    too_long = registry.where(F.length("std_inchikey") > INCHIKEY_MAX_LENGTH).limit(1).collect()
    if too_long:
        raise ValueError(f"InChIKey longer than {INCHIKEY_MAX_LENGTH} characters: {too_long[0]}")
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    registry.write.mode("overwrite").jdbc(url, table, properties=props)
