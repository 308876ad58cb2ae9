"""Track database access over JDBC: a partitioned read of the open voyages and
a truncate-and-append write of the staging table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Rows of each vessel's highest stored voyage number, plus rows without one;
# the filter runs inside the database so only the open voyages are read.
OPEN_VOYAGE_QUERY = """
SELECT t.* FROM {table} t
LEFT JOIN (SELECT mmsi, MAX(voyage_count) AS max_voyage FROM {table} GROUP BY mmsi) m ON m.mmsi = t.mmsi
WHERE t.voyage_count IS NULL OR t.voyage_count >= m.max_voyage
"""


def read_open_voyages(
    spark: SparkSession,
    url: str,
    table: str,
    lower_id: int,
    upper_id: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """The latest-voyage rows of ``table``, read by ``partitions`` parallel readers.

    Each reader fetches one ``ais_int_id`` range of the subquery; the id
    bounds only shape the ranges, every row is read.
    """
    sub = "(" + OPEN_VOYAGE_QUERY.format(table=table) + ") open_voyages"
    return spark.read.jdbc(
        url,
        sub,
        column="ais_int_id",
        lowerBound=lower_id,
        upperBound=upper_id,
        numPartitions=partitions,
        properties=properties or {},
    )


def replace_staging_rows(
    rows: DataFrame, url: str, table: str = "ais_integration_temp", properties: dict[str, str] | None = None
) -> None:
    """Truncate the staging table (keeping its definition) and append ``rows``.

    Not atomic: a failed append leaves the table partly filled.
    """
    rows.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties or {})
