"""Writing a batch into a relational database in one transaction.

Spark commits each partition of a JDBC write on its own, so a failed job can
leave part of a batch behind. The batch is therefore written in parallel to
a staging table first; one statement then moves it into the target inside a
single transaction on the driver's connection, so readers see all of the
batch or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_write(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    staging: str | None = None,
    batchsize: int = 10_000,
    replace: bool = False,
) -> None:
    """Write ``df`` to ``table`` through ``staging`` (default ``<table>_staging``).

    ``replace`` empties the target inside the same transaction first, which
    is the truncate-and-reload of a complete batch.
    """
    staging = staging or f"{table}_staging"
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batchsize))
        .option("truncate", "true")
        .jdbc(url, staging, properties=properties)
    )
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in properties.items():
        props.setProperty(key, value)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if replace:
            stmt.executeUpdate(f"DELETE FROM {table}")
        cols = ", ".join(df.columns)
        stmt.executeUpdate(f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_jdbc(
    spark,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
):
    """Read a database table in parallel: with ``partition_column`` and its
    bounds, each of ``num_partitions`` tasks reads one range of it."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )
