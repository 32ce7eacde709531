"""Reading SQL query results from the operational CRM database over JDBC.

Connection options (URL, user, password, driver) always come from the
caller; none are stored here.  A partitioned read splits the query on a
numeric id column into ``num_partitions`` ranges read in parallel, each
fetching ``fetchsize`` rows per round trip.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def jdbc_options(
    url: str,
    query: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetchsize: int = 10_000,
    connection: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """The reader options for one query; partitioned when a column and bounds are given."""
    opts = {"url": url, "fetchsize": str(fetchsize), **dict(connection or {})}
    if partition_column is None:
        opts["query"] = query
        return opts
    if lower_bound is None or upper_bound is None or not num_partitions:
        raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
    opts.update(
        {
            "dbtable": f"({query}) extract_q",
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        }
    )
    return opts


def read_jdbc(
    spark: SparkSession,
    url: str,
    query: str,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    fetchsize: int = 10_000,
    connection: Mapping[str, str] | None = None,
) -> DataFrame:
    """The result of ``query`` as a DataFrame.

    With ``partition_column`` and ``num_partitions`` but no bounds, the
    bounds are first read with one small ``MIN`` / ``MAX`` query.  Bounds
    only shape the ranges; rows outside them are still read.
    """
    if partition_column is not None and (lower_bound is None or upper_bound is None):
        bounds_query = f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM ({query}) bounds_q"
        row = spark.read.format("jdbc").options(**jdbc_options(url, bounds_query, fetchsize=fetchsize,
                                                               connection=connection)).load().first()
        lower_bound = int(row[0]) if row[0] is not None else 0
        upper_bound = int(row[1]) if row[1] is not None else 0
    options = jdbc_options(
        url, query, partition_column, lower_bound, upper_bound, num_partitions, fetchsize, connection
    )
    return spark.read.format("jdbc").options(**options).load()
