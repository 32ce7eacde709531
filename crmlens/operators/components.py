"""Connected components of an undirected graph given as a table of links.

Alternating star contraction: every node hands its larger neighbours to the
smallest node it knows, then its smaller neighbours to the smallest of them.
Each round roughly halves the distances, so the number of rounds grows with
the logarithm of the longest chain.  A round is three shuffles, as many small
tasks cost more than the rows in them once few links are left.  The table never
has more rows than the links given.  The larger neighbours of a node, which may
be very many, are never gathered: they look up its smallest one in a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crmlens.session import checkpoint_root


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Per node, link each larger neighbour to the smallest of the node and its neighbours."""
    smallest = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("m"))
    return links.join(smallest, "v", "left").select("u", F.coalesce("m", "v").alias("v"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Per node, link the node and its smaller neighbours to the smallest of them."""
    ascending = Window.partitionBy("u").orderBy("v")
    ranked = links.select("u", "v", F.first("v").over(ascending.rowsBetween(Window.unboundedPreceding, 0)).alias("m"), F.lag("v").over(ascending).alias("before"))
    own = F.col("before").isNull()
    return ranked.where(own | (F.col("before") < F.col("v"))).select(F.when(own, F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every node that occurs in a link to another node.

    ``component`` is the smallest node reachable.  Nodes may be of any
    orderable type; rows with a null end are ignored.
    """
    checkpoint_root(links.sparkSession)
    a, b = F.col(left), F.col(right)
    current = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint()
    seen = None
    while True:
        current = _smaller_to_smallest(_larger_to_smallest(current)).checkpoint()
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        seen = state
