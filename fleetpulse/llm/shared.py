"""Helpers that several corpus operators use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import fresh_dir


def save_shared(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch folder and read it back.

    Later steps then start from files that survive the loss of an executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def own_columns(df: DataFrame) -> list[Column]:
    """All columns of ``df`` for a later ``select``, whatever characters their names hold."""
    return [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node in ``edges (a long, b long)``.

    Alternates between linking each node's larger neighbours and its smaller
    neighbours to its smallest one, until every edge leads to the smallest
    node of its component. Each pass works on at most as many edges as the
    last; hubs are handled by combinable minima and skew-splittable joins.

    Returns ``(node, component)``, without a row for nodes that have no edge.
    """
    e = edges.filter("a != b").selectExpr("greatest(a, b) a", "least(a, b) b").distinct()
    e = save_shared(e, "components")
    seen = None
    while True:
        mark = e.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if mark == seen or mark[0] == 0:
            return e.selectExpr("a node", "b component").union(
                e.selectExpr("b node", "b component").distinct()
            )
        seen = mark
        both = e.union(e.selectExpr("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(low, "a").filter("b > a").selectExpr("b a", "m b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").selectExpr(
            "explode(array(struct(a, m b), struct(b a, m b))) e"
        )
        e = save_shared(small.select("e.*").filter("a != b").distinct(), "components")
