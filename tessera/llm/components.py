"""Connected components of a link table, found with joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import fresh_path


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = fresh_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root")), F.sum(F.col("node") % 1_000_003)).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for each node of the links ``(node, root)``, root being the component's smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest neighbour. The link count never grows beyond the input's, and the number of steps
    grows with the logarithm of the longest chain. Each step is written to the shared work folder, which
    cuts the lineage. Links to oneself and null links are ignored; no links give no rows.
    """
    links = _stored(links.filter("node <> root").select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")).distinct(), "components")
    before = _state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("root")), F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("link")).select("link.*")
        links = _stored(smaller.filter("node <> root").distinct(), "components")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
