"""Connected components of large link tables, and links within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termvault.session import Scratch, by_shuffle

BLOCK = 1000  # members of a group that one step compares with as many others
BLOCK_BYTES = 8 << 20  # and the bytes that these members may take
SALTS = 16  # tasks over which the links of one parent are dealt
LINK_SCHEMA = "parent bigint, child bigint"


def local_components(data: list, related: Callable[[list, int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Components among the items of one block: the smallest position in each one's component.

    ``related(data, i, others)`` says which of the positions ``others`` item i is linked with. It
    isn't asked about items that are known to be in i's component.
    """
    label = np.arange(len(data))
    for i in range(len(data) - 1):
        others = np.flatnonzero(label[i + 1 :] != label[i]) + i + 1
        if len(others):
            linked = others[related(data, i, others)]
            joined = np.unique(np.append(label[linked], label[i]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return label


def links_within_groups(
    members: DataFrame,
    data: DataFrame,
    prepare: Callable[[list[bytes]], list],
    related: Callable[[list, int, np.ndarray], np.ndarray],
) -> DataFrame:
    """Link the related members of each group, without listing all their pairs.

    ``members`` has group, id and size (bytes of the id's data), each id once per group; ``data``
    has id and data (binary), which are only fetched for groups of two or more. Larger groups are
    cut into blocks of bounded size, and every two blocks are compared in a task of their own, so a
    group may hold any share of the rows. Returns links (parent, child), parent being the smaller
    id, that connect exactly those members which chains of related pairs connect.
    """
    spark = members.sparkSession
    blocks = F.ceil(F.greatest(F.col("count") / BLOCK, F.col("size") / BLOCK_BYTES)).cast("int")
    sizes = (
        members.groupBy("group")
        .agg(F.count("id").alias("count"), F.sum("size").alias("size"))
        .where("count > 1")
        .select("group", blocks.alias("blocks"))
    )
    own = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        members.select("group", "id")
        .join(by_shuffle(sizes), "group")
        .join(by_shuffle(data), "id")
        .withColumn("own", own)
        .withColumn("other", other)
        .select(
            F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("part"),
            "id",
            "data",
        )
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def link(ids: np.ndarray, data: list[bytes]) -> pd.DataFrame:
        order = np.argsort(ids, kind="stable")
        label = local_components(prepare([data[i] for i in order]), related)
        ids = ids[order]
        child = np.flatnonzero(label != np.arange(len(ids)))
        return pd.DataFrame({"parent": ids[label[child]], "child": ids[child]})

    def link_parts(batches):
        ids: list = []
        data: list = []
        part = None
        found = []
        for batch in batches:
            parts = batch["part"].to_numpy()
            cuts = [*np.flatnonzero(np.diff(parts)) + 1, len(parts)]
            start = 0
            for end in cuts:
                if end > start:
                    if parts[start] != part:
                        if len(ids) > 1:
                            found.append(link(np.array(ids), data))
                        ids, data, part = [], [], parts[start]
                    ids += batch["id"].iloc[start:end].tolist()
                    data += batch["data"].iloc[start:end].tolist()
                start = end
            if found:
                yield pd.concat(found)
                found = []
        if len(ids) > 1:
            yield link(np.array(ids), data)

    return (
        dealt.repartition(tasks, "part")
        .sortWithinPartitions("part")
        .mapInPandas(link_parts, LINK_SCHEMA)
    )


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from every linked id: columns id and component.

    ``links`` has parent and child with parent < child. Each round gives every id its smallest
    parent, links that one with the id's other parents, and lets ids skip to their parent's
    parent, until all stand directly below the smallest id of their component. The links of one parent
    are spread over several tasks. Rounds are
    written to the shared scratch folder, so a lost executor doesn't undo them.
    """
    links = scratch.table(links.distinct())
    while True:
        by_child = links.withColumn("top", F.min("parent").over(Window.partitionBy("child")))
        tops = by_child.select("child", "top").distinct()
        flat = by_child.select(
            F.explode(
                F.array(
                    F.struct(F.col("top").alias("parent"), "child", F.lit(False).alias("moved")),
                    F.struct(F.col("top").alias("parent"), F.col("parent").alias("child"), F.lit(True).alias("moved")),
                )
            ).alias("link")
        ).select("link.*").where("parent < child")
        every_salt = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")
        above = tops.select(F.col("child").alias("parent"), F.col("top").alias("above"), every_salt)
        salt = F.pmod(F.xxhash64("child"), F.lit(SALTS)).cast("int")
        links = scratch.table(
            flat.withColumn("salt", salt)
            .join(by_shuffle(above), ["parent", "salt"], "left")
            .select(
                F.coalesce("above", "parent").alias("parent"),
                "child",
                (F.col("moved") | F.col("above").isNotNull()).alias("moved"),
            )
            .groupBy("parent", "child")
            .agg(F.max("moved").alias("moved"))
        )
        if links.where("moved").isEmpty():
            own = links.select(F.col("child").alias("id"), F.col("parent").alias("component"))
            roots = links.select(F.col("parent").alias("id"), F.col("parent").alias("component"))
            return own.unionByName(roots.distinct())
        links = links.select("parent", "child")
