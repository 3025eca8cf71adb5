"""The trie of conversation prefixes, with totals of every subtree: where shared openings could be stored or computed once.

A node is a distinct sequence of first turns (role and text). It is named by its smallest member, the smallest id of the
conversations starting with it, and its depth: a conversation that names a node also names all its own deeper ones, so two
numbers identify a node. Prefixes are recognised by two 64-bit hashes, each the exclusive-or of hashes of position and turn.

Subtree totals are rolled up in bands of a fixed height. A node adds its values to its ancestors within its band only. The
bands' top nodes form a trie of their own, a band's height less deep; it is rolled up in the same way, and the completed
totals then enter the band above at the turn they branch off from. So a node reaches at most one band's ancestors, and
the number of rounds grows with the logarithm of the longest conversation.

Defined results: turns are ordered by number, null first; turns that share a number are ordered by a hash of role and text. A
null role or text is empty. Turns without a conversation id belong to none and are left out. A conversation's turns are put in
order in one task, as rows of a few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docshift.llm.common import join_groups, keep_table

#: Levels of a band.
BAND = 32
#: Conversation ids whose text is joined at once before hashing, as a power of two.
JOINED_BITS = 8
TOTALS = ["n_leaves", "saved_tokens"]


def prefix_steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """conv_id, depth (0: no turn yet), prefix (two hashes), words of the turn and whether the conversation ends there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.lit(1).alias("started"),
        F.col("turn").alias("turn"),
        F.xxhash64(role, text).alias("said"),
        F.xxhash64(F.lit(1), role, text).alias("said_2"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).cast("long").alias("words"),
    )
    zero = F.lit(0).cast("long")
    starts = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    starts = starts.select(
        "conv_id", F.lit(0), F.lit(None).cast(turns.schema["turn"].dataType), zero, zero, zero
    ).toDF(*rows.columns)
    order = Window.partitionBy("conv_id").orderBy("started", F.asc_nulls_first("turn"), "said", "said_2")
    return (
        rows.union(starts)
        .withColumn("depth", (F.row_number().over(order) - 1).cast("long"))
        .select(
            "conv_id",
            "depth",
            F.bit_xor(F.xxhash64("depth", "said")).over(order).alias("prefix"),
            F.bit_xor(F.xxhash64("depth", "said_2")).over(order).alias("prefix_2"),
            "words",
            F.lead("depth").over(order).isNull().alias("ends"),
        )
    )


def roll_up(steps: DataFrame, deepest: int, band: int = BAND) -> DataFrame:
    """Subtree totals of every node that has any, as conv_id, depth and ``TOTALS``.

    ``steps`` holds, for every conversation and depth, the node's name (``owner``, with the depth) and the node's own values,
    which count only in the row of the conversation that names it.
    """
    level = F.floor(F.col("depth") / band)
    within = Window.partitionBy("conv_id", "level").orderBy("depth")
    own = F.col("owner") == F.col("conv_id")
    values = {t: F.when(own, F.col(t)).otherwise(0) for t in TOTALS}
    steps = steps.withColumn("level", level).withColumn("above", F.collect_list("owner").over(within)).withColumns(values)
    if deepest >= band:
        sums = [F.sum(t).alias(t) for t in TOTALS]
        tops = steps.where(own).groupBy(F.col("above")[0].alias("conv_id"), F.col("level").alias("depth")).agg(*sums)
        between = steps.where(F.col("depth") % band == 0).select("conv_id", F.col("level").alias("depth"), "owner")
        between = keep_table(between.join(tops, ["conv_id", "depth"], "left").fillna(0, TOTALS), "band-tops")
        below = roll_up(between, deepest // band, band).where("depth > 0")
        entering = below.select("conv_id", (F.col("depth") * band - 1).alias("depth"), *[F.col(t).alias(f"{t}_below") for t in TOTALS])
        steps = steps.join(entering, ["conv_id", "depth"], "left").withColumns(
            {t: F.col(t) + F.coalesce(f"{t}_below", F.lit(0)) for t in TOTALS}
        )
    reached = steps.where(" or ".join(f"{t} > 0" for t in TOTALS)).select("level", *TOTALS, F.posexplode("above").alias("at", "node"))
    return keep_table(
        reached.groupBy(F.col("node").alias("conv_id"), (F.col("level") * band + F.col("at")).alias("depth")).agg(
            *[F.sum(t).alias(t) for t in TOTALS]
        ),
        "subtree-totals",
    )


def hash_joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's id texts, which arrive node by node and in order."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, depth, ids in zip(batch["owner"], batch["depth"], batch["ids"], strict=True):
            if node == (conv_id, depth):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (conv_id, depth), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["conv_id", "depth", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["conv_id", "depth", "ends_sha256"])


def hash_ends(steps: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, rising and joined by commas.

    Ids are joined in parallel by ranges of ids; one task per node then only reads the joined text in order.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    joined = steps.where("ends").groupBy("owner", "depth", F.shiftright("conv_id", JOINED_BITS).alias("range")).agg(
        F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids")
    )
    ordered = joined.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "range")
    return ordered.select("owner", "depth", "ids").mapInPandas(hash_joined, "conv_id long, depth long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text), from the root without turns.

    ``conversations`` lists all ids (column ``conv_id``), if some may have no turns. Columns: conv_id (smallest member), depth,
    parent_conv_id (null at the root), n_convs (members), n_children, n_leaves (nodes without children in the subtree),
    saved_tokens (words that the subtree would not repeat if each node's last turn were held once) and ends_sha256 (of the ids
    of the conversations that end here, rising and joined by commas).
    """
    steps = keep_table(prefix_steps(turns, turns if conversations is None else conversations), "prefixes")
    prefix = ["depth", "prefix", "prefix_2"]
    nodes = keep_table(
        steps.groupBy(*prefix).agg(
            F.min("conv_id").alias("owner"),
            F.count("*").alias("n_convs"),
            (F.count_if("ends") == F.count("*")).cast("long").alias("n_leaves"),
            ((F.count("*") - 1) * F.max("words")).alias("saved_tokens"),
        ),
        "prefix-nodes",
    )
    path = Window.partitionBy("conv_id").orderBy("depth")
    named = join_groups(steps.select("conv_id", "ends", *prefix), nodes, prefix, "n_convs").drop("prefix", "prefix_2")
    named = keep_table(named.withColumn("parent_conv_id", F.lag("owner").over(path)), "named-prefixes")
    deepest = named.agg(F.max("depth")).first()[0] or 0
    totals = roll_up(named.select("conv_id", "depth", "owner", *TOTALS), deepest, band)
    own = named.where("owner = conv_id").select("conv_id", "depth", "parent_conv_id", "n_convs")
    children = own.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children")
    )
    node = ["conv_id", "depth"]
    found = own.join(children, node, "left").join(totals, node, "left").join(hash_ends(named), node, "left")
    return found.select(
        *node,
        "parent_conv_id",
        "n_convs",
        *[count_or_zero(c) for c in ("n_children", *TOTALS)],
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )


def count_or_zero(name: str) -> Column:
    return F.coalesce(name, F.lit(0).cast("long")).alias(name)
