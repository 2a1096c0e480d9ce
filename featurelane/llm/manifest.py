"""Merkle manifest of a table: one digest vouches for every row.

Rows are leaves. Within a group they are ordered by key, and each two neighbours are hashed
together, level by level, until one digest is left; the groups' digests then grow into the
root in the same way. The tree is stored as node rows that name their parent, and so a
recursive query can climb from any row to the root, folding in the siblings it passes. One
row climbs ten levels, so that few steps lead from a leaf to the root of any table, and few
rows lie above the leaves; as long as they are few, climbing moves no row between tasks.

Digests are SHA-256 as lower-case hex text, inputs concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.operators.ordered import running_total

LEVELS = 10                 # levels that a node row climbs
SPAN = 1 << LEVELS          # nodes below one parent row
BROADCAST_NODES = 50_000    # node rows above the leaves, about 1 KB each, that are copied to every executor
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def row_digest(*fields: Column | str) -> Column:
    """Digest of a row: each field's length in bytes, a colon and its text; ``-`` for a null."""
    def marked(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))
    return F.sha2(F.concat(*[marked(field) for field in fields]), 256)


def _parents(hashes: Column) -> Column:
    """The next level above an array of digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(hashes) - 1) / 2).cast("int")), lambda i: F.sha2(
        F.concat(F.get(hashes, 2 * i), F.coalesce(F.get(hashes, 2 * i + 1), F.lit(""))), 256))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Each node with its parent ``LEVELS`` up and the siblings on the way there.

    ``nodes`` has tree, size (nodes of the tree on this level), place (from 0), hash and any
    other columns. Where a level has one node left, the way ends early. A node without
    a sibling is hashed alone, so its way holds an empty text there.
    """
    members = F.sort_array(F.collect_list(F.struct("place", *[c for c in nodes.columns if c not in ("tree", "size", "place")])))
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / SPAN).alias("parent")).agg(members.alias("members"))
    blocks = blocks.withColumn("level_0", F.col("members.hash"))
    for level in range(LEVELS):
        below = F.col(f"level_{level}")
        blocks = blocks.withColumn(f"level_{level + 1}", F.when(F.col("size") > 1 << level, _parents(below)).otherwise(below))

    def way(place: Column) -> Column:
        steps = []
        for level in range(LEVELS):
            own = F.floor(place / (1 << level)).cast("int")
            right = own % 2 == 1
            sibling = F.get(F.col(f"level_{level}"), F.when(right, own - 1).otherwise(own + 1))
            steps.append(F.when(F.col("size") > 1 << level, F.struct(right.alias("after"), F.coalesce(sibling, F.lit("")).alias("hash"))))
        return F.filter(F.array(*steps), lambda step: step.isNotNull())

    return blocks.select(
        "tree", "size", "parent", F.get(f"level_{LEVELS}", F.lit(0)).alias("parent_hash"),
        F.explode(F.transform("members", lambda row, i: F.struct(row.alias("row"), way(i).alias("way")))).alias("member")
    ).select("tree", "size", "parent", "parent_hash", "member.row.*", "member.way")


def _rows_of(folder: str, level: int) -> str:
    return f"{folder}/nodes/level={level}" if level else f"{folder}/leaves"


def _grow(spark: SparkSession, nodes: DataFrame, folder: str, level: int) -> tuple[DataFrame, int]:
    """Write the node rows of all trees from ``level`` up. Returns the trees' roots and the level after the last."""
    roots = []
    while True:
        _with_parents(nodes).write.parquet(_rows_of(folder, level))
        above = (spark.read.parquet(_rows_of(folder, level)).where(F.col("place") % SPAN == 0)
                 .select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("parent").alias("place"), F.col("parent_hash").alias("hash")))
        level += 1
        roots.append(above.where("size = 1").select("tree", "hash", F.lit(level).alias("level")))
        nodes = above.where("size > 1")
        if nodes.isEmpty():
            break
    found = roots[0]
    for more in roots[1:]:
        found = found.union(more)
    return found, level


def write_manifest(rows: DataFrame, folder: str, group: str = "lang", key: str = "doc_id") -> None:
    """Store the tree over ``rows``, which have a digest ``leaf``, as node rows in a new ``folder``.

    Leaves of a group are ordered by ``key``, rows of one key by digest; nulls come first. All
    columns of ``rows`` stay with the leaves, in a struct ``row``. A table without rows
    gives a manifest without rows.
    """
    spark = rows.sparkSession
    kept = rows.select(F.struct("*").alias("row"), F.col(group).cast("string").alias("group"), F.col(key).alias("key"),
                       F.col("leaf").alias("hash"), F.lit(1).alias("one"))
    placed = running_total(kept, "group", ["key", "hash"], "one", "at")
    groups = placed.groupBy("group").agg(F.min("at").alias("tree"), F.count("*").alias("size"))
    leaves = (placed.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
              .select("tree", "size", (F.col("at") - F.col("tree")).alias("place"), "hash", "row"))
    roots, top = _grow(spark, leaves, folder, 0)
    # Trees are numbered by their first leaf, and so stand in the order of their groups.
    ranked = running_total(roots.withColumn("one", F.lit(1)), "tree", [], "one", "at")
    ranked.write.parquet(f"{folder}/groups")
    ranked = spark.read.parquet(f"{folder}/groups")
    subroots = ranked.select(F.lit(0).cast("long").alias("tree"), F.lit(ranked.count()).cast("long").alias("size"),
                             (F.col("at") - 1).alias("place"), "hash")
    _grow(spark, subroots, folder, top + 1)


CLIMB = """
WITH RECURSIVE climb AS (
    SELECT row, 1 AS level, tree, parent AS place, parent_hash AS hash, CAST(NULL AS STRING) AS subroot,
           unhex(array_join(way.hash, '')) AS siblings,
           reduce(way, found, (h, step) -> sha2(if(step.after, concat(step.hash, h), concat(h, step.hash)), 256)) AS folded
    FROM {leaves}
    UNION ALL
    SELECT c.row, n.parent_level, n.parent_tree, n.parent, n.parent_hash, coalesce(c.subroot, n.subroot),
           concat(c.siblings, unhex(array_join(n.way.hash, ''))),
           reduce(n.way, c.folded, (h, step) -> sha2(if(step.after, concat(step.hash, h), concat(h, step.hash)), 256))
    FROM climb c JOIN {nodes} n ON c.level = n.level AND c.tree = n.tree AND c.place = n.place
)
SELECT row.*, subroot, hash AS root, sha2(lower(hex(siblings)), 256) AS proof_sha256, folded AS folded_root, folded = hash AS verified
FROM (SELECT * FROM climb LIMIT ALL) WHERE level = {last}
"""


def climb_manifest(spark: SparkSession, folder: str, found: str = "leaf") -> DataFrame:
    """Check every row of a stored manifest against its root.

    ``found`` names the column that holds a row's digest as it is now. Returns the rows with
    subroot (digest of the group), root, proof_sha256 (digest of all siblings from
    the leaf up), folded_root (the root as it follows from ``found``) and verified (whether
    that is the root).
    """
    nodes = spark.read.parquet(f"{folder}/nodes")
    groups = spark.read.parquet(f"{folder}/groups")
    top, last = nodes.where("tree = 0").agg(F.min("level"), F.max("level")).first()
    way = F.array().cast(nodes.schema["way"].dataType)
    inner = nodes.select(
        "level", "tree", "place", (F.col("level") + 1).alias("parent_level"), F.col("tree").alias("parent_tree"), "parent", "parent_hash",
        "way", F.lit(None).cast("string").alias("subroot"))
    joints = groups.select(
        "level", "tree", F.lit(0).cast("long").alias("place"), F.lit(top).cast("int").alias("parent_level"), F.lit(0).cast("long").alias("parent_tree"),
        (F.col("at") - 1).alias("parent"), F.col("hash").alias("parent_hash"), way.alias("way"), F.col("hash").alias("subroot"))
    above = inner.unionByName(joints)
    if above.count() <= BROADCAST_NODES:
        above = F.broadcast(above)
    leaves = spark.read.parquet(f"{folder}/leaves").withColumn("found", F.col(f"row.{found}"))
    return spark.sql(CLIMB, leaves=leaves, nodes=above, last=(last or 0) + 1)
