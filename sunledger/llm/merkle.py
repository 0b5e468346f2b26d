"""Merkle manifest of a dataset: a root that commits to every row, and an inclusion proof per row.

A row's *leaf* is the SHA-256 of its fields, each encoded as ``-`` if null and otherwise as its
UTF-8 byte length, a colon and its value. The leaves of a group are sorted by id and hashed pairwise
until one *subroot* remains; a node without a sibling is hashed alone. The subroots, sorted by
group, produce the *root* in the same way. Digests are always hashed as lowercase hex strings.

Every ``stride``-th level is stored as node rows that reference their parent on the next stored
level and hold the siblings on the path to it. A recursive query follows those links from each leaf
to the root, appending the siblings to the proof and folding them into the hash of the input row.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.functions.sizing import fits_broadcast
from sunledger.llm.documents import doc_id, with_row_id
from sunledger.llm.ordering import with_prefix_sums
from sunledger.scratch import checkpoint

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
STRIDE = 6
MAX_STRIDE = 16
NODES_PER_BATCH = 10_000
LEAVES_PER_SALT = 32

# A node id packs its stored level into the high bits and its first leaf's rank into the low bits.
RANK_BITS = 48
NODE_SCHEMA = (
    "node long, parent long, n_leaves long, digest binary, siblings array<binary>, sides string, "
    "doc_id long"
)
LEFT, RIGHT = "L", "R"
# The columns of a node before it is linked to its parent, and the numeric columns of a new parent.
NODE_COLUMNS = ["node", "n_leaves", "digest", "doc_id"]
PARENT_NUMERIC_COLUMNS = ["tree", "width", "position", "node", "n_leaves"]

# Hashes a digest with the siblings of the node row ``step``, level by level.
FOLD_PROOF_SQL = f"""
    unhex(aggregate(
        transform(step.siblings, (sibling, level) -> named_struct(
            'text', lower(hex(sibling)), 'is_left', substr(step.sides, level + 1, 1) = '{LEFT}')),
        lower(hex(%s)),
        (own, other) -> sha2(if(other.is_left, other.text || own, own || other.text), 256)))"""

# Without LIMIT ALL, Spark would end the recursion at a million rows.
PROOF_PATH_SQL = f"""
    WITH RECURSIVE climb (doc_id, leaf, subroot, siblings, sides, folded, parent, salt) AS (
        SELECT doc_id, digest, if(is_subroot, digest, NULL), siblings, sides,
               {FOLD_PROOF_SQL % "step.presented"}, parent, salt
        FROM {{leaves}} AS step
        UNION ALL
        SELECT climb.doc_id, climb.leaf, if(step.is_subroot, step.digest, climb.subroot),
               climb.siblings || step.siblings, climb.sides || step.sides,
               {FOLD_PROOF_SQL % "climb.folded"}, step.parent, climb.salt
        FROM climb JOIN {{nodes}} AS step ON step.node = climb.parent AND step.salt = climb.salt
    )
    SELECT * FROM climb WHERE parent IS NULL LIMIT ALL"""


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return a row's 32-byte digest. Fields are length-prefixed, and null differs from empty."""

    def encode_field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(
            F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
        )

    return F.unhex(F.sha2(F.concat(*map(encode_field, fields)), 256)).alias("digest")


def as_hex(digest: Column | str) -> Column:
    return F.lower(F.hex(digest))


@dataclass(frozen=True)
class Manifest:
    """A Merkle manifest stored in ``folder``, with leaves hashed from the ``fields`` columns."""

    spark: SparkSession
    folder: str
    fields: Sequence[str] = FIELDS

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str,
        fields: Sequence[str] = FIELDS,
        group_by: str = "lang",
        stride: int = STRIDE,
    ) -> "Manifest":
        """Write the manifest of ``docs`` to ``folder``, which must not already contain one.

        Every row becomes a leaf, including duplicates. Null groups and null ids sort first, and
        rows that share an id are ordered by digest. An empty table has no root. ``stride`` does not
        affect digests or proofs, only how many levels each shuffle builds or traverses.
        """
        if not 1 <= stride <= MAX_STRIDE:
            raise ValueError(f"The stride must be 1 to {MAX_STRIDE} levels")
        group = F.struct(F.col(group_by).cast("string").alias("name")).alias("group")
        leaves = _rank_leaves(
            with_row_id(docs.select(group, doc_id(), leaf_digest(fields)))
        )

        builder = _TreeBuilder(f"{folder}/nodes", stride)
        subroots = builder.grow(leaves, are_subroots=False)
        roots = builder.grow(_combine_subroots(subroots), are_subroots=True)
        roots.select(as_hex("digest").alias("root")).write.parquet(f"{folder}/root")
        return cls(docs.sparkSession, folder, fields)

    @property
    def root(self) -> str | None:
        root_df = self.spark.read.schema("root string").parquet(f"{self.folder}/root")
        return root_df.agg(F.max("root")).first()[0]

    def nodes(self) -> DataFrame:
        """Read the node rows. Leaves have the lowest ids; the root's children have no parent."""
        schema = f"{NODE_SCHEMA}, is_subroot boolean, tier int"
        return self.spark.read.schema(schema).parquet(f"{self.folder}/nodes")

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each leaf's inclusion proof against the corresponding row of ``docs``.

        Returns the stored doc_id, leaf, subroot and root; the proof as ``siblings`` from the leaf
        up (empty where a node was hashed alone) and their ``sides``; the ``folded_root`` recomputed
        from the input row and the proof; and ``verified``, whether that matches the stored root.

        A leaf is matched to its original row if ``docs`` still contains it, otherwise to the
        changed row with the same id (the lowest digest if there are several). If neither exists,
        ``folded_root`` is null.
        """
        differences = self._differences(docs)
        unlisted = differences.filter("NOT is_stored")
        changed = unlisted.groupBy("id").agg(F.min("digest").alias("other"))
        overrides = differences.filter("is_stored").join(changed, "id", "left")
        overrides = checkpoint(
            overrides.select("digest", F.struct("other").alias("claim"))
        )
        leaves = attach(self._leaves(), overrides, ["digest"], "left", "node")
        proofs = _build_proof_paths(
            leaves.withColumn(
                "presented", F.expr("if(claim IS NULL, digest, claim.other)")
            ),
            self.nodes().filter((F.col("tier") > 0) & ~_is_leaf()),
        )
        root = F.lit(self.root).cast("string")
        return proofs.select(
            "doc_id",
            as_hex("leaf").alias("leaf"),
            as_hex("subroot").alias("subroot"),
            root.alias("root"),
            F.transform("siblings", lambda sibling: as_hex(sibling)).alias("siblings"),
            "sides",
            as_hex("folded").alias("folded_root"),
            as_hex("folded").eqNullSafe(root).alias("verified"),
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return (doc_id, leaf) for distinct rows added or changed since the manifest was built."""
        unlisted = self._differences(docs).filter("NOT is_stored")
        return unlisted.select("id.doc_id", as_hex("digest").alias("leaf"))

    def _leaves(self) -> DataFrame:
        return self.nodes().filter(_is_leaf())

    def _differences(self, docs: DataFrame) -> DataFrame:
        """Return (id, digest, is_stored) for rows in the manifest or in ``docs``, but not both."""
        null_safe_id = F.struct(doc_id()).alias("id")
        stored = self._leaves().select(
            null_safe_id, "digest", F.lit(True).alias("is_stored")
        )
        combined = stored.union(
            docs.select(null_safe_id, leaf_digest(self.fields), F.lit(False))
        )
        flags = F.min("is_stored").alias("is_stored"), F.max("is_stored").alias(
            "is_listed"
        )
        return checkpoint(
            combined.groupBy("id", "digest").agg(*flags).filter("is_stored = is_listed")
        )


def _is_leaf() -> Column:
    return F.col("node") < 1 << RANK_BITS


def _first_leaf_rank() -> Column:
    return F.col("node") % (1 << RANK_BITS)


def _build_proof_paths(leaves: DataFrame, inner_nodes: DataFrame) -> DataFrame:
    """Build each leaf's proof path with the recursive query.

    Paths converge on fewer nodes at each step, which skews the join. Unless the inner nodes can be
    broadcast, each is salted and replicated once per ``LEAVES_PER_SALT`` leaves below it, so the
    last step is distributed as evenly as the first.
    """
    if fits_broadcast(inner_nodes):
        leaves_per_salt = F.lit(1 << RANK_BITS)
        strategy = "broadcast"
    else:
        leaves_per_salt = F.lit(LEAVES_PER_SALT)
        strategy = "merge"
    first_salt = F.call_function("div", _first_leaf_rank(), leaves_per_salt)
    last_salt = F.call_function(
        "div", _first_leaf_rank() + F.col("n_leaves") - 1, leaves_per_salt
    )
    salted = inner_nodes.withColumn(
        "salt", F.explode(F.sequence(first_salt, last_salt))
    ).hint(strategy)
    return leaves.sparkSession.sql(
        PROOF_PATH_SQL, leaves=leaves.withColumn("salt", first_salt), nodes=salted
    )


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    """Assign each leaf a ``position`` among the ``width`` leaves of its ``tree``.

    A single range sort ranks all leaves, so a large group is distributed across many tasks.
    """
    with_ones = leaves.withColumn("one", F.lit(1))
    ranked = with_prefix_sums(
        with_ones, ["group", "doc_id", "digest", "row"], node="one"
    )
    trees = ranked.groupBy("group").agg(
        F.min("node").alias("tree"), F.count("*").alias("width")
    )
    joined = attach(ranked, checkpoint(trees), ["group"], spread_by="row")
    return joined.withColumns(
        {"position": F.expr("node - tree"), "n_leaves": F.expr("1L")}
    )


def _combine_subroots(subroots: DataFrame) -> DataFrame:
    with_ones = checkpoint(subroots.withColumn("one", F.lit(1)))
    tree_columns = {
        "tree": F.lit(0).cast("long"),
        "width": F.lit(with_ones.count()).cast("long"),
    }
    return with_prefix_sums(with_ones, ["tree"], position="one").withColumns(
        tree_columns
    )


class _TreeBuilder:
    """Builds trees bottom-up, ``stride`` levels at a time, and writes each tier of node rows."""

    def __init__(self, folder: str, stride: int):
        self._folder = folder
        self._stride = stride
        self._n_tiers = 0

    def grow(self, level: DataFrame, are_subroots: bool) -> DataFrame:
        """Write all non-root nodes from ``level`` up, and return the root of each tree."""
        roots, is_subroot_tier = [], are_subroots
        max_width = level.agg(F.max("width")).first()[0] or 0
        # Always write the first tier: a single subroot still needs a row to end its proof path.
        while max_width > 1 or not roots:
            is_root = (F.col("width") == 1) & F.lit(not is_subroot_tier)
            roots.append(level.filter(is_root))
            level = self._store_tier(
                level.filter(~is_root), are_subroots, is_subroot_tier
            )
            max_width = -(-max_width >> self._stride)
            is_subroot_tier = False
        return reduce(
            DataFrame.union,
            [df.select("tree", *NODE_COLUMNS) for df in (*roots, level)],
        )

    def _store_tier(
        self, level: DataFrame, in_top_tree: bool, are_subroots: bool
    ) -> DataFrame:
        """Link the nodes of ``level`` to their parents, write them and return the parents."""
        stride = self._stride
        path = f"{self._folder}/tier={self._n_tiers}"
        self._n_tiers += 1
        members = F.array_sort(F.collect_list(F.struct("position", *NODE_COLUMNS)))
        tiles = level.groupBy(
            "tree", "width", F.shiftright("position", stride).alias("tile")
        ).agg(
            (F.min(_first_leaf_rank()) + (self._n_tiers << RANK_BITS)).alias("parent"),
            F.sum("n_leaves").alias("n_leaves"),
            members.alias("members"),
        )

        def link_to_parents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tiles_per_batch = max(NODES_PER_BATCH >> stride, 1)
            for batch in batches:
                for offset in range(0, len(batch), tiles_per_batch):
                    yield _build_tile_nodes(
                        batch.slice(offset, tiles_per_batch), stride
                    )

        parent_schema = f"above struct<{': long, '.join(PARENT_NUMERIC_COLUMNS)}: long, digest: binary>"
        is_root_child = F.lit(in_top_tree) & F.col("is_last")
        (
            tiles.mapInArrow(
                link_to_parents, f"{NODE_SCHEMA}, is_last boolean, {parent_schema}"
            )
            .withColumn("parent", F.when(~is_root_child, F.col("parent")))
            .withColumn("is_subroot", F.lit(are_subroots))
            .drop("is_last")
            .write.parquet(path)
        )
        parents = (
            level.sparkSession.read.schema(parent_schema)
            .parquet(path)
            .filter("above IS NOT NULL")
        )
        return parents.select("above.*", F.lit(None).cast("long").alias("doc_id"))


def _build_tile_nodes(tiles: pa.RecordBatch, stride: int) -> pa.RecordBatch:
    """Build the node rows for ``tiles``. Each tile's first row holds its parent in ``above``."""
    members = tiles["members"].flatten()
    tile_indices = tiles["members"].value_parent_indices()
    digests = iter(members.field("digest").to_pylist())
    siblings, sides, parents = [], [], []
    for tile, size in zip(
        tiles.drop_columns("members").to_pylist(),
        tiles["members"].value_lengths().to_pylist(),
    ):
        height = min(stride, (tile["width"] - 1).bit_length())
        *levels, (root,) = _hash_levels([next(digests) for _ in range(size)], height)
        for position in range(size):
            siblings.append(
                [level[position >> i ^ 1] for i, level in enumerate(levels)]
            )
            sides.append(
                "".join(LEFT if position >> i & 1 else RIGHT for i in range(height))
            )
        width = -(-tile["width"] >> stride)
        parents.append(
            (tile["tree"], width, tile["tile"], tile["parent"], tile["n_leaves"], root)
        )
        parents += [None] * (size - 1)

    numeric_fields = [(name, pa.int64()) for name in PARENT_NUMERIC_COLUMNS]
    return pa.record_batch(
        {
            "node": members.field("node"),
            "parent": tiles["parent"].take(tile_indices),
            "n_leaves": members.field("n_leaves"),
            "digest": members.field("digest"),
            "siblings": pa.array(siblings, pa.list_(pa.binary())),
            "sides": pa.array(sides, pa.string()),
            "doc_id": members.field("doc_id"),
            "is_last": tiles["width"].take(tile_indices).to_numpy() <= 1 << stride,
            "above": pa.array(
                parents, pa.struct([*numeric_fields, ("digest", pa.binary())])
            ),
        }
    )


def _hash_levels(level: list[bytes], height: int) -> list[list[bytes]]:
    """Return ``level`` and ``height`` levels above it. An unpaired node gets an empty sibling."""
    levels = []
    for _ in range(height):
        levels.append(level + [b""] * (len(level) % 2))
        pairs = zip(levels[-1][::2], levels[-1][1::2])
        level = [
            sha256((left + right).hex().encode()).digest() for left, right in pairs
        ]
    return [*levels, level]
