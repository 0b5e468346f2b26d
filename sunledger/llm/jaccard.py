"""Exact Jaccard self-join on word shingles, using grouped prefix filtering.

Similar sets must share a prefix shingle. Sets with the same size and prefix pass or fail every
filter together (Bouros, Ge and Mamoulis, 2012), so they are collapsed into one *group*. Group pairs
go through the prefix, length and position filters, and only the remaining candidates are expanded
to their members and verified on the full text. Documents with identical sets form one *node*.

Finding connected components does not require comparing all pairs in a near-duplicate cluster. A
first pass links each member of a large bucket to a few central ones. The full join then skips only
pairs that are already connected, so components stay exact and cost is linear in cluster size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.joins import attach
from sunledger.llm.components import connected_components
from sunledger.llm.documents import document_key, with_row_id, replicate_documents, text
from sunledger.llm.shingles import (
    SimilarityConfig,
    hamming_lower_bound,
    overlaps,
    compute_prefix_signatures,
    sketch_hamming_distance,
)
from sunledger.scratch import checkpoint

LARGE_BUCKET_THRESHOLD = 8
BLOCK_ENTRIES = 256
MAX_BROADCAST_KEYS = 1_000_000


class JaccardJoin:
    """Jaccard similarity self-join of ``docs``. Null and duplicate ids get no special handling."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._docs = docs
        self._similarity = similarity
        signatures = compute_prefix_signatures(docs, similarity).withColumn(
            "group", F.xxhash64("size", "prefix")
        )
        self._rows = with_row_id(signatures)
        min_key = F.min(F.struct(F.isnull("key.doc_id").alias("no_id"), "key")).alias(
            "first"
        )
        nodes = self._rows.filter("size > 0").groupBy("set_id", "group")
        nodes = nodes.agg(F.min("row").alias("node"), min_key, F.count("*").alias("n"))
        self._nodes = checkpoint(nodes)
        self._postings = checkpoint(self._shared_postings())

    def components(self, count_links: bool = False) -> DataFrame:
        """Return one row per document: doc_id, n_shingles, component_id and optionally n_links.

        ``component_id`` is the smallest id in the component, and null only if all its ids are null.
        A text without words is a singleton component. ``n_links`` counts the other rows similar to
        this one; like ``links``, it requires verifying every similar pair of distinct sets.
        """
        links = self._all_links() if count_links else self._spanning_links()
        nodes = self._labelled(links)
        component_ids = nodes.groupBy("label").agg(
            F.min("first.key.doc_id").alias("component_id")
        )
        nodes = attach(nodes, component_ids, ["label"], spread_by="node")
        columns = [F.coalesce("component_id", "key.doc_id").alias("component_id")]
        if count_links:
            nodes = nodes.join(self._partner_rows(links), "node", "left")
            n_links = F.zeroifnull(F.col("n") - 1) + F.zeroifnull("partners")
            columns.append(n_links.alias("n_links"))
        rows = attach(self._rows, nodes.drop("group"), ["set_id"], "left", "row")
        return rows.select("key.doc_id", F.col("size").alias("n_shingles"), *columns)

    def links(self) -> DataFrame:
        """Return (id_a, id_b, similarity) for all similar pairs of distinct sets.

        Each set is identified by its smallest document id.
        """
        links = self._all_links()
        for endpoint, other in ("ab", "ba"):
            ids = self._nodes.select("node", "first.key.doc_id").toDF(
                endpoint, f"id_{endpoint}"
            )
            links = attach(links, ids, [endpoint], spread_by=other)
        return links.select("id_a", "id_b", "similarity")

    def representatives(self) -> DataFrame:
        """Return the row with the smallest id in each component, with all its columns."""
        nodes = self._labelled(self._spanning_links())
        min_keys = nodes.groupBy("label").agg(F.min("first").alias("first"))
        keys = min_keys.select("first.key").union(
            self._rows.filter("size = 0").select("key")
        )
        return replicate_documents(
            self._docs, document_key(), keys.withColumn("copies", F.lit(1))
        )

    def _all_links(self) -> DataFrame:
        return self._verified(
            self._candidates(self._nodes.withColumn("label", F.col("node")))
        )

    def _spanning_links(self) -> DataFrame:
        """Return a reduced set of links with the same connected components as the full graph."""
        nodes = self._labelled(self._verified(self._likely_pairs()))
        known_links = (
            nodes.filter("node != label").select("node", "label").toDF("a", "b")
        )
        return known_links.union(
            self._verified(self._candidates(nodes)).select("a", "b")
        )

    def _labelled(self, links: DataFrame) -> DataFrame:
        nodes = self._nodes.join(connected_components(links), "node", "left")
        return checkpoint(nodes.withColumn("label", F.coalesce("component", "node")))

    def _shared_postings(self) -> DataFrame:
        """Return (shingle, position, size, group, weight) for shingles a similar set may share.

        ``weight`` is the group's document count if it has several distinct sets, otherwise 1.
        """
        has_single_set = F.min("set_id") == F.max("set_id")
        groups = (
            self._rows.filter("size > 0")
            .groupBy("group", "size", "n_rare", "prefix")
            .agg(F.when(has_single_set, 1).otherwise(F.count("*")).alias("weight"))
        )
        postings = groups.select(
            "*", F.posexplode("prefix").alias("position", "shingle")
        )
        # Rare shingles have small buckets. Common ones are salted to avoid skew, and always kept.
        salt = F.when(F.col("position") >= F.col("n_rare"), F.col("group"))
        size_window = Window.partitionBy("shingle", "salt").orderBy("size")
        preceding = size_window.rowsBetween(Window.unboundedPreceding, -1)
        return (
            postings.withColumn("salt", salt)
            .repartition("shingle", "salt")
            .withColumn(
                "reach", self._similarity.reach(F.col("size"), F.col("position"))
            )
            .withColumn("fits_below", F.max("reach").over(preceding) >= F.col("size"))
            .withColumn(
                "fits_above", F.lead("size").over(size_window) <= F.col("reach")
            )
            .filter("fits_below OR fits_above OR weight > 1 OR salt IS NOT NULL")
            .select("shingle", "position", "size", "group", "weight")
        )

    def _likely_pairs(self) -> DataFrame:
        """Pair each node in a large bucket with up to three pivots that are likely to be similar.

        The earlier a shared shingle appears in a prefix, the fewer unique shingles the set has and
        the more central it is. The pivots are the most central sets of the same size, of the next
        smaller size, and of any size.
        """
        entry = F.struct("position", "group", "size")
        bucket_window = Window.partitionBy("shingle")
        pivots = (
            self._postings.groupBy("shingle", "size")
            .agg(F.min(entry).alias("same"), F.sum("weight").alias("weight"))
            .withColumn("smaller", F.lag("same").over(bucket_window.orderBy("size")))
            .withColumn("any", F.min("same").over(bucket_window))
            .withColumn("weight", F.sum("weight").over(bucket_window))
            .filter(F.col("weight") >= LARGE_BUCKET_THRESHOLD)
        )
        best_pivots = [
            F.min(F.when(self._may_match(entry, F.col(pivot)), F.col(pivot)))["group"]
            for pivot in ("same", "smaller", "any")
        ]
        pairs = (
            attach(
                self._postings,
                pivots.drop("weight"),
                ["shingle", "size"],
                spread_by="group",
            )
            .groupBy("group")
            .agg(F.explode(F.array_distinct(F.array(*best_pivots))).alias("partner"))
        )
        min_nodes = self._nodes.groupBy("group").agg(F.min("node")).toDF("partner", "b")
        pairs = attach(
            checkpoint(pairs.dropna()), min_nodes, ["partner"], spread_by="group"
        )
        members = self._nodes.select("group", F.col("node").alias("a"))
        return attach(members, pairs, ["group"], spread_by="a")

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return all pairs of nodes with different labels whose groups pass the filters.

        A *cell* is the subset of a group that shares one label. Each bucket is split into blocks,
        and only cells outside its most frequent label probe every block, so that label is never
        compared with itself. In buckets with many probes, such as those of templated pages,
        sketches prune pairs during the join.
        """
        cells = nodes.select("group", "label").distinct()
        entries = checkpoint(self._postings.join(cells, "group").drop("weight"))
        n_blocks = F.ceil(F.sum("count") / BLOCK_ENTRIES).alias("blocks")
        main_label = F.max(F.struct("count", "label"))["label"].alias("main")
        buckets = entries.groupBy("shingle", "label").count().groupBy("shingle")
        n_probes = (F.sum("count") - F.max("count")).alias("n_visitors")
        buckets = buckets.agg(main_label, n_blocks, n_probes).filter("n_visitors > 0")
        entries = checkpoint(attach(entries, buckets, ["shingle"], spread_by="group"))
        entries = self._with_sketches(
            entries, nodes, F.col("n_visitors") >= LARGE_BUCKET_THRESHOLD
        )

        entry = F.struct("position", "size", "group", "label", "sketch")
        assigned_block = F.pmod(F.xxhash64("group", "label"), "blocks").alias("block")
        all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
        probes = entries.filter("label != main").select(
            "shingle", entry.alias("x"), all_blocks
        )
        indexed = entries.select("shingle", "main", entry.alias("y"), assigned_block)
        distance = sketch_hamming_distance(F.col("x.sketch"), F.col("y.sketch"))
        # A small input can produce many pairs, so partitions must not be coalesced by input size.
        n_tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        probes, indexed = (
            df.repartition(n_tasks, "shingle", "block") for df in (probes, indexed)
        )
        pairs = (
            probes.join(indexed, ["shingle", "block"])
            .filter("y.label = main OR x.label < y.label")
            .filter(self._may_match(F.col("x"), F.col("y")))
            .filter(self._similarity.allows(distance, F.col("x.size"), F.col("y.size")))
            .select(
                *(
                    F.struct(f"{side}.group", f"{side}.label").alias(side)
                    for side in "xy"
                )
            )
            .distinct()
        )
        members = nodes.select(F.struct("group", "label"), "node")
        pairs = attach(members.toDF("x", "a"), pairs, ["x"], spread_by="a")
        return attach(members.toDF("y", "b"), pairs, ["y"], spread_by="b")

    def _with_sketches(
        self, entries: DataFrame, nodes: DataFrame, condition: Column
    ) -> DataFrame:
        """Add ``sketch`` to entries of single-node cells that match ``condition``, else null."""
        cell_keys = ["group", "label"]
        cells = nodes.groupBy(*cell_keys).agg(
            F.min("node").alias("row"), F.count("*").alias("n")
        )
        cells = cells.filter("n = 1").join(
            entries.filter(condition), cell_keys, "left_semi"
        )
        sketches = cells.join(self._rows.select("row", "sketch"), "row").select(
            *cell_keys, "sketch"
        )
        enriched = entries.filter(condition).join(
            checkpoint(sketches), cell_keys, "left"
        )
        return enriched.unionByName(
            entries.filter(~condition), allowMissingColumns=True
        )

    def _may_match(self, x: Column, y: Column) -> Column:
        """Check whether two postings of the same shingle pass the length and position filters."""
        max_size_x, max_size_y = (
            self._similarity.reach(p["size"], p["position"]) for p in (x, y)
        )
        return (y["size"] <= max_size_x) & (x["size"] <= max_size_y)

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (a, b) whose texts are similar, with their ``similarity``.

        Bitmaps, about 5% of the size of the texts, prune nearly all dissimilar pairs first.
        """
        pairs = (
            pairs.filter("a != b")
            .select(F.least("a", "b"), F.greatest("a", "b"))
            .toDF("a", "b")
        )
        bitmaps = self._rows.select("row", F.struct("size", "bitmap")).toDF(
            "node", "sets"
        )
        bitmap_pairs = _join_endpoint_attributes(
            _explode_endpoints(pairs.distinct()), bitmaps
        )
        x = bitmap_pairs["sets"][0]
        y = bitmap_pairs["sets"][1]
        min_distance = hamming_lower_bound(x["bitmap"], y["bitmap"])
        endpoints = _explode_endpoints(
            bitmap_pairs.filter(
                self._similarity.allows(min_distance, x["size"], y["size"])
            )
        )

        pair_overlaps = overlaps(
            _join_endpoint_attributes(endpoints, self._texts(endpoints)),
            self._similarity,
        )
        is_similar = self._similarity.reached(
            *map(F.col, ["overlap", "size_a", "size_b"])
        )
        similarity = F.expr("overlap / (size_a + size_b - overlap)").alias("similarity")
        return checkpoint(pair_overlaps.filter(is_similar).select("a", "b", similarity))

    def _texts(self, endpoints: DataFrame) -> DataFrame:
        """Return (node, text) for the nodes in ``endpoints``.

        Small key sets are broadcast to avoid shuffling the other texts.
        """
        node_keys = self._nodes.join(endpoints.select("node").distinct(), "node")
        node_keys = checkpoint(node_keys.select("node", "first.key"))
        if node_keys.count() <= MAX_BROADCAST_KEYS:
            node_keys = F.broadcast(node_keys)
        texts = self._docs.select(document_key(), text()).join(node_keys, "key")
        return texts.select("node", "text").dropDuplicates(["node"])

    def _partner_rows(self, links: DataFrame) -> DataFrame:
        """Return (node, partners): the total number of documents in each node's adjacent nodes."""
        adjacency = links.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        doc_counts = self._nodes.select(F.col("node").alias("other"), "n")
        joined = attach(adjacency, doc_counts, ["other"], spread_by="node")
        return joined.groupBy("node").agg(F.sum("n").alias("partners"))


def _explode_endpoints(pairs: DataFrame) -> DataFrame:
    return with_row_id(
        pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node"))
    )


def _join_endpoint_attributes(endpoints: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per pair, with each ``nodes`` column as an array of both endpoints' values."""
    aggregations = [
        F.collect_list(name).alias(name) for name in nodes.drop("node").columns
    ]
    joined = attach(endpoints, nodes, ["node"], spread_by="row")
    return joined.repartition("a", "b").groupBy("a", "b").agg(*aggregations)
