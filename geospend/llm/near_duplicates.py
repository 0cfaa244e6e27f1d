"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk, FOCS 2006).

Each text gets a few dozen half keys, and every pair of them is the key of one hash table. Texts
that share a bucket are candidates, and every match is verified on the full shingle sets.

A bucket can hold a third of the corpus, so its pairs are never enumerated. Each bucket has a
central member, its pivot, and buckets with the same pivot, which largely overlap, are merged into
a *pivot group*. Comparing every text with one pivot connects most of a cluster. After that, only
pairs from different clusters can change the result. Groups are searched for those pairs in tiles
of bounded size, nearest first, until no unchecked candidates remain, so no match among the
candidates is lost.

Pages that share a template can inflate a group without matching, which would make that search
quadratic. Such groups are first split by an exact prefix filter on each text's rarest shingles.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    row_number,
    sha2,
    unhex,
)

from geospend.frames import broadcast_if_small, force_sort_merge_join, with_group_totals
from geospend.llm.batches import (
    Batches,
    split_batches,
    limit_arrow_batch_size,
    rebatch_by_group,
)
from geospend.llm.documents import filter_documents, select_keyed_texts
from geospend.llm.minhash import SimilarityConfig
from geospend.operators.graphs import connected_components
from geospend.workspace import materialize, release, pickle_module_by_value, store

pickle_module_by_value(__name__)

TILE_SIZE = 1000
PAIRS_PER_SALT = 500

# Spark's row IDs fit in this many bits, for up to 16 million partitions.
_NODE_BITS = 57
_FIRST_TRIES, _MORE_TRIES = 8, 16


def find_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest ID in the connected component, and that row is kept. Null or
    blank texts never match. Texts are never truncated. Null IDs sort last, and exactly one of a
    set of duplicate rows is kept. Empty input returns no rows, and other columns are ignored.
    ``tile_size`` affects only task size. A very long text needs about fifteen times its size in
    task memory.
    """
    clusters = _cluster_documents(docs, config, tile_size)
    return clusters.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all columns unchanged."""
    keep_flags = _cluster_documents(docs, config, TILE_SIZE).select("key", "kept")
    return filter_documents(docs, materialize(keep_flags))


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, tile_size: int
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    sketches = _compute_sketches(docs, config)
    nodes = sketches.filter("node = row_id AND n_shingles > 0")
    members = store(_build_pivot_groups(nodes), "circles")
    candidates = store(
        nodes.join(members.select("node").distinct(), "node"), "candidates"
    )
    candidate_keys = broadcast_if_small(candidates.select("key", "node"))
    texts = select_keyed_texts(docs).join(candidate_keys, "key").select("node", "text")
    texts = store(texts.distinct(), "candidate-texts")

    edges = _verify_pairs(_pivot_pairs(members), texts, config)
    components = store(connected_components(edges), "components")
    unresolved = _refine_oversized_groups(members, components, texts, config, tile_size)
    pending = candidates.select("node")
    top_k = _FIRST_TRIES
    while not unresolved.isEmpty():
        tiles = _build_comparison_tiles(unresolved, pending, tile_size)
        pairs = store(
            _find_closest_pairs(tiles, candidates, config, top_k), "closest-pairs"
        )
        new_edges = _verify_pairs(pairs, texts, config)
        if not new_edges.isEmpty():
            edges = edges.union(new_edges)
            components = store(connected_components(edges), "components")
        pending = (
            pairs.groupBy(col("a").alias("node")).count().filter(col("count") == top_k)
        )
        pending = store(pending.select("node"), "unfinished")
        top_k = top_k * _MORE_TRIES
        if pending.isEmpty():
            break
        unresolved = _find_unresolved_groups(unresolved, components)
    release(texts, candidates)

    labelled = sketches.join(broadcast_if_small(components), "node", "left").select(
        "key", "row_id", "n_shingles", coalesce("component", "node").alias("component")
    )
    first_row_agg = ("min", "struct(key.doc_id IS NULL, key.doc_id, row_id)")
    return with_group_totals(
        labelled, ["component"], salt_by="row_id", first=first_row_agg
    ).selectExpr("*", "first.doc_id AS component_id", "first.row_id = row_id AS kept")


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's sketch, ``row_id`` and ``node`` (the lowest row ID with the same text)."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            result = batch.drop_columns("text")
            for name, column in config.sketch(batch["text"]).items():
                result = result.append_column(name, column)
            yield result

    texts = select_keyed_texts(docs).withColumn("digest", unhex(sha2("text", 256)))
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, digest binary, n_shingles long, halves array<long>, parity binary"
    sketches = texts.mapInArrow(sketch_batches, schema)
    sketches = store(
        sketches.withColumn("row_id", monotonically_increasing_id()), "sketches"
    )
    with_first_id = with_group_totals(
        sketches, ["digest"], salt_by="row_id", first=("min", "row_id")
    )
    node = expr("if(n_shingles > 0, first, row_id) AS node")
    return store(
        with_first_id.select("key", "row_id", node, "n_shingles", "halves", "parity"),
        "nodes",
    )


def _build_pivot_groups(nodes: DataFrame) -> DataFrame:
    """Pair each ``pivot`` with every ``node`` in its buckets and count their shared ``buckets``.

    A half key unique to one text cannot be part of a shared table key. For most texts, nearly all
    half keys are unique, so dropping those first eliminates nearly all table rows. It also gives a
    measure of centrality: the pivot is the member with the fewest unique half keys.
    """
    half_keys = nodes.select("node", posexplode("halves").alias("place", "half"))
    key_counts = half_keys.groupBy("place", "half").agg(
        expr("min(node) node"), expr("count(*) n")
    )
    unique_masks = (
        key_counts.filter("n = 1")
        .groupBy("node")
        .agg(expr("bit_or(shiftleft(1L, place)) AS own"))
    )
    shared_keys = nodes.join(
        force_sort_merge_join(unique_masks), "node", "left"
    ).selectExpr(
        f"shiftleft(bigint(bit_count(coalesce(own, 0))), {_NODE_BITS}) + node AS rank",
        "filter(halves, (half, place) -> getbit(coalesce(own, 0), place) = 0) AS halves",
    )
    entries = (
        shared_keys.select("*", posexplode_outer("halves").alias("place", "second"))
        .selectExpr("rank", "second", "explode(slice(halves, 1, place)) AS first")
        .selectExpr("xxhash64(first, second) AS bucket", "rank", "true AS core")
    )
    return _merge_buckets_by_pivot(entries)


def _merge_buckets_by_pivot(entries: DataFrame) -> DataFrame:
    """Merge buckets by their lowest-``rank`` member. Every match involves a ``core`` member."""
    buckets = entries.groupBy("bucket").agg(
        F.min("rank").alias("pivot"),
        count("*").alias("size"),
        expr("bit_xor(xxhash64(rank, core)) AS members"),
        F.max("core").alias("has_core"),
    )
    deduped = buckets.filter("size > 1 AND has_core").groupBy(
        "pivot", "size", "members"
    )
    deduped = deduped.agg(F.min("bucket").alias("bucket"), count("*").alias("alike"))
    bucket_pivots = materialize(deduped.select("bucket", "pivot", "alike"))
    node_mask = (1 << _NODE_BITS) - 1
    memberships = entries.join(broadcast_if_small(bucket_pivots), "bucket").groupBy(
        expr(f"pivot & {node_mask} AS pivot"), expr(f"rank & {node_mask} AS node")
    )
    return memberships.agg(F.sum("alike").alias("buckets"), F.max("core").alias("core"))


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Pair each node with the pivot it shares the most buckets with."""
    by_node = members.filter("node != pivot").groupBy(col("node").alias("a"))
    return by_node.agg(expr("max(struct(buckets, pivot)).pivot AS b"))


def _refine_oversized_groups(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    config: SimilarityConfig,
    limit: int,
) -> DataFrame:
    """Return unresolved groups, splitting by rare shingles any with ``outsiders > limit``."""
    unresolved = _find_unresolved_groups(members, components)
    is_oversized = col("outsiders") > limit
    if unresolved.filter(is_oversized).isEmpty():
        return unresolved
    texts_to_refine = texts.join(
        unresolved.filter(is_oversized).select("node").distinct(), "node"
    )
    refined = _find_unresolved_groups(
        _merge_buckets_by_pivot(_prefix_filter_entries(texts_to_refine, config)),
        components,
    )
    return unresolved.filter(~is_oversized).unionByName(refined)


def _prefix_filter_entries(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build entries for one bucket per shingle using prefix filtering (Xiao et al., WWW 2008).

    With shingles ordered by ascending document frequency, two sets with similarity ``t`` share a
    shingle within the first ``1 - t`` of each set and the first ``(1 - t) / (1 + t)`` of the
    smaller one. Template shingles sort last, so they only group texts with little other content.
    """

    def hash_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text"):
            yield batch.select(["node"]).append_column(
                "all", config.hashes(batch["text"])
            )

    hashed = texts.mapInArrow(hash_shingles, "node long, all array<long>")
    shingles = store(
        hashed.selectExpr("node", "size(all) n", "explode(all) bucket"), "shingles"
    )
    with_doc_freq = with_group_totals(
        shingles, ["bucket"], salt_by="node", texts=("sum", "1")
    )
    rank = row_number().over(Window.partitionBy("node").orderBy("texts", "bucket"))
    size = col("n").cast("long")
    min_percent = config.min_percent
    suffix_size = col("rest")
    prefixes = with_doc_freq.withColumn("rest", size - rank + 1).filter(
        100 * suffix_size >= min_percent * size
    )
    is_core = (100 + min_percent) * suffix_size >= 2 * min_percent * size
    entries = prefixes.filter("texts > 1").select(
        "bucket", expr("node rank"), is_core.alias("core")
    )
    entries = store(entries, "prefixes")
    release(shingles)
    return entries


def _find_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return all members of groups with ``outsiders``: nodes outside their pivot's ``component``.

    Components only grow, so all other groups are permanently resolved.
    """
    labels = broadcast_if_small(components)
    labelled = (
        members.select("pivot", "node", "core")
        .join(labels, "node", "left")
        .join(labels.toDF("pivot", "main"), "pivot", "left")
        .withColumn("component", coalesce("component", "node"))
        .selectExpr("* EXCEPT (main)", "component != coalesce(main, pivot) AS outside")
    )
    labelled = store(labelled, "labelled-circles")
    unmatched = labelled.filter("outside").groupBy("pivot")
    unmatched = unmatched.agg(
        count("*").alias("outsiders"), collect_set("core").alias("kinds")
    )
    unmatched = broadcast_if_small(store(unmatched, "outsiders"))
    return store(labelled.join(unmatched, "pivot"), "mixed-circles")


def _build_comparison_tiles(
    unresolved: DataFrame, pending: DataFrame, tile_size: int
) -> DataFrame:
    """Partition the probes and candidates of groups that span several components into tiles.

    A probe is a pending node outside its pivot's component. Since components only grow, every
    cross-component pair has a node outside the pivot's component. Core probes are compared with
    all members and non-core probes only with core members; each type has its own tile grid.
    """
    pending_flags = broadcast_if_small(pending.withColumn("open", lit(True)))
    roles = (
        unresolved.join(pending_flags, "node", "left")
        .selectExpr("*", "explode(kinds) AS of_core")
        .selectExpr(
            "xxhash64(pivot, of_core) AS grid",
            "node",
            "component",
            "open IS NOT NULL AND outside AND core = of_core AS is_seeker",
            "core OR of_core AS is_sought",
        )
    )
    grid_shapes = roles.groupBy("grid").agg(
        ceil(count_if("is_seeker") / tile_size).alias("n_rows"),
        ceil(count_if("is_sought") / tile_size).alias("n_columns"),
    )
    grid_shapes = store(
        grid_shapes.filter("n_rows > 0 AND n_columns > 0"), "tile-grids"
    )
    return roles.join(broadcast_if_small(grid_shapes), "grid").selectExpr(
        "node",
        "component",
        """inline(concat(
            transform(if(is_sought, sequence(0L, n_rows - 1), array()), row -> struct(
                xxhash64(grid, row, pmod(xxhash64(node), n_columns)) AS tile, false AS seeks)),
            transform(if(is_seeker, sequence(0L, n_columns - 1), array()), column -> struct(
                xxhash64(grid, pmod(xxhash64(node), n_rows), column) AS tile, true AS seeks))
        ))""",
    )


def _find_closest_pairs(
    tiles: DataFrame, candidates: DataFrame, config: SimilarityConfig, top_k: int
) -> DataFrame:
    """Return up to ``top_k`` candidates ``b`` per probe ``a``. Fewer means none are left."""

    def search_tiles(batches: Batches) -> Batches:
        for tile_batch in rebatch_by_group(batches, "tile"):
            yield from config.plausible_pairs(tile_batch, top_k)

    bitmaps = force_sort_merge_join(candidates.select("node", "n_shingles", "parity"))
    partitioned = (
        tiles.join(bitmaps, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "seeks")
    )
    pairs = partitioned.mapInArrow(search_tiles, "a long, b long, gap long").distinct()
    rank = row_number().over(Window.partitionBy("a").orderBy("gap", "b"))
    return (
        pairs.withColumn("place", rank).filter(col("place") <= top_k).select("a", "b")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    is_match = arrow_udf(config.confirm, "boolean")("text_a", "text_b")
    return store(_with_texts(pairs, texts).filter(is_match).select("a", "b"), "links")


def _with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join both texts to each distinct pair, salting texts used in many pairs to avoid skew."""
    pairs = store(
        pairs.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "pairs"
    )
    by_node = pairs.selectExpr("explode(array(a, b)) AS node").groupBy("node")
    hot_keys = by_node.agg(ceil(count("*") / PAIRS_PER_SALT).alias("salts")).filter(
        "salts > 1"
    )
    hot_keys = broadcast_if_small(store(hot_keys, "busy-texts"))
    salts = "explode(sequence(0L, coalesce(salts, 1) - 1))"
    replicated = texts.join(hot_keys, "node", "left").selectExpr("node", salts, "text")
    for side, other in ("ba", "ab"):
        salted = pairs.join(hot_keys.toDF(side, "salts"), side, "left")
        salted = salted.withColumn(
            "salt", expr(f"pmod(xxhash64({other}), coalesce(salts, 1))")
        )
        side_texts = force_sort_merge_join(
            replicated.toDF(side, "salt", f"text_{side}")
        )
        pairs = salted.join(side_texts, [side, "salt"]).drop("salt", "salts")
    return pairs
