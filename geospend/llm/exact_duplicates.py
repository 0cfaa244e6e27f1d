"""Exact deduplication by content-defined chunking, using only built-in Spark functions.

Texts are split at content-defined boundaries, every distinct chunk gets an id that is verified
against its bytes, and each document is represented by its recipe: the ordered list of its chunk
ids. Texts are equal if and only if their recipes are. Chunks are shuffled once, after map-side
deduplication; all later grouping uses the recipes, which are a few percent of the size.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    sha2,
    shiftright,
    size,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from geospend.frames import (
    broadcast_if_small,
    let,
    prepare_for_skew_join,
    with_group_totals,
)
from geospend.llm.documents import filter_documents, select_keyed_texts
from geospend.workspace import materialize

# A segment extends to the next line or sentence ending, up to 1,024 characters.
_SEGMENT_PATTERN = "(?s).[^\\n.!?。]{0,1023}"
_MEAN_SEGMENTS = 8
_MAX_SEGMENTS = 64

Digest = Callable[[Column], Column]


def find_exact_duplicates(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Among identical texts, the row with the largest id is kept. Null and empty texts are equal, and
    texts may be of any length. A null id ranks below all others. Duplicate rows all count towards
    ``group_size``, and exactly one row per group is ``kept``. Empty input returns no rows, and
    other columns are ignored. ``digest_bits`` only affects how often chunk digests collide.
    """
    return _verdicts(docs, digest_bits).select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all columns unchanged."""
    return filter_documents(docs, materialize(_verdicts(docs).select("key", "kept")))


def content_defined_chunks(text: Column) -> Column:
    """Split a text into content-defined chunks that concatenate back to the original.

    A chunk ends after a segment whose hash is a multiple of eight, so an edit shifts no boundary
    beyond the next such segment.
    """

    def find_chunk_starts(segments: Column) -> Column:
        def chunk_end_or_null(segment: Column, index: Column) -> Column:
            is_boundary = pmod(xxhash64(segment), _MEAN_SEGMENTS) == 0
            return when(is_boundary | (index == size(segments) - 1), index + 1)

        def to_capped_starts(ends: Column) -> Column:
            def split_range(end: Column, index: Column) -> Column:
                start = coalesce(get(ends, index - 1), lit(0))
                return sequence(start, end - 1, lit(_MAX_SEGMENTS))

            return flatten(transform(ends, split_range))

        return let(
            array_compact(transform(segments, chunk_end_or_null)), to_capped_starts
        )

    def join_segments(segments: Column, starts: Column) -> Column:
        def build_chunk(start: Column, index: Column) -> Column:
            end = coalesce(get(starts, index + 1), size(segments))
            return array_join(F.slice(segments, start + 1, end - start), "")

        return transform(starts, build_chunk)

    return let(
        regexp_extract_all(text, lit(_SEGMENT_PATTERN), 0),
        lambda segments: let(
            find_chunk_starts(segments), lambda starts: join_segments(segments, starts)
        ),
    )


def build_chunk_recipes(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Return ``key``, ``text_sha256`` and ``recipe`` for every row.

    A chunk id consists of its ``digest`` and a ``variant``, which distinguishes chunks whose
    digests collide. Expect a few hundred collisions among the 10^11 chunks of a large corpus.
    """

    def hash_chunk(chunk: Column) -> Column:
        return shiftright(xxhash64(chunk), 64 - digest_bits)

    def build_chunk_id(chunk_digest: Column, position: Column) -> Column:
        variant = coalesce(try_element_at("variants", position), lit(0))
        return struct(chunk_digest.alias("digest"), variant.alias("variant"))

    texts = select_keyed_texts(docs)
    digest_lists, dictionary = _build_digest_lists_and_dictionary(texts, hash_chunk)
    collisions = materialize(dictionary.groupBy("digest").count().filter("count > 1"))
    if collisions.isEmpty():
        digest_lists = digest_lists.withColumn(
            "variants", lit(None).cast("map<int, int>")
        )
    else:
        colliding_chunks = _find_colliding_chunks(
            texts, digest_lists, broadcast_if_small(collisions), hash_chunk
        )
        variants = broadcast_if_small(
            _assign_collision_variants(colliding_chunks), weight="size(variants)"
        )
        digest_lists = digest_lists.join(variants, "key", "left")
    return digest_lists.select(
        "key", "text_sha256", transform("digests", build_chunk_id).alias("recipe")
    )


def _build_digest_lists_and_dictionary(
    texts: DataFrame, hash_chunk: Digest
) -> tuple[DataFrame, DataFrame]:
    """Return each row's list of ``digests``, and a dictionary of one ``digest`` per distinct chunk.

    Both come from a single aggregation, so texts are scanned and chunked only once. Duplicate rows
    are merged only within their partition, so exploding them again cannot give a task more copies
    than one input task read.
    """
    chunked = texts.withColumn("chunks", content_defined_chunks(col("text")))
    listing = struct(
        "key",
        sha2("text", 256).alias("text_sha256"),
        transform("chunks", hash_chunk).alias("digests"),
        spark_partition_id().alias("partition"),
    )
    format_entry = "named_struct('chunk', {}, 'listing', {})".format
    chunk_entries_sql = f"transform(chunks, c -> {format_entry('c', 'NULL')})"
    row_entry_sql = format_entry("NULL", "listing")
    entries = chunked.select("chunks", listing.alias("listing")).selectExpr(
        f"inline_outer(concat({chunk_entries_sql}, array({row_entry_sql})))"
    )
    entry_counts = entries.groupBy("chunk", "listing").count()
    materialized = materialize(
        entry_counts.withColumn("digest", hash_chunk(col("chunk"))).drop("chunk")
    )
    listings = materialized.filter("listing IS NOT NULL")
    exploded = listings.selectExpr("listing.*", "explode(sequence(1, count)) AS copy")
    return exploded.drop("partition", "copy"), materialized.filter(
        "listing IS NULL"
    ).select("digest")


def _find_colliding_chunks(
    texts: DataFrame, digest_lists: DataFrame, collisions: DataFrame, hash_chunk: Digest
) -> DataFrame:
    """Find each occurrence of a ``chunk`` whose digest collides, rechunking only affected texts."""
    doc_digests = digest_lists.select("key", explode("digests").alias("digest"))
    affected_keys = materialize(
        doc_digests.join(collisions, "digest", "left_semi").select("key").distinct()
    )
    chunks = posexplode_outer(content_defined_chunks(col("text"))).alias(
        "position", "chunk"
    )
    occurrences = texts.join(
        broadcast_if_small(affected_keys), "key", "left_semi"
    ).select("key", chunks)
    occurrences = occurrences.filter("chunk IS NOT NULL").withColumn(
        "digest", hash_chunk(col("chunk"))
    )
    return materialize(occurrences.join(collisions, "digest", "left_semi"))


def _assign_collision_variants(colliding_chunks: DataFrame) -> DataFrame:
    """Build a map from chunk position to variant for each document with a digest collision."""
    row_number = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variants = (
        colliding_chunks.select("digest", "chunk")
        .distinct()
        .withColumn("variant", row_number)
    )
    by_document = colliding_chunks.join(
        prepare_for_skew_join(variants), ["digest", "chunk"]
    ).groupBy("key")
    return materialize(
        by_document.agg(
            expr("map_from_entries(collect_set(struct(position, variant))) AS variants")
        )
    )


def _verdicts(docs: DataFrame, digest_bits: int = 64) -> DataFrame:
    recipes = build_chunk_recipes(docs, digest_bits).withColumns(
        # Sorting by the hash first avoids most comparisons of full recipes.
        {"recipe_hash": xxhash64("recipe"), "row_id": monotonically_increasing_id()}
    )
    grouped = with_group_totals(
        materialize(recipes),
        ["recipe_hash", "recipe"],
        salt_by="row_id",
        group_size=("sum", "1"),
        keeper=("max", "struct(key.doc_id, row_id)"),
    )
    return grouped.selectExpr(
        "*", "keeper.doc_id AS keep_id", "keeper.row_id = row_id AS kept"
    )
