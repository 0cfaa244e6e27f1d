"""URL allow/block filtering with rules stored as memory-mapped, sorted digest arrays.

Rule lists can contain many millions of hosts. Tasks write them as Arrow files sorted by the 64-bit
xxHash of ``host + path``. Each executor fetches those files once and all of its tasks map the same
pages, so rules use no heap memory and URLs are classified map-side, without a shuffle.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from geospend.frames import let, with_columns_once
from geospend.llm.batches import to_list_array, sizes_to_offsets, concat_ranges
from geospend.sources.folders import resolve_executor_uri
from geospend.sources.task_files import create_file
from geospend.workspace import materialize, make_scratch_folder, pickle_module_by_value

pickle_module_by_value(__name__)

RULE_SCHEMA = "host string, path string, verdict string"
RULES_PER_FILE = 2_000_000
MAX_INDEX_BYTES = 16 << 30

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Per-rule storage for the digest, string offset and verdict.
_RULE_OVERHEAD_BYTES = 13


@dataclass(frozen=True)
class RuleIndex:
    """The rule index files and the URL shapes to look up in them.

    ``files`` maps a partition number (digest modulo ``n_files``) to a file name. A shape is a pair
    of the number of labels in a rule's host and the length of its path.
    """

    files: dict[int, str]
    n_files: int
    shapes: tuple[tuple[int, int], ...]
    digest_bits: int


def build_rule_index(
    rules: DataFrame,
    rules_per_file: int = RULES_PER_FILE,
    max_bytes: int = MAX_INDEX_BYTES,
    digest_bits: int = 64,
) -> RuleIndex:
    """Write the digest arrays for ``rules`` and distribute them to current and future executors.

    Each rule needs a ``host``, a ``path`` that is null, empty or starts with a slash, and a
    ``verdict`` of allow or block; anything else raises ``ValueError``. If rules for the same host
    and path conflict, block takes precedence. The index is copied to every executor's disk, so one
    larger than ``max_bytes`` is rejected. ``digest_bits`` only affects the hash collision rate.
    """
    spark = rules.sparkSession
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid_location = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    is_valid = is_valid_location & rules.verdict.isin("allow", "block")
    deduplicated = rules.groupBy(concat(host, path).alias("rule")).agg(
        F.max(rules.verdict == "block").alias("blocks"),
        F.max(size(split(host, r"\."))).alias("labels"),
        F.max(length(path)).alias("path_length"),
        F.min(coalesce(is_valid, lit(False))).alias("sound"),
    )
    deduplicated = materialize(deduplicated)
    n_rules, text_bytes, n_invalid, shapes = deduplicated.selectExpr(
        "count(*)",
        "coalesce(sum(octet_length(rule)), 0)",
        "count_if(NOT sound)",
        "collect_set(struct(labels, path_length))",
    ).first()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rules lack a host, a leading slash or a known verdict"
        )
    if text_bytes + n_rules * _RULE_OVERHEAD_BYTES > max_bytes:
        raise ValueError(
            f"{n_rules} rules would take over {max_bytes} bytes on every executor"
        )

    folder = resolve_executor_uri(spark, make_scratch_folder(spark, "url-rules"))
    n_files = max(math.ceil(n_rules / rules_per_file), 1)

    def write_partition(partition: pa.Table) -> pa.Table:
        # Use a unique name so that a task retry cannot overwrite an earlier attempt's file.
        name = f"url-rules-{uuid.uuid4().hex}.arrow"
        table = (
            partition.select(["digest", "rule", "blocks"])
            .sort_by("digest")
            .combine_chunks()
        )
        with create_file(f"{folder}/{name}") as file, pa.ipc.new_file(
            file, table.schema
        ) as writer:
            writer.write_table(table)
        return pa.table({"part": partition["part"][:1], "name": [name]})

    digests = deduplicated.withColumn("digest", _digest(col("rule"), digest_bits))
    partitions = digests.withColumn("part", pmod("digest", n_files)).groupBy("part")
    files = dict(
        partitions.applyInArrow(write_partition, "part long, name string").collect()
    )
    for name in files.values():
        spark.sparkContext.addFile(f"{folder}/{name}")
    return RuleIndex(files, n_files, tuple(sorted(map(tuple, shapes))), digest_bits)


def classify_urls(
    pages: DataFrame, index: RuleIndex, default: str = "allow"
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each page's ``url``.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. If none matches, ``rule`` is null and
    the verdict is ``default``. Hosts are ASCII-lowercased and otherwise compared as is, including
    ports. A null URL, or one without ``://``, has an empty host and path. Rows are classified
    independently, so duplicates and empty inputs pass through. Existing columns are preserved,
    except that any named like one of the four output columns are replaced.
    """
    url = coalesce("url", lit(""))
    output_columns = ("host", "path", "rule", "verdict")
    parsed = pages.select(
        struct("*").dropFields(*output_columns).alias("row"),
        _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    lookup_results = arrow_udf(_make_rule_lookup(index), "array<boolean>")(
        "probes.digest", "probes.rule"
    )
    probed = with_columns_once(parsed, {"probes": _candidate_rules(index)}).withColumn(
        "answers", lookup_results
    )

    def attach_verdict(probe: Column, is_blocked: Column) -> Column:
        return when(is_blocked.isNotNull(), probe.withField("blocks", is_blocked))

    best_match = array_max(zip_with("probes", "answers", attach_verdict))
    verdict = (
        when(best_match.blocks, "block")
        .when(~best_match.blocks, "allow")
        .otherwise(default)
    )
    return probed.select(
        "row.*", "host", "path", best_match.rule.alias("rule"), verdict.alias("verdict")
    )


def _candidate_rules(index: RuleIndex) -> Column:
    """Build the candidate rules for a ``host`` and ``path`` as structs that sort by precedence."""
    shapes = lit([list(shape) for shape in index.shapes]).cast("array<array<int>>")

    def build_probes(labels: Column) -> Column:
        def is_applicable(shape: Column) -> Column:
            return (shape[0] <= size(labels)) & (shape[1] <= length("path"))

        def build_probe(shape: Column) -> Column:
            domain = array_join(F.slice(labels, -shape[0], shape[0]), ".")
            rule = concat(domain, left("path", shape[1]))
            return struct(
                length(rule).alias("length"),
                shape[0].alias("labels"),
                rule.alias("rule"),
                _digest(rule, index.digest_bits).alias("digest"),
            )

        return transform(F.filter(shapes, is_applicable), build_probe)

    return let(split("host", r"\."), build_probes)


def _make_rule_lookup(index: RuleIndex):
    """Return a function that maps each probe to true (block), false (allow) or null (no rule)."""

    def lookup(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        index_batches = {
            partition_id: pa.ipc.open_file(
                pa.memory_map(SparkFiles.get(name))
            ).get_batch(0)
            for partition_id, name in index.files.items()
        }
        for digest_lists, rule_lists in batches:
            digests = digest_lists.flatten().to_numpy()
            rules = rule_lists.flatten()
            is_found, is_blocked = np.zeros((2, len(digests)), bool)
            partition_ids = digests % index.n_files
            for partition_id, index_batch in index_batches.items():
                probe_indices = np.flatnonzero(partition_ids == partition_id)
                hits, positions = _search_rules(
                    index_batch, digests[probe_indices], rules.take(probe_indices)
                )
                is_found[probe_indices[hits]] = True
                is_blocked[probe_indices[hits]] = index_batch["blocks"].take(positions)
            offsets = sizes_to_offsets(digest_lists.value_lengths().to_numpy())
            yield to_list_array(pa.array(is_blocked, mask=~is_found), offsets)

    return lookup


def _search_rules(
    index_batch: pa.RecordBatch, digests: np.ndarray, rules: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the matching ``rules`` and their positions in ``index_batch``.

    To handle hash collisions, the rule text of every entry with an equal digest is compared.
    """
    keys = index_batch["digest"].to_numpy()
    starts = np.searchsorted(keys, digests, "left")
    counts = np.searchsorted(keys, digests, "right") - starts
    probe_indices = np.repeat(np.arange(len(digests)), counts)
    positions = concat_ranges(starts, counts)
    is_match = np.asarray(
        pc.equal(index_batch["rule"].take(positions), rules.take(probe_indices))
    )
    return probe_indices[is_match], positions[is_match]


def _digest(rule: Column, bits: int) -> Column:
    return shiftright(xxhash64(rule), 64 - bits)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
