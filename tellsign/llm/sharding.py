"""Store a corpus as shards of Parquet files, and reshard it with minimal data movement.

A sharded corpus is a manifest that assigns files of bounded size to shards. Resharding solves a
minimum-cost flow from the old shard sizes to the new capacities, maps each flow to a byte range of
the old shard, and rewrites only the files that overlap a moved range. The new manifest references
all other files in place. It is written last and nothing is ever deleted, so a failed run leaves
the old corpus intact.

A row's ``size`` is the UTF-8 byte length of its text (0 for null) plus 8. Identical texts form a
group, which stays in one shard unless it is too large to fit. Rows are never split, and all rows
are kept, including those with null or duplicate ids. ``size``, ``shard`` and ``slot`` replace any
existing columns with those names. Empty input produces a corpus with no files.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellsign.llm.rows import named, text_or_empty, unpack_rows, pack_rows
from tellsign.llm.transfers import MoveCost, Transfer, plan_transfers
from tellsign.sources.scratch import materialize

# Bounds the manifest, the only data collected or broadcast. Past this limit, files grow instead.
MAX_FILES = 1_000_000

_ROW_OVERHEAD = 8
# With fewer files, moving a small part of a shard would mean rewriting most of it.
_MIN_FILES_PER_SHARD = 16
# A large group's files are stored in a dedicated folder named ``shard=<shard>_<group>``.
_DEDICATED_FOLDER_PATTERN = re.compile(r"/shard=\d+_(-?\d+)/[^/]+$")
_MANIFEST_SCHEMA = "uri string, shard int, rows long, size long"


class ShardFile(NamedTuple):
    """A manifest entry describing one data file."""

    uri: str
    shard: int
    rows: int
    size: int

    @property
    def group(self) -> str | None:
        """The large group this file is dedicated to, or None for a regular file."""
        return (
            match[1] if (match := _DEDICATED_FOLDER_PATTERN.search(self.uri)) else None
        )


@dataclass(frozen=True)
class ShardedCorpus:
    """The data files of a sharded corpus, in row order."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    def sizes(self) -> Counter[int]:
        """Return the size of each shard in bytes."""
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.size
        return sizes

    def even_capacities(self, num_shards: int) -> dict[int, int]:
        """Return the smallest equal capacities that fit the corpus into ``num_shards`` shards."""
        return dict.fromkeys(range(num_shards), -(-self.sizes().total() // num_shards))

    def rows(self) -> DataFrame:
        """Read all rows with their ``shard`` and ``slot`` (contiguous from 0), without a shuffle."""
        row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, row_counts[file.shard]))
            row_counts[file.shard] += file.rows
        packed_df = _scan_files(
            self, file_offsets, "uri string, shard int, first_slot long"
        )
        return unpack_rows(
            packed_df.withColumn("slot", F.expr("first_slot + row_index")),
            "shard",
            "slot",
        )


def open_shards(spark: SparkSession, folder: str) -> ShardedCorpus:
    """Open a corpus written by :func:`write_shards` or :func:`reshard`."""
    entries = sorted(spark.read.parquet(f"{folder}/manifest").collect())
    schema = spark.read.parquet(f"{folder}/columns").schema
    return ShardedCorpus(spark, schema, [ShardFile(*entry[1:]) for entry in entries])


def write_shards(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    *,
    file_bytes: int = 256 << 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ShardedCorpus:
    """Hash-partition documents by text into shards and write them to a new folder.

    A group larger than a file or half a shard gets dedicated files within its shard. Its rows are
    distributed over them by id, and also by input partition if a single id exceeds the same limit.
    Only a group larger than a whole shard is spread across all shards. With unique ids, slot
    assignment is deterministic. Hashing balances shards only approximately; call :func:`reshard`
    with :meth:`ShardedCorpus.even_capacities` to even them out.
    """
    if not 1 <= num_shards <= MAX_FILES // _MIN_FILES_PER_SHARD:
        raise ValueError(f"cannot write {num_shards} shards")
    row_size = F.octet_length(text_or_empty(text_col)).cast("long") + _ROW_OVERHEAD
    packed_df = pack_rows(docs, id=named(id_col), group=_group(text_col), size=row_size)
    packed_df = packed_df.withColumn("member", F.xxhash64("group", "id"))
    sizes_df = materialize(packed_df.select("group", "member", "size"))
    shard_bytes = (sizes_df.agg(F.sum("size")).first()[0] or 0) / num_shards
    files_per_shard = max(math.ceil(shard_bytes / file_bytes), _MIN_FILES_PER_SHARD)
    num_files = num_shards * min(files_per_shard, MAX_FILES // num_shards)
    avg_file_bytes = shard_bytes * num_shards / num_files
    # At most num_files groups or members can exceed the average file size, bounding the broadcasts.
    max_bytes = max(min(file_bytes, shard_bytes / 2), avg_file_bytes)
    large_groups_df = F.broadcast(_find_oversized_keys(max_bytes, sizes_df, "group"))
    large_members_df = F.broadcast(
        _find_oversized_keys(
            max_bytes, sizes_df.join(large_groups_df, "group"), "member"
        )
    )
    group_bytes = F.col("group_bytes")
    salted_key = F.xxhash64(
        "group",
        F.when(group_bytes.isNotNull(), F.col("id")),
        F.when(F.col("member_bytes").isNotNull(), F.spark_partition_id()),
    )
    has_dedicated_files = group_bytes <= shard_bytes
    dedicated_file_id = F.pmod("group", num_files) + F.pmod(
        salted_key, F.ceil(group_bytes / max(avg_file_bytes, 1))
    )
    file_id = F.pmod(
        F.when(has_dedicated_files, dedicated_file_id).otherwise(salted_key), num_files
    ).cast("int")
    dedicated_partition = F.concat_ws("_", F.pmod("group", num_shards), "group")
    default_partition = (F.col("file") % num_shards).cast("string")
    partitioned_df = (
        packed_df.join(large_groups_df, "group", "left")
        .join(large_members_df, "member", "left")
        .withColumn("file", file_id)
        .repartitionById(num_files, "file")
        .withColumn(
            "shard",
            F.when(has_dedicated_files, dedicated_partition).otherwise(
                default_partition
            ),
        )
        .sortWithinPartitions("shard", "group", "member")
    )
    return _write_shards_and_manifest(
        unpack_rows(partitioned_df, "size", "shard"), [], folder
    )


def reshard(
    corpus: ShardedCorpus,
    folder: str,
    capacities: Mapping[int, int],
    *,
    move_cost: MoveCost | None = None,
    site_of: Callable[[int], int] = lambda shard: shard,
    undivided_share: float = 0.05,
    text_col: str = "text",
) -> ShardedCorpus:
    """Rebalance a corpus to the given byte capacities, writing changed files to a new folder.

    Shards missing from ``capacities`` are drained. A row or small group is assigned by its byte
    midpoint, so each range boundary can be off by half a row or group. For costs and sites, see
    :func:`~tellsign.llm.transfers.plan_transfers`. Groups with dedicated files are moved out of a
    shard last, so they stay in it intact if they fit.

    Args:
        undivided_share: Maximum size of a small group, as a fraction of the smallest capacity.
            Larger groups are split at range boundaries to keep the shards balanced.
    """
    routes = _plan_file_routes(
        corpus.files, plan_transfers(corpus.sizes(), capacities, move_cost, site_of)
    )
    route_entries = [
        (file.uri, file.group, file_id, *route)
        for file_id, (file, route) in enumerate(routes.items())
    ]
    route_schema = (
        "uri string, own_group string, file int, ends array<long>, targets array<int>"
    )
    packed_df = _scan_files(
        corpus, route_entries, route_schema, group=_group(text_col), size=F.col("size")
    )
    max_unsplit_bytes = (
        min(filter(None, capacities.values()), default=0) * undivided_share
    )
    midpoints_df = _with_byte_midpoints(
        packed_df.repartitionById(max(len(routes), 1), "file"), max_unsplit_bytes
    )
    range_idx = F.size(F.filter("ends", lambda end: end <= F.col("middle")))
    target_partition = F.concat_ws("_", F.get("targets", range_idx), "own_group")
    reassigned_df = unpack_rows(
        midpoints_df.withColumn("shard", target_partition), "shard"
    )
    return _write_shards_and_manifest(
        reassigned_df, [file for file in corpus.files if file not in routes], folder
    )


def _group(text_col: str) -> Column:
    return F.xxhash64(text_or_empty(text_col))


def _find_oversized_keys(max_bytes: float, sizes_df: DataFrame, key: str) -> DataFrame:
    """Return the keys whose total size exceeds ``max_bytes``, with the total as ``<key>_bytes``."""
    totals_df = sizes_df.groupBy(key).agg(F.sum("size").alias(f"{key}_bytes"))
    return totals_df.where(F.col(f"{key}_bytes") > max_bytes)


def _plan_file_routes(
    files: Sequence[ShardFile], transfers: Sequence[Transfer]
) -> dict[ShardFile, tuple[Sequence[int], Sequence[int]]]:
    """Map each file that must be rewritten to the end offsets and target shards of its byte ranges.

    The retained range comes first in each shard. Files of large groups are ordered first, then the
    rest by descending size. Moved ranges therefore come from the files with the smallest groups,
    which allow the most precise boundaries.
    """
    group_bytes = Counter()
    for file in files:
        group_bytes[file.group] += file.size if file.group else 0
    sorted_files = sorted(
        files, key=lambda f: (-group_bytes[f.group], f.group or "", -f.size, f.uri)
    )
    transfers_by_source = defaultdict(list)
    shard_offsets = Counter()
    routes = {}
    for transfer in sorted(transfers, key=lambda t: t.source != t.target):
        transfers_by_source[transfer.source].append(transfer)
    for file in sorted_files:
        shard_transfers = transfers_by_source[file.shard]
        ends = [
            end - shard_offsets[file.shard]
            for end in accumulate(t.size for t in shard_transfers)
        ]
        byte_ranges = zip(ends, shard_transfers)
        overlapping_ranges = [
            (end, t.target) for end, t in byte_ranges if 0 < end < file.size + t.size
        ]
        if any(target != file.shard for _, target in overlapping_ranges):
            routes[file] = tuple(zip(*overlapping_ranges))
        shard_offsets[file.shard] += file.size
    return routes


def _with_byte_midpoints(df: DataFrame, max_unsplit_bytes: float) -> DataFrame:
    """Add ``middle``, the byte midpoint of each row or its small group, with large groups first."""
    row_size = F.col("size")
    group_size = F.col("group_size")
    sized_df = df.withColumn(
        "group_size", F.sum(row_size).over(Window.partitionBy("file", "group"))
    )
    group_window = Window.partitionBy("file").orderBy(group_size.desc(), "group")
    row_window = Window.partitionBy("file").orderBy(
        group_size.desc(), "group", "row_index"
    )
    group_midpoint = F.sum(row_size).over(group_window) - group_size / 2
    row_midpoint = F.sum(row_size).over(row_window) - row_size / 2
    return sized_df.withColumn(
        "middle",
        F.when(group_size <= max_unsplit_bytes, group_midpoint).otherwise(row_midpoint),
    )


def _scan_files(
    corpus: ShardedCorpus,
    entries: Sequence[tuple],
    schema_ddl: str,
    **working_cols: Column,
) -> DataFrame:
    """Read the files in ``entries`` (URI first) as packed rows, each joined to its file's entry."""
    stored_df = corpus.spark.read.schema(corpus.schema).parquet(
        *[unquote(entry[0]) for entry in entries]
    )
    metadata_cols = {"uri": "file_path", "row_index": "row_index"}
    metadata_cols = {
        name: stored_df.metadataColumn("_metadata")[field]
        for name, field in metadata_cols.items()
    }
    file_lookup_df = F.broadcast(
        _create_lookup_table(corpus.spark, entries, schema_ddl)
    )
    return pack_rows(stored_df, **metadata_cols, **working_cols).join(
        file_lookup_df, "uri"
    )


def _create_lookup_table(
    spark: SparkSession, entries: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    rows = [dict(zip(schema.names, entry)) for entry in entries]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _write_shards_and_manifest(
    df: DataFrame, unchanged_files: Sequence[ShardFile], folder: str
) -> ShardedCorpus:
    """Write rows to their shards, then a manifest listing the unchanged files before the new ones."""
    spark = df.sparkSession
    df.write.partitionBy("shard").parquet(f"{folder}/data", compression="zstd")
    stored_df = spark.read.schema(df.schema).parquet(f"{folder}/data")
    uri = stored_df.metadataColumn("_metadata")["file_path"].alias("uri")
    shard = F.substring_index("shard", "_", 1).cast("int").alias("shard")
    grouped_by_file = stored_df.select(uri, shard, "size").groupBy("uri", "shard")
    new_files = sorted(grouped_by_file.agg(F.count("*"), F.sum("size")).collect())
    entries = [
        (position, *file)
        for position, file in enumerate([*unchanged_files, *new_files])
    ]
    stored_df.drop("shard").limit(0).write.parquet(f"{folder}/columns")
    manifest_df = _create_lookup_table(spark, entries, f"place int, {_MANIFEST_SCHEMA}")
    manifest_df.coalesce(1).write.parquet(f"{folder}/manifest")
    return open_shards(spark, folder)
