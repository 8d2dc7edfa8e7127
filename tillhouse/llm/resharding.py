"""Reshard a Parquet table of documents to new capacities with minimal data movement.

Spark computes block sizes for each file. A minimum-cost flow determines how many bytes move from
each source shard to each target shard, blocks are assigned to match, and only files that lose a
block are rewritten. No text is shuffled. Driver memory scales with files and shards, not rows.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.flows import plan_transfers
from tillhouse.llm.runtime import prepare_session, text_key, text_or_empty

# A block larger than this fraction of the mean target shard size is split by row position.
HEAVY_SHARE = 0.1

Block = tuple[str, int]


class ShardFile(NamedTuple):
    shard: int
    rewritten: bool
    path: str
    rows: int


@dataclass(frozen=True)
class ShardLayout:
    """The files of each target shard, with unchanged files listed before rewritten ones."""

    files: list[ShardFile]
    schema: StructType
    moved_bytes: int

    def read(self, spark: SparkSession) -> DataFrame:
        """Read each row as a `doc` struct, with its `shard` and contiguous 0-based `slot` in it."""
        shard_row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.path, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        joined = _scan(spark, self.schema, [file.path for file in self.files]).join(
            _create_lookup_df(
                spark, file_offsets, "path string, shard int, first_slot bigint"
            ),
            "path",
        )
        return joined.selectExpr("doc", "shard", "first_slot + position AS slot")


def document_size(text: Column | str = "text") -> Column:
    """Return the text's length in UTF-8 bytes, plus one for the end-of-document marker."""
    return F.octet_length(text_or_empty(text)).cast("long") + 1


def reshard(
    spark: SparkSession,
    table_path: str,
    capacities: int | Sequence[int],
    output_dir: str,
    shard_of: Callable[[str], int] | None = None,
    zone_of: Callable[[int], Hashable] | None = None,
    blocks_per_shard: int = 512,
) -> ShardLayout:
    """Reshard the table and write the changed files to `output_dir`, which must not exist yet.

    `capacities` is either each target shard's size in bytes or a number of equally sized shards.
    A shard can deviate from its capacity by about one block, or one document if that is larger.
    `shard_of` maps a file path to its source shard; the default is one per file, in name order.
    `zone_of` maps shards to zones, and intra-zone moves are preferred. No source file is deleted.

    All rows and columns are preserved, including duplicates, and a null text has size 1. Identical
    texts in a file move together unless their block is oversized. An empty table yields no files.
    """
    source = prepare_session(spark).read.parquet(table_path)
    schema, paths = source.schema, source.inputFiles()
    num_shards = capacities if isinstance(capacities, int) else len(capacities)
    blocks_per_file = math.ceil(blocks_per_shard * num_shards / max(len(paths), 1))

    block_col = F.pmod(text_key("doc.text"), F.lit(blocks_per_file))
    block_sizes, row_counts = _collect_size_stats(
        _scan(spark, schema, paths), block_col
    )
    total_bytes = sum(block_sizes.values())
    skewed = {
        block_id
        for (_, block_id), size in block_sizes.items()
        if size > HEAVY_SHARE * total_bytes / num_shards
    }
    if skewed:
        block_col = F.when(
            block_col.isin(skewed),
            blocks_per_file + F.col("position") % blocks_per_file,
        ).otherwise(block_col)
        block_sizes, row_counts = _collect_size_stats(
            _scan(spark, schema, paths), block_col
        )

    if isinstance(capacities, int):
        capacities = [-(-total_bytes // num_shards)] * num_shards
    source_shards = {
        path: shard_of(path) if shard_of else i
        for i, path in enumerate(sorted(row_counts))
    }
    assignments = _assign_blocks(block_sizes, source_shards, capacities, zone_of)
    moved_blocks = [
        key for key, shard in assignments.items() if shard != source_shards[key[0]]
    ]
    affected_paths = {path for path, _ in moved_blocks}

    files = [
        ShardFile(source_shards[path], False, path, row_counts[path])
        for path in row_counts.keys() - affected_paths
    ]
    if affected_paths:
        plan = [
            (*key, shard)
            for key, shard in assignments.items()
            if key[0] in affected_paths
        ]
        blocks = _scan(spark, schema, affected_paths).withColumn("block", block_col)
        files += _rewrite_files(blocks, plan, output_dir)
    return ShardLayout(
        sorted(files), schema, sum(block_sizes[key] for key in moved_blocks)
    )


def _collect_size_stats(
    df: DataFrame, block_col: Column
) -> tuple[dict[Block, int], Counter]:
    """Collect the size in bytes of each block and the row count of each file."""
    block_stats = df.groupBy("path", block_col).agg(
        F.sum(document_size("doc.text")), F.count("*")
    )
    block_sizes, row_counts = {}, Counter()
    for path, block_id, size, count in block_stats.collect():
        block_sizes[path, block_id] = size
        row_counts[path] += count
    return block_sizes, row_counts


def _assign_blocks(
    block_sizes: Mapping[Block, int],
    source_shards: Mapping[str, int],
    capacities: Sequence[int],
    zone_of: Callable[[int], Hashable] | None,
) -> dict[Block, int]:
    """Assign each block to a target shard, carrying rounding error over to the next transfer."""
    shard_files = defaultdict(lambda: defaultdict(list))
    file_sizes = Counter()
    shard_sizes = Counter()
    for (path, block_id), size in sorted(block_sizes.items()):
        shard_files[source_shards[path]][path].append((path, block_id))
        file_sizes[path] += size
        shard_sizes[source_shards[path]] += size

    assignments, remaining_quota = {}, Counter()
    for source, quotas in plan_transfers(shard_sizes, capacities, zone_of).items():
        remaining_quota.update(quotas)
        unassigned_blocks = []
        for path in sorted(shard_files[source], key=file_sizes.get, reverse=True):
            if source in quotas and file_sizes[path] <= remaining_quota[source]:
                remaining_quota[source] -= file_sizes[path]
                assignments.update(dict.fromkeys(shard_files[source][path], source))
            else:
                unassigned_blocks += shard_files[source][path]
        for block in sorted(unassigned_blocks, key=block_sizes.get, reverse=True):
            assignments[block] = max(quotas, key=remaining_quota.get)
            remaining_quota[assignments[block]] -= block_sizes[block]
    return assignments


def _rewrite_files(
    df: DataFrame, plan: list[tuple], output_dir: str
) -> list[ShardFile]:
    spark = df.sparkSession
    schema = df.schema["doc"].dataType
    partition_col = "shard"
    while partition_col in map(str.lower, schema.names):
        partition_col += "_"
    assignments = _create_lookup_df(spark, plan, "path string, block bigint, shard int")
    joined = df.join(assignments, ["path", "block"])
    joined.select("doc.*", F.col("shard").alias(partition_col)).write.parquet(
        output_dir, partitionBy=partition_col
    )
    written = spark.read.schema(f"{partition_col} int").parquet(output_dir)
    row_counts = written.groupBy(partition_col, "_metadata.file_path").count().collect()
    return [ShardFile(shard, True, path, count) for shard, path, count in row_counts]


def _scan(spark: SparkSession, schema: StructType, paths: Iterable[str]) -> DataFrame:
    """Read the given file URIs, returning each row as a `doc` struct with `path` and `position`."""
    df = spark.read.schema(schema).parquet(*map(unquote, sorted(paths)))
    metadata = df.metadataColumn("_metadata")
    return df.select(
        F.struct("*").alias("doc"),
        metadata.file_path.alias("path"),
        metadata.row_index.alias("position"),
    )


def _create_lookup_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a broadcast lookup table from plan rows, which already fit in driver memory."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.table(
        {name: [row[i] for row in rows] for i, name in enumerate(schema.names)}
    )
    return F.broadcast(spark.createDataFrame(table, schema))
