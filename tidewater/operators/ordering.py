"""Global order on a log without moving it to one task.

Position in the log carries meaning: only the first line of a transaction
names the vessel. Numbering lines and splitting them into transactions are
running counts over the whole log, which a plain window would compute in a
single task. Here they are two-level prefix sums instead:

1. the log is cut into ordered blocks of at most ``block_size`` lines
   (``sheet``, ``line_no div block_size``);
2. one small aggregate per block gives its line count, marker count and last
   marker; a window over that block table (rows / block_size entries) turns
   them into offsets and the marker carried in from earlier blocks;
3. one window partitioned by block numbers lines, counts markers and fills the
   marker forward inside the block; adding the block offsets completes it.

Each task holds at most one block, whatever the size of a sheet or a
transaction, and the only unpartitioned window runs over the block table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = None
MIN_BLOCK_SIZE = 1 << 10
MAX_BLOCK_SIZE = 1 << 20
# Rough bytes of compressed input per log line, to turn the plan's size
# estimate into a line count.
_BYTES_PER_LINE = 40
# Compressed input per task of the block shuffle, at most. Log lines take twenty
# times as much room in memory, and a task has to sort its share without spilling.
BYTES_PER_PARTITION = 8 << 20
UNKNOWN_BYTES = 1 << 60
# Blocks per core aimed at, so that the block shuffle spreads over all cores
# even when the size estimate is rough.
_BLOCKS_PER_CORE = 16


def estimated_bytes(lines: DataFrame) -> int:
    """Size of the tables that ``lines`` reads, by the optimizer's estimate; costs no job.

    The estimate of the whole plan won't do: it multiplies the sides of a join.
    """
    scans = lines._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size()))


def shuffle_width(size: int, configured: int) -> int:
    """Partitions for the block shuffle: as configured, more where the input needs them.

    Spark gives rows of unknown size, such as those made in memory, an estimate
    of exabytes; they get the configured width.
    """
    return configured if size >= UNKNOWN_BYTES else max(configured, -(-size // BYTES_PER_PARTITION))


def choose_block_size(lines: DataFrame) -> int:
    """Lines per block: enough blocks to keep every core busy, few enough to
    keep the block table small (at most total lines / 1,024 entries).

    """
    est_lines = max(estimated_bytes(lines) // _BYTES_PER_LINE, 1)
    slots = max(lines.sparkSession.sparkContext.defaultParallelism, 1) * _BLOCKS_PER_CORE
    block = est_lines // slots
    return int(min(max(block, MIN_BLOCK_SIZE), MAX_BLOCK_SIZE))


def sequence_log(lines: DataFrame, marker: str,
                 carry: Callable[[DataFrame, str, str], DataFrame] | None = None,
                 order: tuple[str, str] = ("sheet", "line_no"),
                 block_size: int | None = DEFAULT_BLOCK_SIZE, open_marker: str | None = None) -> DataFrame:
    """Number ordered lines and split them into segments at each marker.

    Adds ``row_id`` (0-based position in ``order``), ``transaction_id`` (number
    of non-null ``marker`` cells at or before the line), ``is_first`` (1 where
    the marker is set) and ``carried``: what ``carry`` makes of the marker of
    the segment's first line (default: the marker itself), copied down the
    segment. Lines before the first marker belong to ``open_marker``, the
    segment still open where the log goes on, if any. ``carry(df, text, name)``
    adds to ``df`` the column ``name``, made from its column ``text`` and null
    where that is null.
    """
    group_col, pos_col = order
    if block_size is None:
        block_size = choose_block_size(lines)
    carry = carry or (lambda df, text, name: df.withColumn(name, F.col(text)))
    marked = F.col(marker).isNotNull()
    data = lines.withColumn("_blk", F.floor(F.col(pos_col) / F.lit(block_size)).cast("bigint"))

    blocks = data.groupBy(group_col, "_blk").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.col(marker)).alias("_m"),
        F.max_by(F.col(marker), F.when(marked, F.col(pos_col))).alias("_last"),
    )
    before = Window.orderBy(group_col, "_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        group_col, "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_off"),
        F.coalesce(F.sum("_m").over(before), F.lit(0)).alias("_tx_off"),
        F.coalesce(F.last("_last", ignorenulls=True).over(before), F.lit(open_marker).cast("string")).alias("_in_marker"),
    )
    offsets = carry(offsets, "_in_marker", "_carry_in").drop("_in_marker")

    in_block = Window.partitionBy(group_col, "_blk").orderBy(pos_col)
    running = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # An explicit partition count: adaptive execution would merge a small block
    # shuffle into very few tasks, and the markers are parsed after it.
    n_parts = shuffle_width(estimated_bytes(lines),
                            int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    shuffled = data.repartition(n_parts, group_col, "_blk")
    numbered = (carry(shuffled, marker, "_carry")
                .withColumns({
                    "_rn": F.row_number().over(in_block) - 1,
                    "_cm": F.count(F.col(marker)).over(running),
                    "_fill": F.last("_carry", ignorenulls=True).over(running),
                }))
    return (numbered.join(offsets, [group_col, "_blk"], "inner")
            .withColumns({
                "row_id": (F.col("_row_off") + F.col("_rn")).cast("bigint"),
                "transaction_id": (F.col("_tx_off") + F.col("_cm")).cast("bigint"),
                "is_first": marked.cast("int"),
                "carried": F.coalesce(F.col("_fill"), F.col("_carry_in")),
            })
            .drop("_blk", "_carry", "_rn", "_cm", "_fill", "_row_off", "_tx_off", "_carry_in"))
