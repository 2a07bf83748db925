"""Pack document chunks into training sequences with little padding.

Only the length histogram is collected to the driver. The resulting plan gives the position of the
n-th chunk of each length, so chunks are placed by ranking them and joining them to the plan.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from odograph.llm.packing_plan import Slot, count_sequences, plan_sequences
from odograph.scratch import materialize
from odograph.session import shuffle_partitions


@dataclass(frozen=True)
class Packing:
    """A packing plan that assigns chunks to ``slots`` in sequences of ``window`` tokens."""

    window: int
    slots: list[Slot]

    @property
    def cuts(self) -> bool:
        """Whether chunks may cross a sequence boundary and be split in two."""
        return any(slot.end_offset > self.window for slot in self.slots)

    def place(self, chunks: DataFrame) -> DataFrame:
        """Place the chunks this plan was built for, as in `place_chunks`. Scans the input twice."""
        schema = pa.schema(dict.fromkeys(Slot._fields, pa.int64()))
        slots = pa.Table.from_pylist([slot._asdict() for slot in self.slots], schema)
        rank_in_slot = col("rank") - col("first_rank")
        sequence_id = expr("first_sequence + (rank - first_rank) DIV per_sequence")
        offset = col("first_offset") + rank_in_slot % col("per_sequence") * col(
            "length"
        )
        placed = (
            _rank_within_length(chunks.drop("sequence_id", "offset"))
            .join(broadcast(chunks.sparkSession.createDataFrame(slots)), "length")
            .filter((rank_in_slot >= 0) & (rank_in_slot < col("pieces")))
            .select("piece.*", sequence_id.alias("sequence_id"), offset.alias("offset"))
        )
        return (
            _split_at_sequence_boundaries(placed, self.window) if self.cuts else placed
        )


def plan_packing(
    chunks: DataFrame,
    seq_len: int,
    bins: int = 128,
    depth: int = 3,
    max_excess: float = 0.02,
) -> Packing:
    """Build a packing plan for ``chunks``, reading only the ``length`` column.

    Chunks are split only if keeping them whole exceeds the minimum sequence count by more than the
    fraction ``max_excess``; infinity disables this. See `plan_sequences` for ``bins`` and ``depth``.
    """
    histogram = dict(chunks.groupBy("length").count().collect())
    if not all(length is not None and 1 <= length <= seq_len for length in histogram):
        raise ValueError(f"every piece needs a length between 1 and {seq_len}")
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // seq_len
    )
    slots = plan_sequences(histogram, seq_len, bins, depth)
    if slots and count_sequences(slots, seq_len) > min_sequences * (1 + max_excess):
        slots = plan_sequences(histogram, seq_len, bins, depth, cut=True)
    return Packing(seq_len, slots)


def place_chunks(chunks: DataFrame, seq_len: int, **plan_options: float) -> DataFrame:
    """Add each chunk's ``sequence_id`` and ``offset`` in that sequence, both contiguous from 0.

    Chunks need ``doc_id``, ``start`` and a ``length`` of 1 to ``seq_len``, as produced by
    `tokenize_and_chunk`. ``plan_options`` are passed to `plan_packing`, which decides whether chunks
    are split in two. Each part then has its own ``start``, ``length`` and binary ``ids``. The order
    of equal-length chunks depends only on the document ids and the number of shuffle partitions.
    Other columns pass through the single shuffle, and existing columns with the output names are
    replaced. Empty input gives an empty result.
    """
    chunks = materialize(chunks, "pieces")
    return plan_packing(chunks, seq_len, **plan_options).place(chunks)


def assemble_sequences(placed: DataFrame, seq_len: int, pad_id: int = 0) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``seq_len`` and the chunk ``lengths``."""
    padding = lit(pad_id.to_bytes(4, "little"))
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        placed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            rpad(token_ids, 4 * seq_len, padding).alias("ids"),
        )
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Rank the chunks of each length from 0, salting the key because lengths may be skewed."""
    salt = pmod(
        xxhash64("doc_id", "start"), lit(shuffle_partitions(chunks.sparkSession))
    )
    salted = chunks.select("length", salt.alias("salt"), struct("*").alias("piece"))
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("before", rank_offset)
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "piece.doc_id", "piece.start"
    )
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "length",
        "piece",
        (col("before") + row_number().over(salt_window) - 1).alias("rank"),
    )


def _split_at_sequence_boundaries(placed: DataFrame, seq_len: int) -> DataFrame:
    """Move tokens beyond ``seq_len`` into later sequences. A chunk spans at most two sequences."""
    offset = col("offset")
    begin = col("_part_begin")
    end = offset + col("length")
    boundary = offset - offset % seq_len + seq_len
    begins = when(end > boundary, array(offset, boundary)).otherwise(array(offset))
    skipped = begin - offset
    length = least(end - begin, seq_len - begin % seq_len)
    cols = {
        "start": col("start") + skipped,
        "length": length,
        "sequence_id": expr(f"sequence_id + _part_begin DIV {seq_len}"),
        "offset": begin % seq_len,
    }
    if ("ids", "binary") in placed.dtypes:
        cols["ids"] = substring(
            "ids", (4 * skipped + 1).cast("int"), (4 * length).cast("int")
        )
    return (
        placed.withColumn("_part_begin", explode(begins))
        .withColumns(cols)
        .drop("_part_begin")
    )
