"""Match each trip to a trip by another vehicle with a nearly identical route.

Only one match is needed per trip, which avoids quadratic cost on popular routes. Trips with the
same footprint (set of visited grid cells) are matched by grouping. The rest are hashed into
MinHash LSH buckets and first compared with one candidate per bucket. Unmatched trips then try
the remaining candidates in rounds of increasing size, until they find a match. Prefix filtering
requires candidates to share one of their rarest cells, as every true match must, so trips that
only share a busy corridor are never paired.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from odograph.functions.geo import CELL_COLUMNS, grid_cell, is_valid_position
from odograph.functions.states import is_on_trip
from odograph.primitives.joins import lookup, disable_broadcast
from odograph.scratch import materialize

# Two footprints with a Jaccard similarity of 0.7 share a bucket with a probability of 99.6%.
_BANDS = 20
_HASHES_PER_BAND = 4
MIN_SIMILARITY = 0.7
# The number of candidates taken from a bucket grows by roughly this factor each round.
_ROUND_GROWTH_FACTOR = 16.0


def similar_routes(
    pings: DataFrame, cells_per_degree: int = 50, min_cells: int = 5
) -> DataFrame:
    """Return at most one match per trip, with the exact Jaccard similarity of their grid cells."""
    trip_cells = (
        pings.filter(is_on_trip() & is_valid_position())
        .groupBy("trip_id", *grid_cell(cells_per_degree))
        .agg(F.min("vehicle_id").alias("vehicle_id"))
    )
    trip_cells = materialize(trip_cells, "footprints")
    trips = materialize(
        _compute_trip_signatures(trip_cells, min_cells), "trip-signatures"
    )
    # Represent each distinct footprint by two trips from different vehicles, where available.
    footprints = trips.groupBy("footprint").agg(*_min_max_vehicle_trips())
    footprints = materialize(footprints, "distinct-footprints")
    has_exact_match = col("low.vehicle_id") != col("high.vehicle_id")
    representatives = footprints.select(
        explode(array("low", when(has_exact_match, col("high")))).alias("trip"),
        (~has_exact_match).alias("is_seeking"),
    )
    bucket_entries = representatives.join(trips, "trip").select(
        "trip", "is_seeking", explode("buckets").alias("bucket")
    )
    matches = _find_similar_trips(
        bucket_entries,
        materialize(_build_bitmap_tiles(trip_cells), "tiles"),
        _prefix_filter_cells(trip_cells),
    )
    footprint_matches = footprints.join(
        matches, col("low.trip_id") == col("trip_id"), "left"
    )
    similar_trip_id = when(has_exact_match, _other_vehicle_trip()["trip_id"]).otherwise(
        col("mate_id")
    )
    return (
        lookup(trips, footprint_matches, ["footprint"])
        .filter(similar_trip_id.isNotNull())
        .select(
            "trip.trip_id",
            "trip.cell_count",
            similar_trip_id.alias("similar_trip_id"),
            when(has_exact_match, 1.0).otherwise(col("similarity")).alias("similarity"),
        )
    )


def _compute_trip_signatures(trip_cells: DataFrame, min_cells: int) -> DataFrame:
    """Compute each trip's 128-bit ``footprint`` fingerprint and MinHash LSH ``buckets``."""

    def hash_cell(seed: int) -> Column:
        return xxhash64(lit(seed), *CELL_COLUMNS)

    def hash_band(band: int) -> Column:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return xxhash64(*(F.min(hash_cell(seed)) for seed in seeds))

    # Repartition by trip first to avoid shuffling partial signatures, which are far wider than cells.
    by_trip = trip_cells.repartition("trip_id").groupBy("trip_id")
    signatures = by_trip.agg(
        count("*").alias("cell_count"),
        struct(bit_xor(hash_cell(-1)), bit_xor(hash_cell(-2))).alias("footprint"),
        array(*map(hash_band, range(_BANDS))).alias("buckets"),
    )
    vehicles = trip_cells.groupBy("trip_id").agg(
        F.min("vehicle_id").alias("vehicle_id")
    )
    trip = struct("vehicle_id", "trip_id", "cell_count").alias("trip")
    eligible_trips = signatures.filter(col("cell_count") >= min_cells)
    return eligible_trips.join(vehicles, "trip_id").select(trip, "footprint", "buckets")


def _min_max_vehicle_trips() -> list[Column]:
    """Return aggregates for a group's trips with the lowest and highest vehicle id."""
    return [F.min("trip").alias("low"), F.max("trip").alias("high")]


def _other_vehicle_trip() -> Column:
    """Return the trip from `_min_max_vehicle_trips` whose vehicle differs from the row's, if any."""
    is_other_vehicle = col("low.vehicle_id") != col("trip.vehicle_id")
    return when(is_other_vehicle, col("low")).otherwise(col("high"))


def _build_bitmap_tiles(trip_cells: DataFrame) -> DataFrame:
    """Encode footprints as bitmap tiles of 8x8 cells, so no footprint has to fit in a single row."""
    y, x = map(col, CELL_COLUMNS)
    tile = shiftright(y, 3).cast("long") * 2**32 + shiftright(x, 3)
    bit = expr("shiftleft(1L, (cell_y & 7) * 8 + (cell_x & 7))")
    return trip_cells.groupBy("trip_id", tile.alias("tile")).agg(
        bit_or(bit).alias("bits")
    )


def _prefix_filter_cells(trip_cells: DataFrame) -> DataFrame:
    """Return each trip's prefix: the cells that must include the rarest one shared with any match.

    For the smaller trip of a pair, that cell lies in the shorter prefix flagged ``is_foremost``.
    """
    cell_frequencies = trip_cells.groupBy(*CELL_COLUMNS).agg(count("*").alias("trips"))
    trip_window = Window.partitionBy("trip_id")
    suffix_length = row_number().over(trip_window.orderBy(desc("trips"), *CELL_COLUMNS))
    cell_count = count("*").over(trip_window)
    max_overlap = col("most_in_common")
    return (
        lookup(trip_cells, cell_frequencies, CELL_COLUMNS, "inner")
        .withColumns({"most_in_common": suffix_length, "cells": cell_count})
        .filter(max_overlap / col("cells") >= MIN_SIMILARITY)
        .withColumn(
            "is_foremost",
            max_overlap / (2 * col("cells") - max_overlap) >= MIN_SIMILARITY,
        )
        .select("trip_id", *CELL_COLUMNS, "is_foremost")
    )


def _find_similar_trips(
    bucket_entries: DataFrame, tiles: DataFrame, prefix_cells: DataFrame
) -> DataFrame:
    """Return a match for each ``is_seeking`` trip that shares a bucket with a similar trip."""
    representatives = bucket_entries.groupBy("bucket").agg(*_min_max_vehicle_trips())
    multi_vehicle_buckets = representatives.filter(
        col("low.vehicle_id") != col("high.vehicle_id")
    )
    initial_pairs = lookup(
        bucket_entries, disable_broadcast(multi_vehicle_buckets), ["bucket"], "inner"
    )
    initial_pairs = materialize(
        initial_pairs.select(
            *bucket_entries.columns, _other_vehicle_trip().alias("mate")
        ),
        "buckets",
    )
    matches = materialize(
        _best_mates(initial_pairs.filter("is_seeking"), tiles), "partners"
    )
    unresolved = _filter_unresolved_buckets(
        initial_pairs.select(*bucket_entries.columns, "trip.trip_id"), matches
    )
    unresolved = materialize(
        lookup(unresolved, prefix_cells, ["trip_id"], "inner"), "open-buckets"
    )
    for round_no in sorted(unresolved.agg(collect_set("turn")).first()[0]):
        pairs = _generate_candidate_pairs(
            _filter_unmatched(unresolved, matches),
            unresolved.filter(col("turn") == round_no),
        )
        matches = matches.union(materialize(_best_mates(pairs, tiles), "partners"))
    return matches


def _filter_unmatched(bucket_entries: DataFrame, matches: DataFrame) -> DataFrame:
    return lookup(
        bucket_entries.filter("is_seeking"), matches, ["trip_id"], "left_anti"
    )


def _filter_unresolved_buckets(
    bucket_entries: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the entries of buckets with an unmatched trip and assign each to a round (``turn``)."""
    unresolved_buckets = (
        _filter_unmatched(bucket_entries, matches).select("bucket").distinct()
    )
    bucket_sizes = (
        lookup(bucket_entries, unresolved_buckets, ["bucket"], "left_semi")
        .groupBy("bucket", col("trip.vehicle_id").alias("vehicle_id"))
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "vehicle_id")).alias("main"),
            F.sum("count").alias("size"),
        )
    )
    hash_slot = pmod(xxhash64("trip_id", "bucket"), "size") + 1
    return lookup(bucket_entries, bucket_sizes, ["bucket"], "inner").select(
        *bucket_entries.columns,
        (col("trip.vehicle_id") != col("main.vehicle_id")).alias("is_minor"),
        floor(log(_ROUND_GROWTH_FACTOR, hash_slot)).alias("turn"),
    )


def _generate_candidate_pairs(unmatched: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pair trips that share a bucket and a prefix cell flagged ``is_foremost`` for at least one.

    At least one must also be ``is_minor``, so the potentially many trips of a bucket's most
    frequent vehicle are never paired with each other.
    """
    flag_columns = ["is_foremost", "is_minor"]
    candidates = candidates.select(
        col("trip").alias("mate"), "bucket", *CELL_COLUMNS, *flag_columns
    )
    for name in flag_columns:
        compatible_values = when(col(name), lit([False, True])).otherwise(lit([True]))
        candidates = candidates.withColumn(name, explode(compatible_values))
    return lookup(
        unmatched,
        disable_broadcast(candidates),
        ["bucket", *CELL_COLUMNS, *flag_columns],
        "inner",
    )


def _best_mates(candidates: DataFrame, tiles: DataFrame) -> DataFrame:
    """Compute exact Jaccard similarity and keep each trip's best match that meets the threshold."""
    cell_counts = col("trip.cell_count"), col("mate.cell_count")
    is_eligible = (col("trip.vehicle_id") != col("mate.vehicle_id")) & (
        least(*cell_counts) / greatest(*cell_counts) >= MIN_SIMILARITY
    )
    pairs = candidates.filter(is_eligible).select(
        "trip.trip_id",
        col("mate.trip_id").alias("mate_id"),
        sum(cell_counts).alias("cells"),
    )
    overlap = F.sum(expr("bit_count(bits & mate_bits)"))
    return (
        lookup(pairs.distinct(), tiles, ["trip_id"], "inner")
        .transform(
            lookup,
            tiles.toDF("mate_id", "tile", "mate_bits"),
            ["mate_id", "tile"],
            "inner",
        )
        .groupBy(*pairs.columns)
        .agg((overlap / (col("cells") - overlap)).alias("similarity"))
        .filter(col("similarity") >= MIN_SIMILARITY)
        .groupBy("trip_id")
        .agg(F.max(struct("similarity", "mate_id")).alias("best"))
        .select("trip_id", "best.*")
    )
