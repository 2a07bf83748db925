"""Detect benchmark contamination with a prefix-filtered set join using built-in functions.

Each window of a benchmark item is a set of shingles. A passage that contains enough of them must
contain one from the window's prefix, its few rarest shingles (Chaudhuri et al., 2006), so only
those are joined. Length and positional filters (Xiao et al., 2008) then identify a single
candidate passage, which is verified by comparing the actual words.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from odograph.llm.frames import join_doc_results, deduplicate_by_key
from odograph.primitives.joins import lookup, disable_broadcast
from odograph.scratch import materialize_with_cleanup, materialize

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every ASCII character that is neither a letter nor a digit.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 5,
    min_containment_percent: int = 100,
    min_hit_percent: int = 5,
    max_broadcast_shingles: int = 5_000_000,
) -> DataFrame:
    """Measure the overlap between each document's ``text`` and the ``text`` of ``benchmark`` items.

    Text is split into words on non-alphanumeric ASCII characters, with A to Z lower-cased. A
    window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. It
    matches a passage of the same length that has at least ``min_containment_percent`` of its
    shingles at the same offsets; 100 requires an exact match. Adds ``n_words``, ``n_hit`` (words
    covered by a match), ``occurrences`` (zero-based word spans), the matching ``item_ids``, and
    ``contaminated`` (``n_hit`` is nonzero and at least ``min_hit_percent`` of the words).

    Benchmark shingle hashes are broadcast up to ``max_broadcast_shingles`` and shuffled above
    that, with the same result. Null texts have no words. Duplicate items count once, and an item
    with a null id counts towards ``n_hit`` but is not listed. Document ids are handled as in
    `deduplicate_by_key`, and existing columns with the same names are replaced.
    """
    if not 1 <= shingle_words <= window_words or not 0 < min_containment_percent <= 100:
        raise ValueError(
            "shingles must fit a window, and some of them must be contained"
        )
    docs = deduplicate_by_key(docs)

    def find_hits() -> DataFrame:
        item_windows = materialize(
            _item_windows(benchmark, window_words), "item-windows"
        )
        shingles = _window_shingles(
            item_windows, shingle_words, min_containment_percent
        )
        shingles = materialize(shingles, "window-shingles")
        shingle_matches = materialize(
            _sightings(docs, shingles, max_broadcast_shingles), "sightings"
        )
        occurrences = _verify_matches(
            shingle_matches, _select_prefix_shingles(shingles, shingle_matches)
        )
        return _aggregate_by_document(
            lookup(occurrences, item_windows, ["window"], "inner"), min_hit_percent
        )

    hits = materialize_with_cleanup(docs.sparkSession, "benchmark-hits", find_hits)
    # Count words first so Spark can prune the text column from the join unless the caller reads it.
    docs_with_counts = docs.withColumn(
        "n_words", F.size(_split_words(col("text"))).cast("long")
    )
    defaults = {
        "n_hit": 0,
        "occurrences": array(),
        "item_ids": array(),
        "contaminated": False,
    }
    return join_doc_results(docs_with_counts, hits).withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")


def _normalized_words() -> Column:
    return _split_words(translate("text", _UPPER_CASE, _UPPER_CASE.lower())).alias(
        "words"
    )


def _ngrams(words: Column, size: Column) -> Column:
    """Return all n-grams of length ``size``. ``words`` must have at least ``size`` elements."""
    starts = sequence(lit(1), F.size(words) - size + 1)
    return transform(starts, lambda start: F.slice(words, start, size))


def _item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per distinct ``window`` of each benchmark item."""
    windows = _ngrams(col("words"), least(F.size("words"), lit(window_words)))
    return (
        benchmark.select("item_id", _normalized_words())
        .select("item_id", explode(windows).alias("window"))
        .filter(F.size("window") > 0)
        .distinct()
    )


def _window_shingles(
    item_windows: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Explode windows into a shingle hash per ``offset``, with allowed mismatches in ``missing``."""
    size = least(F.size("window"), lit(shingle_words))
    max_missing = floor((F.size("window") - size + 1) * (100 - min_percent) / 100)
    hashes = transform(_ngrams(col("window"), size), lambda shingle: xxhash64(shingle))
    return (
        item_windows.select("window")
        .distinct()
        .withColumns({"size": size, "missing": max_missing})
        .select("*", posexplode(hashes).alias("offset", "token"))
    )


def _sightings(
    docs: DataFrame, shingles: DataFrame, max_broadcast_shingles: int
) -> DataFrame:
    """Find each document ``position`` matching a benchmark shingle hash, with surrounding words."""
    size_stats = (
        shingles.groupBy("size")
        .agg(F.max("offset").alias("reach"), count_distinct("token").alias("tokens"))
        .collect()
    )
    sizes = array(*(lit(row.size) for row in size_stats)).cast("array<int>")
    max_offset = max((row.reach for row in size_stats), default=0)
    hashes = shingles.select("token").distinct()
    position, size = col("position"), col("size")
    # Use an outer generator so Spark does not split each text again just to filter empty arrays.
    doc_shingles = (
        docs.select("doc_id", _normalized_words())
        .select("*", posexplode_outer("words").alias("position", "word"))
        .select("doc_id", "words", "position", explode(sizes).alias("size"))
        .filter(position + size <= F.size("words"))
        .withColumn("token", xxhash64(F.slice("words", position + 1, size)))
    )
    if sum(row.tokens for row in size_stats) <= max_broadcast_shingles:
        matches = doc_shingles.join(broadcast(hashes), "token", "left_semi")
    else:
        match_positions = (
            lookup(
                doc_shingles.drop("words"),
                disable_broadcast(hashes),
                ["token"],
                "inner",
            )
            .groupBy("doc_id")
            .agg(collect_list(struct("position", "size", "token")).alias("places"))
        )
        matches = (
            docs.select("doc_id", "text")
            .join(disable_broadcast(match_positions), "doc_id")
            .select("doc_id", _normalized_words(), "places")
            .select("doc_id", "words", inline_outer("places"))
        )
    words_before = least(position, lit(max_offset))
    return matches.select(
        "doc_id",
        "token",
        "position",
        F.size("words").alias("n_words"),
        words_before.alias("before"),
        F.slice(
            "words", position - words_before + 1, words_before + size + max_offset
        ).alias("nearby"),
    )


def _select_prefix_shingles(
    shingles: DataFrame, shingle_matches: DataFrame
) -> DataFrame:
    """Select each window's ``missing + 1`` rarest shingles, dropping any absent from the corpus."""
    frequencies = shingle_matches.groupBy("token").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    return (
        lookup(shingles, frequencies, ["token"])
        .withColumn("rank", row_number().over(by_frequency))
        .filter("rank <= missing + 1 AND frequency IS NOT NULL")
        .drop("rank", "frequency")
    )


def _verify_matches(shingle_matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidate passages and return the ``start`` of each ``window`` match in a document."""
    length = F.size("window")
    start = col("position") - col("offset")
    passage = F.slice("nearby", col("before") - col("offset") + 1, length)
    mismatches = zip_with(
        _ngrams(passage, col("size")),
        _ngrams(col("window"), col("size")),
        lambda a, b: a != b,
    )
    within_bounds = (start >= 0) & (start + length <= col("n_words"))
    meets_containment = F.size(array_remove(mismatches, False)) <= col("missing")
    return (
        lookup(shingle_matches, prefixes, ["token"], "inner")
        .filter(when(within_bounds, (passage == col("window")) | meets_containment))
        .select(
            "doc_id", "n_words", "window", start.alias("start"), length.alias("length")
        )
    )


def _aggregate_by_document(occurrences: DataFrame, min_hit_percent: int) -> DataFrame:
    def accumulate_coverage(acc: Column, occurrence: Column) -> Column:
        end = greatest(acc["end"], occurrence["start"] + occurrence["length"])
        covered_words = acc["words"] + end - greatest(acc["end"], occurrence["start"])
        return struct(end.alias("end"), covered_words.alias("words"))

    initial_state = struct(lit(0).alias("end"), lit(0).cast("long").alias("words"))
    is_contaminated = (
        col("n_hit") * 100 >= col("n_words").cast("long") * min_hit_percent
    )
    return (
        occurrences.groupBy("doc_id", "n_words")
        .agg(
            sort_array(collect_set(struct("start", "length"))).alias("occurrences"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .withColumn(
            "n_hit",
            aggregate("occurrences", initial_state, accumulate_coverage)["words"],
        )
        .withColumn("contaminated", is_contaminated)
        .drop("n_words")
    )
