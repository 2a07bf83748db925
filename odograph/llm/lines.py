"""Deduplicate runs of lines by winnowing, using only built-in functions.

The minimum line hash in each window of lines is a fingerprint (Schleimer et al., 2003), so
duplicates of that length are guaranteed to share one. A line may be a whole paragraph, so every
window size from 1 to ``min_lines`` is used. Positions are joined on their fingerprints and extended
in both directions. A footer may appear in a third of all documents, so pairwise comparison is
avoided: each position is compared only with the earliest one that has the same extension.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from odograph.llm.frames import join_doc_results, deduplicate_by_key
from odograph.primitives.joins import lookup
from odograph.primitives.ranking import filter_duplicate_keys
from odograph.scratch import materialize_with_cleanup, materialize

_CHARACTERS_PER_WORD = 10


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 3,
    min_words: int = 5,
    min_documents: int = 20,
    min_share: float = 0.001,
) -> DataFrame:
    """Remove duplicate lines and runs of lines from ``text``, ignoring coincidental matches.

    A duplicate of one or more lines is removed if it has at least ``min_lines`` lines or
    ``min_words`` words, or is boilerplate: it appears in at least ``min_documents`` documents and
    ``min_share`` of the corpus, and has a multi-word line. Single-word lines, such as a closing
    brace, often repeat by chance. Since not all writing systems use spaces, a line counts as at
    least one word per ten characters.

    The first occurrence is determined on the input, by ``doc_id`` and then line number. Lines are
    split on line feeds and compared with ASCII whitespace trimmed. Blank lines neither count
    towards nor interrupt a run, and are removed only from inside one. Adds ``n_lines`` (the count
    before removal, including blank lines), ``n_removed``, and ``removed_lines`` (one-based).

    Null and empty texts have no lines and are left unchanged. Ids are handled as in
    `deduplicate_by_key`, and existing columns with the same names are replaced.
    """
    if min(min_lines, min_words) < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    docs = deduplicate_by_key(docs)
    min_doc_frequency = max(min_documents, min_share * docs.count())
    find_duplicates = partial(
        _find_repeated_lines, docs, min_lines, min_words, min_doc_frequency
    )
    duplicates = materialize_with_cleanup(
        docs.sparkSession, "later-lines", find_duplicates
    )
    lines = split("text", "\n")
    removed_lines = col("removed_lines")
    return join_doc_results(docs, duplicates).withColumns(
        {
            "text": when(removed_lines.isNull(), col("text")).otherwise(
                _drop_lines(lines, removed_lines)
            ),
            "n_lines": when(col("text") != "", F.size(lines)).otherwise(0).cast("long"),
            "n_removed": coalesce(array_size(removed_lines), lit(0)).cast("long"),
            "removed_lines": coalesce(removed_lines, array().cast("array<int>")),
        }
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    """Join ``lines`` back into text, omitting the given one-based ``line_numbers``."""

    def join_remaining(line_array: Column) -> Column:
        remaining_numbers = array_except(
            sequence(lit(1), F.size(line_array)), line_numbers
        )
        return array_join(
            transform(remaining_numbers, lambda n: element_at(line_array, n)), "\n"
        )

    return transform(array(lines), join_remaining)[0]


def _winnow_lines(lines: Column, window_size: int) -> Column:
    """Fingerprint all windows of ``window_size`` lines, or return null if there are too few lines."""

    def min_hash_position(start: Column) -> Column:
        hashes = F.slice(lines, start, window_size)["hash"]
        return start + array_position(hashes, array_min(hashes)).cast("int") - 1

    def build_fingerprint(position: Column) -> Column:
        context_start = greatest(position - window_size + 1, lit(1))
        return struct(
            lit(window_size).alias("size"),
            element_at(lines, position)["hash"].alias("fingerprint"),
            F.slice(lines, context_start, position + window_size - context_start).alias(
                "around"
            ),
        )

    last_start = F.size(lines) - window_size + 1
    starts = when(last_start >= 1, sequence(lit(1), last_start))
    return transform(
        array_distinct(transform(starts, min_hash_position)), build_fingerprint
    )


def _compute_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return each ``fingerprint`` per window ``size``, with its context lines in ``around``."""

    def build_line_metadata(line: Column, index: Column) -> Column:
        trimmed = btrim(line, lit(" \t\v\f\r"))
        # Limit the split, since words beyond ``min_words`` do not affect the result.
        split_count = F.size(split(trimmed, r"[\t-\r ]+", min_words))
        word_count = greatest(
            split_count, (length(trimmed) / _CHARACTERS_PER_WORD).cast("int")
        )
        metadata = struct(
            xxhash64(trimmed).alias("hash"),
            (index + 1).alias("number"),
            word_count.alias("words"),
        )
        return when(trimmed != "", metadata)

    non_blank_lines = array_compact(transform(split("text", "\n"), build_line_metadata))
    by_size = array(
        *(_winnow_lines(col("lines"), size) for size in range(1, min_lines + 1))
    )
    fingerprints = flatten(array_compact(by_size))
    return docs.select("doc_id", non_blank_lines.alias("lines")).select(
        "doc_id", inline(fingerprints)
    )


def _find_repeated_lines(
    docs: DataFrame, min_lines: int, min_words: int, common_from: float
) -> DataFrame:
    """Return ``removed_lines`` for each document that has duplicate lines to remove."""
    window_size = col("size")

    def build_extension(start: Column) -> Column:
        run = F.slice("around", start, window_size)
        word_count = aggregate(run["words"], lit(0), lambda acc, x: acc + x)
        return struct(
            xxhash64(run["hash"]).alias("extension"),
            run[0]["number"].alias("first"),
            element_at(run, window_size)["number"].alias("last"),
            ((window_size == min_lines) | (word_count >= min_words)).alias("is_long"),
            (word_count > window_size).alias("has_phrase"),
        )

    fingerprints = materialize(
        _compute_fingerprints(docs, min_lines, min_words), "fingerprints"
    )
    starts = sequence(lit(1), F.size("around") - window_size + 1)
    runs = filter_duplicate_keys(fingerprints, ["size", "fingerprint"]).select(
        "doc_id", "fingerprint", inline(transform(starts, build_extension))
    )
    runs = materialize(runs.filter("is_long OR has_phrase").drop("has_phrase"), "runs")
    join_keys = ["fingerprint", "extension"]
    position = struct("doc_id", "first")
    is_long = col("is_long")
    is_common = count_distinct(when(~is_long, col("doc_id"))) >= common_from
    first_occurrences = (
        runs.groupBy(*join_keys)
        .agg(
            F.min(position).alias("original"),
            count("*").alias("copies"),
            (bool_or(is_long) | is_common).alias("beyond_chance"),
        )
        .filter("copies > 1 AND beyond_chance")
    )
    return (
        lookup(runs, first_occurrences, join_keys, "inner")
        .filter(position != col("original"))
        .select("doc_id", explode(sequence("first", "last")).alias("number"))
        .groupBy("doc_id")
        .agg(sort_array(collect_set("number")).alias("removed_lines"))
    )
