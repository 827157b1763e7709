"""Deduplicate runs of lines by winnowing, using only built-in DataFrame functions.

The minimum line hash in each window of ``min_run`` lines is a fingerprint (Schleimer, Wilkerson
and Aiken, 2003). Identical runs of that length always select the same fingerprint, so only the
positions of recurring fingerprints need to be checked. Each is extended left and right to a full
window and joined to the earliest position with the same extension. Joining only to the earliest
position keeps the work linear for very frequent lines, and including the extension in the join key
keeps the result exact. Overlapping windows are then merged into maximal runs.

A single line can be a whole paragraph or a boilerplate notice. To detect these, each run shorter
than a window gets its own fingerprint and goes through the same join.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_min,
    array_position,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    inline,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from claimspan.llm.joins import (
    join_as_struct,
    document_key,
    unique_column_name,
    alias_columns,
    with_group_totals,
)
from claimspan.llm.mixing import word_count
from claimspan.runtime import checkpoint

KEY = ["doc_id", "version"]
LINE_PADDING = " \t\r"


@dataclass(frozen=True)
class ShortRunRule:
    """Thresholds for treating a short repeated run of lines as a duplicate.

    A run qualifies if it has at least ``min_words`` words, appears in at least ``min_documents``
    documents, or makes up the entire text.
    """

    min_words: int
    min_documents: int


def remove_repeated_lines(
    docs: DataFrame,
    min_run: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    runs_column: str = "removed_runs",
    short_runs: ShortRunRule | None = None,
) -> DataFrame:
    """Remove every run of ``min_run`` or more lines that also starts earlier in the corpus.

    Shorter repeated runs are also removed if they satisfy ``short_runs``, in texts of any length.

    "Earlier" means in a document with a smaller id, or at an earlier line of the same document.
    Runs are matched against the original input and never span documents. Lines are trimmed before
    comparison. Blank lines are ignored when matching, but removed if inside a duplicate window.

    Every row is returned with its remaining text and ``runs_column``, which lists the zero-based
    ``first`` and ``last`` line of each removed run. A text becomes empty if all its lines are
    removed. Null texts, empty texts and rows with a null id are unchanged. Duplicate rows are
    treated as one document and get the same result; different texts with the same id are ordered
    by hash. Other columns pass through regardless of name, and empty input returns an empty result.
    """
    if min_run < 1:
        raise ValueError("min_run must be at least 1")
    key = document_key(id_column, text_column)
    text = col(text_column)
    hashed = docs.select(*alias_columns(key), _line_hashes(text).alias("lines"))
    hashed = checkpoint(hashed.filter("doc_id IS NOT NULL")).select(*KEY, "lines.*")
    fingerprints = _fingerprints(hashed.filter(size("hashes") >= min_run), min_run)
    recurring = with_group_totals(
        fingerprints, ["fingerprint"], [*KEY, "position"], min_rows=2
    )
    windows = _expand_fingerprints(recurring, min_run)
    if short_runs and min_run > 1:
        windows = windows.unionByName(_short_windows(hashed, min_run - 1, short_runs))
    duplicates = _find_duplicate_windows(checkpoint(windows))
    covered_lines = flatten(collect_list(sequence("first", "last")))
    removals = duplicates.groupBy(*KEY).agg(
        sort_array(array_distinct(covered_lines)).alias("lines")
    )

    match_column = unique_column_name(docs, f"{runs_column}_found")
    line_numbers = col(match_column)["lines"]
    output_columns = {
        text_column: when(line_numbers.isNull(), text).otherwise(
            _remove_lines(text, line_numbers)
        ),
        runs_column: _lines_to_runs(coalesce(line_numbers, array().cast("array<int>"))),
    }
    return (
        join_as_struct(docs, removals, key, match_column)
        .withColumns(output_columns)
        .drop(match_column)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so it is evaluated once, even if ``body`` uses it for every array element."""
    return transform(array(value), body)[0]


def _indices(items: Column) -> Column:
    return sequence(lit(0), size(items) - 1)


def _line_hashes(text: Column) -> Column:
    """Return the ``hashes``, word counts (``words``) and line ``numbers`` of non-blank lines."""

    def build_struct(lines: Column) -> Column:
        non_blank = F.filter(lines, lambda line: line != "")
        return struct(
            transform(non_blank, lambda line: xxhash64(line)).alias("hashes"),
            transform(non_blank, word_count).alias("words"),
            F.filter(_indices(lines), lambda index: lines[index] != "").alias(
                "numbers"
            ),
        )

    trimmed = transform(split(text, "\n"), lambda line: btrim(line, lit(LINE_PADDING)))
    return _let(trimmed, build_struct)


def _argmin(window: Column) -> Column:
    """Return the zero-based index of the first occurrence of the window's minimum hash."""
    return (array_position(window, array_min(window)) - 1).cast("int")


def _fingerprints(hashed: DataFrame, min_run: int) -> DataFrame:
    """Return each window minimum once, with the context lines of any window that could contain it."""

    def build_struct(position: Column) -> Column:
        lines_before = least(position, lit(min_run - 1))
        context_slice = position - lines_before + 1, lines_before + min_run
        return struct(
            position.alias("position"),
            col("hashes")[position].alias("fingerprint"),
            lines_before.alias("lines_before"),
            F.slice("hashes", *context_slice).alias("hashes"),
            F.slice("numbers", *context_slice).alias("numbers"),
        )

    starts = sequence(lit(0), size("hashes") - min_run)
    min_positions = transform(
        starts, lambda start: start + _argmin(F.slice("hashes", start + 1, min_run))
    )
    return hashed.select(
        *KEY, inline(transform(array_distinct(min_positions), build_struct))
    )


def _expand_fingerprints(fingerprints: DataFrame, min_run: int) -> DataFrame:
    """Expand each fingerprint into every full window that selected it as the minimum."""
    start = col("lines_before") - col("to_left")
    window = F.slice("hashes", start + 1, min_run)
    return (
        fingerprints.withColumn("to_left", explode(sequence(lit(0), "lines_before")))
        .filter((size(window) == min_run) & (_argmin(window) == col("to_left")))
        .select(
            *KEY,
            "fingerprint",
            xxhash64(window).alias("extension"),
            col("numbers")[start].alias("first"),
            col("numbers")[start + min_run - 1].alias("last"),
            lit(1).alias("min_documents"),
        )
    )


def _short_windows(hashed: DataFrame, max_lines: int, rule: ShortRunRule) -> DataFrame:
    """Return recurring runs of up to ``max_lines`` lines, each with its minimum document count."""
    n_lines = size("hashes")
    length = col("length")

    def build_struct(start: Column) -> Column:
        word_counts = F.slice("words", start + 1, length)
        n_words = aggregate(
            word_counts, lit(0).cast("long"), lambda total, count: total + count
        )
        is_significant = (n_words >= rule.min_words) | (length == n_lines)
        return struct(
            xxhash64(F.slice("hashes", start + 1, length)).alias("fingerprint"),
            col("numbers")[start].alias("first"),
            col("numbers")[start + length - 1].alias("last"),
            when(is_significant, 1)
            .otherwise(rule.min_documents)
            .alias("min_documents"),
        )

    runs = (
        hashed.filter(n_lines > 0)
        .withColumn("length", explode(sequence(lit(1), least(n_lines, lit(max_lines)))))
        .select(
            *KEY, inline(transform(sequence(lit(0), n_lines - length), build_struct))
        )
    )
    recurring = with_group_totals(runs, ["fingerprint"], [*KEY, "first"], min_rows=2)
    return recurring.select(*runs.columns, col("fingerprint").alias("extension"))


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return windows that repeat an earlier one and occur in at least ``min_documents`` documents."""
    position = [*KEY, "first"]
    earliest = F.min(struct(*position)).alias("earliest")
    document_count = count_distinct(*KEY).alias("documents")
    matches = with_group_totals(
        windows,
        ["fingerprint", "extension"],
        position,
        [earliest, document_count],
        min_rows=2,
    )
    is_duplicate = struct(*position) > col("earliest")
    return matches.filter(is_duplicate & (col("documents") >= col("min_documents")))


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(_indices(lines), line_numbers)
        return concat_ws("\n", transform(remaining_indices, lambda index: lines[index]))

    return _let(split(text, "\n"), join_remaining)


def _lines_to_runs(line_numbers: Column) -> Column:
    """Collapse sorted line numbers into maximal runs of consecutive lines."""
    starts = array_except(
        line_numbers, transform(line_numbers, lambda number: number + 1)
    )
    ends = array_except(
        line_numbers, transform(line_numbers, lambda number: number - 1)
    )
    return zip_with(
        starts, ends, lambda a, b: struct(a.alias("first"), b.alias("last"))
    )
