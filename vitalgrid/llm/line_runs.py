"""Deduplicate runs of lines across a corpus using only Spark SQL functions.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum hash in each sliding window as
a fingerprint. Identical runs that span a window are guaranteed to share one, even though most
positions are not selected. Only positions with a duplicate fingerprint are processed further.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalgrid.functions.columns import bind_once
from vitalgrid.llm.documents import WHITE_SPACE, unwrap_rows, wrap_rows
from vitalgrid.llm.groups import (
    find_later_duplicates,
    filter_duplicate_keys,
    join_edits,
)
from vitalgrid.sources.workspace import materialize


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, ngram_lines: int = 2, shorter_too: bool = False
) -> DataFrame:
    """Remove duplicate runs of at least `min_lines` lines from `docs`, keeping the first occurrence.

    Occurrences are ordered by document key, then by position in the text. Lines are trimmed before
    comparison. Blank lines are preserved, and neither count toward a run nor break it.
    `removed_lines` holds the zero-based numbers of the removed lines, and `n_removed_lines` their
    count. Each fingerprint covers `ngram_lines` lines, which affects cost but not the result.

    With `shorter_too`, the remaining lines are also deduplicated individually, so no duplicate line
    is left. An extra column, `n_run_lines`, counts the lines that were removed as part of a run.

    Null ids sort last, and null texts stay null. Rows with the same id and text are not deduplicated
    against each other. Other columns pass through unless an output column has the same name. Texts
    are never truncated, and empty input produces an empty result.
    """
    if not 1 <= ngram_lines <= min_lines:
        raise ValueError("gram_lines must lie between 1 and min_lines")
    wrapped_df = wrap_rows(docs)
    hashed_df = materialize(
        wrapped_df.select("document", _hashed_lines().alias("lines"))
    )
    fingerprints = _winnow_fingerprints(F.col("lines"), min_lines, ngram_lines)
    fingerprints_df = materialize(hashed_df.select("document", F.inline(fingerprints)))
    runs_df = materialize(
        _extend_matches(
            filter_duplicate_keys(fingerprints_df, "fingerprint"), min_lines
        )
    )
    duplicates_df = find_later_duplicates(
        runs_df, ["hashes"], F.struct("document", "numbers")
    )
    removed_df = duplicates_df.selectExpr(
        "document", "explode(numbers) AS number", "true AS in_run"
    )
    if shorter_too:
        removed_df = materialize(removed_df)
        removed_df = removed_df.unionByName(
            _find_duplicate_lines(hashed_df, removed_df)
        )
    edits_df = removed_df.groupBy("document").agg(
        F.sort_array(F.collect_set("number")).alias("removed"),
        F.expr("size(collect_set(if(in_run, number, NULL))) AS in_runs"),
    )
    removed = F.col("removed")
    removed_or_empty = F.coalesce(removed, F.array().cast("array<int>"))
    extra_columns = (
        {"n_run_lines": F.coalesce("in_runs", F.lit(0))} if shorter_too else {}
    )
    return unwrap_rows(
        join_edits(wrapped_df, edits_df),
        text=F.when(removed.isNull(), F.col("row.text")).otherwise(
            _remove_lines(removed)
        ),
        n_removed_lines=F.size(removed_or_empty),
        removed_lines=removed_or_empty,
        **extra_columns,
    )


def _find_duplicate_lines(hashed_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Find duplicates among the remaining lines, which include every line's first occurrence."""
    lines_df = hashed_df.select("document", F.inline("lines"))
    remaining_df = materialize(
        lines_df.join(removed_df.hint("merge"), ["document", "number"], "left_anti")
    )
    candidates_df = materialize(filter_duplicate_keys(remaining_df, "hash"))
    duplicates_df = find_later_duplicates(
        candidates_df, ["hash"], F.struct("document", "number")
    )
    return duplicates_df.selectExpr("document", "number", "false AS in_run")


def _hashed_lines() -> Column:
    """Return the line number and hash of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE)))
        return F.struct(line_number.alias("number"), digest.alias("hash"))

    lines = F.transform(F.split("text", "\n"), hash_line)
    return F.filter(lines, lambda line: line["hash"] != F.xxhash64(F.lit("")))


def _winnow_fingerprints(lines: Column, min_lines: int, ngram_lines: int) -> Column:
    """Select each window's minimum n-gram hash, with the lines a minimum-length run could cover."""
    context_lines = min_lines - ngram_lines

    def argmin(window: Column, start: Column) -> Column:
        return start + F.array_position(window, F.array_min(window)).cast("int") - 1

    def winnow(ngram_hashes: Column) -> Column:
        def with_context(index: Column) -> Column:
            start = F.greatest(index - context_lines, F.lit(0))
            context = F.slice(lines, start + 1, index - start + min_lines)
            return F.struct(
                ngram_hashes[index].alias("fingerprint"), context.alias("surroundings")
            )

        min_indices = F.array_distinct(
            F.transform(_sliding_windows(ngram_hashes, context_lines + 1), argmin)
        )
        return F.transform(min_indices, with_context)

    ngram_hashes = F.transform(
        _sliding_windows(lines, ngram_lines), lambda ngram: F.xxhash64(ngram["hash"])
    )
    return bind_once(ngram_hashes, winnow)


def _extend_matches(matches_df: DataFrame, min_lines: int) -> DataFrame:
    """Expand each match into every run of `min_lines` lines that contains it.

    Identical runs can then be found by grouping, which avoids pairwise comparison. A longer
    duplicate is the union of the overlapping minimum-length runs within it.
    """
    runs = F.explode(_sliding_windows(F.col("surroundings"), min_lines)).alias("run")
    return matches_df.select("document", runs).selectExpr(
        "document", "run.hash AS hashes", "run.number AS numbers"
    )


def _sliding_windows(items: Column, width: int) -> Column:
    starts = F.slice(items, 1, F.greatest(F.size(items) - width + 1, F.lit(0)))
    return F.transform(starts, lambda _, start: F.slice(items, start + 1, width))


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(F.split("text", "\n"), join_remaining)
