"""Deduplicate runs of lines by winnowing over line hashes, without Python UDFs.

A *window* is the shortest run starting at a given line with `min_lines` lines or `min_words` words.

1. Each window selects its minimum line hash as a fingerprint. Identical windows select the same
   one, so no repeated run that contains a window is missed (Schleimer, Wilkerson and Aiken, 2003).
2. Positions are joined on their fingerprint. Each is paired only with the window's first occurrence
   in the corpus, so a passage in a billion documents produces only a billion pairs.
3. Each match is extended in both directions for as long as the lines match.
4. The later run of each match is deleted.

Positions include their neighbouring hashes, so extending a match needs no extra join. Extension can
stop after `min_lines - 1` lines, because anything longer forms a window with its own match.

Lines are trimmed and compared by a 64-bit hash. Blank lines are ignored when matching. Occurrences
are ordered by `doc_id`, then by line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costbook.llm.frames import measured, deduplicate_by_id, make_unique_column_name
from costbook.llm.words import sanitize_text, split_words
from costbook.operators.keyed import lookup_join
from costbook.sources.scratch import materialize

_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _extract_line_metadata(docs: DataFrame) -> DataFrame:
    """Return metadata for each document's non-blank lines as the array `lines`.

    Each element has the line `number`, `hash`, word count (`words`) and `stop`, the number of the
    last line before the next non-blank line or the end of the text.
    """
    line_structs = F.transform(
        F.split(sanitize_text(), "\n"),
        lambda line, line_number: F.struct(
            line_number.alias("number"),
            F.xxhash64(F.btrim(line, F.lit(_WHITE_SPACE))).alias("hash"),
            F.size(split_words(line)).alias("words"),
        ),
    )

    def with_stop(line: Column, index: Column) -> Column:
        next_line_number = F.coalesce(F.get("filled", index + 1).number, F.size("all"))
        return line.withField("stop", next_line_number - 1)

    return (
        docs.select("doc_id", line_structs.alias("all"))
        .withColumn("filled", F.filter("all", lambda line: line.words > 0))
        .select("doc_id", F.transform("filled", with_stop).alias("lines"))
    )


def _build_line_windows(
    line_metadata: DataFrame, min_lines: int, min_words: int
) -> DataFrame:
    """Return each window with its fingerprint and the lines `before` (nearest first) and `after`."""
    context_size = min_lines - 1
    min_size_sql = f"""n = {min_lines}
        OR aggregate(slice(ahead, 1, n), 0L, (words, line) -> words + line.words) >= {min_words}"""
    return (
        line_metadata.selectExpr(
            "doc_id",
            f"""inline(transform(lines, (line, i) -> struct(
                line.number AS start,
                reverse(slice(lines, greatest(i - {context_size}, 0) + 1, least(i, {context_size}))) AS before,
                slice(lines, i + 1, {min_lines + context_size}) AS ahead)))""",
        )
        .withColumn(
            "span",
            F.expr(
                f"get(filter(sequence(1, least({min_lines}, size(ahead))), n -> {min_size_sql}), 0)"
            ),
        )
        .filter("span IS NOT NULL")
        .selectExpr(
            "doc_id",
            "start",
            "before",
            "slice(ahead, 1, span) AS inside",
            f"slice(ahead, span + 1, {context_size}) AS after",
        )
        .selectExpr(
            "*",
            "element_at(inside, -1).stop AS stop",
            "array_min(inside.hash) AS fingerprint",
            "xxhash64(inside.hash) AS content",
        )
    )


def _find_repeated_fingerprints(windows: DataFrame) -> DataFrame:
    """Return fingerprints selected at more than one position.

    Overlapping windows usually select the same position, which does not count as a repeat.
    """
    position = (
        "xxhash64(doc_id, inside[array_position(inside.hash, fingerprint) - 1].number)"
    )
    is_repeated = F.expr(f"min({position}) != max({position}) AS several")
    return (
        windows.groupBy("fingerprint")
        .agg(is_repeated)
        .filter("several")
        .select("fingerprint")
    )


def _matching_line_count_sql(side: str) -> str:
    """Build SQL counting consecutive lines on a window's `side` that match its first occurrence."""
    matches_sql = (
        f"zip_with({side}.hash, origin.{side}, (a, b) -> coalesce(a = b, false))"
    )
    return f"int(array_position(array_append({matches_sql}, false), false)) - 1"


def find_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Find all extended matches, which may overlap. Document ids must be unique.

    Returns `doc_id`, `first_line` and `last_line` (zero-based, inclusive), and the location of the
    matched window's first occurrence: `origin_doc_id` and `origin_line`.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    windows = _build_line_windows(
        materialize(_extract_line_metadata(docs)), min_lines, min_words
    )
    repeated = measured(_find_repeated_fingerprints(windows))
    positions = materialize(lookup_join(windows, repeated, ["fingerprint"], "inner"))
    join_keys = ["fingerprint", "content"]
    first_occurrences = positions.groupBy(*join_keys).agg(
        F.expr(
            "min(struct(doc_id, start, before.hash AS before, after.hash AS after)) AS origin"
        )
    )
    matches = lookup_join(positions, first_occurrences, join_keys, "inner")
    return matches.filter(
        "doc_id != origin.doc_id OR start != origin.start"
    ).selectExpr(
        "doc_id",
        f"coalesce(get(before, {_matching_line_count_sql('before')} - 1).number, start) AS first_line",
        f"coalesce(get(after, {_matching_line_count_sql('after')} - 1).stop, stop) AS last_line",
        "origin.doc_id AS origin_doc_id",
        "origin.start AS origin_line",
    )


def delete_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove duplicate runs of lines from documents and add `n_lines` and `n_deleted_lines`.

    Every run of at least `min_lines` lines or `min_words` words that already occurred in the same
    or an earlier document is removed, along with its interior and trailing blank lines. The first
    occurrence of a line is never deleted, and the remaining lines are unchanged.

    Among identical texts, the one with the smallest id is kept intact; the others become empty if
    they contain a window. A null text stays null and, like an empty text, counts as one blank line.
    Empty input produces empty output. Rows with a null id are dropped, and the rest are
    deduplicated by id. All other columns are preserved. Texts and lines are compared in full,
    regardless of length.
    """
    docs = deduplicate_by_id(docs)
    deleted_col = make_unique_column_name(docs, "deleted")
    runs = find_repeated_runs(docs, min_lines, min_words)
    line_numbers = runs.select(
        "doc_id", F.explode(F.sequence("first_line", "last_line")).alias("number")
    )
    deletions = line_numbers.groupBy("doc_id").agg(
        F.collect_set("number").alias(deleted_col)
    )

    def drop_deleted_lines(lines: Column) -> Column:
        remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), deleted_col)
        return F.array_join(
            F.transform(remaining, lambda line_number: lines[line_number]), "\n"
        )

    # Passing the lines as a lambda argument splits the text once, not once per remaining line.
    deduped_text = F.transform(F.array(F.split("text", "\n")), drop_deleted_lines)[0]
    return (
        lookup_join(docs, measured(deletions), ["doc_id"])
        .withColumns(
            {
                "text": F.when(F.col(deleted_col).isNull(), F.col("text")).otherwise(
                    deduped_text
                ),
                "n_lines": F.size(F.split(sanitize_text(), "\n")).cast("long"),
                "n_deleted_lines": F.zeroifnull(F.array_size(deleted_col)).cast("long"),
            }
        )
        .drop(deleted_col)
    )
