"""Line-level deduplication that finds repeated runs of lines with a suffix array and keeps their first occurrence.

Texts are split on line feeds, and lines must match exactly. Documents are ordered by ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from afterbell.llm.corpus import (
    DOCUMENT_KEY,
    NULL_ID_SENTINEL,
    document_key,
    let,
    sanitize_text,
)
from afterbell.llm.suffix_array import BLOCK_BITS, find_longest_previous_matches
from afterbell.operators.joins import broadcast_if_small
from afterbell.scratch import checkpoint_to_parquet

MIN_LINES = 3
MIN_CHARS = 50


def find_repeated_runs(docs: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Return, per `DOCUMENT_KEY`, the sorted maximal `runs` of lines that also occur earlier. Runs may overlap.

    Each run has a `start` (zero-based line number), a `length`, and the `source_id` and `source_start` of an earlier
    occurrence. Lines are identified by their SHA-256 hash truncated to 128 bits, so line text is never shuffled.
    """
    keyed_texts = docs.select(*document_key(docs), sanitize_text().alias("text"))
    lines = keyed_texts.select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("place", "line")
    )
    line_hashes = lines.select(
        *DOCUMENT_KEY,
        "place",
        unhex(substring(sha2("line", 256), 1, 32)).alias("symbol"),
    )
    maximal_run_expr = f"""min(struct(
        int(place) AS start, int(length) AS length,
        nullif(source_doc, {NULL_ID_SENTINEL}) AS source_id, int(source_place) AS source_start
    )) AS run"""
    return (
        find_longest_previous_matches(
            checkpoint_to_parquet(line_hashes, "lines"), block_bits
        )
        .repartition(*DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, col("place") + col("length"))
        .agg(expr(maximal_run_expr))
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("run")).alias("runs"))
    )


def _remove_repeated_runs(lines: Column, min_lines: int, min_chars: int) -> Column:
    def meets_size_threshold(run: Column) -> Column:
        non_blank_lines = F.filter(
            F.slice(lines, run["start"] + 1, run["length"]),
            lambda line: line.rlike(r"\S"),
        )
        return (size(non_blank_lines) >= min_lines) | (
            length(array_join(non_blank_lines, "")) >= min_chars
        )

    def drop_runs(runs: Column) -> Column:
        def slice_gap_before(run_index: Column) -> Column:
            previous_run = get(runs, run_index - 1)
            start = coalesce(previous_run["start"] + previous_run["length"], lit(0))
            end = coalesce(get(runs, run_index)["start"], size(lines))
            return F.slice(lines, start + 1, greatest(end - start, lit(0)))

        def build_result(retained_lines: Column) -> Column:
            counts = [
                size(lines).alias("n_lines"),
                (size(lines) - size(retained_lines)).alias("n_removed_lines"),
            ]
            return struct(
                array_join(retained_lines, "\n").alias("text"),
                *counts,
                runs.alias("removed_runs"),
            )

        return let(
            flatten(transform(sequence(lit(0), size(runs)), slice_gap_before)),
            build_result,
        )

    return let(F.filter(coalesce("runs", array()), meets_size_threshold), drop_runs)


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove repeated runs of lines, returning each row's `doc_id`, `text`, `n_lines`, `n_removed_lines` and `removed_runs`.

    A run is removed if it has at least `min_lines` non-blank lines, or if those lines total at least `min_chars`
    characters. A short line such as a closing brace is therefore removed only as part of a larger run, and the first
    occurrence of every line is kept. An empty text counts as one blank line.

    Rows with a null ID sort last. Rows with the same ID and text are treated as one document and get the same result.
    Rows with the same ID but different texts are ordered by hash.
    """
    keyed_docs = docs.select(
        col("doc_id").cast("long"), *document_key(docs), sanitize_text().alias("whole")
    )
    cleaned = let(
        split("whole", "\n"),
        lambda lines: _remove_repeated_runs(lines, min_lines, min_chars),
    )
    return keyed_docs.join(
        broadcast_if_small(find_repeated_runs(docs)), DOCUMENT_KEY, "left"
    ).select("doc_id", inline(array(cleaned)))
