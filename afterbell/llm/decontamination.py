"""Benchmark decontamination of training text using spaced seeds (Ma, Tromp and Li, 2002), in pure Spark SQL.

A document is contaminated if it contains a window of consecutive words from a benchmark item, allowing for a few
substitutions. A seed hashes the words at the 1 positions of a mask, so a substitution at a 0 position does not change
it. Matching seeds give a candidate alignment, which is then verified word by word. Case and punctuation are ignored.

The corpus produces several seeds per word. They are checked against a bounded-size Bloom filter as they are
generated, so only the few that pass are shuffled, regardless of the benchmark size.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    col,
    collect_set,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from afterbell.llm.corpus import DOCUMENT_KEY, document_key, sanitize_text, anti_join

# Maximum number of 64-bit Bloom filter cells (32 MB including their indices). Each seed sets bits in a single cell.
_FILTER_CELLS = 1 << 21
_BITS_PER_SEED = 3


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap criteria: `window` consecutive words of an item, with at most `substitutions` mismatches.

    The masks must be lossless: for any substitution positions, some mask must fit in the window and avoid them all.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "111010111", "111010000111")

    def __post_init__(self):
        if any(mask.strip("0") != mask for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        seed_positions = [
            {offset + pos for pos in _mask_positions(mask)}
            for mask, offset in self.placements()
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if not any(
                positions.isdisjoint(substituted_positions)
                for positions in seed_positions
            ):
                raise ValueError(
                    f"the masks miss an overlap with substitutions at {substituted_positions}"
                )

    def placements(self) -> list[tuple[str, int]]:
        """Return every (mask, offset) pair for which the mask fits in the window."""
        return [
            (mask, offset)
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]


def _mask_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


DEFAULT_OVERLAP_CONFIG = OverlapConfig()


def _tokenize() -> Column:
    return regexp_extract_all(
        lower(sanitize_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    ).alias("words")


def _hash_words(words_col: str) -> Column:
    return transform(words_col, lambda word: xxhash64(word))


def _seed(mask: str, start: Column) -> Column:
    """Compute the seed of `hashes` at `start`. A mask that runs past the end hashes fewer words and never matches."""
    return xxhash64(
        lit(int(mask, 2)),
        *(get("hashes", start + pos) for pos in _mask_positions(mask)),
    )


def _filter_cell() -> Column:
    return col("seed").bitwiseAND(_FILTER_CELLS - 1)


def _filter_bits() -> Column:
    bits = (
        expr(f"shiftleft(1L, int(shiftright(seed, {58 - 6 * index}) & 63))")
        for index in range(_BITS_PER_SEED)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def _item_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return the distinct sliding windows of each item. An item shorter than the window size forms a single window."""
    items = benchmark.select("item_id", _tokenize()).filter(
        size("words") >= min(map(len, config.masks))
    )
    starts = sequence(lit(1), greatest(size("words") - config.window + 1, lit(1)))
    windows = transform(starts, lambda start: F.slice("words", start, config.window))
    return items.select("item_id", explode(windows).alias("window")).distinct()


def _window_seeds(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Return each `seed` of each window with its `offset`. Windows shared by several items are deduplicated first."""

    def build_seed_struct(mask: str, offset: int) -> Column:
        fields = {
            "seed": _seed(mask, lit(offset)),
            "offset": lit(offset),
            "span": lit(len(mask)),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    seeds = [build_seed_struct(mask, offset) for mask, offset in config.placements()]
    hashed_windows = (
        windows.select("window").distinct().withColumn("hashes", _hash_words("window"))
    )
    return (
        hashed_windows.select("window", inline(array(*seeds)))
        .filter("offset + span <= size(window)")
        .drop("span")
    )


def _find_candidate_matches(
    docs: DataFrame, seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the seeds of `docs` that pass the Bloom filter.

    Each row has the seed's word position (`place`) and its context words (`nearby`), which begin at `nearby_start`.
    """
    bloom_filter = seeds.groupBy(_filter_cell().alias("cell")).agg(
        bit_or(_filter_bits()).alias("bits")
    )
    context_start = greatest(col("place") - config.window, lit(0))
    return (
        docs.select(*document_key(docs), _tokenize())
        .withColumn("hashes", _hash_words("words"))
        .withColumn("place", explode(sequence(lit(0), size("hashes"))))
        .withColumn(
            "seed",
            explode(array(*(_seed(mask, col("place")) for mask in config.masks))),
        )
        .join(broadcast(bloom_filter), _filter_cell() == col("cell"))
        .filter(col("bits").bitwiseOR(_filter_bits()) == col("bits"))
        .withColumn("nearby_start", context_start)
        .withColumn("nearby", F.slice("words", context_start + 1, 2 * config.window))
        .select(*DOCUMENT_KEY, "seed", "place", "nearby_start", "nearby")
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return the `DOCUMENT_KEY`, `item_id` and `start` word position of each verified window match."""
    windows = _item_windows(benchmark, config)
    seeds = _window_seeds(windows, config)
    start = col("place") - col("offset")

    def word_matches(word: Column, index: Column) -> Column:
        return word == get("nearby", start - col("nearby_start") + index)

    min_matching_words = least(
        size("window"), lit(config.window - config.substitutions)
    )
    verified_matches = (
        _find_candidate_matches(docs, seeds, config)
        .join(seeds, "seed")
        .filter(size(F.filter("window", word_matches)) >= min_matching_words)
        .select(*DOCUMENT_KEY, start.alias("start"), "window")
        .distinct()
    )
    return verified_matches.join(windows, "window").select(
        *DOCUMENT_KEY, "item_id", "start"
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Flag whether each row is `contaminated` by `benchmark` (item_id, text), including rows with null or duplicate ids.

    `item_ids` lists the overlapping items, and `n_windows` counts the distinct positions where an overlap starts.
    Words beyond a document's boundaries count as substitutions. An item with fewer words than an overlap requires
    must match in full. Null items are ignored, as are items shorter than every mask, which are too common to indicate
    contamination. An item with a null id still contaminates but is not listed, and duplicate items count once.
    """
    overlaps_by_doc = (
        _find_overlaps(docs, benchmark, config)
        .groupBy(*DOCUMENT_KEY)
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            size(collect_set("start")).alias("n_windows"),
        )
    )
    joined_df = docs.select(col("doc_id").cast("long"), *document_key(docs)).join(
        overlaps_by_doc, DOCUMENT_KEY, "left"
    )
    return joined_df.selectExpr(
        "doc_id",
        "n_windows IS NOT NULL AS contaminated",
        "bigint(coalesce(n_windows, 0)) AS n_windows",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = DEFAULT_OVERLAP_CONFIG,
) -> DataFrame:
    """Drop the rows of `docs` that `find_contamination` flags as contaminated."""
    return anti_join(
        docs,
        document_key(docs),
        _find_overlaps(docs, benchmark, config).select(*DOCUMENT_KEY).distinct(),
    )
