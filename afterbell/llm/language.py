"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams in descending order of frequency. A document is assigned the
language whose profile has the smallest out-of-place distance to its own: the sum of their n-gram rank differences.

N-grams are one to three characters from a lowercased, space-padded word. Three code points pack into a single 64-bit
integer without hashing, so all counts are exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from afterbell.llm.arrays import (
    code_points,
    build_lowercase_table,
    run_starts,
    split_batches,
)
from afterbell.llm.corpus import (
    DOCUMENT_KEY,
    document_key,
    select_texts,
    sanitize_text,
    anti_join,
)
from afterbell.llm.session import limit_arrow_batch_size

UNDETERMINED = "und"
PROFILE_SIZE = 1000
DOCUMENT_PROFILE_SIZE = 300
# Caps the size of the model, which every task holds in memory. More labels indicate bad data in the `lang` column.
MAX_LANGUAGES = 500
# Typical scores: about 0.7 or higher for a trained language, about 0.3 for random letters, 0 for an unseen script.
MIN_SCORE = 0.4

_CODE_POINT_BITS = 21
# Alphabet index of the space character. Index 0 is the padding for shorter n-grams.
_BLANK = 1


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (group ID, n-gram, count) arrays sorted by group and n-gram. `group_ids` has one entry per text."""
    codepoints, offsets = code_points(texts)
    lowercase_table = build_lowercase_table(codepoints)
    alphabet = np.union1d([0, ord(" ")], lowercase_table)
    middle = np.maximum(np.searchsorted(alphabet, lowercase_table), _BLANK)[codepoints]
    left = np.roll(middle, 1)
    right = np.roll(middle, -1)

    # Encoding letters against a batch-local alphabet packs the group and n-gram into one integer key that sorts quickly.
    base = len(alphabet)
    group_offsets = np.repeat(group_ids.astype(np.int64) * base**3, np.diff(offsets))
    bigrams = group_offsets + (left * base + middle) * base
    is_letter = middle != _BLANK
    unigrams = (group_offsets + middle * base**2)[is_letter]
    trigrams = (bigrams + right)[is_letter]
    keys = np.concatenate([unigrams, bigrams[is_letter | (left != _BLANK)], trigrams])
    keys.sort()
    key_starts = run_starts(keys)
    key_groups, *symbols = np.unravel_index(
        keys[key_starts], (group_ids.max() + 1, base, base, base)
    )
    first, second, third = (alphabet[symbol] for symbol in symbols)
    return (
        key_groups,
        (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third,
        np.diff(key_starts, append=len(keys)),
    )


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        languages = batch["lang"].dictionary_encode()
        language_ids, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(language_ids),
                "gram": ngrams,
                "count": counts,
            }
        )


@dataclass(frozen=True)
class Profiles:
    """The top `size` n-grams for each language, in descending order of frequency."""

    grams: dict[str, list[int]]
    size: int


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Build a profile for each non-null `lang` from all of its texts. Ties are broken by code point order."""
    labelled = docs.select(
        col("lang").cast("string"), sanitize_text().alias("text")
    ).dropna()
    counts = labelled.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    ranked = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", row_number().over(frequency_window))
        .filter(col("rank") <= size)
    )
    sorted_ngrams = sort_array(collect_list(struct("rank", "gram")))["gram"]
    with limit_arrow_batch_size(docs.sparkSession):
        profiles = (
            ranked.groupBy("lang")
            .agg(sorted_ngrams)
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return Profiles(dict(profiles), size)


def _score_languages(
    texts: pa.Array, profiles: list[pa.Array], size: int, document_size: int
) -> np.ndarray:
    """Return a text-by-profile matrix of 1 - distance / maximum distance. Texts with no letters score NaN."""
    row_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    ngrams = ngrams[
        np.argsort(row_ids * (counts.max(initial=0) + 1) - counts, kind="stable")
    ]
    ranks = (
        np.arange(len(row_ids))
        - np.searchsorted(row_ids, np.arange(len(texts)))[row_ids]
    )
    row_ids, ngrams, ranks = (
        values[ranks < document_size] for values in (row_ids, ngrams, ranks)
    )

    encoded = pa.array(ngrams).dictionary_encode()
    distances = np.zeros((len(texts), len(profiles)))
    for profile_index, profile in enumerate(profiles):
        profile_ranks = (
            pc.index_in(encoded.dictionary, profile)
            .fill_null(-size)
            .to_numpy()[encoded.indices.to_numpy()]
        )
        distances[:, profile_index] = np.bincount(
            row_ids, np.minimum(np.abs(profile_ranks - ranks), size), len(texts)
        )
    with np.errstate(invalid="ignore"):
        return (
            1 - distances / (size * np.bincount(row_ids, minlength=len(texts)))[:, None]
        )


def _identify_language_batches(
    profiles: Profiles, document_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngrams_by_lang = profiles.grams or {UNDETERMINED: []}
    labels = pa.array([*ngrams_by_lang, UNDETERMINED])
    profile_arrays = [
        pa.array(ngrams, pa.int64()) for ngrams in ngrams_by_lang.values()
    ]
    for batch in split_batches(batches):
        scores = _score_languages(
            batch["text"], profile_arrays, profiles.size, document_size
        )
        best_scores = scores.max(axis=1)
        predictions = labels.take(
            np.where(np.isnan(best_scores), len(ngrams_by_lang), scores.argmax(axis=1))
        )
        passthrough = batch.drop_columns("text")
        yield passthrough.append_column("lang_pred", predictions).append_column(
            "score", pa.array(np.nan_to_num(best_scores))
        )


def _with_language(
    texts: DataFrame, profiles: Profiles, document_size: int
) -> DataFrame:
    schema = f"{texts.drop('text').schema.toDDL()}, lang_pred string, score double"
    return texts.mapInArrow(
        partial(_identify_language_batches, profiles, document_size), schema
    )


def identify_languages(
    docs: DataFrame, profiles: Profiles, document_size: int = DOCUMENT_PROFILE_SIZE
) -> DataFrame:
    """Predict the language of each document, returning `doc_id`, `lang_pred` and a `score` from 0 to 1.

    Every input row is preserved, including rows with null or duplicate IDs. Ties are broken by language name. Texts
    with no letters are labelled `und` with score 0, as are all texts if there are no profiles. Does not shuffle.
    """
    return _with_language(select_texts(docs), profiles, document_size)


def filter_by_language_score(
    docs: DataFrame, profiles: Profiles, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows of `docs` that score at least `min_score` for some language.

    If there are no profiles to score against, only texts with no letters are dropped.
    """
    if not profiles.grams:
        return docs.filter(sanitize_text().rlike(r"\p{L}"))
    keyed_texts = docs.select(*document_key(docs), sanitize_text().alias("text"))
    rejected = _with_language(keyed_texts, profiles, DOCUMENT_PROFILE_SIZE).filter(
        col("score") < min_score
    )
    with limit_arrow_batch_size(docs.sparkSession):
        return anti_join(
            docs, document_key(docs), rejected.select(*DOCUMENT_KEY).distinct()
        )
