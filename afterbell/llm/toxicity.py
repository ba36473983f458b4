"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

Training uses multiple-instance learning (Andrews et al., 2002): a sentence is represented by its highest-scoring
word, called the witness. The kernel lets the SVM recognise insults with inserted or deleted letters. Labels may also
apply to longer texts: every sentence of a clean text is clean, while in a toxic text the sentences with the
highest-scoring witnesses are treated as toxic and are reselected in every training pass.

The SVM is fitted on a bounded sample. Scoring is a single pass over all texts without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from afterbell.llm.arrays import sizes_to_offsets, run_starts, split_batches
from afterbell.llm.corpus import select_texts
from afterbell.llm.sentences import MAX_WORD_LETTERS, Words
from afterbell.llm.string_kernel import KernelMachine, fit_kernel_machine
from afterbell.operators.unions import union_all

_MAX_BATCH_BYTES = 4 << 20
_WORD_CACHE_SIZE = 500_000
_STEM_LENGTHS = (4, 5, 6, 8, MAX_WORD_LETTERS)
# Toxic word density is also measured over a sliding window of this many words, so clean text does not dilute it.
_PASSAGE_WORDS = 200
# Augmented spellings get a lower sample weight and a smaller target margin than the original witness.
_PADDED_SHARE, _PADDED_MARGIN = 0.05, 0.6


@dataclass(frozen=True)
class TrainingConfig:
    """Per-label sample size limits and SVM hyperparameters."""

    max_texts: int = 2_500
    max_characters: int = 4_000_000
    landmarks: int = 512
    # Witnesses selected per label in each pass: the most frequent toxic ones and the highest-scoring clean ones.
    witnesses: int = 1_500
    passes: int = 3
    cost: float = 3.0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def _argmax_by_group(margins: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return the index of the largest margin in each run of `groups`, taking the first on ties."""
    starts = run_starts(groups)
    group_max = np.repeat(
        np.maximum.reduceat(margins, starts), np.diff(starts, append=len(groups))
    )
    indices = np.flatnonzero(margins == group_max)
    return indices[run_starts(groups[indices])]


def _calibration_features(
    words: Words, margins: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build per-text features: an intercept, the top two margins, and the peak and overall toxic word density."""
    margins = np.clip(margins, -1, 1)
    # Scores rise steeply from 0 to 1 across the margin. Integer thousandths keep the sums independent of batching.
    word_scores = (1000 * ((margins + 1) / 2) ** 4).astype(np.int32)[words.word]
    prefix_sums = sizes_to_offsets(word_scores)
    margins = margins[words.word]
    text_starts = run_starts(words.text)
    lengths = np.bincount(words.text, minlength=n_texts)
    passage_starts = np.maximum(
        np.arange(1, len(prefix_sums)) - _PASSAGE_WORDS,
        sizes_to_offsets(lengths)[words.text],
    )
    features = np.ones((n_texts, 1)) * [1, -1, -1, 0, 0]
    max_passage_scores = np.maximum.reduceat(
        prefix_sums[1:] - prefix_sums[passage_starts], text_starts
    )
    features[words.text[text_starts], 3] = np.log1p(max_passage_scores / _PASSAGE_WORDS)
    features[:, 4] = np.log1p(
        np.bincount(words.text, word_scores, n_texts) / (lengths + _PASSAGE_WORDS / 2)
    )
    for column in (1, 2):
        top_indices = _argmax_by_group(margins, words.text)
        features[words.text[top_indices], column] = margins[top_indices]
        margins[top_indices] = -1
    return features


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit an L2-regularised logistic regression by Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    ridge = np.diag([0.01, 1, 1, 1, 1])
    for _ in range(25):
        probabilities = _logistic(features @ weights)
        hessian = (features.T * probabilities * (1 - probabilities)) @ features + ridge
        weights += np.linalg.solve(
            hessian, features.T @ (is_toxic - probabilities) - ridge @ weights
        )
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM and the logistic regression weights that calibrate a text's margins into a probability."""

    machine: KernelMachine
    calibration: np.ndarray


def _top_k_indices(values: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    return candidates[np.argsort(-values[candidates], kind="stable")[:k]]


def _initial_witness_scores(words: Words, is_toxic: np.ndarray) -> np.ndarray:
    """Score each distinct word by how overrepresented it, or one of its stems, is in toxic texts versus clean ones."""
    in_toxic = is_toxic[words.text]
    n_toxic, n_clean = (
        np.bincount(words.word[mask], minlength=len(words.distinct))
        for mask in (in_toxic, ~in_toxic)
    )
    pairs = np.unique(
        words.word[in_toxic].astype(np.int64) << 32 | words.text[in_toxic]
    )
    scores = np.zeros(len(words.distinct))
    for length in _STEM_LENGTHS:
        stem = (
            pc.binary_slice(words.distinct, 0, 4 * length)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
        doc_freq = np.bincount(
            np.unique(stem[pairs >> 32] << 32 | pairs & 0xFFFFFFFF) >> 32,
            minlength=stem.max() + 1,
        )
        expected = np.bincount(stem, n_clean) * n_toxic.sum() / n_clean.sum()
        # Cap counts at the squared document frequency, since many occurrences in a single text are weak evidence.
        scores = np.maximum(
            scores,
            (np.minimum(np.bincount(stem, n_toxic), doc_freq**2) / (expected + 2))[
                stem
            ],
        )
    return scores


def _augment_with_insertions(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return word variants with a placeholder inserted at each interior position, and each variant's source index."""
    placeholder = "\ufffd".encode("utf-32-le")
    insertions = [
        (index, word, pos)
        for index, word in enumerate(words.to_pylist())
        for pos in range(4, len(word), 4)
    ]
    augmented = pa.array(
        [word[:pos] + placeholder + word[pos:] for _, word, pos in insertions],
        words.type,
    )
    return augmented, np.array([index for index, _, _ in insertions], np.int64)


def _train(
    words: Words, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[KernelMachine, np.ndarray]:
    """Train the SVM and return it with its margins for the distinct words.

    Sentences with the same witness are collapsed into one weighted example. Toxic witnesses are augmented with
    single-character insertions so that the decision boundary generalises to obfuscations missing from the sample.
    """
    margins = _initial_witness_scores(words, is_toxic)
    negatives = np.zeros(0, np.int64)
    margins -= margins.max()
    for _ in range(config.passes):
        witnesses = _argmax_by_group(margins[words.word], words.sentence)
        word_ids = words.word[witnesses]
        text_ids = words.text[witnesses]
        is_candidate = margins[word_ids] > 0
        is_candidate[_argmax_by_group(margins[word_ids], text_ids)] = True
        n_toxic = np.bincount(
            word_ids[is_candidate & is_toxic[text_ids]], minlength=len(margins)
        )
        n_clean = np.bincount(word_ids[~is_toxic[text_ids]], minlength=len(margins))

        positives = _top_k_indices(n_toxic, np.flatnonzero(n_toxic), config.witnesses)
        hard_negatives = _top_k_indices(
            margins, np.setdiff1d(np.flatnonzero(n_clean), negatives), config.witnesses
        )
        negatives = np.union1d(negatives, hard_negatives)
        landmarks = positives[: config.landmarks // 2]
        landmarks = np.union1d(
            landmarks,
            _top_k_indices(margins, negatives, config.landmarks - len(landmarks)),
        )
        repeated = positives[n_toxic[positives] > 1][: config.landmarks // 2]
        augmented, sources = _augment_with_insertions(words.distinct.take(repeated))
        examples = pa.concat_arrays(
            [augmented, words.distinct.take(np.concatenate([positives, negatives]))]
        )
        targets = np.repeat(
            [_PADDED_MARGIN, 1, -1], [len(augmented), len(positives), len(negatives)]
        )
        counts = np.concatenate(
            [
                n_toxic[repeated[sources]] * _PADDED_SHARE,
                n_toxic[positives],
                n_clean[negatives].clip(1),
            ]
        )
        svm = fit_kernel_machine(
            examples,
            targets,
            config.cost * np.sqrt(counts),
            words.distinct.take(landmarks),
        )
        margins = svm.margins(words.distinct)
    return svm, margins


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample distinct labelled texts deterministically by `doc_id` hash, within the limits in `config`."""
    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean")
    ).dropna()
    labels = (
        labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = union_all(
        labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(config.max_texts)
        for label in (False, True)
    )
    by_label = Window.partitionBy("toxic").orderBy(xxhash64("text"))
    return (
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
        .distinct()
        .filter(F.length("text") <= config.max_characters)
        .withColumn("characters", F.sum(F.length("text")).over(by_label))
        .filter(col("characters") <= config.max_characters)
        .toArrow()
        .sort_by([("toxic", "ascending"), ("text", "ascending")])
    )


def fit_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> ToxicityModel:
    """Fit a toxicity model on the `docs` (sentences or longer texts) that appear in `labels` (doc_id, toxic).

    Null IDs and labels are ignored, and an ID with several labels is toxic if any of them is true. If either class
    has no words, the model falls back to a constant score: the smoothed fraction of toxic labels.
    """
    sample = _sample_labelled_docs(docs, labels, config)
    is_toxic = sample["toxic"].to_numpy()
    words = Words.of(sample.combine_chunks().to_batches()[0]) if len(sample) else None
    if words is None or len(np.unique(is_toxic[words.text])) < 2:
        log_odds = np.log((is_toxic.sum() + 0.1) / ((~is_toxic).sum() + 0.9))
        return ToxicityModel(
            KernelMachine(np.zeros(1, np.int64), np.zeros(1), -1.0),
            np.array([log_odds, 0, 0, 0, 0]),
        )
    svm, margins = _train(words, is_toxic, config)
    return ToxicityModel(
        svm, _calibrate(_calibration_features(words, margins, len(sample)), is_toxic)
    )


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    cached_words = pa.array([], pa.large_binary())
    cached_margins = np.zeros(0)
    for batch in split_batches(batches, most_bytes=_MAX_BATCH_BYTES):
        words = Words.of(batch)
        indices = (
            pc.index_in(words.distinct, cached_words).fill_null(-1).to_numpy().copy()
        )
        misses = words.distinct.filter(indices < 0)
        indices[indices < 0] = len(cached_words) + np.arange(len(misses))
        cached_words = pa.concat_arrays([cached_words, misses])
        cached_margins = np.append(cached_margins, model.machine.margins(misses))
        scores = _logistic(
            _calibration_features(words, cached_margins[indices], len(batch))
            @ model.calibration
        )
        cached_words = cached_words[:_WORD_CACHE_SIZE]
        cached_margins = cached_margins[:_WORD_CACHE_SIZE]
        yield pa.record_batch({"doc_id": batch["doc_id"], "score": scores})


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a toxicity `score` from 0 to 1 for every row, including rows with null or duplicate IDs.

    A text with no words gets the same score as one containing only harmless words.
    """
    return select_texts(docs).mapInArrow(
        partial(_score_batches, model), "doc_id long, score double"
    )
