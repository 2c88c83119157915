"""Language identification by averaged subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained by stochastic gradient descent on excerpts of varying length. Held-out passages are then used
to calibrate its confidence and to set the rejection threshold.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.blocks import TextBlock, map_texts
from kerbline.llm.frames import oversampled_size, named, share, deterministic_uniform
from kerbline.operators.joins import lookup_join
from kerbline.operators.rows import first_per_key
from kerbline.sources.scratch import materialize

UNDETERMINED = "und"
LETTER = r"\p{L}"
SUBWORD_BYTES = (2, 3, 4, 5)
PASSAGE_CHARS = 1000
MAX_EXCERPT_WORDS = 64
BATCH_EXCERPTS = 32
MIN_STEPS = 300
CALIBRATION_SHARE = 0.2
CALIBRATION_EXCERPTS = 4000


@dataclass(frozen=True)
class LanguageTrainingSettings:
    """Model hyperparameters and training sample limits."""

    # Per-language and total limits on sampled passages, each up to `PASSAGE_CHARS` characters long.
    max_passages_per_language: int = 1500
    max_passages: int = 60_000
    buckets: int = 1 << 17
    dimensions: int = 16
    epochs: int = 6
    learning_rate: float = 4.0
    # Target precision of accepted predictions, used to choose the confidence threshold.
    precision: float = 0.99
    seed: int = 0


class Subwords:
    """Hashed byte n-grams of the words in a block, computed once per distinct word.

    A word is a run of lowercased ASCII letters and non-ASCII characters, with a boundary marker at each end.
    """

    def __init__(self, block: TextBlock, num_buckets: int):
        lowercased = block.data | 0x20
        is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
        block = TextBlock(np.where(is_letter, lowercased, block.data), block.offsets)
        starts, ends = block.runs(is_letter | (block.data >= 0x80))
        self.words_per_text = block.count(starts)
        word_ids, vocabulary = block.distinct(starts, ends)
        self.uses = word_ids.astype(np.intp)

        words = TextBlock.of(vocabulary)
        padded = np.insert(words.data, np.repeat(words.offsets, 2)[1:-1], 0x20).astype(
            np.uint32
        )
        offsets = words.offsets + 2 * np.arange(len(words) + 1)
        remaining_bytes = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(
            len(padded)
        )
        state = np.full(len(padded), 2166136261, np.uint32)
        hashes = []
        for size in range(1, max(SUBWORD_BYTES) + 1):
            # Vectorised FNV-1a: extend the hash at every position by one byte.
            state = (state ^ np.roll(padded, 1 - size)) * np.uint32(16777619)
            if size in SUBWORD_BYTES:
                hashes.append((state ^ state >> 15) % np.uint32(num_buckets))
        self._buckets = np.column_stack(hashes)[
            remaining_bytes[:, None] >= SUBWORD_BYTES
        ].astype(np.intp)
        self._sizes = np.maximum(
            np.diff(offsets)[:, None] + 1 - np.array(SUBWORD_BYTES), 0
        ).sum(axis=1)
        self._firsts = self._sizes.cumsum() - self._sizes

    def mean_embeddings(self, embeddings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean embedding and subword count of each full text."""
        sums = _sum_segments(
            _sum_segments(embeddings, self._buckets, self._sizes),
            self.uses,
            self.words_per_text,
        )
        counts = _sum_segments(self._sizes[None], self.uses, self.words_per_text)[0]
        return (sums / np.maximum(counts, 1)).T, counts

    def excerpts(
        self, text_indices: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample one span of words from each given text; return the subword buckets and their count per span."""
        word_counts = self.words_per_text[text_indices]
        lengths = np.minimum(
            (MAX_EXCERPT_WORDS ** rng.random(len(text_indices))).astype(int),
            word_counts,
        )
        starts = (
            self.words_per_text.cumsum()[text_indices]
            - word_counts
            + rng.integers(word_counts - lengths + 1)
        )
        word_ids = self.uses[_concat_ranges(starts, lengths)]
        counts = _sum_segments(self._sizes[None], word_ids, lengths)[0]
        return (
            self._buckets[
                _concat_ranges(self._firsts[word_ids], self._sizes[word_ids])
            ],
            counts,
        )


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one `embeddings` column per bucket and one `weights` column per language.

    Calibration multiplies the logits of a text with n subwords by `sharpness * n / (n + half_evidence)`.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    half_evidence: float = 1.0
    min_confidence: float = 0.5

    def probabilities(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one row of calibrated probabilities per text."""
        return _softmax(
            means
            @ self.weights
            * (self.sharpness * counts / (counts + self.half_evidence))[:, None]
        )

    def predict(self, block: TextBlock) -> pa.Array:
        """Return the most likely language and its probability for each text."""
        probs = self.probabilities(
            *Subwords(block, self.embeddings.shape[1]).mean_embeddings(self.embeddings)
        )
        predictions = pa.array(self.languages).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["language", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a bounded, language-balanced sample of passages selected by text hash.

    Rows with a null label or no letters are ignored, and passages are deduplicated. If no valid rows remain, the
    model predicts only `und`.
    """
    labelled = docs.select(
        named(text_column).alias("text"),
        named(label_column).cast("string").alias("language"),
    )
    labelled = labelled.filter(
        F.col("language").isNotNull() & F.col("text").rlike(LETTER)
    )
    text_counts = materialize(
        labelled.groupBy("language").agg(
            F.approx_count_distinct("text").alias("texts")
        ),
        "languages",
    )
    quota = min(
        settings.max_passages_per_language,
        settings.max_passages // max(text_counts.count(), 1),
    )
    if not quota:
        raise ValueError(
            f"Column {label_column} holds more languages than the sample may hold passages"
        )
    sampled_docs = lookup_join(labelled, text_counts, ["language"], salt_by=["text"])
    sampled_docs = sampled_docs.filter(
        deterministic_uniform("text") * F.col("texts") < oversampled_size(quota)
    )
    chunks = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0
    )
    passages = sampled_docs.select(
        "language", F.explode(chunks).alias("passage")
    ).distinct()
    order = [deterministic_uniform("passage"), "passage", "language"]
    sample = (
        first_per_key(passages, ["language"], order, quota).orderBy(*order).toArrow()
    )
    return train(
        TextBlock.of(sample["passage"].combine_chunks()),
        sample["language"].to_pylist(),
        settings,
    )


def train(
    passages: TextBlock,
    labels: list[str],
    settings: LanguageTrainingSettings = LanguageTrainingSettings(),
) -> LanguageModel:
    """Fit and calibrate a model. The passages must already be in random order."""
    rng = np.random.default_rng(settings.seed)
    languages, class_ids = np.unique(labels or [UNDETERMINED], return_inverse=True)
    # Buckets unseen in training keep a zero embedding, so an unknown script favours no language.
    model = LanguageModel(
        tuple(languages.tolist()),
        np.zeros((settings.dimensions, settings.buckets), np.float32),
        rng.normal(size=(settings.dimensions, len(languages)))
        / np.sqrt(settings.dimensions),
    )
    if len(languages) < 2:
        return model

    subwords = Subwords(passages, settings.buckets)
    indices_by_language = [
        np.flatnonzero(class_ids == class_id) for class_id in range(len(languages))
    ]
    holdout_indices = np.concatenate(
        [
            indices[: int(CALIBRATION_SHARE * len(indices))]
            for indices in indices_by_language
        ]
    )
    train_indices = np.setdiff1d(np.arange(len(passages)), holdout_indices)
    steps = max(settings.epochs * len(train_indices) // BATCH_EXCERPTS, MIN_STEPS)
    for step in range(steps):
        batch = rng.choice(train_indices, BATCH_EXCERPTS)
        _apply_gradient_step(
            model,
            *subwords.excerpts(batch, rng),
            class_ids[batch],
            settings.learning_rate * (1 - step / steps),
        )

    batch = rng.choice(
        holdout_indices if len(holdout_indices) else train_indices, CALIBRATION_EXCERPTS
    )
    return _calibrate(
        model, *subwords.excerpts(batch, rng), class_ids[batch], settings.precision
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `lang_pred`, its calibrated `score` and `rejected` for each input row, without a shuffle.

    Predictions use only the text, without truncation. Rejected rows still report their most likely language; ties
    are broken alphabetically. Text that is null or has no letters is labelled `und`, scores 0 and is rejected, as is
    all text if the model had no training data. Null and duplicate ids pass through, other columns are ignored, and
    empty input produces empty output.
    """
    broadcast_model = share(docs.sparkSession, model)
    text = named(text_column)
    prediction = map_texts(
        text,
        lambda block: broadcast_model.value.predict(block),
        "language string, score double",
    )
    scored = docs.select(
        named(id_column).alias("doc_id"),
        text.rlike(LETTER).alias("lettered"),
        prediction.alias("guess"),
    )
    is_identified = F.col("lettered") & (F.col("guess.language") != UNDETERMINED)
    return scored.select(
        "doc_id",
        F.when(is_identified, F.col("guess.language"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_identified, F.col("guess.score")).otherwise(0.0).alias("score"),
    ).withColumn("rejected", F.col("score") <= model.min_confidence)


def _apply_gradient_step(
    model: LanguageModel,
    buckets: np.ndarray,
    counts: np.ndarray,
    class_ids: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one SGD step on the cross-entropy loss. Dense weights use a lower learning rate than sparse embeddings."""
    means = _mean_pool_embeddings(model, buckets, counts)
    error = _softmax(means @ model.weights)
    error[np.arange(len(class_ids)), class_ids] -= 1
    embedding_updates = (
        -learning_rate * error @ model.weights.T / np.maximum(counts, 1)[:, None]
    ).astype(np.float32)
    for row, update in zip(model.embeddings, embedding_updates.T):
        np.add.at(row, buckets, np.repeat(update, counts))
    model.weights[:] -= learning_rate / 16 * means.T @ error / len(class_ids)


def _calibrate(
    model: LanguageModel,
    buckets: np.ndarray,
    counts: np.ndarray,
    class_ids: np.ndarray,
    precision: float,
) -> LanguageModel:
    """Choose the logit scaling that minimises log loss, then the lowest confidence threshold that meets `precision`."""
    means = _mean_pool_embeddings(model, buckets, counts)

    def log_loss(candidate: LanguageModel) -> float:
        return -np.log(
            candidate.probabilities(means, counts)[np.arange(len(class_ids)), class_ids]
            + 1e-12
        ).mean()

    grid = [
        (2 ** (scale_exp / 2), 2.0**evidence_exp)
        for scale_exp in range(-4, 9)
        for evidence_exp in range(9)
    ]
    model = min(
        (
            replace(model, sharpness=scale, half_evidence=half_evidence)
            for scale, half_evidence in grid
        ),
        key=log_loss,
    )

    probs = model.probabilities(means, counts)
    order = np.argsort(-probs.max(axis=1), kind="stable")
    is_correct = (probs.argmax(axis=1) == class_ids)[order]
    num_accepted = np.flatnonzero(
        np.append(
            True, is_correct.cumsum() >= precision * np.arange(1, len(is_correct) + 1)
        )
    )[-1]
    max_rejected_score = np.append(probs.max(axis=1)[order], 0.0)[num_accepted]
    return replace(
        model, min_confidence=max(float(max_rejected_score), model.min_confidence)
    )


def _mean_pool_embeddings(
    model: LanguageModel, buckets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return (_sum_segments(model.embeddings, buckets, counts) / np.maximum(counts, 1)).T


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_segments(
    matrix: np.ndarray, columns: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Sum the selected columns over consecutive segments, one row at a time to limit memory use."""
    sums = np.zeros((len(matrix), len(lengths)), matrix.dtype)
    non_empty = np.flatnonzero(lengths)
    starts = (lengths.cumsum() - lengths)[non_empty]
    for row, row_sums in zip(matrix, sums):
        row_sums[non_empty] = np.add.reduceat(row[columns], starts)
    return sums


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.repeat(starts - (lengths.cumsum() - lengths), lengths) + np.arange(
        lengths.sum()
    )
