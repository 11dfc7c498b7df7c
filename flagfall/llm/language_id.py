"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The classifier is trained on a
bounded sample: shards train in parallel and their updates are averaged after each epoch. Part of
the sample is held out to calibrate the scores.

Scores are relative to the training languages only. To detect text in other languages, each
language also has a profile of its most frequent n-grams, which must cover enough of the text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flagfall.llm.batches import clean_text, map_texts, iter_slices
from flagfall.llm.ftrl import Ftrl, fit_temperature, softmax
from flagfall.llm.ngrams import (
    FEATURES,
    LONGEST_NGRAM,
    NGRAM_SLICE_BYTES,
    SparseRows,
    count_ngrams,
    tf_idf,
)
from flagfall.llm.relations import materialize, unique_column_name
from flagfall.llm.saved_arrays import load_arrays, save_arrays
from flagfall.llm.shipping import ship_package

UNDETERMINED = "und"
# A model takes 1.25 MiB per language and its training state 2 MiB; both are broadcast.
MAX_LANGUAGES = 128
# Profiles exclude the rarest n-grams, which come from names and foreign quotations. Each uses a
# small fraction of the feature space, so hash collisions with foreign n-grams are rare.
PROFILE_COVERAGE = 0.95
PROFILE_FEATURES = FEATURES // 16


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling and optimizer settings for model training."""

    # Maximum number of labelled documents sampled per language to fit the classifier.
    documents_per_language: int = 1500
    calibration_share: float = 0.15
    examples_per_shard: int = 2000
    epochs: int = 3
    learner: Ftrl = Ftrl()


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights and n-gram profiles. Empty if there was no usable training data."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    # Per language: a mask of frequent features, and their expected coverage of a text's n-grams.
    profiles: np.ndarray
    usual_coverage: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's uncalibrated per-language logits and whether it contains a letter."""
        counts, has_letter = count_ngrams(texts)
        if not self.languages:
            return np.zeros((len(texts), 1)), np.zeros(len(texts), bool)
        return (
            tf_idf(counts, self.idf).times(self.weights).astype(np.float64),
            has_letter,
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its calibrated probability."""
        logits, has_prediction = self.logits(texts)
        predictions = np.where(
            has_prediction, logits.argmax(axis=1), len(self.languages)
        )
        scores = np.where(
            has_prediction, softmax(logits / self.temperature).max(axis=1), 0.0
        )
        names = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays(
            [names, pa.array(scores)], ["lang_pred", "score"]
        )

    def identifies(
        self, texts: pa.Array, min_score: float, min_coverage_ratio: float
    ) -> pa.Array:
        """Return whether each text meets the criteria of ``filter_by_language_confidence``."""
        counts, has_letter = count_ngrams(texts)
        logits = tf_idf(counts, self.idf).times(self.weights).astype(np.float64)
        is_confident = softmax(logits / self.temperature).max(axis=1) >= min_score
        return pa.array(
            has_letter
            & is_confident
            & (self._fit(counts, logits.argmax(axis=1)) >= min_coverage_ratio)
        )

    def _fit(self, counts: SparseRows, predictions: np.ndarray) -> np.ndarray:
        """Return each text's ratio of actual to expected profile coverage.

        Uses the higher of the predicted language's ratio on the whole text and any other
        language's ratio on the remaining n-grams.
        """
        starts = counts.bounds[:-1]
        covered = self.profiles[
            np.repeat(predictions, np.diff(counts.bounds)), counts.features
        ]
        uncovered = counts._replace(values=counts.values * ~covered)
        uncovered_totals = np.add.reduceat(uncovered.values, starts)
        primary_coverage = 1 - uncovered_totals / np.add.reduceat(counts.values, starts)
        secondary_coverage = (
            uncovered.times(self.profiles) / np.maximum(uncovered_totals, 1)[:, None]
        )
        expected = self.usual_coverage
        return np.maximum(
            primary_coverage / expected[predictions],
            (secondary_coverage / expected).max(axis=1),
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from the ``text`` column only.

    Rows with no label or no letters are ignored. Sampled texts are deduplicated.
    """
    ship_package(docs.sparkSession)
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), clean_text("text").alias("text"))
    by_language = labelled.groupBy("lang").agg(F.approx_count_distinct("text"))
    doc_counts = dict(sorted(by_language.take(MAX_LANGUAGES + 1)))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    empty = np.zeros((0, FEATURES), np.float32)
    model = LanguageModel(
        tuple(doc_counts),
        _compute_idf(labelled),
        empty,
        empty.astype(bool),
        np.zeros(0),
    )
    if not doc_counts:
        return model
    examples = materialize(_sample_examples(labelled, doc_counts, config))
    model = _with_profiles(examples.filter("whole"), model)
    model = replace(
        model, weights=_fit_weights(examples.filter("NOT calibrates"), model, config)
    )
    return replace(model, temperature=_calibrate(examples.filter("calibrates"), model))


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory so that later jobs can score unlabelled text."""
    save_arrays(spark, path, **vars(model))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    saved = load_arrays(spark, path)
    if "profiles" not in saved:
        raise ValueError(
            f"The model in {path} has no n-gram profiles; fit and save it again"
        )
    languages = tuple(saved["languages"].tolist())
    temperature = saved["temperature"].item()
    arrays = (saved[name] for name in ("idf", "weights", "profiles", "usual_coverage"))
    return LanguageModel(languages, *arrays, temperature)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model is empty.
    Ties are broken alphabetically. Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    temp_col = unique_column_name(docs, "language")
    prediction = map_texts(
        "text",
        lambda texts: model_bc.value.predict(texts),
        "lang_pred string, score double",
        NGRAM_SLICE_BYTES,
    )
    fields = {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
    return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    min_coverage_ratio: float = 0.7,
) -> DataFrame:
    """Keep rows, unchanged, whose predicted language has a probability of at least ``min_score``.

    Regardless of the number of training languages, that language's profile must also reach
    ``min_coverage_ratio`` times its expected coverage of the text's n-grams. A text mixing two
    training languages is kept if the second meets that threshold on the remaining n-grams.

    Texts without letters are dropped. An empty model keeps all other rows.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    temp_col = unique_column_name(docs, "known")
    is_identified = map_texts(
        "text",
        lambda texts: model_bc.value.identifies(texts, min_score, min_coverage_ratio),
        "boolean",
        NGRAM_SLICE_BYTES,
    )
    return (
        docs.withColumn(temp_col, is_identified).filter(F.col(temp_col)).drop(temp_col)
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    """Compute smoothed IDF weights. An extra slot in the counts holds the document total."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freq = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"], NGRAM_SLICE_BYTES):
                counts, _ = count_ngrams(batch["text"][rows])
                np.add.at(doc_freq, counts.features, 1)
            doc_freq[FEATURES] += batch.num_rows
        nonzero = np.flatnonzero(doc_freq)
        yield pa.record_batch([nonzero, doc_freq[nonzero]], ["feature", "documents"])

    partial_counts = labelled.select("text").mapInArrow(
        count_partition, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freq = np.zeros(FEATURES + 1)
    doc_freq[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + doc_freq[FEATURES]) / (1 + doc_freq[:FEATURES]))).astype(
        np.float32
    )


def _sample_examples(
    labelled: DataFrame, doc_counts: dict[str, int], config: TrainingConfig
) -> DataFrame:
    """Sample texts per language, emitting each one in full and as a short excerpt.

    Full documents are too easy to classify: used alone, they would leave the model overconfident
    and inaccurate on short texts.
    """
    max_docs = config.documents_per_language
    label = F.array_position(F.lit(list(doc_counts)), F.col("lang")).cast("int") - 1
    # Downsample by hash first, so the window sorts only slightly more than max_docs per language.
    rates = F.lit([1.25 * max_docs / max(count, 1) for count in doc_counts.values()])
    hashed = labelled.select(
        "text", label.alias("label"), F.xxhash64("text").alias("draw")
    )
    downsampled = hashed.filter(
        F.col("draw") / 2.0**64 + 0.5 <= rates[F.col("label")]
    ).distinct()
    row_number = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    sample = downsampled.withColumn("place", row_number).filter(
        F.col("place") <= max_docs
    )

    fraction = config.calibration_share
    is_holdout = F.floor(F.col("place") * fraction) > F.floor(
        (F.col("place") - 1) * fraction
    )
    length = F.pmod(F.hash("draw"), F.lit(64)) + 6
    start = (
        F.pmod(F.hash("draw", "label"), F.greatest(F.length("text") - length, F.lit(1)))
        + 1
    )
    variants = F.create_map(
        F.lit(True), "text", F.lit(False), F.substring("text", start, length)
    )
    texts = F.explode(variants).alias("whole", "text")
    return sample.select("label", "draw", is_holdout.alias("calibrates"), texts)


def _with_profiles(examples: DataFrame, model: LanguageModel) -> LanguageModel:
    profiles = np.zeros((len(model.languages), FEATURES), bool)
    expected_coverage = np.ones(len(model.languages))
    schema = "label int, features array<long>, coverage double"
    for row in examples.groupBy("label").applyInArrow(_build_profile, schema).collect():
        profiles[row.label, row.features], expected_coverage[row.label] = (
            True,
            row.coverage,
        )
    return replace(model, profiles=profiles, usual_coverage=expected_coverage)


def _build_profile(rows: pa.Table) -> pa.Table:
    """Compute one language's top features and their expected coverage, weighting texts equally."""
    texts = rows.sort_by("draw")["text"].combine_chunks()
    mean_freq, doc_freq = np.zeros((2, FEATURES))
    for row_slice in iter_slices(texts):
        offsets, features, values = count_ngrams(texts[row_slice])[0]
        ngram_totals = np.repeat(
            np.add.reduceat(values, offsets[:-1]), np.diff(offsets)
        )
        mean_freq += np.bincount(features, values / ngram_totals, FEATURES) / len(texts)
        doc_freq += np.bincount(features, minlength=FEATURES)
    top_features = np.argsort(-mean_freq, kind="stable")[:PROFILE_FEATURES]
    top_features = top_features[
        : np.searchsorted(mean_freq[top_features].cumsum(), PROFILE_COVERAGE) + 1
    ]
    # Features seen in only one text do not generalize, but a new text shares at least the unigrams.
    coverage = max(
        mean_freq[top_features][doc_freq[top_features] > 1].sum(), 1 / LONGEST_NGRAM
    )
    return pa.table(
        {"label": rows["label"][:1], "features": [top_features], "coverage": [coverage]}
    )


def _fit_weights(
    examples: DataFrame, model: LanguageModel, config: TrainingConfig
) -> np.ndarray:
    num_shards = max(math.ceil(examples.count() / config.examples_per_shard), 1)
    state = np.zeros((2, FEATURES, len(model.languages)), np.float32)
    for epoch in range(config.epochs):
        sort_key = F.xxhash64(F.lit(epoch), "draw", "label", "text")
        sharded = examples.withColumns(
            {"order": sort_key, "shard": F.pmod(sort_key, F.lit(num_shards))}
        )
        deltas = _run_epoch(sharded, state, model.idf, config.learner)
        for accumulator, name in zip(state.reshape(2, -1), ("gradients", "squares")):
            accumulator[deltas["cell"].to_numpy()] += (
                deltas[name].to_numpy() / num_shards
            )
    return np.ascontiguousarray(config.learner.weights(state).T)


def _run_epoch(
    sharded: DataFrame, state: np.ndarray, idf: np.ndarray, learner: Ftrl
) -> pa.Table:
    """Train each shard for one epoch and sum the state deltas for every updated coordinate."""
    state_and_idf_bc = sharded.sparkSession.sparkContext.broadcast((state, idf))

    def train_shard(rows: pa.Table) -> pa.Table:
        initial_state, idf = state_and_idf_bc.value
        shard_state = initial_state.copy()
        rows = rows.sort_by("order")
        texts = rows["text"].combine_chunks()
        labels = rows["label"].to_numpy()
        for row_slice in iter_slices(texts, NGRAM_SLICE_BYTES):
            learner.learn(
                shard_state,
                tf_idf(count_ngrams(texts[row_slice])[0], idf),
                labels[row_slice],
            )
        deltas = (shard_state - initial_state).reshape(2, -1)
        indices = np.flatnonzero(deltas.any(axis=0))
        return pa.table(
            [indices, *deltas.take(indices, axis=1)], ["cell", "gradients", "squares"]
        )

    deltas = (
        sharded.groupBy("shard")
        .applyInArrow(train_shard, "cell long, gradients float, squares float")
        .groupBy("cell")
        .agg(F.sum("gradients").alias("gradients"), F.sum("squares").alias("squares"))
        .toArrow()
    )
    state_and_idf_bc.unpersist()
    return deltas


def _calibrate(examples: DataFrame, model: LanguageModel) -> float:
    model_bc = examples.sparkSession.sparkContext.broadcast(model)
    logits_col = map_texts(
        "text",
        lambda texts: pa.array(model_bc.value.logits(texts)[0].tolist()),
        "array<double>",
    )
    scored_rows = sorted(examples.select("label", logits_col).collect())
    if not scored_rows:
        return 1.0
    labels, logits = zip(*scored_rows)
    return fit_temperature(np.array(logits), np.array(labels))
