"""Predict toxicity categories with a chain of linear classifiers.

Each classifier takes a text's words and the probabilities from earlier classifiers as input (Read et al., "Classifier
chains for multi-label classification", 2011). During training those probabilities are out-of-fold predictions, so
their learned weights reflect how the earlier classifiers perform on unseen texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import (
    SMALL_SLICE_BYTES,
    select_id_and_text,
    map_texts,
    slice_batches,
)
from landfall.llm.logistic import Design, fit_logistic
from landfall.llm.words import Tokens, Words, hash_strings
from landfall.operators.grouping import summarise
from landfall.session import ship_package
from landfall.storage.scratch import materialize, materialize_and_measure, release

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 50_000
MAX_FEATURES = 20_000

# Word prefixes of these lengths are added as stem features, so that inflected forms share features.
_STEM_LENGTHS = (4, 6)

# A feature is selected for a category only if it passes both the odds ratio and the significance threshold.
_MIN_ODDS_RATIO = 4
_MIN_CHI_SQUARE = 20


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain, holding the sorted feature hashes and the weights of each category's classifier."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: tuple[np.ndarray, ...]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return predicted probabilities with one row per text and one column per category."""
        design = _build_design_matrix(self.features, texts)
        for weights in self.links:
            design = design.with_number(design.probabilities(weights))
        has_words = design.numbers[:, [1]] > 0
        return design.numbers[:, -len(self.links) :] * has_words


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 3,
    max_training_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
) -> ClassifierChain:
    """Fit one classifier per category, in the order given. ``labels`` has ``doc_id`` and a 0/1 column per category.

    The chain is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of their ids. Spark
    counts their features and selects the ``max_features`` most positively associated with each category. The driver
    collects the resulting feature vectors rather than the texts.

    A null label excludes the row from that category's fit. Labels without a document, null ids and null texts are
    ignored. Duplicate texts count once, and are positive if any of their labels is. A category without a positive
    example is never predicted.
    """
    if not categories or folds < 2:
        raise ValueError("A chain needs at least one category and two folds")
    targets = [f"label_{i}" for i in range(len(categories))]
    label_exprs = [
        (F.col(name).cast("int") != 0).cast("int").alias(target)
        for name, target in zip(categories, targets)
    ]
    sample, base_rates = _sample_training_data(
        select_id_and_text(docs),
        labels.select("doc_id", *label_exprs),
        targets,
        max_training_rows,
    )
    features = _select_features(sample, base_rates, max_features)
    design, examples = _collect_examples(sample, features, targets)
    release(sample)

    chain_weights = []
    fold_ids = np.arange(len(examples)) % folds
    for target in targets:
        y_true = examples[target].cast(pa.float64()).to_numpy()
        chain_weights.append(_fit_link(design, y_true))
        if target != targets[-1]:
            design = design.with_number(
                out_of_fold_probabilities(design, y_true, fold_ids)
            )
    return ClassifierChain(tuple(categories), features, tuple(chain_weights))


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each row's full ``text`` without a shuffle, returning ``doc_id, toxic`` and ``p_<category>``.

    ``toxic`` is true if the probability of the last category, which depends on all others, reaches ``threshold``.
    A text that is null or has no words scores 0 in every category. Null ids and duplicate rows are preserved.
    """
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)

    def score_batch(batch: pa.RecordBatch) -> list:
        probabilities = chain_bc.value.probabilities(batch["text"])
        return [batch["doc_id"], probabilities[:, -1] >= threshold, *probabilities.T]

    probability_schema = ", ".join(f"`p_{name}` double" for name in chain.categories)
    return map_texts(
        select_id_and_text(docs),
        score_batch,
        f"doc_id long, toxic boolean, {probability_schema}",
        SMALL_SLICE_BYTES,
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` would flag as toxic, keeping all columns. Uses one pass and no join."""
    ship_package(docs.sparkSession)
    chain_bc = docs.sparkSession.sparkContext.broadcast(chain)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_batches(batches, SMALL_SLICE_BYTES):
            yield chunk.filter(
                chain_bc.value.probabilities(chunk["text"])[:, -1] < threshold
            )

    docs = docs.withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(filter_batches, docs.schema)


def out_of_fold_probabilities(
    design: Design, y_true: np.ndarray, fold_ids: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a classifier fitted on the other folds."""
    probabilities = np.zeros(len(y_true))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        probabilities[held_out] = design.probabilities(
            _fit_link(design, np.where(held_out, np.nan, y_true))
        )[held_out]
    return probabilities


def _fit_link(design: Design, y_true: np.ndarray) -> np.ndarray:
    has_label = ~np.isnan(y_true)
    design = design.of_rows(has_label)
    y_true = y_true[has_label]
    base_rate = y_true.sum() / max(len(y_true), 1)
    feature_mask = _is_positive_indicator(
        design.column_sums(y_true), design.column_sums(1 - y_true), base_rate
    )
    return fit_logistic(design.of_entries(feature_mask[design.columns]), y_true)


def _is_positive_indicator[Counts: (Column, np.ndarray)](
    positives: Counts, negatives: Counts, base_rate: float
) -> Counts:
    """Check whether a feature's per-class document counts show a significant positive association with a category."""
    excess = positives * (1 - base_rate) - negatives * base_rate
    is_significant = excess * excess > (positives + negatives) * (
        _MIN_CHI_SQUARE * base_rate * (1 - base_rate)
    )
    return (
        is_significant
        & (positives * (1 - base_rate) > negatives * (_MIN_ODDS_RATIO * base_rate))
        & (positives > 1)
    )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, targets: list[str], max_rows: int
) -> tuple[DataFrame, dict[str, float]]:
    """Return a deduplicated sample of labelled texts and the base rate of each category."""
    label_aggs = {target: f"max({target})" for target in targets}
    doc_labels = summarise(
        labels.dropna(how="all", subset=targets), ["doc_id"], **label_aggs
    )
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.where("text IS NOT NULL").join(
        sampled_labels.hint("broadcast"), "doc_id"
    )
    base_rate_aggs = {target: f"coalesce(avg({target}), 0D)" for target in targets}
    return materialize_and_measure(
        summarise(texts, ["text"], **label_aggs), **base_rate_aggs
    )


def _select_features(
    sample: DataFrame, base_rates: dict[str, float], max_features: int
) -> np.ndarray:
    count_cols = [f"{target}_{value}" for target in base_rates for value in (1, 0)]

    def count_features(batch: pa.RecordBatch) -> list:
        tokens, hashes = _extract_features(batch["text"])
        features, feature_indices = np.unique(hashes, return_inverse=True)
        design = _build_presence_matrix(
            tokens, feature_indices.reshape(hashes.shape), len(features)
        )
        label_arrays = [batch[target].fill_null(-1).to_numpy() for target in base_rates]
        return [
            features,
            *(
                design.column_sums(y_true == value)
                for y_true in label_arrays
                for value in (1, 0)
            ),
        ]

    batch_counts = map_texts(
        sample,
        count_features,
        ", ".join(f"{name} long" for name in ["feature", *count_cols]),
        SMALL_SLICE_BYTES,
    )
    total_counts = summarise(
        batch_counts, ["feature"], **{name: f"sum({name})" for name in count_cols}
    )
    scores = [
        _association_score(
            F.col(f"{target}_1"), F.col(f"{target}_0"), base_rates[target]
        ).alias(target)
        for target in base_rates
    ]
    candidates = materialize(
        total_counts.select("feature", *scores).dropna(
            how="all", subset=list(base_rates)
        )
    )
    top_features = [
        candidates.dropna(subset=target)
        .orderBy(F.desc(target), "feature")
        .limit(max_features)
        .toArrow()["feature"]
        for target in base_rates
    ]
    release(candidates)
    return np.unique(np.concatenate([features.to_numpy() for features in top_features]))


def _association_score(
    positives: Column, negatives: Column, base_rate: float
) -> Column:
    excess = positives * (1 - base_rate) - negatives * base_rate
    return F.when(
        _is_positive_indicator(positives, negatives, base_rate),
        excess / F.sqrt(positives + negatives),
    )


def _collect_examples(
    sample: DataFrame, features: np.ndarray, targets: list[str]
) -> tuple[Design, pa.Table]:
    """Collect the sample's design matrix and labels, sorted by text hash for a deterministic order."""

    def vectorize_batch(batch: pa.RecordBatch) -> list:
        design = _build_design_matrix(features, batch["text"])
        feature_indices = pa.LargeListArray.from_arrays(
            np.searchsorted(design.rows, np.arange(len(batch) + 1)), design.columns
        )
        return [
            batch["place"],
            feature_indices,
            design.numbers[:, 1],
            *(batch[target] for target in targets),
        ]

    schema = ", ".join(
        [
            "place long, present array<int>, length double",
            *(f"{target} int" for target in targets),
        ]
    )
    keyed_sample = sample.selectExpr("*", "xxhash64(text) AS place")
    examples = (
        map_texts(keyed_sample, vectorize_batch, schema, SMALL_SLICE_BYTES)
        .toArrow()
        .sort_by("place")
    )
    feature_indices = examples["present"].combine_chunks()
    dense_features = np.column_stack(
        [np.ones(len(examples)), examples["length"].to_numpy()]
    )
    design = Design(
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
        len(features),
        dense_features,
    )
    return design, examples


def _extract_features(texts: pa.Array) -> tuple[Tokens, np.ndarray]:
    """Tokenize texts into lowercase words and punctuation runs, and hash each distinct token and its stems."""
    tokens = Words.of(texts).tokens().normalised(r"[^\pL\pM\pN]+", r" \0 ")
    stem_hashes = [
        ~hash_strings(pc.utf8_slice_codeunits(tokens.vocabulary, 0, length))
        for length in _STEM_LENGTHS
    ]
    return tokens, np.stack([hash_strings(tokens.vocabulary), *stem_hashes]).view(
        np.int64
    )


def _build_design_matrix(features: np.ndarray, texts: pa.Array) -> Design:
    tokens, hashes = _extract_features(texts)
    feature_indices = (
        pc.index_in(hashes.ravel(), pa.array(features)).fill_null(-1).to_numpy()
    )
    return _build_presence_matrix(
        tokens, feature_indices.reshape(hashes.shape), len(features)
    )


def _build_presence_matrix(
    tokens: Tokens, places: np.ndarray, n_features: int
) -> Design:
    """Build a sparse binary document-feature matrix with dense intercept and log-length columns.

    ``places`` holds the feature indices of each distinct token (-1 for none).
    """
    columns = places[:, tokens.codes]
    flat_indices = np.sort((tokens.owners * n_features + columns)[columns >= 0])
    rows, columns = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) != 0], max(n_features, 1)
    )
    return Design(
        rows,
        columns,
        n_features,
        np.column_stack([np.ones(len(tokens.counts)), np.log10(tokens.counts + 1)]),
    )
