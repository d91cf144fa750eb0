"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen, Linden and Jauhiainen, "HeLI, a word-based backoff method for language
identification", 2016. A word is a lowercased sequence of letters and combining marks.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.corpus import BROADCAST_ROWS, select_id_and_text, map_texts
from landfall.llm.words import (
    RollingHash,
    RaggedLayout,
    Tokens,
    Words,
    lengths_to_offsets,
    concat_ranges,
    hash_strings,
)
from landfall.operators.grouping import summarise
from landfall.operators.hashing import mix64
from landfall.storage.scratch import materialize, materialize_and_measure, release

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Feature level for whole words. An n-gram's level is its length.
_WORD_LEVEL = 0

# A feature unseen in a language is treated as this many times rarer than the model's minimum possible frequency.
_UNSEEN_PENALTY = 10

_COUNT_SCHEMA = "lang string, level int, feature long, n long"
_PARTIAL_SCORE_SCHEMA = "doc_id long, n_words long, has_letter boolean, totals array<double>, words array<string>"
_PREDICTION_SCHEMA = "doc_id long, lang_pred string, score double"


@dataclass(frozen=True)
class _FeatureTable:
    """Sorted features for one level, each with a language and a gain (log frequency above the unseen baseline)."""

    features: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    def plus(self, entries: pa.Table) -> "_FeatureTable":
        """Return a new table with the given ``feature, language, gain`` rows added."""
        existing = {
            "feature": self.features,
            "language": self.languages,
            "gain": self.gains,
        }
        columns = [
            np.concatenate([values, entries[name].to_numpy()])
            for name, values in existing.items()
        ]
        order = np.argsort(columns[0], kind="stable")
        return _FeatureTable(*(column[order] for column in columns))

    def has(self, features: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.features, features, "right") > np.searchsorted(
            self.features, features
        )

    def mean_gains(
        self, features: np.ndarray, word_ids: np.ndarray, shape: tuple[int, int]
    ) -> np.ndarray:
        """Return the mean gain per word and language, ignoring features that are not in the table."""
        starts = np.searchsorted(self.features, features)
        entry_counts = np.searchsorted(self.features, features, "right") - starts
        entry_indices = concat_ranges(starts, entry_counts)
        flat_indices = (
            np.repeat(word_ids, entry_counts) * shape[1] + self.languages[entry_indices]
        )
        totals = np.bincount(
            flat_indices, self.gains[entry_indices], shape[0] * shape[1]
        ).reshape(shape)
        return (
            totals
            / np.maximum(
                np.bincount(word_ids[entry_counts > 0], minlength=shape[0]), 1
            )[:, None]
        )


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log frequencies, with common words in ``tables[0]`` and common n-grams in ``tables[n]``.

    Any remaining features are in the materialized ``rare`` DataFrame. A feature's entries are never split across both.
    """

    languages: tuple[str, ...]
    tables: tuple[_FeatureTable, ...]
    rare: DataFrame | None = None

    def identify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the predicted language and confidence for each text. Runs on Spark if the model has rare features."""
        if not self.languages:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        if self.rare is not None:
            docs = pa.table(
                {"doc_id": np.arange(len(texts)), "text": texts.cast(pa.string())}
            )
            predictions = (
                identify_languages(self.rare.sparkSession.createDataFrame(docs), self)
                .toArrow()
                .sort_by("doc_id")
            )
            return (
                predictions["lang_pred"].combine_chunks(),
                predictions["score"].to_numpy(),
            )
        words = _tokenize_alphabetic(texts)
        return self._decide(
            _sum_gains_per_text(words, self._word_gains(words.vocabulary)),
            words.counts,
            _has_letter(texts),
        )

    def _decide(
        self, totals: np.ndarray, n_words: np.ndarray, has_letter: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        # Words within a text are strongly correlated, so use sqrt(n) as the effective sample size.
        logits = totals / np.sqrt(np.maximum(n_words, 1))[:, None]
        confidence = 1 / np.exp(logits - logits.max(axis=1, keepdims=True)).sum(axis=1)
        language_ids = np.where(has_letter, totals.argmax(axis=1), len(self.languages))
        return (
            pa.array([*self.languages, UNDETERMINED]).take(language_ids),
            confidence * has_letter,
        )

    def _whole_word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        shape = (len(vocabulary), len(self.languages))
        return self.tables[_WORD_LEVEL].mean_gains(
            _as_int64(hash_strings(vocabulary)), np.arange(shape[0]), shape
        )

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        gains = self._whole_word_gains(vocabulary)
        for length in range(len(self.tables) - 1, 0, -1):
            unknown = np.flatnonzero(~gains.any(axis=1))
            features, word_ids = _PaddedWordChars(vocabulary.take(unknown)).ngrams(
                length
            )
            gains[unknown] = self.tables[length].mean_gains(
                features, word_ids, (len(unknown), len(self.languages))
            )
        return gains

    def _score_common_words(self, batch: pa.RecordBatch) -> list:
        """Return ``_PARTIAL_SCORE_SCHEMA`` columns with each text's common-word totals and its unscored words."""
        words = _tokenize_alphabetic(batch["text"])
        gains = self._whole_word_gains(words.vocabulary)
        totals = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * gains.shape[1],
            _sum_gains_per_text(words, gains).ravel(),
        )
        is_unscored = ~gains.any(axis=1)[words.codes]
        unscored = pa.ListArray.from_arrays(
            lengths_to_offsets(is_unscored)[words.bounds],
            words.vocabulary.take(words.codes[is_unscored]),
        )
        return [
            batch["doc_id"],
            words.counts,
            _has_letter(batch["text"]),
            totals,
            unscored,
        ]

    def _missing_ngrams(self, unseen_words: pa.RecordBatch) -> list:
        """Return ``row, level, feature`` for n-grams not held in memory, backing off until a word has a common one."""
        unknown = np.arange(len(unseen_words))
        missing = [np.empty((3, 0), np.int64)]
        for length in range(len(self.tables) - 1, 0, -1):
            features, word_ids = _PaddedWordChars(
                unseen_words["text"].take(unknown)
            ).ngrams(length)
            is_common = self.tables[length].has(features)
            missing.append(
                np.stack([unknown[word_ids], np.full(len(word_ids), length), features])[
                    :, ~is_common
                ]
            )
            unknown = np.delete(unknown, word_ids[is_common])
        row_indices, levels, features = np.hstack(missing)
        return [unseen_words["row"].take(row_indices), levels, features]

    def _finish(self, batch: pa.RecordBatch) -> list:
        """Add the rare-word ``gains`` and the gains of unseen words in ``text`` to ``totals``, then predict."""
        ngrams = pa.Table.from_struct_array(batch["ngrams"].flatten())
        ngrams = ngrams.group_by(ngrams.column_names, use_threads=False).aggregate([])
        tables = tuple(
            table.plus(ngrams.filter(pc.field("level") == n))
            for n, table in enumerate(self.tables)
        )
        unseen_words = Words.of(batch["text"]).tokens()
        rare_gains = batch["gains"].flatten()
        totals = batch["totals"].flatten().to_numpy().reshape(len(batch), -1)
        totals = totals + _sum_gains_per_text(
            unseen_words,
            replace(self, tables=tables)._word_gains(unseen_words.vocabulary),
        )
        row_indices = np.repeat(
            np.arange(len(batch)),
            batch["gains"].value_lengths().fill_null(0).to_numpy(),
        )
        np.add.at(
            totals,
            (row_indices, rare_gains.field("language").to_numpy()),
            rare_gains.field("gain").to_numpy(),
        )
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        return [
            batch["doc_id"],
            *self._decide(totals, batch["n_words"].to_numpy(), has_letter),
        ]


def train_language_model(
    examples: DataFrame, longest_ngram: int = 4, max_entries: int = 4_000_000
) -> LanguageModel:
    """Train a model from the word and n-gram counts of ``examples``, which has ``text`` and ``lang`` columns.

    Rows with a null in either column or no words are ignored; duplicate rows are counted each time. Word counts are
    pre-aggregated before the shuffle, and n-grams are counted over the vocabulary rather than the corpus.

    No features are pruned. Small models are held entirely in memory. Large models keep up to ``max_entries`` common
    feature entries in memory and the rest in a scratch table until the application ends. Raises ``ValueError`` if
    there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = examples.selectExpr(
        "string(lang) AS lang", "string(text) AS text"
    ).dropna()
    word_counts = map_texts(labelled, _count_words, "lang string, text string, n long")
    vocabulary = materialize(summarise(word_counts, ["lang", "text"], n="sum(n)"))
    ngram_counts = map_texts(
        vocabulary, partial(_count_ngrams, longest_ngram=longest_ngram), _COUNT_SCHEMA
    )
    ngrams = materialize(
        summarise(ngram_counts, ["lang", "level", "feature"], n="sum(n)")
    )
    counts = vocabulary.withColumn("level", F.lit(_WORD_LEVEL)).unionByName(
        ngrams, allowMissingColumns=True
    )

    levels = range(longest_ngram + 1)
    totals = (
        summarise(counts, ["lang", "level"], total="sum(n)")
        .limit(MAX_LANGUAGES * len(levels) + 1)
        .toArrow()
    )
    languages = sorted(set(totals["lang"].to_pylist()))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The examples name more than {MAX_LANGUAGES} languages")

    min_frequency = 1 / max(
        [max_entries / max(len(totals), 1), *totals["total"].to_pylist()]
    )
    totals = totals.append_column(
        "language", pc.index_in(totals["lang"], pa.array(languages, pa.string()))
    )
    counts_with_totals = counts.join(
        examples.sparkSession.createDataFrame(totals).hint("broadcast"),
        ["lang", "level"],
    )
    entries_expr = f"collect_list(struct(language, float(ln(n / total / {min_frequency / _UNSEEN_PENALTY:e})) AS gain))"
    features, metrics = materialize_and_measure(
        summarise(
            counts_with_totals,
            ["level", "feature", "text"],
            share="avg(n / total)",
            entries=entries_expr,
        ),
        entry_count="coalesce(sum(size(entries)), 0)",
    )
    release(vocabulary, ngrams)
    if metrics["entry_count"] > min(max_entries, BROADCAST_ROWS):
        return _build_split_model(features, languages, levels, max_entries)
    tables = tuple(_build_feature_table(features, level) for level in levels)
    release(features)
    return LanguageModel(tuple(languages), tables)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row, based only on its full ``text``.

    A word seen in any language is scored by its log frequency in each. Out-of-vocabulary words back off to the mean
    score of their longest known n-grams. The language with the highest total is predicted, with ties broken
    alphabetically. ``score`` is that language's softmax confidence, from 0 to 1.

    Common words are scored map-side. If the model has rare features, the remaining words are looked up with a join.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the model has no languages.
    Null ids and duplicate rows are preserved.
    """
    texts = select_id_and_text(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        replace(model, rare=None)
    )
    if model.rare is None:
        return map_texts(
            texts,
            lambda batch: [
                batch["doc_id"],
                *broadcast_model.value.identify(batch["text"]),
            ],
            _PREDICTION_SCHEMA,
        )

    partial_scores = map_texts(
        texts,
        lambda batch: broadcast_model.value._score_common_words(batch),
        _PARTIAL_SCORE_SCHEMA,
    )
    # Ids may be null or duplicated, so add a surrogate key and materialize it to keep it stable.
    partial_scores = materialize(
        partial_scores.withColumn("row", F.monotonically_increasing_id())
    )
    word_lookups = materialize(_look_up_rare_words(partial_scores, model.rare))
    words = summarise(
        word_lookups,
        ["row"],
        gains="collect_list(struct(language, gain)) FILTER (WHERE text IS NULL)",
        text="array_join(sort_array(collect_list(repeat(text || ' ', int(n)))), '')",
    )
    unseen_words = word_lookups.where("text IS NOT NULL").select("row", "text")
    missing_ngrams = map_texts(
        unseen_words,
        lambda batch: broadcast_model.value._missing_ngrams(batch),
        "row long, level int, feature long",
    )
    matched_ngrams = missing_ngrams.join(model.rare, ["level", "feature"]).selectExpr(
        "row", "level", "feature", "inline(entries)"
    )
    ngrams = summarise(
        matched_ngrams,
        ["row"],
        ngrams="collect_set(struct(level, feature, language, gain))",
    )
    scoring_inputs = (
        partial_scores.drop("words")
        .join(words, "row", "left")
        .join(ngrams, "row", "left")
    )
    return map_texts(
        scoring_inputs,
        lambda batch: broadcast_model.value._finish(batch),
        _PREDICTION_SCHEMA,
    )


class _PaddedWordChars:
    """Code points for an array of words, with each word padded by a space on both sides."""

    def __init__(self, words: pa.Array):
        padded = "".join(f" {word} " for word in words.to_numpy(zero_copy_only=False))
        self._characters = np.frombuffer(padded.encode("utf-32-le"), "<u4")
        self._words = RaggedLayout(
            lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
        )
        self._hashes = RollingHash(mix64(self._characters.astype(np.uint64)))

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word index of each n-gram, excluding the space unigram."""
        starts = (
            self._words.window_starts(length)
            if length > 1
            else np.flatnonzero(self._characters != ord(" "))
        )
        return _as_int64(self._hashes.at(starts, length)), self._words.owners[starts]


def _tokenize_alphabetic(texts: pa.Array) -> Tokens:
    return Words.of(texts).tokens().normalised(r"[^\pL\pM]+")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\pL")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _sum_gains_per_text(words: Tokens, gains: np.ndarray) -> np.ndarray:
    """Sum the word gains per text and language."""
    return np.column_stack(
        [
            np.bincount(words.owners, gain[words.codes], len(words.counts))
            for gain in gains.T
        ]
    )


def _as_int64(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def _count_words(examples: pa.RecordBatch) -> list:
    words = _tokenize_alphabetic(examples["text"])
    languages = examples["lang"].dictionary_encode()
    pair_keys = (
        words.codes.astype(np.int64) * len(languages.dictionary)
        + languages.indices.to_numpy()[words.owners]
    )
    pair_keys, counts = np.unique(pair_keys, return_counts=True)
    word_ids, language_ids = np.divmod(pair_keys, len(languages.dictionary))
    return [
        languages.dictionary.take(language_ids),
        words.vocabulary.take(word_ids),
        counts,
    ]


def _count_ngrams(vocabulary: pa.RecordBatch, longest_ngram: int) -> list:
    if not longest_ngram:
        return [[], [], [], []]
    word_chars = _PaddedWordChars(vocabulary["text"])
    languages = vocabulary["lang"].dictionary_encode()

    def aggregate_level(
        level: int, features: np.ndarray, word_ids: np.ndarray
    ) -> pa.Table:
        ngrams = pa.table(
            {
                "lang": languages.indices.take(word_ids),
                "feature": features,
                "n": vocabulary["n"].take(word_ids),
            }
        )
        totals = ngrams.group_by(["lang", "feature"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        return totals.append_column("level", pa.repeat(level, len(totals)))

    counts = pa.concat_tables(
        [aggregate_level(n, *word_chars.ngrams(n)) for n in range(1, longest_ngram + 1)]
    )
    language_ids, *columns = (
        counts[name].combine_chunks() for name in ("lang", "level", "feature", "n_sum")
    )
    return [languages.dictionary.take(language_ids), *columns]


def _build_split_model(
    features: DataFrame, languages: list[str], levels: range, max_entries: int
) -> LanguageModel:
    """Collect the common features to the driver and leave the rare ones in the materialized table.

    For each level, words last, the remaining entry budget is split across the languages and remaining levels.
    Features with a mean relative frequency of at least 1 / quota are collected, which keeps the level within budget.
    """
    budget = max_entries
    tables = {}
    is_rare = F.lit(False)
    for level in [*levels[1:], _WORD_LEVEL]:
        is_common = F.col("share") * budget >= len(languages) * (
            len(levels) - len(tables)
        )
        tables[level] = _build_feature_table(features.where(is_common), level)
        budget -= len(tables[level].features)
        is_rare |= (F.col("level") == level) & ~is_common
    return LanguageModel(
        tuple(languages),
        tuple(tables[level] for level in levels),
        features.where(is_rare),
    )


def _build_feature_table(features: DataFrame, level: int) -> _FeatureTable:
    key = "text" if level == _WORD_LEVEL else "feature"
    entries = (
        features.where(features.level == level)
        .selectExpr(key, "inline(entries)")
        .toArrow()
    )
    if level == _WORD_LEVEL:
        entries = entries.append_column(
            "feature",
            pa.array(_as_int64(hash_strings(entries["text"].combine_chunks()))),
        )
    return _FeatureTable(
        np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.float32)
    ).plus(entries)


def _look_up_rare_words(
    partial_scores: DataFrame, rare_features: DataFrame
) -> DataFrame:
    """For each ``row``, return the total rare-word ``gain`` per ``language`` and the count of each unseen ``text``."""
    words = partial_scores.selectExpr("row", "explode(words) AS text")
    joined = words.join(
        rare_features.where(rare_features.level == _WORD_LEVEL).select(
            "text", "entries"
        ),
        "text",
        "left",
    )
    entries = joined.selectExpr(
        "row", "if(entries IS NULL, text, NULL) AS text", "inline_outer(entries)"
    )
    return summarise(
        entries, ["row", "language", "text"], gain="sum(gain)", n="count(*)"
    )
