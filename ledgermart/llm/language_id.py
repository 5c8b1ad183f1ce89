"""Language identification using logistic regression on TF-IDF-weighted character n-grams."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, xxhash64

from ledgermart.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, run_start_mask
from ledgermart.llm.batches import map_text_batches, prepare_workers, to_struct_array
from ledgermart.llm.counting import count_buckets
from ledgermart.llm.expressions import expand_struct
from ledgermart.llm.ftrl import Example, Ftrl, fit_temperature, softmax
from ledgermart.operators.frames import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_CALIBRATION_INTERVAL = 5
_HASH_MULTIPLIER = np.uint32(GOLDEN_RATIO_64 >> 32)
_SPACE = ord(" ")


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` features.

    Letters are lowercased, and each run of characters other than letters and combining marks becomes one space.
    """

    longest: int = 3
    bits: int = 17

    @property
    def features(self) -> int:
        return 1 << self.bits

    def counts(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct features and their counts for each text, without truncating it."""
        characters, offsets = self._spelled(texts)
        ngrams = np.empty((self.longest, len(characters) - self.longest + 1), np.uint32)
        hashes = np.ones(ngrams.shape[1], np.uint32)
        for n in range(self.longest):
            hashes = (
                (hashes ^ hashes >> 15) + characters[n : n + len(hashes)]
            ) * _HASH_MULTIPLIER
            ngrams[n] = hashes >> (32 - self.bits)
        for start, end in pairwise(offsets.tolist()):
            features = np.sort(ngrams[:, start : end - self.longest + 1], axis=None)
            run_starts = np.flatnonzero(run_start_mask(features))
            yield features[run_starts], np.diff(run_starts, append=len(features))

    def vectors(
        self, texts: pa.Array, idf: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the features and L2-normalized TF-IDF values for each text."""
        for features, counts in self.counts(texts):
            values = np.sqrt(counts, dtype=np.float32) * idf.take(features)
            yield features, values / np.sqrt(values @ values)

    def _spelled(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized code points and offsets of all texts. Padding stops n-grams from spanning texts."""
        padded = [f" {text or ''}{' ' * self.longest}" for text in texts.to_pylist()]
        offsets = lengths_to_offsets([len(text) for text in padded])
        characters = _build_normalization_table().take(
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        )
        is_repeated_space = (characters == _SPACE) & ~run_start_mask(characters)
        is_repeated_space[offsets[:-1, None] - np.arange(self.longest)] = False
        return characters[~is_repeated_space], offsets - np.searchsorted(
            np.flatnonzero(is_repeated_space), offsets
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A trained language classifier.

    ``used`` lists the features with a nonzero weight after regularization. ``weights`` has one row per used
    feature and one column per language.
    """

    languages: tuple[str, ...]
    grams: CharNgramHasher
    idf: np.ndarray
    used: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        def predict_language(
            text: str | None, features: np.ndarray, values: np.ndarray
        ) -> tuple[str, float]:
            if not self.languages or not any(map(str.isalpha, text or "")):
                return UNDETERMINED, 0.0
            logits = values @ self._by_feature.take(features, axis=0)
            probabilities = softmax(logits.astype(np.float64) / self.temperature)
            return self.languages[probabilities.argmax()], probabilities.max()

        vectors = self.grams.vectors(texts, self.idf)
        languages, scores = zip(
            *(
                predict_language(text, *vector)
                for text, vector in zip(texts.to_pylist(), vectors)
            )
        )
        return to_struct_array(lang_pred=pa.array(languages), score=pa.array(scores))

    @cached_property
    def _by_feature(self) -> np.ndarray:
        weights = np.zeros((self.grams.features, len(self.languages)), np.float32)
        weights[self.used] = self.weights
        return weights


def fit_language_model(
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "lang",
    max_examples: int = 10_000,
    hasher: CharNgramHasher = CharNgramHasher(),
    learner: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train on labelled rows whose text contains a letter. If there are none, return a model with no languages.

    Document frequencies are computed over all eligible rows. The weights are fitted in a single task on at most
    ``max_examples`` full texts, with an equal quota for each of up to ``MAX_LANGUAGES`` languages, sampled by a
    hash of ``key`` and text. Every fifth example per language is held out for temperature calibration.
    """
    spark = labelled.sparkSession
    rows = labelled.select(
        xxhash64(key, text), col(text).cast("string"), col(label).cast("string")
    )
    rows = rows.toDF("draw", "text", "language").filter(
        isnotnull("language") & has_letter("text")
    )
    language_counts = dict(
        rows.groupBy("language")
        .count()
        .orderBy("language")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(language_counts) > min(MAX_LANGUAGES, max_examples):
        raise ValueError(
            f"{label} has more than {min(MAX_LANGUAGES, max_examples)} values"
        )
    if not language_counts:
        return LanguageModel(
            (),
            hasher,
            np.ones(hasher.features, np.float32),
            np.zeros(0, int),
            np.zeros((0, 0)),
            1.0,
        )

    def extract_features(texts: pa.Array) -> np.ndarray:
        return np.concatenate([features for features, _ in hasher.counts(texts)])

    doc_frequencies = count_buckets(
        rows.select("text"), extract_features, hasher.features
    )
    idf = 1 + np.log(
        (1 + sum(language_counts.values())) / (1 + doc_frequencies), dtype=np.float32
    )
    broadcast_idf = spark.sparkContext.broadcast(idf)
    quota = max_examples // len(language_counts)

    def vectorize(texts: pa.Array) -> pa.StructArray:
        features, values = zip(*hasher.vectors(texts, broadcast_idf.value))
        return to_struct_array(
            features=pa.array(map(bytes, features)), values=pa.array(map(bytes, values))
        )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, temperature = _train(
            batches, quota, learner, hasher.features, len(language_counts)
        )
        nonzero_features = np.flatnonzero(weights.any(axis=1))
        yield pa.record_batch(
            dict(
                used=[nonzero_features.tobytes()],
                weights=[weights[nonzero_features].tobytes()],
                temperature=[temperature],
            )
        )

    vector = map_text_batches(vectorize, "features binary, values binary", col("text"))
    examples = expand_struct(
        _sample_per_language(rows, language_counts, quota), vector
    ).select("label", "draw", "features", "values")
    [model_row] = (
        examples.repartition(1)
        .mapInArrow(train, "used binary, weights binary, temperature double")
        .collect()
    )
    weights = np.frombuffer(model_row.weights, np.float32).reshape(
        -1, len(language_counts)
    )
    return LanguageModel(
        tuple(language_counts),
        hasher,
        idf,
        np.frombuffer(model_row.used, np.int64),
        weights,
        model_row.temperature,
    )


def identify_languages(
    documents: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score`` to each row, replacing columns with those names.

    Predictions use the full text and no other columns. Nulls and texts without letters get ``und`` and a score
    of 0, as does every row if the model has no languages. Ties go to the language that sorts first. No shuffle
    is needed, and the broadcast model has at most one weight per feature and language.
    """
    prepare_workers(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    prediction = map_text_batches(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
        col(text),
    )
    return expand_struct(documents, prediction)


def has_letter(text: str) -> Column:
    return col(text).rlike(r"\p{L}")


@cache
def _build_normalization_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to a space."""
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else _SPACE
        for c in characters
    )
    return np.fromiter(normalized, np.uint32)


def _sample_per_language(
    rows: DataFrame, language_counts: dict[str, int], quota: int
) -> DataFrame:
    """Sample slightly more than ``quota`` rows per language by lowest hash, adding the language index as ``label``."""
    target_size = quota + 5 * quota**0.5 + 10
    rates = [
        (language, label, target_size / count)
        for label, (language, count) in enumerate(language_counts.items())
    ]
    rates_df = broadcast(
        create_literal_df(
            rows.sparkSession, "language string, label int, rate double", rates
        )
    )
    return (
        rows.join(rates_df, "language")
        .filter("draw / power(2, 64) + 0.5 <= rate")
        .dropDuplicates(["label", "draw"])
    )


def _train(
    batches: Iterator[pa.RecordBatch],
    quota: int,
    learner: Ftrl,
    num_features: int,
    num_classes: int,
) -> tuple[np.ndarray, float]:
    training_set, calibration_set = [], []
    rows = sorted(row for batch in batches for row in zip(*batch.to_pydict().values()))
    for label, language_rows in groupby(rows, lambda row: row[0]):
        for row_number, (_, _, features, values) in enumerate(
            islice(language_rows, quota), start=1
        ):
            example = Example(
                label,
                np.frombuffer(features, np.uint32),
                np.frombuffer(values, np.float32),
            )
            (
                training_set if row_number % _CALIBRATION_INTERVAL else calibration_set
            ).append(example)
    weights = learner.fit(training_set, num_features, num_classes)
    logits = np.array(
        [example.values @ weights[example.features] for example in calibration_set],
        np.float64,
    )
    return weights, fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )
