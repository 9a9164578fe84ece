"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in a single pass. The model is a broadcast matrix
of log probabilities with one row per language. Each batch of texts is a sparse matrix of n-gram
occurrences, which is multiplied by the model to get per-text log likelihoods.
"""

import unicodedata
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklake.llm.arrays import (
    SEPARATOR,
    Ragged,
    to_code_points,
    ngram_buckets,
    translate,
)
from ticklake.llm.batches import apply_text_kernel, to_struct_array
from ticklake.llm.training import count_buckets_by_class

UNDETERMINED = "und"

NGRAM_LENGTHS = (1, 2, 3, 4)
BUCKET_BITS = 17

# Each language takes 512 KiB, so this caps the broadcast at 128 MiB.
MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and per-bucket log probabilities for each language."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its posterior probability."""
        indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            posteriors = self._posteriors(texts.filter(has_letters))
            indices[has_letters], scores[has_letters] = posteriors.argmax(
                0
            ), posteriors.max(0)
        labels = pa.array([*self.languages, UNDETERMINED])
        return to_struct_array(lang_pred=labels.take(indices), score=scores)

    def _posteriors(self, texts: pa.Array) -> np.ndarray:
        """Compute language posteriors, normalised with an extra noise class of uniform n-grams.

        The noise class prevents overconfident predictions for scripts not seen in training.
        """
        log_joint = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        noise_log_joint = np.full(len(texts), self.log_priors.min())
        for ngrams in _extract_ngrams(texts):
            noise_log_joint -= ngrams.sizes * np.log(2.0**BUCKET_BITS)
            for language_log_joint, bucket_log_probs in zip(
                log_joint, self.log_probabilities
            ):
                language_log_joint += ngrams.holding(
                    bucket_log_probs.take(ngrams.values)
                ).sums()
        return np.exp(log_joint - np.logaddexp.reduce([*log_joint, noise_log_joint]))


def fit_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang", smoothing: float = 0.1
) -> LanguageModel:
    """Train on rows with non-null `text` and `language`. Return an empty model if none exist."""
    labelled = docs.select(
        F.col(text).alias("text"), F.col(language).alias("language")
    ).dropna()
    language_counts = (
        labelled.groupBy("language").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language} has more than {MAX_LANGUAGES} different values."
        )
    if not language_counts:
        return LanguageModel((), np.zeros(0), np.zeros((0, 2**BUCKET_BITS), np.float32))

    languages, doc_counts = zip(*sorted(language_counts))
    label = F.array_position(F.lit(list(languages)), F.col("language")) - 1
    counts = smoothing + count_buckets_by_class(
        labelled.withColumn("label", label),
        len(languages),
        _extract_flat_ngrams,
        BUCKET_BITS,
    )
    log_probs = np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32)
    return LanguageModel(
        languages, np.log(np.divide(doc_counts, sum(doc_counts))), log_probs
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language as `lang_pred` and its probability as `score`.

    Null texts and texts without letters are `UNDETERMINED` with score 0, as are all texts if the
    model is empty. Ties go to the language whose name sorts first.
    """
    prediction = _predict_language(docs, model, text)
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all languages in the model. No columns are added.
    """
    prediction = _predict_language(docs, model, text)
    allowed = list(model.languages if languages is None else languages)
    return docs.where(
        prediction["lang_pred"].isin(allowed) & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return apply_text_kernel(
        text,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _extract_ngrams(texts: pa.Array) -> list[Ragged]:
    """Return hashed character n-grams for each n-gram length.

    Runs of non-letters collapse to one separator, so digits and symbols only mark word boundaries.
    """
    codes = translate(to_code_points(texts), _normalize_letter)
    codes = codes.where((codes.values != SEPARATOR) | ~codes.repeats())
    return [ngram_buckets(codes, length, BUCKET_BITS) for length in NGRAM_LENGTHS]


def _extract_flat_ngrams(texts: pa.Array) -> np.ndarray:
    return np.concatenate([ngrams.values for ngrams in _extract_ngrams(texts)])


def _normalize_letter(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SEPARATOR
