"""Test language identification against a reference naive Bayes model and on held-out texts."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import SYLLABLES, make_document, create_documents_df, prose
from tests.rows import values
from ticklake.llm import language_id
from ticklake.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)


@pytest.fixture(scope="module")
def model(spark) -> language_id.LanguageModel:
    rng = random.Random(15)
    languages = [*SYLLABLES, "north"] * 30
    rows = [
        make_document(0, prose(rng, 80, language), lang=language)
        for language in languages
    ]
    rows += [
        make_document(1, "αβγ δεζ", lang=None),
        make_document(None, None, lang="east"),
    ]
    return fit_language_model(create_documents_df(spark, rows))


def ngrams(text: str) -> list[str]:
    padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
    return [padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)]


def test_scores_match_reference_naive_bayes(spark):
    train_texts = {"x": ["Abba, cab!", "abc"], "y": ["bab 12 ca"]}
    rows = [
        make_document(0, text, lang=lang)
        for lang, texts in train_texts.items()
        for text in texts
    ]
    fitted_model = fit_language_model(create_documents_df(spark, rows), smoothing=5)
    n_buckets = 2**language_id.BUCKET_BITS

    def joint_probability(text: str, lang: str) -> float:
        counts = Counter(
            ngram for train_text in train_texts[lang] for ngram in ngrams(train_text)
        )
        likelihoods = (
            (counts[ngram] + 5) / (counts.total() + 5 * n_buckets)
            for ngram in ngrams(text)
        )
        return len(train_texts[lang]) / 3 * math.prod(likelihoods)

    for text in ("ab", "Bab?", "ca ca", "q"):
        noise_prob = n_buckets ** -len(ngrams(text)) / 3
        joint_probs = {lang: joint_probability(text, lang) for lang in train_texts}
        best_lang = max(joint_probs, key=joint_probs.get)
        score = pytest.approx(
            joint_probs[best_lang] / (sum(joint_probs.values()) + noise_prob), rel=1e-4
        )
        assert fitted_model.predict(pa.array([text])).to_pylist() == [
            {"lang_pred": best_lang, "score": score}
        ]


def test_identifies_language_of_short_held_out_texts(spark, model):
    rng = random.Random(16)
    languages = list(SYLLABLES) * 100
    rows = [
        make_document(0, prose(rng, 5, language), lang=language)
        for language in languages
    ]
    predictions = identify_languages(create_documents_df(spark, rows), model)
    assert predictions.where("lang = lang_pred AND score > 0.9").count() >= 297


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(17)
    text = f"{prose(rng, 40_000, 'north')} {prose(rng, 120_000, 'south')}"
    predictions = identify_languages(create_documents_df(spark, [text]), model)
    assert values(predictions, "lang_pred") == ["south"]


def test_drops_texts_without_letters_or_in_unknown_script(spark, model):
    rng = random.Random(18)
    known_language_texts = [prose(rng, 20, "north"), prose(rng, 20, "east")]
    docs = create_documents_df(
        spark, [None, "", "12 + 3 \u0301", "αβγδεζ ηθικλμ", *known_language_texts]
    )
    scores = values(identify_languages(docs, model), "doc_id", "lang_pred", "score")
    assert scores[:3] == [(doc_id, "und", 0.0) for doc_id in range(3)]
    assert scores[3][1] in model.languages and scores[3][2] < 0.01
    assert values(filter_by_language(docs, model), "doc_id") == [4, 5]
    assert values(filter_by_language(docs, model, ["east"]), "doc_id") == [5]


def test_language_is_undetermined_without_training_labels(spark):
    docs = create_documents_df(spark, ["some text"])
    assert values(identify_languages(docs, fit_language_model(docs)), "lang_pred") == [
        "und"
    ]


def test_rejects_high_cardinality_language_column(spark, monkeypatch):
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(create_documents_df(spark, ["a", "b", "c"]), language="text")
