"""Test character n-gram models and language identification on synthetic languages."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spanline.llm.kneser_ney import (
    CharacterModel,
    build_character_codes,
    estimate_ngram_model,
    ngrams,
)
from spanline.llm.language_id import train_identifier
from tests.llm.corpus import row_multiset, documents, edge_case_rows, random_text

SYLLABLES = {
    "aa": "ka lo mi tu ren sa vi on",
    "bb": "sch ei un ge lo keit ü ren",
    "cc": "да ни ко ст ра ве",
    "dd": "𐌰𐌱 𐌲 𐌳𐌰 𐌴𐌵",
}


def labelled_documents(spark, rows):
    return documents(spark, rows, "lang string")


def make_samples(seed, n_per_language):
    rng = random.Random(seed)
    langs = list(SYLLABLES) * n_per_language
    return [
        (k, random_text(rng, rng.randint(3, 150), SYLLABLES[lang]), lang)
        for k, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def identifier(spark):
    invalid_rows = [
        (1, None, "aa"),
        (2, "123", "ee"),
        (3, "text without a label", None),
    ]
    return train_identifier(
        labelled_documents(spark, make_samples(11, 150) + invalid_rows)
    )


def test_probabilities_match_kneser_ney_formula_and_sum_to_one(spark):
    text = random_text(random.Random(12), 80).replace(".", "")
    grams = ngrams(pa.array([text]), build_character_codes())[0]
    counts_df = spark.createDataFrame(
        Counter(grams.tolist()).items(), "gram bigint, n bigint"
    )
    full_model, pruned_model = (
        CharacterModel(estimate_ngram_model(counts_df, [], n).toArrow())
        for n in (10**6, 20)
    )

    counts = {4: Counter(f"   {text} "[k : k + 4] for k in range(len(text) + 1))}
    for n in (3, 2, 1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    def reference_probability(gram):
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        n1, n2 = (list(order_counts.values()).count(k) for k in (1, 2))
        discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
        successor_counts = [
            n for other, n in order_counts.items() if other[:-1] == gram[:-1]
        ]
        if not successor_counts:
            return reference_probability(gram[1:])
        backoff_mass = (
            discount * len(successor_counts) * reference_probability(gram[1:])
        )
        return (max(order_counts[gram] - discount, 0) + backoff_mass) / sum(
            successor_counts
        )

    unseen_grams = ngrams(pa.array(["Kalo, 42 xen!"]), build_character_codes())[0]
    expected = [reference_probability("   kalo xen "[k : k + 4]) for k in range(9)]
    assert np.exp2(-full_model.surprisal(unseen_grams)) == pytest.approx(
        expected, rel=1e-5
    )
    all_successors = (unseen_grams[3] >> 16 << 16) + np.arange(1 << 16, dtype=np.uint64)
    for model in (full_model, pruned_model):
        assert np.exp2(-model.surprisal(all_successors)).sum() == pytest.approx(
            1, rel=1e-5
        )


def test_unseen_texts_are_identified_and_not_rejected(spark, identifier):
    rows = make_samples(13, 100)
    predictions = identifier.identify(
        labelled_documents(spark, [(k, text, "wrong") for k, text, _ in rows])
    )
    assert row_multiset(
        predictions.select("doc_id", "lang_pred", "rejected").collect()
    ) == row_multiset((k, lang, False) for k, _, lang in rows)
    assert predictions.where("score < 0.5 OR score > 1").isEmpty()


def test_unknown_languages_are_rejected_but_keep_a_prediction(spark, identifier):
    rng = random.Random(14)
    rows = [(k, random_text(rng, 60, "tho wa ni pre est al um ry")) for k in range(20)]
    for row in identifier.identify(documents(spark, rows)).collect():
        assert row.rejected and row.lang_pred in SYLLABLES and 0 <= row.score < 0.5


def test_near_duplicates_do_not_skew_rejection_thresholds(spark, identifier):
    rng = random.Random(18)
    clean_rows = make_samples(11, 150)
    boilerplate = f"{random_text(rng, 25)} " * 8
    near_duplicates = [(1_000 + k, f"{boilerplate}{k}", "aa") for k in range(300)]
    noisy_identifier = train_identifier(
        labelled_documents(spark, clean_rows + near_duplicates)
    )
    assert (noisy_identifier.midpoints > 0.9 * identifier.midpoints).all()
    assert (noisy_identifier.slacks > 0.5 * identifier.slacks).all()
    predictions = noisy_identifier.identify(
        labelled_documents(spark, clean_rows)
    ).select("doc_id", "lang_pred", "rejected")
    assert row_multiset(predictions.collect()) == row_multiset(
        (k, lang, False) for k, _, lang in clean_rows
    )


def test_handles_edge_case_rows_and_long_documents(spark, identifier):
    rng = random.Random(15)
    mostly_bb = random_text(rng, 20_000) + random_text(rng, 400_000, SYLLABLES["bb"])
    docs = documents(
        spark, [(1, mostly_bb), (2, "12 ?! 😀 \u0301"), *edge_case_rows(3, "KALO mitu")]
    )
    predictions = identifier.identify(docs)
    expected = [(1, "bb", False), *((k, "und", True) for k in (2, 3, 4, 5))]
    expected += [(6, "aa", False), (6, "aa", False), (None, "aa", False)]
    assert row_multiset(
        predictions.select("doc_id", "lang_pred", "rejected").collect()
    ) == row_multiset(expected)
    assert predictions.where("lang_pred = 'und' AND score != 0").isEmpty()
    expected_docs = docs.where("doc_id IS NULL OR doc_id IN (1, 6)")
    assert row_multiset(identifier.drop_rejected(docs).collect()) == row_multiset(
        expected_docs.collect()
    )
    assert identifier.identify(documents(spark, [])).collect() == []


def test_ties_are_broken_alphabetically(spark):
    docs = labelled_documents(spark, [(1, "same text", "zz"), (2, "same text", "aa")])
    predictions = (
        train_identifier(docs).identify(docs).select("lang_pred", "score", "rejected")
    )
    assert predictions.collect() == [("aa", 0.5, False)] * 2


def test_identifier_trained_without_labels_rejects_only_text_without_letters(spark):
    docs = labelled_documents(spark, [(1, "text", None), (2, "", None)])
    for training_docs in (docs, labelled_documents(spark, [])):
        predictions = train_identifier(training_docs).identify(docs).drop("entropy")
        assert predictions.collect() == [(1, "und", 0, False), (2, "und", 0, True)]


def test_models_respect_max_ngrams(spark):
    pruned_identifier = train_identifier(
        labelled_documents(spark, make_samples(16, 40)), max_ngrams=200
    )
    assert (
        sum(len(model.levels[-1].shares) - 1 for model in pruned_identifier.models)
        <= 200
    )
    rows = make_samples(17, 20)
    predictions = pruned_identifier.identify(labelled_documents(spark, rows)).select(
        "doc_id", "lang_pred"
    )
    assert row_multiset(predictions.collect()) == row_multiset(
        (k, lang) for k, _, lang in rows
    )
