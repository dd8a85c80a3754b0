"""Tests for toxicity scoring and language identification. The languages and insults are synthetic."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lpad, when

from dealmill.llm import language_id, text_cnn, toxicity
from dealmill.llm.language_id import (
    LanguageModel,
    fit_output_code_model,
    fit_language_model,
    identify_languages,
    make_codewords,
)
from dealmill.llm.sampling import SampleLimit, balanced_sample, collect_examples
from dealmill.llm.text_cnn import fit_cnn, hash_words
from dealmill.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    score_toxicity,
)
from tests.llm.corpora import (
    assert_other_columns_are_kept,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, values

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zorgface", "blixhead", "quazzard")
ALPHABETS = {"aa": "aeiklmnst", "bb": "aeobdgrst", "cc": "абвгдеклм"}


def make_comment(seed: int, num_insults: int) -> str:
    rng = random.Random(seed)
    words = rng.choices(
        random_text(0, 300).split(), k=rng.randint(5, 120)
    ) + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def test_sampling_respects_limits_and_keeps_rare_labels(spark):
    label = when(col("id") < 5, "rare").otherwise("common").alias("label")
    df = spark.range(5000).select(
        "id", label, lpad(col("id").cast("string"), 100, "x").alias("text")
    )
    sample_df = balanced_sample(df, "id", max_rows=100)
    labels = values(sample_df, "label")
    assert labels.count("rare") == 5 and 30 <= len(labels) <= 100
    assert [
        len(text)
        for text in collect_examples(sample_df, SampleLimit(100, 1050))[
            "text"
        ].to_pylist()
    ] == [100] * 10


def test_cnn_gradients_match_finite_differences():
    texts = hash_words(pa.array([make_comment(n, n % 2 * 2) for n in range(20)]))
    model = fit_cnn(texts, np.arange(20) % 2, epochs=1)
    words = texts[1]
    (filter_grad, bias_grad, output_grad), (buckets, word_grad) = model.gradients(
        words, model.log_odds[words], label=1
    )
    embedding_grad = np.zeros_like(model.embeddings)
    np.add.at(embedding_grad, buckets, word_grad)
    gradients = {
        "filters": filter_grad,
        "filter_bias": bias_grad,
        "output": output_grad,
        "embeddings": embedding_grad,
    }
    for name, gradient in gradients.items():
        step = 1e-3 * gradient / np.linalg.norm(gradient)
        model_minus, model_plus = (
            replace(model, **{name: getattr(model, name) + sign * step})
            for sign in (-1, 1)
        )
        slope = (
            np.log(model_minus.probability(words) / model_plus.probability(words))
            / 2e-3
        )
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.05), name


def test_cnn_matches_reference_forward_pass():
    texts = hash_words(
        pa.array([*(make_comment(n, n % 2) for n in range(20)), "", "one"])
    )
    model = fit_cnn(texts[:20], np.arange(20) % 2, epochs=3)
    for words in texts:
        inputs = [
            [*model.log_odds[word], *sum(model.embeddings[bucket] for bucket in word)]
            for word in words
        ]
        pooled = []
        for weights, bias, width in zip(
            model.filters, model.filter_bias, np.repeat(text_cnn.FILTER_WIDTHS, 4)
        ):
            windows = [
                sum(inputs[start : start + width], []) for start in range(len(words))
            ]
            activations = [
                bias + sum(weight * value for weight, value in zip(weights, window))
                for window in windows
            ]
            pooled += sorted(activations + [0] * text_cnn.POOLED)[-text_cnn.POOLED :]
        logit = sum(
            weight * value
            for weight, value in zip(
                model.output, [*pooled, math.log1p(len(words) / 100), 1]
            )
        )
        assert model.probability(words) == pytest.approx(
            1 / (1 + math.exp(-logit)), abs=1e-5
        )


def test_embeddings_learn_without_log_odds():
    texts = hash_words(pa.array([make_comment(n, n % 2 * 2) for n in range(800)]))
    for use_odds in (False, True):
        model = fit_cnn(texts[:600], np.arange(600) % 2, use_odds=use_odds)
        embeddings_only = replace(model, log_odds=np.zeros_like(model.log_odds))
        assert [embeddings_only.probability(words) > 0.5 for words in texts[600:]] == [
            False,
            True,
        ] * 100


def test_scores_are_independent_of_label_sampling_rate(spark):
    """5% of the texts are toxic. Insults appear in 80% of those and in 0.5% of the non-toxic texts."""
    rng = random.Random(1)
    vocabulary = random_text(0, 300).split()
    labels = [(n, int(n % 20 == 0)) for n in range(84_000)]
    insults = [
        rng.choices(INSULTS, k=rng.random() < (0.8 if toxic else 0.005))
        for _, toxic in labels
    ]
    docs_df = documents(
        spark,
        enumerate(" ".join(rng.choices(vocabulary, k=12) + extra) for extra in insults),
    )
    f1 = []
    for num_labels in (4_000, 80_000):
        scored_df = score_toxicity(
            docs_df, make_df(spark, LABELS_SCHEMA, labels[:num_labels])
        )
        ids, scores = np.array(
            values(scored_df.filter("doc_id >= 80000"), "doc_id", "score")
        ).T
        f1.append(
            2 * (scores[ids % 20 == 0] >= 0.3).sum() / ((scores >= 0.3).sum() + 200)
        )
        assert scores.mean() == pytest.approx(0.05, abs=0.02)
    assert f1[1] >= max(f1[0] - 0.01, 0.8)


def test_thresholds_are_calibrated_on_held_out_texts(spark, monkeypatch):
    train_sets = []
    fit = toxicity.fit_cnn
    calibration_dfs = []
    calibrate = calibrate_thresholds
    monkeypatch.setattr(
        toxicity,
        "fit_cnn",
        lambda texts, labels: train_sets.append(texts) or fit(texts, labels, epochs=1),
    )
    monkeypatch.setattr(
        toxicity,
        "calibrate_thresholds",
        lambda df: calibration_dfs.append(df) or calibrate(df),
    )
    docs_df = documents(spark, [(n, random_text(n, n)) for n in range(1, 81)])
    score_toxicity(
        docs_df, make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(1, 81)])
    )
    refit_ids, train_ids, holdout_ids = *(
        set(map(len, texts)) for texts in train_sets
    ), set(values(calibration_dfs[0], "doc_id"))
    assert (
        len(refit_ids) == 80
        and holdout_ids == refit_ids - train_ids
        and len(holdout_ids) > 10
    )


def test_chunked_scoring_matches_whole_text_scoring(monkeypatch):
    texts = hash_words(pa.array([make_comment(n, n % 2) for n in range(20)]))
    model = fit_cnn(texts, np.arange(20) % 2, epochs=2)
    expected = [model.probability(words) for words in texts]
    monkeypatch.setattr(text_cnn, "_WORDS_AT_ONCE", 7)
    assert [model.probability(words) for words in texts] == pytest.approx(
        expected, abs=1e-5
    )


def test_flags_unseen_toxic_texts_but_not_edge_case_rows(spark):
    comments = [(100 + n, make_comment(n, 3 * (n % 5 == 0)), "aa") for n in range(500)]
    long_toxic_row = (
        999,
        " ".join(make_comment(n, 0) for n in range(300)) + " " + " ".join(INSULTS * 2),
        None,
    )
    labels = [(100 + n, int(n % 5 == 0)) for n in range(400)] + [
        (100, 0),
        (101, None),
        (None, 1),
        (12345, 1),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), *comments, long_toxic_row])
    )
    actual = values(
        score_toxicity(docs_df, make_df(spark, LABELS_SCHEMA, labels)),
        "doc_id",
        "flagged",
        "score",
    )
    expected = [(doc_id, False) for doc_id, _ in edge_case_rows()] + [
        (100 + n, n % 5 == 0) for n in range(500)
    ]
    assert_same_rows([row[:2] for row in actual], [*expected, (999, True)])
    assert all(0 <= score <= 1 for _, _, score in actual)


def test_calibrates_thresholds_per_language(spark):
    scores = {"shy": (0.05, 0.155), "loud": (0.605, 0.9), "clear": (0.0, 1.0)}
    rows = [
        (lang, label, score)
        for lang, pair in scores.items()
        for label, score in enumerate(pair)
    ] * 10
    scores_df = make_df(
        spark,
        "lang string, label int, score double",
        [*rows, ("rare", 0, 0.8), ("rare", 1, 0.9)],
    )
    assert values(calibrate_thresholds(scores_df)) == [
        ("clear", DEFAULT_THRESHOLD),
        ("loud", 0.61),
        ("shy", 0.15),
    ]


def test_toxicity_without_labels_or_documents(spark):
    assert values(
        score_toxicity(
            documents(spark, [(1, INSULTS[0])]), make_df(spark, LABELS_SCHEMA, [])
        ),
        "flagged",
    ) == [False]
    assert (
        score_toxicity(
            documents(spark, []), make_df(spark, LABELS_SCHEMA, [(1, 1)])
        ).count()
        == 0
    )


@pytest.mark.parametrize("languages, distance", [(2, 1), (4, 4), (6, 16), (30, 14)])
def test_codewords_meet_min_hamming_distance(languages, distance):
    codewords = make_codewords(languages, np.random.default_rng(0))
    assert (
        min(
            (left != right).sum()
            for n, left in enumerate(codewords)
            for right in codewords[:n]
        )
        >= distance
    )


def test_decoding_corrects_bit_errors_applies_weights_and_flags_ties():
    codewords = make_codewords(4, np.random.default_rng(0))
    model = LanguageModel(tuple("abcd"), codewords, np.zeros((7, 1)), np.ones((4, 7)))
    for flipped_bit in range(7):
        assert model.decode(
            3 * codewords[2] * np.where(np.arange(7) == flipped_bit, -1, 1)
        )[::2] == ("c", False)
    tied_margins = 3 * (codewords[1] + codewords[3])
    assert model.decode(tied_margins)[::2] == ("b", True)
    bit_weights = np.ones((4, 7))
    bit_weights[3] = np.where(tied_margins == 0, 0.1, 2.2)
    assert replace(model, trust=bit_weights).decode(tied_margins)[0] == "d"


def test_ngram_features_and_decoding_match_reference(monkeypatch):
    monkeypatch.setattr(language_id, "_BYTES_AT_ONCE", 50)
    model = fit_output_code_model(
        [
            (random_text(n, 20, letters=letters), lang)
            for n, (lang, letters) in enumerate(ALPHABETS.items())
        ],
        3,
    )
    for text in (
        "a",
        "Sil, 12 mat!",
        random_text(7, 30, letters=ALPHABETS["bb"] + ALPHABETS["cc"]),
    ):
        letters = [
            byte - 32 if byte > 127 or chr(byte).isalpha() else 0
            for byte in f" {text} ".lower().encode()
        ]
        counts = Counter()
        for start in range(len(letters)):
            ngram_hash = 0
            for offset, letter in enumerate(
                letters[start : start + language_id.LONGEST_NGRAM]
            ):
                ngram_hash = (
                    (ngram_hash + letter) * (0x9E3779B1 + (offset << 20)) % 2**32
                )
                counts[ngram_hash >> (32 - language_id.BUCKET_BITS)] += 1
        del counts[0]
        features = {
            bucket: math.sqrt(count / counts.total())
            for bucket, count in counts.items()
        }
        assert {
            n: x for n, x in enumerate(language_id.extract_ngram_features(text)) if x
        } == pytest.approx(features)

        margins = [
            sum(weights[bucket] * value for bucket, value in features.items())
            for weights in model.weights
        ]
        likelihoods = [
            math.prod(
                (1 + math.exp(-bit * margin)) ** -weight
                for bit, margin, weight in zip(codeword, margins, bit_weights)
            )
            for codeword, bit_weights in zip(model.codewords, model.trust)
        ]
        max_likelihood, language = max(zip(likelihoods, model.languages))
        assert model.identify(text)[:2] == (
            language,
            pytest.approx(max_likelihood / sum(likelihoods), rel=1e-4),
        )


def test_flags_mixed_languages_and_unknown_scripts_with_few_false_positives(datasets):
    table = pq.read_table(f"{datasets['typical']}/documents.parquet")
    examples = list(zip(table["text"].to_pylist(), table["lang"].to_pylist()))
    model = fit_output_code_model(examples[:600])
    holdout = examples[600:]
    pairs = [
        (text_a, text_b)
        for (text_a, lang_a), (text_b, lang_b) in zip(holdout, holdout[1:])
        if lang_a != lang_b
    ]
    mixed_texts = [
        f"{text_a[: len(text_b)]} {text_b[: len(text_a)]}" for text_a, text_b in pairs
    ]
    unknown_script_texts = [
        "これは日本語の文章です。",
        "Это предложение на русском языке.",
    ]
    monolingual_rate, mixed_rate, unknown_rate = (
        np.mean([model.identify(text)[2] for text in texts])
        for texts in (dict(holdout), mixed_texts, unknown_script_texts)
    )
    assert monolingual_rate < 0.04 and mixed_rate > 0.8 and unknown_rate == 1


def test_distinguishes_many_similar_languages():
    alphabets = [
        "".join(random.Random(n).sample("abcdefghijklmnop", 9)) for n in range(12)
    ]
    model = fit_output_code_model(
        [
            (random_text(n, 40, letters=alphabets[n % 12]), f"l{n % 12}")
            for n in range(240)
        ]
    )
    predictions = [
        model.identify(random_text(n, 20, letters=alphabets[n % 12]))[0]
        for n in range(240, 360)
    ]
    assert predictions == [f"l{n % 12}" for n in range(240, 360)]


def test_identifies_unseen_texts_and_marks_texts_without_letters_undetermined(spark):
    rows = [
        (100 + n, random_text(n, 5 + n % 40, letters=ALPHABETS[lang]), lang)
        for n, lang in enumerate([*ALPHABETS] * 60)
    ]
    model = fit_language_model(
        with_clashing_columns(
            documents(spark, [*rows[:120], *edge_case_rows(), (9, "123", "zz")])
        )
    )
    docs_df = with_clashing_columns(
        documents(spark, [*rows[120:], *edge_case_rows(), (8, "12 ½ 😀 ²")])
    )
    predictions_df = identify_languages(docs_df, model)
    actual = values(predictions_df, "doc_id", "lang_pred", "score")
    assert model.languages == tuple(ALPHABETS) and len(actual) == docs_df.count()
    assert {(doc_id, lang) for doc_id, _, lang in rows[120:]} <= {
        row[:2] for row in actual
    }
    assert [doc_id for doc_id, lang, _ in actual if lang == "und"] == [None, 1, 2, 3, 8]
    assert all(0 <= score <= 1 for _, _, score in actual)
    assert_other_columns_are_kept(predictions_df, ["score"])


def test_language_id_with_empty_or_minimal_training_data(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert values(
        identify_languages(documents(spark, [(1, "word")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), empty_model).count() == 0
    assert fit_output_code_model([("word", "aa")]).identify("other") == ("aa", 1, False)
