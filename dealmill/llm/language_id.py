"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language has a codeword, and each bit is predicted by a logistic classifier on hashed byte n-grams.
Loss-weighted decoding (Escalera, Pujol and Radeva, 2008) selects the language whose codeword is nearest
to the classifier outputs, weighting each bit by its accuracy on that language. A prediction is
ambiguous if two codewords score similarly, or if the distance to the nearest codeword exceeds that of
nearly all holdout texts. The classifiers are trained on a bounded sample, and Spark applies them to
the full text of each document.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from dealmill.llm.batches import map_texts
from dealmill.llm.documents import with_struct_fields
from dealmill.llm.optimizer import Adam, minibatches, sigmoid
from dealmill.llm.sampling import SampleLimit, balanced_sample, collect_examples

TRAINING_SAMPLE_LIMIT = SampleLimit(rows=4_000)
UNDETERMINED = "und"
AMBIGUITY_MARGIN = 0.25
# Fraction of holdout texts in known languages that must fall within the model's distance threshold.
PLAIN_SHARE = 0.98
LONGEST_NGRAM = 4
BUCKET_BITS = 14

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 0x7F or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)
# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BYTES_AT_ONCE = 1 << 20
_MAX_EXHAUSTIVE_LANGUAGES = 6
_HOLDOUT_INTERVAL = 8
# Sets a floor on the distance threshold, so texts with about 0.99 confidence on every bit aren't outliers.
_LOSS_TOLERANCE_PER_BIT = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """An output code language classifier.

    ``codewords`` (+1 or -1) and ``trust`` (per-bit decoding weights) have one row per language.
    ``weights`` has one row per bit classifier.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray
    max_distance: float = math.inf

    def identify(
        self, text: str, ambiguity_margin: float = AMBIGUITY_MARGIN
    ) -> tuple[str, float, bool]:
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        return self.decode(
            self.weights @ extract_ngram_features(text), ambiguity_margin
        )

    def distances(self, logits: np.ndarray) -> np.ndarray:
        """Return the distance to each codeword as the sum of per-bit logistic losses, weighted by ``trust``."""
        return (self.trust * np.logaddexp(0, -self.codewords * logits)).sum(axis=1)

    def decode(
        self, logits: np.ndarray, ambiguity_margin: float = AMBIGUITY_MARGIN
    ) -> tuple[str, float, bool]:
        """Return the nearest codeword's language, its normalized likelihood and an ambiguity flag."""
        losses = self.distances(logits)
        likelihoods = np.exp(losses.min() - losses)
        is_outlier = losses.min() > self.max_distance
        *_, second_score, best_score = np.sort(
            np.append(likelihoods / likelihoods.sum(), 0)
        ).tolist()
        return (
            self.languages[losses.argmin()],
            best_score,
            bool(best_score - second_score < ambiguity_margin or is_outlier),
        )


def fit_language_model(
    labelled_docs: DataFrame, limit: SampleLimit = TRAINING_SAMPLE_LIMIT
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` columns of a sample with an equal quota per language.

    Rows with a null language or no letters are ignored, and texts are deduplicated.
    """
    training_df = labelled_docs.select(
        "doc_id", "text", col("lang").alias("label")
    ).dropna(subset=["label"])
    examples = collect_examples(
        balanced_sample(training_df, struct("doc_id", "text"), limit.rows), limit
    ).to_pylist()
    return fit_output_code_model(
        [
            (example["text"], example["label"])
            for example in examples
            if _has_letter(example["text"])
        ]
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, ambiguity_margin: float = AMBIGUITY_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, a ``score`` from 0 to 1 and ``ambiguous`` to every row, based only on its text.

    A prediction is ambiguous if the top two scores differ by less than ``ambiguity_margin``, or if the
    text is far from every codeword, as with mixed or unknown languages. Ties go to the first language in
    sorted order.

    Null texts, texts without letters, and all texts scored by an empty model are labelled ``und`` with
    score 0 and flagged as ambiguous. Duplicate rows are preserved, empty input returns no rows, and
    existing columns with the output names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: pa.Array) -> list[tuple]:
        return [
            broadcast_model.value.identify(text, ambiguity_margin)
            for text in texts.to_pylist()
        ]

    prediction = map_texts(
        docs.sparkSession,
        predict_batch,
        "lang_pred string, score double, ambiguous boolean",
    )
    return with_struct_fields(docs, prediction)


def fit_output_code_model(
    examples: Sequence[tuple[str, str]], epochs: int = 30, max_steps: int = 400
) -> LanguageModel:
    """Fit a model on (text, language) pairs, using a stratified holdout set to calibrate ``max_distance``."""
    train = []
    holdout = []
    language_counts = Counter()
    for text, language in examples:
        language_counts[language] += 1
        (train if language_counts[language] % _HOLDOUT_INTERVAL else holdout).append(
            (text, language)
        )
    model = _fit_bit_classifiers(train, epochs, max_steps)
    min_distances = [
        model.distances(model.weights @ extract_ngram_features(text)).min()
        for text, _ in holdout
    ]
    threshold = (
        float(np.quantile(min_distances, PLAIN_SHARE)) if min_distances else math.inf
    )
    return replace(
        model, max_distance=max(threshold, _LOSS_TOLERANCE_PER_BIT * len(model.weights))
    )


def _fit_bit_classifiers(
    examples: Sequence[tuple[str, str]], epochs: int, max_steps: int
) -> LanguageModel:
    """Fit the bit classifiers on full examples and random excerpts, so they also handle short texts."""
    rng = np.random.default_rng(0)
    languages, labels = np.unique(
        [language for _, language in examples], return_inverse=True
    )
    codewords = make_codewords(len(languages), rng)
    weights = np.zeros((codewords.shape[1], 1 << BUCKET_BITS), np.float32)

    def featurize_batch(indices: Sequence[int]) -> np.ndarray:
        return np.stack(
            [
                extract_ngram_features(_sample_excerpt(examples[index][0], rng))
                for index in indices
            ]
        )

    optimizer = Adam([weights], rate=0.05)
    for batch in minibatches(rng, len(examples), 32, epochs, max_steps):
        features = featurize_batch(batch)
        optimizer.step(
            [
                (sigmoid(features @ weights.T) - (codewords[labels[batch]] > 0)).T
                @ features
                / len(batch)
            ]
        )

    correct_counts = np.ones(codewords.shape)
    for batch in minibatches(rng, len(examples), 32, 1, max_steps):
        np.add.at(
            correct_counts,
            labels[batch],
            featurize_batch(batch) @ weights.T * codewords[labels[batch]] > 0,
        )
    return LanguageModel(
        tuple(languages.tolist()),
        codewords,
        weights,
        correct_counts / correct_counts.mean(axis=1, keepdims=True),
    )


def make_codewords(num_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Build an exhaustive code (one bit per binary split) for few languages, or pick the best-separated random code."""
    if num_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 1))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    balanced_code = np.tile(
        np.resize([1, -1], (num_languages, 1)), math.ceil(10 * math.log2(num_languages))
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def extract_ngram_features(text: str) -> np.ndarray:
    """Return the square roots of the full text's relative hashed n-gram frequencies, an L2-normalized vector."""
    text_bytes = np.frombuffer(
        f" {text} ".lower().encode().translate(_LETTERS_ONLY_TABLE), np.uint8
    )
    counts = np.zeros(1 << BUCKET_BITS, np.float32)
    for start in range(0, len(text_bytes), _BYTES_AT_ONCE):
        # Spaces map to zero, so all-space n-grams hash to bucket zero, which is ignored.
        block = (
            text_bytes[start : start + _BYTES_AT_ONCE + LONGEST_NGRAM - 1] - ord(" ")
        ).astype(np.uint32)
        hashes = [block * _HASH_MULTIPLIER]
        for offset in range(1, LONGEST_NGRAM):
            hashes.append(
                (hashes[-1][:-1] + block[offset:])
                * (_HASH_MULTIPLIER + np.uint32(offset << 20))
            )
        buckets = np.concatenate(
            [ngram_hashes[:_BYTES_AT_ONCE] for ngram_hashes in hashes]
        ) >> (32 - BUCKET_BITS)
        counts += np.bincount(buckets, minlength=len(counts)).astype(np.float32)
    counts[0] = 0
    return np.sqrt(counts / max(counts.sum(), 1))


def _sample_excerpt(text: str, rng: np.random.Generator) -> str:
    """Return a random substring, ranging from a few characters to the full text."""
    length = int(2 ** rng.uniform(3, 1 + math.log2(max(len(text), 8))))
    start = rng.integers(max(len(text) - length, 0) + 1)
    return text[start : start + length]


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))
