"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 (Dietterich and Bakiri, 1995). One logistic classifier per
bit uses hashed byte n-grams of the full text as features. Loss-weighted decoding (Escalera et al.,
2010) selects the codeword with the lowest loss, weighting each bit by its training accuracy for
that language.

Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if there
was no usable training data. Training ignores rows with a null language or no letters and
deduplicates the rest. Ties go to the language that sorts first. Each input row produces one
prediction, which depends only on its text. Other columns are not read, and empty input yields empty
output.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.corpus import sanitize_text
from shopsignal.llm.runtime import apply_text_udf
from shopsignal.llm.text import SLICE_BYTES, utf8_buffers

UNDETERMINED = "und"
LETTER_PATTERN = r"\p{L}"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 13
NUM_FEATURES = 1 << FEATURE_BITS

# Map non-letter ASCII characters to spaces.
BYTE_NORMALIZATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else 0x20 for byte in range(256)],
    np.uint32,
)

# Feature vectors are dense, so process text in small slices to limit memory use.
FEATURE_SLICE_BYTES = 1 << 16

TRAINING_STEPS = 600
BATCH_ROWS = 128
LEARNING_RATE = 4.0
MOMENTUM = 0.9
WEIGHT_DECAY = 1e-5


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have shape (languages, bits). ``weights`` has
    shape (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted logistic loss of its codeword."""
        losses = sum(
            np.logaddexp(0, -sign * margins) @ (self.trust * (self.codewords == sign)).T
            for sign in (1, -1)
        )
        likelihoods = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return likelihoods / likelihoods.sum(axis=1, keepdims=True)


def train_language_model(
    labelled_docs: DataFrame, max_rows: int = 4000
) -> LanguageModel:
    """Fit the classifiers on at most ``max_rows`` rows of ``(text, lang)``.

    Rows are sampled by text hash and balanced across languages where there is enough data. A short
    excerpt of each row is added as a second example so the model also handles short texts. Only
    feature vectors are collected to the driver (16 kB per row). The number of languages must not
    exceed ``max_rows``.
    """
    valid_docs = labelled_docs.select(
        sanitize_text().alias("text"), F.col("lang").cast("string")
    ).filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER_PATTERN))
    lang_counts = valid_docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = lang_counts.limit(max_rows + 1).toArrow()
    if len(lang_counts) > max_rows:
        raise ValueError(
            f"there are more languages than the {max_rows} rows to learn from"
        )

    # Approximate rank of each text within its language, in pseudorandom hash order.
    approx_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("texts")
    midpoint = (F.length("text") / 2).cast("int")
    full_features, excerpt_features = (
        apply_text_udf(_packed_features, text, "binary", FEATURE_SLICE_BYTES)
        for text in (
            F.col("text"),
            F.substring("text", midpoint, 8 + F.pmod(F.hash("text"), 40)),
        )
    )
    sample = (
        valid_docs.join(
            F.broadcast(valid_docs.sparkSession.createDataFrame(lang_counts)), "lang"
        )
        .select("lang", "text", approx_rank.alias("place"))
        .filter(F.col("place") <= max_rows / max(len(lang_counts), 1))
        .distinct()
        .select(
            "place",
            "lang",
            full_features.alias("whole"),
            excerpt_features.alias("excerpt"),
        )
        .orderBy("place", "lang")
        .limit(max_rows)
        .toArrow()
    )
    buffers = [
        utf8_buffers(chunk)[0]
        for name in ("whole", "excerpt")
        for chunk in sample[name].chunks
    ]
    features = np.concatenate([np.zeros(0, np.uint8), *buffers]).reshape(
        -1, NUM_FEATURES
    )
    return fit_code_classifiers(features, 2 * sample["lang"].to_pylist())


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_gap: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``ambiguous`` for each row.

    A prediction is ambiguous if the top two probabilities differ by less than ``min_gap``.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(texts), len(labels) + 1))
        if model.languages:
            margins = _normalize_rows(ngram_features(texts), np.float64) @ model.weights
            probs[:, :-2] = model.decode(margins).round(9)
        probs *= pc.match_substring_regex(texts, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )[:, None]
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        predicted_labels = pa.array(
            labels[np.where(top_prob > 0, probs.argmax(axis=1), -1)], pa.string()
        )
        columns = [
            predicted_labels,
            pa.array(top_prob),
            pa.array(top_prob - second_prob < min_gap),
        ]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])

    schema = "lang_pred string, score double, ambiguous boolean"
    prediction = apply_text_udf(predict, sanitize_text(), schema, FEATURE_SLICE_BYTES)
    return docs.select("doc_id", prediction.alias("guess")).select("doc_id", "guess.*")


def make_codewords(num_classes: int) -> np.ndarray:
    """Build an exhaustive code for up to six languages, or a Hadamard code for more."""
    class_ids = np.arange(num_classes)[:, None]
    if num_classes <= 6:
        bits = (2 * np.arange(1, 2 ** max(num_classes - 1, 0)) >> class_ids) & 1
    else:
        bits = (
            np.bitwise_count(
                class_ids & np.arange(1, 1 << (num_classes - 1).bit_length())
            )
            & 1
        )
    return 1 - 2 * bits.astype(np.int8)


def fit_code_classifiers(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Train all per-bit classifiers together using stochastic gradient descent with a fixed seed."""
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    codewords = make_codewords(len(languages))
    weights = np.zeros((NUM_FEATURES, codewords.shape[1]), np.float32)
    if len(languages) < 2:
        return LanguageModel(
            list(languages), codewords, weights, np.ones(codewords.shape)
        )

    targets = codewords[class_ids]
    rng = np.random.default_rng(0)
    velocity = np.zeros_like(weights)
    for step in range(TRAINING_STEPS):
        batch = rng.integers(len(features), size=BATCH_ROWS)
        inputs = _normalize_rows(features[batch], np.float32)
        errors = (np.tanh(inputs @ weights / 2) - targets[batch]) / 2
        velocity = (
            MOMENTUM * velocity
            + inputs.T @ errors / BATCH_ROWS
            + WEIGHT_DECAY * weights
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * velocity

    batches = np.array_split(features, len(features) // BATCH_ROWS + 1)
    margins = np.concatenate(
        [_normalize_rows(batch, np.float32) @ weights for batch in batches]
    )
    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, class_ids, margins * targets > 0)
    decoding_weights = correct_counts / correct_counts.mean(axis=1, keepdims=True)
    return LanguageModel(
        list(languages), codewords, weights.astype(np.float64), decoding_weights
    )


def ngram_features(texts: pa.Array) -> np.ndarray:
    """Return log-scaled hashed n-gram counts as a uint8 matrix of shape (texts, features)."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padding = pa.scalar(" " * (MAX_NGRAM_LENGTH - 1), texts.type)
    data, offsets = utf8_buffers(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), space, separator)
    )
    counts = np.zeros((len(texts) + 1) * NUM_FEATURES, np.int64)
    # Assign each n-gram to the text it ends in. Those ending in leading padding go to a dummy row.
    boundaries = np.stack(
        [offsets[:-1] + MAX_NGRAM_LENGTH - 1, offsets[1:]], axis=1
    ).ravel()
    row_offsets = np.full(len(boundaries), len(texts) * NUM_FEATURES)
    row_offsets[1::2] = np.arange(len(texts)) * NUM_FEATURES
    for start in range(MAX_NGRAM_LENGTH - 1, len(data), SLICE_BYTES):
        stop = min(start + SLICE_BYTES, len(data))
        ngram_row_offsets = np.repeat(
            row_offsets, np.diff(np.clip(boundaries, start, stop), prepend=start)
        )
        normalized = BYTE_NORMALIZATION_TABLE[data[start - MAX_NGRAM_LENGTH + 1 : stop]]
        ngrams = np.zeros(stop - start, np.uint32)
        for lag in range(MAX_NGRAM_LENGTH):
            ngrams = (
                ngrams << 8
                | normalized[MAX_NGRAM_LENGTH - 1 - lag : len(normalized) - lag]
            )
            buckets = ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
            counts += np.bincount(ngram_row_offsets + buckets, minlength=len(counts))
    counts = counts[:-NUM_FEATURES].reshape(-1, NUM_FEATURES).astype(np.float32)
    return (8 * np.log2(1 + counts)).astype(np.uint8)


def _packed_features(texts: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in ngram_features(texts)], pa.binary())


def _normalize_rows(features: np.ndarray, dtype: type) -> np.ndarray:
    rows = features.astype(dtype)
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]
    return rows
