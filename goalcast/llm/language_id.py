"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each bit splits the languages into two classes. One naive Bayes classifier
over hashed byte n-grams predicts each bit. Decoding selects the codeword with the lowest loss, weighting each bit
by its accuracy for that language (loss-weighted decoding; Escalera, Pujol and Radeva, 2010).
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goalcast.llm.batches import configure_python_workers
from goalcast.llm.corpus import columns_except, with_struct_fields
from goalcast.llm.expressions import nested_literal
from goalcast.sources.scratch import materialize
from goalcast.sources.tables import collect_at_most

UNDETERMINED = "und"
ROWS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256
MIN_MARGIN = 0.2

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_GRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GRAM_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA6B], [0xC2B2AE35]], np.uint32)
_CHUNK_BYTES = 1 << 15
_SMOOTHING = 0.01
# Each byte appears in nine n-grams, so the summed log odds overcount its evidence by about that factor.
_OVERLAP = 9
_MAX_EXHAUSTIVE_LANGUAGES = 6
_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"


@dataclass(frozen=True)
class LanguageModel:
    """`codewords` (+1 or -1) and `reliability` have shape (languages, bits); `log_odds` is (n-gram buckets, bits)."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    log_odds: np.ndarray
    reliability: np.ndarray

    def bits(self, text: str) -> np.ndarray:
        """Return each binary classifier's score, from -1 to 1."""
        logits = np.zeros(self.log_odds.shape[1])
        for buckets in _iter_ngram_buckets(text):
            logits += np.ones(len(buckets), np.float32) @ self.log_odds.take(
                buckets, axis=0
            )
        return np.tanh(logits / (2 * _OVERLAP))

    def decode(
        self, bit_scores: np.ndarray, min_lead: float
    ) -> tuple[str, float, bool]:
        """Return the lowest-loss language, its score (1 - loss) and whether its margin is too small to be decisive."""
        losses = (self.reliability * (1 - self.codewords * bit_scores) / 2).sum(axis=1)
        best, *others = np.argsort(losses, kind="stable")
        score = float(np.clip(1 - losses[best], 0, 1))
        if not others:
            return self.languages[best], score, False
        # The margin over the runner-up is measured relative to the margin of a perfect prediction.
        distance = np.mean(self.codewords[best] != self.codewords[others[0]])
        return (
            self.languages[best],
            score,
            bool(losses[others[0]] - losses[best] < min_lead * distance),
        )


def codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages; for more, pick the best of 200 random codes of 10 log2(n) bits."""
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * ((splits >> np.arange(n_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(n_languages)),
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    )


def fit_language_model(
    labelled_df: DataFrame, rows_per_language: int = ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on `text` and `lang`, using a hash-based sample of about `rows_per_language` rows per language.

    Rows with a null language or no letters are ignored. More than `MAX_LANGUAGES` languages raises an error,
    which limits the model size to about 20 MB.
    """
    configure_python_workers(labelled_df.sparkSession)
    sample_df = _sample_per_language(
        labelled_df.select("doc_id", "lang", "text").filter(F.col("lang").isNotNull()),
        rows_per_language,
    )
    counts = (
        sample_df.mapInArrow(_count_ngrams, "lang string, bucket int, grams long")
        .groupBy("lang", "bucket")
        .agg(F.sum("grams").alias("grams"))
        .toArrow()
    )
    languages = sorted(counts["lang"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), _BUCKETS))
    row_indices = pc.index_in(counts["lang"], pa.array(languages, counts["lang"].type))
    count_matrix[row_indices.to_numpy(), counts["bucket"].to_numpy()] = counts[
        "grams"
    ].to_numpy()
    code = codewords(len(languages))
    unweighted_model = LanguageModel(
        tuple(languages),
        code,
        _compute_log_odds(count_matrix, code),
        np.ones(code.shape),
    )
    return (
        replace(
            unweighted_model,
            reliability=_estimate_bit_reliability(sample_df, unweighted_model),
        )
        if code.size
        else unweighted_model
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_MARGIN
) -> DataFrame:
    """Add `lang_pred`, `score` (0 to 1) and `ambiguous`, based only on each document's full text.

    A prediction is ambiguous if its margin over the runner-up is below `min_lead` times that of a perfect prediction.
    Ties are broken by language name. Null text or text with no letters is `und` with score 0 and not ambiguous, as
    is all text if the model has no languages. Duplicate rows and null ids are preserved, and existing columns with
    the same names as the added ones are overwritten.
    """
    return with_struct_fields(docs, _prediction(docs.sparkSession, model, min_lead))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_lead: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows of `docs` whose language is undetermined or ambiguous, leaving the rest unchanged."""
    prediction = _prediction(docs.sparkSession, model, min_lead)
    predictions_df = docs.select(
        F.struct(*columns_except(docs, [])).alias("row"), F.inline(F.array(prediction))
    )
    return predictions_df.filter(
        (F.col("lang_pred") != UNDETERMINED) & ~F.col("ambiguous")
    ).select("row.*")


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _iter_ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all 2-, 3- and 4-byte n-grams in the lowercased text, one chunk at a time."""
    data = f" {text.lower()}   ".encode()
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    for start in range(0, len(four_grams), _CHUNK_BYTES):
        ngrams = four_grams[start : start + _CHUNK_BYTES].copy() & _GRAM_MASKS
        yield ((ngrams * _GRAM_MULTIPLIERS) >> (32 - _BUCKET_BITS)).ravel()


def _sample_per_language(labelled_df: DataFrame, rows_per_language: int) -> DataFrame:
    language_counts = collect_at_most(
        labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
    )
    row_count = nested_literal(dict(language_counts), "map<string, long>")[
        F.col("lang")
    ]
    is_sampled = F.pmod(F.xxhash64("doc_id", "text"), row_count) < rows_per_language
    return materialize(
        labelled_df.filter(is_sampled & _has_letter()).select("lang", "text")
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for language, text in zip(batch["lang"].to_pylist(), batch["text"]):
            for buckets in _iter_ngram_buckets(text.as_py()):
                np.add.at(counts[language], buckets, 1)
    for language, bucket_counts in counts.items():
        nonzero = np.flatnonzero(bucket_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": [language] * len(nonzero),
                "bucket": nonzero,
                "grams": bucket_counts[nonzero],
            }
        )


def _compute_log_odds(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute each n-gram's log-likelihood ratio between a bit's two classes, weighting a class's languages equally."""
    probs = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _BUCKETS
    positive_probs, negative_probs = (
        probs.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.ascontiguousarray(np.log(positive_probs / negative_probs), np.float32)


def _estimate_bit_reliability(sample_df: DataFrame, model: LanguageModel) -> np.ndarray:
    """Estimate each bit's accuracy per language, normalised so that each language's weights sum to 1."""
    broadcast_model = sample_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def predict_bits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [broadcast_model.value.bits(text.as_py()) for text in texts],
            pa.list_(pa.float64()),
        )

    bit_scores_df = sample_df.select(
        "lang", F.posexplode(predict_bits("text")).alias("bit", "vote")
    )
    accuracy = np.zeros(model.codewords.shape)
    counts_df = bit_scores_df.groupBy("lang", "bit").agg(
        F.count_if(F.col("vote") > 0), F.count("*")
    )
    for language, bit, positives, total in counts_df.collect():
        row = model.languages.index(language)
        accuracy[row, bit] = (
            (positives if model.codewords[row, bit] > 0 else total - positives) + 1
        ) / (total + 2)
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def _prediction(spark: SparkSession, model: LanguageModel, min_lead: float) -> Column:
    configure_python_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)
    result_type = pa.struct(
        [("lang_pred", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]
    )

    def predict_one(text: str | None) -> tuple[str, float, bool]:
        if text is None or not broadcast_model.value.languages:
            return UNDETERMINED, 0.0, False
        return broadcast_model.value.decode(broadcast_model.value.bits(text), min_lead)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array([predict_one(text.as_py()) for text in texts], result_type)

    return predict(F.when(_has_letter(), F.col("text")))
