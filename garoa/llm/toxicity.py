"""A toxicity classifier that averages subword embeddings and feeds them to a linear softmax.

A text is represented as a bag of the character n-grams of its lower-cased words, with word boundary
markers, as in Joulin et al. (2017). Each n-gram is hashed to a bucket of one embedding table, which
is trained jointly with the softmax. A misspelling unseen in training therefore shares most of its
embeddings with the correctly spelled word.

Insults are a tiny fraction of a toxic text, so plain gradient descent tends to overfit the rest.
The embeddings are instead trained by steepest descent in a p-norm close to L1 (Gentile, 2003). Like
a lasso, this concentrates updates on the buckets with the strongest signal for either class.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    flatten,
    octet_length,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from garoa.llm.arrays import (
    bounded_slices,
    unpack_list_array,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from garoa.llm.corpus import build_record_batch, text_or_empty, text_slices
from garoa.llm.labelled import training_sample
from garoa.llm.words import lower_words, mix64, ngram_hashes
from garoa.schemas import INT, TEXT, build_schema

THRESHOLD = 0.3
NGRAM_SIZES = (3, 4, 5, 6)
# Scoring tasks receive one float per bucket, which comes to 64 MB at this limit.
MAX_BUCKETS = 1 << 24

# Inverted index: a word and the text index of each of its occurrences.
_OCCURRENCES_SCHEMA = build_schema(word=TEXT, texts=ArrayType(INT))
# Each byte of a word yields about three n-grams, so slices are smaller than for other operators.
_SLICE_BYTES = 512 << 10
# A bucket's update is its gradient raised to this odd power: steepest descent in the 1.2-norm.
_SHARPNESS = 5
_FIRST_RATE = 0.5
_LAST_RATE = 0.05
_DAMPING = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """N-gram ``embeddings`` and the softmax parameters for the clean and toxic classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text is toxic. Null or wordless texts embed to zero."""
        # Mean pooling is linear, so precompute each bucket's contribution to the toxic log-odds.
        bucket_logits = self.embeddings @ self.contrast.astype(np.float32)
        intercept = np.diff(self.bias)

        @arrow_udf("double")
        def toxicity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            batches = (pa.record_batch({"text": column}) for column in columns)
            for batch in text_slices(batches, _SLICE_BYTES):
                occurrences = _build_occurrence_batch(
                    batch["text"], np.arange(len(batch))
                )
                bags = _NgramBags([occurrences], len(batch), len(bucket_logits))
                yield pa.array(
                    _toxic_probability(bags.averages(bucket_logits) + intercept)
                )

        return toxicity(text_or_empty(text))

    @property
    def contrast(self) -> np.ndarray:
        """The toxic class weights minus the clean class weights."""
        return self.weights[:, 1] - self.weights[:, 0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    max_bytes: int = 96 << 20,
    buckets: int = 1 << 18,
    dimensions: int = 16,
    epochs: int = 20,
) -> ToxicityModel:
    """Train on the ``toxic`` labels of at most ``max_rows`` documents; see ``training_sample``.

    Training collects an inverted index of the sample to the driver. To bound its size, whole
    documents are taken in sample order up to a total of ``max_bytes`` of text.
    If either class has no examples, every text is scored with the class prior.
    """
    if buckets > MAX_BUCKETS:
        raise ValueError(f"the table may have at most {MAX_BUCKETS} rows")
    sample = training_sample(docs, labels, "toxic", max_rows)
    size = octet_length("text").alias("size")
    sample_key = xxhash64("doc_id").alias("draw")
    metadata = (
        sample.select("doc_id", "label", size, sample_key)
        .filter(col("size") <= max_bytes)
        .toArrow()
    )
    metadata = metadata.sort_by("draw")
    metadata = metadata.filter(
        pa.array(np.cumsum(metadata["size"]) <= max_bytes)
    ).sort_by("doc_id")
    targets = metadata["label"].to_numpy()
    model = ToxicityModel(
        embeddings=np.zeros((buckets, dimensions), np.float32),
        weights=np.random.default_rng(0).normal(0, dimensions**-0.5, (dimensions, 2)),
        bias=np.log(np.bincount(targets, minlength=2) + [1, 0.1]),
    )
    if 0 < targets.sum() < len(targets):
        occurrences = _collect_occurrences(sample, metadata["doc_id"].to_numpy())
        _train(model, _NgramBags(occurrences, len(targets), buckets), targets, epochs)
        pa.default_memory_pool().release_unused()
    return model


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``. Each score depends only on the row's text."""
    return docs.filter(model.score() < threshold)


def ngram_rows(words: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of each word's n-grams, shortest first, and the per-word offsets."""
    delimited_words = "".join(f"<{word}>" for word in words.to_pylist())
    char_hashes = mix64(
        np.frombuffer(delimited_words.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2)
    ngrams_by_size = [
        ngram_hashes(char_hashes, char_offsets, size) for size in NGRAM_SIZES
    ]
    offsets = sum(hash_offsets for _, hash_offsets in ngrams_by_size)
    bucket_ids = np.empty(offsets[-1], np.int32)
    write_offsets = offsets[:-1]
    for hashes, hash_offsets in ngrams_by_size:
        bucket_ids[concat_ranges(write_offsets, np.diff(hash_offsets))] = (
            hashes >> 32
        ) * buckets >> 32
        write_offsets = write_offsets + np.diff(hash_offsets)
    return bucket_ids, offsets


class _NgramBags:
    """Per-text bags of n-grams, stored compactly as each word's occurrences and bucket ids."""

    def __init__(
        self, occurrences: Iterable[pa.RecordBatch], texts: int, buckets: int
    ) -> None:
        self._parts = [
            (*unpack_list_array(batch["texts"]), *ngram_rows(batch["word"], buckets))
            for batch in occurrences
        ]
        self._buckets = buckets
        self.sizes = np.zeros(texts)
        for text_indices, text_offsets, _, ngram_offsets in self._parts:
            self.sizes += np.bincount(
                text_indices,
                np.diff(ngram_offsets).repeat(np.diff(text_offsets)),
                texts,
            )

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of the per-bucket ``values`` over each text's n-grams."""
        sums = np.zeros(len(self.sizes))
        for text_indices, text_offsets, bucket_ids, ngram_offsets in self._parts:
            word_sums = np.add.reduceat(
                values.take(bucket_ids), ngram_offsets[:-1], dtype=float
            )
            sums += np.bincount(
                text_indices, word_sums.repeat(np.diff(text_offsets)), len(sums)
            )
        return sums / np.maximum(self.sizes, 1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Split each text's value among its n-grams and sum by bucket (``averages`` transposed)."""
        sums = np.zeros(self._buckets)
        normalized_values = values / np.maximum(self.sizes, 1)
        for text_indices, text_offsets, bucket_ids, ngram_offsets in self._parts:
            word_sums = np.add.reduceat(
                normalized_values.take(text_indices), text_offsets[:-1]
            )
            sums += np.bincount(
                bucket_ids, word_sums.repeat(np.diff(ngram_offsets)), len(sums)
            )
        return sums


def _build_occurrence_batch(
    texts: pa.Array, text_indices: np.ndarray
) -> pa.RecordBatch:
    words = lower_words(texts)
    encoded = pc.dictionary_encode(words.strings())
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    postings = np.sort(
        word_ids << 32 | text_indices[offsets_to_row_indices(words.offsets)]
    ).astype(np.int32)
    offsets = lengths_to_offsets(np.bincount(word_ids))
    return build_record_batch(
        _OCCURRENCES_SCHEMA,
        word=encoded.dictionary,
        texts=build_list_array(postings, offsets),
    )


def _collect_occurrences(
    sample: DataFrame, doc_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Collect word occurrences for sorted ``doc_ids``, in an order independent of partitioning."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(np.isin(batch["doc_id"], doc_ids))
            yield _build_occurrence_batch(
                batch["text"], np.searchsorted(doc_ids, batch["doc_id"])
            )

    postings = sort_array(flatten(collect_list("texts"))).alias("texts")
    occurrences = (
        sample.mapInArrow(index_partition, _OCCURRENCES_SCHEMA)
        .repartition("word")
        .groupBy("word")
        .agg(postings)
    )
    for collected in occurrences.toArrow().combine_chunks().to_batches():
        order = pc.sort_indices(collected["word"]).to_numpy()
        for chunk in bounded_slices(
            np.take(pc.binary_length(collected["word"]), order), 128 << 10
        ):
            yield collected.take(order[chunk])


def _toxic_probability(log_odds: np.ndarray) -> np.ndarray:
    """Return the sigmoid of ``log_odds``, equal to the toxic entry of the two-class softmax."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _train(
    model: ToxicityModel, bags: _NgramBags, targets: np.ndarray, epochs: int
) -> None:
    """Minimize cross-entropy in place, down-weighting texts shorter than the median.

    Each epoch computes a descent direction for the embeddings. One damped Newton step then solves
    jointly for the embedding step size and the softmax update.
    """
    embeddings = model.embeddings
    weights = model.weights
    bias = model.bias
    median_size = max(np.median(bags.sizes), 1)
    sample_weights = np.minimum(bags.sizes / median_size, 1)
    # Gradient noise per bucket: a term for its occurrences, one shared by all texts, and a floor.
    bucket_freq = bags.totals(sample_weights)
    noise = np.sqrt(
        bucket_freq / median_size + bucket_freq**2 / len(targets) + 5 / median_size**2
    )
    text_embeddings = np.zeros((len(targets), len(weights)))
    class_coefs = np.array([-0.5, 0.5])
    for learning_rate in np.linspace(_FIRST_RATE, _LAST_RATE, epochs):
        contrast = model.contrast
        probs = _toxic_probability(text_embeddings @ contrast + np.diff(bias))
        residuals = sample_weights * (probs - targets)
        scaled_gradient = bags.totals(residuals) / noise
        bucket_steps = (
            scaled_gradient / (abs(scaled_gradient).max() or 1)
        ) ** _SHARPNESS / noise
        text_steps = bags.averages(bucket_steps)

        jacobian = np.column_stack(
            [text_steps * (contrast @ contrast), text_embeddings, np.ones(len(targets))]
        )
        hessian = (
            jacobian.T
            * sample_weights
            * np.maximum(probs * (1 - probs), 1e-3)
            @ jacobian
        )
        damping_scales = hessian.diagonal().copy()
        damping_scales[1:-1] = damping_scales[1:-1].sum()
        hessian += np.diag(_DAMPING * damping_scales + 1e-12)
        step_size, *weight_step, bias_step = learning_rate * np.linalg.solve(
            hessian, residuals @ jacobian
        )
        embeddings -= np.outer(
            np.float32(step_size * bucket_steps), np.float32(contrast)
        )
        text_embeddings -= np.outer(step_size * text_steps, contrast)
        weights -= np.outer(weight_step, class_coefs)
        bias -= bias_step * class_coefs
