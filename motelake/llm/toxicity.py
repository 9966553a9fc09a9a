"""A bag-of-subwords toxicity classifier (Bojanowski et al., 2017; Joulin et al., 2017).

Each word and its character n-grams are hashed to rows of an embedding table. A text is represented by the mean of its
word vectors and classified by a linear softmax layer. The embeddings and the layer are trained jointly, so an unseen
misspelling of an insult still shares most of its subword vectors with the spelling seen in training.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from motelake.llm.arrays import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    TokenizedTexts,
    sizes_to_bounds,
    sliding_uint64_view,
    expand_groups,
    group_sums,
)
from motelake.llm.batches import iter_chunks, apply_text_udf
from motelake.llm.corpus import with_struct_fields
from motelake.llm.sampling import sample_texts_by_label
from motelake.session import written

NGRAM_SIZES = (3, 4, 5, 6)
TRAINING_CHUNK_BYTES = 256 << 10
LOGIT_DIFF_SIGNS = np.array([-1.0, 1.0])


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and limits on the training sample.

    At most ``max_labels`` labels are sampled, and at most ``bytes_per_class`` bytes of their documents per class.
    The embedding table has ``2 ** bucket_bits`` rows. A row is trained only if its subwords are at least ``min_ratio``
    times as frequent in one class, with a G statistic of at least ``min_evidence``. The rest would overfit and stay zero.
    """

    max_labels: int = 100_000
    bytes_per_class: int = 4 << 20
    bucket_bits: int = 20
    dimensions: int = 8
    min_ratio: float = 2.7
    min_evidence: float = 15.0
    steps: int = 200
    learning_rate: float = 0.3
    weight_decay: float = 1e-5
    seed: int = 0


@dataclass(frozen=True)
class SubwordBags:
    """Bags of subwords, stored as sparse text-to-word and word-to-subword mappings so each distinct word is split once.

    Subword ``i`` maps to embedding row ``rows[i]`` and belongs to distinct word ``owners[i]``. Text ``t`` has
    ``sizes[t]`` words, of which ``tokens[bounds[t]:bounds[t + 1]]`` have subwords in the embedding table.
    """

    rows: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], bucket_bits: int) -> SubwordBags:
        """Tokenize the texts and split each word, padded with a space on both sides, into UTF-8 byte n-grams."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        encoded = words.strings().dictionary_encode()
        vocab = TokenizedTexts.of(
            [b"", _join_with_spaces(encoded.dictionary)], ALPHANUMERIC
        )
        word_ids, offsets = expand_groups(vocab.ends - vocab.starts)
        positions = vocab.starts[word_ids] - 1 + offsets
        windows = sliding_uint64_view(vocab.data)[positions]
        remaining_bytes = vocab.ends[word_ids] + 1 - positions
        hashes = [vocab.hashes()]
        subword_word_ids = [np.arange(len(vocab.starts))]
        for size in NGRAM_SIZES:
            in_bounds = remaining_bytes >= size
            hashes.append(
                (windows[in_bounds] & np.uint64(256**size - 1)) * GOLDEN_RATIO_64
            )
            subword_word_ids.append(word_ids[in_bounds])
        rows = (np.concatenate(hashes) >> np.uint64(64 - bucket_bits)).view(np.int64)
        tokens = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            rows,
            np.concatenate(subword_word_ids),
            tokens,
            words.bounds,
            np.diff(words.bounds),
        )

    @classmethod
    def joined(cls, parts: Sequence[SubwordBags]) -> SubwordBags:
        """Concatenate the parts in order. Words are not deduplicated across parts."""
        offsets = sizes_to_bounds([part.owners.max(initial=0) + 1 for part in parts])
        return cls(
            rows=np.concatenate([part.rows for part in parts]),
            owners=np.concatenate(
                [part.owners + offset for part, offset in zip(parts, offsets)]
            ),
            tokens=np.concatenate(
                [part.tokens + offset for part, offset in zip(parts, offsets)]
            ),
            bounds=sizes_to_bounds(
                np.concatenate([np.diff(part.bounds) for part in parts])
            ),
            sizes=np.concatenate([part.sizes for part in parts]),
        )

    def only(self, rows: np.ndarray) -> SubwordBags:
        """Restrict the bags to the given embedding ``rows``, which must be sorted, and reindex them."""
        is_selected = np.isin(self.rows, rows)
        token_indices = np.flatnonzero(np.isin(self.tokens, self.owners[is_selected]))
        reindexed_rows = np.searchsorted(rows, self.rows[is_selected])
        bounds = np.searchsorted(token_indices, self.bounds)
        return SubwordBags(
            reindexed_rows,
            self.owners[is_selected],
            self.tokens[token_indices],
            bounds,
            self.sizes,
        )

    def mean(self, row_values: np.ndarray) -> np.ndarray:
        """Sum ``row_values`` over each word's subwords, then average per text. Texts without words get 0."""
        word_values = np.bincount(self.owners, row_values[self.rows])
        return group_sums(word_values[self.tokens], self.bounds) / np.maximum(
            self.sizes, 1
        )

    def spread(self, text_grads: np.ndarray) -> np.ndarray:
        """Backpropagate per-text gradients to the embedding rows. This is the transpose of :meth:`mean`."""
        word_grads = np.bincount(
            self.tokens,
            np.repeat(text_grads / np.maximum(self.sizes, 1), np.diff(self.bounds)),
        )
        return np.bincount(self.rows, word_grads[self.owners])


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the table's trained ``rows``, and the ``weights`` and ``bias`` of the softmax layer."""

    bucket_bits: int
    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic. The layer is linear, so it is applied before averaging."""
        row_logits = np.zeros(1 << self.bucket_bits, np.float32)
        row_logits[self.rows] = self.embeddings @ self.weights @ LOGIT_DIFF_SIGNS
        return _sigmoid(
            SubwordBags.of(texts, self.bucket_bits).mean(row_logits)
            + self.bias @ LOGIT_DIFF_SIGNS
        )


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the ``docs`` that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Labels with a null id or any other value are ignored, duplicate labels count once, and a text with conflicting
    labels is used for both classes. If either class has no examples, the model classifies every text as non-toxic.
    """
    sampled_labels = written(
        labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .distinct()
        .orderBy(F.xxhash64(F.lit(config.seed), "doc_id"), "label")
        .limit(config.max_labels)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = sample_texts_by_label(labelled_docs, config.bytes_per_class, config.seed)
    return train(
        sample.get(0, []),
        sample.get(1, []),
        sampled_labels.agg(F.avg("label")).first()[0],
        config,
    )


def train(
    clean: Sequence[bytes],
    toxic: Sequence[bytes],
    toxic_prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train the embeddings and the softmax layer jointly, minimising cross entropy with full-batch Adam.

    Examples are reweighted so that the toxic class has total weight ``toxic_prior``, its proportion before sampling.
    """
    weights = np.random.default_rng(config.seed).normal(size=(config.dimensions, 2))
    if not (clean and toxic):
        empty_table = np.empty(0, np.int64), np.empty((0, config.dimensions))
        return ToxicityModel(
            config.bucket_bits, *empty_table, weights, np.array([0.0, -np.inf])
        )

    is_toxic = np.repeat([0, 1], [len(clean), len(toxic)])
    class_priors = np.array([1 - toxic_prior, toxic_prior])
    sample_weights = (class_priors / [len(clean), len(toxic)])[is_toxic]
    rows = _select_informative_rows(clean, toxic, config)
    bags = SubwordBags.joined(
        [part.only(rows) for part in _iter_bag_chunks([*clean, *toxic], config)]
    )
    embeddings = np.zeros((len(rows), config.dimensions))
    bias = np.log(class_priors)

    parameters = embeddings, weights, bias
    moments = [np.zeros((2, *param.shape)) for param in parameters]
    for step in range(1, config.steps + 1):
        weight_diff = weights @ LOGIT_DIFF_SIGNS
        errors = sample_weights * (
            _sigmoid(bags.mean(embeddings @ weight_diff) + bias @ LOGIT_DIFF_SIGNS)
            - is_toxic
        )
        row_grads = bags.spread(errors)
        gradients = (
            np.outer(row_grads, weight_diff) + config.weight_decay * embeddings,
            np.outer(row_grads @ embeddings, LOGIT_DIFF_SIGNS)
            + config.weight_decay * weights,
            errors.sum() * LOGIT_DIFF_SIGNS,
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= (
                config.learning_rate
                * first_moment
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-6)
            )
    return ToxicityModel(config.bucket_bits, rows, embeddings, weights, bias)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add (or replace) a ``toxicity`` column from 0 to 1. Reads only ``text``, untruncated, and needs no shuffle.

    A text that is null or has no words is scored from the bias alone. Identical texts get the same score, duplicate
    rows are preserved, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        apply_text_udf(
            lambda texts: {"toxicity": model.probabilities(texts)}, "toxicity double"
        ),
    )


def _iter_bag_chunks(
    texts: Sequence[bytes], config: TrainingConfig
) -> Iterator[SubwordBags]:
    """Yield subword bags in chunks, because subwords take about 30 times as much memory as their text."""
    return (
        SubwordBags.of(chunk, config.bucket_bits)
        for _, chunk in iter_chunks(texts, TRAINING_CHUNK_BYTES)
    )


def _select_informative_rows(
    clean: Sequence[bytes], toxic: Sequence[bytes], config: TrainingConfig
) -> np.ndarray:
    """Return the embedding rows whose frequency differs significantly by class. A word counts once per text."""
    counts = np.zeros((2, 1 << config.bucket_bits))
    for class_counts, texts in zip(counts, (clean, toxic)):
        for bags in _iter_bag_chunks(texts, config):
            word_ids = np.concatenate(
                [
                    np.unique(tokens)
                    for tokens in np.split(bags.tokens, bags.bounds[1:-1])
                ]
            )
            np.add.at(
                class_counts,
                bags.rows,
                np.bincount(word_ids)[bags.owners].astype(float),
            )
    rows = np.flatnonzero(counts.any(axis=0))
    class_proportions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    observed = counts[:, rows] + class_proportions
    log_ratios = np.log(observed / (observed.sum(axis=0) * class_proportions))
    is_discriminative = np.abs(log_ratios[1] - log_ratios[0]) >= np.log(
        config.min_ratio
    )
    return rows[
        is_discriminative
        & (2 * (observed * log_ratios).sum(axis=0) >= config.min_evidence)
    ]


def _sigmoid(logit_diff: np.ndarray) -> np.ndarray:
    """Convert the difference between the two logits to the probability of the positive class."""
    return 0.5 + 0.5 * np.tanh(logit_diff / 2)


def _join_with_spaces(words: pa.Array) -> bytes:
    list_array = pa.LargeListArray.from_arrays([0, len(words)], words)
    return pc.binary_join(list_array, pa.scalar(b" ", words.type))[0].as_py()
