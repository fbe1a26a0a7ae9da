"""Language identification with a small byte-level convolutional network.

Each text is split into overlapping fixed-length windows. Each window is convolved with filters of several widths,
max-pooled, and passed through a softmax layer to get one probability per language. Probabilities are averaged over
all windows, so a mixed-language text is assigned its dominant language with a lower score.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from binwright.functions.columns import ColumnOrName, as_column, quoted
from binwright.llm.batches import slice_batch
from binwright.llm.workers import prepare_workers
from binwright.plans.skew import lookup_join
from binwright.plans.staging import row_count, stage, staging_scope

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 4)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
# Windows overlap so that every byte n-gram a filter covers starts in exactly one window.
_STRIDE = WINDOW_BYTES - _MAX_FILTER_WIDTH + 1
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_WINDOWS_PER_BATCH = 1024


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The sample has at most ``sample_documents`` excerpts of ``excerpt_windows`` windows."""

    sample_documents: int = 8000
    excerpt_windows: int = 8
    filters_per_width: int = 16
    steps: int = 400
    batch_windows: int = 128
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class ByteNetwork:
    """The weights of the network. ``taps[k, byte, filter]`` is zero for offsets ``k`` outside the filter's width."""

    languages: tuple[str, ...]
    taps: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a probability matrix with one row per UTF-8 text and one column per language."""
        windows, byte_counts, offsets = _extract_windows(texts)
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        window_probs = np.concatenate(
            [self.classify(self._strongest_responses(batch))[1] for batch in batches]
        )
        return (
            np.add.reduceat(window_probs * byte_counts[:, None], offsets)
            / np.add.reduceat(byte_counts, offsets)[:, None]
        )

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's ReLU features and softmax probabilities from its max-pooled filter responses."""
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.output + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    @cached_property
    def _pair_taps(self) -> list[np.ndarray]:
        """Precomputed sums of two adjacent taps for every byte pair, which halve the lookups per convolution."""
        return [
            (self.taps[k][:, None] + self.taps[k + 1]).reshape(256 * 256, -1)
            for k in range(0, _MAX_FILTER_WIDTH, 2)
        ]

    def _strongest_responses(self, windows: np.ndarray) -> np.ndarray:
        bytes_by_position = np.ascontiguousarray(windows.T, np.intp)
        byte_pairs = bytes_by_position[:-1] * 256 + bytes_by_position[1:]
        first_table, *remaining_tables = self._pair_taps
        pooled = np.full((len(windows), len(self.filter_bias)), -np.inf, np.float32)
        response = np.empty_like(pooled)
        buffer = np.empty_like(pooled)
        for position in range(_STRIDE):
            first_table.take(byte_pairs[position], axis=0, out=response, mode="clip")
            for step, table in enumerate(remaining_tables, start=1):
                response += table.take(
                    byte_pairs[position + 2 * step], axis=0, out=buffer, mode="clip"
                )
            np.maximum(pooled, response, out=pooled)
        return pooled


def has_letter(text: ColumnOrName) -> Column:
    """Return whether the text contains a letter in any script."""
    return as_column(text).rlike(r"\p{L}")


def train_network(
    docs: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ByteNetwork:
    """Train a network on the ``text`` and ``lang`` columns of a bounded sample that is balanced across languages.

    Rows with no label or no letters are excluded, and identical rows are deduplicated. Sampling uses text hashes, so
    it is independent of IDs and partitioning. If there are no usable rows, the network has no languages.
    """
    return fit_network(_sample_labelled_excerpts(docs, settings), settings)


def fit_network(
    sample: Sequence[tuple[str, bytes]], settings: TrainingSettings = TrainingSettings()
) -> ByteNetwork:
    """Fit a network to (language, UTF-8 text) pairs, sampling each language with equal probability."""
    languages, labels = np.unique(
        [language for language, _ in sample], return_inverse=True
    )
    rng = np.random.default_rng(settings.seed)
    tap_mask = np.arange(_MAX_FILTER_WIDTH)[:, None, None] < np.repeat(
        FILTER_WIDTHS, settings.filters_per_width
    )
    num_filters = tap_mask.shape[-1]
    shapes = [
        (_MAX_FILTER_WIDTH, 256, num_filters),
        (num_filters,),
        (num_filters, len(languages)),
        (len(languages),),
    ]
    weights = [rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes]
    weights[0] *= tap_mask
    network = ByteNetwork(tuple(languages.tolist()), *weights)
    if not sample:
        return network

    windows, _, offsets = _extract_windows([excerpt for _, excerpt in sample])
    labels = np.repeat(labels, np.diff(offsets, append=len(windows)))
    sampling_probs = 1 / np.bincount(labels)[labels] / len(languages)
    batches = rng.choice(
        len(windows), (settings.steps, settings.batch_windows), p=sampling_probs
    )
    moments = [(np.zeros_like(weight), np.zeros_like(weight)) for weight in weights]
    for step, batch in enumerate(batches, start=1):
        gradients = _compute_gradients(network, windows[batch], labels[batch])
        gradients[0] *= tap_mask
        # Adam (Kingma and Ba, 2015), with the learning rate decaying linearly to zero.
        learning_rate = settings.learning_rate * (1 - (step - 1) / settings.steps)
        for weight, gradient, (first_moment, second_moment) in zip(
            weights, gradients, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            weight -= (
                learning_rate
                * first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
            )
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add the most likely language of each ``text`` as ``lang_pred`` and its probability as ``score``.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the network has no languages. Ties
    are broken alphabetically. All rows are returned without a shuffle, and existing ``lang_pred`` and ``score``
    columns are replaced. Long texts are not truncated. Empty input yields empty output.
    """
    prepare_workers(docs.sparkSession)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = slice_batch(
                pa.record_batch({"text": texts.fill_null(b"")}), pc.binary_length(texts)
            )
            probs = np.concatenate(
                [network.probabilities(chunk["text"].to_pylist()) for chunk in chunks]
            )
            columns = [
                pa.array(network.languages).take(probs.argmax(axis=1)),
                probs.max(axis=1).clip(0, 1),
            ]
            yield pa.StructArray.from_arrays(
                columns, ["language", "score"], mask=texts.is_null()
            )

    text = F.col("text").cast("string")
    result_type = "struct<language: string, score: double>"
    prediction = F.lit(None).cast(result_type)
    if network.languages:
        # Mark the UDF as nondeterministic so the optimizer does not re-evaluate it for a downstream filter.
        prediction = F.arrow_udf(predict, result_type).asNondeterministic()(
            F.when(has_letter(text), text.cast("binary"))
        )
    row = F.struct(*map(quoted, docs.drop("lang_pred", "score").columns))
    return docs.select(row.alias("row"), prediction.alias("found")).select(
        "row.*",
        F.coalesce("found.language", F.lit(UNDETERMINED_LANGUAGE)).alias("lang_pred"),
        F.coalesce("found.score", F.lit(0.0)).alias("score"),
    )


def _sample_labelled_excerpts(
    docs: DataFrame, settings: TrainingSettings
) -> list[tuple[str, bytes]]:
    """Return a stratified sample of (language, excerpt) pairs, with each excerpt taken at a pseudorandom offset."""
    text = F.col("text")
    excerpt_bytes = settings.excerpt_windows * _STRIDE
    labelled_docs = docs.select(
        F.col("lang").cast("string"), text.cast("string")
    ).filter("lang IS NOT NULL")
    with staging_scope(docs.sparkSession):
        language_counts = stage(labelled_docs.groupBy("lang").count())
        docs_per_language = settings.sample_documents / max(
            row_count(language_counts), 1
        )
        # Approximate the document's rank in a random ordering of the documents in its language.
        approx_rank = F.pmod(F.xxhash64(text), F.lit(2**52)) / 2**52 * F.col("count")
        start = F.pmod(
            F.xxhash64(F.lit(settings.seed), text),
            F.greatest(F.octet_length(text) - excerpt_bytes + 1, F.lit(1)),
        )
        excerpt = F.substring(text.cast("binary"), start.cast("int") + 1, excerpt_bytes)
        excerpts = (
            lookup_join(labelled_docs, language_counts, ["lang"], "inner", rows="count")
            .filter((approx_rank < docs_per_language) & has_letter(text))
            .select(approx_rank.alias("place"), "lang", excerpt.alias("excerpt"))
        )
        sample = (
            excerpts.distinct()
            .orderBy(*excerpts.columns)
            .limit(settings.sample_documents)
            .collect()
        )
    return [(row.lang, bytes(row.excerpt)) for row in sample]


def _extract_windows(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into overlapping windows.

    Returns the windows, their byte counts excluding overlap and padding, and the index of each text's first window.
    """
    lengths = np.array([max(len(text), 1) for text in texts])
    window_counts = (lengths + _STRIDE - 1) // _STRIDE
    offsets = np.cumsum(window_counts) - window_counts
    padded_lengths = window_counts * _STRIDE + _MAX_FILTER_WIDTH - 1
    padded = b"".join(
        text.ljust(length, _PADDING)
        for text, length in zip(texts, padded_lengths, strict=True)
    )
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    relative_starts = (np.arange(len(text_indices)) - offsets[text_indices]) * _STRIDE
    starts = (np.cumsum(padded_lengths) - padded_lengths)[
        text_indices
    ] + relative_starts
    windows = sliding_window_view(np.frombuffer(padded, np.uint8), WINDOW_BYTES)[starts]
    return (
        windows,
        np.minimum(lengths[text_indices] - relative_starts, _STRIDE),
        offsets,
    )


def _compute_gradients(
    network: ByteNetwork, windows: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the gradients of the mean cross-entropy loss with respect to the network's four weight arrays."""
    responses = sum(
        network.taps[k][windows[:, k : k + _STRIDE]] for k in range(_MAX_FILTER_WIDTH)
    )
    max_indices = responses.argmax(axis=1)
    features, logit_grads = network.classify(
        np.take_along_axis(responses, max_indices[:, None], axis=1)[:, 0]
    )
    logit_grads[np.arange(len(labels)), labels] -= 1
    logit_grads /= len(labels)
    pooled_grads = (logit_grads @ network.output.T) * (features > 0)
    tap_grads = np.zeros_like(network.taps)
    for k in range(_MAX_FILTER_WIDTH):
        np.add.at(
            tap_grads[k],
            (
                np.take_along_axis(windows, max_indices + k, axis=1),
                np.arange(max_indices.shape[1]),
            ),
            pooled_grads,
        )
    return [
        tap_grads,
        pooled_grads.sum(axis=0),
        features.T @ logit_grads,
        logit_grads.sum(axis=0),
    ]
