"""Score document quality with a hashed n-gram classifier trained on labelled documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playloom.functions.arrays import to_lists
from playloom.llm.expressions import to_utf8
from playloom.llm.kernels import sliding_uint64, hash_rows, run_bounds
from playloom.llm.nbsvm import Classifier, fit_classifier
from playloom.llm.resources import limit_arrow_batches
from playloom.llm.rows import ROW_KEY, bounded_sample, row_key
from playloom.runtime.scratch import materialise, scratch_scope

FEATURE_BITS = 20

_SPACE, _MARK, _DIGIT, _LETTER, _CAPITAL = range(5)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 12_000,
    max_entries: int = 16_000_000,
    cost: float = 1.0,
) -> Classifier:
    """Train a text classifier on the documents with a `label` of 0 or 1 in `labels`, joined on doc_id.

    Training uses at most `max_examples` whole documents, sampled by a hash of the id, whose distinct n-gram counts
    sum to at most `max_entries`. Null and other labels are ignored, and conflicting labels resolve to the minimum.
    With no examples, all documents score 1. With a single class, all documents score as that class.
    """
    limit_arrow_batches(docs.sparkSession)
    with scratch_scope():
        valid_labels = (
            labels.filter(F.col("label").isin(0, 1))
            .groupBy("doc_id")
            .agg(F.min("label").alias("label"))
        )
        valid_labels = materialise(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels = F.broadcast(
            bounded_sample(valid_labels, max_examples, ["doc_id"])
        )
        sample = _collect_examples(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id"), max_entries
        )
    order = np.lexsort([sample[name].to_numpy() for name in reversed(ROW_KEY)])
    examples = [features.values.to_numpy() for features in sample["features"]]
    is_positive = sample["label"].to_numpy()[order] == 1
    return fit_classifier(
        [examples[i] for i in order], is_positive, 1 << FEATURE_BITS, cost
    )


def score_quality(
    docs: DataFrame, model: Classifier, threshold: float = 0.7
) -> DataFrame:
    """Add `score`, the probability that the full text has label 1, and `predicted`, 1 if score >= `threshold`.

    Scores depend only on the text, so identical texts score the same. Null is scored as empty. Requires no shuffle.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_params = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        classifier = Classifier(**broadcast_params.value)
        return pa.array(
            [
                classifier.probability(ngram_features(text))
                for text in texts.to_pylist()
            ],
            pa.float64(),
        )

    scored = docs.withColumn("score", score(to_utf8("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def ngram_features(text: bytes) -> np.ndarray:
    """Return the distinct hashed 1- and 2-grams of a text's tokens and 1- to 3-grams of their shapes.

    A token is a run of letters, digits or punctuation. Its shape encodes the classes of its first and last bytes,
    whether it is short, and whether it repeats the previous token. Shapes generalise to unseen words and languages.
    """
    byte_classes = _BYTE_KINDS[np.frombuffer(text, np.uint8)]
    bounds = run_bounds(np.minimum(byte_classes, _LETTER))
    token_runs = np.flatnonzero(byte_classes[bounds[:-1]])
    starts = bounds[token_runs]
    ends = bounds[token_runs + 1]
    lengths = (ends - starts).astype(np.uint64)

    windows = sliding_uint64(text)
    excess_bits = 64 - 8 * np.minimum(lengths, 8)
    tokens = hash_rows(
        windows[starts] << excess_bits,
        (windows[np.maximum(starts, ends - 8)] << excess_bits) + lengths,
    )
    shapes = np.zeros(len(tokens) + 2, np.uint64)
    shapes[1:-1] = (
        byte_classes[starts]
        + 5 * byte_classes[ends - 1]
        + 25 * (lengths > 3).astype(np.uint8)
    )
    shapes[2:-1] += np.uint64(50) * (tokens[1:] == tokens[:-1])

    shape_bigrams = (shapes[:-1] + 1) * 128 + shapes[1:]
    shape_ngrams = hash_rows(
        np.concatenate([shapes, shape_bigrams, shape_bigrams[:-1] * 128 + shapes[2:]])
    )
    ngrams = np.concatenate(
        [tokens, hash_rows(tokens[:-1] * 31 + tokens[1:]), shape_ngrams]
    )
    features = np.sort((ngrams >> (64 - FEATURE_BITS)).astype(np.int32))
    return features[run_bounds(features)[:-1]]


def _collect_examples(labelled_docs: DataFrame, max_entries: int) -> pa.Table:
    @F.arrow_udf("array<int>")
    def extract_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            batch_features = [ngram_features(text) for text in texts.to_pylist()]
            yield to_lists(
                np.concatenate(batch_features),
                [len(indices) for indices in batch_features],
            )

    examples = labelled_docs.select(
        *row_key("doc_id", "text"),
        "label",
        extract_features(to_utf8("text")).alias("features"),
    )
    examples = materialise(examples.withColumn("entries", F.size("features")))
    running_total = F.sum("entries").over(Window.orderBy(F.xxhash64(*ROW_KEY)))
    within_budget = examples.select(*ROW_KEY, running_total.alias("so_far")).filter(
        F.col("so_far") <= max_entries
    )
    return examples.join(F.broadcast(within_budget), ROW_KEY, "left_semi").toArrow()


def _classify_byte(byte: int) -> int:
    character = bytes([byte])
    if character.isupper():
        return _CAPITAL
    if character.islower() or byte >= 0x80:
        return _LETTER
    return _SPACE if character.isspace() else _DIGIT if character.isdigit() else _MARK


_BYTE_KINDS = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
