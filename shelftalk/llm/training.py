"""Shared training utilities for the classifiers: bounded sampling of labelled texts and the Adam optimizer."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.frames import column
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import Workspace


def is_held_out(key: str = "doc_id", num_folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold used for evaluation, or null if its key is null."""
    return F.crc32(column(key).cast("string").cast("binary")) % num_folds == 0


def balanced_sample(
    examples: DataFrame, texts: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect a random sample of distinct texts, balanced across labels as far as their counts allow.

    ``examples`` must have ``text_hash``, ``size`` (of the text) and ``label``, and ``texts`` must have ``text_hash``
    and ``text``; only sampled texts are shuffled or collected. The result has the columns of ``examples``, plus
    ``text`` and ``population`` (the total number of texts with that label). It does not depend on the partitioning.
    A text that exceeds the remaining ``max_bytes`` budget is skipped, and later texts are still considered.
    """
    agg_exprs = [
        F.min(name).alias(name)
        for name in examples.columns
        if name not in ("text_hash", "label")
    ]
    eligible = examples.filter(
        F.col("label").isNotNull() & (F.col("size") <= max_bytes)
    )
    with Workspace(examples.sparkSession) as workspace:
        distinct = workspace.keep(
            eligible.groupBy("text_hash", "label").agg(*agg_exprs), "examples"
        )
        label_counts = distinct.groupBy("label").agg(F.count("*").alias("population"))
        # Hashes are uniformly distributed, so this estimates a text's rank within its label without a sort.
        approx_rank = (
            F.shiftrightunsigned("text_hash", 11) / float(1 << 53) * F.col("population")
        )
        candidates = lookup_join(distinct, label_counts, ["label"]).filter(
            approx_rank <= 2 * max_rows
        )
        sample = (
            candidates.orderBy(approx_rank, "text_hash", "label")
            .limit(max_rows)
            .toArrow()
        )
    sample = sample.filter(
        pa.array(_first_fit(sample["size"].to_pylist(), max_bytes), pa.bool_())
    )
    sampled_hashes = examples.sparkSession.createDataFrame(sample.select(["text_hash"]))
    matched = (
        texts.join(F.broadcast(sampled_hashes), "text_hash", "left_semi")
        .dropDuplicates(["text_hash"])
        .toArrow()
    )
    return sample.append_column(
        "text",
        matched["text"].take(pc.index_in(sample["text_hash"], matched["text_hash"])),
    )


def _first_fit(sizes: list[int], budget: int) -> Iterator[bool]:
    for size in sizes:
        yield (fits := size <= budget)
        budget -= size * fits


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    result = np.tanh(values * 0.5)
    result *= 0.5
    result += 0.5
    return result


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) for named arrays, with a learning rate decaying to zero by ``steps``."""

    def __init__(self, weights: dict[str, np.ndarray], rate: float, steps: int):
        self._weights = weights
        self._rate = rate
        self._steps = steps
        self._done = 0
        self._moments = {
            name: np.zeros((2, *value.shape), value.dtype)
            for name, value in weights.items()
        }

    def step(self, gradients: dict[str, np.ndarray]) -> None:
        """Apply one gradient update to the weights in place."""
        learning_rate = self._rate * min(1.0, 2 * (1 - self._done / self._steps))
        self._done += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**self._done)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._done) / scale
            )
