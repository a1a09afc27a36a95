"""A convolutional text classifier (Kim, 2014) with multiple filter widths, max pooling and one logistic output."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelftalk.llm.arrays import sizes_to_offsets, concat_ranges
from shelftalk.llm.training import sigmoid


@dataclass(frozen=True)
class WordCnn:
    """A word-level CNN. Filters are padded to the maximum width, and the ``reach`` mask keeps the padding at zero."""

    weights: dict[str, np.ndarray]
    reach: np.ndarray
    width: int

    @classmethod
    def create(
        cls,
        direction: np.ndarray,
        widths: tuple[int, ...],
        filters: int,
        rng: np.random.Generator,
    ) -> "WordCnn":
        """Create ``filters`` filters per width, initialized to respond to embeddings aligned with ``direction``."""
        filter_widths = np.repeat(widths, filters)[:, None]
        mask = np.arange(max(widths) * len(direction)) < filter_widths * len(direction)
        init_filters = np.tile(direction, max(widths)) * rng.uniform(
            0, 0.6, mask.shape
        ) + rng.normal(0, 0.05, mask.shape)
        weights = {
            "filters": init_filters * mask / filter_widths,
            "shift": rng.uniform(-0.5, 0, len(mask)),
            "output": np.full(len(mask), 4 / len(mask)),
            "bias": np.full(1, -2.0),
        }
        return cls(
            {name: value.astype(direction.dtype) for name, value in weights.items()},
            mask,
            max(widths),
        )

    def lay_out(
        self, word_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pack the texts into one sequence and return it with each text's start offset.

        Each text is padded with enough -1 values that no filter window spans two texts.
        """
        starts = sizes_to_offsets(counts + self.width)
        sequence = np.full(starts[-1] + self.width, -1)
        sequence[concat_ranges(starts[:-1], counts)] = word_ids
        return sequence, starts[:-1]

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        dim = vectors.shape[1]
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self.width * dim)[::dim]
        )

    def logits(
        self,
        embeddings: np.ndarray,
        word_ids: np.ndarray,
        counts: np.ndarray,
        chunk_size: int = 1 << 13,
    ) -> np.ndarray:
        """Return the logits of texts with ``counts`` words each.

        ``word_ids`` index into ``embeddings``, whose last row must be all zeros because it is used for padding.
        """
        sequence, starts = self.lay_out(word_ids, counts)
        stops = starts + counts + 1
        pooled = np.full((len(self.reach), len(counts)), -np.inf, embeddings.dtype)
        for offset in range(0, stops[-1], chunk_size):
            feature_maps = (
                self.weights["filters"]
                @ self._windows(
                    embeddings.take(sequence[offset:][: chunk_size + self.width], 0)
                ).T
            )
            text_slice = slice(
                np.searchsorted(stops, offset, "right"),
                np.searchsorted(starts, offset + chunk_size),
            )
            bounds = (
                np.stack([starts[text_slice], stops[text_slice]], axis=1).ravel()
                - offset
            ).clip(0, chunk_size)
            pooled[:, text_slice] = np.maximum(
                pooled[:, text_slice],
                np.maximum.reduceat(feature_maps, bounds, axis=1)[:, ::2],
            )
        return (
            np.maximum(pooled.T + self.weights["shift"], 0) @ self.weights["output"]
            + self.weights["bias"]
        )

    def gradients(
        self,
        vectors: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss for texts packed by :meth:`lay_out`.

        Returns the weight gradients, the positions selected by max pooling, and the gradients of their embeddings.
        """
        windows = self._windows(vectors)
        feature_maps = self.weights["filters"] @ windows.T
        spans = zip(starts, starts + counts + 1, strict=True)
        max_positions = np.stack(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in spans
            ]
        )
        activations = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions]
            + self.weights["shift"],
            0,
        )
        d_logits = (
            sigmoid(activations @ self.weights["output"] + self.weights["bias"])
            - labels
        ) / len(labels)
        d_pooled = d_logits[:, None] * self.weights["output"] * (activations > 0)
        d_weights = {
            "filters": np.einsum("tf,tfv->fv", d_pooled, windows[max_positions])
            * self.reach,
            "shift": d_pooled.sum(axis=0),
            "output": d_logits @ activations,
            "bias": d_logits.sum(keepdims=True),
        }
        d_vectors = (d_pooled[..., None] * self.weights["filters"]).reshape(
            -1, vectors.shape[1]
        )
        return (
            d_weights,
            (max_positions[..., None] + np.arange(self.width)).ravel(),
            d_vectors,
        )
