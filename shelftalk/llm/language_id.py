"""Language identification with a byte-level bidirectional recurrent network.

The model is trained on a bounded sample of whole texts and shipped to the executors, so the corpus is never shuffled.
Each text is lowercased and split into consecutive segments that are processed as a batch. The model classifies every
byte, and the prediction is the mean over all bytes.

A closed-set classifier is overconfident even on noise, so the model learns an extra "unknown" class from training
segments with permuted letters. A text's score excludes the probability of that class, and is further discounted by the
fraction of its letters whose script was not seen in training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.arrays import sizes_to_offsets, to_utf8_bytes
from shelftalk.llm.byte_gru import (
    Weights,
    gradients,
    init_weights,
    position_probabilities,
)
from shelftalk.llm.frames import map_text_batches, column, text_or_empty
from shelftalk.llm.training import Adam, balanced_sample

UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
# Permuting letters within each group yields text that is pronounceable but not in any real language.
_LATIN_GROUPS = [list(b"aeiou"), list(b"bcdfghjklmnpqrstvwxyz")]
_TRAINING_LANES, _FOREIGN_LANES = 48, 16
_BATCH_BYTES = 1 << 15


def _segment_texts(
    texts: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded segments of ``width`` bytes, their unpadded lengths, and the segment count per text."""
    sizes = np.array([len(text) for text in texts], np.int64)
    counts = -(-sizes // width)
    padded = b"".join(
        text.ljust(count * width) for text, count in zip(texts, counts, strict=True)
    )
    lengths = np.full(counts.sum(), width)
    lengths[np.cumsum(counts)[counts > 0] - 1] = (sizes[counts > 0] - 1) % width + 1
    return np.frombuffer(padded, np.uint8).reshape(-1, width), lengths, counts


@dataclass(frozen=True)
class LanguageIdModel:
    """A trained language classifier: its sorted languages, network weights, and the bytes seen in training.

    The network's last class is the "unknown" class.
    """

    languages: tuple[str, ...]
    weights: Weights
    alphabet: bytes
    context_bytes: int

    def familiar_share(self, text: bytes) -> float:
        """Return the fraction of letters whose leading byte, a proxy for the Unicode block, was seen in training."""
        known_bytes = self.alphabet + _CONTINUATION_BYTES
        if not text.translate(None, known_bytes):
            return 1.0
        letters = "".join(_LETTERS.findall(text.decode(errors="ignore")))
        return 1 - len(letters.encode().translate(None, known_bytes)) / max(
            1, len(letters)
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Return the language probabilities of each non-empty text, averaged over its bytes."""
        segments, lengths, counts = _segment_texts(texts, self.context_bytes)
        text_indices = np.repeat(np.arange(len(texts)), counts)
        positions = np.arange(self.context_bytes)[:, None]
        totals = np.zeros((len(texts), len(self.languages) + 1))
        batch_size = max(1, _BATCH_BYTES // self.context_bytes)
        for start in range(0, len(segments), batch_size):
            batch = slice(start, start + batch_size)
            byte_probs = position_probabilities(self.weights, segments[batch].T) * (
                positions < lengths[batch]
            )
            np.add.at(totals, text_indices[batch], byte_probs.sum(axis=1).T)
        return totals[:, :-1] / totals.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's most likely language, its score, and the sum of all language scores."""
        contents = to_utf8_bytes(pc.utf8_lower(texts))
        predictions = np.full(len(contents), UNDETERMINED, object)
        scores = np.zeros((len(contents), len(self.languages)))
        valid_indices = [
            i
            for i, text in enumerate(contents)
            if _LETTERS.search(text.decode(errors="ignore"))
        ]
        if valid_indices and self.languages:
            probs = self.probabilities([contents[i] for i in valid_indices])
            predictions[valid_indices] = np.array(self.languages, object)[
                probs.argmax(1)
            ]
            scores[valid_indices] = probs * [
                [self.familiar_share(contents[i])] for i in valid_indices
            ]
        return [
            predictions,
            scores.max(axis=1, initial=0),
            scores.sum(axis=1).clip(0, 1),
        ]


def _make_negative_sample(segment: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Permute a segment's letters, preserving accented ones in Latin text so they alone don't imply a known language."""
    cipher = np.arange(256, dtype=np.uint8)
    for group in (
        _LATIN_GROUPS
        if np.mean(segment > 127) < 0.25
        else [*_LATIN_GROUPS, list(_CONTINUATION_BYTES)]
    ):
        cipher[group] = rng.permutation(group)
    return cipher[segment]


def _fit(
    sample: pa.Table, context_bytes: int, hidden_size: int, steps: int, seed: int
) -> LanguageIdModel:
    """Train the model, sampling each batch element by language, then by text, then by segment."""
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    segments, lengths, counts = _segment_texts(
        to_utf8_bytes(pc.utf8_lower(sample["text"].combine_chunks())), context_bytes
    )
    offsets = sizes_to_offsets(counts)
    positions = np.arange(context_bytes)[:, None]
    sampling_probs = 1 / (np.bincount(labels)[labels] * len(languages))
    rng = np.random.default_rng(seed)
    weights = init_weights(hidden_size, len(languages) + 1, rng)
    optimizer = Adam(weights, 0.04, steps)
    for text_indices in rng.choice(
        len(labels), (steps, _TRAINING_LANES + _FOREIGN_LANES), p=sampling_probs
    ):
        segment_indices = offsets[text_indices] + rng.integers(counts[text_indices])
        batch = segments[segment_indices]
        targets = labels[text_indices]
        for i in range(_FOREIGN_LANES):
            batch[i], targets[i] = _make_negative_sample(batch[i], rng), len(languages)
        # Truncate a third of the segments to simulate very short texts.
        mask = positions < np.minimum(
            lengths[segment_indices],
            1 + rng.choice(3 * context_bytes, len(segment_indices)),
        )
        optimizer.step(
            gradients(weights, np.where(mask, batch.T, ord(" ")), mask, targets)
        )
    return LanguageIdModel(
        tuple(languages), weights, np.unique(segments).tobytes(), context_bytes
    )


def train_language_id_model(
    docs: DataFrame,
    text: str = "text",
    language: str = "lang",
    *,
    sample_rows: int = 4000,
    sample_bytes: int = 24 << 20,
    context_bytes: int = 64,
    hidden: int = 16,
    steps: int = 300,
    seed: int = 0,
) -> LanguageIdModel:
    """Train on a language-balanced sample of whole texts, limited to ``sample_rows`` and ``sample_bytes``.

    The hidden state resets every ``context_bytes`` bytes in each direction, in both training and inference. Rows with
    a null language or no letters are ignored, and texts are deduplicated. If no rows remain, the model has no
    languages. Increase ``hidden`` and ``steps`` for more than a handful of languages.
    """
    if context_bytes < 1:
        raise ValueError(f"the context must be at least one byte; got {context_bytes}")
    content = text_or_empty(text)
    text_hash = F.xxhash64(content).alias("text_hash")
    examples = docs.filter(content.rlike(_LETTERS.pattern)).select(
        text_hash,
        F.octet_length(content).alias("size"),
        column(language).cast("string").alias("label"),
    )
    sample = balanced_sample(
        examples,
        docs.select(text_hash, content.alias("text")),
        sample_rows,
        sample_bytes,
    )
    if not sample.num_rows:
        return LanguageIdModel((), {}, b"", context_bytes)
    return _fit(sample, context_bytes, hidden, steps, seed)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, text: str = "text"
) -> DataFrame:
    """Add the most likely language of each full text as ``lang_pred``, with a ``score`` in [0, 1] and ``familiarity``.

    The score is that language's probability times the fraction of letters in a script seen in training. Familiarity
    is the sum of all language scores: high for a mix of known languages, low for text in none of them.

    Null texts, texts without letters, and all texts if the model has no languages get ``und`` and zero scores. Ties go
    to the language that sorts first. All rows, including duplicates, are kept; same-named columns are overwritten.
    """
    return map_text_batches(
        docs, text, "lang_pred string, score double, familiarity double", model.predict
    )
