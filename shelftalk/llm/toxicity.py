"""Toxicity scoring with a CNN over hashed word embeddings and per-language thresholds.

Each word is hashed in full and by its prefixes, so inflected forms share parameters. Its embedding concatenates each
hash's toxic-to-clean log-count ratio with a learned vector. The ratios point max pooling at the relevant words from
the first training step, which is why a few hundred labels are enough.

The language that selects the threshold is predicted from the same hashes, so a score depends only on the text. Only
the network is trained on a sample. Thresholds are calibrated on a histogram of the logits of all other labelled texts.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from shelftalk.llm.arrays import (
    byte_lengths,
    split_at_offsets,
    sizes_to_offsets,
    slice_by_size,
    to_utf8_bytes,
)
from shelftalk.llm.frames import (
    TEXT_BATCH_BYTES,
    map_text_batches,
    column,
    text_or_empty,
)
from shelftalk.llm.training import Adam, balanced_sample, sigmoid
from shelftalk.llm.word_cnn import WordCnn
from shelftalk.operators.joins import lookup_join
from shelftalk.operators.partitions import spread

_STEM_BYTES = (3, 4, 5, 6)
_HASHES_PER_WORD = len(_STEM_BYTES) + 1
_LEARNED_EMBEDDING_DIM = 4
# Pseudo-count for smoothing the log-count ratios, and the document frequency a hash needs to get an embedding.
_PRIOR_TEXTS = 16
_MIN_DOC_FREQUENCY = 3
_LANGUAGE_BUCKETS = 1 << 14
_MIN_TEXTS_PER_LANGUAGE = 20
_TRAIN_BATCH_SIZE = 24
# Logits are rounded to the nearest bin, so the histogram size does not grow with the number of labels.
_LOGIT_BINS = np.linspace(-32, 32, 1025)
_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase alphanumeric tokens. A text with none yields a single empty token."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    cleaned = split_at_offsets(
        b"".join(to_utf8_bytes(normalized)).translate(_PUNCTUATION_TO_SPACE),
        sizes_to_offsets(byte_lengths(normalized)),
    )
    return pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(cleaned.view(pa.string()))
    )


@dataclass(frozen=True)
class _Words:
    """Dictionary-encoded texts of ``counts`` words each. ``codes`` maps every word to its row in ``hashes``."""

    counts: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        words = pa.chunked_array(
            _tokenize(texts[part])
            for part in slice_by_size(byte_lengths(texts), TEXT_BATCH_BYTES)
        )
        encoded = pc.list_flatten(words).dictionary_encode().combine_chunks()
        vocabulary = to_utf8_bytes(encoded.dictionary)
        prefixes = np.array(vocabulary, "S8").view("<u8")
        keys = [
            prefixes & np.uint64(256**size - 1) | np.uint64(size << 56)
            for size in _STEM_BYTES
        ]
        keys.append(
            np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
        )
        # Fibonacci hashing to 32 bits.
        hashes = (
            np.stack(keys, axis=1) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        ).astype(np.uint32)
        return cls(
            pc.list_value_length(words).to_numpy(), encoded.indices.to_numpy(), hashes
        )

    def by_text(self) -> list[np.ndarray]:
        return np.split(self.codes, np.cumsum(self.counts)[:-1])

    def language_buckets(self) -> np.ndarray:
        return (self.hashes[:, 0] % _LANGUAGE_BUCKETS)[self.codes]

    def likeliest_languages(self, profiles: np.ndarray) -> np.ndarray:
        buckets = self.language_buckets().astype(np.intp)
        starts = sizes_to_offsets(self.counts)[:-1]
        return np.argmax(
            [np.add.reduceat(profile.take(buckets), starts) for profile in profiles],
            axis=0,
        )


def _embed(
    hash_indices: np.ndarray, ratios: np.ndarray, learned: np.ndarray
) -> np.ndarray:
    """Return word embeddings: the ratios of each word's hashes, concatenated with the sum of their learned vectors."""
    return np.hstack(
        [
            ratios.take(hash_indices),
            sum(learned.take(indices, 0) for indices in hash_indices.T),
        ]
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier.

    ``ratios`` and ``learned`` have one row per entry in the sorted ``hashes``, plus a final zero row for
    out-of-vocabulary hashes.
    """

    hashes: np.ndarray
    ratios: np.ndarray
    learned: np.ndarray
    network: WordCnn
    thresholds: dict[str, float]
    language_profiles: np.ndarray

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's toxicity logit and the index of its predicted language in ``thresholds``."""
        words = _Words.of(texts)
        embeddings = _embed(
            _lookup_hash_indices(self.hashes, words), self.ratios, self.learned
        )
        logits = self.network.logits(embeddings, words.codes, words.counts).astype(
            float
        )
        return logits, words.likeliest_languages(self.language_profiles)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, calibrated so that its language's threshold maps to 0.5."""
        logits, language_ids = self.judge(texts)
        return sigmoid(logits - np.array(list(self.thresholds.values()))[language_ids])


def _lookup_hash_indices(known_hashes: np.ndarray, words: _Words) -> np.ndarray:
    """Return each word's hash indices in ``known_hashes`` (-1 if absent), plus a final row of -1 for padding."""
    positions = np.searchsorted(known_hashes, words.hashes)
    indices = np.where(
        np.append(known_hashes, -1)[positions] == words.hashes, positions, -1
    )
    return np.vstack([indices, np.full(_HASHES_PER_WORD, -1)])


def _log_count_ratios(
    clean: np.ndarray, toxic: np.ndarray, toxic_rate: float
) -> np.ndarray:
    ratios = np.log1p(toxic / (_PRIOR_TEXTS * toxic_rate)) - np.log1p(
        clean / (_PRIOR_TEXTS * (1 - toxic_rate))
    )
    return np.append(ratios, 0).astype(np.float32)


def _bin_logits(logits: np.ndarray) -> np.ndarray:
    return np.searchsorted((_LOGIT_BINS[:-1] + _LOGIT_BINS[1:]) / 2, logits)


def _threshold(histogram: np.ndarray, prior: float) -> float:
    """Return the logit threshold that minimizes log loss, regularized towards ``prior`` when examples are few."""
    (clean, toxic), margins = histogram, _LOGIT_BINS - _LOGIT_BINS[:, None]
    loss = np.logaddexp(0, margins) @ (clean + toxic) - margins @ toxic
    return float(_LOGIT_BINS[np.argmin(loss + (_LOGIT_BINS - prior) ** 2 / 4)])


def _index_common_languages(
    languages: pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the languages that get a threshold and each text's index into them. Null and rare ones map to ``und``."""
    names, indices, counts = np.unique(
        languages.fill_null("und").to_numpy(), return_inverse=True, return_counts=True
    )
    return np.unique(
        np.where(counts < _MIN_TEXTS_PER_LANGUAGE, "und", names)[indices],
        return_inverse=True,
    )


class _Trainer:
    """Training state for fitting the model to one sample."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, network: WordCnn):
        self.words = _Words.of(texts)
        self.labels = labels
        self.network = network
        # Arrow would otherwise retain several times the sample size in memory while NumPy allocates its own arrays.
        pa.default_memory_pool().release_unused()
        self._texts = self.words.by_text()
        hashes = np.unique(self.words.hashes)
        hash_indices = np.searchsorted(hashes, self.words.hashes)
        doc_counts = np.zeros((2, len(hashes)), np.int32)
        for codes, label in zip(self._texts, labels, strict=True):
            doc_counts[label][hash_indices[codes]] += 1
        is_frequent = doc_counts.sum(axis=0) >= _MIN_DOC_FREQUENCY
        self.hashes, (clean, toxic) = hashes[is_frequent], doc_counts[:, is_frequent]
        self._rows = _lookup_hash_indices(self.hashes, self.words)
        self.ratios = _log_count_ratios(clean, toxic, labels.mean())
        self.learned = np.zeros((len(self.ratios), _LEARNED_EMBEDDING_DIM), np.float32)
        # Leave-one-out ratios: exclude a sampled text's own counts, so its features match those of an unseen text.
        self._ratios_without = (
            _log_count_ratios((clean - 1).clip(0), toxic, labels.mean()),
            _log_count_ratios(clean, (toxic - 1).clip(0), labels.mean()),
        )

    def step(
        self, clean_ids: np.ndarray, toxic_ids: np.ndarray, optimizer: Adam
    ) -> None:
        """Run one training step on the clean and toxic texts at the given indices."""
        batch = np.concatenate([clean_ids, toxic_ids])
        counts = self.words.counts[batch]
        sequence, starts = self.network.lay_out(
            np.concatenate([self._texts[i] for i in batch]), counts
        )
        hash_indices = self._rows.take(sequence, 0)
        by_class = zip(
            np.split(hash_indices, [starts[len(clean_ids)]]),
            self._ratios_without,
            strict=True,
        )
        vectors = np.vstack(
            [_embed(indices, ratios, self.learned) for indices, ratios in by_class]
        )
        d_weights, positions, d_vectors = self.network.gradients(
            vectors, starts, counts, self.labels[batch]
        )
        optimizer.step(d_weights)
        np.subtract.at(
            self.learned,
            hash_indices[positions],
            d_vectors[:, None, _HASHES_PER_WORD:].astype(np.float32),
        )
        self.learned[-1] = 0

    def logits(self, text_ids: np.ndarray) -> np.ndarray:
        """Return the logits of the texts at the given indices."""
        tables = [
            _embed(self._rows, ratios, self.learned) for ratios in self._ratios_without
        ]
        logits = [
            self.network.logits(
                tables[self.labels[i]], self._texts[i], self.words.counts[[i]]
            )
            for i in text_ids
        ]
        return np.array(logits, float).ravel()


def _fit(
    sample: pa.Table, widths: tuple[int, ...], filters: int, steps: int, seed: int
) -> tuple:
    """Return an uncalibrated model (all thresholds zero) and its predictions on a 20% holdout of the sample."""
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy()
    init_direction = np.repeat(
        np.float32([1, 0]), [_HASHES_PER_WORD, _LEARNED_EMBEDDING_DIM]
    )
    trainer = _Trainer(
        sample["text"].combine_chunks(),
        labels,
        WordCnn.create(init_direction, widths, filters, rng),
    )

    ids_by_class = [np.flatnonzero(labels == label) for label in (0, 1)]
    holdout = np.concatenate([ids[4::5] for ids in ids_by_class])
    batches = [
        rng.choice(np.setdiff1d(ids, holdout), (steps, _TRAIN_BATCH_SIZE // 2))
        for ids in ids_by_class
    ]
    optimizer = Adam(trainer.network.weights, 0.01, steps)
    for clean_ids, toxic_ids in zip(*batches, strict=True):
        trainer.step(clean_ids, toxic_ids, optimizer)

    languages, language_ids = _index_common_languages(sample["language"])
    flat_indices = np.repeat(language_ids * _LANGUAGE_BUCKETS, trainer.words.counts)
    flat_indices += trainer.words.language_buckets()
    counts = (
        np.bincount(flat_indices, minlength=len(languages) * _LANGUAGE_BUCKETS).reshape(
            len(languages), -1
        )
        + 0.1
    )
    profiles = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)

    model = ToxicityModel(
        trainer.hashes,
        trainer.ratios,
        trainer.learned,
        trainer.network,
        dict.fromkeys(languages, 0.0),
        profiles,
    )
    predicted_languages = trainer.words.likeliest_languages(profiles)[holdout]
    return model, pa.table(
        {
            "guess": predicted_languages,
            "label": labels[holdout],
            "level": _bin_logits(trainer.logits(holdout)),
        }
    )


def _build_calibration_histogram(
    model: ToxicityModel, unsampled: DataFrame, labels: DataFrame, holdout: pa.Table
) -> np.ndarray:
    """Count the distinct labelled texts not used to train the network, by predicted language, label and logit bin.

    Texts are scored before the join with their labels to avoid shuffling the text column.
    """

    def predict_bins(texts: pa.Array) -> list[np.ndarray]:
        logits, language_ids = model.judge(texts)
        return [language_ids, _bin_logits(logits)]

    scored = lookup_join(
        map_text_batches(
            unsampled, "text", "guess long, level long", predict_bins
        ).drop("text"),
        labels,
        ["key"],
    )
    group_cols = holdout.column_names
    distinct = scored.select("text_hash", *group_cols).distinct().select(group_cols)
    counts = (
        distinct.unionByName(scored.sparkSession.createDataFrame(holdout))
        .groupBy(group_cols)
        .count()
        .toArrow()
    )
    histogram = np.zeros((len(model.thresholds), 2, len(_LOGIT_BINS)))
    histogram[tuple(counts[name].to_numpy() for name in group_cols)] = counts[
        "count"
    ].to_numpy()
    return histogram


def _calibrate_thresholds(
    model: ToxicityModel, histogram: np.ndarray, sample: pa.Table
) -> ToxicityModel:
    """Return the model with calibrated per-language thresholds.

    Balanced sampling takes a larger share of the minority class, so classes are first reweighted to their true rates.
    """
    class_counts = np.zeros(2)
    class_counts[sample["label"].to_numpy()] = sample["population"].to_numpy()
    class_weights = (
        histogram.sum()
        * class_counts
        / class_counts.sum()
        / histogram.sum(axis=(0, 2)).clip(1)
    )
    weighted = histogram * class_weights[:, None]
    global_threshold = _threshold(weighted.sum(axis=0), 0.0)
    thresholds = {
        lang: _threshold(hist, global_threshold)
        for lang, hist in zip(model.thresholds, weighted, strict=True)
    }
    return replace(model, thresholds=thresholds)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    label: str = "toxic",
    *,
    sample_rows: int = 6000,
    sample_bytes: int = 24 << 20,
    widths: tuple[int, ...] = (1, 2, 3),
    filters: int = 6,
    steps: int = 240,
    seed: int = 0,
) -> ToxicityModel | None:
    """Train on a class-balanced sample of untruncated labelled texts, capped at ``sample_rows`` and ``sample_bytes``.

    20% of the sample is held out and used, along with all labelled texts outside the sample, to calibrate the
    thresholds. Null and rare languages share a threshold. ``labels`` must have the ``key`` and ``label`` columns. Null
    keys and labels are ignored, a key is toxic if any of its labels is positive, and duplicate texts count once.
    Returns None unless both classes have examples.
    """
    text_col = text_or_empty(text)
    doc_labels = labels.groupBy(column(key).alias("key")).agg(
        F.max((column(label).cast("int") > 0).cast("int"))
    )
    doc_labels = doc_labels.toDF("key", "label").dropna()
    texts = docs.select(
        column(key), F.xxhash64(text_col), column(language).cast("string"), text_col
    )
    texts = texts.toDF("key", "text_hash", "language", "text")
    examples = lookup_join(
        texts.withColumn("size", F.octet_length("text")).drop("text"),
        doc_labels,
        ["key"],
    )
    sample = balanced_sample(
        examples.drop("key"),
        texts.select("text_hash", "text"),
        sample_rows,
        sample_bytes,
    )
    if len(sample["label"].unique()) < 2:
        return None
    model, holdout = _fit(sample, widths, filters, steps, seed)
    sampled_hashes = docs.sparkSession.createDataFrame(sample.select(["text_hash"]))
    unsampled = spread(texts).join(
        F.broadcast(sampled_hashes), "text_hash", "left_anti"
    )
    return _calibrate_thresholds(
        model,
        _build_calibration_histogram(model, unsampled, doc_labels, holdout),
        sample,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel | None, text: str = "text"
) -> DataFrame:
    """Add a toxicity ``score`` in [0, 1] for the full text, and ``predicted``: 1 if the score is at least 0.5, else 0.

    Null texts are scored as empty strings, and all scores are 0 if ``model`` is None. Returns one row per input row,
    including duplicates. Existing ``score`` and ``predicted`` columns are replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        scores = model.scores(texts) if model else np.zeros(len(texts))
        return [scores, (scores >= 0.5).astype(np.int32)]

    return map_text_batches(docs, text, "score double, predicted int", score_batch)
