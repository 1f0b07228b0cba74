"""Score documents for toxicity after reversing common word obfuscations.

Texts are deobfuscated by :mod:`threadmill.llm.deobfuscation` and then scored by a noisy-OR model: any of a small set of
*cues* (word and word-prefix features) can make a document toxic, regardless of how much non-toxic text surrounds it.
The cues and their weights are learned from labelled documents. There is no built-in word list.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, count_if, log, when

from threadmill.functions.expressions import hash_fraction
from threadmill.llm import text_blocks as tb
from threadmill.llm.deobfuscation import CharacterModel
from threadmill.scratch import materialize, scratch_scope

_STEM_BYTES = range(3, 9)
_COUNTING_BLOCK_BYTES = 4 << 20
_PREFILTER_MASK = (1 << 20) - 1
# The prior for the background hazard is one pseudo-document with this score.
_UNTRAINED_SCORE = 0.25
_EM_ITERATIONS = 300
_SCORE_TYPE = pa.struct({"score": pa.float64(), "restored_text": pa.string()})
_CUE_MATCHES_TYPE = pa.list_(
    pa.struct({"cue": pa.int32(), "occurrences": pa.float64()})
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling, feature selection and regularization settings for the classifier.

    Training uses at most ``max_labelled`` documents, sampled by a hash of their id. A cue is selected if the toxic
    fraction of the documents containing it is at least ``min_precision`` and its log-likelihood ratio against the base
    rate is at least ``min_evidence``. ``shrinkage`` is a pseudocount of non-toxic occurrences added to every cue.
    """

    max_labelled: int = 50_000
    min_precision: float = 0.3
    min_evidence: float = 4.0
    shrinkage: float = 2.0
    seed: int = 0


class CueIndex:
    """A sorted index of cue hashes for matching against texts."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._sieve = np.zeros(_PREFILTER_MASK + 1, np.bool_)
        self._sieve[hashes & _PREFILTER_MASK] = True

    def find(self, restored_texts: pa.Array) -> pa.ListArray:
        """Return the indices and dampened occurrence counts of the cues in each text."""
        text_indices, hashes = _extract_features(restored_texts)
        candidates = np.flatnonzero(self._sieve[hashes & _PREFILTER_MASK])
        cue_indices = self.hashes.searchsorted(hashes[candidates]) % max(
            len(self.hashes), 1
        )
        pairs = (text_indices[candidates] << 32 | cue_indices)[
            self.hashes[cue_indices] == hashes[candidates]
        ]
        pairs, occurrences = np.unique(pairs, return_counts=True)
        matches = tb.to_struct_array(
            cue=pairs & 0xFFFFFFFF, occurrences=_dampen_counts(occurrences)
        )
        return tb.to_list_array(
            (pairs >> 32).searchsorted(np.arange(len(restored_texts) + 1)), matches
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-OR model in which a text is non-toxic with probability ``exp(-background - sum of its cue strengths)``."""

    characters: CharacterModel
    cues: CueIndex
    strengths: np.ndarray
    background: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        restored_texts = self.characters.restore(texts)
        text_indices, cue_indices, occurrences = _flatten_matches(
            self.cues.find(restored_texts)
        )
        hazard = self.background + np.bincount(
            text_indices, self.strengths[cue_indices] * occurrences, len(texts)
        )
        return tb.to_struct_array(
            score=-np.expm1(-hazard), restored_text=restored_texts
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score, restored_text`` for each input row of ``doc_id, text``.

    The score ranges from 0 to 1 and depends only on the row's full text. Null and empty texts get the background rate.
    Duplicate rows and null ids are preserved, extra columns are ignored, and empty input returns no rows.
    """
    scored = tb.block_udf(model.score, _SCORE_TYPE)("text").alias("scored")
    return docs.select("doc_id", scored).select("doc_id", "scored.*")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the character model on all ``doc_id, text`` rows and learn cues from those labelled in ``doc_id, toxic``.

    Labels that contain a null or have no matching document are ignored. A document with multiple labels is toxic if
    any of them is true, and duplicate documents count as separate examples.
    With no examples, the model has no cues and every score is 0.25.
    """
    char_model = CharacterModel.fit(docs)
    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
    sample_key = hash_fraction("doc_id", config.seed)
    # Prefilter so the single task that applies the limit does not read every label. This leaves more rows than needed.
    candidates = doc_labels.filter(
        sample_key * doc_labels.count() <= 2 * config.max_labelled + 100
    )
    sample = candidates.orderBy(sample_key).limit(config.max_labelled)
    restored_text = tb.block_udf(char_model.restore, pa.string())("text").alias("text")

    with scratch_scope():
        labelled_docs = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
        examples = materialize(labelled_docs.select("toxic", restored_text))
        toxic_count, total_count = examples.agg(count_if("toxic"), count("*")).first()
        selected_cues = (
            _select_cues(examples, (toxic_count + 1) / (total_count + 2), config)
            .toArrow()
            .sort_by("hash")
        )
        cues = CueIndex(selected_cues["hash"].to_numpy())
        toxic_matches = (
            examples.filter("toxic")
            .select(tb.block_udf(cues.find, _CUE_MATCHES_TYPE)("text"))
            .toArrow()[0]
            .combine_chunks()
        )
    exposure = selected_cues["occurrences"].to_numpy() + config.shrinkage
    return ToxicityModel(
        char_model, cues, *_fit_cue_weights(toxic_matches, exposure, total_count)
    )


def _dampen_counts(occurrences: np.ndarray) -> np.ndarray:
    """Log-scale occurrence counts. Rounding to multiples of 1/1024 keeps sums exact regardless of task order."""
    return np.round(1024 * np.log2(1 + occurrences)) / 1024


def _extract_features(restored_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word and word prefix.

    A prefix hashes differently from a whole word with the same spelling.
    """
    words = tb.TextBlock(restored_texts).words(tb.ALPHANUMERIC)
    word_text_indices = words.owners()
    lengths = words.ends - words.starts
    text_indices = [word_text_indices]
    hashes = [words.hashes()]
    for prefix_length in _STEM_BYTES:
        word_indices = np.flatnonzero(lengths > prefix_length)
        text_indices.append(word_text_indices[word_indices])
        hashes.append(
            tb.mix64(words.block.numbers_at(words.starts[word_indices], prefix_length))
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _select_cues(
    examples: DataFrame, toxic_rate: float, config: TrainingConfig
) -> DataFrame:
    """Return ``hash, occurrences`` for the features strongly associated with toxic documents."""
    counts = examples.mapInArrow(
        _count_features, "hash long, toxic long, documents long, occurrences double"
    )
    totals = counts.groupBy("hash").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )
    doc_count = col("documents")
    precision = col("toxic") / col("documents")

    def kl_term(observed: Column, expected: float) -> Column:
        return when(observed > 0, observed * log(observed / expected)).otherwise(0)

    log_likelihood_ratio = doc_count * (
        kl_term(precision, toxic_rate) + kl_term(1 - precision, 1 - toxic_rate)
    )
    is_predictive = (precision >= max(config.min_precision, toxic_rate)) & (
        log_likelihood_ratio >= config.min_evidence
    )
    return totals.filter(is_predictive).select("hash", "occurrences")


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch["toxic"].to_numpy(zero_copy_only=False)
        for texts in tb.iter_text_blocks(batch["text"], _COUNTING_BLOCK_BYTES):
            is_toxic, labels = np.split(labels, [len(texts)])
            text_indices, hashes = _extract_features(texts)
            _, pair_indices, occurrences = tb.group_by_key(
                tb.combine_hashes(hashes.view(np.uint64), text_indices)
            )
            feature_ids, first_indices, doc_counts = tb.group_by_key(
                hashes[pair_indices]
            )
            yield pa.record_batch(
                {
                    "hash": hashes[pair_indices[first_indices]],
                    "toxic": np.bincount(
                        feature_ids, is_toxic[text_indices[pair_indices]]
                    ).astype(np.int64),
                    "documents": doc_counts,
                    "occurrences": np.bincount(
                        feature_ids, _dampen_counts(occurrences)
                    ),
                }
            )


def _fit_cue_weights(
    toxic_matches: pa.ListArray, exposure: np.ndarray, doc_count: int
) -> tuple[np.ndarray, float]:
    """Fit weights by expectation-maximization, attributing each toxic label to the document's cues and the background.

    Non-toxic documents contribute only through ``doc_count`` and ``exposure``, each cue's occurrence count across all
    labelled documents.
    """
    text_indices, cue_indices, occurrences = _flatten_matches(toxic_matches)
    weights = np.full(len(exposure), 0.1)
    background = 0.1
    for _ in range(_EM_ITERATIONS):
        inverse_probs = -1 / np.expm1(
            -background
            - np.bincount(
                text_indices, weights[cue_indices] * occurrences, len(toxic_matches)
            )
        )
        weights *= (
            np.bincount(
                cue_indices, occurrences * inverse_probs[text_indices], len(exposure)
            )
            / exposure
        )
        background = (
            background * inverse_probs.sum() - np.log1p(-_UNTRAINED_SCORE)
        ) / (doc_count + 1)
    return weights, background


def _flatten_matches(matches: pa.ListArray) -> tuple[np.ndarray, ...]:
    return pc.list_parent_indices(matches).to_numpy(), *(
        field.to_numpy() for field in matches.flatten().flatten()
    )
