"""Normalize leetspeak, spaced-out words and repeated letters with a noisy-channel model.

The source model is a character 4-gram model of words, fitted on the whole corpus. The channel model assigns candidate
decodings and costs to each run of identical characters, forming a lattice; the Viterbi algorithm finds its lowest-cost
path. Nearly all words show no sign of obfuscation and are left unchanged.
"""

import re
import string
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmill.llm import text_blocks as tb

# The letters that each digit or symbol can represent, and the separators used to space out words.
LEET = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " \t.,-_*/\\~^:;="

# Channel costs, in nats.
_LEET_COST = 1.0
_STRETCH_COST = 3.0
_SPACING_COST = 1.0
_STRAY_SYMBOL_COST = 6.0
# Consecutive short words are common in normal prose, so removing a space costs more, except between single letters.
_FRAGMENT_BYTES, _FRAGMENT_COST = 2, 4.5
# Three consecutive fragments are decoded only if the word-level surprisal of one of them exceeds this threshold.
_WORD_SURPRISAL = 9.0
# A doubled letter is decoded only if its surprisal, or that of the next letter, exceeds this threshold.
_SURPRISAL = 6.0

# The model's alphabet: 0 for word boundaries, a-z, and five classes for non-ASCII bytes.
_ORDER, _SYMBOL_BITS = 4, 5
_ALPHABET_SIZE = 1 << _SYMBOL_BITS
_NUM_CONTEXTS = _ALPHABET_SIZE ** (_ORDER - 1)
_SYMBOLS = bytes(
    27 + byte % 5 if byte > 0x7F else string.ascii_lowercase.find(chr(byte)) + 1
    for byte in range(256)
)
_SMOOTHING = 4.0

_IS_LETTER = tb.byte_class(lambda byte: chr(byte) in string.ascii_lowercase)
_IS_LEET_CHAR = tb.byte_class(lambda byte: chr(byte) in LEET)
_IS_SEPARATOR = tb.byte_class(lambda byte: chr(byte) in SEPARATORS)
_GAP = re.compile(f"([{re.escape(SEPARATORS)}]+)")


class CharacterModel:
    """Character 4-gram language model with a fixed size of 4 MB, regardless of the corpus.

    Stores the negative log probability of each symbol given the previous three in the same word.
    """

    def __init__(self, ngram_counts: np.ndarray):
        counts = ngram_counts.reshape((_ALPHABET_SIZE,) * _ORDER).astype(np.float64)
        probs = np.full(_ALPHABET_SIZE, 1 / _ALPHABET_SIZE)
        for num_summed_axes in reversed(range(_ORDER)):
            marginal_counts = counts.sum(axis=tuple(range(num_summed_axes)))
            lower_order_probs = probs
            probs = (marginal_counts + _SMOOTHING * probs) / (
                marginal_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
            )
            if marginal_counts.ndim > 2:
                # Ignore any context before the start of the word.
                probs[:, 0] = lower_order_probs[0]
                probs[..., 0, :] = lower_order_probs[..., 0, :]
        self._costs = -np.log(probs).astype(np.float32).ravel()

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit on the entire ``text`` column. Counts are pre-aggregated per partition into a fixed-size table."""
        counts = docs.select("text").mapInArrow(_count_ngrams, "gram long, count long")
        totals = counts.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
        return cls(
            np.bincount(
                totals["gram"].to_numpy(),
                totals["count"].to_numpy(),
                _NUM_CONTEXTS * _ALPHABET_SIZE,
            )
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Lowercase the texts and decode every word that looks obfuscated. Nulls become empty strings."""
        block = tb.TextBlock(pc.utf8_lower(texts))
        spans = self._suspicious(block)
        decode = cache(self.decode)
        parts, length_deltas, prev_end = [], [], 0
        for start, end in zip(spans.starts.tolist(), spans.ends.tolist()):
            parts += (
                block.raw[prev_end:start],
                decode(block.raw[start:end].decode()).encode(),
            )
            length_deltas.append(len(parts[-1]) - (end - start))
            prev_end = end
        restored = b"".join([*parts, block.raw[prev_end:]])
        bounds = (
            block.bounds + tb.lengths_to_offsets(length_deltas)[spans.bounds]
        ).tolist()
        return pa.array(
            [restored[start : end - 1] for start, end in zip(bounds, bounds[1:])],
            pa.string(),
        )

    def decode(self, obfuscated: str) -> str:
        """Return the most likely original form of a lowercase word or sequence of spaced-out letters."""
        get_cost = self._costs.item
        # Maps each context to the best path ending in it: the cost and a linked list of decodings in reverse order.
        paths = {0: (0.0, ())}
        for candidates in _build_lattice(obfuscated):
            next_paths = {}
            for candidate, channel_cost in candidates:
                symbols = candidate.encode().translate(_SYMBOLS)
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    for symbol in symbols:
                        ngram = context << _SYMBOL_BITS | symbol
                        # Consecutive word boundaries count as one, and a boundary resets the context.
                        cost += get_cost(ngram) if ngram else 0
                        context = ngram % _NUM_CONTEXTS if symbol else 0
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = cost, (candidate, backpointer)
            paths = next_paths
        best_path, backpointer = [], paths[0][1]
        while backpointer:
            candidate, backpointer = backpointer
            best_path.append(candidate)
        return "".join(reversed(best_path[1:]))

    def _suspicious(self, block: tb.TextBlock) -> tb.Spans:
        """Find spans with a leet character next to a letter, inner separators, short fragments or unlikely repeats."""
        data = np.frombuffer(block.raw, np.uint8)
        is_letter = block.mask(_IS_LETTER)
        is_separator = block.mask(_IS_SEPARATOR)
        is_alnum = block.mask(tb.ALPHANUMERIC)
        is_leet = block.mask(_IS_LEET_CHAR) & ((data != ord("!")) | _lead(is_alnum, 1))
        in_word = is_alnum | is_leet
        words = block.runs(in_word)
        ngrams = _encode_ngrams(block)
        starts = words.starts
        lengths = words.ends - words.starts

        is_repeat = is_letter & (data == _lead(data, -1))
        repeat_indices = np.flatnonzero(is_repeat)
        is_suspicious_byte = is_leet & (
            _lead(is_letter, -1) | _lead(is_letter, 1)
        ) | is_repeat & _lead(is_repeat, -1)
        is_suspicious_byte[
            repeat_indices[
                np.maximum(
                    self._costs[ngrams[repeat_indices]],
                    self._costs[ngrams[repeat_indices + 1]],
                )
                > _SURPRISAL
            ]
        ] = True

        # Below, each word index also refers to the following gap. Words can merge across a gap of only separators.
        is_mergeable = np.logical_and.reduceat(in_word | is_separator, starts)
        is_fragment_gap = _find_gaps_in_short_word_runs(
            is_mergeable, lengths <= _FRAGMENT_BYTES
        )
        is_punct_gap = is_mergeable & ~np.logical_or.reduceat(data <= ord(" "), starts)
        fragments = np.flatnonzero(is_fragment_gap | _lead(is_fragment_gap, -1))
        offsets = np.minimum(np.arange(_FRAGMENT_BYTES + 1), lengths[fragments, None])
        costs = self._costs[ngrams[starts[fragments, None] + offsets]] * (
            np.diff(offsets, prepend=-1) > 0
        )
        is_suspicious_word = (
            is_punct_gap | _find_gaps_in_short_word_runs(is_mergeable, lengths == 1)
        ) & (is_letter[words.ends - 1] | _lead(is_letter[starts], 1))
        is_suspicious_word[fragments] |= (
            costs.sum(axis=1) > _WORD_SURPRISAL
        ) & is_letter[starts[fragments]]
        is_suspicious_word[
            words.ends.searchsorted(np.flatnonzero(is_suspicious_byte), "right")
        ] = True

        first_words = np.flatnonzero(~_lead(is_punct_gap | is_fragment_gap, -1))
        last_words = np.flatnonzero(~(is_punct_gap | is_fragment_gap))
        is_suspicious_span = np.logical_or.reduceat(is_suspicious_word, first_words)
        return tb.Spans(
            block,
            starts[first_words[is_suspicious_span]],
            words.ends[last_words[is_suspicious_span]],
        )


def _find_gaps_in_short_word_runs(
    is_mergeable: np.ndarray, is_short: np.ndarray
) -> np.ndarray:
    """Return a mask of the mergeable gaps within runs of at least three short words."""
    between_short_words = is_mergeable & is_short & _lead(is_short, 1)
    return between_short_words & (
        _lead(between_short_words, -1) | _lead(between_short_words, 1)
    )


def _build_lattice(obfuscated: str) -> Iterator[list[tuple[str, float]]]:
    """Yield ``(decoding, channel cost)`` candidates for each gap and run of identical characters, then a word boundary."""
    parts = _GAP.split(obfuscated)
    for index, part in enumerate(parts):
        if index % 2:
            is_spelled_out = len(
                parts[index - 1] + parts[index + 1]
            ) <= 2 or part.split() == [part]
            yield [
                (part, 0.0),
                ("", _SPACING_COST if is_spelled_out else _FRAGMENT_COST),
            ]
            continue
        for character, run in groupby(part):
            length = len(list(run))
            is_leet = character in LEET
            candidates = [(character * length, _STRAY_SYMBOL_COST * is_leet)]
            for letter in LEET.get(
                character, character * (length > 1 and character.isalpha())
            ):
                for decoded_length in range(1, min(length, 2) + 1):
                    candidates.append(
                        (
                            letter * decoded_length,
                            _LEET_COST * is_leet
                            + _STRETCH_COST * (decoded_length < length),
                        )
                    )
            yield candidates
    yield [(" ", 0.0)]


def _lead(values: np.ndarray, offset: int) -> np.ndarray:
    """Return ``values[i + offset]`` for each index ``i``, or 0 where that is out of bounds."""
    return np.pad(values, abs(offset))[abs(offset) + offset :][: len(values)]


def _encode_ngrams(block: tb.TextBlock) -> np.ndarray:
    """Return the integer ID of the 4-gram ending at each byte."""
    ngrams = np.frombuffer(block.raw.translate(_SYMBOLS), np.uint8).astype(np.int32)
    for length in 1, 2:
        ngrams[length:] |= ngrams[:-length] << (length * _SYMBOL_BITS)
    return ngrams


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _ALPHABET_SIZE, np.int64)
    for batch in batches:
        for texts in tb.iter_text_blocks(batch["text"]):
            counts += np.bincount(
                _encode_ngrams(tb.TextBlock(pc.utf8_lower(texts))),
                minlength=len(counts),
            )
    ngrams = np.flatnonzero(counts)
    yield pa.record_batch({"gram": ngrams, "count": counts[ngrams]})
