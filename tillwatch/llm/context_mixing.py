"""Numerical routines for a bitwise context-mixing language model.

Each byte is predicted one bit at a time. Five contexts (the previous one to four bytes and the
current word prefix) each supply counts of the 0 and 1 bits that followed them. A mixer sums their
log odds using weights selected by a gate, and an adaptive probability map (APM) refines the result
(Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression", 2005).

An *event* is a byte with all its contexts: ``word`` is a 64-bit hash of the word prefix, and
``recent`` holds the previous four bytes and the byte itself. Identical events have the same code
length, so they are deduplicated. Only a token's first three events, its *prefix events*, depend on
the preceding tokens; the rest are its *suffix events*.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillwatch.llm.batches import (
    EncodedWords,
    to_binary_array,
    blocks,
    lengths_to_offsets,
    group_offsets,
    to_byte_buffer,
    concat_ranges,
    splitmix64,
)

EVENT_DTYPE = np.dtype([("word", np.uint64), ("recent", np.uint64)])

_BYTE_MASKS = np.array([0xFFFF, 0xFFFFFF, 0xFFFFFFFF, 0xFFFFFFFFFF], np.uint64)
_NUM_INPUTS = len(_BYTE_MASKS) + 1
_SPACE = ord(" ")
_PREFIX_BYTES = 3
_RECENT_BYTES_MASK = 0xFFFFFFFFFF
_BIT_SHIFTS = np.arange(7, -1, -1, dtype=np.int32)

_COUNT_PRIOR = np.float32(0.25)
# The gate encodes the binned counts of the two longest contexts and whether a word is starting.
_EVIDENCE_THRESHOLDS = (1, 2, 3, 6, 16, 64, 512)
_EVIDENCE_LEVEL_BY_COUNT = np.searchsorted(
    _EVIDENCE_THRESHOLDS, np.arange(_EVIDENCE_THRESHOLDS[-1] + 1), side="right"
)
_NUM_EVIDENCE_LEVELS = len(_EVIDENCE_THRESHOLDS) + 1
_NUM_GATES = 2 * _NUM_EVIDENCE_LEVELS**2
# The APM has one cell per combination of partial byte and rounded mixed log odds.
_MAX_LOG_ODDS = 12
_NUM_APM_CELLS = 256 * (2 * _MAX_LOG_ODDS + 1)

_EVENT_BATCH_SIZE = 1024
_LOOKUP_BATCH_SIZE = 32 * _EVENT_BATCH_SIZE
_MIXER_RATE, _MAP_RATE = 0.06, 0.04


class Mixer(NamedTuple):
    """Mixer weights, indexed by input and gate, and APM corrections, indexed by cell."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        """Return a mixer with uniform weights and zero corrections."""
        weights = np.full((_NUM_INPUTS, _NUM_GATES), 1 / _NUM_INPUTS, np.float32)
        return cls(weights, np.zeros(_NUM_APM_CELLS, np.float32))


class ContextCounts(NamedTuple):
    """Sorted distinct observation keys and the exact exclusive prefix sums of their counts."""

    seen: np.ndarray
    sums: np.ndarray

    def has_context(self, obs_keys: np.ndarray) -> np.ndarray:
        """Return a mask of the observations whose context has a count for any byte."""
        if not len(self.seen):
            return np.zeros(len(obs_keys), bool)
        nearest = self.seen.take(
            np.searchsorted(self.seen, obs_keys >> 8 << 8), mode="clip"
        )
        return nearest >> 8 == obs_keys >> 8

    def with_other_contexts(
        self, events: np.ndarray, counts: np.ndarray
    ) -> ContextCounts:
        """Return a copy extended with the events' counts for contexts not already present."""
        obs_keys, counts = sum_counts_by_value(
            build_observation_keys(events).ravel(), np.tile(counts, _NUM_INPUTS)
        )
        is_new = ~self.has_context(obs_keys)
        insert_idx = np.searchsorted(self.seen, obs_keys[is_new])
        counts = np.insert(np.diff(self.sums), insert_idx, counts[is_new])
        return ContextCounts(
            np.insert(self.seen, insert_idx, obs_keys[is_new]),
            lengths_to_offsets(counts),
        )

    def of_bits(self, obs_keys: np.ndarray) -> np.ndarray:
        """Return the 0 and 1 counts per bit and observation, given the context and earlier bits."""
        bit_counts = np.empty((2, 8, len(obs_keys)), np.int64)
        low = self.sums[np.searchsorted(self.seen, obs_keys >> 8 << 8)]
        high = self.sums[np.searchsorted(self.seen, obs_keys | 0xFF, side="right")]
        for bit, shift in enumerate(_BIT_SHIFTS.tolist()):
            middle = self.sums[
                np.searchsorted(self.seen, (obs_keys >> shift | 1) << shift)
            ]
            bit_counts[0, bit], bit_counts[1, bit] = middle - low, high - middle
            is_one = (obs_keys >> shift & 1).astype(bool)
            low = np.where(is_one, middle, low)
            high = np.where(is_one, high, middle)
        return bit_counts


class _BitFeatures(NamedTuple):
    values: np.ndarray
    partial_bytes: np.ndarray
    log_odds: np.ndarray
    gates: np.ndarray


def extract_prefix_events(tokens: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix events of every token, and each text's offsets into them.

    Events are represented by their ``recent`` bytes only. Every text must end with token code 0.
    """
    token_bytes = _encode_with_trailing_space(tokens.distinct)
    prefixes, offsets = _extract_isolated_events(
        pc.binary_slice(token_bytes, 0, _PREFIX_BYTES)
    )
    prefixes = prefixes["recent"]
    ordered_prefixes = (
        to_binary_array(prefixes, offsets).cast(pa.large_binary()).take(tokens.codes)
    )
    events, offsets = to_byte_buffer(ordered_prefixes)
    events = events.view(np.uint64)
    offsets = offsets // prefixes.itemsize

    # The three bytes before a token's leading space come from at most two tokens of its text.
    buffer, byte_offsets = to_byte_buffer(token_bytes)
    bit_widths = 8 * np.minimum(np.diff(byte_offsets), 4).astype(np.uint64)
    tails = _pack_byte_windows(buffer)[byte_offsets[1:] - 1] & ((1 << bit_widths) - 1)
    bit_widths[0] = 32
    prev_codes = np.roll(tokens.codes, 1)
    prev_bytes = (
        (np.roll(tails[prev_codes], 1) << bit_widths[prev_codes]) | tails[prev_codes]
    ) >> 8
    shifts = 8 * concat_ranges(2, np.diff(offsets)).view(np.uint64)
    history = (np.repeat(prev_bytes, np.diff(offsets)) << shifts) & _RECENT_BYTES_MASK
    return events | history, offsets[tokens.bounds]


def expand_prefix_events(recent: np.ndarray) -> np.ndarray:
    """Rebuild full prefix events from their recent bytes, which contain the whole word prefix."""
    last = recent >> 8 & 0xFF
    second_last = recent >> 16 & 0xFF
    one_byte_hash = splitmix64(1 << 8 | last)
    two_byte_hash = splitmix64(1 << 8 | second_last) + splitmix64(2 << 8 | last)
    return _pack_events(
        np.where(
            last == _SPACE,
            0,
            np.where(second_last == _SPACE, one_byte_hash, two_byte_hash),
        ),
        recent,
    )


def extract_suffix_events(tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix events of the tokens, and the token index of each event."""
    events, offsets = _extract_isolated_events(_encode_with_trailing_space(tokens))
    lengths = np.maximum(np.diff(offsets) - _PREFIX_BYTES, 0)
    token_idx = np.repeat(np.arange(len(tokens)), lengths)
    return events.take(concat_ranges(offsets[:-1] + _PREFIX_BYTES, lengths)), token_idx


def deduplicate_events(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events in deterministic hash order, and the inverse indices."""
    order = np.argsort(events["word"] ^ splitmix64(events["recent"]))
    events, is_first = events.take(order), np.zeros(len(events), bool)
    for name in EVENT_DTYPE.names:
        is_first[group_offsets(events[name])[:-1]] = True
    codes = np.empty(len(events), np.intp)
    codes[order] = np.cumsum(is_first) - 1
    return events.compress(is_first), codes


def sum_counts_by_value(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the total count of each."""
    order = np.argsort(values)
    values, counts = values[order], counts[order]
    starts = group_offsets(values)[:-1]
    return values[starts], np.add.reduceat(counts, starts)


def build_observation_keys(events: np.ndarray) -> np.ndarray:
    """Build a key per context and event: the context in the high bits, then the observed byte.

    A byte context is encoded as its length and its bytes. A word context is encoded as its hash
    with the top bit set.
    """
    recent = events["recent"]
    lengths = np.arange(1, _NUM_INPUTS, dtype=np.uint64)[:, None]
    word_keys = 1 << 63 | events["word"] >> 8 << 8 | recent & 0xFF
    return np.vstack([lengths << 40 | recent & _BYTE_MASKS[:, None], word_keys])


def count_low_order_observations(
    events: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield observation keys and counts for the contexts that fit in the previous four bytes."""
    *byte_keys, word_keys = build_observation_keys(events)
    yield from (sum_counts_by_value(obs_keys, counts) for obs_keys in byte_keys)
    is_short = _is_word_prefix(events)
    yield sum_counts_by_value(word_keys[is_short], counts[is_short])


def compute_partition_keys(events: np.ndarray, head: ContextCounts) -> np.ndarray:
    """Hash each event's shortest context missing from ``head``, or all its contexts if none is."""
    keys = events["word"] ^ events["recent"] >> 8
    missing_idx = np.arange(len(events))
    for obs_keys in build_observation_keys(events)[-2::-1]:
        missing_idx = missing_idx[~head.has_context(obs_keys[missing_idx])]
        keys[missing_idx] = obs_keys[missing_idx] >> 8
    return splitmix64(keys)


def fit_mixer(
    counted_events: Iterable[tuple[ContextCounts, np.ndarray, np.ndarray]],
) -> tuple[Mixer, Mixer]:
    """Fit a mixer online with mini-batch AdaGrad.

    Each event is predicted with its own occurrence subtracted from the counts (leave-one-out).
    Returns the mixer and its support, the number of bits that each parameter was fitted on.
    """
    mixer = Mixer.untrained()
    squared_grads, support = (
        Mixer(*(np.zeros(params.shape) for params in mixer)) for _ in range(2)
    )
    for context_counts, events, counts in counted_events:
        events, codes = deduplicate_events(events)
        counts = np.bincount(codes, counts)
        for batch_slice, features in _iter_feature_batches(
            context_counts, events, own_count=1
        ):
            sample_weights = np.repeat(counts[batch_slice], 8)
            mixed, cells, refined = _predict_log_odds(mixer, features)
            error = sample_weights * (features.values - _sigmoid(mixed))
            grads = np.stack(
                [
                    np.bincount(features.gates, error * x, _NUM_GATES)
                    for x in features.log_odds
                ]
            )
            _adagrad_step(mixer.weights, squared_grads.weights, grads, _MIXER_RATE)
            grads = np.bincount(
                cells,
                sample_weights * (features.values - _sigmoid(refined)),
                _NUM_APM_CELLS,
            )
            _adagrad_step(
                mixer.corrections, squared_grads.corrections, grads, _MAP_RATE
            )
            support.weights[:] += np.bincount(
                features.gates, sample_weights, _NUM_GATES
            )
            support.corrections[:] += np.bincount(cells, sample_weights, _NUM_APM_CELLS)
    return mixer, support


def compute_code_lengths(
    context_counts: ContextCounts, mixer: Mixer, events: np.ndarray
) -> np.ndarray:
    """Return each event's code length in bits (its negative log2 probability)."""
    nats = np.empty(len(events))
    for batch_slice, features in _iter_feature_batches(
        context_counts, events, own_count=0
    ):
        _, _, refined = _predict_log_odds(mixer, features)
        losses = np.log1p(np.exp(refined * (1 - 2 * features.values)))
        nats[batch_slice] = losses.reshape(-1, 8).sum(axis=1, dtype=np.float64)
    return nats / np.log(2)


def _pack_events(word_hashes: np.ndarray, recent: np.ndarray) -> np.ndarray:
    return (
        np.stack([word_hashes, recent], axis=1, dtype=np.uint64)
        .view(EVENT_DTYPE)
        .ravel()
    )


def _encode_with_trailing_space(tokens: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(tokens, "", chr(_SPACE)).cast(pa.binary())


def _extract_isolated_events(token_bytes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's events and their offsets, using only a space as the preceding context."""
    buffer, offsets = to_byte_buffer(token_bytes)
    positions = concat_ranges(1, np.diff(offsets)).view(np.uint64)
    byte_hashes = splitmix64(positions << 8 | buffer)
    prefix_sums = np.cumsum(byte_hashes) - byte_hashes
    word_hashes = prefix_sums - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    bit_widths = 8 * np.minimum(positions, 5)
    recent = (_pack_byte_windows(buffer) & ((1 << bit_widths) - 1)) | (
        _SPACE << bit_widths
    )
    return _pack_events(word_hashes, recent & _RECENT_BYTES_MASK), offsets


def _pack_byte_windows(buffer: np.ndarray) -> np.ndarray:
    """Pack each byte and the seven preceding bytes into a big-endian 64-bit integer."""
    return np.ndarray(len(buffer), ">u8", np.pad(buffer, (7, 0)), strides=1)


def _is_word_prefix(events: np.ndarray) -> np.ndarray:
    """Check whether the word prefix and its leading space fit in the previous four bytes."""
    last_bytes = (
        events["recent"] >> np.array([[8], [16], [24], [32]], np.uint64)
    ) & 0xFF
    return (last_bytes == _SPACE).any(axis=0)


def _iter_feature_batches(
    context_counts: ContextCounts, events: np.ndarray, own_count: int
) -> Iterator[tuple[slice, _BitFeatures]]:
    """Yield mini-batches of bit features. Lookups use larger batches, as events share contexts."""
    for block in blocks(len(events), _LOOKUP_BATCH_SIZE):
        features = _lookup_bit_features(context_counts, events[block], own_count)
        for batch in blocks(block.stop - block.start, _EVENT_BATCH_SIZE):
            batch_features = _BitFeatures(
                *(field[..., 8 * batch.start : 8 * batch.stop] for field in features)
            )
            yield slice(
                block.start + batch.start, block.start + batch.stop
            ), batch_features


def _lookup_bit_features(
    context_counts: ContextCounts, events: np.ndarray, own_count: int
) -> _BitFeatures:
    """Build the mixer features for each bit of the events from the context counts."""
    log_odds = np.empty((_NUM_INPUTS, len(events), 8), np.float32)
    levels = []
    for context_idx, obs_keys in enumerate(build_observation_keys(events)):
        unique_keys, codes = np.unique_inverse(obs_keys)
        (zeros, ones), values = (
            context_counts.of_bits(unique_keys),
            _split_into_bits(unique_keys)[0],
        )
        if own_count:
            zeros, ones = zeros - (1 - values), ones - values
        odds = (ones.astype(np.float32) + _COUNT_PRIOR) / (
            zeros.astype(np.float32) + _COUNT_PRIOR
        )
        log_odds[context_idx] = np.log(odds).T.take(codes, axis=0)
        if context_idx >= _NUM_INPUTS - 2:
            levels.append(
                _EVIDENCE_LEVEL_BY_COUNT.take(zeros + ones, mode="clip").T.take(
                    codes, axis=0
                )
            )

    order4_level, word_level = levels
    gates = (
        2 * (order4_level * _NUM_EVIDENCE_LEVELS + word_level)
        + _is_word_prefix(events)[:, None]
    )
    values, partial_bytes = (
        array.T.ravel() for array in _split_into_bits(events["recent"])
    )
    log_odds = log_odds.reshape(_NUM_INPUTS, -1)
    return _BitFeatures(
        values.astype(np.float32), partial_bytes, log_odds, gates.ravel()
    )


def _predict_log_odds(
    mixer: Mixer, features: _BitFeatures
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each bit's mixed log odds, APM cell and refined log odds."""
    mixed = (mixer.weights.take(features.gates, axis=1) * features.log_odds).sum(axis=0)
    mixed = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
    cells = (mixed + (_MAX_LOG_ODDS + 0.5)).astype(
        np.intp
    ) * 256 + features.partial_bytes
    return mixed, cells, mixed + mixer.corrections.take(cells)


def _split_into_bits(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits of each key's low byte, most significant first, and their partial bytes.

    A partial byte holds the preceding bits, prefixed with a sentinel 1 bit.
    """
    bit_prefixes = ((keys & 0xFF).astype(np.int32) | 256) >> _BIT_SHIFTS[:, None]
    return bit_prefixes & 1, bit_prefixes >> 1


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _adagrad_step(
    params: np.ndarray,
    squared_grads: np.ndarray,
    grads: np.ndarray,
    learning_rate: float,
) -> None:
    squared_grads += grads * grads
    params += learning_rate * grads / np.sqrt(squared_grads + 1)
