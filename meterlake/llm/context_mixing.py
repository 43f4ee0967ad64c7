"""NumPy kernels for logistic context mixing, based on Mahoney's "Adaptive Weighing of Context Models" (2005).

Each byte is predicted bit by bit, in four stages:

1. Five contexts (the previous one to four bytes and the current word prefix) each look up the bit's 0 and 1 counts.
2. Two gated mixers compute weighted sums of the resulting log-odds. One selects its weights by the count levels of the
   longest contexts, the other by the preceding bits of the current byte.
3. An adaptive probability map (APM) applies a learned calibration to the mean of the two mixers.
4. A final mixer combines the three predictions and is updated online within each text.

Stages 1 to 3 depend only on a byte and its contexts, which are packed into a 64-bit *event*, so they run once per
distinct event. Log-odds always refer to the observed bit. Every stage is an odd function of them, so the probabilities
of 0 and 1 sum to one.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from meterlake.llm.batches import SLICE_BYTES, register_pickle_by_value

register_pickle_by_value(__name__)

SPACE, END = 0x20, 0x0A

# Event layout, from the most significant bit: 24-bit word hash, four preceding bytes, target byte. These masks select
# the target byte together with its order-1 to order-4 context.
_ORDER_MASKS = [256 ** (order + 1) - 1 for order in range(1, 5)]
_HASH_SHIFT = 40
_CONTEXTS = len(_ORDER_MASKS) + 1
_SHORT_CONTEXTS = 3
_OPENING_BYTES, _WORD_BYTES = 3, 32

# Binary tree node for each byte and bit position: the preceding bits, prefixed with a 1.
_BYTE = np.arange(256)[:, None]
_BIT = np.arange(8)
_NODE = (_BYTE | 256) >> (8 - _BIT)
# Common prefix length of two bytes in bits, indexed by their XOR.
_SHARED_BITS = (_BYTE >> _BIT == 0).sum(axis=1)

# Performance tuning only: chunk sizes that fit the CPU cache, the maximum number of keys per context for which a linear
# scan beats binary search, and the size of the prediction cache (about 100 bytes per slot).
_RUN_BYTES = 2**15
_RUN_KEYS = 2**12
_RECENT_BITS = 17
_FEW_FOLLOWERS = 24
_MEMO_BITS, _MAX_VOTES = 19, 100

# A chunk can exceed the nominal size when it is aligned to block boundaries or includes the tail of the input.
_LONGEST_RUN = 2 * _RUN_BYTES

# End a window after this many cache misses to bound memory usage on unusual text.
_MAX_MISSES = 400_000

# Maximum number of events whose counts are held in memory at once.
_PART_EVENTS = 2**16

_PRIOR_COUNT = 0.25
_LEVELS = 12
# Maps a bit's observation count to a log-scale level. Counts beyond the table use the highest level.
_LEVEL = np.log(np.arange(np.exp(_LEVELS - 1)) + _PRIOR_COUNT + 1.5).astype(np.uint8)
_GATES = _LEVELS**2 + 256
_MAP_STEPS = 48
_WEIGHTS = _CONTEXTS * _GATES
PARAMETERS = _WEIGHTS + 8 * _MAP_STEPS
UNTRAINED = np.where(np.arange(PARAMETERS) < _WEIGHTS, 1 / _CONTEXTS, 0)

_STEP_EVENTS = 1024
_LEARNING_RATE = 0.05
_BLOCK_BYTES = 128
_LANES = 64
_MAX_LOG_ODDS = 20
_LAST_MIXER = np.array([0.15, 0.15, 0.7], np.float32)
_ONLINE_RATE, _ONLINE_STEP = 3e-4, 0.03

# For |x| <= 1/2, (x^2 + ax + b) / (x^2 - ax + b) approximates 2^x with a relative error of at most 5e-7.
_POWER_A = np.float32(8.677841)
_POWER_B = np.float32(25.039114)
# Adding this constant rounds a float32 to an integer, which is stored in the low bits of the sum.
_ROUNDER = np.float32(1.5 * 2**23)
_LOG2_E = np.float32(np.log2(np.e))


def windows(bounds: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Split concatenated texts into ranges of about ``size`` bytes, aligned to block boundaries within each text."""
    offsets = np.arange(0, max(bounds[-1] - size // 4, 1), size)
    starts = bounds[np.searchsorted(bounds, offsets, "right") - 1]
    return pairwise(
        [
            *np.unique(offsets - (offsets - starts) % _BLOCK_BYTES).tolist(),
            int(bounds[-1]),
        ]
    )


def events_in(data: np.ndarray, bounds: np.ndarray, start: int, end: int) -> np.ndarray:
    """Return the event for each byte in a range. Context before the start of a text is padded with spaces."""
    events = np.empty(end - start, np.int64)
    for span, chunk in zip(
        _chunk_slices(end - start, _RUN_BYTES),
        _iter_event_chunks(data, bounds, start, end),
        strict=True,
    ):
        events[span] = chunk
    return events


def _iter_event_chunks(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> Iterator[np.ndarray]:
    return (
        _events_in_chunk(data, bounds, pos, min(pos + _RUN_BYTES, end))
        for pos in range(start, end, _RUN_BYTES)
    )


def _byte_histories(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Return the four bytes preceding each byte in a range, packed into a uint32."""
    bounds = bounds[bounds.searchsorted(start - 4) : bounds.searchsorted(end)]
    padded = np.concatenate(
        [np.zeros(max(4 - start, 0), np.uint8), data[max(start - 4, 0) : end]]
    )
    history = np.ndarray(end - start, ">u4", padded, strides=1).astype(np.uint32)
    for offset in range(4):
        positions = bounds + (offset - start)
        mask = 256**offset - 1
        positions = positions[(positions >= 0) & (positions < end - start)]
        history[positions] = history[positions] & mask | (SPACE * 0x01010101 & ~mask)
    return history


def _events_in_chunk(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> np.ndarray:
    context_start = max(start - _WORD_BYTES - 4, 0)
    size = end - context_start
    history = _byte_histories(data, bounds, context_start, end)

    # A word's hash is the sum of its byte-pair hashes, computed from prefix sums.
    pair_hashes = (history & 0xFFFF) * np.uint32(0x9E3779B1)
    pair_hashes ^= pair_hashes >> 15
    pair_hashes *= np.uint32(0x85EBCA6B)
    prefix_sums = np.cumsum(pair_hashes, out=pair_hashes)
    positions = np.arange(size, dtype=np.int32)
    word_starts = np.maximum.accumulate(positions * (history.astype(np.uint8) == SPACE))
    word_hashes = prefix_sums - prefix_sums.take(
        np.maximum(word_starts, positions - _WORD_BYTES, out=word_starts)
    )

    halves = np.empty((size, 2), "<u4")
    halves[:, 0] = history << 8 | data[context_start:end]
    halves[:, 1] = word_hashes & 0xFFFFFF00 | history >> 24
    return halves.view("<i8")[start - context_start :, 0]


def opening_events(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct events in a range that have a space in the preceding three bytes, and their counts."""
    history = _byte_histories(data, bounds, start, end)
    matched = False
    ngrams = []
    counts = []
    for shift in range(0, 8 * _OPENING_BYTES, 8):
        has_space = (history >> shift).astype(np.uint8) == SPACE
        positions = np.flatnonzero(has_space > matched)
        matched = has_space | matched
        # Replace the space with the target byte so that the sort key fits in 32 bits.
        packed = (
            history.take(positions)
            ^ (data[start:].take(positions) ^ SPACE).astype(np.uint32) << shift
        )
        packed, frequencies = np.unique(packed, return_counts=True)
        target_bytes = packed >> shift & 0xFF
        ngrams.append(
            (packed ^ (target_bytes ^ SPACE) << shift).astype(np.int64) << 8
            | target_bytes
        )
        counts.append(frequencies)
    ngram_bytes = np.concatenate(ngrams).astype(">i8").view(np.uint8)
    return events_in(ngram_bytes, bounds[:0], 0, len(ngram_bytes))[
        7::8
    ].copy(), np.concatenate(counts)


def inner_events(
    data: np.ndarray, bounds: np.ndarray, start: int, end: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the events after each token's first three bytes, which depend only on the token, and their token indices."""
    token_indices = np.repeat(
        np.arange(len(bounds) - 1), np.diff(np.clip(bounds, start, end))
    )
    positions = np.flatnonzero(
        np.arange(start, end) - bounds[token_indices] >= _OPENING_BYTES
    )
    return events_in(data, bounds, start, end)[positions], token_indices[positions]


def context_keys(events: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the events' keys for each context type: a 56-bit context ID followed by the target byte.

    Byte contexts are stored verbatim and tagged with their order minus one. Word contexts use the word hash, clamped
    above those tags, and up to four trailing bytes of the word, so two words collide only if both parts match.
    """
    for context_type, mask in enumerate(_ORDER_MASKS):
        yield events & mask | context_type << _HASH_SHIFT
    yield _word_keys(events)


def _word_keys(events: np.ndarray) -> np.ndarray:
    suffix = events & _ORDER_MASKS[-1]
    for order in (3, 2, 1):
        suffix = np.where(
            events >> 8 * order & 0xFF == SPACE,
            events & _ORDER_MASKS[order - 1],
            suffix,
        )
    return (
        suffix
        | np.maximum(events >> _HASH_SHIFT & 0xFFFFFF, len(_ORDER_MASKS)) << _HASH_SHIFT
    )


def distinct_contexts(events: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted distinct context IDs for each context type, deriving lower orders from higher ones."""
    histories = _drop_recent_duplicates(events, ~0xFF)
    yield sorted_distinct(_word_keys(histories)) >> 8
    for context_type, mask in reversed([*enumerate(_ORDER_MASKS)]):
        histories = sorted_distinct(_drop_recent_duplicates(histories, mask))
        yield (histories | context_type << _HASH_SHIFT) >> 8


def _hash_slots(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> 64 - bits).view(
        np.int64
    )


def _drop_recent_duplicates(values: np.ndarray, mask: int) -> np.ndarray:
    """Return each masked value at least once. A table of recent values drops most duplicates without sorting."""
    output_chunks = [values[:1] & mask]
    recent = np.repeat(output_chunks[0], 2**_RECENT_BITS)
    for chunk in _chunk_slices(len(values), _RUN_KEYS):
        masked = values[chunk] & mask
        slots = _hash_slots(masked, _RECENT_BITS)
        miss_indices = np.flatnonzero(recent.take(slots) != masked)
        output_chunks.append(masked.take(miss_indices))
        recent[slots.take(miss_indices)] = output_chunks[-1]
    return np.concatenate(output_chunks)


def _chunk_slices(count: int, size: int = _STEP_EVENTS) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, count, size))


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than a values-only ``np.unique``, which uses hashing."""
    values = np.sort(values)
    return values[run_starts(values)]


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each."""
    keys, order = _sort_with_indices(keys)
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts[order], starts)


class Counters:
    """Next-byte counts for each context, indexed by sorted distinct ``keys``.

    Bytes with a common bit prefix are adjacent, so any bit count is a difference of the ``running`` prefix sums.
    An optional ``fallback`` provides additional contexts, which must be disjoint from those stored here.
    """

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, fallback: "Counters | None" = None
    ):
        self.keys = keys
        self.running = np.zeros(len(keys) + 1, np.int64)
        self._fallback = fallback
        np.cumsum(counts, dtype=np.int64, out=self.running[1:])
        # Store the number of keys in each context at the index of its first key.
        starts = run_starts(keys >> 8)
        self._sizes = np.zeros(len(keys) + 1, np.int16)
        self._sizes[starts] = np.diff(starts, append=len(keys))

    @classmethod
    def summed(cls, keys: np.ndarray, counts: np.ndarray) -> "Counters":
        """Build counters from unsorted keys, summing the counts of duplicates."""
        return cls(*sum_by_key(keys, counts))

    @property
    def counts(self) -> np.ndarray:
        """The count of each key."""
        return np.diff(self.running)

    def lacking(self, contexts: np.ndarray) -> np.ndarray:
        """Return the contexts that are missing from this table, ignoring the fallback."""
        if not len(self.keys):
            return contexts
        return contexts[
            self.keys.take(self.keys.searchsorted(contexts << 8), mode="clip") >> 8
            != contexts
        ]

    def _bit_counts(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the observed-bit and opposite-bit counts for sorted keys, each with shape ``[key, bit]``."""
        prefix_counts = self._by_shared_bits(keys)
        opposite_counts = prefix_counts[:8].T.astype(np.float32, order="C")
        for bit in range(7, 0, -1):
            prefix_counts[bit] += prefix_counts[bit + 1]
        return prefix_counts[1:].T.astype(np.float32, order="C"), opposite_counts

    def _by_shared_bits(self, keys: np.ndarray) -> np.ndarray:
        """Count next bytes by common prefix length (0 to 8 bits) with each sorted key's byte, as ``[9, key]``."""
        start = self.keys.searchsorted(keys[0] & ~0xFF)
        end = self.keys.searchsorted(keys[-1] | 0xFF, "right")
        counts = (
            self._fallback._by_shared_bits(keys)
            if self._fallback
            else np.zeros((9, len(keys)))
        )
        if start == end:
            return counts
        candidates = self.keys[start:end]
        prefix_sums = self.running[start:]
        starts = candidates.searchsorted(keys & ~0xFF)
        sizes = self._sizes[start:].take(starts) * (
            candidates.take(starts, mode="clip") >> 8 == keys >> 8
        )
        ends = starts + sizes
        dense_indices = np.flatnonzero(sizes > _FEW_FOLLOWERS)

        sizes[dense_indices] = 0
        key_indices = np.repeat(np.arange(len(keys)), sizes)
        matches = np.arange(len(key_indices)) + (ends - np.cumsum(sizes)).take(
            key_indices
        )
        cells = (_SHARED_BITS * len(keys)).take(
            candidates.take(matches) ^ keys.take(key_indices)
        ) + key_indices
        np.add.at(
            counts.reshape(-1),
            cells,
            (prefix_sums[1:].take(matches) - prefix_sums.take(matches)).astype(float),
        )

        if len(dense_indices):
            queries = keys[dense_indices]
            low = prefix_sums[starts[dense_indices]]
            high = prefix_sums[ends[dense_indices]]
            for bit in range(8):
                prefix, total = queries >> 7 - bit, high - low
                middle = prefix_sums[candidates.searchsorted((prefix | 1) << 7 - bit)]
                is_one = prefix & 1 == 1
                low = np.where(is_one, middle, low)
                high = np.where(is_one, high, middle)
                counts[bit, dense_indices] = total - (high - low)
            counts[8, dense_indices] = high - low
        return counts

    def in_steps(
        self,
        events: np.ndarray,
        transform: Callable = lambda came, other: (came, other),
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield each mini-batch's slice with its observed-bit and opposite-bit counts, as ``[context, bit, event]``.

        ``transform`` maps the two count arrays to two output arrays. It is applied per key rather than per event.
        """
        for chunk in _chunk_slices(len(events), _PART_EVENTS):
            yield from self._steps_of_part(events[chunk], chunk.start, transform)

    def _steps_of_part(
        self, events: np.ndarray, offset: int, transform: Callable
    ) -> Iterator[tuple]:
        lookups = []
        for context_type, all_keys in enumerate(context_keys(events)):
            keys, key_indices = (
                _factorize_by_hash(all_keys)
                if context_type < _SHORT_CONTEXTS
                else _factorize(all_keys)
            )
            results = (
                transform(*self._bit_counts(keys[chunk]))
                for chunk in _chunk_slices(len(keys), _RUN_KEYS)
            )
            lookups.append(
                ([np.concatenate(parts) for parts in zip(*results)], key_indices)
            )
        for batch in _chunk_slices(len(events)):
            gathered = (
                [table.take(key_indices[batch], axis=0) for table in tables]
                for tables, key_indices in lookups
            )
            values = (
                np.array(by_context).transpose(0, 2, 1) for by_context in zip(*gathered)
            )
            yield slice(offset + batch.start, offset + batch.stop), *values


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and the inverse indices that reconstruct the input."""
    values, order = _sort_with_indices(values)
    starts = run_starts(values)
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(values))
    )
    return values[starts], inverse


def _factorize_by_hash(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize using dictionary encoding. Equivalent to ``_factorize``, but faster for low-cardinality input."""
    encoded = pa.array(values).dictionary_encode()
    distinct, inverse = _factorize(encoded.dictionary.to_numpy())
    return distinct, inverse.take(encoded.indices.to_numpy())


def _sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices. Small values are packed with their index to avoid an argsort."""
    index_bits = len(values).bit_length()
    if np.bitwise_or.reduce(values) >> 63 - index_bits:
        order = np.argsort(values)
        return values[order], order
    packed = values << index_bits | np.arange(len(values))
    packed.sort()
    return packed >> index_bits, packed & 2**index_bits - 1


def count_bits(events: np.ndarray, weights: np.ndarray) -> Counters:
    """Build counters for all context types, using ``weights`` as the occurrence count of each event."""
    tables = [Counters.summed(keys, weights) for keys in context_keys(events)]
    keys = np.concatenate([table.keys for table in tables])
    order = np.argsort(keys, kind="stable")
    return Counters(
        keys[order], np.concatenate([table.counts for table in tables])[order]
    )


class PredictionCache:
    """Direct-mapped cache of one model's predictions for frequent events. Other events are recomputed each time.

    Slots are selected by hash and store the full event, so collisions never cause false hits. A slot's usage counter
    is incremented in each window with a hit, and otherwise decremented if another event maps to it. The entry is
    evicted when its counter reaches zero.
    """

    def __init__(self, bits: int = _MEMO_BITS):
        self._bits = bits
        self._size = 2**bits
        self._table = None

    def _allocate(self) -> None:
        """Allocate storage on first use, so that the cache is empty when it is sent to executors."""
        self._events, self._votes = np.zeros(self._size, np.int64), np.zeros(
            self._size, np.int8
        )
        self._table = np.empty(
            (self._size + _MAX_MISSES + _LONGEST_RUN, 3, 8), np.float32
        )
        # Empty slots hold a sentinel event that hashes to a different slot.
        self._events[0] = 1

    def _admit(self, new: np.ndarray, is_hit: np.ndarray) -> None:
        """Update the usage counters for a window and cache the predictions of ``new`` events that get a slot."""
        self._votes += is_hit & (self._votes < _MAX_VOTES)
        slots, order = _sort_with_indices(_hash_slots(new, self._bits))
        starts = run_starts(slots)
        starts = starts[~is_hit[slots[starts]]]
        slots, order = slots[starts], order[starts]
        is_evictable = self._votes[slots] <= 1
        self._votes[slots] = np.maximum(self._votes[slots] - 1, 1)
        slots = slots[is_evictable]
        order = order[is_evictable]
        for chunk in _chunk_slices(len(slots), _RUN_KEYS):
            self._table[slots[chunk]] = self._table.take(
                self._size + order[chunk], axis=0
            )
        self._events[slots] = new[order]

    def look_up(
        self,
        chunks: Iterator[np.ndarray],
        limit: int,
        rows: np.ndarray,
        predict: Callable,
    ) -> tuple[np.ndarray, int]:
        """Return a ``[row, 3, bit]`` prediction table, valid until the next call, and the number of events processed.

        Consumes ``chunks`` until reaching ``limit`` events or the cache miss limit, leaving the rest for the next call.
        Misses are computed by ``predict``. Each event's row index in the table is written to ``rows``.
        """
        if self._table is None:
            self._allocate()
        size = self._size
        is_hit = np.zeros(self._size + 1, bool)
        missed_events = np.empty(len(self._table) - size, np.int64)
        n_misses = 0
        n_events = 0
        for events in chunks:
            slots = _hash_slots(events, self._bits)
            miss_indices = np.flatnonzero(self._events.take(slots) != events)
            missed_events[n_misses : n_misses + len(miss_indices)] = events.take(
                miss_indices
            )
            slots[miss_indices] = size
            rows[n_events : n_events + len(events)], is_hit[slots] = slots, True
            n_events = n_events + len(events)
            n_misses = n_misses + len(miss_indices)
            if n_events >= limit or n_misses >= _MAX_MISSES:
                break
        new_events, inverse = _factorize(missed_events[:n_misses])
        rows[np.flatnonzero(rows[:n_events] == size)] += inverse
        predict(new_events, self._table[size : size + len(new_events)])
        self._admit(new_events, is_hit[:size])
        return self._table, n_events


def _prediction_error(log_odds: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the opposite of the observed bit."""
    return 0.5 - 0.5 * np.tanh(0.5 * log_odds)


def _inputs_and_levels(
    came: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert observed-bit (``came``) and opposite-bit (``other``) counts to smoothed log-odds and count levels."""
    inputs = np.log((came + _PRIOR_COUNT) / (other + _PRIOR_COUNT))
    return inputs, _LEVEL.take((came + other).astype(np.int64), mode="clip")


def _logistic_probabilities(neg_log2_odds: np.ndarray) -> np.ndarray:
    """Compute ``1 / (1 + 2**neg_log2_odds)`` in single precision, overwriting the input.

    Uses only addition, multiplication and one division, which NumPy vectorizes on every CPU, unlike ``np.exp``.
    """
    rounded = neg_log2_odds + _ROUNDER
    even = rounded - _ROUNDER
    fraction = np.subtract(neg_log2_odds, even, out=neg_log2_odds)
    np.square(fraction, out=even)
    even += _POWER_B
    odd = np.multiply(fraction, _POWER_A, out=fraction)
    denominator = even - odd
    numerator = np.add(even, odd, out=even)
    exponents = rounded.view(np.int32)
    exponents <<= 23
    exponents += numerator.view(np.int32)
    return np.divide(
        denominator,
        np.add(exponents.view(np.float32), denominator, out=numerator),
        out=denominator,
    )


def _loss_and_gradient(
    inputs: np.ndarray, mixers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's log loss in bits and its mixer's descent direction, given ``[text, 3, bit]`` predictions."""
    neg_log2_odds = np.einsum("tk,tkb->tb", mixers * -_LOG2_E, inputs)
    limit = _MAX_LOG_ODDS * _LOG2_E
    probs = _logistic_probabilities(
        neg_log2_odds.clip(-limit, limit, out=neg_log2_odds)
    )
    # Multiply probabilities to take fewer logarithms. Products of four (float32) or 32 (float64) cannot underflow.
    products = (
        probs.reshape(len(probs), 4, 8, -1).prod(axis=1).astype(float).prod(axis=1)
    )
    return (
        -np.log2(products).sum(axis=1),
        (inputs @ np.subtract(1, probs, out=probs)[:, :, None])[:, :, 0],
    )


def _read(
    predictions: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    bits: np.ndarray,
    mixers: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Score texts sorted by descending length and return their updated code lengths and final mixer weights.

    Scoring resumes from the given ``bits`` and ``mixers``, so results do not depend on window boundaries. ``rows`` maps
    each byte to a row of ``predictions``. It must extend one block past the last byte and is overwritten.
    """
    flat_predictions = predictions.reshape(-1, 8)
    input_offsets = np.arange(3, dtype=np.int32).repeat(_BLOCK_BYTES)
    blocks = np.lib.stride_tricks.sliding_window_view(
        np.multiply(rows, 3, out=rows), _BLOCK_BYTES
    )
    gradients = np.empty_like(mixers)
    offsets = np.arange(0, lengths[0] + _BLOCK_BYTES, _BLOCK_BYTES)
    for offset, (n_active, n_continuing) in zip(
        offsets, pairwise(np.searchsorted(-lengths, -offsets).tolist())
    ):
        for batch_start in range(0, n_active, _LANES):
            batch = slice(batch_start, min(batch_start + _LANES, n_active))
            indices = (
                blocks[(starts[batch] + offset).repeat(3)].reshape(
                    -1, len(input_offsets)
                )
                + input_offsets
            )
            inputs = flat_predictions.take(indices, axis=0, mode="clip").reshape(
                len(indices), 3, -1
            )
            for text_index in range(max(batch_start, n_continuing), batch.stop):
                inputs[
                    text_index - batch_start, :, 8 * (lengths[text_index] - offset) :
                ] = 0
            loss, gradients[batch] = _loss_and_gradient(inputs, mixers[batch])
            bits[batch] += loss
        mixers[:n_active] += (_ONLINE_RATE * gradients[:n_active]).clip(
            -_ONLINE_STEP, _ONLINE_STEP
        )
    # Padding bytes have zero log-odds, so they add no gradient but cost 8 bits each. Subtract that cost.
    return bits - 8 * (-lengths % _BLOCK_BYTES), mixers


class Mixer:
    """Context-mixing model made up of counters and the ``parameters`` of the gated mixers and the APM.

    Instances that score different texts with the same fully trained model can share a prediction cache (``memo``).
    """

    def __init__(
        self,
        counters: Counters,
        parameters: np.ndarray | None = None,
        memo: PredictionCache | None = None,
    ):
        self._counters, self._memo = counters, memo
        self.parameters = (UNTRAINED if parameters is None else parameters).astype(
            np.float32
        )

    def _predict(
        self, events: np.ndarray, inputs: np.ndarray, levels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the ``[3, event, bit]`` predictions, the first mixer's gate indices and the APM parameter indices."""
        gates = (levels[-2].T * _LEVELS + levels[-1].T).astype(np.int64)
        target_bytes = events & 0xFF
        predictions = np.zeros((3, len(events), 8), np.float32)
        for weights, log_odds in zip(
            self.parameters[:_WEIGHTS].reshape(_CONTEXTS, _GATES), inputs, strict=True
        ):
            predictions[0] += weights.take(gates) * log_odds.T
            predictions[1] += (
                weights[_LEVELS**2 :].take(_NODE).take(target_bytes, axis=0)
                * log_odds.T
            )
        mean = (predictions[0] + predictions[1]) / 2
        apm_indices = (
            _WEIGHTS
            + _BIT * _MAP_STEPS
            + np.minimum(np.abs(mean) * 3, _MAP_STEPS - 1).astype(np.int64)
        )
        predictions[2] = mean + np.sign(mean) * self.parameters.take(apm_indices)
        return predictions, gates, apm_indices

    def learn(self, events: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Train on the events with mini-batch AdaGrad and return the L2 norm of each parameter's gradient history.

        The counters already include these events, so each is predicted from leave-one-out counts.
        """
        squared_gradients = np.zeros(PARAMETERS)
        for batch, *features in self._counters.in_steps(
            events, lambda came, other: _inputs_and_levels(came - 1, other)
        ):
            predictions, gates, apm_indices = self._predict(events[batch], *features)
            gates = np.stack(
                [gates, _LEVELS**2 + _NODE.take(events[batch] & 0xFF, axis=0)]
            )
            errors = _prediction_error(predictions) * weights[batch].repeat(8).reshape(
                -1, 8
            )
            signed_errors = errors[2] * np.sign(predictions[0] + predictions[1])
            gradient = np.bincount(
                apm_indices.ravel(), signed_errors.ravel(), PARAMETERS
            )
            by_gate = [
                np.bincount(gates.ravel(), (errors[:2] * log_odds.T).ravel(), _GATES)
                for log_odds in features[0]
            ]
            gradient[:_WEIGHTS] = np.ravel(by_gate)
            squared_gradients += gradient**2
            self.parameters += (
                _LEARNING_RATE * gradient / np.sqrt(squared_gradients + 1)
            )
        return np.sqrt(squared_gradients)

    def _predictions(self, events: np.ndarray, out: np.ndarray) -> None:
        """Write the predictions for ``events`` to ``out``, which has shape ``[event, 3, bit]``."""
        for batch, inputs, levels in self._counters.in_steps(
            events, _inputs_and_levels
        ):
            out[batch] = self._predict(events[batch], inputs, levels)[0].transpose(
                1, 0, 2
            )

    def code_lengths(
        self, data: np.ndarray, bounds: np.ndarray, window_bytes: int = SLICE_BYTES
    ) -> np.ndarray:
        """Return each text's code length in bits. Texts are batched, and each updates its own final mixer per block."""
        bits = np.zeros(len(bounds) - 1)
        mixers = np.tile(_LAST_MIXER, (len(bounds) - 1, 1))
        cache, offset = self._memo or PredictionCache(), 0
        chunks = (
            _events_in_chunk(data, bounds, *span)
            for span in windows(bounds, min(window_bytes, _RUN_BYTES))
        )
        while offset < bounds[-1]:
            limit = min(window_bytes, bounds[-1] - offset)
            rows = np.zeros(limit + _LONGEST_RUN + _BLOCK_BYTES, np.int32)
            predictions, n_events = cache.look_up(
                chunks, limit, rows, self._predictions
            )
            rows = rows[: n_events + _BLOCK_BYTES]
            window_bounds = np.clip(bounds - offset, 0, n_events)
            order = np.argsort(-np.diff(window_bounds))
            starts = window_bounds[order]
            lengths = np.diff(window_bounds)[order]
            bits[order], mixers[order] = _read(
                predictions, rows, starts, lengths, bits[order], mixers[order]
            )
            offset += n_events
        return bits
