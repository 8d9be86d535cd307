"""The arithmetic of a context-mixing model (Mahoney, 2005), for use inside tasks.

An *event* is a byte with the seven bytes before it, in 64 bits: the byte on top, older bytes below. Each of
its eight bits is predicted in four steps:

1. Every context has its own counts of the zeros and ones that followed it. Their log ratio is one input.
2. A gate picks the weights that add up the inputs. It looks at the bit's place, the length of the word so far and the
   amount of evidence in the longest context.
3. An adaptive probability map corrects the sum, along a curve of its own for every partial byte.
4. A last mixer weighs the result against the shortest context. It keeps learning from the text that is being read.

The first three depend on the event alone, so they are computed once for an event that recurs. An *opinion* on an event
is the log-odds of the eight bits that really came.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from playrank.functions.vectors import positions_in_runs, run_starts
from playrank.llm.words import NGRAM_HASH_MULTIPLIER

# Bytes of history that each predictor sees.
CONTEXT_ORDERS = (1, 2, 3, 5, 7)
MAX_ORDER = CONTEXT_ORDERS[-1]
# Two bytes that UTF-8 never uses. The end of a text is predicted like any byte; padding is not predicted.
END, PADDING = 0xFF, 0xFE
PADDING_EVENT = PADDING << 56

# A count is kept in one byte, on a logarithmic scale that is exact for small counts.
LEVELS_PER_DOUBLING = 6
PSEUDO_COUNT = 0.1
EVIDENCE_THRESHOLDS = (0.5, 2.5, 8, 32, 128, 1024)
NUM_GATES = (len(EVIDENCE_THRESHOLDS) + 1) * (MAX_ORDER + 1) * 8
# The probability map has a knot at every whole log-odds up to this.
MAP_LOGIT_LIMIT = 12
NUM_KNOTS = 2 * MAP_LOGIT_LIMIT + 2

EVENTS_PER_STEP, TRAINING_RATE = 512, 0.05
SEGMENT_BYTES, READING_RATE = 128, 0.0003
MAX_BIT_COST = 30

# How much is worked on at a time, and how much a reader remembers. None of this changes a result.
SEGMENTS_PER_WAVE = 1_024
SEGMENTS_PER_STEP = 256
EVENTS_PER_PIECE = 4_096
EVENTS_PER_LOOKUP = 2**17
REMEMBERED_EVENTS, MEMORY_HASH_BITS = 2**20, 22

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_SIGNS = np.float32((2 * _BITS - 1) * (np.arange(256) != PADDING)[:, None])
# The factor that puts a level into the half of a state where each bit of a byte is counted.
_HALVES = np.uint16(1 << 8 * _BITS)
# The bits before each bit of a byte, behind a leading 1.
_PARTIAL_BYTES = (np.arange(256, 512)[:, None]) >> np.arange(8, 0, -1)
# By the XOR of two keys, 256 standing for all larger ones: the bits that both reach with the same context.
_SHARED_BITS = np.uint16(np.arange(257)[:, None] >> np.arange(8, 0, -1) == 0)
# By the separators in a history, one bit each with the latest lowest: the gate of each bit if there is no evidence.
_FIRST_GATES = (_BITS[:, ::-1].argmax(axis=1)[:, None] * 8 + np.arange(8)) * (
    len(EVIDENCE_THRESHOLDS) + 1
)
# An opinion as one element, which NumPy moves faster than a row of eight.
_LOGITS_DTYPE = np.dtype("V32")


class Mixer(NamedTuple):
    """The input ``weights`` of every gate, and the ``corrections`` at all knots of the probability map."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Mixer":
        """A mixer that averages its inputs."""
        return cls(
            np.full(
                (NUM_GATES, len(CONTEXT_ORDERS)), 1 / len(CONTEXT_ORDERS), np.float32
            ),
            np.zeros(256 * NUM_KNOTS, np.float32),
        )

    def mix(self, inputs: np.ndarray, gates: np.ndarray) -> np.ndarray:
        """The log-odds of a one."""
        mixed = inputs[0] * _take_rows(self.weights[:, 0], gates)
        for own, weights in zip(inputs[1:], self.weights.T[1:]):
            mixed += own * _take_rows(weights, gates)
        return mixed

    def refine(
        self, mixed: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The corrected log-odds, with the knot below each and the share of the knot above."""
        place = mixed.clip(-MAP_LOGIT_LIMIT, MAP_LOGIT_LIMIT) + MAP_LOGIT_LIMIT
        below = np.floor(place)
        knots = _PARTIAL_BYTES.take(values, axis=0) * NUM_KNOTS + below.astype(np.int64)
        share = place - below
        correction = (1 - share) * _take_rows(
            self.corrections, knots
        ) + share * _take_rows(self.corrections[1:], knots)
        return mixed + correction, knots, share


class Levels(NamedTuple):
    """The counts of one order. Each of the sorted ``keys`` is a whole context and a byte that followed it.

    ``states`` has, for every bit of that byte, the level of the zeros in its low byte and that of the ones above.
    """

    keys: np.ndarray
    states: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray, counts: np.ndarray, order: int) -> "Levels":
        """Count the bits of ``events``, which must hold all that followed their contexts."""
        keys, counts = sum_counts_by_key(_event_keys(events, order), counts)
        # Most long contexts were followed by one byte only, whose count is then that of each of its bits.
        states = quantize_counts(counts)[:, None] * _HALVES.take(
            keys.astype(np.uint8), axis=0
        )
        alike = keys[1:] ^ keys[:-1] < 256
        if alike.any():
            several = np.flatnonzero(np.append(alike, False) | np.append(False, alike))
            states[several] = _compute_bit_states(keys[several], counts[several])
        return cls(keys, states)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The states by key and bit. The key that begins most alike has them; past it, nothing was ever seen."""
        if not len(self.keys):
            return np.zeros((len(keys), 8), np.uint16)
        above = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        from_below = _take_rows(self.keys, above - 1) ^ keys
        from_above = _take_rows(self.keys, above) ^ keys
        differences = np.minimum(np.minimum(from_below, from_above), 256).view(np.int64)
        return _take_rows(self.states, above - (from_below < from_above)) * _take_rows(
            _SHARED_BITS, differences
        )


class EventIndex(NamedTuple):
    """Distinct ``events`` and a hash table of their rows, with -1 in its free ``slots``. Matches are exact."""

    events: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, events: np.ndarray) -> "EventIndex":
        """Index the events. Of those that want the same slot the first gets it, and the others try the next."""
        bits = (5 * len(events) // 2 + 1).bit_length()
        slots = np.full(2**bits, -1, np.int32)
        for piece in _iter_slices(len(events), EVENTS_PER_LOOKUP):
            places = _hash_to_slots(events[piece], bits)[::-1]
            rows = np.arange(len(places), dtype=np.int32)[::-1] + piece.start
            while len(rows):
                met = slots.take(places)
                slots[places] = np.where(met < 0, rows, met)
                lost = np.flatnonzero(slots.take(places) != rows)
                rows = rows[lost]
                places = (places[lost] + 1) & (len(slots) - 1)
        return cls(events, slots)

    def find(self, events: np.ndarray) -> np.ndarray:
        """The row of each event, or -1."""
        found = np.full(len(events), -1, np.int32)
        for piece in _iter_slices(
            len(events) if len(self.events) else 0, EVENTS_PER_LOOKUP
        ):
            wanted = events[piece]
            places = _hash_to_slots(wanted, len(self.slots).bit_length() - 1)
            found[piece] = rows = _take_rows(self.slots, places)
            waiting = np.arange(piece.start, piece.start + len(wanted), dtype=np.int64)
            while len(
                other := np.flatnonzero(
                    (_take_rows(self.events, np.maximum(rows, 0)) != wanted)
                    & (rows >= 0)
                )
            ):
                waiting = waiting[other]
                wanted = wanted[other]
                places = places[other] + 1
                found[waiting] = rows = _take_rows(self.slots, places)
        return found


class Predictors:
    """The contexts' predictions, over the ``levels`` of the orders from the shortest up."""

    def __init__(self, levels: Sequence[Levels]) -> None:
        self._levels = levels
        self._log_ratios, self._evidence = _build_state_tables()

    def states_of(self, events: np.ndarray) -> np.ndarray:
        """The count levels by order, event and bit."""
        return lookup_states(self._levels, CONTEXT_ORDERS, events)

    def predict(
        self, events: np.ndarray, counted: bool, states: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """The inputs by order, event and bit, and each bit's gate. The ``states`` may have been looked up elsewhere.

        ``counted`` events are part of the table. Each is taken out of its own counts, or training would learn to trust
        a context that was seen just once.
        """
        states = np.ascontiguousarray(
            self.states_of(events) if states is None else states
        ).astype(np.int64)
        if counted:
            states += _take_rows(_BITS, get_target_bytes(events)) + 1 << 16
        history = (events << 8).view(np.uint8)
        separators = np.packbits((history <= ord(" ")) | (history >= PADDING))
        gates = _take_rows(_FIRST_GATES, separators) + _take_rows(
            self._evidence, states[-1]
        )
        return _take_rows(self._log_ratios, states), gates


def lookup_states(
    levels: Sequence[Levels], orders: Sequence[int], events: np.ndarray
) -> np.ndarray:
    """The count levels by order, event and bit, for some ``orders`` and their ``levels``."""
    return np.stack(
        [own.find(_event_keys(events, order)) for own, order in zip(levels, orders)]
    )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Counts in one byte each."""
    return (
        np.round(LEVELS_PER_DOUBLING * np.log2(counts + 1))
        .clip(0, 255)
        .astype(np.uint8)
    )


def get_target_bytes(events: np.ndarray) -> np.ndarray:
    """The byte that each event predicts."""
    return (events >> 56).astype(np.int64)


def truncate_history(events: np.ndarray, order: int) -> np.ndarray:
    """The events with only ``order`` bytes of history."""
    return events & ~np.uint64(0) << 8 * (MAX_ORDER - order)


def context_hashes(events: np.ndarray, order: int) -> np.ndarray:
    """A hash of the last ``order`` bytes of each event's history."""
    return _hash_to_slots(_event_keys(events, order) >> 8, 32)


def sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the total count of each."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def distinct(events: np.ndarray) -> np.ndarray:
    """The events in order, each once. Sorting is many times faster than the hashing of ``np.unique``."""
    events = np.sort(events)
    return events[run_starts(events)] if len(events) else events


def count_events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct events of ``texts`` in order, and how often each occurs."""
    events = _events(_segments(texts)[0]).ravel()
    events.sort()
    starts, total = run_starts(events), len(events)
    events = events[starts]
    padding = slice(*np.searchsorted(events, np.uint64([PADDING, PADDING + 1]) << 56))
    return np.delete(events, padding), np.delete(np.diff(starts, append=total), padding)


def compute_mixer_logits(
    predictors: Predictors, mixer: Mixer, events: np.ndarray
) -> np.ndarray:
    """The trained mixer's opinion on each event."""
    opinions = np.empty((len(events), 8), np.float32)
    for piece in _iter_slices(len(events), EVENTS_PER_PIECE):
        values = get_target_bytes(events[piece])
        mixed = mixer.mix(*predictors.predict(events[piece], counted=False))
        opinions[piece] = mixer.refine(mixed, values)[0] * _SIGNS.take(values, axis=0)
    return opinions


def compute_bigram_logits(shortest: Levels) -> np.ndarray:
    """The shortest context's opinion on any event, by the event's top two bytes."""
    events = np.arange(2**16, dtype=np.uint64) << 48
    inputs, _ = Predictors([shortest]).predict(events, counted=False)
    return inputs[0] * _SIGNS.take(get_target_bytes(events), axis=0)


def train_mixer(events: np.ndarray, counts: np.ndarray, states: np.ndarray) -> Mixer:
    """Learn online by AdaGrad: predict a few events, correct the weights and the map, and go on to the next.

    ``states`` are the count levels by event, order and bit.
    """
    # A frequent event comes up several times with a part of its weight, so that it cannot swamp a single step.
    parts = np.ceil(counts / counts.mean()).astype(np.int64)
    importance = (counts / parts / counts.mean()).astype(np.float32)
    stream = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(events)), parts)
    )
    mixer = Mixer.untrained()
    predictors = Predictors([])
    squares = [np.ones_like(parameters) for parameters in mixer]

    def steps() -> Iterator[tuple[np.ndarray, ...]]:
        """What does not depend on the mixer is prepared for several steps at once."""
        for several in _iter_slices(len(stream), 8 * EVENTS_PER_STEP):
            own, own_states, weights = (
                _take_rows(each, stream[several])
                for each in (events, states, importance)
            )
            inputs, gates = predictors.predict(
                own, counted=True, states=own_states.swapaxes(0, 1)
            )
            rest = (
                gates,
                get_target_bytes(own),
                _take_rows(_SIGNS, get_target_bytes(own)),
                np.repeat(weights / 2, 8).reshape(-1, 8),
            )
            for step in _iter_slices(len(own), EVENTS_PER_STEP):
                yield inputs[:, step], *(each[step] for each in rest)

    for inputs, gates, values, signs, halves in steps():
        mixed = mixer.mix(inputs, gates)
        refined, knots, share = mixer.refine(mixed, values)
        mixing_error, map_error = (
            (signs - np.tanh(odds / 2)) * halves for odds in (mixed, refined)
        )
        gradients = (
            np.column_stack(
                [
                    np.bincount(gates.ravel(), (mixing_error * each).ravel(), NUM_GATES)
                    for each in inputs
                ]
            ),
            np.bincount(
                np.append(knots, knots + 1),
                (map_error * [1 - share, share]).ravel(),
                256 * NUM_KNOTS,
            ),
        )
        for parameters, square, gradient in zip(mixer, squares, gradients):
            gradient = gradient.astype(np.float32)
            square += gradient * gradient
            parameters += TRAINING_RATE * gradient / np.sqrt(square)
    return mixer


class TextScorer:
    """Reads texts with a trained model. It remembers its opinions on recent events, as most events recur."""

    def __init__(self, predictors: Predictors, mixer: Mixer) -> None:
        self._predictors, self._mixer = predictors, mixer
        self._rows_by_hash = np.zeros(2**MEMORY_HASH_BITS, np.int32)
        self._filled = 1
        self._events = np.full(REMEMBERED_EVENTS, PADDING_EVENT, np.uint64)
        self._opinions = np.zeros((2, REMEMBERED_EVENTS, 8), np.float32)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The bits that each text costs, with its end."""
        segments, lengths, padding = _segments(texts)

        def opinions_on(few: np.ndarray) -> np.ndarray:
            return self._opinions.take(
                self._rows_of(_events(segments[few]).ravel()), axis=1
            )

        return _compute_code_lengths(lengths, padding, opinions_on)

    def _rows_of(self, events: np.ndarray) -> np.ndarray:
        if self._filled + len(events) > REMEMBERED_EVENTS:
            # The events that came first are mostly the frequent ones, so those stay.
            self._filled = REMEMBERED_EVENTS // 2
            kept = np.arange(self._filled)[::-1]
            self._rows_by_hash[:] = 0
            self._rows_by_hash[_hash_to_slots(self._events[kept], MEMORY_HASH_BITS)] = (
                kept
            )
        rows = self._rows_by_hash.take(_hash_to_slots(events, MEMORY_HASH_BITS)).astype(
            np.int64
        )
        unknown = np.flatnonzero(self._events.take(rows) != events)
        fresh, places = np.unique(events[unknown], return_inverse=True)
        rows[unknown] = self._filled + places
        for piece in _iter_slices(len(fresh), EVENTS_PER_PIECE):
            self._remember(fresh[piece])
        return rows

    def _remember(self, events: np.ndarray) -> None:
        """Keep the trained mixer's opinions, then the shortest context's."""
        values, (inputs, gates) = get_target_bytes(events), self._predictors.predict(
            events, counted=False
        )
        refined, _, _ = self._mixer.refine(self._mixer.mix(inputs, gates), values)
        rows = slice(self._filled, self._filled + len(events))
        signs = _SIGNS.take(values, axis=0)
        self._events[rows] = events
        self._opinions[0, rows], self._opinions[1, rows] = (
            refined * signs,
            inputs[0] * signs,
        )
        self._rows_by_hash[_hash_to_slots(events, MEMORY_HASH_BITS)] = np.arange(
            rows.start, rows.stop
        )
        self._filled = rows.stop


class Reading:
    """Texts to be read where the counts are not at hand, so that all opinions must be given.

    The ``frequent`` events begin with ``NO_EVENT``, which stands for all padding and has an opinion of zero.
    """

    def __init__(self, texts: pa.Array, frequent: EventIndex) -> None:
        self._segments, self._lengths, self._padding = _segments(texts)
        self._rows = np.empty((len(self._segments), SEGMENT_BYTES), np.int32)
        missed = []
        for piece in _iter_slices(len(self._segments), SEGMENTS_PER_WAVE):
            events = _events(self._segments[piece])
            events[self._segments[piece, MAX_ORDER:] == PADDING] = PADDING_EVENT
            self._rows[piece] = frequent.find(events.ravel()).reshape(events.shape)
            missed.append(events.take(np.flatnonzero(self._rows[piece] < 0)))
        self._missed = np.concatenate(missed)

    def rare_events(self) -> np.ndarray:
        """The distinct events of the texts that are not among the frequent ones, in order."""
        return distinct(self._missed)

    def code_lengths(
        self,
        on_frequent: np.ndarray,
        on_pairs: np.ndarray,
        rare: np.ndarray,
        on_rare: np.ndarray,
    ) -> np.ndarray:
        """What a ``Reader`` returns, from the ``pair_opinions`` and the ``mixer_opinions`` on both kinds of events."""
        # Rows among the rare events are written as their complements, so they stay negative.
        self._rows.put(
            np.flatnonzero(self._rows < 0), ~EventIndex.of(rare).find(self._missed)
        )

        def opinions_on(few: np.ndarray) -> np.ndarray:
            rows = self._rows[few].ravel()
            pairs = _events(self._segments[few]).ravel() >> 48
            opinions = np.empty((2, len(rows), 8), np.float32)
            missed = np.flatnonzero(rows < 0)
            _take_rows(on_frequent, np.maximum(rows, 0), opinions[0])
            opinions[0].view(_LOGITS_DTYPE).put(
                missed, _take_rows(on_rare, ~rows[missed]).view(_LOGITS_DTYPE)
            )
            _take_rows(on_pairs, pairs.view(np.int64), opinions[1])
            return opinions

        return _compute_code_lengths(self._lengths, self._padding, opinions_on)


def _compute_code_lengths(
    lengths: np.ndarray,
    padding: np.ndarray,
    opinions_on: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """The bits that each text costs. ``opinions_on`` some segments are the trained mixer's and the shortest context's.

    All texts are read side by side, a segment at a time. A segment is charged first and learnt from afterwards, and
    every text has weights of its own, so the result is a true code length and independent of the other texts.
    """
    owners = np.repeat(np.arange(len(lengths)), lengths)
    steps = positions_in_runs(lengths)
    reading_order = np.argsort(steps, kind="stable")
    # There is no opinion on padding, so each of its bits will be charged exactly one.
    weights = np.tile(np.float32([[1], [0]]), len(lengths))
    bits = -8.0 * padding
    for piece in _iter_slices(len(steps), SEGMENTS_PER_WAVE):
        wave = reading_order[piece]
        for turn in np.split(wave, run_starts(steps[wave])[1:]):
            for few in _iter_slices(len(turn), SEGMENTS_PER_STEP):
                readers = owners[turn[few]]
                opinions = opinions_on(turn[few]).reshape(2, -1, 8 * SEGMENT_BYTES)
                charged, gradients = _score_segments(opinions, weights[:, readers])
                bits[readers] += charged
                weights[:, readers] += READING_RATE * gradients
    return bits


@cache
def _build_state_tables() -> tuple[np.ndarray, np.ndarray]:
    """The log ratio and the evidence of every state: as it is, with one zero taken out, and with one one taken out."""
    ones, zeros = np.round(
        np.exp2(np.indices((256, 256)).reshape(2, -1) / LEVELS_PER_DOUBLING) - 1
    )
    zeros = np.concatenate([zeros, zeros - 1, zeros]).clip(0)
    ones = np.concatenate([ones, ones, ones - 1]).clip(0)
    log_ratios = np.log((ones + PSEUDO_COUNT) / (zeros + PSEUDO_COUNT)).astype(
        np.float32
    )
    return log_ratios, np.searchsorted(EVIDENCE_THRESHOLDS, zeros + ones).astype(
        np.uint8
    )


def _compute_bit_states(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The states by key and bit, for sorted, distinct keys."""
    states = np.empty((8, len(keys)), np.uint16)
    values = keys.astype(np.uint8)
    differences = np.pad(
        np.minimum(keys[1:] ^ keys[:-1], 256).astype(np.uint16), 1, constant_values=256
    )
    all_before = np.append(0, np.cumsum(counts))
    ones_before = np.zeros(len(keys) + 1, np.int64)
    for place in range(8):
        bounds = np.flatnonzero(differences >= 256 >> place)
        np.cumsum(counts * (values >> 7 - place & 1), out=ones_before[1:])
        ones = np.diff(ones_before[bounds])
        state = (
            quantize_counts(np.diff(all_before[bounds]) - ones)
            | quantize_counts(ones).astype(np.uint16) << 8
        )
        states[place] = np.repeat(state, np.diff(bounds))
    return states.T


def _take_rows(
    table: np.ndarray, rows: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Rows of a table, going round at its end. That is twice as fast as checking them against its length."""
    return table.take(rows, axis=0, out=out, mode="wrap")


def _score_segments(
    opinions: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The bits that each segment costs, and the gradient for its reader's weights."""
    surprise = np.einsum("osb,os->sb", opinions, weights / -np.log(np.float32(2)))
    if surprise.max() > MAX_BIT_COST:
        np.minimum(surprise, MAX_BIT_COST, out=surprise)
    np.exp2(surprise, out=surprise)
    surprise += 1
    # Multiplying first, as far as the number range allows, spares most of the logarithms.
    products = (
        surprise.reshape(len(surprise), 4, 8, -1)
        .prod(axis=1)
        .astype(np.float64)
        .prod(axis=1)
    )
    errors = np.subtract(1, np.divide(1, surprise, out=surprise), out=surprise)
    return np.log2(products).sum(axis=1), np.vecdot(opinions, errors)


def _segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ended and padded texts as rows of one segment behind its history, and each text's rows and padding."""
    ended = [
        (text or b"") + bytes([END])
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    sizes = np.array(list(map(len, ended)))
    filler = bytes([PADDING])
    padding = MAX_ORDER + -(sizes + MAX_ORDER) % SEGMENT_BYTES
    parts = (
        part
        for text, count in zip(ended, padding.tolist())
        for part in (text, filler * count)
    )
    data = np.frombuffer(b"".join([filler * MAX_ORDER, *parts]), np.uint8)
    rows = np.lib.stride_tricks.sliding_window_view(data, MAX_ORDER + SEGMENT_BYTES)[
        ::SEGMENT_BYTES
    ]
    return rows, (sizes + padding) // SEGMENT_BYTES, padding


def _events(segments: np.ndarray) -> np.ndarray:
    rows = np.ascontiguousarray(segments)
    return np.ndarray(
        (len(rows), SEGMENT_BYTES), "<u8", rows, strides=(rows.shape[1], 1)
    ).copy()


def _event_keys(events: np.ndarray, order: int) -> np.ndarray:
    return truncate_history(events, order) << 8 | events >> 56


def _hash_to_slots(events: np.ndarray, count: int) -> np.ndarray:
    return ((events ^ events >> 32) * NGRAM_HASH_MULTIPLIER >> 64 - count).view(
        np.int64
    )


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))
