"""Compress blocks of token ids with an adaptive context-mixing range coder.

A block is split into lanes of ``IDS_PER_LANE`` consecutive ids. Each lane has its own range coder,
and all lanes advance in lockstep with a shared model, so each step takes only a few vectorized
NumPy operations. The model is reset for every block, so blocks are written and read independently.

Binary layout (little-endian): magic bytes; id count, alphabet size and CRC-32 of the ids (32 bits
each); word count per lane (16 bits each); the lanes' 32-bit words; CRC-32 of all preceding bytes.
"""

import struct
import zlib

import numpy as np

from featuresieve.llm.batches import prefix_sums

MAGIC = b"FSR1"
IDS_PER_LANE = 512

_HEADER = struct.Struct("<4sIII")
_CHECKSUM = struct.Struct("<I")

# A probability is a mixing weight times an order-0 frequency, so its bit width is the sum of both.
_WEIGHT_BITS = 10
_FREQUENCY_BITS = 20
_TOTAL_BITS = _WEIGHT_BITS + _FREQUENCY_BITS
MAX_ALPHABET = 1 << (_FREQUENCY_BITS - 1)

_ORDER_2_BITS = 18
_WEIGHT_UPDATE_INTERVAL = 4
_PRIOR_CREDITS = np.array([[2.0], [0.25], [0.25]])
_WORD = 1 << 32
_FULL_RANGE = (1 << 64) - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _MixtureModel:
    """Adaptive mixture of order-0, order-1 and order-2 context models.

    P(id) = w0 * P0(id) + w1 * [id is the order-1 prediction] + w2 * [id is the order-2 prediction].

    P0 is estimated from the ids seen so far. Each higher order predicts by majority vote among the
    ids that followed the same context of one or two ids, with a confidence from 0 to 3. The two
    confidences and whether the predictions agree select one of 32 weight sets, which are learned by
    expectation maximization. Predictions are updated after every step, weights every few steps, and
    P0 whenever the step count doubles.
    """

    def __init__(self, alphabet_size: int, n_lanes: int):
        self._counts = np.zeros(alphabet_size, np.int64)
        self._credits = np.zeros((3, 32))
        # Both orders share one table. Each entry is packed as 4 * prediction + confidence.
        self._votes = np.zeros((1 << _ORDER_2_BITS) + alphabet_size, np.int32)
        self._slots = np.zeros((2, n_lanes), np.intp)
        self._previous = np.zeros(n_lanes, np.uint32)
        self._n_steps = 0
        self._recount()
        self._reweigh()
        self._predict()

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the id whose cumulative probability interval contains each point.

        A prediction's probability mass is placed at the start of the predicted id's interval.
        """
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        starts = self._base_weight * self._below.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts[0] += self._masses[1] * second_is_lower
        starts[1] += self._masses[0] * ~second_is_lower
        mass_below = np.minimum(np.maximum(points - starts, 0), self._masses)
        return self._id_at.take(
            (points - mass_below[0] - mass_below[1]) // self._base_weight
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return each id's interval start and size from before the update."""
        hits = self._guesses == ids
        hit_mass = self._masses * hits
        mass_below = self._masses * (self._guesses < ids)
        base_mass = self._base_weight * self._frequencies.take(ids)
        starts = (
            self._base_weight * self._below.take(ids) + mass_below[0] + mass_below[1]
        )
        sizes = base_mass + hit_mass[0] + hit_mass[1]

        self._n_steps += 1
        if 2 * self._n_steps <= IDS_PER_LANE:
            np.add.at(self._counts, ids, 1)
            if self._n_steps.bit_count() == 1:
                self._recount()
        if self._n_steps % _WEIGHT_UPDATE_INTERVAL == 0:
            for soft_counts, mass in zip(self._credits, (base_mass, *hit_mass)):
                soft_counts[:] = soft_counts / 2 + np.bincount(
                    self._weight_set, mass / sizes, len(soft_counts)
                )
            self._reweigh()
        self._vote(ids, hits)
        self._predict()
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _vote(self, ids: np.ndarray, hits: np.ndarray) -> None:
        """Update the majority votes and advance each lane's context.

        A hit increments the confidence and a miss decrements it. A miss at zero confidence replaces
        the prediction with the observed id.
        """
        should_replace = ~hits & (self._confidences == 0)
        predictions = self._guesses + (ids - self._guesses) * should_replace
        confidences = (
            self._confidences
            + (hits & (self._confidences < 3))
            - ~(hits | should_replace)
        )
        self._votes[self._slots.ravel()] = (4 * predictions + confidences).ravel()

        current_ids = ids.view(np.uint32)
        context_hash = (
            self._previous * np.uint32(0x85EBCA6B) ^ current_ids
        ) * np.uint32(0x9E3779B1)
        self._slots[0] = current_ids + (1 << _ORDER_2_BITS)
        self._slots[1] = context_hash >> (32 - _ORDER_2_BITS)
        self._previous = current_ids

    def _predict(self) -> None:
        entries = self._votes.take(self._slots)
        self._guesses, self._confidences = entries >> 2, entries & 3
        predictions_agree = self._guesses[0] == self._guesses[1]
        weight_set = (
            8 * self._confidences[0] + 2 * self._confidences[1] + predictions_agree
        )
        self._weight_set = weight_set.astype(np.intp)
        weights = self._weights.take(self._weight_set, axis=1)
        self._base_weight = (1 << _WEIGHT_BITS) - weights[0] - weights[1]
        self._masses = weights << _FREQUENCY_BITS

    def _recount(self) -> None:
        """Rebuild the order-0 frequency table, giving every id a frequency of at least 1."""
        smoothed = 16 * self._counts + 1
        remaining_mass = (1 << _FREQUENCY_BITS) - len(smoothed)
        self._frequencies = (1 + smoothed * remaining_mass // smoothed.sum()).astype(
            np.int32
        )
        self._below = prefix_sums(self._frequencies).astype(np.int32)
        self._id_at = None

    def _reweigh(self) -> None:
        """Set each order's weight (at least 1) from its share of the probability of recent ids."""
        soft_counts = self._credits + _PRIOR_CREDITS
        proportions = soft_counts[1:] / (
            soft_counts[0] + soft_counts[1] + soft_counts[2]
        )
        self._weights = 1 + (proportions * ((1 << _WEIGHT_BITS) - 3)).astype(np.int32)


def encode_block(ids: np.ndarray) -> bytes:
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET or ids.min(initial=0) < 0:
        raise ValueError(f"ids must be from 0 to {MAX_ALPHABET - 1}")
    n_lanes, n_steps = _block_shape(len(ids))
    ids_by_lane = np.zeros((n_lanes, n_steps), np.int32)
    ids_by_lane.ravel()[: len(ids)] = ids

    model = _MixtureModel(alphabet_size, n_lanes)
    low = np.zeros(n_lanes, np.uint64)
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    lane_capacity = n_steps + 2
    words = np.zeros(n_lanes * lane_capacity, np.uint32)
    lane_starts = np.arange(n_lanes) * lane_capacity
    cursors = lane_starts.copy()
    for step_ids in np.ascontiguousarray(ids_by_lane.T):
        starts, sizes = model.observe(step_ids)
        scale = width >> _TOTAL_BITS
        low_increment = scale * starts
        width = scale * sizes
        low += low_increment
        carry_positions = cursors.take(np.flatnonzero(low < low_increment)) - 1
        while len(carry_positions):
            words[carry_positions] += 1
            carry_positions = carry_positions[words[carry_positions] == 0] - 1
        renorm_lanes = np.flatnonzero(width < _WORD)
        positions = cursors.take(renorm_lanes)
        lows = low.take(renorm_lanes)
        words[positions], low[renorm_lanes], cursors[renorm_lanes] = (
            lows >> 32,
            lows << 32,
            positions + 1,
        )
        width[renorm_lanes] <<= 32
    words[cursors], words[cursors + 1] = low >> 32, low % _WORD

    lengths = cursors + 2 - lane_starts
    payload = words.reshape(n_lanes, lane_capacity)[
        np.arange(lane_capacity) < lengths[:, None]
    ]
    header = _HEADER.pack(MAGIC, len(ids), alphabet_size, zlib.crc32(ids.astype("<u4")))
    content = header + lengths.astype("<u2").tobytes() + payload.astype("<u4").tobytes()
    return content + _CHECKSUM.pack(zlib.crc32(content))


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block and return its token ids as little-endian unsigned 32-bit integers."""
    content = block[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not content.startswith(MAGIC) or checksum != _CHECKSUM.pack(zlib.crc32(content)):
        raise CorruptBlockError("the block does not match its checksum")
    _, n_ids, alphabet_size, ids_checksum = _HEADER.unpack_from(content)
    n_lanes, n_steps = _block_shape(n_ids)
    lengths = np.frombuffer(content, "<u2", n_lanes, _HEADER.size)
    words = np.frombuffer(content, "<u4", offset=_HEADER.size + lengths.nbytes).astype(
        np.uint32
    )

    model = _MixtureModel(alphabet_size, n_lanes)
    cursors = prefix_sums(lengths)[:-1] + 2
    code_offset = words[cursors - 2].astype(np.uint64) << 32 | words[cursors - 1]
    width = np.full(n_lanes, _FULL_RANGE, np.uint64)
    ids_by_step = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in ids_by_step:
        scale = width >> _TOTAL_BITS
        step_ids[:] = model.locate((code_offset // scale).astype(np.int32))
        starts, sizes = model.observe(step_ids)
        code_offset -= scale * starts
        width = scale * sizes
        renorm_lanes = np.flatnonzero(width < _WORD)
        positions = cursors.take(renorm_lanes)
        code_offset[renorm_lanes] = code_offset.take(renorm_lanes) << 32 | words.take(
            positions
        )
        cursors[renorm_lanes] = positions + 1
        width[renorm_lanes] <<= 32

    ids = ids_by_step.T.astype("<u4", order="C").ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return ``(n_lanes, n_steps)`` for a block. The last lane is zero-padded."""
    return max(1, -(-n_ids // IDS_PER_LANE)), min(n_ids, IDS_PER_LANE)
