"""An adaptive context-mixing range coder for blocks of token ids.

Three predictions are mixed into one distribution for every id: the frequencies seen so far (order 0), the id
that usually follows the previous one (order 1), and the id that usually follows the previous two (order 2).
The weights are learned separately for each combination of order-1 and order-2 confidence. The mixture drives one
step of arithmetic coding. The decoder learns the same model from what it has decoded, so no model is stored.

Arithmetic coding is sequential, so a block is split into *lanes*: contiguous segments processed in lockstep as one
numpy vector, each with its own coder state, while sharing the model. The model is reset for every block.

A block is a header, its deflated directory (the distinct ids and each lane's word count), the lanes'
32-bit words, and a CRC-32 of all preceding bytes. The header also has a CRC-32 of the ids. All values are little-endian.
"""

import struct
import zlib

import numpy as np

from ranklake.llm.arrays import lengths_to_offsets

_HEADER = struct.Struct("<4sIIII")
_MAGIC = b"RLC2"
_MAX_LANES = 4096
_MIN_LANE_IDS = 256
MAX_DISTINCT_IDS = 2**19

# The coder's interval fits in 62 bits, which leaves room for a carry in a signed 64-bit integer.
_WORD_BITS = 32
_MIN_RANGE_BITS = 30
_FULL_RANGE = 1 << (_WORD_BITS + _MIN_RANGE_BITS)
_WEIGHT_BITS = 10

# A prediction is stored as a symbol with its confidence packed into the low bits.
_CONFIDENCE_BITS = 3
_MAX_CONFIDENCE = (1 << _CONFIDENCE_BITS) - 1
_NUM_MIXER_CONTEXTS = 2 << (2 * _CONFIDENCE_BITS)
_ORDER_2_SLOTS = 2**17
_CONTEXT_HASH_MULTIPLIER = 40503
_MAX_STEPS_PER_REFRESH = 32
# Number of lanes used to update the mixing weights, by format version: all, except in the read-only legacy format.
_WEIGHT_UPDATE_LANES = {_MAGIC: _MAX_LANES, b"RLC1": 256}


def encode_block(ids: np.ndarray) -> bytes:
    """Compress unsigned 32-bit ids with at most `MAX_DISTINCT_IDS` distinct values. The input may be empty."""
    ids = np.ascontiguousarray(ids, "<u4")
    alphabet, symbols = _dictionary_encode(ids)
    if len(alphabet) > MAX_DISTINCT_IDS:
        raise ValueError(
            f"a block can hold {MAX_DISTINCT_IDS} distinct ids; use smaller blocks"
        )
    n_lanes = int(np.clip(len(ids) // _MIN_LANE_IDS, 1, _MAX_LANES))
    symbols_by_step = (
        np.pad(symbols.astype(np.int32, copy=False), (0, -len(ids) % n_lanes))
        .reshape(n_lanes, -1)
        .T.copy()
    )
    words, word_counts = _encode_lanes(
        symbols_by_step,
        _ContextMixer(len(alphabet), n_lanes, _WEIGHT_UPDATE_LANES[_MAGIC]),
    )
    directory = zlib.compress(
        np.concatenate([word_counts, np.diff(alphabet, prepend=0)]).astype("<u4")
    )
    body = (
        _HEADER.pack(_MAGIC, len(ids), n_lanes, len(directory), zlib.crc32(ids))
        + directory
        + words.tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into its ids. Raise `ValueError` if the block is corrupt."""
    body = memoryview(block)[:-4]
    if not block.startswith(tuple(_WEIGHT_UPDATE_LANES)) or zlib.crc32(
        body
    ) != int.from_bytes(block[-4:], "little"):
        raise ValueError("the block is damaged, or is no block of token ids")
    magic, n_ids, n_lanes, directory_bytes, checksum = _HEADER.unpack_from(body)
    words_start = _HEADER.size + directory_bytes
    directory = np.frombuffer(zlib.decompress(body[_HEADER.size : words_start]), "<u4")
    alphabet = np.cumsum(directory[n_lanes:], dtype="<u4")
    words = np.frombuffer(body[words_start:], "<u4")
    mixer = _ContextMixer(len(alphabet), n_lanes, _WEIGHT_UPDATE_LANES[magic])
    symbols_by_step = _decode_lanes(
        words, directory[:n_lanes], -(-n_ids // n_lanes), mixer
    )
    ids = alphabet[symbols_by_step.T.ravel()[:n_ids]]
    if zlib.crc32(ids) != checksum:
        raise ValueError("the decoded ids do not match the block's checksum")
    return ids


class _ContextMixer:
    """The mixed distribution of each lane's next symbol, as integer frequencies that sum to `2**bits`.

    Symbols occupy consecutive intervals of that range. Each has its weighted order-0 frequency, and the two
    predicted symbols get extra probability mass equal to the weights of their orders.
    """

    def __init__(
        self, alphabet_size: int, n_lanes: int, weight_update_lanes: int
    ) -> None:
        self._judging_lanes = weight_update_lanes
        self._frequency_bits = min(
            max(16, alphabet_size.bit_length() + 3), _MIN_RANGE_BITS - _WEIGHT_BITS
        )
        self.bits = self._frequency_bits + _WEIGHT_BITS
        self._counts = np.ones(max(alphabet_size, 1), np.int64)
        self._guesses = np.zeros(len(self._counts) + _ORDER_2_SLOTS, np.int32)
        self._slots = np.repeat([[0], [len(self._counts)]], n_lanes, axis=1)
        self._credits = (
            np.repeat([[8], [1], [1]], _NUM_MIXER_CONTEXTS, axis=1) << _WEIGHT_BITS
        )
        self._recent_symbols = []
        self._recent_outcomes = []
        self._steps = 0
        self._refresh()

    def predict(self) -> None:
        """Look up the order-1 and order-2 predictions, as two rows, and the weights for their mixer context."""
        self._held = self._guesses.take(self._slots)
        self._guess = self._held >> _CONFIDENCE_BITS
        self._confidence = self._held.astype(np.int8) & _MAX_CONFIDENCE
        predictions_agree = (self._guess[0] == self._guess[1]).view(np.int8)
        self._situation = (
            (self._confidence[1] * (_MAX_CONFIDENCE + 1) + self._confidence[0]) * 2
            + predictions_agree
        ).astype(np.int64)
        self._extra = self._extra_masses.take(self._situation, axis=1)
        self._weight = (
            (1 << self.bits) - self._extra[0] - self._extra[1]
        ) >> self._frequency_bits

    def symbol_at(self, targets: np.ndarray) -> np.ndarray:
        """Find the symbol at each lane's target cumulative frequency: subtract the predictions' extra mass, then look it up."""
        if self._symbol_table is None:
            self._symbol_table = np.repeat(
                np.arange(len(self._counts), dtype=np.int32), self._frequencies
            )
        second_is_lower = self._guess[1] < self._guess[0]
        extra_start = self._weight * self._starts.take(self._guess)
        extra_start[0] += self._extra[1] * second_is_lower
        extra_start[1] += self._extra[0] * ~second_is_lower
        extra_below = (targets - extra_start).clip(0, self._extra)
        # Double-precision division is faster than integer division, and precise enough below 2**30.
        return self._symbol_table.take(
            ((targets - extra_below[0] - extra_below[1]) / self._weight).astype(
                np.int64
            )
        )

    def observe(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and size for each lane's symbol, and update the model."""
        symbol_indices = symbols.astype(np.int64)
        offset = symbols - self._guess
        is_hit = offset == 0
        extra_below = self._extra * (offset > 0)
        hit_mass = self._extra * is_hit
        start = (
            self._weight * self._starts.take(symbol_indices)
            + extra_below[0]
            + extra_below[1]
        )
        size = (
            self._weight * self._frequencies.take(symbol_indices)
            + hit_mass[0]
            + hit_mass[1]
        )

        # A hit increments a prediction's confidence. A miss decrements it, or replaces the prediction if it is already zero.
        zero_confidence = self._confidence == 0
        confidence_delta = (is_hit & (self._confidence < _MAX_CONFIDENCE)).view(
            np.int8
        ) - (~(is_hit | zero_confidence)).view(np.int8)
        self._guesses[self._slots.ravel()] = (
            self._held
            + confidence_delta
            + (offset << _CONFIDENCE_BITS) * zero_confidence
        ).ravel()
        self._slots[1] = (
            (self._slots[0] * _CONTEXT_HASH_MULTIPLIER + symbol_indices)
            & (_ORDER_2_SLOTS - 1)
        ) + len(self._counts)
        self._slots[0] = symbol_indices

        self._recent_symbols.append(symbols)
        self._recent_outcomes.append(
            [row[: self._judging_lanes] for row in (self._situation, size, *hit_mass)]
        )
        self._steps += 1
        if len(self._recent_symbols) >= min(self._steps / 4, _MAX_STEPS_PER_REFRESH):
            self._take_stock()
            self._refresh()
        return start, size

    def _take_stock(self) -> None:
        """Add the buffered symbols to the counts, and credit each order with its share of their probability mass."""
        self._counts += np.bincount(
            np.concatenate(self._recent_symbols), minlength=len(self._counts)
        )
        mixer_context, size, *hit_mass = (
            np.concatenate(rows, dtype=np.int64) for rows in zip(*self._recent_outcomes)
        )
        self._credits -= self._credits // 2
        for credits, mass in zip(self._credits, (size - sum(hit_mass), *hit_mass)):
            credits += np.bincount(
                mixer_context,
                np.floor((mass << _WEIGHT_BITS) / size),
                _NUM_MIXER_CONTEXTS,
            ).astype(np.int64)
        self._recent_symbols, self._recent_outcomes = [], []

    def _refresh(self) -> None:
        """Normalize counts into frequencies and credits into weights. Integer arithmetic keeps this deterministic across machines."""
        free_mass = (1 << self._frequency_bits) - len(self._counts)
        self._frequencies = (1 + self._counts * free_mass // self._counts.sum()).astype(
            np.int32
        )
        self._frequencies[self._counts.argmax()] += (
            1 << self._frequency_bits
        ) - self._frequencies.sum()
        self._starts = lengths_to_offsets(self._frequencies).astype(np.int32)
        self._symbol_table = None
        weights = (
            self._credits[1:]
            * ((1 << _WEIGHT_BITS) - 3)
            // (self._credits.sum(axis=0) + (1 << _WEIGHT_BITS))
        )
        self._extra_masses = ((1 + weights) << self._frequency_bits).astype(np.int32)


def _dictionary_encode(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and each id's index into them. The sort is skipped when all ids are small."""
    if ids.max(initial=0) > 2 * MAX_DISTINCT_IDS:
        return np.unique(ids, return_inverse=True)
    present = np.bincount(ids) > 0
    return np.flatnonzero(present), (np.cumsum(present, dtype=np.int32) - 1).take(ids)


def _encode_lanes(
    symbols_by_step: np.ndarray, mixer: _ContextMixer
) -> tuple[np.ndarray, np.ndarray]:
    """Encode all lanes, and return their words concatenated in lane order and the word count per lane."""
    lanes = np.arange(symbols_by_step.shape[1])
    low = np.zeros(len(lanes), np.int64)
    width = np.full(len(lanes), _FULL_RANGE)
    word_lanes, words = [], []
    for symbols in symbols_by_step:
        mixer.predict()
        start, size = mixer.observe(symbols)
        scale = width >> mixer.bits
        low += scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _MIN_RANGE_BITS)
        renorm_low = low[renorm_lanes]
        word_lanes.append(renorm_lanes.astype(np.uint16))
        words.append(renorm_low >> _MIN_RANGE_BITS)
        low[renorm_lanes] = (renorm_low & ((1 << _MIN_RANGE_BITS) - 1)) << _WORD_BITS
        width[renorm_lanes] <<= _WORD_BITS

    # Flush one more word per lane, rounded up to fall inside the final interval; the decoder pads it with zeros.
    word_lanes = np.concatenate([*word_lanes, lanes.astype(np.uint16)])
    flat_words = np.concatenate([*words, -(-low >> _MIN_RANGE_BITS)])[
        np.argsort(word_lanes, kind="stable")
    ]
    while (carries := flat_words >> _WORD_BITS).any():
        flat_words &= (1 << _WORD_BITS) - 1
        flat_words[:-1] += carries[1:]
    return flat_words.astype("<u4"), np.bincount(word_lanes)


def _decode_lanes(
    words: np.ndarray, word_counts: np.ndarray, steps: int, mixer: _ContextMixer
) -> np.ndarray:
    offsets = lengths_to_offsets(word_counts)
    words = np.insert(words, offsets[1:], 0).astype(np.int64)
    # The interval is two bits narrower than two words, so each refill crosses a word boundary by two bits.
    bit_offset = _WORD_BITS - _MIN_RANGE_BITS
    refill_words = ((words & ((1 << bit_offset) - 1)) << _MIN_RANGE_BITS) | (
        np.roll(words, -1) >> bit_offset
    )
    position = offsets[:-1] + np.arange(len(word_counts)) + 1
    code = (words[position - 1] << _MIN_RANGE_BITS) | (words[position] >> bit_offset)
    width = np.full(len(word_counts), _FULL_RANGE)
    symbols_by_step = np.empty((steps, len(word_counts)), np.int32)
    for step in range(steps):
        mixer.predict()
        scale = width >> mixer.bits
        # Compute `code // scale` at a third of the cost: the estimate is never too small, and is corrected if too large.
        targets = (code / scale + 2**-16).astype(np.int64)
        targets += (code - targets * scale) >> 63
        symbols_by_step[step] = symbols = mixer.symbol_at(targets.astype(np.int32))
        start, size = mixer.observe(symbols)
        code -= scale * start
        width = scale * size
        renorm_lanes = np.flatnonzero(width < 1 << _MIN_RANGE_BITS)
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | refill_words[
            position[renorm_lanes]
        ]
        position[renorm_lanes] += 1
        width[renorm_lanes] <<= _WORD_BITS
    return symbols_by_step
