"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes
advance in lockstep, so a step takes only a few vectorized operations. The lanes share one model that
starts untrained and is re-estimated from all ids coded so far: each time their count quadruples, and
then after every further quarter of the block. The model mixes

* order 0: the frequency of each id,
* order 1: the successors of the previous id, weighted higher the fewer of them were novel, and
* order 2: the most frequent successor of the previous two ids, weighted by how far it outperforms
  the lower orders.

All arithmetic is exact integer arithmetic, so decoding is deterministic across machines. The block
layout is

    magic, id count, alphabet size in bytes, CRC-32 of the ids  4 x 4 bytes
    alphabet bitmap of the ids present (ids are coded by rank)  1 bit per id
    number of code words in each lane                           2 bytes per lane
    code words, ordered by lane                                 4 bytes each
    CRC-32 of all preceding bytes                               4 bytes

All integers are little-endian.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np

from sunledger.llm.batches import run_start_mask, lengths_to_offsets

MAGIC = b"CMR2"
HEADER = "<4sIII"
HEADER_BYTES = struct.calcsize(HEADER)
IDS_PER_LANE = 512
ADAPT_AT_STEPS = (
    0,
    2,
    8,
    32,
    *range(IDS_PER_LANE // 4, IDS_PER_LANE, IDS_PER_LANE // 4),
)
ID_BITS = 18
ID_MASK = (1 << ID_BITS) - 1
NO_ENTRY = -1

# Precision in bits of the order-0 frequencies, the order-0/order-1 blend, and the final mixture.
ORDER0_BITS, BLEND_BITS, TOTAL_BITS = 19, 26, 31
BLEND_WEIGHT_SCALE = 1 << (BLEND_BITS - ORDER0_BITS)
PREDICTION_WEIGHT_SCALE = 1 << (TOTAL_BITS - BLEND_BITS)
CELLS_PER_ENTRY = 4
HASH_MULTIPLIERS = np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B)
TRANSPOSE_BLOCK_RECORDS = 8192


class CorruptBlock(ValueError):
    """Raised when an encoded block fails an integrity check."""


class _NgramCounts:
    """Bigram and trigram counts of the ids coded so far. Each step of a block is sorted only once.

    ``entries`` holds, in ascending order, every observed bigram plus the bigram (id, 0) for every
    id. An entry is both an order-1 event and an order-2 context.
    """

    def __init__(self, n_symbols: int, n_lanes: int):
        self.n_symbols = n_symbols
        self.entries = np.arange(n_symbols) << ID_BITS
        self.seen = self.n_followers = np.zeros(n_symbols, np.int64)
        self.latest = np.zeros(n_lanes, np.int64)
        self.triples = np.empty(0, np.int64)

    def add(self, history: np.ndarray, entry_idx: np.ndarray) -> None:
        """Count the n-grams in ``history``. ``entry_idx`` has each bigram's entry index, or NO_ENTRY."""
        runs = self._sorted_triples(history, entry_idx[:-1].ravel())
        latest = _pack_pairs(*history[-2:])
        # The latest bigram in each lane has no successor yet.
        partial_counts = [
            (self.entries, self.n_followers),
            (np.sort(latest), np.zeros_like(latest)),
        ]
        partial_counts += [_run_lengths(run >> ID_BITS) for run in runs]
        pairs, n_followers = map(np.concatenate, zip(*partial_counts))
        # A stable sort only has to merge the presorted runs.
        order = np.argsort(pairs, kind="stable")
        pairs = pairs.take(order)
        run_starts = np.flatnonzero(run_start_mask(pairs))
        self.entries = pairs.take(run_starts)
        self.n_followers = np.diff(
            lengths_to_offsets(n_followers.take(order))[np.append(run_starts, -1)]
        )
        self.latest = _search_floor(self.entries, latest)
        self.seen = self.n_followers + np.bincount(
            self.latest, minlength=len(run_starts)
        )
        self.triples = np.concatenate([self.triples, *runs])
        self.triples.sort(kind="stable")

    def _sorted_triples(
        self, history: np.ndarray, entry_idx: np.ndarray
    ) -> list[np.ndarray]:
        """Return two sorted arrays: the trigrams whose leading bigram has an entry, and the rest."""
        first = history.ravel()
        second = history[1:].ravel()
        third = history[2:].ravel()
        new_idx = np.flatnonzero(entry_idx == NO_ENTRY)
        new = _pack_pairs(
            first.take(new_idx), second.take(new_idx)
        ) << ID_BITS | third.take(new_idx)
        # An entry index needs fewer bits than its bigram, and 32-bit keys sort much faster.
        bits = (self.n_symbols - 1).bit_length()
        keys = entry_idx.astype(
            np.uint32 if len(self.entries) << bits <= 1 << 32 else np.int64
        )
        keys <<= bits
        keys |= third
        # Use the maximum key as a sentinel so that trigrams without an entry sort last.
        keys[new_idx] = np.iinfo(keys.dtype).max
        keys.sort()
        keys = keys[: len(keys) - len(new_idx)]
        known = (self.entries << ID_BITS).take(keys >> bits)
        known |= keys & (1 << bits) - 1
        return [known, np.sort(new)]


class _MixtureModel:
    """The mixture model estimated from ``counts``, stored as 32-bit integers per id and per entry.

    ``start`` and ``width`` give the interval of an entry's second id in the order-0/order-1 blend,
    conditioned on its first id. ``guess`` is the interval start of the id predicted to follow the
    entry, and ``trust`` is the mixing weight of that order-2 prediction.
    """

    def __init__(self, counts: _NgramCounts):
        entries = counts.entries
        pair_counts = counts.seen
        n_symbols = counts.n_symbols
        self.symbol = symbol = entries & ID_MASK
        context_starts = entries.searchsorted(np.arange(n_symbols) << ID_BITS)
        order0 = np.bincount(symbol, pair_counts, n_symbols).astype(np.int64)
        order0 = order0 if order0.any() else order0 + 1
        base = 1 + order0 * ((1 << ORDER0_BITS) - n_symbols) // order0.sum()
        self.base = base.astype(np.int32)
        self._base_start = lengths_to_offsets(base)[:-1].astype(np.int32)

        self.novel, weight, order1_freq, self._bonus_through = _blend_order1(
            pair_counts, context_starts
        )
        self._weight = np.repeat(weight.astype(np.int32), self.novel)
        self.start = (
            self._bonus_through
            - order1_freq
            + self._weight * self._base_start.take(symbol)
        )
        self.width = order1_freq + self._weight * self.base.take(symbol)

        context, predicted_idx, pred_weight = _predict_order2(counts, self.width)
        self.trust, self.guess = np.zeros((2, len(entries)), np.int32)
        self.trust[context], self.guess[context] = pred_weight, self.start.take(
            predicted_idx
        )

    def unseen(
        self, floor_idx: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (start, width) for ids without an entry, given the preceding entry ``floor_idx``."""
        weight = self._weight.take(floor_idx)
        start = self._bonus_through.take(floor_idx) + weight * self._base_start.take(
            symbol
        )
        return start, weight * self.base.take(symbol)

    def order0_point(self, floor_idx: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Map the target values of ids without an entry from the blend to the order-0 distribution."""
        order0_offset = target.view(np.int32) - self._bonus_through.take(floor_idx)
        return order0_offset // self._weight.take(floor_idx)


class _Encoder:
    """Looks up the intervals of all ids coded with one model, mostly through a hash table.

    Each slot holds one entry index. Collisions fall back to a binary search.
    """

    def __init__(self, counts: _NgramCounts, history: np.ndarray):
        """``history`` has two context rows followed by one row per step."""
        model = _MixtureModel(counts)
        entries = counts.entries
        bits = (CELLS_PER_ENTRY * len(entries)).bit_length()
        slots = _hash_pairs(
            (entries >> ID_BITS).astype(np.uint32), model.symbol.astype(np.uint32), bits
        )
        table = np.zeros(1 << bits, np.int32)
        # On a collision, prefer an entry that has been seen more than once.
        for insert_idx in np.arange(len(entries)), np.flatnonzero(counts.seen > 1):
            table[slots.take(insert_idx)] = insert_idx
        self.places = table.take(_hash_pairs(history[:-1], history[1:], bits))
        pairs = _pack_pairs(history[:-1], history[1:]).ravel()
        entry_idx = self.places.ravel()
        misses = np.flatnonzero(entries.take(entry_idx) != pairs)
        pairs = pairs.take(misses)
        entry_idx[misses] = floor_idx = _search_floor(entries, pairs)

        unseen = np.flatnonzero(entries.take(floor_idx) != pairs)
        start, width = model.unseen(
            floor_idx.take(unseen), pairs.take(unseen) & ID_MASK
        )
        zeros = np.zeros_like(start)
        positions = misses.take(unseen)
        known = model.start, model.width, model.trust, model.guess
        self._records = _records(*map(np.append, known, (start, width, zeros, zeros)))
        # Records for unseen bigrams are stored after the entry records.
        self._rows = self.places.copy()
        self._rows.ravel()[positions], entry_idx[positions] = (
            len(entries) + np.arange(len(positions)),
            NO_ENTRY,
        )

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, for each step, the start and width of each lane's interval in the final mixture."""
        fields = (
            np.ascontiguousarray(self._records.take(row, axis=0).T)
            for row in self._rows
        )
        for (_, _, weight, pred), (start, width, _, _) in pairwise(fields):
            yield _apply_prediction(
                start,
                width,
                PREDICTION_WEIGHT_SCALE - weight,
                weight << BLEND_BITS,
                pred,
            )


class _Decoder:
    """Finds the id whose interval contains a target value, with two table lookups in most lanes.

    Each context's blended distribution is split into a few cells per entry, and each cell points to
    the entry at its midpoint. An entry's record holds everything a step needs, including the location
    of the next step's cells. Only targets outside that entry's interval fall back to a search.
    """

    def __init__(self, counts: _NgramCounts, history: np.ndarray):
        """``history`` has two context rows followed by one output row per step."""
        self._model = model = _MixtureModel(counts)
        self._history = history
        # The cell count per context is a power of two, so a shift maps a target to its cell.
        cell_bits = np.frexp(CELLS_PER_ENTRY * model.novel - 1)[1]
        first_cell = lengths_to_offsets(1 << cell_bits)
        shift = BLEND_BITS - cell_bits
        previous = counts.entries >> ID_BITS
        entry_shift = shift.take(previous)
        cell = first_cell.take(previous) + (
            model.start + (1 << entry_shift - 1) - 1 >> entry_shift
        )
        n_cells = np.diff(cell, append=first_cell[-1])
        self._entry_of_cell = np.repeat(np.arange(len(cell), dtype=np.int32), n_cells)

        self._keys = np.append(
            previous << BLEND_BITS | model.start, counts.n_symbols << BLEND_BITS
        )
        model_fields = model.start, model.width, model.trust, model.guess
        cell_fields = first_cell.take(model.symbol), shift.take(model.symbol)
        self._entries = _records(*model_fields, model.symbol, *cell_fields)
        symbols = np.arange(counts.n_symbols)
        zeros = np.zeros_like(shift)
        self._symbols = _records(
            zeros, zeros, zeros, zeros, symbols, first_cell[:-1], shift
        )
        self._base_symbol = np.repeat(
            symbols.astype(np.min_scalar_type(symbols[-1])), model.base
        )
        self.places = np.empty(history[1:].shape, np.int32)
        self.places[0] = counts.latest
        self._state = self._entries.take(counts.latest, axis=0).T[:-1]

    def __iter__(
        self,
    ) -> Iterator[Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]]:
        """Yield a decode function for each step."""
        return (partial(self._decode, step) for step in range(len(self._history) - 2))

    def _decode(self, step: int, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance by the id whose interval contains ``target``, and return its start and width."""
        _, _, pred_weight, pred_start, previous, first_cell, shift = self._state
        blend_weight = PREDICTION_WEIGHT_SCALE - pred_weight
        pred_mass = pred_weight << BLEND_BITS
        mass_start = pred_start * blend_weight
        target = (
            target - np.minimum(np.maximum(target, mass_start) - mass_start, pred_mass)
        ) // blend_weight
        entry_idx = self._entry_of_cell.take(first_cell + (target >> shift))
        records = self._entries.take(entry_idx, axis=0)
        misses = _is_outside_interval(target, records)
        entry_idx[misses], _as_record_view(records)[misses] = self._search(
            previous.take(misses), target.take(misses), entry_idx.take(misses)
        )
        self._state = start, width, _, _, symbol, _, _ = np.ascontiguousarray(
            records.T[:-1]
        )
        self.places[step + 1], self._history[step + 2] = entry_idx, symbol
        return _apply_prediction(start, width, blend_weight, pred_mass, pred_start)

    def _search(
        self, previous: np.ndarray, target: np.ndarray, entry_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return entry indices and records for lookup misses, which lie in another entry or in a gap."""
        key = previous.astype(np.int64) << BLEND_BITS | target
        entry_idx = entry_idx.astype(np.int64)
        starts, ends = self._keys, self._keys[1:]
        # Most misses are in an adjacent entry, so only cells with many entries need a binary search.
        entry_idx += ends.take(entry_idx) <= key
        entry_idx -= starts.take(entry_idx) > key
        (unresolved,) = (
            (starts.take(entry_idx) > key) | (ends.take(entry_idx) <= key)
        ).nonzero()
        entry_idx[unresolved] = ends.searchsorted(key.take(unresolved), side="right")
        records = self._entries.take(entry_idx, axis=0)

        unseen = _is_outside_interval(target, records)
        floor_idx = entry_idx.take(unseen)
        order0_target = self._model.order0_point(floor_idx, target.take(unseen))
        symbol = self._base_symbol.take(order0_target, mode="clip").astype(np.int64)
        unseen_records = self._symbols.take(symbol, axis=0)
        unseen_records[:, 0], unseen_records[:, 1] = self._model.unseen(
            floor_idx, symbol
        )
        entry_idx[unseen], _as_record_view(records)[unseen] = NO_ENTRY, _as_record_view(
            unseen_records
        )
        return entry_idx, _as_record_view(records)


def _iter_coding_steps(
    coder_type: type[_Encoder | _Decoder], grid: np.ndarray, n_symbols: int
) -> Iterator:
    """Yield the coder's output for each step of ``grid``, re-estimating the model at ``ADAPT_AT_STEPS``."""
    n_steps, n_lanes = grid[2:].shape
    counts = _NgramCounts(n_symbols, n_lanes)
    for start, end in pairwise(
        [*(step for step in ADAPT_AT_STEPS if step < n_steps), n_steps]
    ):
        history = grid[start : end + 2]
        coder = coder_type(counts, history)
        yield from coder
        if end < n_steps:
            # The two initial context rows are padding, so they do not count as a bigram.
            skip_rows = int(start == 0)
            counts.add(history[skip_rows:], coder.places[skip_rows:])


def _apply_prediction(
    start: np.ndarray,
    width: np.ndarray,
    scale: np.ndarray,
    pred_mass: np.ndarray,
    pred_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Scale blend intervals to the final mixture, adding ``pred_mass`` to the predicted id."""
    return scale * start + pred_mass * (
        pred_start < start
    ), scale * width + pred_mass * (pred_start == start)


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = first.astype(np.int64)
    pairs <<= ID_BITS
    pairs |= second
    return pairs


def _hash_pairs(first: np.ndarray, second: np.ndarray, bits: int) -> np.ndarray:
    """Hash each pair of ids to the given number of ``bits``."""
    slots = first << 16
    slots += second
    slots *= HASH_MULTIPLIERS[0]
    slots ^= slots >> 15
    slots *= HASH_MULTIPLIERS[1]
    slots >>= 32 - bits
    return slots


def _is_outside_interval(target: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Return the indices of targets outside their record's interval (start and width in columns 0-1)."""
    # Unsigned subtraction wraps around below the start, so one comparison checks both bounds.
    return (target - records[:, 0] >= records[:, 1]).nonzero()[0]


def _run_lengths(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values.take(starts), np.diff(starts, append=len(sorted_values))


def _blend_order1(
    pair_counts: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute the order-0/order-1 blend. ``offsets`` has the index of each context's first entry.

    Returns the entry count and order-0 weight per context, followed by the order-1 frequency per
    entry and its cumulative sum within the context.
    """
    total = np.add.reduceat(pair_counts, offsets)
    n_entries = np.diff(offsets, append=len(pair_counts))
    base_weight = -(-BLEND_WEIGHT_SCALE * n_entries // (total + n_entries))
    count_scale = ((BLEND_WEIGHT_SCALE - base_weight) << ORDER0_BITS) // np.maximum(
        total, 1
    )
    order1_freq = pair_counts.astype(np.int32) * np.repeat(
        count_scale.astype(np.int32), n_entries
    )
    # Subtract each context's total at the start of the next, so a single cumsum resets per context.
    deltas = order1_freq.copy()
    deltas[offsets[1:]] -= (total * count_scale)[:-1]
    return n_entries, base_weight, order1_freq, np.cumsum(deltas, dtype=np.int32)


def _predict_order2(counts: _NgramCounts, width: np.ndarray) -> tuple[np.ndarray, ...]:
    """Predict the most frequent successor of each context that has a repeated trigram.

    Returns the context entry indices, the predicted entry indices and the prediction weights.
    """
    entries, triples = counts.entries, counts.triples
    is_repeat = np.zeros(len(triples) + 1, bool)
    np.equal(triples[1:], triples[:-1], out=is_repeat[1:-1])
    run_first, run_last = (
        np.flatnonzero(is_repeat[1:] != is_repeat[:-1]).reshape(-1, 2).T
    )
    repeated = triples.take(run_first)
    context_starts = np.flatnonzero(run_start_mask(repeated >> ID_BITS))
    best = np.maximum.reduceat(
        run_last - run_first + 1 << ID_BITS | repeated & ID_MASK, context_starts
    )
    pair = repeated[context_starts] >> ID_BITS
    context = entries.searchsorted(pair)
    total = counts.n_followers.take(context)
    predicted_idx = _search_floor(entries, (pair & ID_MASK) << ID_BITS | best & ID_MASK)
    expected = total * width.take(predicted_idx)
    excess = (((best >> ID_BITS) - 1) << BLEND_BITS) - expected
    weights = (
        PREDICTION_WEIGHT_SCALE
        * excess
        // np.maximum((total << BLEND_BITS) - expected, 1)
    )
    return context, predicted_idx, np.clip(weights, 0, PREDICTION_WEIGHT_SCALE - 1)


def _records(*fields: np.ndarray) -> np.ndarray:
    """Stack the fields as columns, padding each row to a size that NumPy copies without a function call."""
    records = np.zeros((len(fields[0]), 1 << (len(fields) - 1).bit_length()), np.uint32)
    for start in range(0, len(records), TRANSPOSE_BLOCK_RECORDS):
        rows = slice(start, start + TRANSPOSE_BLOCK_RECORDS)
        for column, field in enumerate(fields):
            records[rows, column] = field[rows]
    return records


def _as_record_view(records: np.ndarray) -> np.ndarray:
    """Return a view with one element per record, which NumPy assigns faster than a row."""
    return records.view(f"V{records.strides[0]}")[:, 0]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Transpose in blocks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        result[:, start : start + 64] = matrix[start : start + 64].T
    return result


def _search_floor(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    # Searching in ascending order saves more in cache misses than the sort costs.
    # Packing each value's index into the low bits of the sort key is faster than ``argsort``.
    bits = len(values).bit_length()
    order = np.sort(values << bits | np.arange(len(values))) & (1 << bits) - 1
    indices = np.empty_like(order)
    indices[order] = np.searchsorted(table[1:], values.take(order), side="right")
    return indices


def _empty_grid(n_ids: int) -> np.ndarray:
    """Allocate a grid with one column per lane, and two initial context rows plus one row per step."""
    n_lanes = max(1, -(-n_ids // IDS_PER_LANE))
    return np.zeros((2 + -(-n_ids // n_lanes), n_lanes), np.uint32)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids below 2 ** ID_BITS into a self-contained block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if ids.max(initial=0) > ID_MASK:
        raise ValueError(f"Token ids must be below {1 << ID_BITS}")
    is_present = np.bincount(ids, minlength=1) > 0
    is_present[0] = True  # Id 0 pads the last lanes.
    ranks = np.cumsum(is_present, dtype=np.uint32) - 1
    alphabet = np.packbits(is_present).tobytes()
    n_symbols = int(ranks[-1]) + 1
    grid = _empty_grid(len(ids))
    n_steps, n_lanes = grid[2:].shape
    grid[2:] = _blocked_transpose(
        np.pad(ranks.take(ids), (0, -len(ids) % n_lanes)).reshape(n_lanes, n_steps)
    )

    low = np.zeros(n_lanes, np.uint64)
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    carry = np.zeros(n_lanes, bool)
    word_lanes, words = [], []
    for start, width in _iter_coding_steps(_Encoder, grid, n_symbols):
        unit = span >> TOTAL_BITS
        new_low = low + unit * start.astype(np.uint64)
        span = unit * width.astype(np.uint64)
        carry |= new_low < low
        low, (renorm,) = new_low, (span < 1 << 32).nonzero()
        renorm_low = low.take(renorm)
        word_lanes.append(renorm)
        words.append(carry.take(renorm) * np.uint64(1 << 32) | renorm_low >> 32)
        low[renorm], span[renorm], carry[renorm] = (
            renorm_low << 32,
            span.take(renorm) << 32,
            False,
        )
    # Rounded up to its high word, the lower bound still lies within the final range.
    words.append((carry * np.uint64(1 << 32) | low >> 32) + (low << 32 > 0))

    lane = np.concatenate([*word_lanes, np.arange(n_lanes)]).astype(
        np.min_scalar_type(n_lanes)
    )
    code = np.concatenate(words).take(np.argsort(lane, kind="stable"))
    while (carries := code >> 32).any():
        code &= 0xFFFFFFFF
        code[:-1] += carries[1:]
    header = (
        struct.pack(HEADER, MAGIC, len(ids), len(alphabet), zlib.crc32(ids)) + alphabet
    )
    body = (
        header
        + np.bincount(lane).astype("<u2").tobytes()
        + code.astype("<u4").tobytes()
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlock`` if the magic or a checksum is invalid."""
    body = block[:-4]
    if (
        not body.startswith(MAGIC)
        or zlib.crc32(body).to_bytes(4, "little") != block[-4:]
    ):
        raise CorruptBlock("The block's bytes do not match their checksum")
    _, n_ids, alphabet_bytes, checksum = struct.unpack_from(HEADER, body)
    is_present = np.unpackbits(
        np.frombuffer(body, np.uint8, alphabet_bytes, HEADER_BYTES)
    )
    alphabet = np.flatnonzero(is_present).astype("<u4")
    body = body[HEADER_BYTES + alphabet_bytes :]
    n_symbols = len(alphabet)
    grid = _empty_grid(n_ids)
    n_lanes = grid.shape[1]
    lane_offsets = lengths_to_offsets(np.frombuffer(body, "<u2", n_lanes))
    code = np.frombuffer(body, "<u4", offset=2 * n_lanes)
    code = np.insert(code, lane_offsets[1:], 0)

    cursor = lane_offsets[:-1] + np.arange(n_lanes) + 1
    value = code[cursor - 1].astype(np.uint64) << 32 | code[cursor]
    span = np.full(n_lanes, 2**64 - 1, np.uint64)
    for decode in _iter_coding_steps(_Decoder, grid, n_symbols):
        unit = span >> TOTAL_BITS
        start, width = decode((value // unit).astype(np.uint32))
        value = value - unit * start.astype(np.uint64)
        span = unit * width.astype(np.uint64)
        (renorm,) = (span < 1 << 32).nonzero()
        cursor[renorm] = word_idx = cursor.take(renorm) + 1
        value[renorm] = value.take(renorm) << 32 | code.take(word_idx)
        span[renorm] = span.take(renorm) << 32

    ids = alphabet.take(_blocked_transpose(grid[2:]).ravel()[:n_ids])
    if zlib.crc32(ids) != checksum:
        raise CorruptBlock("The decoded ids do not match their checksum")
    return ids
