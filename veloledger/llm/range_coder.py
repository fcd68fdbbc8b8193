"""Range coder for blocks of token ids, mixing predictions of order 0, 1 and 2.

Each block starts afresh. For every id, the last two ids, the last id, and the
block as a whole each predict one id, and how sure the first two are selects
the frequencies that are mixed for the next step: either a prediction is right,
or the id's rank follows, as its bit length and its bits. The rank is its place
among the ids that a whole run of blocks holds, the most frequent first, so
frequent ids take few bits from the start of every block. All frequencies adapt
as the block goes on. Many blocks are coded side by side, one NumPy lane each, and
every one can be decoded on its own.

A block is the CRC-32 of its ids (as unsigned 32-bit little-endian integers),
and then the coder's 16-bit words, all little-endian.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 4096
#: Blocks that are coded side by side.
LANES = 2048
#: Ids have up to so many bits.
ID_BITS = 20

_U = np.uint64
_CONTEXTS = 1024
_SYMBOLS = 3 + ID_BITS + 1
#: Frequencies grow by _STEP, and are renewed, and halved where their sum is over _MOST, every _RENEW ids.
_STEP, _RENEW, _MOST = 24, 64, 6000
_LEAST = _U(1 << 40)
_TOP, _WORD = _U(48), _U(16)
_BELOW_TOP = _U((1 << 48) - 1)


class _Model:
    """Predictions and frequencies of all lanes."""

    def __init__(self, lanes: int) -> None:
        self.lane = np.arange(lanes)
        self.base, self.rows = self.lane * _CONTEXTS, self.lane * 4
        self.tables = [np.zeros(lanes * _CONTEXTS, np.int32) for _ in range(2)]  # id, and how sure above ID_BITS
        self.common, self.votes = np.zeros(lanes, np.int32), np.zeros(lanes, np.int32)
        self.counts = [np.ones(lanes * 4 * _SYMBOLS, np.int32) for _ in range(2)]
        self.one = self.two = np.zeros(lanes, np.int64)
        self.steps = 0
        self._mix()

    def _mix(self) -> None:
        """Cumulated frequencies, from 0 on, for every pair of states of the two longer predictions."""
        two, one = (c.reshape(-1, 4, _SYMBOLS) for c in self.counts)
        self.sums = np.zeros((_SYMBOLS + 1, len(self.lane), 4, 4), np.int32)
        for symbol in range(_SYMBOLS):
            np.add(two[:, :, None, symbol], one[:, None, :, symbol], out=self.sums[symbol + 1])
            self.sums[symbol + 1] += self.sums[symbol]
        self.sums = self.sums.reshape(-1)

    def predict(self) -> None:
        """Set the predicted ids, and where the frequencies that hold now begin."""
        self.at = (self.base + ((self.two * 40503 + self.one * 30011 + (self.one >> 7)) & (_CONTEXTS - 1)),
                   self.base + ((self.one * 2654435761 >> 9) & (_CONTEXTS - 1)))
        entries = [t.take(a) for t, a in zip(self.tables, self.at)]
        self.sure = [e >> ID_BITS for e in entries]
        self.ids = [e & ((1 << ID_BITS) - 1) for e in entries] + [self.common]
        self.row = (self.rows + self.sure[0]) * 4 + self.sure[1]
        self.total = self.below(_SYMBOLS)

    def below(self, symbols: np.ndarray | int) -> np.ndarray:
        """Frequency of all symbols under the given ones."""
        return self.sums.take(self.row + symbols * (16 * len(self.lane)))

    def symbols(self, target: np.ndarray) -> np.ndarray:
        """The symbols whose frequencies hold the given points."""
        found, step = np.zeros(len(target), np.int64), 1 << (_SYMBOLS - 1).bit_length() - 1
        while step:
            there = np.minimum(found + step, _SYMBOLS - 1)
            found = np.where(self.below(there) <= target, there, found)
            step >>= 1
        return found

    def learn(self, ids: np.ndarray, symbols: np.ndarray) -> None:
        for table, at, sure, known, counts in zip(self.tables, self.at, self.sure, self.ids, self.counts):
            right = known == ids
            counts[(self.rows + sure) * _SYMBOLS + symbols] += _STEP
            sure = np.where(right, np.minimum(sure + 1, 3), np.maximum(sure - 1, 0))
            table[at] = np.where(right | (sure > 0), known, ids) | (sure << ID_BITS)
        right = self.common == ids
        self.common = np.where(self.votes > 0, self.common, ids)
        self.votes = np.where(right, self.votes + 1, np.abs(self.votes - 1))
        self.two, self.one = self.one, ids.astype(np.int64)
        self.steps += 1
        if self.steps % _RENEW == 0 or self.steps in (8, 24):
            for counts in self.counts:
                rows = counts.reshape(-1, _SYMBOLS)
                large = rows.sum(axis=1) > _MOST
                rows[large] = (rows[large] + 1) >> 1
            self._mix()


def _settled(low: np.ndarray, width: np.ndarray):
    """Lanes whose range got small, again and again, as their top words are shifted out."""
    lanes = np.flatnonzero(width < _LEAST)
    while len(lanes):
        l, w = low[lanes], width[lanes]
        split = ((l ^ (l + w - _U(1))) >> _TOP) > 0
        w = np.where(split, _U(1 << 48) - (l & _BELOW_TOP), w)
        yield lanes, l >> _TOP
        low[lanes], width[lanes] = l << _WORD, w << _WORD
        lanes = lanes[width[lanes] < _LEAST]


def _encode_lanes(ids: np.ndarray) -> list[bytes]:
    """Code the columns of ``ids`` (steps x lanes)."""
    model, lanes = _Model(ids.shape[1]), ids.shape[1]
    low, width = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    owners, words = [], []
    for id_ in ids:
        bits = np.frexp(id_.astype(float))[1]
        model.predict()
        symbols = np.where(model.ids[0] == id_, 0, np.where(model.ids[1] == id_, 1, np.where(
            model.ids[2] == id_, 2, 3 + bits)))
        high, under = model.below(symbols + 1), model.below(symbols)
        unit = width // model.total.astype(_U)
        low += unit * under.astype(_U)
        raw = np.where(symbols > 3, bits - 1, 0)
        width = (unit * (high - under).astype(_U)) >> raw.astype(_U)
        low += width * (id_ & ((1 << raw) - 1)).astype(_U)
        for found, top in _settled(low, width):
            owners.append(found.astype(np.int16 if lanes < 2**15 else np.int64))
            words.append(top.astype("<u2"))
        model.learn(id_, symbols)
    for _ in range(4):
        owners.append(model.lane)
        words.append((low >> _TOP).astype("<u2"))
        low = low << _WORD
    owners, words = np.concatenate(owners, dtype=np.int16 if lanes < 2**15 else np.int64, casting="same_kind"), np.concatenate(words)
    order = np.argsort(owners, kind="stable")
    words, ends = words[order], np.cumsum(np.bincount(owners, minlength=lanes))
    return [words[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]


def _decode_lanes(coded: list[bytes], steps: int) -> np.ndarray:
    model, lanes = _Model(len(coded)), len(coded)
    at = np.cumsum([0] + [len(c) // 2 + 4 for c in coded[:-1]])
    words = np.frombuffer(b"".join(c + bytes(8) for c in coded), "<u2").astype(_U)
    code = np.zeros(lanes, _U)
    for _ in range(4):
        code = (code << _WORD) | words[at]
        at += 1
    low, width = np.zeros(lanes, _U), np.full(lanes, 2**64 - 1, _U)
    ids = np.zeros((steps, lanes), np.int32)
    for step in range(steps):
        model.predict()
        total = model.total.astype(_U)
        unit = width // total
        symbols = model.symbols(np.minimum((code - low) // unit, total - _U(1)).astype(np.int32))
        high, under = model.below(symbols + 1), model.below(symbols)
        low += unit * under.astype(_U)
        raw = np.where(symbols > 3, symbols - 4, 0)
        width = (unit * (high - under).astype(_U)) >> raw.astype(_U)
        rest = np.minimum((code - low) // width, (1 << raw).astype(_U) - _U(1))
        low += width * rest
        id_ = np.where(symbols > 3, (1 << raw) | rest.astype(np.int64), 0)
        for k in range(3):
            id_ = np.where(symbols == k, model.ids[k], id_)
        for found, _ in _settled(low, width):
            code[found] = (code[found] << _WORD) | words[np.minimum(at[found], len(words) - 1)]
            at[found] += 1
        ids[step] = id_
        model.learn(ids[step], symbols)
    return ids


def by_frequency(ids: np.ndarray) -> np.ndarray:
    """Distinct ids, the most frequent first, equally frequent ones in ascending order."""
    counts = np.bincount(ids)
    return np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]


def encode(ids: np.ndarray, common: np.ndarray | None = None) -> list[bytes]:
    """Blocks of BLOCK_IDS ids each, the last one as long as is left.

    ``common`` is the result of :func:`by_frequency`; without it, ids count as
    their own ranks.
    """
    if len(ids) and (ids.min() < 0 or ids.max() >= 1 << ID_BITS):
        raise ValueError(f"ids have to be from 0 to {(1 << ID_BITS) - 1}")
    sums = [zlib.crc32(ids[i:i + BLOCK_IDS].astype("<u4").tobytes()) for i in range(0, len(ids), BLOCK_IDS)]
    if common is not None and len(ids):
        ranks = np.zeros(common.max() + 1, np.int32)
        ranks[common] = np.arange(len(common))
        ids = ranks[ids]
    whole, blocks = len(ids) // BLOCK_IDS * BLOCK_IDS, []
    for at in range(0, whole, LANES * BLOCK_IDS):
        part = ids[at:min(whole, at + LANES * BLOCK_IDS)].reshape(-1, BLOCK_IDS).T
        blocks += _encode_lanes(np.ascontiguousarray(part, np.int32))
    if whole < len(ids):
        blocks += _encode_lanes(ids[whole:, None].astype(np.int32))
    return [crc.to_bytes(4, "little") + block for crc, block in zip(sums, blocks)]


def decode(blocks: list[bytes], n: int, common: np.ndarray | None = None) -> np.ndarray:
    """The ``n`` ids of :func:`encode`'s blocks, given the same ``common``; a damaged block is an error."""
    parts, whole = [], n // BLOCK_IDS
    for at in range(0, whole, LANES):
        parts.append(_decode_lanes([b[4:] for b in blocks[at:min(whole, at + LANES)]], BLOCK_IDS).T.ravel())
    if n % BLOCK_IDS:
        parts.append(_decode_lanes([blocks[whole][4:]], n % BLOCK_IDS).ravel())
    ids = np.concatenate(parts).astype("<u4") if parts else np.zeros(0, "<u4")
    if common is not None and n:
        ids = common.astype("<u4").take(ids, mode="clip")
    for i, block in enumerate(blocks):
        if zlib.crc32(ids[i * BLOCK_IDS:(i + 1) * BLOCK_IDS].tobytes()) != int.from_bytes(block[:4], "little"):
            raise ValueError(f"block {i} is damaged")
    return ids
