"""Vectorized CRC-32C for batches of messages.

Because a CRC is linear, messages can be split into blocks that are all processed at once. Each
block's remainder is then advanced by the number of blocks that follow it in its message.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np

# The Castagnoli polynomial in reflected form, and the constant that masks a stored checksum.
POLYNOMIAL = 0x82F63B78
MASK_DELTA = 0xA282EAD8
BLOCK_BYTES = 128


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C checksum of each message."""
    prefix = _init_prefix()
    block_counts = np.array(
        [-(-(len(prefix) + len(message)) // BLOCK_BYTES) for message in messages], int
    )
    padded = b"".join(
        (prefix + message).rjust(num_blocks * BLOCK_BYTES, b"\0")
        for message, num_blocks in zip(messages, block_counts.tolist())
    )
    table = _two_byte_table()
    states = np.zeros(block_counts.sum(), np.uint32)
    for column in np.frombuffer(padded, "<u2").reshape(-1, BLOCK_BYTES // 2).T:
        states = table.take(states.astype(np.uint16) ^ column) ^ (states >> 16)

    ends = np.cumsum(block_counts)
    blocks_after = np.repeat(ends, block_counts) - 1 - np.arange(len(states))
    for power in range(int(blocks_after.max(initial=0)).bit_length()):
        to_advance = np.flatnonzero((blocks_after >> power) & 1)
        states[to_advance] = _apply_skip_table(_skip_table(power), states[to_advance])
    return ~np.bitwise_xor.reduceat(states, ends - block_counts)


def masked_crc32c(messages: Sequence[bytes]) -> list[int]:
    """Return masked (rotated and offset) CRCs, which stay reliable for data with embedded CRCs."""
    crc = crc32c(messages)
    return (((crc >> 15) | (crc << 17)) + np.uint32(MASK_DELTA)).tolist()


def _advance_zero_bits(states: np.ndarray, num_bits: int) -> np.ndarray:
    for _ in range(num_bits):
        states = (states >> 1) ^ ((states & 1) * np.uint32(POLYNOMIAL))
    return states


@cache
def _init_prefix() -> bytes:
    """Return the four bytes that take a zeroed register to the standard all-ones initial value."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = ((state ^ POLYNOMIAL) << 1) | 1 if state >> 31 else state << 1
    return state.to_bytes(4, "little")


@cache
def _two_byte_table() -> np.ndarray:
    return _advance_zero_bits(np.arange(2**16, dtype=np.uint32), 16)


@cache
def _skip_table(power: int) -> np.ndarray:
    """Build the per-byte lookup table that advances the register by ``2 ** power`` zero blocks."""
    if power:
        return _apply_skip_table(_skip_table(power - 1), _skip_table(power - 1))
    single_bytes = np.arange(256, dtype=np.uint32) << np.array(
        [[0], [8], [16], [24]], np.uint32
    )
    return _advance_zero_bits(single_bytes, 8 * BLOCK_BYTES)


def _apply_skip_table(table: np.ndarray, states: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        [table[i][(states >> (8 * i)) & 0xFF] for i in range(4)]
    )
