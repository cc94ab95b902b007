"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for many short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). After iteration t, the rows are the sorted
suffixes of at most t symbols. Each row stores the symbol preceding its suffix and its LCP length with the previous
row. An iteration inserts one row per string, reading the previous iteration's file sequentially and writing the
next one. Both are anonymous temporary files that are deleted when the task ends, so a retry simply creates new ones.
"""

import io
import tempfile
from collections.abc import Sequence
from typing import BinaryIO

import numpy as np

END_MARKER = 0


def build_bwt(
    strings: Sequence[bytes], temp_dir: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Build the BWT and LCP array of UTF-8 strings, using files in `temp_dir` if given and memory otherwise.

    A symbol is a byte value plus one, which cannot overflow for UTF-8. Each string has its own end marker, so equal
    suffixes sort by string index and no common prefix crosses a string boundary.
    """
    columns = _build_symbol_matrix(strings)
    string_ids = rows = np.arange(len(strings))
    size = len(strings)
    with _open_temp_file(temp_dir) as current_file, _open_temp_file(
        temp_dir
    ) as next_file:
        _write(current_file, columns[0], np.zeros(size + 1, np.uint16))
        for column in columns[1:]:
            symbols, lcp = _read(current_file, size)
            is_active = symbols[rows] != END_MARKER
            order, rows, prev_lcp, next_lcp = _extend_suffixes(
                symbols, lcp, rows[is_active], len(strings)
            )
            string_ids = string_ids[is_active][order]
            size += len(rows)
            is_existing = np.ones(size + 1, bool)
            is_existing[rows] = False
            new_symbols, new_lcp = np.empty(size, np.uint8), np.empty(
                size + 1, np.uint16
            )
            new_symbols[is_existing[:-1]], new_lcp[is_existing] = symbols, lcp
            new_symbols[rows], new_lcp[rows + 1], new_lcp[rows] = (
                column[string_ids],
                next_lcp,
                prev_lcp,
            )
            _write(next_file, new_symbols, new_lcp)
            current_file, next_file = next_file, current_file
        symbols, lcp = _read(current_file, size)
    return symbols, lcp[:-1]


def find_repeat_starts(
    strings: Sequence[bytes], length: int, temp_dir: str | None
) -> np.ndarray:
    """Return a (string, offset) mask of where the next `length` bytes also occur elsewhere in the collection."""
    symbols, lcp = build_bwt(strings, temp_dir)
    is_repeated = lcp >= length
    is_repeated[:-1] |= lcp[1:] >= length
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(len(symbols))
    starts = np.fromiter(map(len, strings), np.int64)
    repeat_mask = np.zeros((len(strings), starts.max() + 1), bool)
    string_ids = rows = np.arange(len(strings))
    # Walking the LF mapping from each string's end marker to its start recovers the suffix array without storing it.
    while len(string_ids):
        repeat_mask[string_ids, starts] = is_repeated[rows]
        is_active = starts > 0
        string_ids = string_ids[is_active]
        starts = starts[is_active] - 1
        rows = lf_mapping[rows[is_active]]
    return repeat_mask


def _build_symbol_matrix(strings: Sequence[bytes]) -> np.ndarray:
    """Build a matrix whose row t holds each string's symbol at offset t from its end, padded with `END_MARKER`."""
    matrix = np.full((len(strings), max(map(len, strings)) + 1), END_MARKER, np.uint8)
    for row, string in zip(matrix, strings):
        row[: len(string)] = np.minimum(np.frombuffer(string, np.uint8)[::-1], 254) + 1
    return np.ascontiguousarray(matrix.T)


def _extend_suffixes(
    symbols: np.ndarray, lcp: np.ndarray, rows: np.ndarray, num_strings: int
) -> tuple[np.ndarray, ...]:
    """Prepend each row's symbol to its suffix. `rows` must be in ascending order.

    Returns the sort order of the extended suffixes, their new rows, and their LCP lengths with the previous and next
    rows. Those neighbours come from the nearest rows with the same symbol, and each LCP length is one more than the
    minimum LCP over the range between the two rows.
    """
    rows_by_symbol = np.argsort(symbols, kind="stable")
    is_extended = np.zeros(len(symbols), bool)
    is_extended[rows] = True
    order = np.argsort(symbols[rows], kind="stable")
    ranks = np.empty_like(rows)
    ranks[order] = np.flatnonzero(is_extended.take(rows_by_symbol, mode="clip"))
    prev_rows, next_rows = rows_by_symbol.take(
        ranks - 1, mode="clip"
    ), rows_by_symbol.take(ranks + 1, mode="clip")
    prev_rows, next_rows = (
        np.where(symbols[neighbours] == symbols[rows], neighbours, rows)
        for neighbours in (prev_rows, next_rows)
    )
    min_lcp = np.minimum.reduceat(
        lcp, np.column_stack([prev_rows, rows, next_rows]).ravel() + 1
    )
    prev_lcp = np.where(prev_rows < rows, min_lcp[0::3] + 1, 0)
    next_lcp = np.where(next_rows > rows, min_lcp[1::3] + 1, 0)
    num_finished = num_strings - len(rows)
    return (
        order,
        ranks[order] - num_finished + num_strings,
        prev_lcp[order],
        next_lcp[order],
    )


def _open_temp_file(temp_dir: str | None) -> BinaryIO:
    return tempfile.TemporaryFile(dir=temp_dir) if temp_dir else io.BytesIO()


def _write(file: BinaryIO, symbols: np.ndarray, lcp: np.ndarray) -> None:
    file.seek(0)
    file.write(symbols)
    file.write(lcp)


def _read(file: BinaryIO, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Read the symbols and the LCP array, which ends with a sentinel 0 for the row after the last."""
    file.seek(0)
    return np.frombuffer(file.read(size), np.uint8), np.frombuffer(
        file.read(2 * (size + 1)), np.uint16
    )
