"""Sparse integer matrices as rows of column numbers (CSR), with a product by rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Products of single entries that are held at a time.
AT_ONCE = 4_000_000


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of these lengths start when they follow each other, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths)])


def stretches(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each `first` on, as many as its length says, one stretch after another."""
    return np.arange(lengths.sum()) + np.repeat(first - starts(lengths)[:-1], lengths)


@dataclass
class Csr:
    """Row i has the entries `values[rows[i]:rows[i + 1]]` in the columns `columns[...]`."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    width: int

    @classmethod
    def of(cls, row: np.ndarray, column: np.ndarray, value: np.ndarray, height: int, width: int
           ) -> Csr:
        """A matrix from entries in any order; those of one place are added up."""
        place = row * width + column
        if len(place) and not (np.diff(place) > 0).all():
            order = np.argsort(place, kind="stable")
            place = place[order]
            first = np.flatnonzero(np.diff(place, prepend=-1))
            place, value = place[first], np.add.reduceat(value[order], first)
        row, column = np.divmod(place, max(width, 1))
        return cls(starts(np.bincount(row, minlength=height)), column, value, width)

    @property
    def height(self) -> int:
        return len(self.rows) - 1

    def row_of_entries(self) -> np.ndarray:
        return np.repeat(np.arange(self.height), np.diff(self.rows))

    def transposed(self) -> Csr:
        return Csr.of(self.columns, self.row_of_entries(), self.values, self.width, self.height)

    def __matmul__(self, other: Csr) -> Csr:
        """Gustavson's product: row i adds up the rows of `other` that its entries name.

        Rows are taken together as long as their products fit into memory.
        """
        lengths = np.diff(other.rows)[self.columns]
        row = self.row_of_entries()
        work = starts(lengths)[self.rows]
        parts, first = [], 0
        while first < self.height:
            last = max(first + 1, int(np.searchsorted(work, work[first] + AT_ONCE, "right")) - 1)
            mine = slice(self.rows[first], self.rows[last])
            entry = stretches(other.rows[self.columns[mine]], lengths[mine])
            parts.append(Csr.of(
                np.repeat(row[mine] - first, lengths[mine]), other.columns[entry],
                np.repeat(self.values[mine], lengths[mine]) * other.values[entry],
                last - first, other.width))
            first = last
        if not parts:
            none = np.empty(0, np.int64)
            return Csr(np.zeros(1, np.int64), none, none, other.width)
        return Csr(starts(np.concatenate([np.diff(part.rows) for part in parts])),
                   *(np.concatenate([getattr(part, name) for part in parts])
                     for name in ("columns", "values")), other.width)
