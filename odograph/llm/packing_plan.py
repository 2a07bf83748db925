"""Plan sequence packing from a length histogram using non-negative least squares.

Follows Krell et al. (2021). The cost depends on the sequence length, not on the number of chunks.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Slot(NamedTuple):
    """Placement of ``pieces`` chunks of one ``length``, starting at rank ``first_rank``.

    The chunks fill consecutive sequences from ``first_sequence``, with ``per_sequence`` in each,
    starting at ``first_offset``. Tokens beyond the sequence length overflow into later sequences.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int

    @property
    def end_offset(self) -> int:
        """End offset of this slot's last chunk in each sequence."""
        return self.first_offset + self.per_sequence * self.length


def count_sequences(slots: list[Slot], seq_len: int) -> int:
    """Return the number of sequences a plan uses."""
    ends = (
        slot.first_sequence
        + slot.pieces // slot.per_sequence
        + (slot.end_offset - 1) // seq_len
        for slot in slots
    )
    return max(ends, default=0)


def plan_sequences(
    histogram: dict[int, int],
    seq_len: int,
    bins: int = 128,
    depth: int = 3,
    cut: bool = False,
) -> list[Slot]:
    """Assign every chunk to a slot, given the chunk count for each length up to ``seq_len``.

    Lengths are rounded up into at most ``bins`` bins. Least squares decides how often to repeat
    each combination of up to ``depth`` bins that fills a sequence. After rounding, the remaining
    chunks are packed best-fit decreasing at their true lengths. Those that fit no gap open new
    sequences or, with ``cut``, are concatenated and split across new sequences.
    """
    bins = min(bins, seq_len)
    lengths_by_bin = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        lengths_by_bin[-(-length * bins // seq_len)].append(length)
    counts = np.array(
        [sum(histogram[n] for n in lengths_by_bin[size]) for size in range(bins + 1)]
    )
    combinations = list(integer_partitions(bins, depth, bins))
    bin_usage = np.stack(
        [np.bincount(sizes, minlength=bins + 1) for sizes in combinations], axis=1
    )
    # Weight residuals by token count, so a missing long chunk costs more than a missing short one.
    weights = np.arange(bins + 1.0)
    repeats = np.rint(
        non_negative_least_squares(bin_usage * weights[:, None], counts * weights)
    )

    plan = _Plan(histogram, seq_len)
    for i in np.flatnonzero(repeats):
        plan.repeat([lengths_by_bin[size] for size in combinations[i]], int(repeats[i]))
    for length in sorted(histogram, reverse=True):
        plan.fit_remaining(length, may_open=not cut)
    plan.run_on()
    return plan.slots


def integer_partitions(
    total: int, max_parts: int, max_value: int
) -> Iterator[tuple[int, ...]]:
    """Yield partitions of ``total`` into up to ``max_parts`` non-increasing parts <= ``max_value``."""
    if total == 0:
        yield ()
        return
    for first in range(min(total, max_value), (total - 1) // max_parts, -1):
        for rest in integer_partitions(total - first, max_parts - 1, first):
            yield first, *rest


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||`` (Lawson and Hanson, 1974)."""
    solution = np.zeros(matrix.shape[1])
    active = np.zeros(0, int)
    norms = np.maximum(np.linalg.norm(matrix, axis=0), 1e-300)
    for _ in range(5 * len(target)):
        gains = (target - matrix[:, active] @ solution[active]) @ matrix / norms
        gains[active] = 0
        if gains.max() <= 1e-6 * np.linalg.norm(target):
            break
        active = np.append(active, gains.argmax())
        while True:
            columns = matrix[:, active]
            current = solution[active]
            unconstrained = np.linalg.solve(columns.T @ columns, target @ columns)
            negative = np.flatnonzero(unconstrained < 0)
            if not len(negative):
                solution[active] = unconstrained
                break
            # Step towards the unconstrained solution until a coefficient hits 0, then deactivate it.
            step_sizes = current[negative] / (current - unconstrained)[negative]
            solution[active] = np.maximum(
                current + step_sizes.min() * (unconstrained - current), 0
            )
            solution[active[negative[step_sizes.argmin()]]] = 0
            active = active[solution[active] > 0]
    return solution


class _Plan:
    """Packing plan builder. Consecutive sequences with the same gap form a run: (start, count)."""

    def __init__(self, histogram: dict[int, int], seq_len: int) -> None:
        self.slots: list[Slot] = []
        self._window, self._opened = seq_len, 0
        self._histogram = histogram
        self._left = dict(histogram)
        self._runs_by_gap: dict[int, list[tuple[int, int]]] = defaultdict(list)

    def repeat(self, combination: list[list[int]], repeats: int) -> None:
        """Open up to ``repeats`` sequences, each with one remaining chunk per list of lengths."""
        for lengths in combination:
            repeats = min(
                repeats,
                sum(self._left[n] for n in lengths) // combination.count(lengths),
            )
        runs = [(self._opened, repeats, self._window)]
        for lengths in combination:
            pending_runs, runs = runs, []
            for start, count, gap in pending_runs:
                for length in lengths:
                    if n_used := min(count, self._left[length]):
                        self._place(length, start, n_used, 1, gap)
                        runs.append((start, n_used, gap - length))
                        start, count = start + n_used, count - n_used
        for start, count, gap in runs:
            self._runs_by_gap[gap].append((start, count))
        self._opened += repeats

    def fit_remaining(self, length: int, may_open: bool) -> None:
        """Pack remaining chunks of ``length`` by best fit, adding new sequences if ``may_open``."""
        for gap in range(length, self._window + 1 if may_open else self._window):
            runs = self._runs_by_gap[gap]
            while (remaining := self._left[length]) and (runs or gap == self._window):
                per_sequence = min(gap // length, remaining)
                start, count = (
                    runs.pop() if runs else (self._opened, remaining // per_sequence)
                )
                n_used = min(count, remaining // per_sequence)
                self._place(length, start, n_used, per_sequence, gap)
                self._opened = max(self._opened, start + n_used)
                self._runs_by_gap[gap - per_sequence * length].append((start, n_used))
                if n_used < count:
                    runs.append((start + n_used, count - n_used))
            if not remaining:
                return

    def run_on(self) -> None:
        """Concatenate all remaining chunks, starting in a new sequence."""
        gap = self._window
        for length in sorted(self._left, reverse=True):
            if remaining := self._left[length]:
                self._place(length, self._opened, 1, remaining, gap)
                gap -= remaining * length

    def _place(
        self, length: int, start: int, count: int, per_sequence: int, gap: int
    ) -> None:
        rank = self._histogram[length] - self._left[length]
        self.slots.append(
            Slot(
                length,
                rank,
                count * per_sequence,
                start,
                per_sequence,
                self._window - gap,
            )
        )
        self._left[length] -= count * per_sequence
