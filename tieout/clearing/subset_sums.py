"""The two subset-sum searches that ``match_many_to_many`` runs on a card's distinct amounts and row counts."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd

from tieout.session import runs_in_tasks

RUNS_SCHEMA = "array<struct<share: bigint, first_turn: bigint, per_group: bigint, groups: bigint, pattern: bigint>>"

_FIRST_WIDTH = 1024
_WIDENING_FACTOR = 8
_MAX_QUADRUPLE_ATTEMPTS = 64


@runs_in_tasks
def plan_groups(amounts: pd.Series, copies: pd.Series) -> pd.Series:
    """Plan each card's zero-sum groups as an array of runs matching ``RUNS_SCHEMA``.

    A run assigns rows of one amount, ``per_group`` at a time, to ``groups`` identical groups.
    """
    return pd.Series(list(map(_build_runs, amounts, copies)), dtype=object)


def _build_runs(amounts: np.ndarray, copies: np.ndarray) -> list[dict]:
    cleared = dict(
        zip(
            amounts.tolist(),
            (copies - minimize_open_rows(amounts, copies)).tolist(),
            strict=True,
        )
    )
    offsets, runs = Counter(), []
    for pattern, (members, groups) in enumerate(split_zero_sum_groups(cleared)):
        for amount, per_group in members.items():
            runs.append(
                dict(
                    share=amount,
                    first_turn=offsets[amount],
                    per_group=per_group,
                    groups=groups,
                    pattern=pattern,
                )
            )
            offsets[amount] += per_group * groups
    return runs


def minimize_open_rows(amounts: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Return how many rows of each amount to leave open: the smallest subset that sums to the overall net.

    Uses branch and bound, seeded with the rows that remain after opposite amounts cancel. A narrow beam quickly
    finds a tight bound, then the beam widens until a pass drops no state that could improve the solution.
    Beam width therefore affects only run time, not optimality.
    """
    opposite_counts = dict(zip(-amounts, copies, strict=True))
    best = np.maximum(
        copies - [opposite_counts.get(amount, 0) for amount in amounts], 0
    )
    is_optimal = amounts.min() >= 0 or amounts.max() <= 0
    width = _FIRST_WIDTH
    if amounts @ copies == 0:
        return np.zeros_like(copies)
    while not is_optimal:
        (best, is_optimal), width = (
            _BranchAndBoundPass(amounts, copies).improve(best, width),
            width * _WIDENING_FACTOR,
        )
    return best


class _BranchAndBoundPass:
    """A search pass that branches on whether each chunk of rows stays open, largest absolute amount first.

    Each amount's rows are split into chunks of 1, 2, 4, ..., which can be combined into any count. A state holds
    the residual net still to cover, the minimum row count needed to reach it, and the path of selected chunks.
    """

    def __init__(self, amounts: np.ndarray, copies: np.ndarray):
        chunks = [
            (index, min(1 << bit, copies[index] - (1 << bit) + 1))
            for index in np.argsort(-np.abs(amounts), kind="stable")
            for bit in reversed(range(int(copies[index]).bit_length()))
        ]
        self.owner, self.size = np.array(chunks).T
        self.worth = amounts[self.owner] * self.size
        self.net = amounts @ copies
        self.reach = {
            sign: np.cumsum(np.maximum(sign * self.worth, 0)).astype(float)
            for sign in (1, -1)
        }
        self.rows = {
            sign: np.cumsum(self.size * (sign * self.worth > 0)).astype(float)
            for sign in (1, -1)
        }
        # Each amount's last chunk is a single row, so a solution's final row is found by lookup, not branching.
        last_chunks = np.flatnonzero(np.diff(self.owner, append=-1))
        self.singles = last_chunks[np.argsort(self.worth[last_chunks])]
        self.single_worth = self.worth[self.singles]

    def improve(self, best: np.ndarray, width: int) -> tuple[np.ndarray, bool]:
        """Search with a beam of ``width`` states; return the best solution and whether it is proven optimal."""
        residual, used, paths = np.array([self.net]), np.array([0]), np.array([None])
        upper_bound = best.sum()
        min_dropped_bound = np.inf
        for step in range(len(self.owner)):
            last_chunk = self.singles.take(
                np.searchsorted(self.single_worth, residual), mode="clip"
            )
            solved = np.flatnonzero(
                (self.worth[last_chunk] == residual)
                & (last_chunk >= step)
                & (used + 1 < upper_bound)
            )
            if len(solved):
                state = solved[used[solved].argmin()]
                best = self._rows_per_amount(
                    (last_chunk[state], paths[state]), len(best)
                )
                upper_bound = used[state] + 1

            num_states = len(residual)
            residual = np.concatenate([residual, residual - self.worth[step]])
            used = np.concatenate([used, used + self.size[step]])
            estimate = used + self._rows_needed(step, residual)
            # Row counts are integers, and the lookup above shows that a state skipping this chunk needs at least two more.
            lower_bound = np.maximum(
                np.ceil(estimate - 1e-6),
                used + 1 + (np.arange(2 * num_states) < num_states),
            )
            beam = np.flatnonzero(lower_bound < upper_bound)
            beam = beam[np.lexsort((used[beam], residual[beam]))]
            beam = beam[np.diff(residual[beam], prepend=residual[beam[:1]] - 1) != 0]
            if len(beam) > width:
                beam = beam[np.argsort(estimate[beam], kind="stable")]
                beam, min_dropped_bound = beam[:width], min(
                    min_dropped_bound, lower_bound[beam[width:]].min()
                )
            for state in np.flatnonzero((residual == 0) & (used < upper_bound)):
                best = self._rows_per_amount(
                    (step, paths[state - num_states]), len(best)
                )
                upper_bound = used[state]
            if not len(beam):
                break
            residual, used, paths, selected = (
                residual[beam],
                used[beam],
                paths[beam % num_states],
                beam >= num_states,
            )
            paths[selected] = np.fromiter(
                ((step, parent) for parent in paths[selected]), object
            )
        return best, bool(min_dropped_bound >= upper_bound)

    def _rows_needed(self, step: int, residual: np.ndarray) -> np.ndarray:
        """Return a fractional lower bound on the rows needed after ``step`` to cover each residual."""
        positive_rows, negative_rows = (
            np.interp(
                self.reach[sign][step] + np.abs(residual),
                self.reach[sign],
                self.rows[sign],
                right=np.inf,
            )
            - self.rows[sign][step]
            for sign in (1, -1)
        )
        return np.where(residual > 0, positive_rows, negative_rows)

    def _rows_per_amount(self, path: tuple | None, amounts: int) -> np.ndarray:
        row_counts = np.zeros(amounts, np.int64)
        while path:
            chunk, path = path
            row_counts[self.owner[chunk]] += self.size[chunk]
        return row_counts


def split_zero_sum_groups(copies: dict[int, int]) -> Iterator[tuple[Counter, int]]:
    """Split rows that net to zero into zero-sum groups, yielding each group's amounts and repeat count.

    Pairs are extracted first, then triples that are a row's only option. Every other group starts from the largest
    remaining row. If a bounded search finds no group of three or four, the row closest to the residual is added
    greedily until one or two more rows complete the group.
    """
    pool = _UngroupedRows(copies)
    for amount in pool.largest_first():
        if -amount in pool.copies:
            yield pool.take(Counter({amount, -amount}))
    previous_size = None
    while previous_size != len(pool.amounts):
        previous_size = len(pool.amounts)
        for amount in pool.largest_first():
            if (
                len(
                    candidates := list(
                        islice(pool.completions(Counter([amount]), -amount), 2)
                    )
                )
                == 1
            ):
                yield pool.take(candidates[0])
    for amount in pool.largest_first():
        while amount in pool.copies:
            members = Counter([amount])
            residual = -amount
            group = next(pool.short_groups(amount), None)
            while not group:
                closest = pool.closest(members, residual)
                members = members + Counter([closest])
                residual = residual - closest
                group = next(pool.completions(members, residual), None)
            yield pool.take(group)


class _UngroupedRows:
    """A multiset of the row amounts not yet assigned to a group."""

    def __init__(self, copies: dict[int, int]):
        self.copies = {amount: count for amount, count in copies.items() if count}
        self.amounts = sorted(self.copies)

    def largest_first(self) -> Iterator[int]:
        return (
            amount
            for amount in sorted(self.amounts, key=abs, reverse=True)
            if amount in self.copies
        )

    def completions(self, members: Counter, residual: int) -> Iterator[Counter]:
        """Yield each extension of ``members`` by one or two rows that sum to ``residual``."""
        amounts, copies = self.amounts, self.copies
        if copies.get(residual, 0) > members[residual]:
            yield members + Counter([residual])
        for index in range(
            bisect_left(amounts, residual - amounts[-1]),
            bisect_right(amounts, residual // 2),
        ):
            if residual - amounts[index] in copies:
                pair = Counter([amounts[index], residual - amounts[index]])
                if all(
                    copies[amount] >= members[amount] + count
                    for amount, count in pair.items()
                ):
                    yield members + pair

    def short_groups(self, amount: int) -> Iterator[Counter]:
        """Yield the zero-sum groups of up to three rows that contain ``amount``, then a sample of four-row groups."""
        yield from self.completions(Counter([amount]), -amount)
        for second in self.amounts[:: len(self.amounts) // _MAX_QUADRUPLE_ATTEMPTS + 1]:
            if self.copies[second] > (second == amount):
                yield from self.completions(Counter([amount, second]), -amount - second)

    def closest(self, members: Counter, residual: int) -> int:
        """Return the largest available amount that doesn't overshoot ``residual``, or else the smallest that does."""
        sign = 1 if residual > 0 else -1
        overshoot_index = (
            bisect_right(self.amounts, residual)
            if residual > 0
            else bisect_left(self.amounts, residual) - 1
        )
        for index, step in ((overshoot_index - sign, -sign), (overshoot_index, sign)):
            while (
                0 <= index < len(self.amounts)
                and (amount := self.amounts[index]) * sign > 0
            ):
                if self.copies[amount] > members[amount]:
                    return amount
                index += step
        raise ValueError("The rows don't net to zero.")

    def take(self, members: Counter) -> tuple[Counter, int]:
        """Remove as many copies of this group as possible, returning its members and the number removed."""
        num_groups = min(
            self.copies[amount] // count for amount, count in members.items()
        )
        for amount, count in members.items():
            self.copies[amount] -= count * num_groups
            if not self.copies[amount]:
                del self.copies[amount], self.amounts[bisect_left(self.amounts, amount)]
        return members, num_groups
