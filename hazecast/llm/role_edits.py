"""Find the minimum-cost edits that make the roles in a block of turns match ``(system? (user assistant)+)?``.

A block is a string with one symbol per turn: ``s``, ``u`` or ``a`` for system, user or assistant and ``o`` for any
other role, uppercased if the turn is truncated; or ``UNUSABLE``. A conversation's last block ends with ``END``. A cost
vector holds, for each state, the minimum remaining cost from a given position to the end.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from hazecast.operators.tasks import register_module_by_value

UNUSABLE, END = "x", "$"
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# Transition tables indexed by state: the next state for the expected role, and for each symbol that can be kept as is.
_EXPECTED_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_KEEP_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_PREVIOUS_ROLE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class EditCosts:
    """Edit costs, which must be positive. Keeping a turn is free; ``truncated`` is added per retained truncated turn."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def crossing(self, block: str) -> list[tuple[float, ...]]:
        """Return the block's matrix of minimum costs from each entry state to each exit state."""
        terminal_vectors = (
            [0 if state == target else math.inf for state in STATES]
            for target in STATES
        )
        return list(
            zip(
                *(
                    self._vectors(block, terminal_costs)[0]
                    for terminal_costs in terminal_vectors
                )
            )
        )

    def exits(self, block: str, checkpoint: Sequence[float]) -> list[int]:
        """Return the exit state that :meth:`walk` reaches from each entry state."""
        return [self.walk(block, checkpoint, state)[-1]["state"] for state in STATES]

    def walk(self, block: str, checkpoint: Sequence[float], state: int) -> list[dict]:
        """Trace the optimal edits starting from ``state``, given the cost vector at the end of the block.

        Cost vectors within the block are recomputed from ``checkpoint``. Each step takes an edit that lies on a
        minimum-cost path, breaking ties alphabetically by edit code.
        """
        vectors, offset, edits = self._vectors(block, checkpoint), 0, []
        while offset < len(block):
            edit, cost, state = min(
                (edit, cost, next_state)
                for edit, cost, next_state in (
                    ("I", self.insert, _EXPECTED_NEXT_STATE[state]),
                    *self._consuming(block[offset], state),
                )
                if cost + vectors[offset + (edit != "I")][next_state]
                == vectors[offset][state]
            )
            new_role = _PREVIOUS_ROLE[state] if edit in "IR" else None
            edits.append(
                {
                    "offset": offset,
                    "edit": edit,
                    "cost": cost,
                    "state": state,
                    "new_role": new_role,
                }
            )
            offset += edit != "I"
        return edits

    def _vectors(
        self, block: str, terminal_costs: Sequence[float]
    ) -> list[Sequence[float]]:
        """Return the cost vector before each symbol, followed by ``terminal_costs``.

        At most two consecutive insertions are considered, since a third would form a cycle.
        """
        vectors = [terminal_costs]
        for symbol in reversed(block):
            consume_costs = [
                min(
                    (
                        cost + vectors[-1][next_state]
                        for _, cost, next_state in self._consuming(symbol, state)
                    ),
                    default=math.inf,
                )
                for state in STATES
            ]
            insert_costs = (
                self.insert
                + min(
                    consume_costs[target],
                    self.insert + consume_costs[_EXPECTED_NEXT_STATE[target]],
                )
                for target in _EXPECTED_NEXT_STATE
            )
            vectors.append(list(map(min, consume_costs, insert_costs)))
        return vectors[::-1]

    def _consuming(self, symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield (edit, cost, next state) for each edit that consumes ``symbol`` in ``state``."""
        if symbol == END:
            if state in (START, AFTER_ASSISTANT):
                yield END, 0, state
            return
        yield "D", self.delete, state
        if symbol != UNUSABLE:
            penalty = self.truncated * symbol.isupper()
            yield "R", self.rerole + penalty, _EXPECTED_NEXT_STATE[state]
            if symbol.lower() in _KEEP_TRANSITIONS[state]:
                yield "K", penalty, _KEEP_TRANSITIONS[state][symbol.lower()]


register_module_by_value(__name__)
