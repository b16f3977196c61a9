"""Minimum-cost edits that make roles alternate: an optional system turn, then pairs of user and assistant turns.

The dynamic programme scans a conversation backwards. Its state is the cost-to-go from each of the grammar's four
states. Only the differences between those costs matter and they are bounded, so there are few DP states and each
transition is a table lookup. The traceback runs from the first row to the last, so breaking cost ties alphabetically
at each step gives the lexicographically smallest edit sequence overall.
"""

from collections.abc import Iterable

# In alphabetical order, which breaks ties.
EDITS = ("Delete", "Insert", "Keep", "Rerole")
DELETE, INSERT, KEEP, REROLE = range(4)
EDIT_COSTS = (4, 3, 0, 3)
TRUNCATION_COST = 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = PLACES = range(4)
# Per grammar state: the role given to an inserted or reroled row, and the rows missing if the conversation ends there.
EXPECTED_ROLES = ("user", "user", "assistant", "user")
MISSING_AT_END = (0, 2, 1, 0)

# Each row is encoded as a single kind: FORCED_DELETE, or twice the 1-based index of its role's initial in
# ROLE_INITIALS (0 for any other role), plus 1 if the row is truncated.
ROLE_INITIALS = "sua"
FORCED_DELETE = 8

_STATE_AFTER_EXPECTED_ROLE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)


class TurnGrammar:
    """Precomputed DP transition table. State 0 represents the end of a conversation."""

    def __init__(self) -> None:
        states = [tuple(EDIT_COSTS[INSERT] * missing for missing in MISSING_AT_END)]
        self._steps: list[list[tuple[int, int]]] = []
        for next_costs in states:
            transitions = [
                _compute_transition(next_costs, kind)
                for kind in range(FORCED_DELETE + 1)
            ]
            states += sorted({costs for costs, _ in transitions} - set(states))
            self._steps.append(
                [(states.index(costs), pointers) for costs, pointers in transitions]
            )

    def point(
        self, kinds: Iterable[int], is_last_flags: Iterable[bool], state: int
    ) -> tuple[bytearray, int]:
        """Return one byte of traceback pointers per row, and the DP state to resume from. Rows come latest first."""
        pointers = bytearray()
        for kind, is_last in zip(kinds, is_last_flags, strict=True):
            state, packed = self._steps[0 if is_last else state][kind]
            pointers.append(packed)
        return pointers, state


def follow(
    rows: Iterable[tuple[int, int, bool]], state: int
) -> tuple[list[tuple[int, int, int]], int]:
    """Run the traceback and return each repair step as (row index, edit, grammar state), plus the state to resume from.

    Rows come earliest first, each as its kind, its pointers and whether it is the last of its conversation.
    """
    steps = []
    for row_index, (kind, packed, is_last) in enumerate(rows):
        while (edit := packed >> 2 * state & 3) == INSERT:
            steps.append((row_index, INSERT, state))
            state = _STATE_AFTER_EXPECTED_ROLE[state]
        steps.append((row_index, edit, state))
        if edit != DELETE:
            state = kind // 2 if edit == KEEP else _STATE_AFTER_EXPECTED_ROLE[state]
        if is_last:
            for _ in range(MISSING_AT_END[state]):
                steps.append((row_index, INSERT, state))
                state = _STATE_AFTER_EXPECTED_ROLE[state]
            state = START
    return steps, state


def _compute_transition(
    next_costs: tuple[int, ...], kind: int
) -> tuple[tuple[int, ...], int]:
    """Return the costs before a row, normalised to a minimum of 0, and each state's best edit packed into two bits."""
    best = [(EDIT_COSTS[DELETE] + next_costs[state], DELETE) for state in PLACES]
    if kind != FORCED_DELETE:
        role_state, is_truncated = divmod(kind, 2)
        for state, expected in enumerate(_STATE_AFTER_EXPECTED_ROLE):
            can_keep = role_state == expected or (role_state, state) == (
                AFTER_SYSTEM,
                START,
            )
            for edit, target in [(REROLE, expected), (KEEP, role_state)][
                : 1 + can_keep
            ]:
                cost = (
                    EDIT_COSTS[edit]
                    + TRUNCATION_COST * is_truncated
                    + next_costs[target]
                )
                best[state] = min(best[state], (cost, edit))
    for _ in range(max(MISSING_AT_END)):
        best = [
            min(current, (EDIT_COSTS[INSERT] + best[expected][0], INSERT))
            for current, expected in zip(best, _STATE_AFTER_EXPECTED_ROLE)
        ]
    min_cost = min(cost for cost, _ in best)
    return tuple(cost - min_cost for cost, _ in best), sum(
        edit << 2 * state for state, (_, edit) in enumerate(best)
    )
