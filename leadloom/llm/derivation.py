"""Minimum-cost repair of a sequence of turns, using Knuth's (1977) lightest-derivation algorithm.

A well-formed conversation is either empty, or an optional system turn followed by alternating user
and assistant turns, ending with the assistant. An *item* is a sequence of edits that takes a span
of rows from one state of this automaton to another. Single-row edits are the axioms. A *deduction*
combines the items of two adjacent spans that share a boundary state. Spans are merged as a balanced
binary tree, so the hypergraph size is linear in the number of rows.

An item's weight is ``(cost, audit)``, where the audit has one letter per edit. Audits compare as if
left-padded with one blank per row before the span, so a deduction never weighs less than either
premise, and lowering a premise's weight never raises the result's. Because these are superior
functions, the first weight popped from the agenda (a priority queue) for an item is final.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from leadloom.errors import InputError

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"

# Automaton states: before any turn, after a turn of each role, and after the end marker.
OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)

# A row is encoded as its role's initial, uppercased if truncated. These special symbols mark an
# unrecognized role, a row that must be deleted, and the end of the conversation.
OTHER_ROLE, MUST_GO, END = "x", "-", "$"

_NEXT_STATE = {
    (OPENING, "s"): AFTER_SYSTEM,
    (OPENING, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_TURNS_TO_COMPLETE = {OPENING: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit. Keeping a row is free, but retaining a truncated row adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise InputError(
                "no cost may be negative, and that of an insertion must be positive"
            )


class Repair(NamedTuple):
    """A sequence of edits that takes a span from state ``entry`` to state ``exit``."""

    cost: int
    audit: str
    entry: int
    exit: int


def find_min_cost_repairs(leaves: Sequence[Sequence[Repair]]) -> Iterator[Repair]:
    """Yield the goal items spanning all ``leaves`` as they are finalized, lowest weight first.

    Each leaf lists the axioms of one span. There is one goal per pair of entry and exit states.
    """
    root_height = (len(leaves) - 1).bit_length()
    # Each heap entry holds the item's weight (with the audit's left padding as a negative count),
    # followed by the height of its span in the tree and its entry and exit states.
    agenda = [
        (cost, -start, audit, 0, entry, exit)
        for start, axioms in enumerate(leaves)
        for cost, audit, entry, exit in axioms
    ]
    heapq.heapify(agenda)
    finalized = defaultdict(dict)
    while agenda:
        cost, neg_start, audit, height, entry, exit = heapq.heappop(agenda)
        start = -neg_start
        if (entry, exit) in finalized[start, height]:
            continue
        item = finalized[start, height][entry, exit] = Repair(cost, audit, entry, exit)
        sibling_start = start ^ (1 << height)
        if height == root_height:
            yield item
        elif sibling_start >= len(leaves):
            heapq.heappush(agenda, (cost, neg_start, audit, height + 1, entry, exit))
        for sibling in finalized[sibling_start, height].values():
            left, right = (item, sibling) if start < sibling_start else (sibling, item)
            if left.exit == right.entry:
                weight = (
                    left.cost + right.cost,
                    -min(start, sibling_start),
                    left.audit + right.audit,
                )
                heapq.heappush(agenda, (*weight, height + 1, left.entry, right.exit))


def find_shape_repairs(
    shape: str, costs: EditCosts, entry: int | None = None
) -> Iterator[Repair]:
    """Run :func:`find_min_cost_repairs` on ``shape``, which has one symbol per row.

    Repairs start from ``entry`` if it is given, and from any state otherwise.
    """
    axioms = {symbol: _build_axioms(symbol, costs) for symbol in set(shape)}
    leaves = [axioms[symbol] for symbol in shape]
    if entry is not None:
        leaves[0] = [axiom for axiom in leaves[0] if axiom.entry == entry]
    return find_min_cost_repairs(leaves)


def iter_repaired_turns(
    shape: str, repair: Repair
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each repaired turn's row index (None if inserted) and new role (None if unchanged)."""
    state = repair.entry
    row_indices = iter(range(len(shape)))
    for edit in repair.audit:
        row_index = None if edit == INSERT else next(row_indices)
        if edit != DELETE:
            role = None if edit == KEEP else _expected_role(state)
            state = _NEXT_STATE[state, (role or shape[row_index].lower())[0]]
            yield row_index, role


def _build_axioms(symbol: str, costs: EditCosts) -> tuple[Repair, ...]:
    """Return the possible repairs for one row or the end marker, including preceding insertions."""
    if symbol == END:
        missing_turns = _TURNS_TO_COMPLETE.items()
        return tuple(
            Repair(n * costs.insert, n * INSERT, state, CLOSED)
            for state, n in missing_turns
        )
    axioms = [
        Repair(costs.delete, DELETE, state, state) for state in _TURNS_TO_COMPLETE
    ]
    if symbol == MUST_GO:
        return tuple(axioms)
    # Two consecutive insertions help only at the end. An insertion before a deletion is never
    # needed, because the audit sorts earlier with the deletion first.
    for entry in _TURNS_TO_COMPLETE:
        for cost, audit, state in (
            (0, "", entry),
            (costs.insert, INSERT, _state_after_expected_turn(entry)),
        ):
            cost += costs.truncated * symbol.isupper()
            if (state, symbol.lower()) in _NEXT_STATE:
                axioms.append(
                    Repair(
                        cost, audit + KEEP, entry, _NEXT_STATE[state, symbol.lower()]
                    )
                )
            if _expected_role(state)[0] != symbol.lower():
                cost += costs.rerole
                axioms.append(
                    Repair(
                        cost, audit + REROLE, entry, _state_after_expected_turn(state)
                    )
                )
    return tuple(axioms)


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _state_after_expected_turn(state: int) -> int:
    return _NEXT_STATE[state, _expected_role(state)[0]]
