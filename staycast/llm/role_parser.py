"""A generalised LR parser (Tomita, 1985) for a conversation's role sequence, with weighted repairs.

The parser explores every action that an LR(0) state allows, and may also delete a turn, shift it under another
role, or insert one. Its stacks form a graph-structured stack, in which a node is a state on top of another node.
Stacks that reach the same top after the same turns have the same continuations, so only the one with the lowest
``(cost, audit)`` is kept. The grammar is left-recursive, which keeps the graph finite and the parse time linear.

The input has one symbol per turn: the role's initial ``s``, ``u`` or ``a``, or ``o`` for any other; in upper case if
the turn is truncated; or ``DOOMED`` if it must be deleted. ``END`` follows the last turn.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_letters
from typing import NamedTuple

GRAMMAR = (
    ("Conversation", ()),
    ("Conversation", ("Dialogue",)),
    ("Dialogue", ("Opening", "Exchange")),
    ("Dialogue", ("Dialogue", "Exchange")),
    ("Opening", ()),
    ("Opening", ("s",)),
    ("Exchange", ("u", "a")),
)
_START_SYMBOL = GRAMMAR[0][0]

ROLES = {"u": "user", "a": "assistant"}
"""The roles that a repair may assign."""

INITIALS = "sua"
OTHER = "o"
DOOMED = "-"
END = "$"

# Node ids are single letters. A ``passage`` is the pair of stack tops before and after a segment of turns.
START, ACCEPTED = ascii_letters[0], "!"
FULL_BOUNDARY_STATES = START + ACCEPTED


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping a turn is free; ``truncated`` is added for each truncated turn not deleted."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self) -> None:
        if self.insert <= 0 or min(self.rerole, self.delete, self.truncated) < 0:
            raise ValueError(
                "an insertion must cost something, and nothing may have a negative cost"
            )


class Path(NamedTuple):
    """A path to a stack top. For each edit, ``audit`` holds its initial and ``trail`` the role it assigns."""

    cost: int
    audit: str
    trail: str


Frontier = dict[str, Path]
"""Maps each active stack top to the best path that reaches it."""

Transitions = dict[str, Frontier]
"""Maps each stack top to the frontier reached from it on a given input."""

_State = tuple[tuple[int, int], ...]


class StackGraph:
    """A graph-structured stack. Each state is a tuple of LR(0) items, stored as (rule index, dot position) pairs."""

    def __init__(self) -> None:
        self._nodes: list[tuple[_State, str | None]] = [
            (_closure(_initial_items(_START_SYMBOL)), None)
        ]

    def shift(self, top: str, role: str) -> list[str]:
        """Return the stack tops after shifting ``role`` on every branch reachable from ``top`` by reductions."""
        return [
            pushed
            for reduced in self._reduce(top)
            if (pushed := self._push(reduced, role))
        ]

    def accepts(self, top: str) -> bool:
        return any(
            head == _START_SYMBOL
            for reduced in self._reduce(top)
            for head, _ in self._handles(reduced)
        )

    def _reduce(self, top: str) -> list[str]:
        branches = [top]
        for branch in branches:
            pushed = (
                self._push(parent, head) for head, parent in self._handles(branch)
            )
            branches += [node for node in pushed if node and node not in branches]
        return branches

    def _handles(self, top: str) -> Iterator[tuple[str, str]]:
        """Yield the head of each rule completed at ``top``, with the node exposed by popping its body."""
        for rule, dot in self._node(top)[0]:
            head, body = GRAMMAR[rule]
            if dot == len(body):
                parent = top
                for _ in body:
                    parent = self._node(parent)[1]
                yield head, parent

    def _push(self, parent: str, symbol: str) -> str | None:
        """Push ``symbol`` onto ``parent`` and return the shared node's id, or None if no item expects the symbol."""
        kernel_items = [
            (rule, dot + 1)
            for rule, dot in self._node(parent)[0]
            if _next_symbol(rule, dot) == symbol
        ]
        if not kernel_items:
            return None
        node = (_closure(kernel_items), parent)
        if node not in self._nodes:
            self._nodes.append(node)
        return ascii_letters[self._nodes.index(node)]

    def _node(self, node_id: str) -> tuple[_State, str | None]:
        return self._nodes[ascii_letters.index(node_id)]


def find_min_cost_repair(symbols: str, passage: str, costs: EditCosts) -> Path:
    """Return the minimum-cost path through ``symbols`` between the two stack tops in ``passage``."""
    actions = _build_action_table(costs)
    entry_top, exit_top = passage
    return _advance_frontier(
        entry_top, map(actions.get, symbols + END * (exit_top == ACCEPTED))
    )[exit_top]


def summarise_segment(symbols: str, costs: EditCosts) -> str:
    """Summarise a segment's transitions as constant-size JSON, sufficient to parse the rest of the conversation."""
    return _serialize_summary(
        [_build_action_table(costs)[symbol] for symbol in symbols]
    )


def combine(summaries: list[str]) -> str:
    """Merge the summaries of consecutive segments into one."""
    return _serialize_summary([json.loads(summary) for summary in summaries])


def tops_between(summaries: list[str], passage: str) -> str:
    """Return the stack tops before, between and after consecutive segments, on the best path for ``passage``."""
    entry_top, exit_top = passage
    return (
        entry_top
        + _advance_frontier(entry_top, map(json.loads, summaries))[exit_top].trail
    )


def _advance_frontier(entry_top: str, steps: Iterable[Transitions]) -> Frontier:
    frontier = {entry_top: Path(0, "", "")}
    for transitions in steps:
        next_frontier: Frontier = {}
        for top, path in frontier.items():
            for next_top, step in transitions[top].items():
                _relax_path(next_frontier, next_top, path, *step)
        frontier = next_frontier
    return frontier


def _relax_path(
    frontier: Frontier, top: str, path: Path, cost: int, audit: str, trail: str
) -> bool:
    """Extend ``path`` to ``top`` and store it if it improves on the best known path. Return whether it was stored."""
    extended = Path(path.cost + cost, path.audit + audit, path.trail + trail)
    is_better = top not in frontier or extended < frontier[top]
    if is_better:
        frontier[top] = extended
    return is_better


def _serialize_summary(steps: list[Transitions]) -> str:
    """Compose the steps into one JSON summary, replacing each audit with a rank letter and each trail with its top.

    An audit ends with the edit of its last turn, so none is a prefix of another, except at the end of a conversation.
    Comparing ranks segment by segment is therefore equivalent to comparing the full audits lexicographically.
    """
    transitions = {
        entry_top: _advance_frontier(entry_top, steps) for entry_top in steps[0]
    }
    audits = sorted(
        {path.audit for frontier in transitions.values() for path in frontier.values()}
    )
    ranks = {audit: chr(ord("A") + rank) for rank, audit in enumerate(audits)}
    ranked = {
        entry_top: {
            top: (path.cost, ranks[path.audit], top) for top, path in frontier.items()
        }
        for entry_top, frontier in transitions.items()
    }
    return json.dumps(ranked)


@lru_cache
def _build_action_table(costs: EditCosts) -> dict[str, Transitions]:
    """Build the best transitions per symbol and stack top: any insertions, followed by one action on the turn."""
    graph, tops = StackGraph(), [START]
    for top in tops:
        tops += sorted(
            {shifted for role in INITIALS for shifted in graph.shift(top, role)}
            - set(tops)
        )
    symbols = (INITIALS + OTHER) + (INITIALS + OTHER).upper() + DOOMED + END
    actions = {symbol: {entry_top: {} for entry_top in tops} for symbol in symbols}
    for entry_top in tops:
        for top, path in _expand_insertions(graph, entry_top, costs).items():
            for symbol in symbols:
                for next_top, *step in _iter_turn_edits(graph, top, symbol, costs):
                    _relax_path(actions[symbol][entry_top], next_top, path, *step)
    return actions


def _expand_insertions(graph: StackGraph, entry_top: str, costs: EditCosts) -> Frontier:
    frontier = {entry_top: Path(0, "", "")}
    pending = [entry_top]
    while pending:
        top = pending.pop()
        for role in ROLES:
            shifted = graph.shift(top, role)
            pending += [
                node
                for node in shifted
                if _relax_path(frontier, node, frontier[top], costs.insert, "I", role)
            ]
    return frontier


def _iter_turn_edits(
    graph: StackGraph, top: str, symbol: str, costs: EditCosts
) -> Iterator[tuple[str, int, str, str]]:
    if symbol == END:
        if graph.accepts(top):
            yield ACCEPTED, 0, "", ""
        return
    yield top, costs.delete, "D", DOOMED
    if symbol != DOOMED:
        penalty = costs.truncated * symbol.isupper()
        for cost, edit, role in (
            (0, "K", symbol.lower()),
            *((costs.rerole, "R", role) for role in ROLES),
        ):
            for shifted in graph.shift(top, role):
                yield shifted, cost + penalty, edit, role


def _closure(items: list[tuple[int, int]]) -> _State:
    for item in items:
        items += [
            new_item
            for new_item in _initial_items(_next_symbol(*item))
            if new_item not in items
        ]
    return tuple(sorted(items))


def _initial_items(symbol: str | None) -> list[tuple[int, int]]:
    return [(rule, 0) for rule, (head, _) in enumerate(GRAMMAR) if head == symbol]


def _next_symbol(rule: int, dot: int) -> str | None:
    body = GRAMMAR[rule][1]
    return body[dot] if dot < len(body) else None
