"""Pure-Python reference implementation of conversation repair."""

import hashlib
import re
from itertools import pairwise

from tests.llm.corpus import WORD_PATTERN

ROLE_NAMES = {"u": "user", "a": "assistant"}


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        if not WORD_PATTERN.search(text):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(
                None if WORD_PATTERN.findall(text)[-1][-1] in ".!?" else "truncated"
            )
        seen.add((role, text))
    return faults


def find_min_cost_edits(
    rows: list[tuple], faults: list[str | None]
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, audit string and output lines of the minimum-cost alignment with any valid role sequence."""
    candidates = []
    for target_roles in ("ua" * (len(rows) + 1), "s" + "ua" * (len(rows) + 1)):
        dp = {(len(rows), len(target_roles) + 1): None}
        for i in range(len(rows), -1, -1):
            for j in range(len(target_roles), -1, -1):
                target_role, edits = target_roles[j : j + 1], []
                if target_role in ROLE_NAMES:
                    edits.append((2, "I", (f"{ROLE_NAMES[target_role]}:",), (i, j + 1)))
                if i < len(rows):
                    (_, role, text), penalty = rows[i], faults[i] == "truncated"
                    edits.append((3, "D", (), (i + 1, j)))
                    if (
                        faults[i] in (None, "truncated")
                        and target_role
                        and role[:1] == target_role
                    ):
                        edits.append(
                            (penalty, "K", (f"{role}:{text}",), (i + 1, j + 1))
                        )
                    if faults[i] in (None, "truncated") and target_role in ROLE_NAMES:
                        edits.append(
                            (
                                2 + penalty,
                                "R",
                                (f"{ROLE_NAMES[target_role]}:{text}",),
                                (i + 1, j + 1),
                            )
                        )
                paths = [
                    tuple(map(lambda a, b: a + b, edit, dp[next_cell]))
                    for *edit, next_cell in edits
                    if dp[next_cell]
                ]
                if i == len(rows) and re.fullmatch("(s?(ua)+)?", target_roles[:j]):
                    paths.append((0, "", ()))
                dp[i, j] = min(paths, default=None)
        candidates.append(dp[0, 0])
    return min(filter(None, candidates))


def build_expected_report(rows: list[tuple]) -> tuple:
    """Return a conversation's gap count, three fault counts, invalid transition count, cost, audit and digest."""
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    faults = find_faults(rows)
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    cost, audit, lines = find_min_cost_edits(rows, faults)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(faults.count, ("blank", "duplicate", "truncated")),
        sum(
            prev_row[1][:1] + row[1][:1] not in ("su", "ua", "au")
            for prev_row, row in pairwise(rows)
        ),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )
