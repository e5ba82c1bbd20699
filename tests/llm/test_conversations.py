"""Test conversation repair against a reference alignment over all valid role sequences. All chat turns are synthetic."""

import random
from collections import defaultdict
from itertools import product

import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F

from staycast.llm import role_parser
from staycast.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from staycast.llm.role_parser import FULL_BOUNDARY_STATES, EditCosts
from staycast.sources.figures import create_dataframe
from tests.compare import to_sorted_tuples
from tests.llm import repairs
from tests.llm.corpus import EDGE_CASE_TEXTS, prose
from tests.test_query_plans import get_query_plan


def turns(spark, rows):
    return create_dataframe(
        spark, rows, "conv_id long, turn long, role string, text string"
    )


def test_short_sequences_get_min_cost_repair_with_ties_broken_by_audit():
    for symbols in (
        "".join(sequence)
        for length in range(5)
        for sequence in product("suaoSUA-", repeat=length)
    ):
        rows = [(turn, symbol.lower(), "") for turn, symbol in enumerate(symbols)]
        faults = [
            "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
            for symbol in symbols
        ]
        assert (
            role_parser.find_min_cost_repair(
                symbols, FULL_BOUNDARY_STATES, EditCosts()
            )[:2]
            == repairs.find_min_cost_edits(rows, faults)[:2]
        )


@given(
    strategies.lists(
        strategies.text("suaoSUAO-", min_size=1, max_size=6), min_size=1, max_size=8
    ),
    strategies.builds(
        EditCosts, *[strategies.integers(min_cost, 4) for min_cost in (0, 0, 1, 0)]
    ),
)
def test_segmented_parse_matches_full_parse(segments, costs):
    terminated_segments = [*segments[:-1], segments[-1] + role_parser.END]
    boundary_states = role_parser.tops_between(
        [
            role_parser.summarise_segment(symbols, costs)
            for symbols in terminated_segments
        ],
        FULL_BOUNDARY_STATES,
    )
    paths = [
        role_parser.find_min_cost_repair(symbols, boundary_states[i : i + 2], costs)
        for i, symbols in enumerate(segments)
    ]
    expected = role_parser.find_min_cost_repair(
        "".join(segments), FULL_BOUNDARY_STATES, costs
    )
    assert (
        sum(path.cost for path in paths),
        "".join(path.audit for path in paths),
    ) == expected[:2]


def test_repair_applies_edits_and_respects_edit_costs(spark):
    messages = [
        ("system", "Be brief"),
        ("user", "Hi?"),
        ("user", "Hi?"),
        ("tool", "Hello."),
        ("user", "And?"),
    ]
    turns_df = turns(spark, [(1, 2 * turn, *row) for turn, row in enumerate(messages)])
    segments_df = repair_conversations(turns_df)
    assert to_sorted_tuples(
        build_repair_report(segments_df).drop("repaired_sha256")
    ) == [(1, 4, 0, 1, 1, 3, 8, "KKDRKI")]
    assert to_sorted_tuples(
        explode_repaired_turns(segments_df).drop("conv_id", "segment")
    ) == [
        (0, 0, "system", "Be brief", "K"),
        (1, 2, "user", "Hi?", "K"),
        (2, 6, "assistant", "Hello.", "R"),
        (3, 8, "user", "And?", "K"),
        (4, None, "assistant", "", "I"),
    ]
    assert repair_conversations(turns_df, EditCosts(insert=9)).first().audit == "KKDDR"
    assert get_query_plan(build_repair_report(segments_df)).count("Exchange") == 1
    with pytest.raises(ValueError, match="insertion"):
        EditCosts(insert=0)


@pytest.mark.parametrize("sizes", [{}, {"segment_bytes": 2000, "fan_in": 12}])
def test_repair_handles_edge_case_rows_and_skewed_conversation(spark, sizes):
    rng = random.Random(3)
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [
        *EDGE_CASE_TEXTS[:7],
        "Done! \n",
        "Done! ",
        "Why?",
        *(f"{prose(seed, 5)}." for seed in range(60)),
    ]
    conv_ids = [rng.randrange(1, 60) if i % 3 else 0 for i in range(360)]
    rows = [
        (conv_id, *map(rng.choice, ([None, *range(90)], roles, texts)))
        for conv_id in conv_ids
    ]
    rows += rows[:20] + [(0, 7, "user", "Again.")] * 25
    rows += [(1, 4, "user", prose("long", 30_000)), (99, None, None, None)]
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, role or "", text or ""))

    conflicting_cols = dict.fromkeys(
        ("rows", "seen", "segment", "end", "cost"), F.lit("other")
    )
    segments_df = repair_conversations(
        turns(spark, [*rows, (None, 0, "user", "Lost.")]).withColumns(conflicting_cols),
        **sizes,
    )
    expected = [
        (conv_id, *repairs.build_expected_report(conversations[conv_id]))
        for conv_id in sorted(conversations)
    ]
    assert to_sorted_tuples(build_repair_report(segments_df)) == expected
    if sizes:
        assert (
            segments_df.agg(F.max(F.length(F.replace("audit", F.lit("I"))))).first()[0]
            <= 8
        )


def test_empty_input_produces_empty_report(spark):
    assert build_repair_report(repair_conversations(turns(spark, []))).count() == 0
