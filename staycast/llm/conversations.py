"""Repair conversations so that user and assistant turns alternate, after at most one system turn.

Conversations are repaired in size-bounded segments; most fit in one. Only the turn symbols are sent to the parser
(see ``role_parser``), while the texts are edited in the JVM. The segments of a long conversation are parsed in
parallel from every possible top-of-stack state. Their summaries are combined by tree aggregation and the optimal
states are propagated back down, which gives exactly the same repair as parsing the whole conversation at once.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from staycast.llm import role_parser
from staycast.llm.key_filter import split_by_bloom_filter
from staycast.llm.role_parser import EditCosts
from staycast.llm.tasks import Columns, map_partitions, stored, sanitize_text
from staycast.operators.ordering import add_running_total
from staycast.shipping import ship_package
from staycast.sources.scratch import temp_scratch_dir

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

# Fixed overhead added to each turn's estimated size. It limits the number of turns per segment.
_TURN_OVERHEAD_BYTES = 256
_REPAIR_TYPE = "struct<cost: long, audit: string, steps: array<struct<edit: string, source: int, role: string>>>"


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_bytes: int = 1 << 20,
    fan_in: int = 1024,
) -> DataFrame:
    """Repair turns (``conv_id``, ``turn``, ``role``, ``text``) and return one row per conversation ``segment``.

    Rows are ordered by turn (nulls first), role and text. Each is flagged with the first fault that applies:
    ``blank``, ``duplicate`` (same role and text as an earlier row) or ``truncated`` (does not end in ``.``, ``!`` or
    ``?``). Blank and duplicate rows are always deleted. The rest of the repair is the minimum-cost sequence of edits
    (Keep, Rerole, Delete, Insert an empty turn) that makes the role initials match ``(s?(ua)+)?``. Ties are broken by
    the lexicographically smallest ``audit``, the string of edit initials.

    Each segment has its own ``COUNT_COLUMNS``, ``audit`` and repaired ``turns``, plus a ``whole`` flag that is true if
    it is known to be the only segment. ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent rows whose
    role initials are not in ``VALID_ROLE_TRANSITIONS``. Use ``explode_repaired_turns`` and ``build_repair_report`` for
    per-turn and per-conversation views.

    A segment holds at most ``segment_bytes`` plus one turn, and the tree aggregation combines at most ``fan_in``
    segments at a time; neither affects the repair. Null roles and texts are treated as empty, long texts are never
    split, and rows with a null ``conv_id`` are dropped. Other columns are ignored. Empty input returns no rows.
    """
    ship_package(turns.sparkSession)
    text_columns = (sanitize_text(name).alias(name) for name in ("role", "text"))
    df = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long"), *text_columns
    )
    long_ids = stored(
        df.groupBy("conv_id")
        .agg(F.sum(_estimate_turn_bytes()).alias("size"))
        .where(F.col("size") > segment_bytes)
    )
    long_df, short_df = split_by_bloom_filter(df, long_ids, ["conv_id"])
    repaired_df = _repair_segments(_build_single_segments(short_df), costs).withColumn(
        "whole", F.lit(True)
    )
    if long_ids.isEmpty():
        return repaired_df
    segments = _link_segments(
        _split_into_segments(long_df, segment_bytes), costs, fan_in
    )
    return repaired_df.unionByName(
        _repair_segments(segments, costs).withColumn("whole", F.lit(False))
    )


def explode_repaired_turns(segments: DataFrame) -> DataFrame:
    """Return one row per repaired turn with the ``edit`` that produced it. ``segment`` and ``place`` give the order.

    ``turn`` is the original turn number, or null for an inserted turn.
    """
    return segments.select(
        "conv_id", "segment", F.posexplode("turns").alias("place", "row")
    ).select("conv_id", "segment", "place", "row.*")


def build_repair_report(segments: DataFrame) -> DataFrame:
    """Return each conversation's ``COUNT_COLUMNS``, ``audit`` and the ``repaired_sha256`` of its ``role:text`` lines.

    Partial digests cannot be merged, so the segments of a long conversation are streamed through one task, in order.
    """
    lines = F.array_join(
        F.transform(
            "turns", lambda row: F.concat(row["role"], F.lit(":"), row["text"])
        ),
        "\n",
    )
    whole_df = segments.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", F.sha2(lines, 256).alias("repaired_sha256")
    )

    def aggregate_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        for conv_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            totals, audits, digest, separator = (
                dict.fromkeys(COUNT_COLUMNS, 0),
                [],
                hashlib.sha256(),
                b"",
            )
            for segment in group:
                totals = {name: total + segment[name] for name, total in totals.items()}
                audits.append(segment["audit"])
                if segment["lines"]:
                    digest.update(separator + segment["lines"])
                    separator = b"\n"
            row = {
                "conv_id": conv_id,
                **totals,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield {name: [value] for name, value in row.items()}

    partial_df = (
        segments.where("NOT whole")
        .withColumn("lines", lines.cast("binary"))
        .drop("turns")
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in whole_df.dtypes)
    return whole_df.unionByName(map_partitions(sorted_df, aggregate_segments, schema))


def _estimate_turn_bytes() -> Column:
    return (
        F.octet_length("text").cast("long")
        + F.octet_length("role")
        + _TURN_OVERHEAD_BYTES
    )


def _collect_sorted_turns(is_duplicate: Column) -> Column:
    """Collect turns into a sorted array, each with its ``fault``. Among identical rows, the original sorts first."""
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(is_duplicate, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    row = F.struct(
        "turn", "role", "text", is_duplicate.alias("seen"), fault.alias("fault")
    )
    return F.sort_array(F.collect_list(row)).alias("rows")


def _build_single_segments(df: DataFrame) -> DataFrame:
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("conv_id", "role", "text").orderBy("turn")
        )
        > 1
    )
    segments = (
        df.repartition("conv_id")
        .withColumn("seen", is_duplicate)
        .groupBy("conv_id")
        .agg(_collect_sorted_turns(F.col("seen")))
    )
    previous = F.lit(None).cast("struct<turn: long, role: string>")
    return segments.withColumns(
        {
            "segment": F.lit(0).cast("long"),
            "previous": previous,
            "passage": F.lit(role_parser.FULL_BOUNDARY_STATES),
        }
    ).withColumn("symbols", _encode_turn_symbols())


def _split_into_segments(df: DataFrame, segment_bytes: int) -> DataFrame:
    """Split conversations of any length into segments, with ``start`` and ``end`` offsets in estimated bytes."""
    with temp_scratch_dir(df.sparkSession) as scratch_dir:
        dedup_keys = ["conv_id", "role", "digest"]
        sort_key = F.struct("turn", "row")
        df = stored(
            df.withColumns(
                {"row": F.monotonically_increasing_id(), "digest": F.sha2("text", 256)}
            ),
            scratch_dir,
        )
        duplicates_df = (
            df.groupBy(*dedup_keys)
            .agg(F.min(sort_key).alias("first"), F.count("*").alias("n"))
            .where("n > 1")
        )
        flagged_df = df.join(
            stored(duplicates_df, scratch_dir), dedup_keys, "left"
        ).select(
            "conv_id",
            "turn",
            "role",
            "text",
            "row",
            F.coalesce(sort_key != F.col("first"), F.lit(False)).alias("seen"),
        )
        offsets_df = add_running_total(
            flagged_df,
            "end",
            _estimate_turn_bytes(),
            ["conv_id"],
            ["turn", "role", "text", "row"],
        )
        segments = (
            offsets_df.withColumn("start", F.col("end") - _estimate_turn_bytes())
            .groupBy(
                "conv_id", F.floor(F.col("start") / segment_bytes).alias("segment")
            )
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                _collect_sorted_turns(F.col("seen")),
            )
        )
        last_turn = F.element_at("rows", -1)
        return stored(
            segments.withColumns(
                {"symbols": _encode_turn_symbols(), "last": _turn_and_role(last_turn)}
            )
        )


def _link_segments(segments: DataFrame, costs: EditCosts, fan_in: int) -> DataFrame:
    """Add ``previous`` (the preceding segment's last turn) and ``passage`` (the globally optimal boundary states)."""
    totals = segments.groupBy("conv_id").agg(F.max("end").alias("total"))
    symbols = F.concat(
        "symbols", F.when(F.col("end") == F.col("total"), role_parser.END).otherwise("")
    )
    summary = _make_memoized_udf(
        lambda turns: role_parser.summarise_segment(turns, costs), "string"
    )(symbols).alias("summary")
    boundary_states = _resolve_boundary_states(
        segments.join(totals, "conv_id").select("conv_id", "segment", summary), fan_in
    )
    prev_turns = segments.select(
        "conv_id", F.col("end").alias("start"), F.col("last").alias("previous")
    )
    links = (
        segments.select("conv_id", "segment", "start")
        .join(prev_turns, ["conv_id", "start"], "left")
        .drop("start")
    )
    return segments.join(
        stored(links.join(boundary_states, ["conv_id", "segment"])),
        ["conv_id", "segment"],
    )


def _resolve_boundary_states(summaries: DataFrame, fan_in: int) -> DataFrame:
    """Resolve each segment's boundary states (``passage``) by recursively combining groups of ``fan_in`` segments."""
    children = F.sort_array(F.collect_list(F.struct("segment", "summary"))).alias(
        "children"
    )
    groups = summaries.groupBy(
        "conv_id", F.floor(F.col("segment") / fan_in).alias("group")
    ).agg(children)
    groups = stored(groups.withColumnRenamed("group", "segment"))
    if groups.where("segment > 0").isEmpty():
        groups = groups.withColumn("passage", F.lit(role_parser.FULL_BOUNDARY_STATES))
    else:
        combined_df = groups.withColumn(
            "summary",
            _make_memoized_udf(role_parser.combine, "string")("children.summary"),
        )
        groups = groups.join(
            _resolve_boundary_states(combined_df, fan_in), ["conv_id", "segment"]
        )
    states = _make_memoized_udf(role_parser.tops_between, "string")(
        "children.summary", "passage"
    ).alias("tops")
    return (
        groups.select("conv_id", "children.segment", states)
        .select("conv_id", "tops", F.posexplode("segment").alias("place", "segment"))
        .select(
            "conv_id",
            "segment",
            F.substring("tops", F.col("place") + 1, 2).alias("passage"),
        )
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_repair(symbols: str, boundary_states: str) -> dict:
        path = role_parser.find_min_cost_repair(symbols, boundary_states, costs)
        steps = []
        source_index = 0
        for edit, role in zip(path.audit, path.trail):
            if edit != "D":
                steps.append(
                    (
                        edit,
                        None if edit == "I" else source_index,
                        None if edit == "K" else role_parser.ROLES[role],
                    )
                )
            source_index += edit != "I"
        return {"cost": path.cost, "audit": path.audit, "steps": steps}

    def apply_edit(step: Column) -> Column:
        row = F.get("rows", step["source"])
        role = F.coalesce(step["role"], row["role"])
        text = F.coalesce(row["text"], F.lit(""))
        return F.struct(
            row["turn"].alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step["edit"].alias("edit"),
        )

    def is_invalid_transition(prev_row: Column, row: Column) -> Column:
        return (
            ~F.concat(_role_initial(prev_row), _role_initial(row)).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).cast("long")

    def count_faults(fault: str) -> Column:
        return (
            F.size(F.filter("rows", lambda row: row["fault"] == fault))
            .cast("long")
            .alias(fault)
        )

    return segments.withColumn(
        "repair", _make_memoized_udf(plan_repair, _REPAIR_TYPE)("symbols", "passage")
    ).select(
        "conv_id",
        "segment",
        _sum_over_adjacent_rows(
            lambda prev_row, row: F.greatest(
                row["turn"] - prev_row["turn"] - 1, F.lit(0)
            )
        ).alias("gaps"),
        *map(count_faults, FAULT_TYPES),
        _sum_over_adjacent_rows(is_invalid_transition).alias("illegal"),
        "repair.cost",
        "repair.audit",
        F.transform("repair.steps", apply_edit).alias("turns"),
    )


def _encode_turn_symbols() -> Column:
    def encode_turn(row: Column) -> Column:
        initial = F.when(
            _role_initial(row).isin(*role_parser.INITIALS), _role_initial(row)
        ).otherwise(role_parser.OTHER)
        truncated_symbol = F.when(row["fault"] == "truncated", F.upper(initial))
        return truncated_symbol.when(row["fault"].isNull(), initial).otherwise(
            role_parser.DOOMED
        )

    return F.array_join(F.transform("rows", encode_turn), "")


def _role_initial(row: Column) -> Column:
    return F.substring(row["role"], 1, 1)


def _turn_and_role(row: Column) -> Column:
    return F.struct(row["turn"].alias("turn"), row["role"].alias("role"))


def _sum_over_adjacent_rows(metric: Callable[[Column, Column], Column]) -> Column:
    """Sum ``metric(prev_row, row)`` over adjacent rows, treating null results as zero."""

    def evaluate_pair(row: Column, index: Column) -> Column:
        prev_row = F.when(index == 0, F.col("previous")).otherwise(
            _turn_and_role(F.get("rows", index - 1))
        )
        return F.coalesce(metric(prev_row, row), F.lit(0))

    return F.aggregate(
        F.transform("rows", evaluate_pair),
        F.lit(0).cast("long"),
        lambda total, value: total + value,
    )


def _make_memoized_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` once per distinct argument tuple in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def evaluate_batch(*columns: pa.Array) -> pa.Array:
        index_by_args, results, indices = {}, [], []
        for args in zip(*(column.to_pylist() for column in columns)):
            indices.append(index_by_args.setdefault(repr(args), len(index_by_args)))
            if len(index_by_args) > len(results):
                results.append(func(*args))
        return pa.array(results, arrow_type).take(pa.array(indices, pa.int64()))

    return evaluate_batch
