"""Repair malformed conversations with a minimum-cost sequence of edits.

A well-formed conversation is empty, or has user/assistant turn pairs after at most one system turn.
Roles are identified by their first letter. The grammar is modeled as a state machine in which each
turn is a step, and `cheapest_paths` selects the edits.

Small conversations are shuffled once and solved within their partition. Only oversized ones are
sorted across tasks and solved in groups of turns. Both code paths produce the same edits.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelscore.llm.cheapest_paths import (
    STEPS_PER_GROUP,
    Transition,
    Step,
    find_min_cost_transitions,
    merge_steps,
    with_min_cost_path,
)
from reelscore.llm.tables import add_row_numbers, settle, text_or_empty
from reelscore.llm.words import WHITESPACE
from reelscore.operators.lookup import lookup
from reelscore.sources.scratch import scratch_scope

# Codes (in alphabetical order), digit encodings and costs for Delete, Insert, Keep and Reassign role.
EDITS = "DIKR"
DIGITS = "1234"
COSTS = (4, 3, 0, 3)
TRUNCATION_COST = 3
SENTENCE_TERMINATORS = (".", "!", "?")
FAULT_TYPES = ("blank", "duplicate", "truncated")
VALID_ROLE_PAIRS = ("su", "ua", "au")

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
ROLE_TRANSITIONS = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
OTHER_ROLE = "x"
# A third consecutive insertion would return to the state reached after the first.
MAX_INSERTIONS = 2
# A global sort collects a sample of its keys on the driver, so the keys must be short.
SORT_PREFIX_CHARS = 64
# Conversations above this size are never collected into a single row. Does not affect the edits.
BYTES_PER_GROUP = 2**20


def repair_conversations(
    turns: DataFrame, turns_per_group: int = STEPS_PER_GROUP
) -> DataFrame:
    """Return one row per edit: `conv_id, position, edit, cost, role, text, turn, fault, is_illegal`.

    Input rows (`conv_id, turn, role, text`) are ordered by turn, nulls first. Ties are broken by
    role, text prefix and then text hash. `fault` is the first that applies: `blank`, `duplicate` of
    an earlier role and text, or `truncated` mid-sentence. `is_illegal` is true if the row's role
    cannot follow the previous role.

    `edit` is `K` to keep a row, `R` to reassign it to the expected `role`, `D` to delete it
    (required for blank and duplicate rows), or `I` to insert an empty turn. Retaining a truncated
    row costs extra. Among repairs of equal cost, the lexicographically smallest sequence of edit
    codes is chosen. `position` increases within a conversation but is not contiguous.

    A null role or text is treated as empty, and rows with a null `conv_id` form one conversation.
    Texts are compared in full regardless of length. Conversations of any length are solved exactly,
    in groups of `turns_per_group` turns. Other columns are ignored; empty input gives empty output.
    """
    if turns_per_group < 2:
        raise ValueError("a group needs room for two turns")
    string_cols = (text_or_empty(name).alias(name) for name in ("role", "text"))
    turns = turns.select("conv_id", F.col("turn").cast("long"), *string_cols)
    n_bytes = F.sum(F.octet_length("role") + F.octet_length("text"))
    is_large = (F.count("*") > turns_per_group) | (n_bytes > BYTES_PER_GROUP)
    size_flags = turns.groupBy("conv_id").agg(is_large.alias("is_large"))
    large_ids = settle(size_flags.filter("is_large").select("conv_id"))
    if large_ids.isEmpty():
        return _decode_edits(_solve_small_conversations(turns))

    small, large = (
        lookup(turns, large_ids, "conv_id", how, null_safe=True)
        for how in ("left_anti", "left_semi")
    )
    return _decode_edits(_solve_small_conversations(small)).union(
        _decode_edits(_solve_large_conversations(large, turns_per_group))
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as `conv_id, position, role, text`."""
    return edits.filter("edit != 'D'").select("conv_id", "position", "role", "text")


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize each conversation: `gaps`, counts of each fault and of `illegal` turns, and `cost`.

    `gaps` counts the missing turn numbers between the first and last turn, or is null if that count
    overflows a long. Null turn numbers are ignored when counting gaps.
    """
    flags = {fault: F.col("fault") == fault for fault in FAULT_TYPES} | {
        "illegal": F.col("is_illegal")
    }
    counts = (F.count_if(flag).alias(name) for name, flag in flags.items())
    per_turn = edits.groupBy("conv_id", "turn").agg(
        *counts, F.sum("cost").alias("cost")
    )
    n_missing = F.max("turn").cast("decimal(20)") - F.min("turn") + 1 - F.count("turn")
    return per_turn.groupBy("conv_id").agg(
        F.zeroifnull(n_missing).try_cast("long").alias("gaps"),
        *(F.sum(name).alias(name) for name in (*flags, "cost")),
    )


def _role_initial() -> Column:
    initial = F.substring("role", 1, 1)
    return F.when(initial.isin(*"sua"), initial).otherwise(OTHER_ROLE)


def _with_turn_features(turns: DataFrame) -> DataFrame:
    """Add the features used for diagnosis: role `initial`, text `digest` and text `ending`."""
    last_char = F.substring(F.rtrim("text", F.lit(WHITESPACE)), -1, 1)
    return turns.withColumns(
        {"initial": _role_initial(), "digest": _text_digest(), "ending": last_char}
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _turn_sort_keys(digest: Column) -> list[str | Column]:
    return ["turn", "role", F.substring("text", 1, SORT_PREFIX_CHARS), digest]


def _diagnose_turns(df: DataFrame) -> DataFrame:
    """Add `fault`, `is_illegal` and `step`, a key into the table from `_build_step_table`.

    Requires the turn features plus `is_original`, `is_last` and `before` (the previous turn's role
    initial, if any).
    """
    fault = (
        F.when(F.col("ending") == "", "blank")
        .when(~F.col("is_original"), "duplicate")
        .when(~F.col("ending").isin(*SENTENCE_TERMINATORS), "truncated")
    )
    is_illegal = F.isnotnull("before") & ~F.concat("before", "initial").isin(
        *VALID_ROLE_PAIRS
    )
    step_key = F.concat_ws(" ", "initial", fault, F.when(F.col("is_last"), "last"))
    return df.withColumns({"fault": fault, "is_illegal": is_illegal, "step": step_key})


def _solve_small_conversations(turns: DataFrame) -> DataFrame:
    """Return diagnosed turns with their `number` and transition, for conversations that fit in a row."""
    turn_window = Window.partitionBy("conv_id").orderBy(
        *_turn_sort_keys(F.col("digest"))
    )
    dedup_window = Window.partitionBy("conv_id", "role", "digest").orderBy("number")
    df = _with_turn_features(turns.repartition("conv_id")).withColumns(
        {
            "number": F.row_number().over(turn_window).cast("long"),
            "before": F.lag("initial").over(turn_window),
            "is_last": F.isnull(F.lead("initial").over(turn_window)),
        }
    )
    df = _diagnose_turns(
        df.withColumn("is_original", F.row_number().over(dedup_window) == 1)
    )

    turn_struct = F.struct(
        "number", "turn", "role", "text", "fault", "is_illegal", "step"
    )
    conversations = df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    conversations = conversations.selectExpr(
        "*", "turns.step AS steps", f"{START} AS source", f"{END} AS target"
    )
    solved = with_min_cost_path(conversations, _build_step_table().get)
    exploded = solved.select("conv_id", F.inline(F.arrays_zip("turns", "moves")))
    return exploded.select("conv_id", "turns.*", "moves.source", "moves.digits")


def _solve_large_conversations(turns: DataFrame, turns_per_group: int) -> DataFrame:
    """Like `_solve_small_conversations`, but never collects a conversation into a single task."""
    numbered, _ = add_row_numbers(
        turns, ["conv_id", *_turn_sort_keys(_text_digest())], "number"
    )
    with scratch_scope(turns.sparkSession) as keep:
        df = _with_turn_context(settle(_with_turn_features(numbered).drop("text")))
        chain_exprs = (
            "first AS chain",
            "number - first AS place",
            "last - first + 1 AS n_places",
        )
        steps = settle(
            _diagnose_turns(df).selectExpr(*chain_exprs, "step", "fault", "is_illegal")
        )
        transitions = find_min_cost_transitions(
            steps, _build_step_table().get, START, END, turns_per_group
        )
        solved = transitions.join(steps, ["chain", "place"]).selectExpr(
            "chain + place AS number", "source", "digits", "fault", "is_illegal"
        )
        return numbered.join(keep(settle(solved)), "number")


def _with_turn_context(df: DataFrame) -> DataFrame:
    """Join in the inputs to `_diagnose_turns` and each conversation's `first` and `last` number."""
    first_occurrences = df.groupBy("conv_id", "role", "digest").agg(
        F.min("number").alias("number")
    )
    bounds = F.min("number").alias("first"), F.max("number").alias("last")
    joined = (
        lookup(
            df, settle(df.groupBy("conv_id").agg(*bounds)), "conv_id", null_safe=True
        )
        .join(
            first_occurrences.selectExpr("number", "true AS is_original"),
            "number",
            "left",
        )
        .join(
            df.selectExpr("number + 1 AS number", "initial AS before"), "number", "left"
        )
    )
    return joined.withColumns(
        {
            "is_original": F.isnotnull("is_original"),
            "is_last": F.expr("number = last"),
            "before": F.when(F.expr("number > first"), F.col("before")),
        }
    )


def _build_step_table() -> dict[str, Step]:
    """Map each turn type, such as `u` or `a truncated last`, to its transitions."""
    turn_types = product(
        ("s", "u", "a", OTHER_ROLE), (None, *FAULT_TYPES), (None, "last")
    )
    return {
        " ".join(filter(None, parts)): _build_turn_step(*parts[:2], bool(parts[2]))
        for parts in turn_types
    }


def _build_turn_step(initial: str, fault: str | None, is_last: bool) -> Step:
    """Build one turn's step: its edit plus insertions before it and, for the last turn, after it."""

    def build_transitions(
        edit: str, initials: str, extra_cost: int = 0
    ) -> list[Transition]:
        cost = COSTS[EDITS.index(edit)] + extra_cost
        digit = DIGITS[EDITS.index(edit)]
        role_edges = [
            (state, target)
            for (state, role), target in ROLE_TRANSITIONS.items()
            if role in initials
        ]
        self_loops = [(state, state) for state in range(END)]
        return [
            Transition(*edge, cost, digit)
            for edge in (role_edges if initials else self_loops)
        ]

    turn_edits = build_transitions("D", "")
    if fault not in ("blank", "duplicate"):
        extra_cost = TRUNCATION_COST if fault else 0
        turn_edits += build_transitions("K", initial, extra_cost) + build_transitions(
            "R", "ua", extra_cost
        )
    no_ops = [Transition(state, state, 0, "") for state in range(END)]
    insertions = [build_transitions("I", "ua") + no_ops] * MAX_INSERTIONS
    final_steps = [
        *insertions,
        [Transition(state, END, 0, "") for state in (START, AFTER_ASSISTANT)],
    ]
    return merge_steps([*insertions, turn_edits, *(final_steps if is_last else [])])


def _decode_edits(df: DataFrame) -> DataFrame:
    """Explode each row's `digits` into one row per edit, starting from the `source` state."""
    df = df.withColumn("edits", F.translate("digits", DIGITS, EDITS))
    df = df.select("*", F.posexplode(F.split("edits", "")).alias("at", "edit"))
    edit = F.col("edit")
    is_input_turn = F.col("edit") != "I"

    # User and assistant roles alternate. Deleted rows and a kept system turn do not affect parity.
    skip_pattern = F.when(_role_initial() == "s", "[DK]").otherwise("D")
    n_prior_turns = F.length(
        F.regexp_replace(F.left("edits", "at"), skip_pattern, F.lit(""))
    )
    is_user_turn = (n_prior_turns % 2 == 1) == (F.col("source") == AFTER_USER)
    expected_role = F.when(is_user_turn, "user").otherwise("assistant")
    stays_truncated = edit.isin("K", "R") & (F.col("fault") == "truncated")
    base_cost = F.element_at(F.lit(list(COSTS)), F.position(edit, F.lit(EDITS)))
    return df.select(
        "conv_id",
        (F.col("number") * (2 * MAX_INSERTIONS + 1) + F.col("at")).alias("position"),
        edit,
        (base_cost + F.when(stays_truncated, TRUNCATION_COST).otherwise(0)).alias(
            "cost"
        ),
        F.when(edit.isin("I", "R"), expected_role)
        .otherwise(F.col("role"))
        .alias("role"),
        F.when(is_input_turn, F.col("text")).otherwise("").alias("text"),
        *(F.when(is_input_turn, F.col(name)).alias(name) for name in ("turn", "fault")),
        (is_input_turn & F.col("is_illegal")).alias("is_illegal"),
    )
