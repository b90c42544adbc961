"""Minimum-cost paths through chains of steps, with ties broken lexicographically by path label.

A step is a set of transitions between a few states, each with a cost and a label of non-zero hex
digits. A path's weight is encoded as one big integer: the cost in the high digits, followed by the
concatenated labels, left-aligned and zero-padded to a fixed width. Weights therefore sort by cost
and then by label, with prefixes first, so an integer minimum selects the best path.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscore.llm.batches import arrow_schema, add_struct_fields
from reelscore.llm.tables import settle

DIGIT_BITS = 4
STEPS_PER_GROUP = 256
PATH_SCHEMA = (
    "moves array<struct<source: int, target: int, cost: long, digits: string>>"
)


class Transition(NamedTuple):
    """A weighted, labelled edge from state `source` to state `target` within a step."""

    source: int
    target: int
    cost: int
    digits: str


Step = Sequence[Transition]


def find_best_paths(steps: Sequence[Step], goal: int) -> dict[int, Transition]:
    """Map each start state that can reach `goal` to its best path, as a single transition."""
    n_digits = sum(max(len(digits) for *_, digits in step) for step in steps)
    width = DIGIT_BITS * n_digits
    mask, weights = (1 << width) - 1, {goal: 0}
    for step in reversed(steps):
        suffix_weights, weights = weights, {}
        for source, target, cost, digits in step:
            if (suffix := suffix_weights.get(target)) is not None:
                label = (
                    int(digits or "0", 16) << width | suffix & mask
                ) >> DIGIT_BITS * len(digits)
                weight = (cost + (suffix >> width)) << width | label
                weights[source] = min(weight, weights.get(source, weight))
    return {
        source: Transition(
            source, goal, weight >> width, f"{weight & mask:0{n_digits}x}".rstrip("0")
        )
        for source, weight in weights.items()
    }


def merge_steps(steps: Sequence[Step]) -> list[Transition]:
    """Collapse several steps into one that holds the best path between each pair of states."""
    goals = sorted({target for _, target, *_ in steps[-1]})
    return [path for goal in goals for path in find_best_paths(steps, goal).values()]


def choose_transitions(
    steps: Sequence[Step], start: int, goal: int
) -> list[Transition]:
    """Return the best path's transition at each step, decoded from the path label.

    Within a step, the labels of transitions from the same state must be prefix-free.
    """
    label, state, path = find_best_paths(steps, goal)[start].digits, start, []
    for step in steps:
        transition = next(
            t for t in step if t.source == state and label.startswith(t.digits)
        )
        label, state = label.removeprefix(transition.digits), transition.target
        path.append(transition)
    return path


def find_min_cost_transitions(
    steps: DataFrame,
    parse_step: Callable[[str], Step],
    start: int,
    goal: int,
    group_size: int = STEPS_PER_GROUP,
) -> DataFrame:
    """Return `chain, place` and the fields of the chosen transition for each step.

    The input has columns `chain, place, n_places, step`, where `place` is zero-based. `parse_step`
    parses the `step` string into transitions between up to 15 states.

    No task processes more than `group_size` steps of a chain at once. In a longer chain, each group
    is merged into one step, and the shorter chain is solved recursively to find each group's start
    and end states.
    """
    if group_size < 2:
        raise ValueError("a group needs room for two steps")
    key_exprs = (
        f"place div {group_size} AS part",
        f"(n_places - 1) div {group_size} + 1 AS n_parts",
    )
    ordered = F.sort_array(F.collect_list(F.struct("place", "step")))["step"]
    groups = settle(
        steps.groupBy("chain", *map(F.expr, key_exprs)).agg(ordered.alias("steps"))
    )

    def merge_groups(batch: pa.Array) -> pa.Array:
        merged = [
            _serialize_step(merge_steps(list(map(parse_step, group.as_py()))))
            for group in batch
        ]
        return pa.StructArray.from_arrays([pa.array(merged, pa.string())], ["step"])

    bounded = groups.filter("n_parts = 1").selectExpr(
        "*", f"{start} AS source", f"{goal} AS target"
    )
    multipart = groups.filter("n_parts > 1")
    if not multipart.isEmpty():
        coarse = add_struct_fields(multipart, merge_groups, "step string", "steps")
        coarse = coarse.selectExpr(
            "chain", "part AS place", "n_parts AS n_places", "step"
        )
        endpoints = find_min_cost_transitions(
            coarse, _deserialize_step, start, goal, group_size
        )
        endpoints = endpoints.selectExpr("chain", "place AS part", "source", "target")
        bounded = bounded.unionByName(multipart.join(endpoints, ["chain", "part"]))
    paths = with_min_cost_path(bounded, parse_step)
    transitions = paths.select(
        "chain", "part", F.posexplode("moves").alias("at", "move")
    )
    return transitions.selectExpr(
        "chain", f"part * {group_size} + at AS place", "move.*"
    )


def with_min_cost_path(
    groups: DataFrame, parse_step: Callable[[str], Step]
) -> DataFrame:
    """Add a `moves` column with the best path through each row's `steps`, `source` to `target`.

    Short chains are often identical, so each batch is deduplicated before solving.
    """
    output_schema = arrow_schema(PATH_SCHEMA)

    def solve(steps: list[str], source: int, target: int) -> list[Transition]:
        return choose_transitions(list(map(parse_step, steps)), source, target)

    def solve_batch(chains: pa.Array) -> pa.Array:
        encoded = chains.dictionary_encode()
        paths = [solve(**json.loads(chain)) for chain in encoded.dictionary.to_pylist()]
        return (
            pa.record_batch([paths], schema=output_schema)
            .to_struct_array()
            .take(encoded.indices)
        )

    chain_json = F.to_json(F.struct("steps", "source", "target"))
    return add_struct_fields(groups, solve_batch, PATH_SCHEMA, chain_json)


def _serialize_step(step: Step) -> str:
    """Serialize a step as JSON, replacing each label with its rank within its source state."""
    ranks, transitions = Counter(), []
    for transition in sorted(step, key=lambda t: t.digits):
        ranks[transition.source] += 1
        transitions.append(transition._replace(digits=f"{ranks[transition.source]:x}"))
    return json.dumps(transitions)


def _deserialize_step(text: str) -> Step:
    return [Transition(*fields) for fields in json.loads(text)]
