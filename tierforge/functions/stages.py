"""Classifier cascade stages: feature selection, training labels, and mapping stage predictions to a tier."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from tierforge.functions.sql_text import literal


@dataclass(frozen=True)
class Stage:
    """A binary classification stage that decides whether an entity belongs to ``tier`` or to a higher one."""

    name: str
    tier: int
    inputs: tuple[str, ...] = ()

    def label(self, true_tier: str) -> str:
        """Return SQL for the training label: 0 at this stage's tier, 1 above it, and null below it."""
        return f"CASE WHEN {true_tier} = {self.tier} THEN 0 WHEN {true_tier} > {self.tier} THEN 1 END"


def select_by_name(
    columns: Iterable[str],
    patterns: Sequence[str],
    name_mapper: Callable[[str], str] = str,
) -> tuple[str, ...]:
    """Return the sorted, distinct columns for which ``name_mapper(column)`` contains any pattern (case-sensitive)."""
    return tuple(
        sorted(
            {
                name
                for name in columns
                if any(pattern in name_mapper(name) for pattern in patterns)
            }
        )
    )


def predicted_tier_sql(
    stages: Sequence[Stage], pass_conditions: Sequence[str], top_tier: int
) -> str:
    """Return SQL for the tier of the first stage whose pass condition is false, or ``top_tier`` if all are true.

    ``pass_conditions`` has one condition per stage. A row that reaches a stage with a null condition gets a null tier.
    """
    branches = " ".join(
        f"WHEN ({cond}) IS NULL THEN NULL WHEN NOT ({cond}) THEN {stage.tier}"
        for stage, cond in zip(stages, pass_conditions, strict=True)
    )
    return f"CASE {branches} ELSE {top_tier} END"


def exit_stage_sql(stages: Sequence[Stage], pass_conditions: Sequence[str]) -> str:
    """Return SQL for the name of the stage at which :func:`predicted_tier_sql` stops."""
    branches = " ".join(
        f"WHEN ({cond}) IS NOT TRUE THEN {literal(stage.name)}"
        for stage, cond in zip(stages, pass_conditions, strict=True)
    )
    return f"CASE {branches} ELSE {literal(stages[-1].name)} END"
