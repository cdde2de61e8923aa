"""Entity profiles: one wide row of statistics per entity, aggregated from a ledger or event log.

Rows are first reduced to narrow partial totals per entity and feature group (the ``block`` column). These combine
map-side, so hot keys cause no skew, and totals from separate loads can be merged. Only the final totals,
at most one per feature group, are pivoted into an entity's wide row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.functions.arithmetic import (
    BILLION,
    exact_mean,
    combine_split_sum,
    to_major_units,
    to_minor_units,
    ratio,
    split_sum,
)
from tierforge.functions.sql_text import literal, quoted
from tierforge.operators.cells import melt
from tierforge.session import limit_codegen_method_size

STATISTICS = ("max", "min", "avg", "sum", "num")

# Aggregate functions that merge partial totals of the same entity and feature group.
_MERGE_FUNCTIONS = {
    "qualifies": "bool_or",
    "max": "max",
    "min": "min",
    "sum": "sum",
    "billions": "sum",
    "num": "sum",
}
# Sentinel index for rows that match no feature group, so that they can still make their entity eligible.
_NO_GROUP_INDEX = -1
_MASK_BITS = 63


@dataclass(frozen=True)
class DoubleArithmetic:
    """SQL expression builders for aggregating floating-point measures.

    A measure is converted once per row and reduced to partial totals. After those are merged, the overall sum and
    mean are derived from them, and the min and max are converted back to the measure's own type.
    """

    def prepare(self, measure: str) -> str:
        return f"double({measure})"

    def totals(self, value: str) -> str:
        return f"struct(max({value}) AS max, min({value}) AS min, sum({value}) AS sum, count({value}) AS num)"

    def addends(self, value: str) -> dict[str, str]:
        return {"sum": value}

    def whole_sum(self, prefix: str) -> str:
        return f"{prefix}sum"

    def mean(self, total: str, count: str) -> str:
        return ratio(total, count)

    def restore(self, value: str, precision: int) -> str:
        return value


@dataclass(frozen=True)
class MoneyArithmetic:
    """SQL expression builders for exact decimal measures, which are aggregated as minor units in 64-bit integers."""

    decimals: int = 2

    def prepare(self, measure: str) -> str:
        return to_minor_units(measure, self.decimals)

    def totals(self, value: str) -> str:
        billions, remainder = split_sum(value)
        min_max_fields = f"max({value}) AS max, min({value}) AS min"
        return f"struct({min_max_fields}, {billions} AS billions, {remainder} AS sum, count({value}) AS num)"

    def addends(self, value: str) -> dict[str, str]:
        return {"billions": f"{value} div {BILLION}", "sum": f"{value} % {BILLION}"}

    def whole_sum(self, prefix: str) -> str:
        return to_major_units(
            combine_split_sum(f"{prefix}billions", f"{prefix}sum"), 29, self.decimals
        )

    def mean(self, total: str, count: str) -> str:
        return exact_mean(total, count, self.decimals)

    def restore(self, value: str, precision: int) -> str:
        return to_major_units(value, precision, self.decimals)


@dataclass(frozen=True)
class FeatureGroup:
    """Statistics of the SQL expression ``measure`` over the rows that match the SQL predicate ``where``.

    ``digits`` is the decimal precision of a monetary measure.
    """

    name: str
    where: str
    measure: str
    statistics: tuple[str, ...] = STATISTICS
    digits: int = 18

    def column(self, statistic: str) -> str:
        return f"{statistic}_{self.name}"


@dataclass(frozen=True)
class ProfileSpec:
    """The feature groups to compute per ``key``. An entity is eligible if any row matches the SQL predicate ``gate``."""

    key: str
    blocks: tuple[FeatureGroup, ...]
    gate: str = "true"
    arithmetic: DoubleArithmetic | MoneyArithmetic = DoubleArithmetic()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(
            group.column(statistic)
            for group in self.blocks
            for statistic in group.statistics
        )


def build_entity_profile(
    df: DataFrame, spec: ProfileSpec, clustered: bool = False
) -> DataFrame:
    """Return one row per eligible entity, with a ``<statistic>_<group>`` column for each feature.

    A feature group with no rows is all null. One whose measures are all null has ``num`` 0 and the rest null.
    Set ``clustered`` when most entities have all their rows in one partition. Each task then aggregates directly
    into wide rows, which produces the same profiles with a single small shuffle.
    """
    if not clustered:
        return finalize_profile(compute_partial_totals(df, spec), spec)
    masks, (*group_predicates, is_eligible) = _build_bit_masks(
        [*[group.where for group in spec.blocks], spec.gate]
    )
    measure_aliases = _measure_aliases(spec)
    total_exprs = [
        {"max": value, "min": value, "num": f"bigint({value} IS NOT NULL)"}
        | spec.arithmetic.addends(value)
        for value in (measure_aliases[group.measure] for group in spec.blocks)
    ]
    keys = [spec.key]
    return _aggregate_features(
        _prepare_measures(df, spec, keys, masks),
        spec,
        keys,
        is_eligible,
        group_predicates,
        total_exprs,
    )


def _measure_aliases(spec: ProfileSpec) -> dict[str, str]:
    return {
        measure: f"_measure{index}"
        for index, measure in enumerate(dict.fromkeys(g.measure for g in spec.blocks))
    }


def _prepare_measures(
    df: DataFrame, spec: ProfileSpec, keys: Sequence[str], masks: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        *keys,
        *[f"{mask} AS {name}" for name, mask in masks.items()],
        *[
            f"{spec.arithmetic.prepare(measure)} AS {name}"
            for measure, name in _measure_aliases(spec).items()
        ],
    )


def _aggregate_features(
    df: DataFrame,
    spec: ProfileSpec,
    keys: Sequence[str],
    is_eligible: str,
    group_predicates: Sequence[str],
    total_exprs: Sequence[Mapping[str, str]],
) -> DataFrame:
    """Aggregate rows into profiles, given each feature group's SQL predicate and per-row contributions to its totals."""
    limit_codegen_method_size(df.sparkSession)
    arithmetic = spec.arithmetic
    agg_exprs = [
        F.expr(
            f"{_MERGE_FUNCTIONS[name]}({expr}) FILTER (WHERE {predicate}) AS _{index}_{name}"
        )
        for index, predicate in enumerate(group_predicates)
        for name, expr in total_exprs[index].items()
    ]
    entities_df = (
        df.groupBy(*keys)
        .agg(F.expr(f"bool_or({is_eligible}) AS _qualifies"), *agg_exprs)
        .filter("_qualifies")
        .withColumns(
            {
                f"_{index}_sum": F.expr(arithmetic.whole_sum(f"_{index}_"))
                for index in range(len(total_exprs))
            }
        )
    )

    def feature_expr(index: int, group: FeatureGroup, statistic: str) -> str:
        value = f"_{index}_{statistic}"
        if statistic in ("max", "min"):
            value = arithmetic.restore(value, group.digits)
        elif statistic == "avg":
            value = arithmetic.mean(f"_{index}_sum", f"_{index}_num")
        return f"{value} AS {quoted(group.column(statistic))}"

    feature_exprs = [
        feature_expr(index, group, name)
        for index, group in enumerate(spec.blocks)
        for name in group.statistics
    ]
    return entities_df.selectExpr(*keys, *feature_exprs)


def compute_partial_totals(
    df: DataFrame, spec: ProfileSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute mergeable totals per entity, ``group_cols`` and feature group index, including ineligible entities.

    A row can belong to several feature groups. To avoid exploding every row, rows are pre-aggregated by a bit mask
    of the predicates they match, and only those totals are exploded into their feature groups.
    """
    masks, (*group_predicates, is_eligible) = _build_bit_masks(
        [*[group.where for group in spec.blocks], spec.gate]
    )
    group_index_exprs = [
        f"IF({predicate}, {index}, NULL)"
        for index, predicate in enumerate(group_predicates)
    ]
    group_index_exprs.append(
        f"IF({' OR '.join(group_predicates)}, NULL, {_NO_GROUP_INDEX})"
    )

    measure_aliases = _measure_aliases(spec)
    when_clauses = " ".join(
        f"WHEN {index} THEN {measure_aliases[group.measure]}"
        for index, group in enumerate(spec.blocks)
    )
    keys = [spec.key, *group_cols]
    mask_totals_df = (
        _prepare_measures(df, spec, keys, masks)
        .groupBy(*keys, *masks)
        .agg(
            *[
                F.expr(f"{spec.arithmetic.totals(name)} AS {name}")
                for name in measure_aliases.values()
            ]
        )
    )
    exploded_df = (
        mask_totals_df.repartition(spec.key)
        .selectExpr("*", f"explode(array({', '.join(group_index_exprs)})) AS block")
        .filter("block IS NOT NULL")
        .selectExpr(
            *keys,
            "block",
            f"{is_eligible} AS qualifies",
            f"CASE block {when_clauses} END AS totals",
        )
        .select(*keys, "block", "qualifies", "totals.*")
    )
    return _merge_totals_by(exploded_df, [*keys, "block"])


def _build_bit_masks(conditions: Sequence[str]) -> tuple[dict[str, str], list[str]]:
    """Return SQL for named bit masks with one bit per condition, and a predicate that tests each condition's bit."""
    mask_terms, bit_tests = {}, []
    for index, condition in enumerate(conditions):
        mask_index, bit = divmod(index, _MASK_BITS)
        mask_terms.setdefault(f"_mask{mask_index}", []).append(
            f"IF({condition}, {2**bit}L, 0L)"
        )
        bit_tests.append(f"bit_get(_mask{mask_index}, {bit}) = 1")
    return {name: " | ".join(terms) for name, terms in mask_terms.items()}, bit_tests


def _merge_exprs(totals_df: DataFrame) -> dict[str, str]:
    return {
        name: f"{_MERGE_FUNCTIONS[name]}({name})"
        for name in totals_df.columns
        if name in _MERGE_FUNCTIONS
    }


def _merge_totals_by(totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return totals_df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in _merge_exprs(totals_df).items()]
    )


def merge_totals(totals_df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Merge the :func:`compute_partial_totals` results of loads that have no rows in common."""
    # An entity has only one row per load and feature group, and finalize_profile reuses this partitioning.
    return _merge_totals_by(totals_df.repartition(spec.key), [spec.key, "block"])


def compute_cumulative_totals(
    totals_df: DataFrame, spec: ProfileSpec, period_col: str, last_period: int
) -> DataFrame:
    """Accumulate totals over numbered periods, forward-filling from each feature group's first to ``last_period``."""
    window_spec = f"PARTITION BY {spec.key}, block ORDER BY {period_col}"
    merge_exprs = _merge_exprs(totals_df)
    running_exprs = [
        f"{expr} OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS {name}"
        for name, expr in merge_exprs.items()
    ]
    valid_until = f"coalesce(lead({period_col}) OVER ({window_spec}) - 1, {last_period}) AS _until"
    return totals_df.selectExpr(
        spec.key, "block", period_col, valid_until, *running_exprs
    ).selectExpr(
        spec.key,
        "block",
        f"explode(sequence({period_col}, _until)) AS {period_col}",
        *merge_exprs,
    )


def finalize_profile(
    totals_df: DataFrame, spec: ProfileSpec, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Filter totals to eligible entities and pivot them into one column per feature."""
    group_predicates = [f"block = {index}" for index in range(len(spec.blocks))]
    total_cols = {name: name for name in _merge_exprs(totals_df) if name != "qualifies"}
    return _aggregate_features(
        totals_df,
        spec,
        [*group_cols, spec.key],
        "qualifies",
        group_predicates,
        [total_cols] * len(group_predicates),
    )


def unpivot_profile(wide_df: DataFrame, spec: ProfileSpec) -> DataFrame:
    """Unpivot a profile to one row per entity and ``feature_group``, with a ``<statistic>_value`` column per statistic."""

    def group_struct_expr(group: FeatureGroup) -> str:
        fields = [
            f"{quoted(group.column(s)) if s in group.statistics else 'NULL'} AS {s}_value"
            for s in STATISTICS
        ]
        return f"struct({literal(group.name)} AS feature_group, {', '.join(fields)})"

    id_cols = [name for name in wide_df.columns if name not in spec.columns]
    groups_expr = f"transform(array({', '.join(map(group_struct_expr, spec.blocks))}), block -> block)"
    return melt(wide_df, id_cols, groups_expr).select(*id_cols, "value.*")
