"""Mix sources to target weights using pivotal sampling (dependent rounding), entirely in Spark SQL.

A source's target determines a fractional number of copies shared by all its documents. The integer part is always
included. To round the fractional part, documents are paired and probability mass is transferred between them, in a
random direction that preserves both expectations, until one has an inclusion probability of 0 or 1 (Deville and Tillé,
1998). Mass is measured in words, so each step also preserves the source's total. Each group of documents leaves one
undecided, and these residuals are combined in a tree reduction. Only the final residual is rounded independently, so
a source deviates from its target by less than one document.
"""

from collections.abc import Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.frames import (
    null_safe_id,
    pack_columns,
    stored,
    unpack_columns,
    split_words,
)
from tierforge.operators.lookup import lookup_join
from tierforge.operators.ordering import with_position

Weights = Mapping[str | None, float] | Sequence[float]

# Fixed-point scale (units per word). Integer mass lets a pivotal step reach a probability of exactly 0 or 1.
_PARTS = 2**20


def _source_key(source: Column) -> Column:
    """Return a null-safe join key that sorts sources by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def _deterministic_uniform(*hash_inputs: Column | int) -> Column:
    """Return a uniform value in [0, 1) that depends only on the inputs, so task retries produce the same value."""
    return F.shiftrightunsigned(F.xxhash64(*map(F.lit, hash_inputs)), 11) / 2**53


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if (
        not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError("Weights must be given, and none may be negative.")
    if isinstance(weights, Mapping):
        keys = F.array(*[_source_key(F.lit(name)) for name in weights])
        weight_map = F.map_from_arrays(
            keys, F.lit([float(weight) for weight in weights.values()])
        )
        return sources.withColumn(
            "weight", F.coalesce(F.try_element_at(weight_map, "source_key"), F.lit(0.0))
        )
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        ((F.col("position") - 1) % len(weights)).cast("int")
    ]
    return (
        with_position(sources, [], ["source_key"])
        .withColumn("weight", round_robin_weight)
        .drop("position")
    )


def _with_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Allocate the word budget by weight, capping each source and redistributing the excess until none remains."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining_budget = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(cap, weight * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def _pivotal_step(state: Column, next_unit: Column, random_value: Column) -> Column:
    """Apply one pivotal sampling step to a group's undecided document and its next document."""
    current_unit = state["undecided"]
    gain = F.least(current_unit["room"] - current_unit["mass"], next_unit["mass"])
    loss = F.least(current_unit["mass"], next_unit["room"] - next_unit["mass"])
    transfer = F.when(random_value * (gain + loss) < loss, gain).otherwise(-loss)
    updated_units = [
        unit.withField("mass", unit["mass"] + delta)
        for unit, delta in ((current_unit, transfer), (next_unit, -transfer))
    ]

    def update_state(pair: Column) -> Column:
        is_first_decided = (pair[0]["mass"] % pair[0]["room"] == 0).cast("int")
        decided = pair[1 - is_first_decided]
        undecided = pair[is_first_decided]
        selected_ids = F.when(
            decided["mass"] > 0, F.array_append(state["chosen"], decided["id"])
        ).otherwise(state["chosen"])
        return F.struct(undecided.alias("undecided"), selected_ids.alias("chosen"))

    # Bind the pair to a lambda variable so it is evaluated once, no matter how often it is referenced.
    return F.transform(F.array(F.array(*updated_units)), update_state)[0]


def _round_groups(candidates: DataFrame, seed: int, level: int) -> DataFrame:
    """Return one row per source and tree node, with its ``chosen`` documents and the one left ``undecided``."""
    units = F.col("units")
    initial_state = F.struct(
        units[0].alias("undecided"), F.array().cast("array<long>").alias("chosen")
    )
    remaining_units = F.slice(units, 2, F.size(units))
    final_state = F.aggregate(
        remaining_units,
        initial_state,
        lambda state, unit: _pivotal_step(
            state, unit, _deterministic_uniform(seed, level, unit["id"])
        ),
    )
    groups = candidates.groupBy("source_key", "node").agg(
        F.sort_array(F.collect_list("unit")).alias("units")
    )
    return groups.select("source_key", "node", F.inline(F.array(final_state)))


def _select_rounded_up_docs(
    units: DataFrame, max_docs_per_source: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the documents whose fractional copy is rounded up to a full copy."""
    capacity = F.col("size") * _PARTS
    candidates = units.select(
        "source_key",
        F.pmod(
            F.xxhash64(F.lit(seed), "id"), F.ceil(F.col("n_documents") / fan_in)
        ).alias("node"),
        F.struct(
            "id",
            capacity.alias("room"),
            F.round(capacity * F.col("fraction")).cast("long").alias("mass"),
        ).alias("unit"),
    )
    selected = units.select("source_key", "id").limit(0)
    for level in count(1):
        level_results = stored(_round_groups(candidates, seed, level))
        selected = selected.union(
            level_results.select("source_key", F.explode("chosen"))
        )
        candidates = level_results.selectExpr(
            "source_key", f"node div {fan_in} AS node", "undecided AS unit"
        )
        if fan_in**level >= max_docs_per_source:
            residuals = candidates.select("source_key", "unit.*")
            is_selected = _deterministic_uniform(seed, 0, F.col("id")) * F.col(
                "room"
            ) < F.col("mass")
            return selected.union(
                residuals.filter(is_selected).select("source_key", "id")
            )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    fan_in: int = 128,
) -> DataFrame:
    """Return each document's id, source, ``size`` in words, ``source_size``, source ``target`` and ``copies``.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a list assigned round-robin
    to the sources in code-point order. The targets sum to ``share`` of the total word count, subject to ``max_copies``.
    The plan depends only on the rows and the seed, not on row order or partitioning. Each node of the reduction tree
    processes about ``fan_in`` documents.

    A null source is treated as a separate source and sorts last. Null and empty texts have size 0 and get only the
    integer part of their source's sampling rate. Rows with the same source and id, including a null id, get the same
    number of copies.
    """
    doc_sizes = stored(
        docs.select(
            F.struct(key, source).alias("given"),
            null_safe_id(key).alias("id"),
            _source_key(F.col(source)).alias("source_key"),
            F.size(split_words(text)).cast("long").alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("source_key").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_documents")
    )
    sources = _with_targets(
        stored(_with_weights(source_totals, weights)), share, max_copies
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    source_rates = sources.withColumns(
        {
            "whole": F.floor(rate),
            "fraction": rate % 1,
            "frequency": F.col("n_documents"),
        }
    )
    docs_with_rates = lookup_join(doc_sizes, source_rates, ["source_key"], "frequency")

    units = (
        docs_with_rates.filter("fraction > 0 AND size > 0")
        .groupBy("source_key", "id", "fraction", "n_documents")
        .agg(F.sum("size").alias("size"))
    )
    max_docs_per_source = sources.agg(F.max("n_documents")).first()[0] or 0
    extra_copies = _select_rounded_up_docs(
        units, max_docs_per_source, seed, fan_in
    ).withColumn("extra", F.lit(1))
    return docs_with_rates.join(extra_copies, ["source_key", "id"], "left").selectExpr(
        "given.*",
        "size",
        "source_size",
        "target",
        "int(whole + coalesce(extra, 0)) AS copies",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """Replicate each document as specified by :func:`plan_mix`, adding a zero-based ``copy`` index."""
    join_keys = {"id": null_safe_id(key), "source_key": _source_key(F.col(source))}
    copy_counts = plan.filter("copies > 0").select(
        *[column.alias(name) for name, column in join_keys.items()], "copies"
    )
    joined = pack_columns(docs, **join_keys).join(
        copy_counts.distinct(), list(join_keys)
    )
    return unpack_columns(
        joined, copy=F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
