"""Mix sources to target weights by sampling whole documents, as exactly as their lengths allow.

Each source is first repeated in full as many times as its target allows. The remainder depends only
on the histogram of document lengths. Sampling the same fraction of every length gives an initial
selection, and a bounded knapsack then adds and removes documents to minimize the distance from the
target. A seeded ordering determines which documents of each length are selected.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    greatest,
    inline,
    least,
    lit,
    nanvl,
    struct,
    when,
    xxhash64,
)

from macroloom.llm.characters import iter_chunks, to_utf8_bytes
from macroloom.llm.documents import DOC_KEY, nest_with_key, key_columns, select_texts
from macroloom.llm.packets import Batches
from macroloom.operators.scaling.joins import SaltedRows
from macroloom.operators.scaling.ranking import with_group_row_number, with_row_number
from macroloom.sources.scratch import ScratchSpace


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn"
    )
    cycle_index = ((col("turn") - 1) % len(cycle)).cast("int")
    return sources.select(
        "source", lit(list(cycle))[cycle_index].cast("double").alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size` and `copies`, plus `source_size` and `target`.

    Size is the number of words, split on ASCII whitespace. A total of `budget` times the corpus size
    is allocated to sources by `weights` (`source`, `weight`). Each target is capped at `max_copies`
    times its source's size, and the excess is redistributed by weight. Duplicate weight entries are
    summed, and a source without a positive weight gets nothing. Null is treated as a regular source.

    Null and empty texts have size 0 and are never selected. Duplicate rows are separate documents,
    and null ids pass through. If two totals are equally close to a target, the lower is chosen. The
    plan is deterministic for the same rows and seed, regardless of partitioning. Other columns are
    ignored, and empty input produces empty output.
    """
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed)
    return plan.select(
        "doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row, with all its columns, as many times as `plan_mix` specifies.

    Rows with the same id, source and text are treated as interchangeable.
    """
    join_keys = [*DOC_KEY, "origin"]
    plan = _build_mix_plan(docs, weights, budget, max_copies, seed).select(
        *join_keys, "copies"
    )
    plan = ScratchSpace(docs.sparkSession, "mix").table(plan.filter("copies > 0"))
    keyed_docs = nest_with_key(docs).select("*", _source_join_key("row.source"))
    joined = SaltedRows.of_table(plan, join_keys).join(
        keyed_docs.dropDuplicates(join_keys)
    )
    return joined.select(inline(array_repeat("row", "copies")))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select so the total is closest to `budget`.

    Lengths must be positive. Ties are broken toward the lower total.
    """
    fraction = budget / int(lengths @ counts)
    selected, carry = np.zeros_like(counts), 0.0
    # Process the longest first, so shorter documents compensate for the rounding error.
    for index in np.argsort(-lengths):
        carry += fraction * counts[index] * lengths[index]
        selected[index] = min(max(round(carry / lengths[index]), 0), counts[index])
        carry -= selected[index] * lengths[index]
    order = np.random.default_rng(abs(seed)).permutation(np.argsort(lengths))
    available = counts - selected
    error = int(lengths @ selected) - budget
    moves = _knapsack(
        lengths[order].tolist(),
        selected[order].tolist(),
        available[order].tolist(),
        error,
    )
    while moves:
        index, delta, moves = moves
        selected[order[index]] += delta
    return selected


def _knapsack(
    lengths: list[int], selected: list[int], available: list[int], initial_error: int
) -> tuple | None:
    """Return the moves that minimize the budget error, as a linked list of (index, 1 or -1, next).

    Uses dynamic programming over balanced fillings (Pisinger, 1999): add a document when under
    budget and remove one when over. This finds the optimum while keeping every total within the
    longest length of the budget, however large the budget is. Documents are removed from the end of
    the initial selection, so the best state for a total is the one with the longest intact prefix.
    """
    cumulative_counts = list(accumulate(selected))
    step = math.gcd(*lengths)
    min_error = min(initial_error % step - step, initial_error % step, key=abs)
    best: dict[int, tuple[int, tuple | None]] = {}

    def relax_states(states: list[tuple]) -> set[int]:
        """Record states and those reachable by removals. Return the improved under-budget errors."""
        improved_errors = set()
        while states and min_error not in best:
            error, prefix_len, moves = states.pop()
            best_prefix_len = best.get(error, (-1,))[0]
            if prefix_len <= best_prefix_len:
                continue
            best[error] = prefix_len, moves
            if error < 0:
                improved_errors.add(error)
            elif prefix_len:
                last_index = bisect_left(cumulative_counts, prefix_len)
                for index in range(
                    bisect_right(cumulative_counts, best_prefix_len), last_index + 1
                ):
                    if selected[index]:
                        new_prefix_len = min(prefix_len, cumulative_counts[index]) - 1
                        states.append(
                            (error - lengths[index], new_prefix_len, (index, -1, moves))
                        )
        return improved_errors

    under_budget = relax_states([(initial_error, cumulative_counts[-1], None)])
    for index, length in enumerate(lengths):
        improved = under_budget
        for _ in range(available[index]):
            if not improved or min_error in best:
                break
            improved = relax_states(
                [(n + length, best[n][0], (index, 1, best[n][1])) for n in improved]
            )
            under_budget.update(improved)
    return best[min(best, key=lambda error: (abs(error), error))][1]


def _source_join_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(col(source_col).cast("string").alias("source")).alias("origin")


def _build_mix_plan(
    docs: DataFrame, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    def compute_quotas(group: pa.Table) -> pa.Table:
        lengths = group["size"].to_numpy()
        counts = group["count"].to_numpy()
        passes = 0
        extra = np.zeros_like(counts)
        has_words = lengths > 0
        if has_words.any():
            passes, remainder = divmod(
                round(group["target"][0].as_py()), int(lengths @ counts)
            )
            extra[has_words] = fit_budget(
                lengths[has_words], counts[has_words], remainder, seed
            )
        result = group.select(["origin", "size", "source_size", "target"])
        return result.append_column("passes", [passes * has_words]).append_column(
            "extra", [extra]
        )

    scratch = ScratchSpace(docs.sparkSession, "mix")
    source_key = _source_join_key("source")
    doc_sizes = select_texts(
        docs, col("doc_id").cast("bigint"), *key_columns(), source_key
    ).mapInArrow(
        _add_sizes,
        "doc_id long, doc long, variant int, origin struct<source:string>, size long",
    )
    doc_sizes = scratch.table(doc_sizes)
    size_counts = scratch.table(doc_sizes.groupBy("origin", "size").count())
    sources = (
        size_counts.groupBy("origin")
        .agg(F.sum(col("size") * col("count")).alias("source_size"))
        .join(
            weights.groupBy(source_key).agg(F.sum("weight").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("weight", greatest(nanvl("weight", lit(0.0)), lit(0.0)))
    )
    # A source has one row per distinct length, so its longest document bounds the group size.
    quotas = (
        size_counts.join(
            _with_targets(scratch.table(sources), budget, max_copies), "origin"
        )
        .groupBy("origin")
        .applyInArrow(
            compute_quotas,
            "origin struct<source:string>, size long, source_size long, target double,"
            "passes long, extra long",
        )
    )
    sampling_order = [xxhash64(*DOC_KEY, lit(seed)), *DOC_KEY]
    ranked = with_group_row_number(
        doc_sizes, ["origin", "size"], sampling_order, "turn"
    )
    salted = SaltedRows(doc_sizes, ["origin", "size"], spread_by=["turn"]).reuse_for(
        ranked
    )
    copies = col("passes") + (col("turn") <= col("extra")).cast("bigint")
    return salted.join(scratch.table(quotas)).withColumn("copies", copies.cast("int"))


def _with_targets(sources: DataFrame, budget: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise tokens per unit weight until no more sources are capped."""
    cap = col("source_size") * float(max_copies)
    tokens_per_weight, previous_count = 0.0, None
    while True:
        is_uncapped = col("weight") * tokens_per_weight < cap
        uncapped_count, uncapped_weight, tokens = sources.select(
            count_if(is_uncapped),
            F.sum(when(is_uncapped, col("weight"))),
            F.sum("source_size") * float(budget)
            - F.sum(when(~is_uncapped, cap).otherwise(0.0)),
        ).first()
        if uncapped_count == previous_count or not uncapped_weight:
            return sources.withColumn(
                "target", least(col("weight") * tokens_per_weight, cap)
            )
        tokens_per_weight = max(tokens_per_weight, tokens / uncapped_weight)
        previous_count = uncapped_count


def _add_sizes(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches):
        sizes = pa.array(
            [len(text.split()) for text in to_utf8_bytes(chunk["text"])], pa.int64()
        )
        yield chunk.drop_columns("text").append_column("size", sizes)
