"""Audit document filter interactions: what each filter removes under every ordering, and its Shapley value.

The corpus is first aggregated to one count per combination of failed filters. These counts define a cooperative game
in which the value of a coalition of filters is the number of documents that fail any of them. Each step of an ordering
is the difference between two coalition values, and a filter's Shapley value is its marginal contribution to the game's
potential (Hart and Mas-Colell, 1989). No ordering is actually executed, so their cost is independent of corpus size.

A coalition is a bitmask with one bit per filter, and a game is an array of coalition values indexed by bitmask.
"""

import json
import math
from collections.abc import Mapping
from functools import reduce
from itertools import permutations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftalk.llm.frames import column, text_or_empty
from shelftalk.operators.joins import lookup_join
from shelftalk.workspace import materialize

_MAX_FILTERS = 7
_STEPS_SCHEMA = "array<struct<filter_order string, step int, filter string, member int, earlier int>>"


def text_flaws(
    docs_df: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    group_col: str = "lang",
    *,
    min_words: int = 100,
    min_distinct_percent: int = 80,
    max_uppercase_percent: int = 10,
    symbol_pattern: str = "[#$%&*|]",
) -> DataFrame:
    """Return each row's key and group, as ``key`` and ``part``, with failure flags for five common quality filters.

    ``short``: too few words, split on ASCII whitespace. ``repetitive``: too few distinct words (case-sensitive).
    ``shouting``: too many characters are A-Z. ``symbolic``: ``symbol_pattern`` matches. ``copied``: a row with a
    smaller key, in any group, has the same text.

    Null text is treated as empty. Rows that share a key are not duplicates of each other, and rows with a null key are
    excluded from duplicate detection. Other columns are ignored. Texts are read once, in full, and only their digests
    are shuffled.
    """
    text, words = F.col("text"), F.col("words")
    uppercase_count = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    texts_df = docs_df.select(
        column(key_col), column(group_col), text_or_empty(text_col)
    ).toDF("key", "part", "text")
    flags_df = texts_df.withColumn(
        "words", F.array_remove(F.split(text, r"\s+"), "")
    ).select(
        "key",
        "part",
        (F.size(words) < min_words).alias("short"),
        (
            _excess_over_percent(
                min_distinct_percent, F.size(F.array_distinct(words)), F.size(words)
            )
            < 0
        ).alias("repetitive"),
        (
            _excess_over_percent(max_uppercase_percent, uppercase_count, F.length(text))
            > 0
        ).alias("shouting"),
        text.rlike(symbol_pattern).alias("symbolic"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    flags_df = materialize(flags_df, "text-flaws")
    originals_df = flags_df.groupBy("digest").agg(
        F.min("key").alias("original"), F.count("*").alias("copies")
    )
    is_duplicate = F.coalesce(F.col("key") > F.col("original"), F.lit(False))
    result_df = lookup_join(
        flags_df, originals_df.filter(F.col("copies") > 1), ["digest"], "left"
    ).withColumn("copied", is_duplicate)
    return result_df.drop("digest", "original", "copies")


def _excess_over_percent(percent: int, count: Column, total: Column) -> Column:
    """Return the amount by which ``count`` exceeds ``percent`` percent of ``total``, multiplied by 100."""
    return count.cast("long") * 100 - total.cast("long") * percent


def audit_filters(
    df: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return removal counts for each group (``part``), ``filter_order`` and ``step``, along with the step's ``filter``.

    ``filters`` maps single-letter names to failure conditions. The counts, including zeros, are: ``kept``, rows
    remaining after the step; ``removed``, rows it removes; ``redundant``, rows that fail its filter but were already
    removed; ``unique_fails``, rows that fail only this filter; for each name in ``losses``, removed rows that match its
    condition; and ``shapley``, the filter's removals summed over all orderings, which equals its Shapley value times
    the number of orderings.

    A null condition is treated as false, and a null group key as the empty string. Duplicate rows are all counted.
    Only the columns referenced by the expressions are read. Empty input has no groups and produces no rows.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(len(name) != 1 for name in filters):
        raise ValueError(
            f"give 1 to {_MAX_FILTERS} filters, each named by one letter; got {list(filters)}"
        )
    num_filters, losses = len(filters), dict(losses or {})
    grand_coalition = F.lit(2**num_filters - 1)
    loss_game_cols = {name: f"loss_game_{i}" for i, name in enumerate(losses)}
    count_conditions = {"game": F.lit(True)} | {
        loss_game_cols[name]: condition for name, condition in losses.items()
    }

    failure_mask = reduce(
        add,
        (
            F.when(fails, 1 << bit).otherwise(0)
            for bit, fails in enumerate(filters.values())
        ),
    )
    group_name = F.coalesce(group_key.cast("string"), F.lit(""))
    flags_df = df.select(group_name, failure_mask, *count_conditions.values()).toDF(
        "part", "failed", *count_conditions
    )
    counts_df = flags_df.groupBy("part", "failed").agg(
        *(F.count_if(name).alias(name) for name in count_conditions)
    )
    games_df = (
        counts_df.groupBy("part")
        .agg(
            F.sum("game").alias("documents"),
            F.collect_list(F.struct("failed", *count_conditions)).alias("tallies"),
        )
        .withColumns(
            {
                name: _coalition_values(F.col("tallies"), name, num_filters)
                for name in count_conditions
            }
        )
        .withColumn("potential", _potentials(F.col("game"), num_filters))
    )

    member, predecessors, game, potential = map(
        F.col, ("member", "earlier", "game", "potential")
    )

    def marginal_contribution(values: Column, coalition: Column) -> Column:
        return values[coalition + member] - values[coalition]

    return games_df.select("*", F.inline(_steps("".join(filters)))).select(
        "part",
        "filter_order",
        "step",
        (F.col("documents") - game[predecessors + member]).alias("kept"),
        marginal_contribution(game, predecessors).alias("removed"),
        (game[member] - marginal_contribution(game, predecessors)).alias("redundant"),
        marginal_contribution(game, grand_coalition - member).alias("unique_fails"),
        *(
            marginal_contribution(F.col(loss_game_cols[name]), predecessors).alias(name)
            for name in losses
        ),
        marginal_contribution(potential, grand_coalition - member).alias("shapley"),
        "filter",
    )


def rank_filter_orders(audit_df: DataFrame, costs: Mapping[str, float]) -> DataFrame:
    """Rank each ``filter_order`` in :func:`audit_filters` output by its total ``cost`` across groups, cheapest first.

    All orderings keep the same documents, but each filter incurs its entry in ``costs`` for every document it
    evaluates. The audit accounts for overlap between filters, so the first ordering is the true optimum, which greedy
    sorting by cost per removal can miss. Costs are rounded to nine decimal places and must be below 10**8. Ties are
    broken by name. A missing cost raises an error when the result is evaluated. An empty audit produces no rows.
    """
    cost_cases = (
        F.when(F.col("filter") == name, float(cost)) for name, cost in costs.items()
    )
    unit_cost = F.coalesce(
        *cost_cases,
        F.raise_error(F.concat(F.lit("no cost was given for filter "), "filter")),
    )
    # Decimal sums do not depend on summation order, so equal costs tie exactly.
    total_cost = F.sum(
        (F.col("kept") + F.col("removed")) * unit_cost.cast("decimal(17, 9)")
    )
    return (
        audit_df.groupBy("filter_order")
        .agg(total_cost.cast("double").alias("cost"))
        .orderBy("cost", "filter_order")
    )


def _coalition_values(
    mask_counts: Column, count_field: str, num_filters: int
) -> Column:
    def coalition_value(coalition: Column) -> Column:
        matching_counts = F.filter(
            mask_counts, lambda entry: entry["failed"].bitwiseAND(coalition) != 0
        )
        return F.aggregate(
            matching_counts,
            F.lit(0).cast("long"),
            lambda acc, entry: acc + entry[count_field],
        )

    return F.transform(F.sequence(F.lit(0), F.lit(2**num_filters - 1)), coalition_value)


def _potentials(game: Column, num_filters: int) -> Column:
    """Compute each coalition's potential: its value plus its leave-one-out subsets' potentials, divided by its size.

    Potentials are scaled by the number of orderings to keep them integral. A coalition's bitmask is greater than those
    of its proper subsets, so a single ascending pass evaluates the recurrence.
    """

    def append_potential(potentials: Column, coalition: Column) -> Column:
        members = F.filter(
            F.lit([1 << bit for bit in range(num_filters)]),
            lambda bit: coalition.bitwiseAND(bit) != 0,
        )
        scaled_value = game[coalition] * math.factorial(num_filters)
        total = F.aggregate(
            members,
            scaled_value,
            lambda acc, member: acc + potentials[coalition - member],
        )
        return F.array_append(
            potentials, F.call_function("div", total, F.size(members).cast("long"))
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(2**num_filters - 1)),
        F.array(F.lit(0).cast("long")),
        append_potential,
    )


def _steps(filter_names: str) -> Column:
    """List every step of every ordering, with bitmasks for its filter (``member``) and predecessors (``earlier``)."""
    bits = {name: 1 << bit for bit, name in enumerate(filter_names)}
    steps = [
        {"filter_order": "".join(order), "step": i + 1, "filter": name}
        | {"member": bits[name], "earlier": sum(map(bits.get, order[:i]))}
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    return F.from_json(F.lit(json.dumps(steps)), _STEPS_SCHEMA)
