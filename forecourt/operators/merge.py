"""Upserts implemented as aggregations.

Applying versions to a table one at a time is equivalent to reducing each column with an associative
function, so Spark can use map-side partial aggregation. A stored row records the sort key of the version
each value came from, which lets it be merged like any other version of its key. Any number of incremental
runs, in any order, therefore produce the same table as a single run.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct, xxhash64

from forecourt.functions.base import ColumnOrName
from forecourt.operators.joins import semi_join


@dataclass(frozen=True)
class MergePolicy:
    """Specifies the merge rule for each column.

    latest, first: the value from the latest or first version, even if it is null.
    latest_known, first_known: the latest or first non-null value.
    latest_stated: like latest_known, but values are wrapped in a struct<value> to allow explicit nulls.
    greatest: the maximum value; for flags, whether any version has it set.
    total: the sum.
    united: the sorted, deduplicated union of all arrays.
    """

    latest: Sequence[str] = ()
    latest_known: Sequence[str] = ()
    latest_stated: Sequence[str] = ()
    first: Sequence[str] = ()
    first_known: Sequence[str] = ()
    greatest: Sequence[str] = ()
    total: Sequence[str] = ()
    united: Sequence[str] = ()

    def picks(self) -> dict[str, tuple[str, Sequence[str]]]:
        """Map each sort key column to its aggregate ('max' or 'min') and the columns taken from that version."""
        row_rules = {"latest": ("max", self.latest), "first": ("min", self.first)}
        column_rules = {
            name: ("max", [name]) for name in (*self.latest_known, *self.latest_stated)
        }
        column_rules |= {name: ("min", [name]) for name in self.first_known}
        return {
            f"_at_{name}": rule
            for name, rule in (row_rules | column_rules).items()
            if rule[1]
        }


def merge_versions(
    versions: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    policy: MergePolicy,
) -> DataFrame:
    """Merge versions in the given order into one row per key. Null keys are treated as equal."""
    return merge_versions_into(None, versions, key, order, policy).drop(*policy.picks())


def merge_versions_into(
    stored: DataFrame | None,
    versions: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    policy: MergePolicy,
    stored_is_oldest: bool = False,
) -> DataFrame:
    """Like `merge_versions`, but start from `stored` and keep the sort key columns named by `MergePolicy.picks`.

    A stored value without a sort key is treated as the oldest. With `stored_is_oldest`, every stored value is.
    Stored columns not covered by the policy are passed through unchanged.
    """
    rules = policy.picks()
    aggs = {
        sort_col: f"{agg_func}({sort_col})" for sort_col, (agg_func, _) in rules.items()
    }
    aggs |= {name: f"max({name})" for name in policy.greatest}
    aggs |= {name: f"sum({name})" for name in policy.total}
    aggs |= {
        name: f"sort_array(array_distinct(flatten(collect_set({name}))))"
        for name in policy.united
    }
    unordered_cols = [name for name in aggs if name not in rules]

    def candidate_expr(
        sort_col: str, condition: str, rank: bool, sort_key: str, values: Sequence[str]
    ) -> str:
        return f"if({condition}, struct({rank} AS _rank, {sort_key} AS _at, {', '.join(values)}), NULL) AS {sort_col}"

    def version_expr(sort_col: str, columns: Sequence[str]) -> str:
        condition = (
            "true"
            if columns[0] in (*policy.latest, *policy.first)
            else f"{columns[0]} IS NOT NULL"
        )
        values = [
            f"{name}.value AS {name}" if name in policy.latest_stated else name
            for name in columns
        ]
        return candidate_expr(sort_col, condition, stored_is_oldest, "_place", values)

    def stored_expr(sort_col: str, columns: Sequence[str]) -> str:
        return candidate_expr(
            sort_col,
            " OR ".join(f"{name} IS NOT NULL" for name in (sort_col, *columns)),
            False,
            sort_col,
            columns,
        )

    def select_candidates(
        df: DataFrame, build_expr: Callable[[str, Sequence[str]], str], *extras: str
    ) -> DataFrame:
        ranked_exprs = [
            build_expr(sort_col, columns) for sort_col, (_, columns) in rules.items()
        ]
        return df.selectExpr(*key, *ranked_exprs, *unordered_cols, *extras)

    candidates = select_candidates(
        versions.withColumn("_place", struct(*order)), version_expr
    )
    output_exprs = {
        name: f"{sort_col}.{name}"
        for sort_col, (_, columns) in rules.items()
        for name in columns
    }
    output_exprs |= {name: name for name in unordered_cols} | {
        sort_col: f"{sort_col}._at" for sort_col in rules
    }
    if stored is not None:
        passthrough = [
            name for name in stored.columns if name not in (*key, *output_exprs)
        ]
        stored_candidates = select_candidates(
            stored, stored_expr, f"struct({', '.join(passthrough) or 0}) AS _others"
        )
        candidates = candidates.unionByName(stored_candidates, allowMissingColumns=True)
        aggs["_others"] = "any_value(_others, true)"
        output_exprs |= {name: f"_others.{name}" for name in passthrough}
    # Spark uses a sort-based aggregation here; a leading hash avoids most full-key comparisons.
    merged = candidates.groupBy(xxhash64(*key), *key).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in aggs.items()]
    )
    return merged.selectExpr(
        *key, *[f"{expr} AS {name}" for name, expr in output_exprs.items()]
    )


def merge(
    stored: DataFrame | None, batch: DataFrame, key: Sequence[str], policy: MergePolicy
) -> DataFrame:
    """Return the upserted rows for the keys in `batch`, which must have one row per key and be newer than `stored`.

    The stored table is only filtered by the batch's keys, so it is not shuffled when the batch is small.
    """
    if stored is None:
        return batch
    existing = semi_join(stored, batch, key, null_safe=True).withColumn("_age", lit(0))
    return merge_versions(
        existing.unionByName(batch.withColumn("_age", lit(1))), key, ["_age"], policy
    )


def apply_patches(
    stored: DataFrame,
    inserts: DataFrame,
    patches: DataFrame,
    key: Sequence[str],
    counters: Sequence[str] = (),
) -> DataFrame:
    """Return all `inserts` and the `stored` rows that have a patch, with the patches applied.

    `patches` must have one row per key. Its `counters` columns are added to the current values. Every other
    column is a struct<value> that overwrites the current value, even with null. A null struct means no change.
    """
    fields = [name for name in patches.columns if name not in (*key, *counters)]
    target = semi_join(stored, patches, key).unionByName(inserts)
    updates = {
        name: f"if(_patch.{name} IS NULL, {name}, _patch.{name}.value)"
        for name in fields
    }
    updates |= {name: f"{name} + nvl(_patch.{name}, 0)" for name in counters}
    return (
        target.join(
            patches.select(*key, struct(*fields, *counters).alias("_patch")),
            list(key),
            "left",
        )
        .withColumns({name: F.expr(update) for name, update in updates.items()})
        .drop("_patch")
    )
