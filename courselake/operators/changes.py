"""Change data capture (CDC): diff table snapshots and merge changes into a table."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.functions.text import matching_condition_names
from courselake.operators.joins import lookup_join
from courselake.operators.ranking import top_n_per_group
from courselake.operators.sizing import fits_broadcast


def compare_states(
    old: DataFrame, new: DataFrame, keys: Sequence[str], compare_cols: Sequence[str]
) -> DataFrame:
    """Return one row per changed key between two snapshots, each unique on non-null ``keys``.

    ``change_type`` is insert, update or delete. For updates, ``changed_columns`` lists which of
    ``compare_cols`` changed. The ``old`` and ``new`` structs hold the before and after rows.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*df.drop(*keys).columns).alias(name))

    return _label_changes(
        pack_values(old, "old").join(pack_values(new, "new"), list(keys), "full"),
        compare_cols,
    )


def compare_snapshots(
    snapshots: DataFrame,
    key: str,
    date_col: str,
    dates: Sequence[date],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Diff consecutive snapshots over the sorted ``dates`` in one pass, as :func:`compare_states`.

    ``snapshots`` must be unique on ``key`` and ``date_col``, so each key's window has at most one
    row per date. Each row is compared with the same key in the previous snapshot, and yields a
    delete if the key is missing from the next one.
    """
    calendar = F.lit([*dates, None]).cast("array<date>")
    next_day = F.get(calendar, F.array_position(calendar, F.col(date_col)).cast("int"))
    key_window = Window.partitionBy(key).orderBy(date_col)
    old_row = F.when(
        F.lag("next_day").over(key_window) == F.col(date_col),
        F.lag("new").over(key_window),
    )
    is_deleted_next = ~F.lead(date_col).over(key_window).eqNullSafe(F.col("next_day"))
    upsert_record = F.struct(date_col, "old", "new")
    delete_record = F.struct(
        F.col("next_day").alias(date_col),
        F.col("new").alias("old"),
        F.lit(None).alias("new"),
    )
    new_row = F.struct(*snapshots.drop(key, date_col).columns)
    pairs = (
        snapshots.select(
            key, date_col, next_day.alias("next_day"), new_row.alias("new")
        )
        .withColumns({"old": old_row, "is_gone_next": is_deleted_next})
        .select(
            key,
            F.inline(
                F.array(upsert_record, F.when(F.col("is_gone_next"), delete_record))
            ),
        )
    )
    return _label_changes(pairs.dropna(subset=date_col), compare_cols)


def _label_changes(pairs: DataFrame, compare_cols: Sequence[str]) -> DataFrame:
    changed_columns = matching_condition_names(
        {
            name: ~F.col("old")[name].eqNullSafe(F.col("new")[name])
            for name in compare_cols
        }
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .when(changed_columns != "", "update")
    )
    return (
        pairs.withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .withColumn(
            "changed_columns", F.when(F.col("change_type") == "update", changed_columns)
        )
    )


def upsert(
    target: DataFrame, source: DataFrame, key: str, update_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target``. Only ``source`` must be unique on ``key``.

    Matched rows take ``update_cols`` from the source. Unmatched source rows are inserted, with
    nulls for missing columns. ``action`` is kept, updated or inserted. The source is read twice,
    so materialize it first if it is expensive to compute.
    """
    row_values = F.struct(*update_cols)
    incoming = source.select(key, row_values.alias("_incoming"))
    merged_values = F.coalesce("_incoming", row_values)
    updated_target = lookup_join(target, incoming, [key]).withColumns(
        {
            "action": F.when(merged_values == row_values, "kept").otherwise("updated"),
            **{name: merged_values[name] for name in update_cols},
        }
    )
    inserts = source.join(target.select(key).distinct(), key, "anti")
    return updated_target.drop("_incoming").unionByName(
        inserts.withColumn("action", F.lit("inserted")), allowMissingColumns=True
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Apply one change per key: deletes remove the key's rows, upserts replace them with one row.

    ``changes`` has ``change_type`` and a subset of the target's columns, and is read several times.
    The remaining columns come from the key's first target row by ``order_by``, if there is one.
    """
    unchanged = lookup_join(target, changes.select(key), [key], "anti")
    upserts = changes.filter(F.col("change_type") != "delete").drop("change_type")
    replaced = lookup_join(target, upserts.select(key), [key], "semi")
    preserved_cols = target.drop(*upserts.columns).columns
    existing = top_n_per_group(replaced, [key], order_by, 1).select(
        key, *preserved_cols
    )
    return unchanged.unionByName(
        upserts.join(existing, key, "left"), allowMissingColumns=True
    )


def merge_by_key(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    reduce: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge new rows into a table unique on ``key``. ``reduce`` must return one row per key.

    If the incoming keys fit in a broadcast, existing rows with other keys are not shuffled.
    """
    incoming_keys = incoming.select(key)
    if not fits_broadcast(incoming_keys):
        return reduce(existing.unionByName(incoming))
    merged = reduce(
        lookup_join(existing, incoming_keys, [key], "semi").unionByName(incoming)
    )
    return lookup_join(existing, incoming_keys, [key], "anti").unionByName(merged)
