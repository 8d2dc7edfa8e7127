"""Write modes, expressed as the rows to delete from and insert into a table.

The target table is always the probe side of a join, so it is not shuffled when the batch is small
enough for Spark to broadcast. `target_df` is None for a table that has no rows yet.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.operators.keys import Keep, semi_join, not_matching, deduplicate_by_key
from tillhouse.session import checkpoint


@dataclass(frozen=True)
class Change:
    """A change set: delete target rows matching any DataFrame in `removed`, then insert `added`."""

    added: DataFrame
    removed: tuple[DataFrame, ...] = ()

    def survivors(self, target_df: DataFrame) -> DataFrame:
        return reduce(not_matching, self.removed, target_df)

    def apply(self, target_df: DataFrame | None) -> DataFrame:
        return (
            self.added
            if target_df is None
            else self.survivors(target_df).unionByName(self.added)
        )

    def then(self, next_change: Change) -> Change:
        """Return a single change equivalent to applying this one and then `next_change`."""
        return Change(next_change.apply(self.added), self.removed + next_change.removed)


def replace(batch_df: DataFrame, scopes_df: DataFrame) -> Change:
    """Overwrite whole scopes, such as sites or site days. A scope without batch rows is cleared."""
    return Change(batch_df, (scopes_df,))


def insert_missing(
    target_df: DataFrame | None, batch_df: DataFrame, keys: Sequence[str]
) -> Change:
    """Insert the batch rows whose key is not in the target. Existing rows are never updated."""
    if target_df is None:
        return Change(batch_df)
    existing_keys_df = semi_join(
        target_df.select(*keys), batch_df.select(*keys).distinct()
    )
    return Change(not_matching(batch_df, existing_keys_df))


def merge_by_key(
    target_df: DataFrame | None,
    batch_df: DataFrame,
    keys: Sequence[str],
    keep: Keep,
    order_by: str,
    date_col: str | None = None,
) -> Change:
    """Upsert the batch, keeping each key's first or last row by `order_by`, existing or new.

    The merge is idempotent and independent of how rows are split into batches. Superseded rows are
    listed with their `date_col`, so only those days need rewriting.
    """
    deduped_df = deduplicate_by_key(batch_df, keys, keep, order_by)
    if target_df is None:
        return Change(deduped_df)
    deduped_df = checkpoint(deduped_df)
    delete_keys = [*keys, date_col] if date_col and date_col not in keys else keys
    comparison_op = {"first": "<", "last": ">"}[keep]
    matched_df = checkpoint(
        target_df.selectExpr(*delete_keys, f"{order_by} AS stored_order")
        .join(deduped_df.selectExpr(*keys, f"{order_by} AS new_order"), list(keys))
        .selectExpr(
            *delete_keys, f"new_order {comparison_op} stored_order AS displaced"
        )
    )
    upserts_df = not_matching(
        deduped_df, matched_df.filter("NOT displaced").select(*keys)
    )
    return Change(upserts_df, (matched_df.filter("displaced").select(*delete_keys),))
