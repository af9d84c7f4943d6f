"""Table changes on immutable DataFrames: each returns a new DataFrame and never edits its input.

A row whose filter is unknown (null) is neither updated nor deleted. Patches may write null,
so patch columns are wrapped: a null struct means "not set", ``struct(null)`` means "set null".
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetstate.operators.filters import condition, is_everything, matches


def _literal_like(df: DataFrame, name: str, value: Any):
    return F.lit(value).cast(df.schema[name].dataType)


def update_where(df: DataFrame, record: dict[str, Any], spec: Any) -> DataFrame:
    """Set literal values on every row matching ``spec``; the filter sees the old values.

    ``{}`` matches every row; any other document that reduces to nothing is rejected.
    """
    if not is_everything(spec) and spec is not None and _reduces_to_nothing(spec):
        raise ValueError("the filter constrains nothing; pass {} to update every row")
    hit = matches(spec)
    return df.withColumns({c: F.when(hit, _literal_like(df, c, v)).otherwise(F.col(c))
                           for c, v in record.items()})


def _reduces_to_nothing(spec: Any) -> bool:
    return condition(spec) is None


def delete_where(df: DataFrame, spec: Any) -> DataFrame:
    """Remove rows matching ``spec``; ``{}`` removes every row, unknown rows stay."""
    if is_everything(spec):
        return df.limit(0)
    if _reduces_to_nothing(spec):
        raise ValueError("the filter constrains nothing; pass {} to delete every row")
    return df.filter(~matches(spec))


def patch_column(value_col) -> Any:
    """Wrap a patch value so that null can be written: struct(v)."""
    return F.struct(value_col.alias("v"))


def update_by_id(df: DataFrame, patches: DataFrame, key: str = "id") -> DataFrame:
    """Apply patches by key. ``patches`` has ``key`` plus one wrapped column per patchable field
    (null = leave alone, ``struct(v)`` = write v, v may be null). Unknown keys do nothing and
    the key itself never changes. Patches must have at most one row per key.
    """
    fields = [c for c in patches.columns if c != key]
    p = patches.select(F.col(key).alias("_pk"), *[F.col(c).alias(f"_p_{c}") for c in fields])
    joined = df.join(p, df[key] == p["_pk"], "left")
    out = joined.withColumns({
        c: F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v").cast(df.schema[c].dataType))
            .otherwise(F.col(c))
        for c in fields
    })
    return out.select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, key: str,
           update_cols: list[str], insert_defaults: dict[str, Any] | None = None) -> DataFrame:
    """Upsert ``source`` (one row per key) into ``target``.

    Every target row whose key is in the source takes the source's ``update_cols``; other target
    rows stay. Source keys absent from the target are inserted, with ``insert_defaults`` (or
    null) for the target columns the source lacks.
    """
    insert_defaults = insert_defaults or {}
    src = source.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_u_{c}") for c in update_cols])
    updated = (target.join(src, target[key] == src["_k"], "left")
               .withColumns({c: F.when(F.col("_k").isNotNull(), F.col(f"_u_{c}"))
                             .otherwise(F.col(c)) for c in update_cols})
               .select(*target.columns))
    new = source.join(target.select(key).distinct(), on=key, how="left_anti")
    inserted = new.select(*[
        (F.col(c) if c in source.columns
         else F.lit(insert_defaults.get(c))).cast(target.schema[c].dataType).alias(c)
        for c in target.columns
    ])
    return updated.unionByName(inserted)


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, order: str) -> DataFrame:
    """Add ``rows`` whose key is in neither the target nor an earlier row to add.

    ``order`` ranks the rows to add; the first of repeated keys wins. Existing rows never change.
    """
    first = (rows.groupBy(key)
             .agg(F.min_by(F.struct(*[c for c in rows.columns if c != key]), F.col(order))
                  .alias("_r"))
             .select(key, "_r.*"))
    new = first.join(target.select(key).distinct(), on=key, how="left_anti")
    return target.unionByName(new.select(*target.columns))


def append_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows matching columns by name; columns one side lacks are null."""
    return target.unionByName(rows, allowMissingColumns=True)
