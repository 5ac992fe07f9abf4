"""Small column helpers: input checks, guarded ratios, UTC calendar fields, name lookups."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` naming the first column of ``columns`` that ``df`` lacks."""
    present = {name.lower() for name in df.columns}
    for name in columns:
        if name.lower() not in present:
            raise ValueError(f"missing column: {name}")


_KINDS: Mapping[str, tuple[type, ...]] = {
    "string": (T.StringType,),
    "integral": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
    "numeric": (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                T.FloatType, T.DoubleType, T.DecimalType),
}


def require_column_kinds(df: DataFrame, kinds: Mapping[str, str]) -> None:
    """Raise ``ValueError`` naming a column that is missing or not of the expected kind.

    ``kinds`` maps a column name to ``"string"``, ``"integral"`` or ``"numeric"``.
    """
    fields = {f.name.lower(): f for f in df.schema.fields}
    for name, kind in kinds.items():
        field = fields.get(name.lower())
        if field is None:
            raise ValueError(f"missing column: {name}")
        if not isinstance(field.dataType, _KINDS[kind]):
            raise ValueError(
                f"column {name} has type {field.dataType.simpleString()}, expected {kind}"
            )


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL instead of an error when dividing by zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to the start of its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_year_of_epoch(seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))).cast("int")


def greatest_name_per_id(names: DataFrame, id_col: str, name_col: str,
                         out_id: str | None = None, out_name: str | None = None) -> DataFrame:
    """One row per id with the greatest non-NULL name, compared as exact strings.

    Catalogs may list an id twice; reducing them here keeps any later join from
    multiplying rows.  The result is an aggregate, so Spark pre-aggregates it on
    the map side and can broadcast it when its measured size is small.
    """
    return names.groupBy(F.col(id_col).alias(out_id or id_col)).agg(
        F.max(name_col).alias(out_name or name_col)
    )
