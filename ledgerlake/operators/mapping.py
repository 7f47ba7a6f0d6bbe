"""Schema repair: declarative mapping, mixed-kind columns and all-null fields.

``apply_mapping`` is a single projection. ``resolve_choice`` and
``drop_null_fields`` depend on the data, so each runs one aggregate pass that
returns a single row of flags or counts; the pass is skipped when no column is
a candidate.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_timestamp
from ledgerlake.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_decimal,
    parse_long,
    trim_space,
)

# Accepted type names (case-insensitive) and the Spark type each maps to.
TYPE_NAMES = {
    "long": "bigint",
    "bigint": "bigint",
    "int": "int",
    "integer": "int",
    "short": "smallint",
    "smallint": "smallint",
    "byte": "tinyint",
    "tinyint": "tinyint",
    "double": "double",
    "float": "float",
    "string": "string",
    "timestamp": "timestamp_ntz",
    "timestamp_ntz": "timestamp_ntz",
    "date": "date",
    "boolean": "boolean",
}

_INTEGRAL = {"bigint", "int", "smallint", "tinyint"}
_FRACTIONAL = {"double", "float"}


def spark_type(name: str) -> str:
    """The Spark type for a mapping type name; names are case-insensitive."""
    key = name.strip().lower()
    if key.startswith("decimal"):
        return key
    if key not in TYPE_NAMES:
        raise ValueError(f"unknown type name in mapping: {name!r}")
    return TYPE_NAMES[key]


def convert(c: Column, source_type: T.DataType, target: str) -> Column:
    """Convert a column to ``target``; a value that does not convert becomes NULL.

    Text follows the ledger rules: integers are an optional sign and digits,
    fractions are plain decimal numbers (an exponent allowed), timestamps are
    the ``yyyy-MM-dd[ HH:mm:ss[.f]]`` form of a real calendar time.
    """
    if isinstance(source_type, T.StringType):
        if target in _INTEGRAL:
            return parse_long(c).try_cast(target)
        if target in _FRACTIONAL or target.startswith("decimal"):
            return parse_decimal(c, allow_exponent=True).try_cast(target)
        if target == "timestamp_ntz":
            return parse_timestamp(c)
        if target == "date":
            return parse_timestamp(c).cast("date")
        if target == "string":
            return c
    if target == "timestamp_ntz" and isinstance(source_type, T.TimestampNTZType):
        return c
    return c.try_cast(target)


def apply_mapping(
    df: DataFrame,
    mappings: Iterable[tuple[str, str, str, str]],
    strict: bool = False,
    passthrough: Sequence[str] = (),
) -> DataFrame:
    """Select, rename and cast columns from ``(source, source_type, target, target_type)`` entries.

    Output columns follow mapping order and unlisted columns are dropped,
    except those named in ``passthrough``, which follow unchanged. A value
    that cannot be cast becomes NULL, or fails the job when ``strict``. A
    mapping that names a missing column always fails.
    """
    fields = {f.name: f for f in df.schema.fields}
    cols = []
    for source, _source_type, target, target_type in mappings:
        if source not in fields:
            raise ValueError(f"mapping names a missing column: {source!r}")
        src = F.col(f"`{source}`")
        out = convert(src, fields[source].dataType, spark_type(target_type))
        if strict:
            out = F.when(
                src.isNotNull() & out.isNull(),
                F.raise_error(F.concat(F.lit(f"cannot cast {source} to {target_type}: "), src.cast("string"))),
            ).otherwise(out)
        cols.append(out.alias(target))
    return df.select(*cols, *[F.col(f"`{c}`") for c in passthrough])


# Kinds of text values, in the order they are tried and in which struct fields appear.
KINDS = ("long", "double", "string")


def value_kind(c: Column) -> Column:
    """The first kind a text value fits: ``long``, ``double`` or ``string``; NULL for NULL.

    A whole number too large for a long is a double.
    """
    t = trim_space(c)
    return (
        F.when(c.isNull(), F.lit(None))
        .when(F.regexp_like(t, F.lit(INTEGER_PATTERN)) & parse_long(c).isNotNull(), F.lit("long"))
        .when(F.regexp_like(t, F.lit(DECIMAL_PATTERN)), F.lit("double"))
        .otherwise(F.lit("string"))
    )


def _kind_value(c: Column, kind: str) -> Column:
    if kind == "long":
        return parse_long(c)
    if kind == "double":
        return parse_decimal(c)
    return c


def resolve_choice(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Turn text columns holding several kinds of values into structs.

    For each candidate text column, one aggregate pass finds which kinds occur.
    With two or more kinds the value becomes a struct with one field per kind
    present (order long, double, string) and exactly its own field set; with
    one kind the column takes that plain type. NULL stays NULL.
    """
    string_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    candidates = [c for c in (columns if columns is not None else string_cols) if c in string_cols]
    if not candidates:
        return df
    flags = []
    for i, name in enumerate(candidates):
        kind = value_kind(F.col(f"`{name}`"))
        for kind_name in KINDS:
            flags.append(F.max(F.when(kind == kind_name, F.lit(1)).otherwise(F.lit(0))).alias(f"k{i}_{kind_name}"))
    present = df.agg(*flags).first()
    replaced = {}
    for i, name in enumerate(candidates):
        kinds = [k for k in KINDS if present[f"k{i}_{k}"] == 1]
        src = F.col(f"`{name}`")
        if len(kinds) >= 2:
            kind = value_kind(src)
            fields = [F.when(kind == k, _kind_value(src, k)).alias(k) for k in kinds]
            replaced[name] = F.when(src.isNotNull(), F.struct(*fields))
        elif kinds == ["long"]:
            replaced[name] = parse_long(src)
        elif kinds == ["double"]:
            replaced[name] = parse_decimal(src)
    return df.withColumns(replaced) if replaced else df


def _leaf_paths(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    paths = []
    for f in schema.fields:
        path = prefix + (f.name,)
        paths.append(path)
        if isinstance(f.dataType, T.StructType):
            paths.extend(_leaf_paths(f.dataType, path))
    return paths


def _path_col(path: tuple[str, ...]) -> Column:
    c = F.col(f"`{path[0]}`")
    for name in path[1:]:
        c = c.getField(name)
    return c


def drop_null_fields(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop columns and nested struct fields that are NULL on every row; never drop rows.

    One aggregate pass counts non-null values of every column and nested field.
    Columns named in ``keep`` stay even when all NULL; an input without rows
    keeps its schema.
    """
    keep = set(keep)
    paths = [p for p in _leaf_paths(df.schema) if p[0] not in keep]
    if not paths:
        return df
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(_path_col(p)).alias(f"n{i}") for i, p in enumerate(paths)],
    ).first()
    if counts["rows"] == 0:
        return df
    empty = {p for i, p in enumerate(paths) if counts[f"n{i}"] == 0}
    return df.select(*_prune(df.schema, (), empty))


def _prune(schema: T.StructType, prefix: tuple[str, ...], empty: set[tuple[str, ...]]) -> list[Column]:
    cols = []
    for f in schema.fields:
        path = prefix + (f.name,)
        if path in empty:
            continue
        if isinstance(f.dataType, T.StructType) and any(p[: len(path)] == path and p != path for p in empty):
            inner = _prune(f.dataType, path, empty)
            if not inner:
                continue
            parent = _path_col(path)
            cols.append(F.when(parent.isNotNull(), F.struct(*inner)).alias(f.name))
        else:
            cols.append(_path_col(path).alias(f.name))
    return cols
