"""Declared schemas of the job's inputs and a reader that binds columns by name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _B, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.BooleanType(), T.TimestampNTZType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One row per listing as scraped; post_id may repeat when a listing was delivered twice.
    "market_posts": _schema(
        ("post_id", _L), ("phone_id", _L), ("phone_model_id", _L), ("ram", _S),
        ("internal_memory", _S), ("price", _D), ("is_original", _B), ("description", _S),
        ("created_at", _TS),
    ),
    # Later edits and withdrawals of listings; each row is the whole new image of the listing.
    "post_changes": _schema(
        ("change_id", _L), ("post_id", _L), ("changed_at", _TS), ("price", _D),
        ("is_original", _B), ("description", _S), ("is_deleted", _B),
    ),
    # Product families.
    "phone_main": _schema(("phone_id", _L), ("nickname", _S), ("brand", _S)),
    # Variants of a family by RAM and storage.
    "phone_models": _schema(("id", _L), ("phone_id", _L), ("ram", _S), ("internal_memory", _S)),
    # Hand-typed target bands keyed by family name, RAM and storage.
    "price_targets": _schema(
        ("nickname", _S), ("ram", _S), ("internal_memory", _S), ("importance", _S),
        ("lower_text", _S), ("upper_text", _S),
    ),
    # Manual corrections of estimated bands; a NULL factor means 1.
    "band_overrides": _schema(("phone_model_id", _L), ("lower_factor", _D), ("upper_factor", _D)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A pattern naming exactly the table's file or folder, for the file stream source.

    The file stream source lists its input through a glob and rejects a single file path;
    a one-character class keeps the pattern from matching anything but the table itself.
    """
    return f"{base_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema, binding columns by name."""
    schema = SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name)).select(*schema.names)


@dataclass(frozen=True)
class BandInputs:
    """The five inputs of the band job."""

    market_posts: DataFrame
    phone_main: DataFrame
    phone_models: DataFrame
    price_targets: DataFrame
    band_overrides: DataFrame | None = None


def read_inputs(spark: SparkSession, base_dir: str) -> BandInputs:
    return BandInputs(
        market_posts=read_table(spark, base_dir, "market_posts"),
        phone_main=read_table(spark, base_dir, "phone_main"),
        phone_models=read_table(spark, base_dir, "phone_models"),
        price_targets=read_table(spark, base_dir, "price_targets"),
        band_overrides=read_table(spark, base_dir, "band_overrides"),
    )
