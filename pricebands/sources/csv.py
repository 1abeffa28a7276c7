"""CSV scan of listings and the CSV sink of the band report.

Listings delivered as CSV are read as text and cast by column name, because a declared CSV
schema binds by position. Missing-value tokens are mapped to NULL explicitly, and keys may
be spelt as decimals (``12043.0``).
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.functions.expressions import normalize_key, parse_timestamp
from pricebands.sources.files import replace_file
from pricebands.sources.tables import SCHEMAS, BandInputs

# Field texts that mean "missing" in a numeric, boolean or timestamp column.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "<NA>", "NaT", "n/a", "#N/A")
# Field texts that mean true in a boolean column (compared lower-cased); anything else is false.
TRUE_TOKENS = ("true", "1", "1.0")

# Marks an unquoted empty field while reading, so that it reads as NULL while a quoted empty
# field ("") stays an empty string.
_ABSENT = "\u0000absent\u0000"

_READ_OPTIONS = {
    "header": "true",
    "nullValue": _ABSENT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _missing(c: Column) -> Column:
    return c.isNull() | F.trim(c).isin(*NULL_TOKENS)


def _typed(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.LongType):
        return F.when(~_missing(c), normalize_key(F.trim(c)))
    if isinstance(dtype, T.DoubleType):
        # NaN prices keep their NaN so a round trip returns the delivered value.
        return F.when(F.trim(c) == "NaN", F.lit(float("nan"))).when(
            ~_missing(c), F.trim(c).cast("double")
        )
    if isinstance(dtype, T.BooleanType):
        return F.when(~_missing(c), F.lower(F.trim(c)).isin(*TRUE_TOKENS))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(~_missing(c), parse_timestamp(F.trim(c)))
    raise TypeError(f"unsupported column type {dtype}")


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV files with a header and cast each declared column by name.

    Extra columns are ignored; a declared column absent from the header reads as NULL.
    Quoted fields may span lines and double their inner quotes.
    """
    raw = spark.read.options(**_READ_OPTIONS).csv(path)
    present = set(raw.columns)
    cols = []
    for f in schema.fields:
        src = F.col(f"`{f.name}`") if f.name in present else F.lit(None).cast("string")
        cols.append(_typed(src, f.dataType).cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def read_listings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Listings from CSV text files with a header, typed as the ``market_posts`` table."""
    return read_csv_table(spark, path, SCHEMAS["market_posts"])


# The job's input files and, where a header differs from the table's column name, which is which.
CSV_FILES = {"market_posts": "market_posts.csv", "phone_main": "phone_main.csv", "phone_models": "phone_models.csv",
             "price_targets": "models.csv"}
CSV_HEADERS = {"price_targets": {"is important ?": "importance", "lower bound": "lower_text", "upper bound": "upper_text"}}


def read_csv_inputs(spark: SparkSession, folder: str, overrides: DataFrame | None = None) -> BandInputs:
    """The inputs of the band job from a folder of CSV files with their own names and headers."""
    tables = {}
    for name, file in CSV_FILES.items():
        headers = CSV_HEADERS.get(name, {})
        written = {column: header for header, column in headers.items()}
        schema = T.StructType([T.StructField(written.get(f.name, f.name), f.dataType) for f in SCHEMAS[name].fields])
        tables[name] = read_csv_table(spark, f"{folder.rstrip('/')}/{file}", schema).withColumnsRenamed(headers)
    return BandInputs(**tables, band_overrides=overrides)


def plain_number(c: Column) -> Column:
    """A double as text in plain notation (``35311715.0``, never ``3.5311715E7``).

    The text has the shortest digits that read back as the same double.
    """
    text = c.cast("string")

    def part(i: int) -> Column:
        return F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i)

    exponent, fraction = part(4).try_cast("int"), F.regexp_replace(part(3), "0+$", "")
    digits = F.concat(part(2), F.rpad(fraction, F.greatest(exponent, F.length(fraction)), "0"))
    large = F.concat(part(1), F.substring(digits, F.lit(1), exponent + 1), F.lit("."),
                     F.rpad(F.substring(digits, exponent + 2, F.length(digits)), F.greatest(F.length(digits) - exponent - 1, F.lit(1)), "0"))
    small = F.concat(part(1), F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), part(2), fraction)
    return F.when(exponent.isNull(), text).when(exponent >= 0, large).otherwise(small)


def write_report_csv(report: DataFrame, folder: str) -> str:
    """Write a small report as one CSV file with a header, ``<folder>/report.csv``, replacing it.

    Doubles are written in plain notation and NULLs as empty fields. The new file is completed
    under a hidden name and then takes the old one's place in one step, so a reader sees either
    the earlier report or the whole new one.
    """
    cols = []
    for f in report.schema.fields:
        c = F.col(f"`{f.name}`")
        cols.append((plain_number(c) if isinstance(f.dataType, T.DoubleType) else c).alias(f.name))
    unfinished = f"{folder.rstrip('/')}/_unfinished-{uuid4().hex}"
    (
        report.select(*cols)
        .coalesce(1)
        .write
        .option("header", "true")
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(unfinished)
    )
    replace_file(report.sparkSession, unfinished, f"{folder.rstrip('/')}/report.csv")
    return folder


def write_listings_csv(listings: DataFrame, folder: str, column_order=None, rows_per_file: int = 250_000) -> str:
    """Write listings as CSV with a header: keys as decimals, booleans as True/False, NaN as NaN.

    Quoted fields may span lines, so a file can't be split and one task reads all of it. No file
    gets more than ``rows_per_file`` rows, however many there are in all.
    """
    order = column_order or listings.columns
    cols = []
    for name in order:
        dtype = listings.schema[name].dataType if name in listings.columns else T.StringType()
        c = F.col(f"`{name}`") if name in listings.columns else F.lit(None).cast("string")
        if isinstance(dtype, T.LongType):
            c = F.concat(c.cast("string"), F.lit(".0"))
        elif isinstance(dtype, T.BooleanType):
            c = F.when(c, F.lit("True")).when(~c, F.lit("False"))
        elif isinstance(dtype, T.DoubleType):
            c = F.when(F.isnan(c), F.lit("NaN")).otherwise(plain_number(c))
        elif isinstance(dtype, T.TimestampNTZType):
            c = c.cast("string")
        cols.append(c.alias(name))
    (
        listings.select(*cols)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", rows_per_file)
        .option("header", "true")
        .option("escape", '"')
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(folder)
    )
    return folder
