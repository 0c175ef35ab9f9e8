"""Pre-load validation and schema inference for delivered CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.dates import parse_date
from loanmart.functions.numbers import DECIMAL_PATTERN
from loanmart.operators.skew import find_hot_keys, salted_join
from loanmart.schemas import FEEDS
from loanmart.sources.csv_files import unquote_field, is_malformed, parse_file_records
from loanmart.sources.scratch import materialise

# One bit per candidate type, narrowest first. A column's mask is the bitwise AND of its values' masks.
_TYPE_BITS = {"int": 1, "bigint": 2, "double": 4, "date": 8}


def _expected_columns() -> Column:
    columns_by_feed = [
        F.when(F.col("feed") == feed.name, F.lit(list(feed.schema)))
        for feed in FEEDS.values()
    ]
    return F.coalesce(*columns_by_feed, F.array())


def _format_missing_names(names: Column, other_names: Column) -> Column:
    return F.array_join(F.sort_array(F.array_except(names, other_names)), ",")


def validate_files(files: DataFrame) -> DataFrame:
    """Report each file's record counts, missing and extra columns, and any earlier file it duplicates.

    A file is valid if no column is missing and every record has as many fields as the header.
    """
    fingerprint = F.concat_ws(":", "feed", F.sha2("content", 256))
    records = parse_file_records(
        files.withColumn("fingerprint", fingerprint), keep_empty_files=True
    )
    file_stats = materialise(
        records.groupBy("file_id", "feed", "fingerprint", "header").agg(
            F.count("fields").alias("record_count"),
            F.count_if(is_malformed()).alias("malformed_count"),
        )
    )
    original_files = file_stats.groupBy("fingerprint").agg(
        F.min("file_id").alias("original")
    )
    hot_keys = find_hot_keys(file_stats, ["fingerprint"])
    header = F.coalesce("header", F.array())
    expected_columns = _expected_columns()
    report = salted_join(
        file_stats, original_files, ["fingerprint"], "inner", hot_keys, ["file_id"]
    ).select(
        "file_id",
        "feed",
        "record_count",
        "malformed_count",
        _format_missing_names(expected_columns, header).alias("missing_columns"),
        _format_missing_names(header, expected_columns).alias("extra_columns"),
        F.nullif("original", "file_id").alias("duplicate_of"),
    )
    return report.withColumn(
        "is_valid", F.expr("missing_columns = '' AND malformed_count = 0")
    )


def _compatible_type_mask(column: str) -> Column:
    text, bits = F.col(column), _TYPE_BITS
    integer_value = F.when(text.rlike(r"^[+-]?+\d++\z"), text).try_cast("bigint")
    return (
        F.when(
            integer_value.between(-(2**31), 2**31 - 1),
            bits["int"] | bits["bigint"] | bits["double"],
        )
        .when(integer_value.isNotNull(), bits["bigint"] | bits["double"])
        .when(text.rlike(rf"^ *+(?:NaN|{DECIMAL_PATTERN}) *+\z"), bits["double"])
        .when(parse_date(column).isNotNull(), bits["date"])
        .when(text.isNotNull(), 0)
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type for each named column in each file, falling back to ``string``."""
    records = parse_file_records(files, keep_empty_files=True)
    cells = records.select(
        "file_id",
        "feed",
        "fields",
        F.posexplode("header").alias("position", "column_name"),
    )
    values = cells.withColumn("field", F.get("fields", "position")).withColumn(
        "value", unquote_field("field")
    )
    column_masks = values.groupBy("file_id", "feed", "column_name", "position").agg(
        F.bit_and(_compatible_type_mask("value")).alias("fits")
    )
    grouped_by_name = column_masks.filter("column_name IS NOT NULL").groupBy(
        "file_id", "feed", "column_name"
    )
    type_mask = F.min_by("fits", "position")
    candidate_types = [
        F.when(type_mask.bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return grouped_by_name.agg(
        F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type")
    )


def summarize_column_types(column_types: DataFrame) -> DataFrame:
    """Count files by feed, column and inferred type. Multiple rows for a column indicate a type conflict."""
    return column_types.groupBy("feed", "column_name", "inferred_type").agg(
        F.count("*").alias("file_count"), F.min("file_id").alias("first_file_id")
    )
