"""Named queries over the source extracts."""

from pyspark.sql import DataFrame, SparkSession

from kilnhouse.sources.extracts import (
    EXTERNAL_SOURCE,
    THREE_TABLE_SOURCE,
    TWO_TABLE_SOURCE,
    WIDE_SOURCE,
    Source,
    read_extracts,
    get_staged_orders,
)


def stage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The orders of all four sources in one shape, without repeats."""
    return get_staged_orders(read_extracts(spark, data_dir))


def src_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct orders from the source with a single wide table."""
    return _stage_source(spark, data_dir, WIDE_SOURCE)


def src_two_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct orders from the source with separate product and order tables."""
    return _stage_source(spark, data_dir, TWO_TABLE_SOURCE)


def src_three_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct orders from the source with separate order, craftsman and customer tables."""
    return _stage_source(spark, data_dir, THREE_TABLE_SOURCE)


def src_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct orders from the external source."""
    return _stage_source(spark, data_dir, EXTERNAL_SOURCE)


def _stage_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    return source.join(read_extracts(spark, data_dir, [source])).distinct()
