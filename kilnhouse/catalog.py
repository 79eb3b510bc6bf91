"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kilnhouse.analytics import craftsmen, customers, marketplace, products, sketches
from kilnhouse.identity import erasure, persons, repair
from kilnhouse.models import (
    anomalies,
    completion_days,
    customer_match,
    nightly,
    order_volume,
    product_type,
    recommendations,
    repeat_purchase,
    segments,
)
from kilnhouse.plans import load_queries, report_queries
from kilnhouse.quality import queries as audits
from kilnhouse.sources import queries as source_queries

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    *(source_queries, load_queries, report_queries, audits),
    *(customers, craftsmen, products, marketplace, sketches, persons, repair, erasure),
    *(
        completion_days,
        repeat_purchase,
        product_type,
        recommendations,
        segments,
        order_volume,
    ),
    *(customer_match, anomalies, nightly),
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the query modules that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
