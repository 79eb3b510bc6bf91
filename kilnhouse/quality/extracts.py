"""Data quality audits of the source extracts and their staging joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilnhouse import schemas
from kilnhouse.entities import DIMENSIONS, Dimension
from kilnhouse.operators.relations import lookup, union_all
from kilnhouse.plans.keys import get_ids_by_natural_key
from kilnhouse.plans.star import Star
from kilnhouse.sources.extracts import SOURCES, Extracts, Source, get_source_members


def reconcile_row_counts(extracts: Extracts) -> DataFrame:
    """Count each source's input, unmatched, joined and distinct order rows, and those shared with other sources."""
    source_dfs = (
        source.join(extracts).withColumn("sender", F.lit(1 << bit))
        for bit, source in enumerate(SOURCES)
    )
    distinct_df = (
        union_all(source_dfs)
        .groupBy(*schemas.STAGED.names)
        .agg(F.bit_or("sender").alias("senders"))
    )
    bitmask_counts_df = distinct_df.groupBy("senders").count()
    source_names = F.lit([source.name for source in SOURCES])
    staged_counts_df = (
        bitmask_counts_df.select("*", F.posexplode(source_names).alias("bit", "source"))
        .filter("bit_get(senders, bit) = 1")
        .selectExpr(
            "source",
            "count AS distinct_rows",
            "if(bit_count(senders) > 1, count, 0) AS shared_rows",
        )
    )
    join_counts_df = union_all(
        _compute_join_cardinality(source, extracts) for source in SOURCES
    )
    metric_columns = (
        "order_rows",
        "unmatched_rows",
        "joined_rows",
        "distinct_rows",
        "shared_rows",
    )
    return (
        join_counts_df.unionByName(staged_counts_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in metric_columns))
    )


def _compute_join_cardinality(source: Source, extracts: Extracts) -> DataFrame:
    """Compute a source's join cardinality by multiplying per-key row counts, without producing the joined rows."""
    orders_df = extracts[source.orders].withColumn("matches", F.lit(1))
    for table, join_key in source.lookups.items():
        key_counts_df = extracts[table].groupBy(*join_key).count()
        orders_df = (
            lookup(orders_df, key_counts_df, join_key, "left")
            .withColumn("matches", F.expr("matches * count"))
            .drop("count")
        )
    return orders_df.select(
        F.lit(source.name).alias("source"),
        F.count("*").alias("order_rows"),
        F.count_if(F.isnull("matches")).alias("unmatched_rows"),
        F.sum("matches").alias("joined_rows"),
    )


def find_unmatched_orders(extracts: Extracts) -> DataFrame:
    """Return the source orders dropped during staging, listed once per lookup table with no matching row."""
    id_columns = ["order_id", "product_id", "craftsman_id", "customer_id"]
    unmatched_df = union_all(
        lookup(
            extracts[source.orders],
            extracts[table].select(*join_key).distinct(),
            join_key,
            "left_anti",
        ).select(F.lit(table).alias("lookup_table"), *id_columns, "order_created_date")
        for source in SOURCES
        for table, join_key in source.lookups.items()
    )
    return unmatched_df.groupBy("lookup_table", *id_columns).agg(
        F.count("*").alias("row_count"),
        F.min("order_created_date").alias("first_created_date"),
    )


def profile_columns(extracts: Extracts) -> DataFrame:
    """Compute exact null, distinct and top-value counts for every column, and maximum lengths for string columns.

    Each table is scanned once and unpivoted into (column, value) pairs, which are counted with map-side aggregation.
    """
    columns = [(table, field) for table, df in extracts.items() for field in df.schema]
    unpivoted_dfs = []
    for table, df in extracts.items():
        stack_args = [
            f"{index}, string({field.name})"
            for index, (field_table, field) in enumerate(columns)
            if field_table == table
        ]
        unpivoted_dfs.append(
            df.selectExpr(
                f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (number, value)"
            )
        )
    stats_df = (
        union_all(unpivoted_dfs)
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
            F.expr("count(value) AS distinct_count"),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_count"),
            F.expr("sum(count) FILTER (WHERE value = '') AS empty_count"),
            F.expr("max(length(value)) AS max_length"),
        )
    )
    # Left join from the full column list so that columns of empty tables still appear in the profile.
    column_structs = ", ".join(
        f"struct{(table, field.name, field.dataType == schemas.TEXT)}"
        for table, field in columns
    )
    columns_df = stats_df.sparkSession.sql(
        f"SELECT posexplode(array({column_structs})) AS (number, listed)"
    )
    return columns_df.join(stats_df, "number", "left").selectExpr(
        "listed.col1 AS table_name",
        "listed.col2 AS column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count", "top_count")
        ),
        "if(listed.col3, coalesce(empty_count, 0), NULL) AS empty_count",
        "if(listed.col3, max_length, NULL) AS max_length",
    )


def build_id_crosswalk(extracts: Extracts, star: Star) -> DataFrame:
    """Map each source's member IDs to warehouse surrogate keys, or to null for members not in the warehouse."""
    crosswalk_df = union_all(
        _build_dimension_crosswalk(extracts, star, dimension)
        for dimension in DIMENSIONS
    )
    return crosswalk_df.groupBy("source", "entity", "source_id", "warehouse_id").agg(
        F.sum("count").alias("row_count")
    )


def _build_dimension_crosswalk(
    extracts: Extracts, star: Star, dimension: Dimension
) -> DataFrame:
    members_df = get_source_members(extracts, dimension).withColumnRenamed(
        dimension.id, "source_id"
    )
    counts_df = members_df.groupBy("source", "source_id", *dimension.key).count()
    return lookup(
        counts_df, get_ids_by_natural_key(star, dimension), dimension.key, "left"
    ).selectExpr(
        "source",
        f"'{dimension.name}' AS entity",
        "source_id",
        f"{dimension.id} AS warehouse_id",
        "count",
    )
