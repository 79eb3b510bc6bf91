"""Shuffle tests for fact staging."""

from kilnhouse import schemas
from kilnhouse.entities import DIMENSIONS
from kilnhouse.plans.keys import is_resolved, resolve_warehouse_ids
from kilnhouse.plans.staging import stage_facts
from kilnhouse.plans.star import Star
from kilnhouse.sources.parquet import read_table
from tests.support import values


def test_only_unresolved_orders_are_shuffled_and_stored_as_full_rows(
    spark, small_dir, tmp_path, shuffles
):
    staged_df = read_table(spark, small_dir, "src1_wide")
    star = Star.read(spark, small_dir, DIMENSIONS)
    exchanges = shuffles(stage_facts, staged_df, star, str(tmp_path))
    assert sum("customer_address" in columns for columns in exchanges) == 1
    [unresolved_dir] = tmp_path.glob("unresolved_orders/write=*")
    stored_df = spark.read.parquet(str(unresolved_dir))
    columns = schemas.STAGED.names + [f"source_{d.id}" for d in DIMENSIONS]
    assert sorted(stored_df.columns) == sorted(columns)
    expected = values(
        resolve_warehouse_ids(staged_df, star).filter(~is_resolved()), *columns
    )
    assert expected and values(stored_df, *columns) == expected
