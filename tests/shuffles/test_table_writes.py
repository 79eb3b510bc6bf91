"""Shuffle and compression tests for table writes."""

import pyarrow.parquet as pq

from kilnhouse.sources.table import save


def test_partitioned_write_uses_zstd_and_does_not_shuffle(spark, tmp_path, shuffles):
    assert (
        shuffles(
            save,
            spark.range(9).selectExpr("id", "string(id % 2) AS half"),
            str(tmp_path),
            "half",
        )
        == []
    )
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
