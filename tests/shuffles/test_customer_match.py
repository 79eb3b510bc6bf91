"""Test that the match model builds the same groups whether it groups by anchor or uses a separate shuffle."""

import random

from kilnhouse.models.customer_match import MATCH_FIELDS, MatchModel
from kilnhouse.session import materialize
from kilnhouse.sources.extracts import SOURCES
from tests.support import values


def test_counts_and_matches_are_independent_of_skew_threshold(spark, tmp_path):
    choice = random.Random(1).choice
    rows = [
        (
            choice(SOURCES).name,
            i // 2,
            *(choice([None, *"aaaabbcd"]) for _ in MATCH_FIELDS),
        )
        for i in range(80)
    ]
    records_df = materialize(
        spark.createDataFrame(rows, ["source", "customer_id", *MATCH_FIELDS]).coalesce(
            1
        )
    )
    results = []
    for skew_threshold in (0, 20, len(rows)):
        model = MatchModel(spark, f"{tmp_path}/{skew_threshold}", skew_threshold)
        model.train(records_df)
        results.append((values(model.table.read()), values(model.score(records_df))))
    assert results[0][1] and results[0] == results[1] == results[2]
