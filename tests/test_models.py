"""Tests for the models: holdout accuracy, temporal data leakage and edge cases."""

import math
import random
import string
from datetime import date, datetime, timedelta
from itertools import islice, permutations

import numpy as np
import pytest

from kilnhouse.analytics.sql import PRODUCT_ORDERS
from kilnhouse.models.anomalies import compute_anomaly_scores, order_anomaly_scores
from kilnhouse.models.completion_days import completion_days_model
from kilnhouse.models.customer_match import (
    AGREEMENT_PATTERNS,
    customer_match_model,
    exact_pattern_counts,
)
from kilnhouse.models.nightly import nightly_load_and_score
from kilnhouse.models.order_volume import order_volume_forecast
from kilnhouse.models.product_type import product_type_model
from kilnhouse.models.recommendations import (
    rank_craftsmen_by_cluster,
    get_consecutive_pairs,
    craftsman_recommendations,
)
from kilnhouse.models.repeat_purchase import repeat_purchase_model
from kilnhouse.models.segments import customer_segments
from kilnhouse.plans.load_sql import LOADED_ORDERS
from tests.builders import (
    make_fact,
    make_person,
    make_product,
    make_source_order,
    staged,
    make_star,
)
from tests.support import run_sql, values, write_tables


def table(data_dir, statement):
    return run_sql(data_dir, statement).to_pandas()


def get_craftsmen_by_customer(data_dir, condition):
    return (
        table(data_dir, f"FROM f_order WHERE {condition}")
        .groupby("customer_id")
        .craftsman_id.agg(set)
        .to_dict()
    )


def test_completion_days_model_beats_median_baseline(spark, medium_dir):
    scored = completion_days_model(spark, medium_dir).toPandas()
    completed_orders = table(
        medium_dir,
        f"FROM ({PRODUCT_ORDERS}) WHERE days >= 0 AND order_completion_date < '2024-07-01'",
    )
    median = completed_orders.days.median()
    assert len(scored) == len(
        table(
            medium_dir,
            f"FROM ({PRODUCT_ORDERS}) WHERE order_created_date >= '2024-07-01'",
        )
    )
    assert (scored.actual_days - scored.predicted_days).abs().mean() <= 0.8 * (
        scored.actual_days - median
    ).abs().mean()


def test_repeat_purchase_model_meets_auc_threshold(spark, medium_dir):
    scored = (
        repeat_purchase_model(spark, medium_dir)
        .toPandas()
        .sort_values("customer_id", ignore_index=True)
    )
    outcomes = table(
        medium_dir,
        """SELECT customer_id, count(*) FILTER (order_created_date < '2024-07-01') AS past_orders,
                  bool_or(order_created_date BETWEEN '2024-07-01' AND '2024-09-30') AS ordered_again
           FROM f_order GROUP BY 1 HAVING past_orders > 0 ORDER BY 1""",
    )
    assert scored[outcomes.columns].equals(outcomes)
    positive_scores = scored.probability[scored.ordered_again].to_numpy()
    negative_scores = scored.probability[~scored.ordered_again].to_numpy()
    assert np.greater.outer(positive_scores, negative_scores).mean() >= 0.8


def test_product_type_model_meets_accuracy_threshold(spark, medium_dir):
    labeled = (
        product_type_model(spark, medium_dir).toPandas().dropna(subset="product_type")
    )
    assert len(labeled) >= 100
    assert (labeled.product_type == labeled.predicted_type).mean() >= 0.7


def test_segments_explain_most_of_the_variance(spark, medium_dir):
    customers = customer_segments(spark, medium_dir).toPandas()
    features = np.log1p(
        customers[["recency_days", "count_order", "customer_money"]]
        .astype(float)
        .clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(customers.segment).transform("mean")
    assert set(customers.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.33 * (features**2).to_numpy().sum()


def test_forecast_beats_recent_daily_mean_baseline(spark, large_dir):
    forecast = order_volume_forecast(spark, large_dir).toPandas()
    recent_orders = table(
        large_dir,
        f"FROM ({PRODUCT_ORDERS}) WHERE order_created_date BETWEEN '2024-08-06' AND '2024-09-30'",
    )
    baseline = forecast.product_type.map(
        recent_orders.product_type.value_counts() / 56
    ).fillna(0)
    assert set(forecast.groupby("product_type").forecast_date.nunique()) == {56}
    actual = forecast.actual_orders
    assert (actual - forecast.predicted_orders).abs().sum() <= 0.9 * (
        actual - baseline
    ).abs().sum()


def test_recommendations_beat_popularity_baseline(spark, medium_dir):
    history = get_craftsmen_by_customer(medium_dir, "order_created_date < '2024-07-01'")
    holdout = get_craftsmen_by_customer(
        medium_dir, "order_created_date >= '2024-07-01'"
    )
    popular = table(
        medium_dir,
        "SELECT craftsman_id FROM f_order WHERE order_created_date < '2024-07-01' GROUP BY 1 ORDER BY count(*) DESC, 1",
    ).craftsman_id
    baseline = {
        customer: set(
            islice((craftsman for craftsman in popular if craftsman not in seen), 5)
        )
        for customer, seen in history.items()
    }
    predicted = (
        craftsman_recommendations(spark, medium_dir)
        .toPandas()
        .groupby("customer_id")
        .craftsman_id.agg(set)
    )

    def count_hits(recommendations):
        return sum(
            bool(craftsmen & holdout.get(customer, set()))
            for customer, craftsmen in recommendations.items()
        )

    assert count_hits(predicted) >= 1.2 * count_hits(baseline)


def test_recommends_up_to_five_unseen_craftsmen_per_customer(spark, tmp_path):
    history = {1: range(20), 2: range(18), 3: range(10), 4: [19], 5: [0, 0, 0]}
    facts = [
        make_fact(100 * customer + i, customer, craftsman)
        for customer in history
        for i, craftsman in enumerate(history[customer])
    ]
    recommendations = craftsman_recommendations(
        spark, write_tables(tmp_path, f_order=facts)
    ).collect()
    for customer, seen in history.items():
        unseen, rows = set(range(20)).difference(seen), [
            row for row in recommendations if row.customer_id == customer
        ]
        assert sorted(row.place for row in rows) == list(
            range(1, min(5, len(unseen)) + 1)
        )
        assert len({row.craftsman_id for row in rows} & unseen) == len(rows)


@pytest.mark.parametrize(
    ("query", "cutoff", "key", "prediction"),
    [
        (completion_days_model, date(2024, 7, 1), ["order_id"], "predicted_days"),
        (repeat_purchase_model, date(2024, 7, 1), ["customer_id"], "probability"),
        (
            order_volume_forecast,
            date(2024, 10, 1),
            ["product_type", "forecast_date"],
            "predicted_orders",
        ),
        (
            craftsman_recommendations,
            date(2024, 7, 1),
            ["customer_id", "place"],
            "craftsman_id",
        ),
    ],
)
def test_data_after_cutoff_does_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, cutoff, key, prediction
):
    facts = run_sql(small_dir, "FROM f_order").to_pylist()
    outcome_overrides = {
        "order_completion_date": date(2025, 6, 1),
        "order_status": "returned",
    }
    modified_facts = [
        row | outcome_overrides if row["order_created_date"] >= cutoff else row
        for row in facts
    ]
    future_overrides = outcome_overrides | {"order_created_date": cutoff}
    modified_facts += [
        row | future_overrides | {"order_id": -row["order_id"]} for row in facts[:300]
    ]
    modified_dir = write_tables(
        tmp_path,
        f_order=modified_facts,
        d_product=run_sql(small_dir, "FROM d_product").to_pylist(),
    )
    original, modified = (
        {
            row[:-1]: row[-1]
            for row in query(spark, data_dir).select(*key, prediction).collect()
        }
        for data_dir in (small_dir, modified_dir)
    )
    assert original == pytest.approx(
        {row_key: modified[row_key] for row_key in original}
    )


@pytest.fixture(params=["awkward", "two orders"])
def odd_dir(request, tmp_path):
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    facts = [make_fact(1, 1, 1, 1, "2024-03-01"), make_fact(2, 2, 2, 2, "2024-09-30")]
    products = [make_product(None, None, 1), make_product("glass", None, 2)]
    return write_tables(
        tmp_path, f_order=facts, d_product=products, src1_wide=[make_source_order()]
    )


@pytest.mark.parametrize(
    ("query", "prediction", "highest"),
    [
        (completion_days_model, "predicted_days", 1000),
        (repeat_purchase_model, "probability", 1),
        (order_volume_forecast, "predicted_orders", 1000),
        (customer_segments, "segment", 4),
        (order_anomaly_scores, "anomaly_score", 1000),
    ],
)
def test_edge_case_predictions_are_finite_and_in_range(
    spark, odd_dir, query, prediction, highest
):
    predictions = [row[prediction] for row in query(spark, odd_dir).collect()]
    assert predictions
    assert all(math.isfinite(value) and 0 <= value <= highest for value in predictions)


def test_product_type_is_predicted_for_any_text_unless_training_set_is_empty(
    spark, tmp_path
):
    recent_load = {"load_dttm": datetime(2024, 1, 1)}
    blank_products = [
        make_product(None, None, 1, name=None, description=None),
        make_product("glass", None, 2, name="", description="") | recent_load,
    ]
    untrained_predictions = product_type_model(
        spark, write_tables(tmp_path / "none", d_product=blank_products)
    )
    assert set(values(untrained_predictions)) == {(1, None, None), (2, "glass", None)}
    tokenless_product = make_product("toys", None, 3, name="42", description=None)
    trained_predictions = product_type_model(
        spark,
        write_tables(tmp_path / "one", d_product=[*blank_products, tokenless_product]),
    )
    assert set(values(trained_predictions)) == {(1, None, "toys"), (2, "glass", "toys")}


def test_exact_pattern_counts_are_recovered_from_superset_sums():
    exact = np.random.default_rng(1).integers(0, 100, len(AGREEMENT_PATTERNS))
    superset_sums = [
        sum(exact[other] for other in AGREEMENT_PATTERNS if other & pattern == pattern)
        for pattern in AGREEMENT_PATTERNS
    ]
    assert exact_pattern_counts(superset_sums).tolist() == exact.tolist()


def test_matches_customer_records_despite_corrupted_attributes(spark, tmp_path):
    # Synthetic customers. Half of the first source also appears in the second, each with one attribute corrupted.
    rng = random.Random(6)

    def make_word():
        return "".join(rng.choices("aébdlmno", k=3))

    people = [
        {
            "name": f"{make_word()} {make_word()}",
            "email": f"{i}@shop.example",
            "address": f"{rng.randrange(300)} Mill Row",
            "birthday": date(1960, 1, 1) + timedelta(rng.randrange(9000)),
        }
        for i in range(600)
    ]
    corruptions = [
        lambda record: {"name": record["name"] + "x"},
        lambda record: {"name": f" {record['name'].upper()}".replace("É", "É")},
        lambda record: {"email": "new." + record["email"]},
        lambda record: {"email": ""},
        lambda record: {"address": None},
        lambda record: {"birthday": date(1900, 1, 1)},
    ]
    data_dir = write_tables(
        tmp_path,
        src3_customers=[
            make_person("customer", number=i, **people[i]) for i in range(400)
        ],
        ext_customers=[
            make_person(
                "customer", number=-i, **people[i] | rng.choice(corruptions)(people[i])
            )
            for i in range(200, 600)
        ],
    )
    candidates = (
        customer_match_model(spark, data_dir).where("source = 'src3'").collect()
    )
    assert sorted(row.customer_id for row in candidates) == list(range(400))
    matches = {
        (row.customer_id, row.other_id) for row in candidates if row.probability > 0.5
    }
    assert matches == {(i, -i) for i in range(200, 400)}


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    star = make_star(
        spark,
        d_customer=[make_person("customer", "Ann")],
        d_product=[make_product("jewelry", f"{80 + 10 * i}.00", i) for i in range(5)],
        f_order=[
            make_fact(i, 1, 1, i % 5, "2022-03-01", f"2022-03-0{4 + i % 4}")
            for i in range(60)
        ],
    )
    orders = staged(
        spark,
        make_source_order(order_id=1, order_completion_date=date(2022, 3, 5)),
        make_source_order(order_id=2, price="999999999.99"),
        make_source_order(order_id=3, order_completion_date=date(2022, 2, 1)),
        make_source_order("Newcomer", order_id=4),
        make_source_order(order_id=5, price=None, product_type=None),
    )
    scored = {
        row.order_id: row for row in compute_anomaly_scores(orders, star).collect()
    }
    flagged = {
        order_id: row.main_reason
        for order_id, row in scored.items()
        if row.needs_review
    }
    assert flagged == {2: "price", 3: "duration"}
    assert scored[4].buyer_score > scored[1].buyer_score
    assert scored[5].anomaly_score == 0


def test_category_and_craftsman_baselines_are_weighted_by_order_count(spark):
    typical_orders = [
        make_fact(i, 1, 1, 1, "2022-03-01", "2022-03-04") for i in range(200)
    ]
    star = make_star(
        spark,
        d_craftsman=[
            make_person("craftsman", "Max", 1),
            make_person("craftsman", "Slow", 2),
        ],
        d_product=[
            make_product("jewelry", "10.00", 1),
            make_product("organs", "9000.00", 2),
        ],
        f_order=typical_orders
        + [make_fact(-i, 1, 2, 2, "2022-03-01", "2022-06-01") for i in range(1, 20)],
    )
    late_completion = {"order_completion_date": date(2022, 6, 1)}
    orders = staged(
        spark,
        make_source_order(order_id=1, kind="organs", price="9000.00"),
        make_source_order(order_id=2, kind="unheard of", price="9000.00"),
        make_source_order(order_id=3, craftsman="Slow", **late_completion),
        make_source_order(order_id=4, **late_completion),
    )
    rare_type, unknown_type, slow_craftsman, fast_craftsman = (
        compute_anomaly_scores(orders, star).orderBy("order_id").collect()
    )
    assert 0 < rare_type.price_score < unknown_type.price_score
    assert 0 < slow_craftsman.duration_score < fast_craftsman.duration_score


def test_consecutive_pairs_are_exact_for_customer_with_thousands_of_craftsmen(spark):
    craftsmen = random.Random(7).sample(range(10**6), 2500)
    rows = [(1, craftsman, i) for i, craftsman in enumerate(craftsmen)] + [(2, 5, 0)]
    interactions = spark.createDataFrame(
        rows, "customer_id long, craftsman_id long, first_order long"
    )
    assert set(
        values(get_consecutive_pairs(interactions), "before", "craftsman_id")
    ) == set(zip(craftsmen, craftsmen[1:]))


def test_recommendations_match_brute_force_scoring(spark, small_dir):
    facts = spark.read.parquet(f"{small_dir}/f_order.parquet").where(
        "order_created_date < '2024-07-01'"
    )
    interactions = facts.groupBy("customer_id", "craftsman_id").agg(
        {"order_created_date": "min"}
    )
    cluster_members = rank_craftsmen_by_cluster(
        interactions.toDF("customer_id", "craftsman_id", "first_order")
    ).toPandas()
    interactions = interactions.toPandas()
    candidates = (
        interactions.merge(cluster_members)
        .groupby(["customer_id", "circle"], as_index=False)
        .size()
        .merge(cluster_members)
    )
    scores = (
        (candidates["size"] * candidates.share)
        .groupby([candidates.customer_id, candidates.craftsman_id])
        .sum()
    )
    unseen_scores = scores.drop(
        list(zip(interactions.customer_id, interactions.craftsman_id, strict=True))
    )
    top_scores = (
        unseen_scores.sort_values(ascending=False, kind="stable")
        .groupby("customer_id")
        .head(5)
    )
    assert set(
        values(
            craftsman_recommendations(spark, small_dir), "customer_id", "craftsman_id"
        )
    ) == set(top_scores.index)


def test_rarest_token_in_large_vocabulary_determines_product_type(spark, tmp_path):
    # 70,000 synthetic tokens shared by both product types.
    shared_text = " ".join(
        map("".join, islice(permutations(string.ascii_lowercase, 4), 70_000))
    )
    products = [
        make_product("glass", None, 1, name="decanter", description=shared_text),
        make_product("toys", None, 2, name="", description=f"{shared_text} whirligig"),
        make_product(None, None, 3, name="whirligig", description=None),
    ]
    assert values(
        product_type_model(spark, write_tables(tmp_path, d_product=products))
    ) == {(3, None, "toys"): 1}


def test_forecast_from_short_history_preserves_weekly_seasonality_and_stays_bounded(
    spark, tmp_path
):
    days = [date(2024, 10, 1) - timedelta(days_ago) for days_ago in range(1, 29)]
    order_dates = [
        day
        for day in days
        for _ in range(day.day // 4 + (30 if day.weekday() == 5 else 10))
    ]
    facts = [
        make_fact(order_id, 1, 1, 1, day.isoformat())
        for order_id, day in enumerate(order_dates)
    ]
    forecast = order_volume_forecast(
        spark,
        write_tables(
            tmp_path, f_order=facts, d_product=[make_product("glass", "1.00")]
        ),
    )
    for row in forecast.collect():
        assert (
            0.5
            < row.predicted_orders / (34 if row.forecast_date.weekday() == 5 else 14)
            < 2
        )


def test_saved_models_score_newly_loaded_orders(spark, medium_dir):
    scored = nightly_load_and_score(spark, medium_dir).toPandas()
    assert len(scored) == len(
        table(medium_dir, f"FROM ({LOADED_ORDERS}) WHERE prior_id IS NULL")
    )
    assert (scored.predicted_days >= 0).all() and scored.predicted_type.notna().all()
    median = table(medium_dir, f"FROM ({PRODUCT_ORDERS}) WHERE days >= 0").days.median()
    actual = scored.actual_days
    assert (actual - scored.predicted_days).abs().mean() <= 0.85 * (
        actual - median
    ).abs().mean()
    assert (scored.product_type == scored.predicted_type)[
        scored.product_type.notna()
    ].mean() >= 0.7
