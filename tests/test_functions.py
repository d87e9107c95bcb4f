import hashlib
import math
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparison import collect_records
from tillhouse.functions import csv_text, inference, numbers, parsing
from tillhouse.functions.hashing import is_hash_below, unit_hash
from tillhouse.functions.linear import solve


def evaluate(spark, function, schema, rows):
    """Apply a column function to the input columns and return its value for each row."""
    df = spark.createDataFrame(
        [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    result_df = df.select(function(*map(F.col, df.columns)).alias("value"))
    return [row["value"] for row in collect_records(result_df)]


def test_rounded_ratio_rounds_ties_away_from_zero(spark):
    rng = random.Random(0)
    pairs = [
        (Decimal(rng.randrange(-9999, 9999)) / 100, rng.choice([2, -2, 3, 8]))
        for _ in range(300)
    ]
    pairs += [
        (Decimal("2.01"), 2),
        (Decimal("49999999999999.99"), 10**16),
        (Decimal("-0.01"), 3),
    ]
    rounded = evaluate(
        spark,
        lambda a, b: numbers.rounded_ratio(a, b, 2),
        "a decimal(28,2), b long",
        pairs,
    )
    assert rounded == [
        float((a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)) for a, b in pairs
    ]


def test_ratios_are_null_for_zero_denominator_or_null_input(spark):
    rows = [(1, 0), (1, None), (None, 1)]
    assert evaluate(spark, numbers.ratio, "a int, b int", rows) == [None] * 3
    assert (
        evaluate(
            spark, lambda a, b: numbers.rounded_ratio(a, b, 2), "a int, b int", rows
        )
        == [None] * 3
    )


def test_rounded_mean_rounds_tie_up_for_repeating_decimals(spark):
    scores_df = spark.createDataFrame([(13 / 3,)] * 3 + [(4.0,)] * 5, "score double")
    assert scores_df.agg(numbers.rounded_mean(F.col("score"), 2)).first()[0] == 4.13


def test_constant_column_has_zero_variance_and_null_correlation(spark):
    df = spark.range(0, 1001, 1, 7).withColumn("constant", F.lit(0.1) + F.col("id") * 0)
    constant = F.col("constant")
    stats_df = df.agg(
        numbers.sample_variance(constant), numbers.correlation(F.col("id"), constant)
    )
    assert tuple(stats_df.first()) == (0.0, None)


def test_parse_number_accepts_only_plain_decimal_notation(spark):
    invalid = [
        "",
        "NaN",
        "1e3",
        "12,50",
        "5.",
        ".5",
        "+5",
        " 5",
        "5\n",
        "\N{ARABIC-INDIC DIGIT THREE}",
        None,
    ]
    parsed = evaluate(
        spark, parsing.parse_number, "text string", ["007", "-1.50", *invalid]
    )
    assert parsed == [7.0, -1.5] + [None] * len(invalid)


def test_parse_timestamp_accepts_only_valid_timestamps(spark):
    invalid = [
        "2023-02-29",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:60",
        "2024",
        "2024-3-1",
        "now",
    ]
    texts = ["2024-02-29", "2024-03-01T10:20:30", *invalid]
    parsed = evaluate(spark, parsing.parse_timestamp, "text string", texts)
    assert parsed == [datetime(2024, 2, 29), datetime(2024, 3, 1, 10, 20, 30)] + [
        None
    ] * len(invalid)


def test_csv_split_preserves_large_quoted_field(spark):
    # Synthetic text with every character that needs CSV quoting or escaping.
    comment = 'a,"b"\r\n\n' * 100_000
    document = 'id,text\r\n1,"' + comment.replace('"', '""') + '"\r\n'

    def split_csv(text):
        return F.transform(csv_text.split_records(text), csv_text.split_fields)

    assert evaluate(spark, split_csv, "text string", [document]) == [
        [["id", "text"], ["1", comment]]
    ]


def test_unit_hash_uses_leading_64_bits_of_sha256(spark):
    ids = [f"order-{n}" for n in range(500)] + ["", " x", "\N{GRINNING FACE}"]
    digests = [hashlib.sha256(b"10:" + text.encode()).digest() for text in ids]
    expected = [int.from_bytes(digest[:8]) / 2**64 for digest in digests]
    assert expected[:3] == [0.9339967833685949, 0.828615342298615, 0.42596184967596623]
    assert (
        evaluate(spark, lambda unit_id: unit_hash(unit_id, 10), "id string", ids)
        == expected
    )
    below_threshold = evaluate(
        spark, lambda unit_id: is_hash_below(unit_id, 10, 0.3), "id string", ids
    )
    assert below_threshold == [value < 0.3 for value in expected]


def test_normal_p_values_match_standard_library(spark):
    z_scores = [step / 50 for step in range(-350, 351)]
    p_values = evaluate(spark, inference.upper_p_value, "z double", z_scores)
    assert p_values == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], rel=1e-10, abs=0
    )
    edge_case_p_values = evaluate(
        spark, inference.two_sided_p_value, "z double", [0.0, 7.2, 1e200, None]
    )
    assert edge_case_p_values == [1, 0, 0, None]


def run_proportion_test(spark, *counts):
    def apply_test(*columns):
        return inference.proportion_test(*columns, alpha=0.05)

    return evaluate(spark, apply_test, "a long, b long, c long, d long", [counts])[0]


def test_proportion_test_detects_significant_lift(spark):
    assert run_proportion_test(spark, 200, 1000, 250, 1000) == pytest.approx(
        {
            "control_rate": 0.2,
            "treatment_rate": 0.25,
            "absolute_lift": 0.05,
            "relative_lift": 0.25,
            "standard_error": 0.018641352,
            "z_score": 2.677397763,
            "p_value": 0.007419649,
            "ci_low": 0.013463622,
            "ci_high": 0.086536378,
            "significant": True,
        }
    )


def test_proportion_test_reports_no_difference_without_conversions(spark):
    result = run_proportion_test(spark, 0, 10, 0, 20)
    assert (result["z_score"], result["p_value"], result["relative_lift"]) == (0, 1, 0)


def test_proportion_test_returns_null_for_empty_arm(spark):
    assert run_proportion_test(spark, 0, 0, 5, 10) is None


def test_proportion_test_raises_when_conversions_exceed_users(spark):
    with pytest.raises(PySparkException, match="between 0 and the arm's size"):
        spark.range(1).select(
            inference.proportion_test(*map(F.lit, (11, 10, 5, 10)), 0.05)
        ).collect()


@pytest.mark.parametrize(
    ("sizes", "share", "expected"),
    [
        ((501, 499), 0.5, (0.004, 0.949570971, False)),
        ((700, 300), 0.5, (160, 0, True)),
        ((700, 300), 0.3, (0, 1, False)),
        ((0, 4), 0.5, (4, 0.045500264, False)),
    ],
)
def test_sample_ratio_test_compares_arm_sizes_to_planned_allocation(
    spark, sizes, share, expected
):
    def apply_test(control, treatment):
        return inference.sample_ratio_test(control, treatment, share, alpha=0.01)

    (result,) = evaluate(spark, apply_test, "a long, b long", [sizes])
    assert tuple(result.values()) == pytest.approx(expected)


def test_linear_solver_matches_numpy(spark):
    samples = np.random.default_rng(0).normal(size=(20, 5))
    matrix = samples.T @ samples
    target = samples.sum(axis=0)
    augmented = np.column_stack([matrix, target]).tolist()
    (solution,) = evaluate(spark, solve, "system array<array<double>>", [augmented])
    assert solution == pytest.approx(np.linalg.solve(matrix, target), rel=1e-10)
