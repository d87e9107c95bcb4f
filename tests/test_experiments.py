import pytest
from pyspark.sql import functions as F

from tests.comparison import index_by_key
from tests.made_up import make_dataframe
from tillhouse.errors import MissingColumnsError
from tillhouse.operators.experiments import assignment, readout
from tillhouse.operators.experiments.design import MEASURE_RULES, ExperimentDesign
from tillhouse.operators.experiments.exposures import clean_exposures
from tillhouse.sources.schemas import EXPOSURES


def make_synthetic_orders(spark, num_orders):
    return spark.range(num_orders).select(
        F.concat(F.lit("order-"), "id").alias("order_id"),
        (F.col("id") / num_orders * 400).alias("payment_value"),
        F.lit(15).alias("freight_value"),
        F.lit(None).cast("int").alias("delivery_days"),
    )


def make_exposures(spark, control, treatment):
    """Build exposures for one experiment from each variant's (users, conversions, order value) tuple."""
    rows = [
        ("test", variant, int(n < conversions), order_value + n / users, 5.0)
        for variant, (users, conversions, order_value) in {
            "control": control,
            "treatment": treatment,
        }.items()
        for n in range(users)
    ]
    columns = [
        "experiment_name",
        "variant",
        "converted",
        "payment_value",
        "delivery_days",
    ]
    return spark.createDataFrame(rows, columns)


def test_unit_variant_and_outcome_do_not_depend_on_other_rows(spark):
    orders_df = make_synthetic_orders(spark, 100)
    all_assignments = index_by_key(
        assignment.build_order_assignments(orders_df), "order_id"
    )
    subset = index_by_key(
        assignment.build_order_assignments(orders_df.repartition(7).limit(30)),
        "order_id",
    )
    assert subset == {order_id: all_assignments[order_id] for order_id in subset}


def test_units_with_null_id_are_not_assigned(spark):
    units_df = spark.createDataFrame(
        [("order-0",), (None,), ("order-2",)], "unit string"
    )
    assigned_df = assignment.assign_variants(
        units_df, "unit", ExperimentDesign(seed=10)
    )
    assert dict(assigned_df.select("unit", "variant").collect()) == {
        "order-0": "control",
        "order-2": "treatment",
    }


def test_analysis_recovers_simulated_lift_with_uneven_split(spark):
    design = ExperimentDesign(treatment_share=0.3, simulated_lift=0.05)
    assigned_df = assignment.build_order_assignments(
        make_synthetic_orders(spark, 40_000), design
    )
    result = readout.compute_experiment_results(
        assignment.assignments_to_exposures(assigned_df, design), design
    ).first()
    assert 0 < result.primary_metric.ci_low < 0.05 < result.primary_metric.ci_high
    assert result.decision == "SHIP"


@pytest.mark.parametrize(
    ("treatment", "decision", "after_guardrails"),
    [
        ((1000, 250, 100), "SHIP", "SHIP"),
        ((1000, 250, 99), "SHIP", "HOLD"),
        ((1000, 210, 100), "HOLD", "HOLD"),
        ((1000, 150, 100), "HOLD", "HOLD"),
        ((500, 250, 100), "HOLD", "HOLD"),
        ((0, 0, 100), "HOLD", "HOLD"),
    ],
    ids=["better", "smaller_baskets", "unclear", "worse", "lopsided", "one_arm"],
)
def test_decision_before_and_after_guardrails(
    spark, treatment, decision, after_guardrails
):
    exposures_df = make_exposures(spark, (1000, 200, 100), treatment)
    assert readout.compute_experiment_results(exposures_df).first().decision == decision
    assert {
        row.final_decision for row in readout.guardrail_test(exposures_df).collect()
    } == {after_guardrails}


def test_missing_measures_are_imputed_before_clipping(spark):
    days_df = spark.createDataFrame(
        [(text,) for text in (None, "NaN", "abc", "-3", "200")], "days string"
    )
    cleaned = days_df.select(
        MEASURE_RULES["delivery_days"].clean(F.col("days"))
    ).collect()
    assert [row[0] for row in cleaned] == [12, 12, 12, 0, 90]


def test_missing_columns_are_reported_in_sorted_order(spark):
    with pytest.raises(MissingColumnsError, match="converted, variant$"):
        clean_exposures(
            make_dataframe(spark, EXPOSURES, []).drop("variant", "converted")
        )
    with pytest.raises(MissingColumnsError, match="delivery_days, payment_value$"):
        assignment.build_order_assignments(
            make_synthetic_orders(spark, 1).drop("payment_value", "delivery_days")
        )


@pytest.mark.parametrize(
    "setting", [{"treatment_share": 1.0}, {"alpha": 0.0}, {"power": 80}]
)
def test_invalid_designs_are_rejected(setting):
    with pytest.raises(ValueError, match="strictly between 0 and 1"):
        ExperimentDesign(**setting)
