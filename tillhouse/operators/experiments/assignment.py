"""Assign units to variants, and simulate order outcomes with a known lift to validate an analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.hashing import unit_hash
from tillhouse.functions.numbers import clamp
from tillhouse.operators.columns import require_columns
from tillhouse.operators.experiments.design import (
    DEFAULT_DESIGN,
    MEASURE_RULES,
    TREATMENT,
    ExperimentDesign,
    arm_name,
)

# Linear model for the simulated conversion probability: a base rate, a slope for each cleaned
# measure, and the bounds it is clamped to.
BASE_CONVERSION_RATE = 0.20
CONVERSION_SLOPES = {"payment_value": 0.00003, "freight_value": -0.00012}
CONVERSION_RANGE = (0.02, 0.95)


def assign_variants(
    units: DataFrame, id_column: str, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Add `assignment_u` and `variant` by hashing the id, without a shuffle. Drop rows with null ids."""
    return (
        units.filter(F.isnotnull(id_column))
        .withColumn("assignment_u", unit_hash(F.col(id_column), design.seed))
        .withColumn("variant", arm_name(F.col("assignment_u") < design.treatment_share))
    )


def build_order_assignments(
    fact_orders: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Return each order fact row with its variant, guardrail metrics and a simulated `converted` outcome.

    Outcomes are sampled with `design.seed + 1`, so two experiments should not use
    consecutive seeds.
    """
    input_cols = ["order_id", *MEASURE_RULES]
    require_columns(fact_orders, input_cols, "fact_orders")
    cleaned = {name: rule.clean(F.col(name)) for name, rule in MEASURE_RULES.items()}
    effects = [cleaned[name] * slope for name, slope in CONVERSION_SLOPES.items()]
    effects.append(
        F.when(F.col("variant") == TREATMENT, design.simulated_lift).otherwise(0.0)
    )
    probability = clamp(sum(effects, F.lit(BASE_CONVERSION_RATE)), *CONVERSION_RANGE)
    uniform_draw = unit_hash(F.col("order_id"), design.seed + 1)
    return assign_variants(
        fact_orders.select(*input_cols), "order_id", design
    ).withColumns(
        {
            "outcome_u": uniform_draw,
            "converted": (uniform_draw < probability).cast("int"),
            "order_value_guardrail": cleaned["payment_value"],
            "delivery_days_guardrail": cleaned["delivery_days"],
            "simulated_conversion_probability": probability,
        }
    )


def assignments_to_exposures(
    assignments: DataFrame, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Convert the output of `build_order_assignments` to the exposures schema used by the analyses."""
    return assignments.select(
        F.lit(design.name).alias("experiment_name"),
        "variant",
        "converted",
        *[rule.clean(F.col(name)).alias(name) for name, rule in MEASURE_RULES.items()],
    )
