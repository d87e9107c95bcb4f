"""Experiment jobs and their output files for dashboards."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import EmptyArmError
from tillhouse.operators.experiments.assignment import (
    assignments_to_exposures,
    build_order_assignments,
)
from tillhouse.operators.experiments.design import DEFAULT_DESIGN, ExperimentDesign
from tillhouse.operators.experiments.monitoring import compute_weekly_results
from tillhouse.operators.experiments.readout import (
    RESULT_SCHEMA,
    compute_experiment_results,
)
from tillhouse.session import configure
from tillhouse.sources import filesystem
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.documents import read_json_documents, write_json_document
from tillhouse.sources.parquet import overwrite_table
from tillhouse.sources.workspace import materialize

ASSIGNMENTS = "assignments"
METRICS = "metrics"
RESULT = "result.json"
RESULTS = "results"

SYNTHETIC_NOTE = (
    "Conversions are synthetic: they were drawn for real orders, with a known lift."
)


def run_order_experiment(
    spark: SparkSession,
    fact_dir: str,
    output_dir: str,
    design: ExperimentDesign = DEFAULT_DESIGN,
) -> DataFrame:
    """Simulate an A/B test on the gold fact table: assign orders, generate outcomes and evaluate them.

    Writes the assignments (Parquet), the metrics (CSV) and finally the nested result (JSON).
    Returns the result read back from storage.
    """
    try:
        fact_df = configure(spark).read.parquet(fact_dir)
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyArmError(f"{fact_dir} holds no orders") from error
        raise
    assignments_df = build_order_assignments(fact_df, design)
    # Compute the result before writing, so a failed analysis leaves the previous run's output intact.
    results_df = materialize(
        compute_experiment_results(
            assignments_to_exposures(assignments_df, design), design
        ),
        "result",
    )
    result = results_df.first()
    if result is None or result.primary_metric is None:
        raise EmptyArmError(f"{design.name} needs orders in both arms")
    overwrite_table(assignments_df, filesystem.join(output_dir, ASSIGNMENTS))
    write_csv(
        results_df.select("primary_metric.*"), filesystem.join(output_dir, METRICS)
    )
    document = {**result.asDict(recursive=True), "data_note": SYNTHETIC_NOTE}
    write_json_document(spark, filesystem.join(output_dir, RESULT), document)
    return read_result(spark, output_dir)


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the result of `run_order_experiment`. A glob returns one row per output directory."""
    path = filesystem.join(output_dir, RESULT)
    return read_json_documents(spark, path, f"{RESULT_SCHEMA}, data_note string")


def _replace_json_lines(results_df: DataFrame, path: str, schema: str) -> DataFrame:
    results_df.write.json(path, mode="overwrite", ignoreNullFields=False)
    return results_df.sparkSession.read.json(path, schema=schema, mode="FAILFAST")


def publish_readouts(
    exposures_df: DataFrame, output_dir: str, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Write one JSON result per logged experiment and a CSV of their metrics. Returns the results."""
    results_df = _replace_json_lines(
        compute_experiment_results(exposures_df, design),
        filesystem.join(output_dir, RESULTS),
        RESULT_SCHEMA,
    )
    metrics_df = results_df.select("experiment_name", "primary_metric.*")
    write_csv(metrics_df, filesystem.join(output_dir, METRICS))
    return results_df


def publish_weekly_results(
    exposures_df: DataFrame, path: str, design: ExperimentDesign = DEFAULT_DESIGN
) -> DataFrame:
    """Write one JSON result per experiment and week. Returns the results read back from storage."""
    return _replace_json_lines(
        compute_weekly_results(exposures_df, design),
        path,
        f"week date, {RESULT_SCHEMA}",
    )
