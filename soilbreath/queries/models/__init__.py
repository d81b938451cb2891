"""Models fitted to the archive's feed readings."""

from pyspark.sql import DataFrame, SparkSession

from soilbreath.analysis.alignment import align_analysers
from soilbreath.jobs.faults import train_and_score
from soilbreath.models import (
    clusters,
    gap_filling,
    offsets,
    phases,
    response,
    schedules,
    settling_curves,
)
from soilbreath.queries.inputs import chamber_emissions, feed_plan, flux_plan
from soilbreath.scale.scratch import scratch_path
from soilbreath.sources.archive import Archive


def settling_time_constants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the post-switch settling time constant per run and gas, and suggest a discard time."""
    return settling_curves.settling_time_constants(feed_plan(spark, data_dir).marked)


def flux_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each chamber's flux time series into piecewise-constant phases."""
    return phases.detect_flux_phases(flux_plan(spark, data_dir).slots)


def analyser_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate one CO2 offset per analyser from the full graph of side-by-side runs."""
    archive = Archive(spark, data_dir)
    aligned = align_analysers(archive["readings"], archive["runs"], gases=["CO2"])
    return offsets.solve_offsets(offsets.build_analyser_links(aligned, archive["runs"]))


def faulty_slot_classifier(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Train and save the faulty-slot model, and score every slot with it."""
    labels = Archive(spark, data_dir)["slot_reviews"]
    return train_and_score(
        feed_plan(spark, data_dir), labels, output_folder or scratch_path(spark)
    )


def flux_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each gas's emissions as a function of soil temperature and moisture."""
    return response.fit_flux_response(chamber_emissions(spark, data_dir))


def flux_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chambers by the shape of their flux curve, such as decay, pulse or rise."""
    return clusters.cluster_shapes(
        clusters.curve_shapes(flux_plan(spark, data_dir).slots)
    )


def fill_flux_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chamber's flux series with imputed values for missing slots."""
    return gap_filling.fill_flux_gaps(flux_plan(spark, data_dir).slots)


def infer_run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each run's schedule and blank from its readings and compare them with its settings."""
    archive = Archive(spark, data_dir)
    return schedules.infer_run_schedule(archive["readings"], archive["runs"])
