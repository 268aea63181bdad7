"""Risk segments, lifecycle cohorts and geographic hotspots."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import geography, segments
from stayscope.plans.analysis import export_segmentation
from stayscope.queries import inputs
from stayscope.storage import new_scratch_path


def segment_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seven overlapping risk segments by monthly revenue at risk."""
    return segments.rank_segments(inputs.features(spark, data_dir)).drop(
        "definition", "advice"
    )


def tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churn by tenure and contract, and by tenure and internet type."""
    cohorts = segments.lifecycle_cohorts(inputs.features(spark, data_dir))
    return cohorts.select("dimension", *cohorts.drop("dimension").columns)


def cohort_churn_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort churn rates into a heat map matrix in tenure order."""
    return segments.build_cohort_matrix(inputs.features(spark, data_dir))


def geographic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities and postal codes that meet the minimum customer count by churn rate."""
    return geography.hotspots(inputs.features(spark, data_dir))


def churn_map_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coordinates, customer counts and churn rates for cities and postal codes."""
    return geography.build_map_locations(inputs.features(spark, data_dir))


def segmentation_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the segment, cohort and hotspot tables and return their union."""
    export_dir = output_dir or new_scratch_path(spark, "segmentation")
    return export_segmentation(inputs.features(spark, data_dir), export_dir)
