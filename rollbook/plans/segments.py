"""K-means segmentation of student records by daily hours."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.clustering import fit_kmeans, nearest_center
from rollbook.plans.models import filter_valid_hours
from rollbook.schemas import DAILY_HOURS
from rollbook.sources.outputs import write_parquet


def segment_records(
    records: DataFrame, out_dir: str, num_segments: int = 4
) -> DataFrame:
    """Assign a 1-based `segment` to each record with valid hours, and write cluster centers and sizes to `segments`."""
    valid_records = filter_valid_hours(records)
    centers = fit_kmeans(valid_records, DAILY_HOURS, "record_no", num_segments)
    assigned = valid_records.withColumn("segment", nearest_center(DAILY_HOURS, centers))
    means = [F.avg(name).alias(name) for name in DAILY_HOURS]
    write_parquet(
        assigned.groupBy("segment").agg(*means, F.count("*").alias("record_count")),
        f"{out_dir}/segments",
    )
    return assigned.select("record_no", "student_id", "segment")
