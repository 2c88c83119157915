"""Measure the share of each lap spent in traffic, alongside or close behind another car."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.keys import CAR_KEY, LAP_KEY
from kerbline.functions.timestamps import seconds_interval, time_bucket
from kerbline.plans.telemetry import HAS_POSITION, join_samples_to_laps
from kerbline.sources.scratch import materialize

# Grid cell size as a multiple of the search radius, chosen so that most samples are replicated to few cells.
CELL_SIZE_MULTIPLIER = 8

# Time bucket size as a multiple of the lookback, chosen so that few samples are replicated to the next bucket.
TIME_BUCKET_MULTIPLIER = 20


def compute_traffic_shares(
    positions: DataFrame, laps: DataFrame, radius: int, seconds: int
) -> DataFrame:
    """Compute each timed lap's share of samples within `radius` of another car's on-lap position in the last `seconds`.

    Both inputs must hold current rows. Samples are shuffled by session and time bucket before being replicated to
    the grid cells within `radius`. Each is compared only with the preceding `seconds` of samples in its own cell,
    which keeps the window frames small even for long sessions or many cars.
    """
    valid_positions = positions.filter(HAS_POSITION).select(*CAR_KEY, "time", "x", "y")
    # Materialize the laps because the join reads them twice.
    timings = materialize(
        laps.select(*LAP_KEY, "time_start", "lap_duration"), "lap-timings"
    )
    samples = join_samples_to_laps(valid_positions, timings).selectExpr(
        *LAP_KEY, "time", "double(x) AS x", "double(y) AS y"
    )

    cell_size = CELL_SIZE_MULTIPLIER * radius
    bucket_size = TIME_BUCKET_MULTIPLIER * seconds
    lookback = seconds_interval(seconds)
    time, car = F.col("time"), F.col("car")
    time_buckets = F.sequence(
        time_bucket(time, bucket_size), time_bucket(time + lookback, bucket_size)
    )
    # Set the partition count explicitly, or AQE would coalesce partitions based on their size before the cell explode.
    num_partitions = samples.sparkSession._jconf.numShufflePartitions()
    replicated_samples = (
        samples.withColumn("period", F.explode(time_buckets))
        .repartition(num_partitions, "session_id", "period")
        .select(
            "session_id",
            "lap_number",
            "time",
            "period",
            F.struct("driver_number", "x", "y").alias("car"),
        )
        .withColumn(
            "cell_x",
            F.explode(
                F.sequence(
                    F.floor((car.x - radius) / cell_size),
                    F.floor((car.x + radius) / cell_size),
                )
            ),
        )
        .withColumn(
            "cell_y",
            F.explode(
                F.sequence(
                    F.floor((car.y - radius) / cell_size),
                    F.floor((car.y + radius) / cell_size),
                )
            ),
        )
    )

    cell_window = "PARTITION BY period, session_id, cell_x, cell_y ORDER BY time"
    recent_positions = F.expr(
        f"collect_list(car) OVER ({cell_window} RANGE INTERVAL {seconds} SECOND PRECEDING)"
    )
    original_samples = replicated_samples.withColumn("recent", recent_positions).filter(
        (F.col("period") == time_bucket(time, bucket_size))
        & (F.col("cell_x") == F.floor(car.x / cell_size))
        & (F.col("cell_y") == F.floor(car.y / cell_size))
    )

    def is_nearby_car(other: Column) -> Column:
        within_radius = (car.x - other.x) ** 2 + (car.y - other.y) ** 2 <= radius**2
        return (other.driver_number != car.driver_number) & within_radius

    sample_counts = original_samples.groupBy(
        "session_id", "car.driver_number", "lap_number"
    ).agg(
        F.count("*").alias("sample_count"),
        F.count_if(F.exists("recent", is_nearby_car)).alias("traffic_samples"),
    )
    return sample_counts.withColumn(
        "traffic_share", F.expr("traffic_samples / sample_count")
    )
