"""Replay stored rows through a streaming job for backfills or testing.

Rows are staged in folders, which are then moved into the source path a few at a time. The job is
stopped partway through, so it has to resume from its checkpoint as a scheduled job does.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallyport.functions.time import SECONDS_PER_DAY, period_number
from tallyport.sources import files
from tallyport.sources.landing import LandingArea, watch_batches, write_batches
from tallyport.sources.scratch import temporary_folder
from tallyport.streaming.delivery import run_available_now, running
from tallyport.streaming.lines import close_stream, watch_lines

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def _split_into_micro_batches(
    folders: list[str], deliveries: int | None
) -> list[list[str]]:
    batch_count = max(1, min(deliveries or len(folders), len(folders)))
    bounds = [len(folders) * i // batch_count for i in range(batch_count + 1)]
    return [folders[start:end] for start, end in zip(bounds, bounds[1:])]


def replay_lines(
    lines: DataFrame,
    job: StreamingJob,
    location: str,
    deliveries: int | None = 3,
    close: bool = False,
    restart: bool = True,
) -> None:
    """Replay lines in arrival order as sequential micro-batches of whole UTC days.

    ``deliveries=None`` uses one micro-batch per day. With ``restart``, the job is stopped and
    resumed before the last micro-batch. With ``close``, that micro-batch ends the stream.
    """
    spark = lines.sparkSession
    with temporary_folder(spark, "replay") as folder:
        staging_path = f"{folder}/staged"
        inbox = f"{folder}/inbox"
        dated_df = lines.withColumn("day", period_number("arrived_at", SECONDS_PER_DAY))
        dated_df.write.partitionBy("day").parquet(staging_path)
        day_paths = [
            entry.path for entry in files.list_matching(spark, f"{staging_path}/day=*")
        ]
        groups = _split_into_micro_batches(
            sorted(day_paths, key=lambda path: int(path.rsplit("=", 1)[1])), deliveries
        )
        # Put each micro-batch's days in one folder, so a running job sees them atomically.
        batch_paths = [f"{staging_path}/delivery-{i}" for i in range(len(groups))]
        for group, batch_path in zip(groups, batch_paths):
            files.make_folder(spark, batch_path)
            files.move_into(spark, group, batch_path)
        if close:
            close_stream(spark, batch_paths[-1])
        files.make_folder(spark, inbox)
        writer = job(watch_lines(spark, inbox), location)
        # Spark cannot adapt the number of state partitions at runtime, so default to one per
        # core unless the user has configured it.
        default_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        for run_paths in filter(
            None, [batch_paths[:-1], batch_paths[-1:]] if restart else [batch_paths]
        ):
            files.move_into(spark, run_paths[:1], inbox)
            with running(
                spark, writer, close and batch_paths[-1] in run_paths, default_conf
            ) as query:
                query.processAllAvailable()
                for batch_path in run_paths[1:]:
                    files.move_into(spark, [batch_path], inbox)
                    query.processAllAvailable()


def replay_batches(
    records: DataFrame, job: StreamingJob, location: str, deliveries: int | None = 3
) -> None:
    """Replay records as whole batch folders in ascending order, one per run if ``deliveries=None``."""
    spark = records.sparkSession
    with temporary_folder(spark, "replay") as folder:
        staging_path = f"{folder}/staged"
        inbox = f"{folder}/inbox"
        write_batches(records, staging_path)
        landing = LandingArea(spark, staging_path)
        files.make_folder(spark, inbox)
        writer = job(
            watch_batches(spark, inbox, records.drop("batch_id").schema), location
        )
        for group in _split_into_micro_batches(
            [landing.folders[b] for b in landing.batch_ids()], deliveries
        ):
            files.move_into(spark, group, inbox)
            run_available_now(spark, writer, flush=False)
