"""Running word counts, emitted after each micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat_ws, count, lit, split
from pyspark.sql.streaming import DataStreamWriter

from tallyport.functions.time import utc_date
from tallyport.operators.words import tokenize
from tallyport.sources import files
from tallyport.sources.text import read_lines, write_lines
from tallyport.streaming.delivery import create_checkpointed_writer


def print_running_totals(
    lines: DataFrame, location: str, output_prefix: str | None = None
) -> DataStreamWriter:
    """Print ``day<TAB>word<TAB>total`` for every word in each micro-batch.

    ``day`` is the word's latest arrival date. Totals are kept in streaming state, and only updated
    ones are emitted. With ``output_prefix``, each micro-batch is written to its own folder
    atomically and exactly once. Otherwise output goes to stdout, where a retry may repeat a batch.
    """

    def emit_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        output_path = f"{output_prefix}/delivery-{batch_id:09d}"
        if output_prefix is None:
            for (line,) in batch_df.toLocalIterator():
                print(line, flush=True)
            return
        staging_folder = files.ManagedFolder(spark, output_prefix, "_temporary")
        try:
            write_lines(batch_df, staging_folder.path)
            if not files.exists(spark, output_path):
                files.move(spark, staging_folder.path, output_path)
        finally:
            staging_folder.remove()

    latest_day = F.max(utc_date("arrived_at")).cast("string")
    line = concat_ws("\t", coalesce(latest_day, lit("")), "word", count("*")).alias(
        "line"
    )
    totals_df = tokenize(lines).groupBy("word").agg(line).select("line")
    return (
        create_checkpointed_writer(totals_df, location, "live_totals")
        .outputMode("update")
        .foreachBatch(emit_batch)
    )


def read_printed_totals(spark: SparkSession, output_prefix: str) -> DataFrame:
    """Read all output of ``print_running_totals`` as ``delivery_day, word, n``."""
    fields = split("line", "\t")
    return read_lines(spark, output_prefix, crlf=False).select(
        fields[0].try_cast("date").alias("delivery_day"),
        fields[1].alias("word"),
        fields[2].cast("long").alias("n"),
    )
