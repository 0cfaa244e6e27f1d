"""Monitor the progress of a running geocoding job from its response lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from geospend.functions.numbers import ratio
from geospend.operators.geocoding import MATCH, NO_MATCH, TIE, parse_responses
from geospend.sinks.tables import write_version
from geospend.streaming.runner import start, state_partitions

_STATE_PARTITIONS = 2


def progress_by_window(responses: DataFrame, window: str = "15 minutes") -> DataFrame:
    """Compute response counts, rejected lines and the match rate per ``received_at`` window.

    Works on both streaming and batch DataFrames.
    """
    parsed = parse_responses(responses)
    counts = parsed.groupBy(F.window("received_at", window)).agg(
        expr("count(*) AS lines"),
        expr("count_if(NOT accepted) AS rejected"),
        expr(f"count_if(match = '{MATCH}') AS matches"),
        expr(f"count_if(match = '{TIE}') AS ties"),
        expr(f"count_if(match = '{NO_MATCH}') AS no_matches"),
    )
    progress = counts.selectExpr("window.start AS window_start", "* EXCEPT (window)")
    return progress.withColumn("match_rate", ratio("matches", "lines - rejected"))


def monitor_geocoder(
    responses: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite the progress table at ``target`` after each micro-batch of ``responses``.

    No watermark is set: late data is always counted, and the state grows by only 96 rows a day.
    Each batch writes the complete result, so replays are idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_version(batch_df, target)

    writer = (
        progress_by_window(responses)
        .writeStream.outputMode("complete")
        .foreachBatch(write_batch)
    )
    with state_partitions(responses.sparkSession, _STATE_PARTITIONS):
        return start(writer, checkpoint, interval)
