"""Native Spark watermarks for arbitrary 64-bit event times, with end-of-input markers."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.functions.epoch import column

# Supported range in epoch seconds; times outside it are clamped to the nearest bound. Spark's
# watermark starts at the epoch, and the end markers below must still fit in a timestamp.
MIN_CLOCK_SECONDS = 1
MAX_CLOCK_SECONDS = 2**41

# An allowed lateness so large that no event is late: results are emitted at the end of the input.
UNBOUNDED_LATENESS = MAX_CLOCK_SECONDS

# Options for replaying stored events, where the only requirement is that no event is dropped.
BACKFILL = {"lateness": UNBOUNDED_LATENESS}

# The first marker advances the watermark past all real events. The second flushes the first,
# which identifies the final batch.
END_OF_INPUT_SECONDS = (2 * MAX_CLOCK_SECONDS, 4 * MAX_CLOCK_SECONDS)
END_MARKERS = "\n".join(
    json.dumps({"clock": second}) for second in END_OF_INPUT_SECONDS
)


def clamp_clock(seconds: Column | str) -> Column:
    return F.least(
        F.greatest(column(seconds), F.lit(MIN_CLOCK_SECONDS)), F.lit(MAX_CLOCK_SECONDS)
    )


def clock(seconds: Column | str) -> Column:
    """Convert epoch seconds to the clamped timestamp used to order events in a stream."""
    return F.timestamp_seconds(clamp_clock(seconds))


def watermarked(events: DataFrame, markers_path: str, lateness: int) -> DataFrame:
    """Add a watermark on the ``clock`` column with a delay of ``lateness`` seconds.

    Spark closes a window only when a later event arrives. To signal the end of the input, write
    ``END_MARKERS`` to ``markers_path``: rows with a far-future ``clock`` and all other columns null.
    """
    markers = events.sparkSession.readStream.schema(events.schema).json(markers_path)
    return (
        _make_nullable(events)
        .unionByName(markers)
        .withWatermark("clock", f"{lateness} seconds")
    )


def _make_nullable(df: DataFrame) -> DataFrame:
    """Make all columns nullable so the state schema does not change when the markers arrive."""
    for field in df.schema:
        if not field.nullable:
            df = df.withColumn(field.name, F.explode_outer(F.array(field.name)))
    return df
