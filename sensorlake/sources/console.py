"""Printing tables and streams to the console for debugging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Rows printed per micro-batch by the console sink unless told otherwise.
DEFAULT_ROWS = 1000


def write_console(
    df: DataFrame,
    output_mode: str = "append",
    num_rows: int = DEFAULT_ROWS,
    checkpoint: str | None = None,
) -> StreamingQuery | None:
    """Print a table, or every micro-batch of a stream, without truncating long values.

    A stream starts a console query in ``output_mode`` (``append``, ``update`` or
    ``complete``) and returns it; a batch table is shown at once and nothing is returned.
    """
    if df.isStreaming:
        writer = (
            df.writeStream.format("console")
            .outputMode(output_mode)
            .option("truncate", "false")
            .option("numRows", str(num_rows))
        )
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.show(num_rows, truncate=False)
    return None
