"""Console taps: print a bounded sample of a stream or table under a label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def tap(stream: DataFrame, label: str, rows: int = 20, checkpoint: str | None = None) -> StreamingQuery:
    """Print up to ``rows`` rows of every micro-batch of ``stream`` under ``label``."""
    writer = (
        stream.writeStream.format("console")
        .option("numRows", str(rows))
        .option("truncate", "false")
        .queryName(label)
    )
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()


def show_sample(df: DataFrame, label: str, rows: int = 20) -> None:
    """Print up to ``rows`` rows of a table under ``label``."""
    print(f"-- {label}")
    df.show(rows, truncate=False)
