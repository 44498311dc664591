"""Cutting lineage between expensive passes.

Ordered scans read their input twice (once for the rows, once for the
per-block summaries), so a deep input would be computed twice, and a lost
executor late in a long job would send recomputation back to the scan.
:func:`materialize` writes the input once as a reliable checkpoint under
the cluster's shared checkpoint folder and continues from the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logtide.session import checkpoint_root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder; later stages read the copy.

    Streaming inputs are returned unchanged, since each micro-batch is
    already cut from its predecessors.
    """
    if df.isStreaming:
        return df
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
