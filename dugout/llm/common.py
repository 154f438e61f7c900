"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.sources.tables import shared_root

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z alone; letters outside ASCII stay as they are."""
    return F.translate(text, UPPER, LOWER)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's shared checkpoint folder and read it from there.

    The files outlive executors, so a lost one costs a reread and no
    recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()
