"""Keyword search over free-text complaint narratives."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallgap.functions.text import has_content
from recallgap.schemas import VEHICLE_KEY

KEYWORDS = ("fire", "smoke", "stall", "brake failure")


def mentions(text: Column, keyword: str) -> Column:
    """Return whether any word in the text starts with the keyword, ignoring ASCII case.

    'Stalled' matches 'stall', but 'misfire' does not match 'fire'. The words of a phrase may be
    separated by any whitespace.
    """
    pattern = r"[ \t\r\n]+".join(map(re.escape, keyword.split()))
    # Prefilter without the word-boundary check: it is much faster and rejects most rows.
    return text.rlike(f"(?i){pattern}") & text.rlike(
        rf"(?i)(?:\A|[^\p{{L}}\p{{Nd}}]){pattern}"
    )


def count_keyword_mentions(
    complaints: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return the count and share of each vehicle's narratives that mention each keyword."""
    narrative = F.col("cdescr")
    keyword_counts = (
        F.struct(
            F.lit(keyword).alias("keyword"),
            F.count_if(mentions(narrative, keyword)).alias("mentions"),
        )
        for keyword in keywords
    )
    return (
        complaints.dropna(subset=VEHICLE_KEY)
        .where(has_content(narrative))
        .groupBy(*VEHICLE_KEY)
        .agg(F.array(*keyword_counts).alias("counts"), F.count("*").alias("narratives"))
        .select(*VEHICLE_KEY, F.inline("counts"), "narratives")
        .where(F.col("mentions") > 0)
        .withColumn("mention_share", F.col("mentions") / F.col("narratives"))
    )
