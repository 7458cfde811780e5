"""Who says how much in a call.

A call's text is cut into turns by regular expressions inside its own row, so a long
call stays one pass over its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions.text import INLINE_WS, file_lead_id, ustrip
from leadflow.operators.retrieval import tokens

# In these patterns (?d) makes \n the only line end, as for a text split at line breaks.
TIMED_TURN = r"(?dm)^\[\d{2}:\d{2}:\d{2}\][ \t]*[^:\n]*:.*$"
TIME = r"^\[\d{2}:\d{2}:\d{2}\]"
LAST_RULE = r"(?ds)^(?:.*\n)?={3,}\r?(?=\n|$)"
# A line with a colon among its first 40 characters and a speaker before it.
TURN_START = rf"(?dm)^(?=[^:\n]{{0,39}}:)(?!{INLINE_WS}*:)"


def _turns(content: Column) -> Column:
    """The turns of a call, each as 'speaker: text', some with a time before the speaker."""
    text = F.replace(F.coalesce(content, F.lit("")), F.lit("*"), F.lit(""))
    body = F.regexp_replace(text, LAST_RULE, "")
    plain = F.filter(F.split(body, TURN_START), lambda turn: turn.rlike(r"\A" + TURN_START))
    return F.when(text.rlike(TIMED_TURN), F.regexp_extract_all(text, F.lit(TIMED_TURN), F.lit(0))).otherwise(plain)


def call_turns(calls: DataFrame) -> DataFrame:
    """One row per turn of each call file (``*.txt``): file_name, lead_id, turn_i, speaker, text, words.

    Lines like '[00:01:30] speaker: text' are the turns of a call that has any. In other calls
    a turn starts with 'speaker:' and goes on until the next; what stands before the last rule of
    equals signs is a heading. Asterisks are markup and go.
    """
    turn = F.regexp_replace("turn", TIME, "")
    text = F.regexp_replace(turn, r"(?s)^[^:]*:", "")
    return (calls.where(F.col("file_name").endswith(".txt"))
            .select("file_name", file_lead_id(F.col("file_name")).alias("lead_id"),
                    F.posexplode(_turns(F.col("content"))).alias("turn_i", "turn"))
            .select("file_name", "lead_id", "turn_i", ustrip(F.substring_index(turn, ":", 1)).alias("speaker"),
                    ustrip(text).alias("text"), F.size(tokens(text)).cast("bigint").alias("words")))


def talk_shares(turns: DataFrame) -> DataFrame:
    """Turns, words and longest turn of each speaker in a call, and their share of the call's words."""
    spoken = turns.groupBy("file_name", "speaker").agg(
        F.max("lead_id").alias("lead_id"), F.count("*").alias("turns"), F.sum("words").alias("words"),
        F.max("words").alias("longest_turn"))
    total = F.sum("words").over(Window.partitionBy("file_name"))
    return spoken.withColumn("word_share", F.when(total > 0, F.col("words") / total))
