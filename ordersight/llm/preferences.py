"""Formats pairs of preferred and rejected conversations as training examples.

Everything here is a column expression or an aggregate, so Spark runs it without
Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands before and after a turn's text.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"


def _turns(conversations: DataFrame, pair_col: str, name: str) -> DataFrame:
    """The turns of each conversation in order, as one array; repeated rows count once."""
    turn = F.struct(
        F.col("turn").cast("bigint").alias("turn"),
        F.lower(F.trim(F.coalesce("role", F.lit("unknown")))).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    gathered = F.array_sort(F.collect_set(turn))
    return conversations.where(F.col(pair_col).isNotNull()).groupBy(F.col(pair_col).alias("pair")).agg(gathered.alias(name))


def rendered(turns: Column) -> Column:
    """The text of turns under the chat template."""
    before, after = TURN_START.split("{role}")
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(before), t["role"], F.lit(after), t["text"], F.lit(TURN_END))), "")


def trained_spans(turns: Column) -> Column:
    """Spans of characters of the rendered turns on which a model is trained: what the assistant says, with its end.

    All other characters, so the turns' heads and what others say, are masked.
    """
    fixed = len(TURN_START.replace("{role}", ""))

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + fixed + F.length(t["role"])
        end = start + F.length(t["text"]) + len(TURN_END)
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spoken = F.when(t["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(spoken.alias("spans"), end.alias("at"))

    none = F.array().cast("array<struct<start:int,end:int>>")
    return F.aggregate(turns, F.struct(none.alias("spans"), F.lit(0).alias("at")), step)["spans"]


def preference_examples(chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id") -> DataFrame:
    """Pair the chosen and the rejected conversation of each ``pair_col`` as prompt and two completions.

    Both tables have a row for each turn: ``pair_col``, ``turn``, ``role`` and
    ``text``. The longest run of first turns that are equal in role and text is
    the prompt and is rendered once; what follows on either side is a completion.
    The prompt ends before the last turn of either, so no completion is empty.

    Returns a row for each pair that both tables have: the pair, ``prompt_turns``,
    ``prompt``, the completions ``chosen`` and ``rejected``, the spans of them to
    train on, ``chosen_trained`` and ``rejected_trained`` (in characters, ends
    exclusive), and ``differs``, false if the conversations are equal. Null texts
    are empty, null roles ``unknown``; rows without a pair are left out.
    """
    both = _turns(chosen, pair_col, "won").join(_turns(rejected, pair_col, "lost"), "pair")
    same = F.zip_with("won", "lost", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    parted = F.array_position(same, F.lit(False)).cast("int")
    common = F.when(parted > 0, parted - 1).otherwise(F.size(same))
    shared = both.withColumn("differs", parted > 0).withColumn(
        "common", F.least(common, F.size("won") - 1, F.size("lost") - 1)
    )

    def rest(name: str) -> Column:
        return F.slice(name, F.col("common") + 1, F.size(name))

    return shared.select(
        F.col("pair").alias(pair_col),
        F.col("common").alias("prompt_turns"),
        rendered(F.slice("won", F.lit(1), F.col("common"))).alias("prompt"),
        rendered(rest("won")).alias("chosen"),
        trained_spans(rest("won")).alias("chosen_trained"),
        rendered(rest("lost")).alias("rejected"),
        trained_spans(rest("lost")).alias("rejected_trained"),
        "differs",
    )
