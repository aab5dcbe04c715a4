"""Format preference pairs: one shared prompt, two masked completions.

The longest common run of opening turns of the chosen and the rejected
conversation is rendered once as the prompt.  What follows is rendered per
side, with a mask that says which parts a model is trained on.  All steps are
Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"
TURNS = "array<struct<role:string,text:string>>"


def conversations(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation with its ``turns`` (role, text) in order, from one row per turn.

    Repeated rows count once.  Turns with the same number stand in order of
    role and text; a turn without a number comes first.
    """
    return (turns.select(F.col(id_column).alias("conv_id"), "turn", "role", "text").distinct()
            .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("numbered"))
            .select("conv_id", F.transform("numbered", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
                    .cast(TURNS).alias("turns")))


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def render(turns: Column) -> Column:
    """Text of the turns: each has its role, its text and an end mark."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_header(t), _body(t))), "")


def masked_parts(turns: Column) -> Column:
    """The rendered turns cut into parts (``text``, ``trained``); only the trained role's texts are trained on."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_header(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(t).alias("text"), F.coalesce(t["role"] == TRAINED_ROLE, F.lit(False)).alias("trained")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Replace the two conversations of each row by a prompt and two completions.

    Adds ``prompt_turns`` (how many turns both sides share from the start),
    ``prompt``, ``chosen_parts``, ``rejected_parts`` and ``is_preference``,
    which is false when a side has nothing after the prompt that a model could
    be trained on.  Every input row is kept.  A NULL conversation has no turns;
    two NULL texts are equal.  Columns of ``pairs`` with one of these names are
    replaced.
    """
    a, b = (F.coalesce(F.col(c).cast(TURNS), F.array().cast(TURNS)) for c in (chosen, rejected))
    shared = F.array_position(F.zip_with("_chosen", "_rejected", lambda x, y: x.eqNullSafe(y)), False)
    longest = F.least(F.size("_chosen"), F.size("_rejected"))
    added = ["prompt_turns", "prompt", "chosen_parts", "rejected_parts", "is_preference"]
    kept = [c for c in pairs.columns if c not in (chosen, rejected, *added)]

    def completion(column: str) -> Column:
        return F.slice(column, F.col("prompt_turns") + 1, F.greatest(F.size(column) - F.col("prompt_turns"), F.lit(0)))

    def trained(column: str) -> Column:
        return F.exists(column, lambda part: part["trained"])

    cut = (pairs.select(*kept, a.alias("_chosen"), b.alias("_rejected"))
           .withColumn("prompt_turns", F.when(shared > 0, F.least(shared - 1, longest)).otherwise(longest).cast("int")))
    return (cut.select(*kept, "prompt_turns", render(F.slice("_chosen", 1, F.col("prompt_turns"))).alias("prompt"),
                       masked_parts(completion("_chosen")).alias("chosen_parts"),
                       masked_parts(completion("_rejected")).alias("rejected_parts"))
            .withColumn("is_preference", trained("chosen_parts") & trained("rejected_parts")))
