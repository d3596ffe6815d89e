"""Chat conversations as formatted training windows with a loss mask.

A conversation that exceeds the token budget becomes several windows cut between turns. Prefix sums
of turn tokens decide where. Every window opens with the system turn and repeats some turns from
just before it as context; only turns that are new in a window count for the loss, so each assistant
turn is learned once.

A turn is written as ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break.
Control strings inside a text are escaped: ``<|`` becomes ``<\\|``, and one backslash is added where
there are some already, so that the text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
BUDGET = 1024
HISTORY = 256


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """Like ``escape``; a line break, which ends the role, becomes ``<n``."""
    return F.replace(F.regexp_replace(role, r"<(\\*)([|n])", r"<\\$1$2"), F.lit("\n"), F.lit("<n"))


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n"), F.lit("\n")), r"<\\(\\*)([|n])", "<$1$2")


def estimated_tokens(text: Column) -> Column:
    """Four ASCII characters to a token, and four tokens for the marks around a turn.

    Each byte of another character counts as one token, the most that a tokenizer over bytes makes of it.
    """
    other = F.regexp_replace(text, r"[\x00-\x7F]+", "")
    return F.ceil((F.length(text) - F.length(other)) / 4) + F.octet_length(other) + 4


def _placed(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Turns with their place, the window in which they are new, and whether the next one repeats them."""
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn("tokens", estimated_tokens(F.col("text")))
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"place": F.row_number().over(in_order), "upto": F.sum("tokens").over(so_far)})
    is_system = (F.col("place") == 1) & (F.col("role") == "system")
    system_tokens = F.first(F.when(is_system, F.col("tokens")).otherwise(0)).over(so_far)
    # Windows begin where the prefix sum enters another stretch of half the room, and around turns
    # longer than that. So the new turns fit the room unless one turn alone exceeds it.
    stretch = F.greatest((F.lit(budget - history) - system_tokens) / 2, F.lit(1))
    rows = rows.withColumns({"is_system": is_system, "stretch": F.floor((F.col("upto") - F.col("tokens")) / stretch), "long": F.col("tokens") > stretch})
    begins = (F.col("stretch") != F.lag("stretch").over(in_order)) | F.col("long") | F.lag("long").over(in_order)
    rows = rows.withColumn("begins", F.coalesce(begins, F.lit(False)).cast("int"))
    rows = rows.withColumn("window", F.sum("begins").over(so_far))
    window_end = F.max("upto").over(Window.partitionBy("conv_id", "window"))
    repeats = ~F.col("is_system") & (window_end - F.col("upto") + F.col("tokens") <= history)
    return rows.withColumn("repeats", repeats).select("conv_id", "place", "role", "text", "is_system", "window", "repeats")


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """Training windows of the conversations in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), formatted, n_repeated (turns at the start that repeat earlier
    ones), and loss, the stretches of ``formatted`` to learn as (start from 1, length) in characters.
    Turns go by their number, null last; equal numbers by role and text. Null roles and texts are empty, null
    is an id of its own, and a leading ``system`` turn is the one that every window keeps.
    """
    placed = _placed(turns, budget, history)
    copies = F.when(F.col("repeats"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    turn = F.struct("place", (F.col("later") > 0).alias("repeated"), "role", "text")
    windows = (
        placed.withColumn("later", F.explode(copies))
        .groupBy("conv_id", (F.col("window") + F.col("later")).alias("window"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.min("later").alias("later"))
        .where("later = 0")
    )
    systems = placed.where("is_system").select(F.col("conv_id").alias("system_conv"), F.struct("place", F.lit(True).alias("repeated"), "role", "text").alias("system"))
    whole = windows.join(systems, F.col("conv_id").eqNullSafe(F.col("system_conv")), "left").withColumn(
        "turns", F.when(F.col("system").isNotNull() & (F.col("window") > 0), F.concat(F.array("system"), "turns")).otherwise(F.col("turns"))
    )

    def written(turn: Column) -> Column:
        head = F.concat(F.lit(TURN_START), escape_role(turn["role"]), F.lit("\n"))
        learned = (turn["role"] == "assistant") & ~turn["repeated"]
        return F.struct(head.alias("head"), escape(turn["text"]).alias("body"), learned.alias("learned"))

    def add_stretch(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["head"])
        stretch = F.array(F.struct(start.alias("start"), F.length(part["body"]).alias("length")))
        return F.struct(
            (start + F.length(part["body"]) + len(TURN_END)).alias("at"),
            F.when(part["learned"], F.concat(done["loss"], stretch)).otherwise(done["loss"]).alias("loss"),
        )

    nothing = F.struct(F.lit(1).alias("at"), F.expr("cast(array() as array<struct<start: int, length: int>>)").alias("loss"))
    return whole.withColumn("parts", F.transform("turns", written)).select(
        "conv_id",
        "window",
        F.array_join(F.transform("parts", lambda part: F.concat(part["head"], part["body"], F.lit(TURN_END))), "").alias("formatted"),
        F.size(F.filter("turns", lambda turn: turn["repeated"])).alias("n_repeated"),
        F.aggregate("parts", nothing, add_stretch)["loss"].alias("loss"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """The new turns of each window, and its texts under the loss mask, restored from the formatted text."""
    pieces = F.split("formatted", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def turn(piece: Column) -> Column:
        inner = F.substr(piece, F.lit(len(TURN_START) + 1))
        role_ends = F.instr(inner, "\n")
        return F.struct(
            unescape_role(F.substr(inner, F.lit(1), role_ends - 1)).alias("role"), unescape(F.substr(inner, role_ends + 1)).alias("text")
        )

    learned = F.transform("loss", lambda part: unescape(F.substr(F.col("formatted"), part["start"], part["length"])))
    return windows.withColumns({"new_turns": F.transform(new, turn), "learned": learned})


def chat_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of what its windows hold: all turns once, and all text under the loss mask."""
    said = F.array_join(F.transform("new_turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    part = F.struct("window", said.alias("said"), F.array_join("learned", "").alias("learned"))
    whole = (
        read_back(format_chats(turns))
        .groupBy("conv_id")
        .agg(
            F.sum(F.size("new_turns")).cast("long").alias("n_turns"),
            F.sort_array(F.collect_list(part)).alias("parts"),
            F.sum(F.length("formatted")).cast("long").alias("formatted_chars"),
        )
    )
    learned = F.array_join("parts.learned", "")
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("parts.said", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned.cast("binary"), 256).alias("loss_sha256"), "formatted_chars",
    )
