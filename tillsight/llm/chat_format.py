"""Format conversations as training text in windows that fit a token budget.

Every turn is new in exactly one window. Running token totals say which: turns
that start within the same stretch of the conversation share a window, and a
turn longer than a stretch has one of its own. A window opens with the
conversation's system turn and repeats turns before it, as far as the budget
and the history limit allow. Only new assistant turns count towards the loss.

A turn reads ``<|im_start|>role``, a line break, its text and ``<|im_end|>``.
Control strings within texts are escaped: each ``<`` and ``|`` with only
backslashes between them get one backslash more, so ``<|`` occurs in marks
alone and taking the backslash away restores the text. Line breaks within
roles are escaped alike, as ``<nl>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.turns import running

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens of a window at most, unless a single turn is longer.
BUDGET = 2048
#: Tokens of earlier turns that a window repeats at most.
HISTORY = 512
#: Tokens that the marks and the role of a turn take.
MARKS = 5
#: About one token each for most tokenizers: up to four letters, up to three digits, or another sign.
PIECE = r"\p{L}{1,4}|\p{N}{1,3}|[^\s\p{L}\p{N}]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def escape_role(role: Column) -> Column:
    return escape(F.replace(F.regexp_replace(role, r"<(\\*+)nl>", r"<$1\\nl>"), F.lit("\n"), F.lit("<nl>")))


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(unescape(role), F.lit("<nl>"), F.lit("\n")), r"<(\\*)\\nl>", "<$1nl>")


def format_windows(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokens: Column | None = None) -> DataFrame:
    """Windows of the conversations in ``conv_id, turn, role, text``.

    Returns ``conv_id, window, text, loss, n_repeated, n_tokens``. Windows are
    numbered in order, with gaps. ``loss`` lists the ``start`` and ``end`` (code
    points) of what is to be learnt; the first ``n_repeated`` turns also stand
    in an earlier window. ``tokens`` gives the tokens of a turn's text, an
    estimate from its letters by default.

    Null roles and texts count as empty. Turns are ordered by ``turn``, nulls
    first, equal ones by role and text; repeated rows are turns of their own.
    Turns without ``conv_id`` form one conversation. A system turn longer than
    a quarter of the budget stands in the first window only. An empty table
    has no windows.
    """
    stretch = (budget - budget // 4) // 2
    history = min(history, stretch)
    size = F.regexp_count("text", F.lit(PIECE)) if tokens is None else tokens
    rows = (
        turns.withColumns({"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))})
        .select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text", (size + MARKS).cast("long").alias("n"))
    )
    placed = (
        running(rows, "turn", ["role", "text"], {"upto": ("sum", F.col("n")), "place": ("sum", F.lit(1))})
        .withColumn("begin", F.col("upto") - F.col("n"))
        .withColumn("stretch", F.floor(F.col("begin") / stretch))
        .withColumn("long", F.col("n") > stretch)
    )
    own = F.col("stretch") * 2 + F.col("long").cast("long")
    # Where a turn may be repeated: the system turn everywhere, others in the stretch after theirs.
    is_system = (F.col("place") == 1) & (F.col("role") == "system") & (F.col("n") <= budget // 4)
    next_begin = (F.col("stretch") + 1) * stretch
    goes_on = (next_begin < F.col("upto_all")) & (next_begin - F.col("begin") <= history)
    none = F.array().cast("array<bigint>")
    again = F.when(is_system, F.sequence(F.lit(1).cast("long"), F.floor(F.col("upto_all") / stretch) * 2 + 1)).when(
        goes_on, F.array((F.col("stretch") + 1) * 2)).otherwise(none)
    turn = F.struct("place", "begin", "n", (F.col("window") == own).alias("new"), is_system.alias("system"),
                    (F.col("role") == "assistant").alias("target"), escape_role(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    windows = (
        placed.withColumn("window", F.explode(F.concat(F.array(own), again)))
        .groupBy("conv_id", "window").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .filter(F.exists("turns", lambda t: t["new"]))
    )

    def tokens_of(rule) -> Column:
        return F.aggregate(F.filter("turns", rule), F.lit(0).cast("long"), lambda total, t: total + t["n"])

    fixed = tokens_of(lambda t: t["new"] | t["system"])
    first = F.filter("turns", lambda t: t["new"])[0]["begin"]
    windows = (
        windows.withColumns({"first": first, "room": F.least(F.lit(history), budget - fixed)})
        .withColumn("turns", F.filter("turns", lambda t: t["new"] | t["system"] | (F.col("first") - t["begin"] <= F.col("room"))))
    )
    head = F.length(F.lit(START)) + 1
    at_start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("loss"))

    def add_turn(state: Column, t: Column) -> Column:
        begin = state["at"] + head + F.length(t["role"])
        end = begin + F.length(t["text"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("at"), F.when(t["new"] & t["target"], F.concat(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    return windows.select(
        "conv_id", "window",
        F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))), "").alias("text"),
        F.aggregate("turns", at_start, add_turn)["loss"].alias("loss"),
        F.size(F.filter("turns", lambda t: ~t["new"])).alias("n_repeated"),
        tokens_of(lambda t: F.lit(True)).alias("n_tokens"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """What formatted windows say: ``turns`` (role and text) that are new in each, and the ``learnt`` texts under its loss mask."""
    pieces = F.split("text", r"<\|im_end\|>\n")
    new = F.slice(pieces, F.col("n_repeated") + 1, F.size(pieces) - 1 - F.col("n_repeated"))

    def read(piece: Column) -> Column:
        role = F.substring_index(F.substring(piece, len(START) + 1, F.length(piece)), "\n", 1)
        text = F.substring(piece, F.length(role) + len(START) + 2, F.length(piece))
        return F.struct(unescape_role(role).alias("role"), unescape(text).alias("text"))

    learnt = F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    return windows.select("conv_id", "window", F.transform(new, read).alias("turns"), learnt.alias("learnt"), F.length("text").alias("n_chars"))


def format_digests(turns: DataFrame, **rules) -> DataFrame:
    """Per conversation, digests of all turns and of all learnt texts as read back from its windows.

    A digest needs the text it covers in one value, so a conversation may hold up to 2 GB.
    """
    def joined(name: str) -> Column:
        return F.array_join(F.transform("parts", lambda part: part[name]), "")

    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        read_windows(format_windows(turns, **rules))
        .select("conv_id", F.struct("window", said.alias("said"), F.array_join("learnt", "").alias("learnt")).alias("part"),
                F.size("turns").alias("n"), "n_chars")
        .groupBy("conv_id")
        .agg(F.sum("n").alias("n_turns"), F.array_sort(F.collect_list("part")).alias("parts"), F.sum("n_chars").alias("formatted_chars"))
        .withColumns({"said": joined("said"), "learnt": joined("learnt")})
        .select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
    )
