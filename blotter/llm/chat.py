"""Training texts from conversation logs.

A log holds events: a message begins, streamed pieces are appended to it, its text is
edited, or a reply is generated anew, which withdraws what came after it. The final
messages are folded from the events in order of their sequence numbers and then
rendered with marks around each turn. Marks inside texts are escaped, so that no
text can pose as another turn, and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import texts

TURN, TEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
# Strings with a meaning to chat templates and tokenizers; each starts with < or [ and has neither after that.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")
_REST = "(?=" + "|".join(f"\\Q{c[1:]}\\E" for c in CONTROLS) + ")"


def escape(text: Column) -> Column:
    """One more backslash after the first character of every control string, and of every one escaped before."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, "$1$2")


def as_events(messages: DataFrame) -> DataFrame:
    """Finished messages (conv_id, turn, role, text) as a log with one event each.

    Rows are numbered by turn, then role and text, so that rows which share a turn stay messages of their own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return messages.select("conv_id", F.row_number().over(order).cast("long").alias("turn"), "role", "text").select(
        "conv_id", F.col("turn").alias("seq"), "turn", F.lit("message").alias("event"), "role", "text")


def final_messages(log: DataFrame) -> DataFrame:
    """The messages (conv_id, turn, role, text) that a log (conv_id, seq, turn, event, role, text) ends with.

    Events: `message` starts a turn, `delta` appends to it, `edit` replaces its text, `regenerate` does so too and
    withdraws all later turns logged before it. A withdrawn turn comes back only with a new `message`, `edit` or
    `regenerate`. A turn that begins with deltas starts with the first. Null texts are empty, a null role is "".
    Events with equal sequence numbers apply in order of event name, role and text; repeated rows apply again.
    Events are folded by turn first, which spreads a conversation with very many over the tasks.
    """
    event = F.struct("seq", "event", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    starts = F.when(F.col("event") != "delta", F.col("seq"))
    turns = log.groupBy("conv_id", "turn").agg(
        F.sort_array(F.collect_list(event)).alias("events"), F.coalesce(F.max(starts), F.min("seq")).alias("start"),
        F.max(F.when(F.col("event") == "regenerate", F.col("seq"))).alias("anew"))
    # Of several starts with one sequence number, the last in order counts.
    live = F.filter("events", lambda e: e["seq"] >= F.col("start"))
    resets = F.transform(live, lambda e, i: F.when(e["event"] != "delta", i))
    live = F.slice(live, F.coalesce(F.array_max(resets), F.lit(0)) + 1, F.greatest(F.size(live), F.lit(1)))
    earlier = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    return (turns.select("conv_id", "turn", "start", "anew", live.alias("live"))
            .withColumn("withdrawn", F.max("anew").over(earlier))
            .filter("withdrawn is null or start > withdrawn")
            .select("conv_id", "turn", F.get("live", F.lit(0))["role"].alias("role"),
                    F.array_join(F.transform("live", lambda e: e["text"]), "").alias("text")))


def rendered(messages: DataFrame) -> DataFrame:
    """Each conversation as `segments`, an array of (text, learned) that makes up its training text in order.

    `learned` marks what a model is trained to say: the texts of the role `assistant`, without any marks.
    """
    segments = F.array(
        F.struct(F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT)).alias("text"), F.lit(False).alias("learned")),
        F.struct(escape(F.col("text")).alias("text"), (F.col("role") == LEARNED_ROLE).alias("learned")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("learned")))
    turns = F.sort_array(F.collect_list(F.struct("turn", segments.alias("segments"))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id", F.flatten(F.transform("turns", lambda t: t["segments"])).alias("segments"))


def formatted(log: DataFrame) -> DataFrame:
    """The training text of every conversation of a log, as (conv_id, segments)."""
    return rendered(final_messages(log))


def read_back(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, taken from their texts alone.

    conv_id; n_turns; turns_sha256 of each turn's role and text, a line break after either; loss_chars and
    loss_sha256 of all learned text; formatted_chars.
    """
    whole = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["learned"]), lambda s: unescape(s["text"])), "")

    def plain(turn: Column) -> Column:
        parts = F.split(F.substring_index(turn, END, 1), f"\\Q{TEXT}\\E")
        return texts.let(parts, lambda p: F.concat(unescape(F.get(p, F.lit(0))), F.lit("\n"), unescape(F.get(p, F.lit(1))), F.lit("\n")))

    def digests(text: Column, loss: Column) -> Column:
        turns = F.transform(F.filter(F.split(text, f"\\Q{TURN}\\E"), lambda t: t != ""), plain)
        return texts.let(turns, lambda t: F.struct(
            F.size(t).cast("long").alias("n_turns"), F.sha2(F.array_join(t, ""), 256).alias("turns_sha256"),
            F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
            F.char_length(text).cast("long").alias("formatted_chars")))

    return conversations.select("conv_id", texts.let(whole, lambda text: texts.let(
        learned, lambda loss: digests(text, loss))).alias("d")).select("conv_id", "d.*")
