"""Training examples from conversations, one for every assistant reply.

An example holds all turns before a reply as context and then the reply, the only part that is trained on.
Each turn is written as ``<s>role``, a line feed, the text and ``</s>``. Control strings inside a text get a
backslash after their first character, and one more if they already have some, so they are never read as marks
and the text can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def escape(text: Column) -> Column:
    """Break up the control strings <s>, </s>, [INST], [/INST], <<SYS>> and <</SYS>> inside a text."""
    return F.regexp_replace(text, r"([<\[])(\\*)(/?(?:s>|INST\])|</?SYS>>)", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)(/?(?:s>|INST\])|</?SYS>>)", "$1$2$3")


def _name(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _role(name: Column) -> Column:
    return unescape(F.replace(F.replace(name, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn, and one without a trained part for turns after the last reply.

    ``turns`` needs the columns conv_id, turn, role and text; other columns are left out. Turns are ordered by
    turn, then role and text; a NULL turn comes first, NULL texts and roles are empty, repeated rows are
    repeated turns, and rows without a conv_id are one conversation. Columns of the result: conv_id, example
    (from 0), text, loss_start and loss_length (code points of the trained part; length 0 if there is none).
    A conversation is gathered in one row, as its last example is one text that holds all of it.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("turns")).select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            F.concat(F.lit("<s>"), _name(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("body"),
            (t.role == "assistant").alias("reply"))).alias("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")),
                    lambda k: F.element_at("turns", k).reply | (k == F.size("turns")))
    cut = gathered.select("conv_id", "turns", F.posexplode(ends).alias("example", "end")) \
        .withColumn("last", F.element_at("turns", F.col("end")))
    before = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("end") - 1), lambda t: F.concat(t.head, t.body, F.lit("</s>"))), "")
    return cut.select("conv_id", "example", F.concat(before, "last.head").alias("context"), "last.body", "last.reply").select(
        "conv_id", "example", F.concat("context", "body", F.lit("</s>")).alias("text"),
        F.length("context").alias("loss_start"), F.when(F.col("reply"), F.length("body")).otherwise(0).alias("loss_length"))


def read_turns(text: str = "text") -> Column:
    """The turns of an example as an array of (role, text)."""
    marked = F.regexp_extract_all(text, F.lit(r"(?s)<s>(.*?)</s>"), 1)
    return F.transform(marked, lambda m: F.struct(
        _role(F.substring_index(m, "\n", 1)).alias("role"),
        unescape(F.substring(m, F.length(F.substring_index(m, "\n", 1)) + 2, F.length(m))).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """Check sums of what the examples of each conversation say, read back from their texts.

    Columns: conv_id, n_turns and turns_sha256 (role and text of every turn, each followed by a line feed),
    loss_chars and loss_sha256 (all trained parts in order), formatted_chars (code points of all examples), n_examples.
    """
    trained = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_length")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("text"), F.sum(F.length("text")).alias("formatted_chars"), F.count("*").alias("n_examples"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", trained.alias("part")))), lambda x: x.part), "").alias("loss"))
    turns = whole.withColumn("turns", read_turns())
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        "formatted_chars", "n_examples")
