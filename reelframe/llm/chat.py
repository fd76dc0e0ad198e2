"""Chat formatting by prefix-target expansion: one training example for every assistant turn.

An example's text is the conversation up to and including that reply, and only the reply is trainable. Each text is
made from the turns of its conversation when the example's row is, so only the turns themselves are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A turn is <|role|>text<|end|>. Inside roles and texts & becomes &amp; and <| becomes &lt;| . In roles |> becomes |&gt; too,
#: and the role "end" is written &end, so that its mark does not close the turn.
OPEN, CLOSE, END = "<|", "|>", "<|end|>"


def escape(x: Column) -> Column:
    return F.replace(F.replace(F.coalesce(x, F.lit("")), F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(x: Column) -> Column:
    return F.replace(F.replace(x, F.lit("&lt;|"), F.lit("<|")), F.lit("&amp;"), F.lit("&"))


def role_name(x: Column) -> Column:
    """A role as it stands in its mark."""
    return F.when(x == "end", F.lit("&end")).otherwise(F.replace(escape(x), F.lit("|>"), F.lit("|&gt;")))


def read_role(x: Column) -> Column:
    return F.when(x == "&end", F.lit("end")).otherwise(unescape(F.replace(x, F.lit("|&gt;"), F.lit("|>"))))


def format_examples(turns: DataFrame) -> DataFrame:
    """Rows of ``conv_id, example, text, loss_start, loss_end, whole``: every example in full and its trainable range, in code points.

    Turns are ordered by turn, role and text, nulls first; repeated rows stay, and null roles and texts are empty. The
    example that ends with the conversation's last turn is ``whole``. If that turn is no reply, its row has no trainable range.
    """
    said = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("said"))
    marked = lambda x: F.concat(F.lit(OPEN), role_name(F.coalesce(x["role"], F.lit(""))), F.lit(CLOSE), escape(x["text"]), F.lit(END))
    said = said.select("conv_id", F.transform("said", marked).alias("marked"), F.transform(
        "said", lambda x: F.when(x["role"] == "assistant", F.char_length(escape(x["text"])))).alias("reply_chars"))
    last = F.size("marked")
    ends = F.filter(F.sequence(F.lit(1), last), lambda n: (n == last) | F.element_at("reply_chars", n).isNotNull())
    rows = said.select("*", F.posexplode(ends).alias("example", "turns"))
    rows = rows.select("conv_id", "example", F.array_join(F.slice("marked", 1, F.col("turns")), "").alias("text"),
                       F.element_at("reply_chars", F.col("turns")).alias("chars"), (F.col("turns") == last).alias("whole"))
    end = F.when(F.col("chars").isNotNull(), F.char_length("text") - len(END))
    return rows.select("conv_id", "example", "text", (end - F.col("chars")).alias("loss_start"), end.alias("loss_end"), "whole")


def example_texts(examples: DataFrame) -> DataFrame:
    """The examples to train on: ``conv_id, example, text, loss_start, loss_end``."""
    return examples.where("loss_end IS NOT NULL").drop("whole")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: digests of its turns and of all trainable text, and the length of all examples."""
    items = F.filter(F.split("text", r"<\|end\|>"), lambda x: x != "")
    turn = lambda x: F.concat(  # the role ends at the first close mark
        read_role(F.substring_index(F.substring(x, 3, 1 << 30), CLOSE, 1)), F.lit("\n"),
        unescape(F.regexp_replace(x, r"(?s)^<\|.*?\|>", "")), F.lit("\n"))
    read = format_examples(turns).select(
        "conv_id", "example", unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias("target"),
        F.char_length("text").cast("long").alias("chars"), F.when(F.col("whole"), F.size(items)).cast("long").alias("n_turns"),
        F.when(F.col("whole"), F.sha2(F.array_join(F.transform(items, turn), ""), 256)).alias("turns_sha256"))
    read = read.groupBy("conv_id").agg(
        F.max("n_turns").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"), F.sum("chars").alias("formatted_chars"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "target"))), lambda x: x["target"]), "").alias("loss"))
    return read.select("conv_id", "n_turns", "turns_sha256", F.char_length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
