"""Chat formatting: every assistant turn becomes a training example of its own.

An example is the conversation up to and including one reply, with only that reply
trainable. Turns are written as

    <|im_start|>role
    text<|im_end|>

Control strings inside roles and texts are escaped with a backslash and can be restored
exactly, so a message can neither end its turn nor open another one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.llm.expressions import bind

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Puts one more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undoes :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def training_examples(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conv_id, turn, role, text``.

    Returns ``conv_id, example, text, loss_start, loss_end``: examples count from 0 in turn
    order and ``text[loss_start:loss_end]`` (code points) is the trainable reply. Turns after
    the last reply form a last example with nothing to train on, so that every turn is in
    the output. Turns with equal numbers are ordered by role and text; null roles and texts
    are empty. A conversation must fit in one task, and its examples repeat its turns.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    grouped = clean.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))

    def examples(all_turns: Column) -> Column:
        heads = F.transform(all_turns, lambda t: F.concat(F.lit(START), _escape_role(t["role"]), F.lit("\n")))
        bodies = F.transform(all_turns, lambda t: escape(t["text"]))
        ends = F.filter(F.sequence(F.lit(1), F.size(all_turns)),
                        lambda i: (F.element_at(all_turns, i)["role"] == "assistant") | (i == F.size(all_turns)))

        def cut(heads: Column, bodies: Column, written: Column) -> Column:
            def example(i: Column) -> Column:
                before = F.concat(F.array_join(F.slice(written, 1, i - 1), ""), F.element_at(heads, i))
                size = F.when(F.element_at(all_turns, i)["role"] == "assistant", F.length(F.element_at(bodies, i))).otherwise(0)
                return bind(before, lambda b: F.struct(
                    F.concat(b, F.element_at(bodies, i), F.lit(END)).alias("text"),
                    F.length(b).alias("loss_start"), (F.length(b) + size).alias("loss_end")))
            return F.transform(ends, example)

        return bind(heads, lambda h: bind(bodies, lambda b: bind(
            F.zip_with(h, b, lambda x, y: F.concat(x, y, F.lit(END))), lambda w: cut(h, b, w))))

    return grouped.select("conv_id", F.posexplode(bind(F.col("turns"), examples)).alias("example", "e")).select(
        "conv_id", "example", "e.text", "e.loss_start", "e.loss_end")


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation say, with escapes undone.

    Returns ``conv_id``, ``turns`` (array of role and text, from the longest example),
    ``replies`` (the trainable texts in order) and ``formatted_chars`` over all examples.
    """
    reply = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    parts = examples.select("conv_id", "example", "text", (F.col("loss_end") > F.col("loss_start")).alias("trained"), reply.alias("reply"))
    whole = parts.groupBy("conv_id").agg(
        F.max(F.struct("example", "text"))["text"].alias("text"), F.sum(F.length("text")).alias("formatted_chars"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), F.struct("example", "reply")))).alias("replies"))
    written = F.slice(F.split("text", r"\Q<|im_end|>\E\n"), 1, F.size(F.split("text", r"\Q<|im_end|>\E\n")) - 1)
    turn = lambda t: F.struct(
        _unescape_role(F.substring_index(F.substr(t, F.lit(len(START) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text"))
    return whole.select("conv_id", F.transform(written, turn).alias("turns"),
                        F.transform("replies", lambda r: unescape(r["reply"])).alias("replies"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and digests what can be read back from the examples.

    ``conv_id, n_turns, turns_sha256`` (role and text of each turn, each followed by a line
    feed), ``loss_chars, loss_sha256`` (the trainable texts joined) and ``formatted_chars``.
    """
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies", "")
    return read_back(training_examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"), "formatted_chars")
