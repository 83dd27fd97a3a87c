"""Chat transcripts as training text with a loss mask, proven by reading them back.

Grammar of a formatted conversation, one block per turn:

    ### <role>:\\n<text>\\n</turn>\\n

``### `` and ``</turn>`` are control strings. The reader refuses a text that holds one
bare, and takes a backslash before one as an escape and drops it. Every turn is
rendered plainly first and read back; where the reading differs from the source, all
its control strings are escaped. So no text can pass for the template's own marks. All
of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
# Patterns start where a run of backslashes starts, so long runs are read once.
_CONTROL = r"(?<!\\)(\\*+)(### |</turn>)"  # a control string with all backslashes before it
_ESCAPED = r"(?<!\\)\\(\\*+)(### |</turn>)"
_BARE = r"(?<!\\)(### |</turn>)"
# An unescaped closing mark stands on a line of its own, so no text can end in
# an escape for it.
_BLOCK_END = "\n" + CLOSE + "\n"


def escaped(text: Column) -> Column:
    """Put one more backslash before every control string."""
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``; NULL for a text that holds a bare control string."""
    return F.when(~text.rlike(_BARE), F.regexp_replace(text, _ESCAPED, "$1$2"))


def rendered_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit(":\n"), text, F.lit(_BLOCK_END))


def read_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of ``(role, text)``, escapes undone.

    The rules are fixed: a block ends at a closing mark on its own line, and
    its first line names the role.
    """
    blocks = F.filter(F.split(formatted, r"\n</turn>\n", -1), lambda b: b != "")
    return F.transform(
        blocks,
        lambda b: F.struct(
            F.url_decode(F.substring_index(F.substr(b, F.lit(len(OPEN) + 1)), ":\n", 1)).alias("role"),
            unescaped(F.substr(b, F.locate(":\n", b) + 2)).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Returns ``conv_id``, ``formatted`` (the training text), ``parts`` (the
    same text cut where the loss mask changes: ``text`` and ``loss``, true for
    the texts of ``trained_role``) and ``turns`` (what the reader gets back from
    ``formatted``).

    Turns go by ``turn``, then role and text; null turn numbers come first.
    Null texts and roles are empty. Repeated rows are turns of their own. Rows
    without ``conv_id`` form one conversation. Other columns are ignored; an
    empty table gives no rows.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    source = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    read = read_turns(rendered_turn(F.col("role"), F.col("text")))
    same = (F.size(read) == 1) & read[0]["text"].eqNullSafe(F.col("text"))
    body = F.when(same, F.col("text")).otherwise(escaped(F.col("text")))
    trained = F.col("role") == trained_role
    marked = source.select("conv_id", F.struct("turn", "role", "text", body.alias("body"), trained.alias("loss")).alias("t"))
    gathered = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    # Each turn gives three parts: its head, its text and its end.
    parts = F.flatten(
        F.transform(
            "t",
            lambda t: F.array(
                F.struct(F.concat(F.lit(OPEN), F.url_encode(t["role"]), F.lit(":\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(t["body"].alias("text"), t["loss"].alias("loss")),
                F.struct(F.lit(_BLOCK_END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    formatted = F.array_join(F.transform("parts", lambda p: p["text"]), "")
    return (
        gathered.select("conv_id", parts.alias("parts"))
        .withColumn("formatted", formatted)
        .select("conv_id", "formatted", "parts", read_turns(F.col("formatted")).alias("turns"))
    )


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and return counts and digests of what is read back.

    ``turns_sha256`` covers role, line break, text and line break of each turn;
    ``loss_sha256`` and ``loss_chars`` the unescaped text under the loss mask.
    """
    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        format_conversations(turns)
        .withColumn("loss_text", loss)
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
