"""Conversations as training text that reads back to exactly the same turns.

A turn is written as

    ### role: text
    </turn>

with a line feed after the end mark.  Every turn is written, parsed and compared
with its source.  One that differs, or that holds ``### `` or ``</turn>``, is
escaped: each of these strings, with any backslashes before it, gets one
backslash more, and reading takes one away.  Other texts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

END = "\n</turn>\n"
_MARKS = r"(### |</turn>)"
_HEADER = r"^### ([^:]*): "
#: Characters that a role can't hold as they are, in the order in which they are replaced.
_ROLE_CODES = (("%", "%25"), (":", "%3A"), ("\n", "%0A"), ("<", "%3C"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"(\\*){_MARKS}", r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"\\(\\*){_MARKS}", "$1$2")


def _write(role: Column, text: Column) -> Column:
    for plain, code in _ROLE_CODES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return F.concat(F.lit("### "), role, F.lit(": "), text)


def _read_role(turn: Column) -> Column:
    role = F.regexp_extract(turn, _HEADER, 1)
    for plain, code in reversed(_ROLE_CODES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def _read_text(turn: Column) -> Column:
    return unescape(F.regexp_replace(turn, _HEADER, ""))


def _turns(formatted: Column) -> Column:
    """The written turns of a text, without their end marks."""
    pieces = F.split(formatted, END)
    return F.slice(pieces, 1, F.size(pieces) - 1)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """conv_id, formatted and loss_spans for each conversation of ``turns`` (conv_id, turn, role, text).

    ``loss_spans`` holds, for each turn of ``trained_role``, its place in the conversation (from 0) and the
    half-open range of its text within the written turn, in code points.  Null roles and texts count as
    empty.  Turns are ordered by ``turn``, null first, then role and text; repeated rows are repeated turns.
    Rows with a null conv_id form one conversation.  Other columns are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    written = plain.withColumn("written", _write(F.col("role"), F.col("text")))
    back = _turns(F.concat("written", F.lit(END)))
    survives = ~F.col("text").rlike(_MARKS) & (F.size(back) == 1) & (_read_text(back[0]) == F.col("text"))
    written = written.withColumn(
        "written", F.when(survives, F.col("written")).otherwise(_write(F.col("role"), escape(F.col("text")))))
    header = F.length(F.regexp_extract("written", _HEADER, 0))
    turn = F.struct("turn", "role", "text", "written", header.alias("start"), F.length("written").alias("end"))
    gathered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    spans = F.transform("turns", lambda t, k: F.struct(k.alias("turn"), t.start.alias("start"), t.end.alias("end"), t.role.alias("role")))
    return gathered.select(
        "conv_id",
        F.concat(F.array_join(F.transform("turns", lambda t: t.written), END), F.lit(END)).alias("formatted"),
        F.transform(F.filter(spans, lambda s: s.role == trained_role),
                    lambda s: F.struct(s.turn.alias("turn"), s.start.alias("start"), s.end.alias("end"))).alias("loss_spans"))


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (array of role and text) and ``loss_texts``, both read back from the formatted text."""
    pieces = _turns(F.col("formatted"))
    return (formatted.withColumn("pieces", pieces)
            .withColumn("turns", F.transform("pieces", lambda t: F.struct(_read_role(t).alias("role"), _read_text(t).alias("text"))))
            .withColumn("loss_texts", F.transform("loss_spans", lambda s: unescape(
                F.col("pieces")[s.turn].substr(s.start + 1, s.end - s.start))))
            .drop("pieces"))
