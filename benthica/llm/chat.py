"""Chat formatting: one training text per conversation, with a loss mask that can be read back.

A conversation becomes a row of marked runs. A run holds the adjacent turns of
one role, each text behind its own mark, so merging loses no turn boundary:

    <|turn|>user<|text|>Hello<|text|>Anyone there?<|end|>
    <|turn|>assistant<|text|>Yes.<|end|>

Marks start with ``<|``. Inside roles and texts a backslash is doubled and
``<|`` becomes ``<\\|``, so no text can forge a mark and every text returns unchanged.

Rows are ordered by turn, then role, then text; null turns come first. Null
roles and texts count as empty. An empty table gives no rows. Everything is a
Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"


def escape(text: Column) -> Column:
    """``text`` with its backslashes doubled and its mark openings broken."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _merge(runs: Column, turn: Column) -> Column:
    """The runs so far with one more turn, which joins the last run if the role is the same."""
    last = F.element_at(runs, -1)
    alone = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    same = (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["role"] == turn["role"])
    return F.when(same, F.concat(F.slice(runs, F.lit(1), F.size(runs) - 1), F.array(longer))) \
        .otherwise(F.concat(runs, F.array(alone)))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``loss_spans`` lists the half-open character ranges of ``formatted`` that
    the loss covers: the texts of ``trained_role``, without marks.
    """
    turn = F.struct(F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    runs = sorted_turns.select("conv_id", F.aggregate(
        "turns", F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), _merge).alias("runs"))

    def pieces(run: Column) -> Column:
        return F.transform(run["texts"], lambda text, i: F.struct(
            F.when(i == 0, F.concat(F.lit(TURN), escape(run["role"]), F.lit(TEXT))).otherwise(TEXT).alias("lead"),
            escape(text).alias("body"),
            F.when(i == F.size(run["texts"]) - 1, END).otherwise("").alias("tail"),
            (run["role"] == trained_role).alias("trained")))

    def advance(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["lead"])
        end = start + F.length(piece["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + F.length(piece["tail"])).alias("at"),
                        F.when(piece["trained"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    start = F.expr("struct(0 as at, cast(array() as array<struct<start:int,end:int>>) as spans)")
    return runs.select("conv_id", F.flatten(F.transform("runs", pieces)).alias("pieces")).select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p["lead"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("pieces", start, advance)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) structs of a formatted conversation, in order."""
    runs = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda run: run != "")

    def turns(run: Column) -> Column:
        parts = F.split(run, r"<\|text\|>")
        role = unescape(F.substring(parts[0], len(TURN) + 1, 2**31 - 1))
        return F.transform(F.slice(parts, F.lit(2), F.size(parts)), lambda text: F.struct(
            role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns))


def read_trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        formatted.substr(s["start"] + 1, s["end"] - s["start"]))), "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a reader of the formatted texts finds: turns, trained text and their digests."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                            read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
