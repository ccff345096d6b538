"""Format conversations for chat training with a declarative template, and read them back.

A finite-state machine over roles checks the order of turns.  The output is a list of text
segments, each with a flag that says whether the training loss covers it; joined, they are the
formatted conversation.  Control strings inside turns are escaped by a backslash after their
first character, which adds one to any that stand there already, so reading back is exact.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """The marks of a turn, the roles whose texts are learned, and the allowed turn order."""

    before_role: str = "<s>[ROLE]"
    after_role: str = "[/ROLE]"
    end: str = "</s>\n"
    learned: tuple[str, ...] = ("assistant",)
    # Each state lists the roles that may speak next; a role is the state after its turn.
    order: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    last: tuple[str, ...] = ("assistant",)
    # What a model's tokenizer may take for control strings.
    control: tuple[str, ...] = ("<s>", "</s>", "[ROLE]", "[/ROLE]", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")


def _control_start(template: ChatTemplate, inserted: str) -> str:
    """A pattern for the first character of a control string and the backslashes after it."""
    rest = "|".join(re.escape(c[1:]) for c in template.control)
    return r"([<\[])" + inserted + r"(\\*)(?=(?:" + rest + "))"


def escaped(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, _control_start(template, ""), r"$1$2\\")


def unescaped(text: Column, template: ChatTemplate) -> Column:
    return F.regexp_replace(text, _control_start(template, r"\\"), "$1$2")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """conv_id, segments (text, loss), n_turns, problem_turn and formatted for each conversation.

    ``turns`` has conv_id, turn, role and text.  Null texts and roles count as empty.  Rows of
    equal turn go by role, then text, and repeated rows are turns of their own.  problem_turn
    is the place, from 0, of the first turn that breaks the order; a last turn that may not end
    a conversation gives the number of turns; null means that the order holds.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = F.array_sort(F.collect_list(F.struct("turn", role.alias("role"), text.alias("text"))))
    states = F.create_map(*[x for state, roles in template.order.items()
                            for x in (F.lit(state), F.array(*map(F.lit, roles)))])

    def step(state: Column, turn: Column) -> Column:
        allowed = F.coalesce(F.array_contains(states[state["role"]], turn["role"]), F.lit(False))
        problem = F.when(state["problem"].isNull() & ~allowed, state["n"]).otherwise(state["problem"])
        return F.struct((state["n"] + 1).alias("n"), turn["role"].alias("role"), problem.alias("problem"))

    start = F.struct(F.lit(0).alias("n"), F.lit("start").alias("role"), F.lit(None).cast("int").alias("problem"))
    ended = F.when(~F.col("state.role").isin(*template.last), F.col("state.n"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.before_role), escaped(turn["role"], template), F.lit(template.after_role))
        parts = ((head, F.lit(False)), (escaped(turn["text"], template), turn["role"].isin(*template.learned)),
                 (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    return (turns.groupBy("conv_id").agg(rows.alias("turns"))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.aggregate("turns", start, step).alias("state"),
                    F.flatten(F.transform("turns", segments)).alias("segments"))
            .select("conv_id", "n_turns", F.coalesce("state.problem", ended).alias("problem_turn"), "segments",
                    F.array_join("segments.text", "").alias("formatted")))


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.split(formatted, re.escape(template.end) + "(?=" + re.escape(template.before_role) + "|$)")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, template.after_role, 1)
        text = F.substr(part, F.length(role) + len(template.after_role) + 1)
        role = F.substr(role, F.lit(len(template.before_role) + 1))
        return F.struct(unescaped(role, template).alias("role"), unescaped(text, template).alias("text"))

    return F.transform(F.filter(parts, lambda part: part != ""), turn)


def conversation_digests(conversations: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Digests of what the formatted conversations say, for comparison with their source."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescaped(s["text"], template))
    return (conversations.withColumn("turns", read_back(F.col("formatted"), template))
            .withColumn("loss_text", F.array_join(learned, ""))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.length("loss_text").cast("long").alias("loss_chars"),
                    F.sha2("loss_text", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "problem_turn"))
