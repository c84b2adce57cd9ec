"""Format conversations as training text, with a flag for every segment that tells whether the model learns from it.

A template declares, for every role, the marks around its turns, whether its texts are learned, and which roles may follow. The roles are
the states of a finite-state machine that checks the order of turns. Texts may hold the marks themselves; these are escaped by
a backslash after their first character, so that the formatted text can be read back without loss.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.llm.text import whole_text

START = ""  # the state before the first turn


@dataclass(frozen=True)
class Role:
    """How turns of a role are written: the marks around them, the states they may follow, and whether they are learned."""

    before: str
    after: str
    follows: tuple[str, ...]
    learned: bool = False


@dataclass(frozen=True)
class Template:
    """Roles by name; turns of any other role are written between ``other``'s marks, with the role's name up to ``named``."""

    roles: dict[str, Role]
    other: Role = field(default=Role("[TURN]", "[/TURN]", ()))
    named: str = "[:]"

    def __post_init__(self):
        marks = self.marks()
        for a in marks:
            for b in marks:
                shared = (n for n in range(a == b, len(a)) if a[n:].startswith(b) or b.startswith(a[n:]))
                if len(a) < 2 or a[0] in "\\$" or a[1] == "\\" or any(shared):
                    raise ValueError(f"the marks {a} and {b} could be confused")

    def marks(self) -> list[str]:
        turns = [m for r in (*self.roles.values(), self.other) for m in (r.before, r.after)]
        return list(dict.fromkeys([*turns, self.named]))

    def _split_marks(self, slashes: str) -> str:
        """A pattern for any mark with backslashes after its first character, up to which it consumes the mark."""
        heads = "".join(re.escape(c) for c in dict.fromkeys(m[0] for m in self.marks()))
        return rf"([{heads}]){slashes}(?=(?:{'|'.join(re.escape(m[1:]) for m in self.marks())}))"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._split_marks(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._split_marks(r"\\(\\*)"), "$1$2")


# The marks of a widespread instruction format, with one pair of marks for each role.
INSTRUCTIONS = Template(
    {
        "system": Role("<<SYS>>", "<</SYS>>", (START,)),
        "user": Role("[INST]", "[/INST]", (START, "system", "assistant")),
        "assistant": Role("<s>", "</s>", ("user",), learned=True),
    }
)


def format_conversations(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row per conversation: ``conv_id``, ``wrong_turn`` and ``segments``, whose texts joined are the formatted conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every turn gives three segments (``text``,
    ``learned``): its opening mark, its escaped text and its closing mark. Only texts are ever learned. ``wrong_turn`` is the place, from 1, of the
    first turn whose role may not follow the one before it, null if all are in order; such conversations are formatted like the others.

    Turns come by ``turn``, null first; on ties by role, then text, so repeated rows stay and reruns agree. A null text is empty. Null
    and unlisted roles are written with their names, null as an empty one, and are never in order. A conversation becomes one row and so has to fit into a task.
    """
    named = lambda: F.coalesce("role", F.lit(""))
    pick = lambda of, other: F.coalesce(*[F.when(F.col("role") == n, F.lit(of(r))) for n, r in template.roles.items()], other)
    other = F.concat(F.lit(template.other.before), template.escape(named()), F.lit(template.named))
    written = turns.select(
        "conv_id",
        F.struct(
            "turn",
            named().alias("role"),
            template.escape(whole_text("text")).alias("text"),
            pick(lambda r: r.before, other).alias("before"),
            pick(lambda r: r.after, F.lit(template.other.after)).alias("after"),
            pick(lambda r: r.learned, F.lit(False)).alias("learned"),
        ).alias("t"),
    )
    grouped = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    allowed = F.array(*[F.array(F.lit(state), F.lit(name)) for name, r in template.roles.items() for state in r.follows])

    def step(state: Column, turn: Column) -> Column:
        at = state["at"] + 1
        wrong = F.when(~F.array_contains(allowed, F.array(state["role"], turn["role"])), at)
        return F.struct(turn["role"].alias("role"), at.alias("at"), F.coalesce(state["wrong"], wrong).alias("wrong"))

    start = F.struct(F.lit(START).alias("role"), F.lit(0).alias("at"), F.lit(None).cast("int").alias("wrong"))
    segment = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    three = lambda t: F.array(segment(t["before"], F.lit(False)), segment(t["text"], t["learned"]), segment(t["after"], F.lit(False)))
    return grouped.select(
        "conv_id",
        F.aggregate("turns", start, step, lambda s: s["wrong"]).alias("wrong_turn"),
        F.flatten(F.transform("turns", three)).alias("segments"),
    )


def formatted_text(segments: Column | str) -> Column:
    """The formatted conversation: its segments' texts, joined."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(formatted: Column | str, template: Template = INSTRUCTIONS) -> Column:
    """The turns (``role``, ``text``) that a formatted conversation holds, found by its marks alone."""
    text = F.col(formatted) if isinstance(formatted, str) else formatted
    known = {r.before: name for name, r in template.roles.items()}
    opening = "|".join([*map(re.escape, known), rf"{re.escape(template.other.before)}.*?{re.escape(template.named)}"])
    closing = "|".join(re.escape(r.after) for r in (*template.roles.values(), template.other))
    pattern = F.lit(f"(?s)({opening})(.*?)(?:{closing})")
    opened, inner = F.regexp_extract_all(text, pattern, F.lit(1)), F.regexp_extract_all(text, pattern, F.lit(2))
    name = lambda o: template.unescape(F.substr(o, F.lit(len(template.other.before) + 1), F.length(o) - len(template.other.before) - len(template.named)))
    role = lambda o: F.coalesce(*[F.when(o == before, F.lit(role)) for before, role in known.items()], name(o))
    return F.zip_with(opened, inner, lambda o, t: F.struct(role(o).alias("role"), template.unescape(t).alias("text")))


def learned_text(segments: Column | str, template: Template = INSTRUCTIONS) -> Column:
    """What the model learns to write: the learned segments' texts as they were before escaping, joined."""
    learned = F.filter(segments, lambda s: s["learned"])
    return F.array_join(F.transform(learned, lambda s: template.unescape(s["text"])), "")
