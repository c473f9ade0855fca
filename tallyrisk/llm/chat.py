"""Render conversations as training text with a loss mask, and validate their turn order.

A template defines the markers, the roles included in the loss, and a finite-state machine over roles. All of it
compiles to column expressions.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrisk.llm.expressions import let, escape_regex, text_or_empty
from tallyrisk.llm.frames import with_lookup
from tallyrisk.operators.running import Running
from tallyrisk.operators.skew import join_lookup
from tallyrisk.runtime import checkpoint

START = "start"

_DEFAULT_TRANSITIONS = {
    START: {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked", "tool": "asked"},
}
_LAST_PART = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text, ``turn_end`` and ``separator``.

    ``transitions`` maps each state, beginning with ``START``, to its allowed roles and their next states. Text
    from ``loss_roles`` is included in the loss, as are its end markers if ``loss_on_turn_end`` is set.

    To prevent turn injection, ``escape`` is inserted after the first character of each marker or ``reserved``
    string in the text, so ``</turn>`` becomes ``<\\/turn>``. An existing escape after such a character is doubled.
    Roles are URL-encoded. Raises ``ValueError`` if the template's output could not be parsed back into turns.
    """

    turn_start: str = "<turn>"
    role_end: str = "\n"
    turn_end: str = "</turn>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    escape: str = "\\"
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: _DEFAULT_TRANSITIONS
    )
    final_states: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        end, controls = self.turn_end, self._controls
        requirements = {
            "markers of two or more characters": all(
                len(control) > 1 for control in controls
            ),
            "one escape character that no marker holds": len(self.escape) == 1
            and self.escape not in "".join(controls),
            "a turn_end that cannot overlap itself": not any(
                end.endswith(end[:size]) for size in range(1, len(end))
            ),
            "a role_end that no encoded role holds": re.match(
                r"[^\w.*+%-]", self.role_end, re.ASCII
            ),
            f"transitions from {START!r}": self.transitions.get(START),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"A chat template needs {' and '.join(unmet)}.")

    def escaped(self, text: Column) -> Column:
        """Escape every control string in ``text``."""
        patterns = (
            f"{escape_regex(c[0])}(?={escape_regex(c[1:])}|{escape_regex(self.escape)})"
            for c in self._controls
        )
        return F.regexp_replace(text, "|".join(patterns), f"$0\\{self.escape}")

    def unescaped(self, text: Column) -> Column:
        """Unescape ``text``. Inverse of ``escaped``."""
        first_chars = escape_regex("".join(control[0] for control in self._controls))
        return F.regexp_replace(
            text, f"([{first_chars}]){escape_regex(self.escape)}", "$1"
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of ``text`` and ``loss`` structs."""
        is_loss_role = role.isin(list(self.loss_roles))
        turn_segments = [
            (
                F.concat(
                    F.lit(self.turn_start), F.url_encode(role), F.lit(self.role_end)
                ),
                F.lit(False),
            ),
            (self.escaped(text), is_loss_role),
            (F.lit(self.turn_end), is_loss_role & F.lit(self.loss_on_turn_end)),
            (F.lit(self.separator), F.lit(False)),
        ]
        return F.array(
            *(
                F.struct(content.alias("text"), loss.alias("loss"))
                for content, loss in turn_segments
            )
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text into an array of ``role`` and ``text`` structs, one per turn."""

        def parse_turn(raw_turn: Column) -> Column:
            turn_body = F.substr(raw_turn, F.lit(len(self.turn_start) + 1))
            return let(
                F.split(turn_body, escape_regex(self.role_end), 2),
                lambda fields: F.struct(
                    F.url_decode(fields[0]).alias("role"),
                    self.unescaped(fields[1]).alias("text"),
                ),
            )

        return F.transform(
            F.array_remove(
                F.split(formatted, escape_regex(self.turn_end + self.separator)), ""
            ),
            parse_turn,
        )

    def learned_text(self, segments: Column) -> Column:
        """Concatenate the unescaped text of all segments included in the loss, without a separator."""
        loss_segments = F.filter(segments, lambda segment: segment["loss"])
        return F.concat_ws(
            "",
            F.transform(loss_segments, lambda segment: self.unescaped(segment["text"])),
        )

    def run(self, roles: Column, initial_state: Column) -> Column:
        """Run the state machine over ``roles``.

        Returns the last ``state`` (null after an invalid transition) and the number of turns ``accepted``.
        """
        transition_map = _map_literal(
            {
                source: _map_literal(targets)
                for source, targets in self.transitions.items()
            }
        )

        def apply_transition(acc: Column, role: Column) -> Column:
            next_state = transition_map[acc["state"]][role]
            return _state_struct(
                next_state, acc["accepted"] + next_state.isNotNull().cast("long")
            )

        return F.aggregate(
            roles, _state_struct(initial_state, F.lit(0)), apply_transition
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.reserved)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Apply a chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Returns ``conv_id``, ``part``, ``n_parts``, ``segments`` and ``text`` (the concatenated segments). A part covers
    ``turns_per_part`` turn numbers, so a typical conversation is one row and a very large one is never collected
    in a single task. Concatenate the parts in ``part`` order to rebuild the conversation.

    Each part carries the validation result for the whole conversation: ``valid`` if the state machine accepts
    every turn, otherwise the zero-based index ``first_bad_turn``, and ``complete`` if it ends in a final state.
    Invalid conversations are still formatted.

    A null role or text is treated as empty. Null turn numbers sort last, and ties are broken by role, then text.
    Duplicate rows are separate turns. Rows with a null ``conv_id`` form a single conversation.
    """
    turn_number = F.col("turn").cast("long")
    part = F.coalesce(F.floor(turn_number / turns_per_part), F.lit(_LAST_PART))
    message_columns = (text_or_empty(name).alias(name) for name in ("role", "text"))
    rows = turns.select(
        "conv_id", part.alias("part"), turn_number.alias("turn"), *message_columns
    )
    rows = _renumber_oversized_parts(rows, turns_per_part)
    parts = with_lookup(
        _group_turns_by_part(rows, "role", "text"),
        "whole",
        _key(),
        _run_state_machine_across_parts(rows, template),
    )
    turn_segments = F.transform(
        "turns", lambda turn: template.segments(turn["role"], turn["text"])
    )
    formatted = parts.select(
        "conv_id",
        "part",
        F.coalesce("whole.n_parts", F.lit(1)).alias("n_parts"),
        F.flatten(turn_segments).alias("segments"),
        F.coalesce("whole.run", template.run(F.col("turns.role"), F.lit(START))).alias(
            "run"
        ),
    )
    state = F.col("run.state")
    output_columns = {
        "text": F.concat_ws("", "segments.text"),
        "valid": state.isNotNull(),
        "first_bad_turn": F.when(state.isNull(), F.col("run.accepted")),
        "complete": state.isin(list(template.final_states)).eqNullSafe(True),
    }
    return formatted.withColumns(output_columns).drop("run")


def _renumber_oversized_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Renumber the turns of conversations where null or duplicate turn numbers would produce an oversized part."""
    sizes = rows.groupBy("conv_id", "part").count()
    skewed_keys = checkpoint(
        sizes.filter(F.col("count") > 2 * turns_per_part)
        .select(_key().alias("key"))
        .distinct()
    )
    if skewed_keys.isEmpty():
        return rows
    keyed = rows.withColumn("key", _key())
    skewed, non_skewed = (
        join_lookup(keyed, skewed_keys, "key", how)
        for how in ("left_semi", "left_anti")
    )
    ranking_input = skewed.withColumns(
        {"one": F.lit(1), "origin": F.spark_partition_id()}
    )
    ranked = Running(sums={"place": "one"}).over_ranges(
        ranking_input, ["key"], ["part", "turn", "role", "text", "origin"]
    )
    renumbered = ranked.withColumns(
        {"turn": F.col("place"), "part": F.floor(F.col("place") / turns_per_part)}
    )
    return non_skewed.select(rows.columns).union(renumbered.select(rows.columns))


def _group_turns_by_part(rows: DataFrame, *fields: str) -> DataFrame:
    return rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("turn", *fields))).alias("turns")
    )


def _run_state_machine_across_parts(
    rows: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Validate multi-part conversations by running each part from every state and composing the results in order."""
    states = F.lit(list(template.transitions))
    runs_by_state = F.transform(
        states, lambda state: template.run(F.col("turns.role"), state)
    )
    summaries = F.sort_array(
        F.collect_list(F.struct("part", runs_by_state.alias("runs")))
    )
    conversations = (
        _group_turns_by_part(rows, "role")
        .groupBy("conv_id")
        .agg(summaries.alias("parts"))
        .filter(F.size("parts") > 1)
    )

    def merge_part(acc: Column, part: Column) -> Column:
        run = F.map_from_arrays(states, part["runs"])[acc["state"]]
        return _state_struct(
            run["state"], acc["accepted"] + F.zeroifnull(run["accepted"])
        )

    full_run = F.aggregate("parts", _state_struct(F.lit(START), F.lit(0)), merge_part)
    return conversations.select(
        _key(), F.struct(F.size("parts").alias("n_parts"), full_run.alias("run"))
    )


def _state_struct(state: Column, n_accepted: Column) -> Column:
    # F.aggregate infers the accumulator type from its initial value. The cast makes state nullable for later steps.
    return F.struct(state, n_accepted).cast("struct<state: string, accepted: long>")


def _map_literal(entries: Mapping) -> Column:
    return F.create_map(*map(F.lit, chain.from_iterable(entries.items())))


def _key() -> Column:
    """Return a null-safe join key for ``conv_id``."""
    return F.to_json(F.array("conv_id"))
