"""Declarative chat templates that define role formatting, loss masking and valid turn order."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

INVALID = "invalid"


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class TurnOrder:
    """A finite-state machine over roles. Undefined transitions lead to the absorbing ``INVALID`` state."""

    transitions: Mapping[str, Mapping[str, str]]
    start: str
    complete: frozenset[str]

    def after(self, state: str, role: str) -> str:
        return self.transitions.get(state, {}).get(role, INVALID)


@dataclass(frozen=True)
class RoleFormat:
    """The prefix and suffix around a turn's text, and whether the text and suffix count toward the training loss."""

    prefix: str
    suffix: str
    loss: bool = False
    suffix_loss: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A template for formatting and parsing conversation turns.

    ``roles`` maps each known role to its format. ``other`` is the fallback, with a ``{role}`` placeholder in its prefix.

    ``controls`` are the control strings that delimit turns. Occurrences in a text are escaped by inserting a
    backslash after their first character. Occurrences that already have backslashes there get one more, so
    escaping is reversible and leaves all other text unchanged.
    """

    controls: tuple[str, ...]
    roles: Mapping[str, RoleFormat]
    other: RoleFormat
    order: TurnOrder
    opening: str = ""

    def __post_init__(self) -> None:
        reserved_chars = {control[:1] for control in self.controls} | {"\\"}
        if any(
            len(control) < 2 or control[0] == "\\" or reserved_chars & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters, no backslash, and must not start inside each other"
            )
        formats = [*self.roles.values(), self.other]
        delimiters = [
            delimiter
            for role_format in formats
            for delimiter in (role_format.prefix, role_format.suffix)
        ]
        if not all(
            delimiter.startswith(self.controls)
            for delimiter in [*delimiters, self.other.prefix.partition("{role}")[2]]
        ):
            raise ValueError(
                "every prefix and suffix, and what follows {role}, must start with a control string"
            )

    def escape(self, text: str) -> str:
        return self._control_head.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped_head.sub(r"\1", text)

    def segments(self, role: str, text: str, first: bool) -> list[Segment]:
        """Return a turn's prefix, escaped text and suffix, prepending ``opening`` to a conversation's ``first`` turn."""
        role_format = self.roles.get(role, self.other)
        prefix = self.opening * first + role_format.prefix.replace(
            "{role}", self.escape(role)
        )
        return [
            Segment(prefix, False),
            Segment(self.escape(text), role_format.loss),
            Segment(role_format.suffix, role_format.suffix_loss),
        ]

    def parse(self, formatted_text: str) -> Iterator[tuple[str, str]]:
        """Parse one or more formatted turns into (role, original text) pairs."""
        offset = len(self.opening) if formatted_text.startswith(self.opening) else 0
        while offset < len(formatted_text):
            for role, pattern in self._turn_patterns:
                if match := pattern.match(formatted_text, offset):
                    yield (
                        self.unescape(match["role"]) if role is None else role
                    ), self.unescape(match["text"])
                    offset = match.end()
                    break
            else:
                raise ValueError(f"no turn starts at character {offset}")

    @cached_property
    def _control_head(self) -> re.Pattern:
        return re.compile(
            "|".join(
                rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in self.controls
            )
        )

    @cached_property
    def _escaped_head(self) -> re.Pattern:
        return re.compile(rf"({self._control_head.pattern})\\")

    @cached_property
    def _turn_patterns(self) -> list[tuple[str | None, re.Pattern]]:
        def compile_pattern(role_format: RoleFormat) -> re.Pattern:
            prefix = "(?P<role>.*?)".join(
                map(re.escape, role_format.prefix.split("{role}"))
            )
            return re.compile(
                f"{prefix}(?P<text>.*?){re.escape(role_format.suffix)}", re.DOTALL
            )

        return [
            (role, compile_pattern(role_format))
            for role, role_format in [*self.roles.items(), (None, self.other)]
        ]


# An optional system turn, then alternating user and assistant turns. Tool results may follow an assistant turn.
ALTERNATING = TurnOrder(
    transitions={
        "start": {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    start="start",
    complete=frozenset({"answered"}),
)

INSTRUCT = ChatTemplate(
    controls=(
        "<s>",
        "</s>",
        "[SYS]",
        "[/SYS]",
        "[INST]",
        "[/INST]",
        "[REPLY]",
        "[ROLE]",
        "[TURN]",
        "[/TURN]",
    ),
    roles={
        "system": RoleFormat("[SYS]", "[/SYS]"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("[REPLY]", "</s>", loss=True),
    },
    other=RoleFormat("[ROLE]{role}[TURN]", "[/TURN]"),
    order=ALTERNATING,
    opening="<s>",
)
