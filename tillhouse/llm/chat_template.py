"""Chat template definitions: the markers that delimit each role and the allowed role transitions."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from typing import NamedTuple

ESCAPE = "\\"


class Role(NamedTuple):
    """A role's opening and closing markers, and whether its text and closing marker are included in the loss."""

    opens: str
    closes: str
    loss: bool = False
    loss_on_close: bool = False


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine whose state is the previous turn's role, or None at the start.

    `transitions` maps each state to the roles allowed next, and `final` lists the states in which a
    conversation may end. A role missing from `roles` is rendered with the three `unknown` markers
    delimiting its name and text.
    """

    begins: str
    roles: Mapping[str, Role]
    unknown: tuple[str, str, str]
    transitions: Mapping[str | None, Collection[str]]
    final: Collection[str]

    def __post_init__(self):
        """Validate that markers parse unambiguously next to arbitrary text and to each other."""
        if (
            len(
                {
                    self.begins,
                    *self.unknown[:2],
                    *(role.opens for role in self.roles.values()),
                }
            )
            < len(self.roles) + 3
        ):
            raise ValueError("Each role needs an opening marker of its own")
        for marker in self.markers:
            if len(marker) < 2 or ESCAPE in marker:
                raise ValueError(f"The marker {marker!r} cannot be escaped")
        for marker, other in product(self.markers, repeat=2):
            is_substring = marker != other and other in marker
            if is_substring or any(
                other.startswith(marker[offset:]) for offset in range(1, len(marker))
            ):
                raise ValueError(f"The markers {marker!r} and {other!r} overlap")

    @cached_property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for role in self.roles.values()
            for marker in (role.opens, role.closes)
        ]
        return sorted({self.begins, *self.unknown, *role_markers})

    @cached_property
    def _any_marker(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.markers))})")

    def escape(self, text: str) -> str:
        """Double existing backslashes, then escape each marker with a backslash after its first character."""
        escaped = text.replace(ESCAPE, ESCAPE * 2)
        return self._any_marker.sub(
            lambda match: match[0][0] + ESCAPE + match[0][1:], escaped
        )

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def allows(self, state: str | None, role: str) -> bool:
        return role in self.transitions.get(state, ())

    def emit(self, state: str | None, role: str, text: str) -> list[Segment]:
        """Render one turn as segments. The next state is `role`."""
        name_marker, text_marker, closing_marker = self.unknown
        role_spec = self.roles.get(role) or Role(
            name_marker + self.escape(role) + text_marker, closing_marker
        )
        return [
            Segment((self.begins if state is None else "") + role_spec.opens, False),
            Segment(self.escape(text), role_spec.loss),
            Segment(role_spec.closes, role_spec.loss_on_close),
        ]

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into one (role, text) pair per turn."""
        role_by_marker = {
            role_spec.opens: role for role, role_spec in self.roles.items()
        }
        parts = self._any_marker.split(formatted)
        unknown_role = ""
        for marker, text in zip(parts[1::2], map(self.unescape, parts[2::2])):
            if marker == self.unknown[0]:
                unknown_role = text
            elif marker == self.unknown[1] or marker in role_by_marker:
                yield role_by_marker.get(marker, unknown_role), text


INSTRUCT_TEMPLATE = ChatTemplate(
    begins="<s>",
    roles={
        "system": Role("[SYSTEM]", "[/SYSTEM]"),
        "user": Role("[INST]", "[/INST]"),
        "assistant": Role("[ANSWER]", "</s>", loss=True),
        "tool": Role("[TOOL]", "[/TOOL]"),
    },
    unknown=("[ROLE]", "[TEXT]", "[/TEXT]"),
    transitions={
        None: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final=("assistant",),
)
