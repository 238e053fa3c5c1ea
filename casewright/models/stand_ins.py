"""Stub generators for dry runs. They have the same call interface as a real model but do not require one."""

import json
import re
from dataclasses import dataclass

from casewright.functions.narration import (
    HEADING_BREAK_PATTERN,
    NO_ENTRIES_TEXT,
    NO_EVIDENCE_TEXT,
)
from casewright.operators.generation import Generator


def _format_value(value: object) -> str:
    if isinstance(value, tuple):
        return (
            ", ".join(f"“{name}” ({_format_value(member)})" for name, member in value)
            or NO_ENTRIES_TEXT
        )
    return f"{value:,}" if isinstance(value, int) else str(value)


def list_evidence(system_message: str, user_message: str) -> str:
    """Return a plain-text listing of the evidence packet, parsed from the JSON on the last line of a section's prompt."""
    packet = json.loads(user_message.rpartition("\n")[2], object_pairs_hook=tuple)
    return (
        re.sub(
            HEADING_BREAK_PATTERN, " ", f"The evidence shows {_format_value(packet)}."
        )
        if packet
        else NO_EVIDENCE_TEXT
    )


@dataclass(frozen=True)
class TimeoutGenerator:
    """Wraps a generator to simulate a timeout on every prompt that contains ``topic``."""

    generator: Generator
    topic: str

    def __call__(self, system_message: str, user_message: str) -> str:
        if self.topic in user_message:
            raise TimeoutError("no answer in time")
        return self.generator(system_message, user_message)
