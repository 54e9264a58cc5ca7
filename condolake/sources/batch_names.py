"""Range-encoded sets of batch names that stay compact for long-running streams.

Streams name their batches ``<stream>-<batch_id>``, starting at zero. Consecutive IDs are
stored as one range, so a stream's entire history takes a single entry.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

_BATCH_NAME_PATTERN = re.compile(r"(.+)-([0-9]{10})")

# An inclusive range of consecutive batches: (stream, first batch ID, last batch ID).
Run = tuple[str, int, int]


def format_batch_name(stream: str, batch_id: int) -> str:
    return f"{stream}-{batch_id:010d}"


@dataclass(frozen=True)
class BatchNames:
    """Batch names stored as sorted, merged ranges (``runs``) and unnumbered names (``others``)."""

    runs: tuple[Run, ...] = ()
    others: frozenset[str] = frozenset()

    @classmethod
    def from_json(cls, text: str) -> BatchNames:
        items = json.loads(text)
        runs = tuple(tuple(item) for item in items if isinstance(item, list))
        return cls(runs).adding(item for item in items if isinstance(item, str))

    def to_json(self) -> str:
        return json.dumps([*self.runs, *sorted(self.others)])

    def adding(self, names: Iterable[str]) -> BatchNames:
        matches = {name: _BATCH_NAME_PATTERN.fullmatch(name) for name in names}
        runs = tuple((m[1], int(m[2]), int(m[2])) for m in matches.values() if m)
        return self | BatchNames(
            runs, frozenset(name for name in matches if not matches[name])
        )

    def next_number(self, stream: str) -> int:
        return max(
            (last + 1 for name, _, last in self.runs if name == stream), default=0
        )

    def first_gap(self) -> str | None:
        """Return a missing batch name from the first gap in a stream's IDs, or ``None``."""
        return next(
            (
                format_batch_name(stream, first - 1)
                for stream, first, _ in self.runs
                if first
            ),
            None,
        )

    def __contains__(self, name: str) -> bool:
        match = _BATCH_NAME_PATTERN.fullmatch(name)
        if not match:
            return name in self.others
        return any(
            run[0] == match[1] and run[1] <= int(match[2]) <= run[2]
            for run in self.runs
        )

    def __or__(self, other: BatchNames) -> BatchNames:
        runs: list[Run] = []
        for stream, first, last in sorted([*self.runs, *other.runs]):
            if runs and runs[-1][0] == stream and first <= runs[-1][2] + 1:
                runs[-1] = (stream, runs[-1][1], max(last, runs[-1][2]))
            else:
                runs.append((stream, first, last))
        return BatchNames(tuple(runs), self.others | other.others)

    def __le__(self, other: BatchNames) -> bool:
        return self | other == other
