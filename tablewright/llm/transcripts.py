"""Extract per-line features for identifying the speakers in a plain-text transcript."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

ROLES = ("system", "user", "assistant", "tool")

# Common speaker labels for each role.
ROLE_ALIASES = {
    "system": "system instructions context système sistema",
    "user": "user human customer me question q prompt benutzer nutzer utilisateur usuario",
    "assistant": "assistant ai bot agent model answer a response assistent asistente",
    "tool": "tool function observation",
}

# The values that each feature of a line can take.
FEATURES = {
    "cue": (
        *ROLES,
        "first speaker",
        "second speaker",
        "stray marker",
        "paragraph",
        "code",
        "text",
    ),
    "spacing": ("usual", "set off", "cramped"),
    "ending": ("question", "nothing", "other"),
    "length": ("short", "medium", "long"),
}

_ROLE_BY_ALIAS = {
    name: role for role, names in ROLE_ALIASES.items() for name in names.split()
}
_MARKER = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?"
    r"(?P<before>#{1,4} |\*\*|\[|<\|?|)(?P<name>[^\W\d_]{1,20}(?: \w{1,20})?)"
    r"(?P<after>:\*\*|\*\*:|\]:?|\|?>|:(?=\s|$)) ?"
)
_FENCE = "```"


@dataclass(frozen=True)
class Line:
    """A non-blank transcript line.

    Attributes:
        number: The zero-based line number, counting blank lines.
        marker_length: The number of leading characters to strip if the line starts a turn.
        features: The index of the line's value in each entry of ``FEATURES``.
    """

    number: int
    marker_length: int
    features: tuple[int, ...]


def describe(lines: list[str]) -> list[Line]:
    """Extract features for each non-blank line, relative to the transcript's own formatting.

    A speaker marker is valid if it uses the transcript's dominant style and names a role, or one of
    two people in a transcript that names no speaking role. If no marker is valid, paragraph breaks
    are used as the cue.
    """
    non_blank = [number for number, line in enumerate(lines) if line.strip()]
    paragraph_starts = {
        number for number in non_blank if not number or not lines[number - 1].strip()
    }
    code_lines = _find_fenced_lines(lines)
    markers = {
        i: match
        for i in non_blank
        if i not in code_lines and (match := _MARKER.match(lines[i]))
    }
    speakers = _assign_speaker_cues(markers)
    has_spaced_turns = 2 * len(paragraph_starts & speakers.keys() - {0}) > len(
        speakers.keys() - {0}
    )

    def get_cue(number: int) -> str:
        if number in code_lines:
            return "code"
        if not speakers and number in paragraph_starts:
            return "paragraph"
        return speakers.get(number, "stray marker" if number in markers else "text")

    parsed_lines = []
    for number in non_blank:
        marker_length = markers[number].end() if speakers and number in markers else 0
        content = lines[number][marker_length:].rstrip()
        values = (
            get_cue(number),
            (
                "usual"
                if not has_spaced_turns
                else "set off" if number in paragraph_starts else "cramped"
            ),
            {"?": "question", "": "nothing"}.get(content[-1:], "other"),
            (
                "short"
                if len(content) < 40
                else "medium" if len(content) < 200 else "long"
            ),
        )
        features = tuple(map(tuple.index, FEATURES.values(), values))
        parsed_lines.append(Line(number, marker_length, features))
    return parsed_lines


def _find_fenced_lines(lines: list[str]) -> set[int]:
    """Return the line numbers after each opening code fence, up to and including the closing one.

    An unclosed fence is ignored.
    """
    fences = [number for number, line in enumerate(lines) if line.count(_FENCE) % 2]
    return {
        i + 1
        for start, end in zip(fences[::2], fences[1::2])
        for i in range(start, end)
    }


def _assign_speaker_cues(markers: dict[int, re.Match]) -> dict[int, str]:
    """Map the line number of each valid speaker marker to its cue."""
    style_scores: Counter[tuple[str, str]] = Counter()
    for match in markers.values():
        style_scores[match.group("before", "after")] += (
            4 if match["name"].lower() in _ROLE_BY_ALIAS else 1
        )
    dominant_style = max(style_scores, key=style_scores.get, default=None)
    names = {
        number: match["name"].lower()
        for number, match in markers.items()
        if match.group("before", "after") == dominant_style
    }

    cues = {
        name: _ROLE_BY_ALIAS[name] for name in names.values() if name in _ROLE_BY_ALIAS
    }
    unknown_names = Counter(name for name in names.values() if name not in cues)
    if len(unknown_names) > 1 and not {"user", "assistant"} & set(cues.values()):
        top_two = dict(unknown_names.most_common(2))
        cues |= zip(
            (name for name in unknown_names if name in top_two),
            ("first speaker", "second speaker"),
        )
    elif (
        unknown_names
        and len(missing_roles := {"user", "assistant"} - set(cues.values())) == 1
    ):
        cue = "first speaker" if "user" in missing_roles else "second speaker"
        cues[max(unknown_names, key=unknown_names.get)] = cue
    return {number: cues[name] for number, name in names.items() if name in cues}
