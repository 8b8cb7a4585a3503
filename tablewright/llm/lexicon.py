"""Fuzzy matching of words against a lexicon.

The lexicon is stored as a trie and intersected with a Levenshtein automaton. Each state is the set
of trie nodes reachable from the input so far, with the minimum edit count for each. States and
transitions are built lazily and cached, so after warm-up a word costs one lookup per character
regardless of lexicon size, and most words are rejected after a few characters.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass, field

SUFFIX_WILDCARD = "*"
MAX_STATES = 100_000

# Minimum term lengths at which one and two edits are allowed, respectively.
EDIT_LENGTH_THRESHOLDS = (5, 9)

# Map leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_LETTERS = re.compile(r"[^\W\d_]+")
_OBFUSCATED_WORD = re.compile(r"[@$]?[^\W_]+(?:[@$!*][^\W_]+)*")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_INVISIBLE_CHARS = re.compile(r"[­​-‍⁠﻿]")


def extract_words(token: str) -> list[str]:
    """Extract the runs of letters from a lowercase token."""
    if not token.isascii():
        token = _INVISIBLE_CHARS.sub("", unicodedata.normalize("NFKC", token))
    return [token] if token.isalpha() else _LETTERS.findall(token)


def get_word_variants(token: str) -> list[str]:
    """Return a token's words, plus variants with leetspeak decoded or repeated letters collapsed."""
    words = extract_words(token)
    if words and not token.rstrip(".,").isalpha():
        words += [
            part.translate(_LEETSPEAK_TABLE) for part in _OBFUSCATED_WORD.findall(token)
        ]
    if _REPEATED_CHARS.search(token):
        words += [_REPEATED_CHARS.sub(r"\1", word) for word in words]
    return words


@dataclass(eq=False)
class _TrieNode:
    """Trie node representing a prefix of one or more terms.

    Attributes:
        reach: Maximum edit distance allowed by any term with this prefix.
        tolerance: Maximum edit distance for the term ending here; negative for non-terminal nodes.
    """

    children: dict[str, _TrieNode] = field(default_factory=dict)
    reach: int = 0
    tolerance: int = -1
    takes_any_ending: bool = False


@dataclass(eq=False)
class _AutomatonState:
    edits: dict[_TrieNode, int]
    distance: int | None
    following: dict[str, _AutomatonState] = field(default_factory=dict)


class LexiconMatcher:
    """Computes the edit distance from a word to the nearest term in a lexicon.

    A term ending in ``*`` is a stem: it matches any word with that exact prefix.
    """

    def __init__(self, terms: Iterable[str]):
        self._root = _TrieNode()
        for term in terms:
            self._add(term)
        self._forget_states()

    def distance(self, word: str) -> int | None:
        """Return the minimum Levenshtein distance to a term within its edit limit, or ``None``."""
        if len(self._states) > MAX_STATES:
            self._forget_states()
        state = self._start
        for char in word:
            state = state.following.get(char) or self._advance(state, char)
            if not state.edits:
                return None
        return state.distance

    def _add(self, term: str) -> None:
        chars = term.removesuffix(SUFFIX_WILDCARD)
        is_stem = chars != term
        max_edits = (
            0
            if is_stem
            else sum(len(chars) >= length for length in EDIT_LENGTH_THRESHOLDS)
        )
        path = [self._root]
        for char in chars:
            path.append(path[-1].children.setdefault(char, _TrieNode()))
        for node in path:
            node.reach = max(node.reach, max_edits)
        path[-1].tolerance = max(path[-1].tolerance, max_edits)
        path[-1].takes_any_ending |= is_stem

    def _forget_states(self) -> None:
        self._states: dict[frozenset, _AutomatonState] = {}
        self._start = self._state_of([(self._root, 0)])

    def _advance(self, state: _AutomatonState, char: str) -> _AutomatonState:
        frontier = []
        for node, edits in state.edits.items():
            frontier.append((node, edits + 1))
            frontier += [
                (child, edits + (label != char))
                for label, child in node.children.items()
            ]
            if node.takes_any_ending and edits == 0:
                frontier.append((_WILDCARD_NODE, 0))
        state.following[char] = self._state_of(frontier)
        return state.following[char]

    def _state_of(self, frontier: list[tuple[_TrieNode, int]]) -> _AutomatonState:
        """Return the state for the epsilon closure of ``frontier`` (deleting term characters)."""
        min_edits: dict[_TrieNode, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, node.reach + 1):
                min_edits[node] = edits
                frontier += [(child, edits + 1) for child in node.children.values()]
        match_distances = [
            edits for node, edits in min_edits.items() if edits <= node.tolerance
        ]
        state = _AutomatonState(min_edits, min(match_distances, default=None))
        return self._states.setdefault(frozenset(min_edits.items()), state)


_WILDCARD_NODE = _TrieNode(tolerance=0, takes_any_ending=True)
