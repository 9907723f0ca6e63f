"""Detect candidate secrets and extract the features a classifier uses to filter out false positives."""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Private key lines may be indented, joined by spaces, or separated by escaped newlines as in a JSON string.
_KEY_BREAK = r"(?:\s|\\[rn])+"
_KEY_BEGIN_MARKER = rf"-----BEGIN [A-Z ]{{0,24}}PRIVATE KEY(?: BLOCK)?-----{_KEY_BREAK}"
_KEY_HEADERS = r"(?:[A-Za-z-]+: [^\n\\]{0,200}(?:\n|(?:\\r)?\\n)(?:\s|\\[rn])*){0,4}"

# The patterns are permissive and valid in both Python and RE2. The matching capture group is the candidate.
PATTERNS = {
    # Match up to the END marker or, if the key is truncated, through its last consecutive line.
    "private_key": (
        rf"{_KEY_BEGIN_MARKER}{_KEY_HEADERS}(?:([\w+/=]{{16,}}(?:{_KEY_BREAK}[\w+/=]+)*){_KEY_BREAK}-----END"
        r"|([\w+/=]{16,}(?:(?:\r?\n[ \t]*|(?:\\r)?\\n)[\w+/=]+)*))"
    ),
    "vendor_token": (
        r"\b((?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|npm_|hf_|eyJ)"
        r"[\w-]{16,}(?:\.[\w-]{16,}){0,2})"
    ),
    "url_password": r"://[^\s:/@]{0,64}:([^\s/@]{4,256})@",
    "assigned_value": (
        r"(?i:key|token|secret|pass|pwd|auth|credential)[\w.-]{0,24}[\"']?[ \t]{0,8}(?:=>|:=|[=:])[ \t]{0,8}"
        r"[\"']?([^\s\"',;]{6,})"
    ),
}
# Any long run of token characters that contains a digit is also a candidate.
# The letter of a preceding \n, \r or \t escape is excluded from the match.
OPAQUE_STRING = "opaque_string"
_TOKEN_CHARACTER = r"[A-Za-z0-9+/_-]"
_LONG_TOKEN = re.compile(rf"(?!(?<=\\)[nrt]){_TOKEN_CHARACTER}{{16,}}={{0,2}}")

# Prefilter that matches every text containing a candidate.
CANDIDATE_PATTERN = "|".join(
    [*PATTERNS.values(), rf"[0-9]{_TOKEN_CHARACTER}{{8}}|{_TOKEN_CHARACTER}{{8}}[0-9]"]
)

CONTEXT_CHARACTERS = 48
CONTEXT_WORDS = 3

# Words commonly used in placeholders and identifiers.
DICTIONARY = frozenset("""
    access account admin api app application auth base build cache change client cloud code config connection context
    current customer data database default demo dev development domain dummy empty enter env environ example factory
    fake false field file form from generate get goes handler hash header here hidden host index input insert item key
    list load local login main manager message model name new none null number object options order page param pass
    password path placeholder private prod production project provider public read redacted removed replace report
    request required response result root sample secret server service session settings some staging store string
    system temp test this todo token true type update url user value version view with your
    """.split())

_COMPILED_PATTERNS = {
    kind: re.compile(pattern, re.ASCII) for kind, pattern in PATTERNS.items()
}
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_MIN_WORD_COUNT = 5

_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits)
_CLASS_COUNT = len(_ALPHABETS) + 1
_CLASS_OF_BYTE = np.select(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _ALPHABETS],
    [0, 1, 2],
    default=3,
)


class Candidate(NamedTuple):
    """A possible secret at `text[start:end]`, with the surrounding context on the same line."""

    kind: str
    start: int
    end: int
    before: str
    value: str
    after: str


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidates in a full text, sorted by position. Spans may overlap; identical ones are deduplicated."""
    kind_by_span = {
        match.span(): OPAQUE_STRING
        for match in _LONG_TOKEN.finditer(text)
        if _DIGIT.search(match[0])
    }
    for kind, pattern in reversed(_COMPILED_PATTERNS.items()):
        kind_by_span.update(
            {match.span(match.lastindex): kind for match in pattern.finditer(text)}
        )
    return [
        Candidate(
            kind,
            start,
            end,
            text[max(0, start - CONTEXT_CHARACTERS) : start].rpartition("\n")[2],
            text[start:end],
            text[end : end + CONTEXT_CHARACTERS].partition("\n")[0],
        )
        for (start, end), kind in sorted(kind_by_span.items())
    ]


@dataclass(frozen=True)
class Featurizer:
    """Converts a finding to a feature vector. `leanings` holds each context word's log odds ratio for real secrets."""

    dictionary_pattern: re.Pattern[str]
    leanings: Mapping[tuple[str, str], float]

    @classmethod
    def fit(
        cls, findings: Sequence[Mapping], dictionary: frozenset[str] = DICTIONARY
    ) -> Featurizer:
        """Learn the log odds ratios of neighbouring words and path words from labelled findings."""
        word_counts = {True: Counter(), False: Counter()}
        totals = Counter(finding["is_secret"] for finding in findings)
        for finding in findings:
            context = _extract_context_words(
                finding["path"], finding["before"], finding["after"]
            )
            word_counts[finding["is_secret"]].update(
                {(field, word) for field, words in context for word in words}
            )
        prior_odds = (totals[True] + 1) / (totals[False] + 1)
        log_odds = {
            word: math.log(
                (word_counts[True][word] + 1)
                / (word_counts[False][word] + 1)
                / prior_odds
            )
            for word, count in (word_counts[True] + word_counts[False]).items()
            if count >= _MIN_WORD_COUNT
        }
        longest_first = sorted(dictionary, key=lambda word: (-len(word), word))
        return cls(re.compile("|".join(map(re.escape, longest_first))), log_odds)

    def features(
        self, path: str, kind: str, before: str, value: str, after: str
    ) -> list[float]:
        """Compute length, character transition, dictionary coverage, pattern kind, syntax and context word features."""
        covered_chars = sum(map(len, self.dictionary_pattern.findall(value.lower())))
        features = [
            len(value),
            *_char_transition_features(value),
            covered_chars / max(1, len(value)),
        ]
        features += [kind == pattern_kind for pattern_kind in PATTERNS]
        features += [
            before.rstrip("\"' \t").endswith(("=", ":", ">")),
            before.endswith(("'", '"')),
        ]
        for field, words in _extract_context_words(path, before, after):
            log_odds = [self.leanings.get((field, word), 0.0) for word in words] or [
                0.0
            ]
            features += [log_odds[0], min(log_odds), max(log_odds)]
        return [float(feature) for feature in features]


def _extract_context_words(
    path: str, before: str, after: str
) -> Iterator[tuple[str, list[str]]]:
    """Yield the words in the path and on each side of a finding, nearest first."""
    yield "path", [word.lower() for word in reversed(_WORD.findall(path))]
    yield "before", [
        word.lower() for word in reversed(_WORD.findall(before)[-CONTEXT_WORDS:])
    ]
    yield "after", [word.lower() for word in _WORD.findall(after)[:CONTEXT_WORDS]]


def _char_transition_features(value: str) -> list[float]:
    """Return the relative frequencies of transitions between adjacent characters.

    The first features cover each ordered pair of character classes (lowercase, uppercase, digit, other). The rest
    cover class changes, repeated characters, increments by one and distinct bigrams.
    """
    codes = np.frombuffer(value.encode(), np.uint8).astype(np.int32)
    classes = _CLASS_OF_BYTE[codes]
    deltas = np.diff(codes)
    transitions = np.bincount(
        classes[:-1] * _CLASS_COUNT + classes[1:], minlength=_CLASS_COUNT**2
    )
    num_unique = len(np.unique(codes[:-1] * 256 + codes[1:]))
    counts = [
        *transitions,
        np.count_nonzero(np.diff(classes)),
        np.sum(deltas == 0),
        np.sum(deltas == 1),
        num_unique,
    ]
    return [count / max(1, len(deltas)) for count in counts]
