"""Detects licenses that are named or quoted in text, using prioritized signature rules.

A single keyword scan prefilters the rules, so only those whose keyword occurs are evaluated. A
match contained in a longer one is dropped, e.g. "cc by nc" within "cc by nc sa". Remaining overlaps
are resolved in favor of the earlier rule. The scan requires no shuffle.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from pagetide.llm.batches import map_texts
from pagetide.llm.license_rules import BASE_PHRASES, RULE_TIERS
from pagetide.llm.words import iter_word_chunks

_KEYWORD = re.compile(r"<([a-z0-9 ]+)>")
_VERSION = "(?:version |ver |v |v)?"
_NO_LICENSE = "-"
_MATCH_SCHEMA = "struct<label: string, start: bigint, end: bigint, confidence: double>"
_RESULT_TYPES = {
    "n_words": "bigint",
    "phrases": f"array<{_MATCH_SCHEMA}>",
    "licenses": f"array<{_MATCH_SCHEMA}>",
}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: re.Pattern
    confidence: float


class Match(NamedTuple):
    """Span of a rule match, from the space before its first word to the space after its last."""

    start: int
    end: int
    rule: int


def parse_rules(tiers: Iterable[tuple[str, float]]) -> list[Rule]:
    """Parse rule tables into a list in priority order. See `license_rules` for the format."""
    rules = []
    for table, confidence in tiers:
        for label, source in (
            line.split(maxsplit=1) for line in table.splitlines() if line
        ):
            (keyword,) = _KEYWORD.findall(source)
            pattern = _KEYWORD.sub(r"\1", source).replace("~", _VERSION)
            rules.append(
                Rule(label, keyword, re.compile(f" {pattern}(?= )"), confidence)
            )
    return rules


def resolve_overlaps(matches: Iterable[Match]) -> list[Match]:
    """Drop nested matches, resolve overlaps by rule priority, and return the rest in text order."""
    outermost, max_end = [], 0
    for match in sorted(
        matches, key=lambda match: (match.start, -match.end, match.rule)
    ):
        if match.end > max_end:
            outermost.append(match)
            max_end = match.end
    selected, covered = [], bytearray(max_end)
    for match in sorted(outermost, key=lambda match: match.rule):
        if covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected)


class LicenseScanner:
    """Applies `rules` and finds all occurrences of `phrases`, a mapping from phrase to label."""

    def __init__(
        self,
        rules: Sequence[Rule] | None = None,
        phrases: Mapping[str, str] = BASE_PHRASES,
    ) -> None:
        phrase_rules = parse_rules(
            (f"{label} <{phrase}>", 1.0) for phrase, label in phrases.items()
        )
        self._phrase_count = len(phrase_rules)
        self._rules = [
            *phrase_rules,
            *(parse_rules(RULE_TIERS) if rules is None else rules),
        ]
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(self._rules):
            keyword = f" {rule.keyword}"
            self._keywords.add_word(
                keyword, (*self._keywords.get(keyword, ()), rule_id)
            )
        self._keywords.make_automaton()

    def _findings(self, text: str, matches: Iterable[Match]) -> list[tuple]:
        findings, word_idx, prev_start = [], 0, 0
        for start, end, rule_id in matches:
            word_idx = word_idx + text.count(" ", prev_start, start)
            prev_start = start
            label, _, _, confidence = self._rules[rule_id]
            if label != _NO_LICENSE:
                findings.append(
                    (
                        label,
                        word_idx,
                        word_idx + text.count(" ", start, end),
                        confidence,
                    )
                )
        return findings

    def scan(self, text: bytes) -> tuple[int, list[tuple], list[tuple]]:
        """Return the word count, phrase matches and license matches for `text`."""
        normalized = b" ".join(
            [b"", *map(b" ".join, iter_word_chunks(text)), b""]
        ).decode(errors="replace")
        candidate_ids = {
            rule_id
            for _, rule_ids in self._keywords.iter(normalized)
            for rule_id in rule_ids
        }
        matches = [
            Match(*regex_match.span(), rule_id)
            for rule_id in candidate_ids
            for regex_match in self._rules[rule_id].pattern.finditer(normalized)
        ]
        phrases = sorted(match for match in matches if match.rule < self._phrase_count)
        licenses = resolve_overlaps(
            match for match in matches if match.rule >= self._phrase_count
        )
        return (
            normalized.count(" ") - 1,
            self._findings(normalized, phrases),
            self._findings(normalized, licenses),
        )


def with_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Add `n_words`, `phrases` and `licenses` columns to `docs`.

    Both arrays are in text order. Each element has a `label`, `start` and `end` word offsets
    (zero-based, end exclusive) and a `confidence`. Null or empty text gives 0 words and empty arrays.
    """
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    result = map_texts((scanner or LicenseScanner()).scan, "text", schema)
    return docs.withColumns({name: result[name] for name in _RESULT_TYPES})
