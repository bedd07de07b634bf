"""PII patterns: fixed rules whose matches are always accepted, and high-recall patterns that generate candidates."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from ledgerloom.llm.support.arrays import sizes_to_offsets, parent_indices
from ledgerloom.llm.support.words import split_lines, to_list

PII_KINDS = (
    "email",
    "ip",
    "card",
    "phone",
    "iban",
    "ssn",
    "secret",
    "birthdate",
    "address",
    "name",
)
SPAN_FIELDS = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def passes_luhn(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def passes_iban_check(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


# Each rule is a (pattern, validator) pair. (*SKIP) keeps the search linear without affecting the results: if a match
# fails from the start of a run of characters, it would also fail from any later position in that run.
RULES: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (
        regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
        lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        regex.compile(r"[0-9]++(?:[\x20-][0-9]++)*+"),
        lambda value: len(value) >= 14
        and 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(value),
    ),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}

# Regex fragments for email separators and labels, month names, street suffixes, and name and secret prefixes.
AT_PATTERN = r"(?: ?[\[({]at[\])}] ?| at | ?@ ?)"
DOT_PATTERN = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
OBFUSCATED_SEPARATOR_PATTERN = r"(?i:[\[({ ]dot[\])} ]|[\[({]at[\])}]| at \S+\.\pL)"
EMAIL_LABEL_PATTERN = r"[\w%+-]{1,64}+"
MONTH_PATTERN = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}\.?"
STREET_SUFFIX_PATTERN = r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Place|Way|Terrace)"
NAME_PREFIX_PATTERN = (
    r"(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.|Herr|Frau|Dear|[Mm]y name is|[Nn]ame:"
)
SECRET_PREFIX_PATTERN = (
    r"""(?i:password|passwort|passwd|pwd|secret|token|key)["']? ?[:=] ?["']?"""
)
CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}{1,20}(?:-\p{Lu}\p{Ll}{1,20})?"


def _number(pattern: str) -> str:
    """Restrict the pattern's digits to ASCII and prevent it from matching inside a longer number or word."""
    return rf"(?<![\w+]|\d[.,/-])(?:{pattern})(?!\w|[.,/-]\d)".replace(r"\d", "[0-9]")


CANDIDATE_PATTERNS = [
    (kind, regex.compile(pattern))
    for kind, pattern in (
        (
            "email",
            rf"(?i)(?<![\w.%+-]){EMAIL_LABEL_PATTERN}(?:{DOT_PATTERN}{EMAIL_LABEL_PATTERN}){{0,3}}{AT_PATTERN}(?:{EMAIL_LABEL_PATTERN}{DOT_PATTERN}){{1,4}}\pL{{2,24}}\b",
        ),
        ("ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])"),
        ("card", _number(r"\d{13,19}")),
        ("card", _number(r"\d{4}([ .-])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})")),
        (
            "phone",
            _number(r"(?:\+|00)\d{1,3}(?:[ .-]?\(\d{1,4}\))?(?:[ .-]?\d{1,4}){2,5}"),
        ),
        ("phone", _number(r"(?:1[.-])?(?:\(\d{3}\) ?|\d{3}[ .-]?)\d{3}[ .-]?\d{4}")),
        (
            "phone",
            _number(
                r"(?:\(0\d{1,4}\)|0\d{1,4})(?:[ ./-]\d{5,8}|(?:[ .-]\d{2,4}){2,4})|0\d{10}"
            ),
        ),
        ("phone", _number(r"\d{3}-\d{4}|\d{3} \d{3} \d{3}")),
        (
            "iban",
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9]{1,3})?)\b",
        ),
        ("ssn", _number(r"\d{3}([ -]?)\d{2}\1\d{4}")),
        (
            "secret",
            r"(?a)(?<![\w+/.-])(?=[\w+/.-]*?[0-9]|[A-Z]{20})[\w+/-]{20,}+(?:\.[\w-]{10,}+){0,2}={0,2}",
        ),
        ("secret", rf"""(?<={SECRET_PREFIX_PATTERN})[^\s"']{{6,200}}"""),
        ("birthdate", _number(r"\d{4}-\d\d-\d\d|\d\d?([./-])\d\d?\1\d{4}")),
        (
            "birthdate",
            _number(rf"(?:\d\d? {MONTH_PATTERN}|{MONTH_PATTERN} \d\d?,) \d{{4}}"),
        ),
        (
            "address",
            _number(
                rf"\d{{1,5}}(?: {CAPITALISED_WORD_PATTERN}){{1,3}} {STREET_SUFFIX_PATTERN}"
            ),
        ),
        (
            "address",
            _number(
                rf"{CAPITALISED_WORD_PATTERN}(?:straße|strasse|str\.|weg|platz|gasse|allee) \d{{1,4}}[a-z]?"
            ),
        ),
        (
            "address",
            _number(
                rf"\d{{1,4}},? (?:rue|avenue|boulevard)(?: d[eu]s?)?(?: la)?(?: {CAPITALISED_WORD_PATTERN}){{1,3}}"
            ),
        ),
        (
            "address",
            _number(
                rf"(?:Calle|Avenida|Plaza)(?: del?)?(?: la)?(?: {CAPITALISED_WORD_PATTERN}){{1,3}},? \d{{1,4}}"
            ),
        ),
        (
            "name",
            rf"(?<=\b(?:{NAME_PREFIX_PATTERN}) ){CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN}){{0,2}}\b",
        ),
    )
]

# Lines that do not match this prefilter are skipped. Every rule requires one of the first two alternatives.
PREFILTER_PATTERN = rf"[0-9]|@|::|[A-Z]{{20}}|{OBFUSCATED_SEPARATOR_PATTERN}|{SECRET_PREFIX_PATTERN}|(?:{NAME_PREFIX_PATTERN}) \p{{Lu}}"


def generate_candidates(
    texts: pa.Array,
) -> Iterator[tuple[int, list[Span], list[tuple[int, Span]]]]:
    """Yield (text index, rule matches, candidates) for each line that passes the prefilter.

    Candidates are (pattern index, span) pairs and may overlap. Those fully covered by rule matches are excluded.
    """
    lines, offsets = split_lines(texts)
    text_indices = parent_indices(offsets)
    line_starts = sizes_to_offsets(pc.utf8_length(lines).to_numpy() + 1)
    prefiltered_indices = pc.indices_nonzero(
        pc.match_substring_regex(lines, PREFILTER_PATTERN)
    ).to_numpy()
    for line_idx, line in zip(
        prefiltered_indices, to_list(lines.take(prefiltered_indices))
    ):
        line_offset = int(
            line_starts[line_idx] - line_starts[offsets[text_indices[line_idx]]]
        )
        rule_matches, covered = [], bytearray(len(line))
        for kind, (pattern, is_valid) in RULES.items():
            for start, end in (
                match.span() for match in pattern.finditer(line) if is_valid(match[0])
            ):
                rule_matches.append(Span(kind, line_offset + start, line_offset + end))
                covered[start:end] = b"\1" * (end - start)
        candidates = [
            (
                pattern_idx,
                Span(kind, line_offset + match.start(), line_offset + match.end()),
            )
            for pattern_idx, (kind, pattern) in enumerate(CANDIDATE_PATTERNS)
            for match in pattern.finditer(line, overlapped=True)
            if covered.find(0, *match.span()) >= 0
        ]
        yield int(text_indices[line_idx]), rule_matches, candidates
