"""Feature extraction for the PII classifier: a candidate's source pattern, format and surrounding context."""

import math
import re
from collections import Counter

from ledgerloom.llm.pii.candidates import (
    CANDIDATE_PATTERNS,
    Span,
    is_ip_address,
    passes_iban_check,
    passes_luhn,
)

# English, German, French and Spanish context keywords for each PII kind. The None key holds keywords that
# indicate a non-PII value.
CUES = {
    "email": "email mail mailto write contact reach kontakt courriel correo",
    "ip": "ip ipv host client peer",
    "card": "card visa mastercard amex credit debit cc pay paid payment karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile cell fax dial whatsapp telefon handy téléphone portable teléfono móvil",
    "iban": "iban bank account transfer wire konto compte virement cuenta",
    "ssn": "ssn social security taxpayer tin",
    "secret": "password passwd pwd secret token key apikey bearer authorization credential passwort contraseña",
    "birthdate": "born birth birthday birthdate dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    "address": "address lives live resides ship deliver adresse anschrift wohnt habite dirección vive",
    "name": "name mr mrs ms dr prof herr frau mme sr sra",
    None: "order invoice tracking serial ref reference ticket isbn ean sku part item model build version commit "
    "sha md checksum hash digest uuid request timestamp total page pages published updated released "
    "bestellung rechnung commande facture pedido factura",
}
CUE_KINDS = {word: kind for kind, words in CUES.items() for word in words.split()}

# Common access key prefixes, placeholder values and generic addressees, and unit suffixes.
KEY_PREFIX_PATTERN = re.compile(
    r"AKIA|ASIA|AIza|gh[pousr]_|glpat-|sk[-_]|xox[abps]-|eyJ"
)
PLACEHOLDER_PATTERN = re.compile(
    r"(?i)[<{$]|\*\*\*|xxx|\w+[.(\[]\w|your|example|changeme|required|(?:sir|madam|customer|team|friend|reader|all)s?\b"
)
UNIT_PATTERN = re.compile(
    r"(?i) ?(?:%|€|(?:eur|usd|dollars|euros|bytes|kb|mb|km|kg|ms|seconds|people|units|views)\b)(?!%)"
)
VALIDATORS = {"card": passes_luhn, "iban": passes_iban_check, "ip": is_ip_address}

CONTEXT_CHARS = 48
LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"[0-9]+")
NO_CUE_DISTANCE = 9


def features(text: str, pattern_index: int, span: Span) -> list[float]:
    before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + CONTEXT_CHARS]
    pattern_one_hot = [
        float(index == pattern_index) for index in range(len(CANDIDATE_PATTERNS))
    ]
    return [
        *pattern_one_hot,
        *_format_features(text[span.start : span.end], span.kind),
        *_context_features(before, after, span.kind),
    ]


def _format_features(value: str, kind: str) -> list[float]:
    digit_groups = DIGITS.findall(value) or [""]
    length = len(value)
    num_digits = sum(map(len, digit_groups))
    return [
        length,
        num_digits,
        num_digits / length,
        sum(map(str.isupper, value)) / length,
        sum(map(str.islower, value)) / length,
        -sum(
            count / length * math.log2(count / length)
            for count in Counter(value).values()
        ),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        max(map(len, digit_groups)),
        int(digit_groups[0][:1] or -1),
        *map(value.count, " -./_:@"),
        any(bracket in value for bracket in "([{"),
        " dot " in value.lower(),
        not value.strip("0123456789abcdefABCDEF-"),
        kind in VALIDATORS and VALIDATORS[kind](value),
        bool(KEY_PREFIX_PATTERN.match(value)),
        bool(PLACEHOLDER_PATTERN.match(value)),
    ]


def _context_features(before: str, after: str, kind: str) -> list[float]:
    return [
        *_cue_distances(LETTERS.findall(before.lower())[::-1], kind),
        *_cue_distances(LETTERS.findall(after.lower()), kind),
        before.rstrip(" \"'").endswith(("=", ":")),
        before.rstrip().endswith(("€", "£")) or before.endswith(" $"),
        before[-2:].strip().isdigit(),
        after[:2].strip().isdigit(),
        bool(UNIT_PATTERN.match(after)),
    ]


def _cue_distances(words: list[str], kind: str) -> list[float]:
    """Return the distances in words to the nearest `kind` cue and the nearest non-PII cue, and their difference."""
    cue_kinds = [CUE_KINDS.get(word, "") for word in words[:NO_CUE_DISTANCE]]
    pii_distance, non_pii_distance = (
        cue_kinds.index(target) if target in cue_kinds else NO_CUE_DISTANCE
        for target in (kind, None)
    )
    return [pii_distance, non_pii_distance, pii_distance - non_pii_distance]
