"""Generate labelled training examples by inserting synthetic PII and hard negatives among words from a corpus.

All values are randomly generated and are not taken from real people.
"""

import random
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from ledgerloom.llm.pii.candidates import SPAN_FIELDS, Span
from ledgerloom.llm.pii.features import VALIDATORS, CUE_KINDS, CUES
from ledgerloom.llm.support.words import sanitize_text

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: long, end: long>>"
)
SPANS_TYPE = pa.list_(pa.struct(SPAN_FIELDS))
VALUES_PER_EXAMPLE = 6
EXAMPLES_PER_TASK = 500

# Template placeholders. Each is replaced with one random character from its alphabet.
ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "^": string.ascii_uppercase,
    "~": "0123456789abcdef",
    "?": string.ascii_letters + string.digits,
    "&": string.ascii_uppercase + "234567",
}
# Text inserted between a cue and its value, directly after the value, and on either side of the pair.
CUE_SEPARATORS = (
    " ",
    " ",
    ": ",
    " is ",
    " number ",
    " no. ",
    " me on ",
    " = ",
    "=",
    " #",
    ":\n",
)
VALUE_TERMINATORS = (" ", " ", " ", ", ", ". ", "\n")
NEIGHBOUR_FORMATS = ("WORD", "WORD", "WORD", "#", "######")


@dataclass(frozen=True)
class ValueFormats:
    """Value templates for one PII kind. WORD and NAME are placeholders for lowercase and capitalised corpus words.

    A `certain` value is always labelled as PII and a `decoy` never is. A `clear` value is PII unless it follows a
    non-PII cue, and a `vague` value is PII only if it follows a cue of the same kind. Text before a `|` is a prefix
    that is excluded from the labelled span.
    """

    certain: tuple[str, ...] = ()
    clear: tuple[str, ...] = ()
    vague: tuple[str, ...] = ()
    decoy: tuple[str, ...] = ()


VALUE_FORMATS = {
    "email": ValueFormats(
        certain=(
            "WORD [at] WORD [dot] com",
            "WORD.WORD(at)WORD.de",
            "WORD##[at]WORD[dot]org",
            "WORD at WORD dot net",
            "WORD dot WORD at WORD dot co dot uk",
            "WORD @ WORD.com",
            "WORDé@WORD.fr",
            "WORD@müWORD.de",
        ),
        vague=("WORD at WORD.com", "WORD.WORD at WORD.org"),
        decoy=("available at www.WORD.com", "look at WORD.html"),
    ),
    "ip": ValueFormats(
        certain=(
            "2001:db8:~~~~:~~~~:~~~:~~~~:~~:~~~~",
            "2001:0db8" + ":~~~~" * 6,
            "2001:db8::~~~~:~",
            "fe80::~~~~",
        ),
        decoy=("1#:3#:4#", "#:##:##", "WORD ::add", "0#:1#:2#:0#", "~~:~~:~~:~~:~~:~~"),
    ),
    "card": ValueFormats(
        clear=(
            "#" * 16,
            "#### #### #### ####",
            "####-####-####-####",
            "####.####.####.####",
            "3### ###### #####",
        ),
        vague=("4" + "#" * 12, "3" + "#" * 13, "3" + "#" * 14, "6" + "#" * 18),
        decoy=(
            "1" + "#" * 12,
            "978" + "#" * 10,
            "20" + "#" * 12,
            "1" + "#" * 18,
            "19## 19## 20## 20## 20##",
        ),
    ),
    "phone": ValueFormats(
        certain=(
            "(%##) ###-####",
            "(###)###-####",
            "+% ### ####",
            "+%# ### ####",
            "1-%##-###-####",
        ),
        clear=(
            "%##-###-####",
            "%##.###.####",
            "%## ### ####",
            "00%# ## ########",
            "0% ## ## ## ##",
            "0%.##.##.##.##",
            "0%# #######",
            "0%##/#######",
            "(0%#) #### ####",
            "0%# #### ####",
            "07### ######",
        ),
        vague=("%#########", "0%#########", "%##-####", "%## ### ###"),
        decoy=(
            "1#########",
            "0# ## ##",
            "+%##",
            "+%.##",
            "00##",
            "## 0# ## ## ## ## ## 0# ##",
            "%## ### ### EUR",
        ),
    ),
    "iban": ValueFormats(
        clear=(
            "DE" + "#" * 20,
            "DE##" + " ####" * 4 + " ##",
            "GB## ^^^^" + " ####" * 3 + " ##",
            "FR" + "#" * 25,
        ),
        vague=("ES##" + " ####" * 5, "NL##^^^^" + "#" * 10),
        decoy=("^^##^^#^#^^##^^#", "^^## ^^^^ ^^^^"),
    ),
    "ssn": ValueFormats(
        clear=("###-##-####",),
        vague=("### ## ####", "#########"),
        decoy=("%######## bytes",),
    ),
    "secret": ValueFormats(
        certain=(
            "AKIA" + "&" * 16,
            "ghp_" + "?" * 36,
            "sk-" + "?" * 40,
            "sk_live_" + "?" * 24,
            "xoxb-###########-" + "?" * 24,
            ".".join(["eyJ" + "?" * 33, "eyJ" + "?" * 60, "?" * 43]),
            "password: |WORD##!",
            "pwd=|??????????",
            "PASSWORD = |NAMENAME#",
        ),
        clear=("?" * 32, "?" * 40),
        vague=("~" * 32, "~" * 40, "~" * 64, "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~"),
        decoy=(
            "WORD-WORD-WORD-WORD-20##",
            "/WORD/WORD#/WORD/WORD_WORD",
            "WORD_WORD_WORD_WORD_v#",
            "^" * 22,
            "password: <WORD-here>",
            "password: ********",
            "token = WORD.get(WORD)",
            "key: WORDWORD",
        ),
    ),
    "birthdate": ValueFormats(
        vague=(
            "19##-0%-1#",
            "1#.0%.19##",
            "0%/2#/200#",
            "% May 19##",
            "2# September 19##",
            "Oct. 1#, 19##",
        )
    ),
    "address": ValueFormats(
        certain=(
            "%# NAME Street",
            "%### NAME NAME Ave",
            "NAMEstraße %#",
            "%# rue de la NAME",
            "Calle NAME %#",
        )
    ),
    "name": ValueFormats(
        certain=(
            "Mr. |NAME NAME",
            "Dr. |NAME",
            "Frau |NAME",
            "my name is |NAME NAME",
            "Dear |NAME NAME",
        ),
        decoy=("Dear Sir", "Dear Customer", "Dear Readers", "Name: Your Name"),
    ),
}


def generate_synthetic_examples(
    docs: DataFrame,
    count: int,
    seed: int = 0,
    background_documents: int = 500,
    background_characters: int = 600,
) -> DataFrame:
    """Generate `count` rows of `text` and ground-truth `spans`, deterministic for a given corpus and seed.

    Background words are sampled from the middle `background_characters` of up to `background_documents` documents.
    These limits apply only to the training data; the detector still scans every document in full.
    """
    excerpt_start = (
        greatest((length("text") - background_characters) / 2, lit(0)).cast("int") + 1
    )
    sample_fraction = min(1.0, 2 * background_documents / max(docs.count(), 1))
    sample_key = shiftrightunsigned(xxhash64("text", lit(seed)), 11) / 2.0**53
    sampled_df = docs.select(sanitize_text("text")).filter(sample_key < sample_fraction)
    excerpts_df = sampled_df.select(
        sample_key.alias("draw"),
        substring("text", excerpt_start, background_characters),
    ).orderBy("draw")
    backgrounds = [
        words
        for _, text in excerpts_df.take(background_documents)
        if (words := _extract_background_words(text))
    ]
    ids_df = docs.sparkSession.range(
        count, numPartitions=1 + count // EXAMPLES_PER_TASK
    )
    return ids_df.mapInArrow(
        partial(_generate_example_batches, backgrounds or [["lorem", "ipsum"]], seed),
        LABELLED_SCHEMA,
    )


def _extract_background_words(text: str) -> list[str]:
    """Return the words in `text`, excluding cues and tokens that might be real PII, which would be mislabelled."""
    return [
        word
        for word in text.split()
        if word.strip(string.punctuation).isalpha() and word.lower() not in CUE_KINDS
    ]


def _generate_example_batches(
    backgrounds: list[list[str]], seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rngs = (random.Random(f"{seed} {number}") for number in batch["id"].to_pylist())
        texts, spans = zip(
            *[_generate_example(rng.choice(backgrounds), rng) for rng in rngs]
        )
        yield pa.record_batch(
            {"text": pa.array(texts), "spans": pa.array(spans, SPANS_TYPE)}
        )


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for _ in range(VALUES_PER_EXAMPLE):
        kind = rng.choice(list(VALUE_FORMATS))
        category, template = rng.choice(
            [
                (category, template)
                for category, templates in vars(VALUE_FORMATS[kind]).items()
                for template in templates
            ]
        )
        cue_kind = rng.choice(["", "", kind, None])
        prefix, _, template = template.rpartition("|")
        quote = rng.choice(["", "", "", '"'])
        text += " ".join(rng.choices(words, k=rng.randint(8, 14))) + rng.choice(
            "     \n"
        )
        text += _generate_value(rng.choice(NEIGHBOUR_FORMATS), words, rng, None) + " "
        text += (
            (
                rng.choice(CUES[cue_kind].split()) + rng.choice(CUE_SEPARATORS)
                if cue_kind != ""
                else ""
            )
            + prefix
            + quote
        )
        value = _generate_value(
            template,
            words,
            rng,
            (
                VALIDATORS.get(kind)
                if category != "decoy" and rng.random() < 0.7
                else None
            ),
        )
        if (
            category == "certain"
            or (category == "clear" and cue_kind is not None)
            or (category == "vague" and cue_kind == kind)
        ):
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += (
            value
            + quote
            + rng.choice(VALUE_TERMINATORS)
            + _generate_value(rng.choice(NEIGHBOUR_FORMATS), words, rng, None)
            + " "
        )
    return text, spans


def _generate_value(
    template: str,
    words: list[str],
    rng: random.Random,
    validator: Callable[[str], bool] | None,
) -> str:
    """Generate a random value from `template`. If `validator` is given, retry until the check digits are valid."""
    while True:
        value = "".join(rng.choice(ALPHABETS.get(char, char)) for char in template)
        while "WORD" in value or "NAME" in value:
            word = rng.choice(words).strip(string.punctuation).lower().ljust(3, "o")
            value = value.replace("WORD", word, 1).replace("NAME", word.capitalize(), 1)
        if validator is None or validator(value):
            return value
