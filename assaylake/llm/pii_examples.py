"""Synthetic labelled sentences for training the PII span model without hand-labelled data.

All identifiers are randomly generated, not taken from real people. Sentences mix PII with hard
negatives, such as dates, order numbers and checksums, that must not be redacted.
"""

import random
import string

from pyspark.sql import DataFrame, SparkSession

from assaylake.llm.pii_candidates import (
    CONTEXT_KEYWORDS,
    KINDS,
    NON_PII_KEYWORDS,
    iban_remainder,
    passes_luhn,
)
from assaylake.session import create_small_dataframe

# Template syntax: # is a digit, ! a non-zero digit, ~ a hex digit, ^ an uppercase letter or digit,
# and * any letter or digit. Placeholders in braces are substituted by `_fill_template`.
_PII_FORMATS = {
    "email": (
        "{word} [at] {word} [dot] com",
        "{word}.{word}(at){word}.org",
        "{word}## at {word} dot net",
        "{word}[at]{word}[dot]{word}[dot]de",
        "{word}.{word} @ {word}.com",
    ),
    "ip": (
        "{octet}[.]{octet}[.]{octet}[.]{octet}",
        "{octet}.{octet}.{octet}[.]{octet}",
        "2001:~~~:~~~~:~~~~:~~~:~~~~:~~~~:~~~~",
        "2a0#:~~~~::~~~",
        "fe80::~~~~:~~~:~~~~:~~~~",
    ),
    "card": (
        "!###############",
        "!### #### #### ####",
        "!###-####-####-####",
        "3### ###### #####",
        "3##############",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+!# !## #######",
        "+!# ! ## ## ## ##",
        "+!##########",
        "(!##) ###-####",
        "!##-###-####",
        "!##.###.####",
        "0! ## ## ## ##",
        "0!# #### ####",
        "0!## #######",
    ),
    "ssn": ("###-##-####",),
    "iban": (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "NL00 BANK #### #### ##",
    ),
    "secret": ("AKIA" + "^" * 16, "sk-" + "*" * 32, "tok_" + "*" * 36),
}
# These formats are PII only after a context keyword, and hard negatives otherwise.
_AMBIGUOUS_FORMATS = {
    "phone": ("!#########", "!## ### ####", "!## ### ###", "!##-####"),
    "ssn": ("!########",),
    "secret": ("~" * 32, "~" * 40, "~" * 64),
}
_HARD_NEGATIVE_FORMATS = (
    *(template for templates in _AMBIGUOUS_FORMATS.values() for template in templates),
    *(
        "20##-0!-1#",
        "1#.0!.19##",
        "20##-0!-2# 1#:3#:0#",
        "20##0!1#",
        "19##-20##",
        "1#:2#:3#",
    ),
    *(
        "!######",
        "!############",
        "!##############",
        "!###############",
        "!#################",
    ),
    *(
        "! ### ### ###",
        "!#.###.###",
        "!.#########",
        "!##.## !##.##",
        "!#.###### !#.######",
    ),
    *("! ! ! ! ! ! ! ! ! !", "!# !# !# !# !# !# !# !#", "!## !# !### ! !## !####"),
    "19## 19## 20## 20##",
    *(
        "978-#-###-#####-#",
        "!####-####",
        "!### #### #### ####",
        "!.#.!###.!##",
        "!##.4##.7##.!#",
    ),
    "~~~~~~~~-~~~~-4~~~-~~~~-~~~~~~~~~~~~",
    "{word}-{word}-{word}-{word}-20##",
    "{word}_{word}_{word}_{word}_v#",
    "{word}{word}{word}{word}#",
    "{word} at {word}.com",
    "{word} at {word}.{word}",
    "AB##############",
)
_ALPHABETS = {
    "#": string.digits,
    "!": string.digits[1:],
    "~": string.digits + "abcdef",
    "^": string.ascii_uppercase + string.digits,
    "*": string.ascii_letters + string.digits,
}
_KEYWORD_DELIMITERS = (
    (" ", ""),
    (": ", ""),
    (" is ", ""),
    (" number ", ""),
    (' = "', '"'),
    ("=", ""),
)
_SEPARATORS = (" ", " ", " ", ", ", ". ", "\n", " | ", "! ")


def generate_synthetic_examples(
    spark: SparkSession, n_sentences: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` and ground-truth `spans`, deterministically for a given seed."""
    rng = random.Random(seed)
    rows = [_generate_sentence(rng) for _ in range(n_sentences)]
    return create_small_dataframe(
        spark,
        rows,
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )


def _generate_sentence(rng: random.Random) -> tuple[str, list[tuple[str, int, int]]]:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(f"{_word(rng)} " for _ in range(rng.choice((0, 3, 4, 6))))
        kind = rng.choice(KINDS + ("phone",)) if rng.random() < 0.5 else None
        has_keyword = rng.random() < 0.4
        opening, closing = rng.choice(_KEYWORD_DELIMITERS) if has_keyword else ("", "")
        if has_keyword:
            text += rng.choice(CONTEXT_KEYWORDS.get(kind, NON_PII_KEYWORDS)) + opening
        templates = _PII_FORMATS.get(kind, _HARD_NEGATIVE_FORMATS) + (
            _AMBIGUOUS_FORMATS.get(kind, ()) if has_keyword else ()
        )
        value = _value(rng, kind, rng.choice(templates))
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        text += value + closing + rng.choice(_SEPARATORS)
    return text + _word(rng), spans


def _value(rng: random.Random, kind: str | None, template: str) -> str:
    value = _fill_template(rng, template)
    while kind in ("card", None) and _looks_like_card_number(value) != (kind == "card"):
        value = _fill_template(rng, template)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    return value


def _looks_like_card_number(value: str) -> bool:
    digits = "".join(filter(str.isdigit, value))
    return 15 <= len(digits) <= 19 and passes_luhn(digits)


def _fill_template(rng: random.Random, template: str) -> str:
    while "{word}" in template or "{octet}" in template:
        template = template.replace("{word}", _word(rng), 1)
        template = template.replace("{octet}", str(rng.randrange(256)), 1)
    return "".join(rng.choice(_ALPHABETS.get(char, char)) for char in template)


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
