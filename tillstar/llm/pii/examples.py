"""Generate training examples for an unlabelled corpus by mixing its words with synthetic PII.

All values are randomly generated, not taken from real people. Hard negatives such as dates, prices
and version numbers are also inserted, so that the model learns not to tag them.
"""

import random
import re
import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.pii.patterns import (
    KINDS,
    Span,
    extract_digits,
    iban_remainder,
    luhn_remainder,
)
from tillstar.llm.pii.segments import KEY_PREFIXES, ROLE_WORDS
from tillstar.llm.samples import sample_bottom_k
from tillstar.llm.texts import select_id_and_text

# Value templates. Each # is a random digit, and _generate_placeholder_value fills names in braces.
_FORMATS = {
    "email": (
        "{word}.{word}@{word}.{tld}",
        "{word}.##@{word}#.example.{tld}",
        "{word}_{word}#@{word}.{tld}",
        "{word} [at] {word} [dot] {tld}",
        "{word}.{word} [at] {word}.{tld}",
        "{word}(at){word}(dot){tld}",
        "{word} (at) {word} (dot) {tld}",
        "{word} at {word} dot {tld}",
        "{word}.{word} at {word} dot {tld}",
        "{word} @ {word}.{tld}",
    ),
    "ip": (
        "{byte}.{byte}.{byte}.{byte}",
        ":".join(["{hex4}"] * 8),
        "2001:db8::{hex4}:{hex4}",
    ),
    "card": (
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "37## ###### #####",
    ),
    "phone": (
        "+1 (###) 555-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
        "0## #### ####",
    ),
    "secret": (
        "{hex16}",
        "{hex32}",
        "{hex40}",
        "{key24}",
        "{key40}",
        "sk-{key32}",
        "{Word}##{word}",
        *(prefix + "{key16}" for prefix in KEY_PREFIXES),
    ),
    "iban": (
        "DE00##################",
        "DE00 #### #### #### #### ##",
        "NL00 BANK #### #### ##",
    ),
    "ssn": ("###-##-####",),
    "name": ("{Word} {Word}", "{Word} {Word}", "{Word}", "{Word} {Word}-{Word}"),
    "address": (
        "## {Word} {Street}",
        "### {Word} {Word} {Street}",
        "#### {Word} {Street}",
    ),
}
# Context that can precede a value of each kind.
_PREFIXES = {
    "email": ("", "", "mail: ", "write to ", "<"),
    "ip": ("", "", "host ", "from "),
    "card": ("", "", "card ", "card number: "),
    "phone": ("", "", "call ", "phone: ", "Tel. ", "fax "),
    "secret": (
        'token = "',
        "api_key=",
        "password: ",
        'secret: "',
        "Bearer ",
        "key = '",
        "token: ",
    ),
    "iban": ("", "IBAN ", "account "),
    "ssn": ("", "SSN ", "SSN: ", "social security number "),
    "name": (
        "Mr. ",
        "Mrs. ",
        "Ms ",
        "Dr. ",
        "Prof. ",
        "Dear ",
        "my name is ",
        "Name: ",
    ),
    "address": ("", "lives at ", "address: "),
}
_NON_PII_FORMATS = (
    "#",
    "##",
    "###",
    "19##",
    "#####",
    "#########",
    "1#########",
    "##%",
    "$#,###.##",
    "##.##",
    "20##-##-##",
    "##/##/20##",
    "##.##.20##",
    "##:##:##",
    "19##-20##",
    "###-###",
    "+# ##",
    "+##.#",
    "version #.#",
    "Version #.#.",
    "v#.##.#",
    "#.#.#",
    "3##.9##.###.###",
    "page ##",
    "Section #",
    "# ### ###",
    "## ## ###",
    "# {Word} {Word}",
    "{Word} ##, 20##",
    "ISBN 978-#-###-#####-#",
    "order ############",
    "################",
    "################",
    "#### #### #### ####",
    "####-####-####-####",
    "commit {hex40}",
    "checksum {hex32}",
    "{hex32}",
    "{hex8}",
    "{word}#",
    "{hex8}-{hex4}-{hex4}-{hex4}-{hex12}",
    "@{word}",
    "the dot {word}",
    "size = ###",
    "key #",
    "at the dot {word}",
    "at {word} dot {word}",
)
_SUFFIXES = (
    "",
    "",
    "",
    "",
    "",
    ".",
    ",",
    ";",
    ")",
    "!!",
    "...",
    "***",
    "###",
    "%%%",
    " |",
)
_FALLBACK_WORDS = "the of and to in it was for on with at from about house river green quickly".split()
_EXCERPT_CHARACTERS = 300


def generate_synthetic_examples(
    docs: DataFrame, count: int = 1_500, seed: int = 0
) -> DataFrame:
    """Return ``count`` rows of ``text`` and ``spans``, using words from up to ``count`` documents.

    Documents are reused if the corpus is too small. An empty corpus falls back to common English.
    """
    sample_df = sample_bottom_k(
        select_id_and_text(docs), F.xxhash64(F.lit(seed), "doc_id", "text"), count
    )
    excerpt_rows = sample_df.select(
        F.left("text", F.lit(_EXCERPT_CHARACTERS))
    ).collect()
    excerpts = [excerpt for (excerpt,) in excerpt_rows] or [""]

    def generate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            examples = [
                _generate_example(
                    random.Random(f"{seed} {row_id}"), excerpts[row_id % len(excerpts)]
                )
                for row_id in batch["id"]
            ]
            yield pd.DataFrame(examples, columns=["text", "spans"])

    schema = "text string, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return docs.sparkSession.range(count).mapInPandas(generate_batches, schema)


def _generate_example(rng: random.Random, excerpt: str) -> tuple[str, list[dict]]:
    """Insert one entity, plus a second entity or a hard negative, among non-PII filler words."""
    words = [
        word for word in excerpt.split() if not re.search(r"[\d@]", word)
    ] + _FALLBACK_WORDS
    kinds = [rng.choice(KINDS), rng.choice(KINDS) if rng.random() < 0.2 else None]
    rng.shuffle(kinds)
    text, spans = "", []
    for kind in kinds:
        text += "".join(f"{word} " for word in rng.choices(words, k=rng.randrange(5)))
        if kind:
            prefix = rng.choice(_PREFIXES[kind])
            value = _generate_entity(rng, kind, words)
            if value.startswith(KEY_PREFIXES) and rng.random() < 0.7:
                prefix = ""
            spans.append(
                Span(kind, len(text + prefix), len(text + prefix + value))._asdict()
            )
            phrase = (
                prefix + value + (prefix[-1] if prefix.endswith(("'", '"')) else "")
            )
            use_uppercase = kind != "name" and rng.random() < 0.08
            text += phrase.upper() if use_uppercase else phrase
        else:
            text += _generate_non_pii(rng, words)
        text += rng.choice(_SUFFIXES) + " "
    return text + " ".join(rng.choices(words, k=rng.randrange(5))), spans


def _generate_entity(rng: random.Random, kind: str, words: list[str]) -> str:
    value = _fill_template(rng, rng.choice(_FORMATS[kind]), words)
    if kind == "card":
        return value[:-1] + str(-luhn_remainder([*extract_digits(value[:-1]), 0]) % 10)
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value):02}{value[4:]}"
    return value


def _generate_non_pii(rng: random.Random, words: list[str]) -> str:
    template = rng.choice(_NON_PII_FORMATS)
    while True:
        digits = extract_digits(value := _fill_template(rng, template, words))
        if len(digits) < 12 or luhn_remainder(digits):
            return value


def _fill_template(rng: random.Random, template: str, words: list[str]) -> str:
    template = re.sub("#", lambda _: rng.choice(string.digits), template)
    return re.sub(
        r"\{(\D+?)(\d*)\}",
        lambda match: _generate_placeholder_value(rng, *match.groups(), words),
        template,
    )


def _generate_placeholder_value(
    rng: random.Random, name: str, length: str, words: list[str]
) -> str:
    match name:
        case "hex":
            return "".join(rng.choices("0123456789abcdef", k=int(length)))
        case "key":
            return "".join(
                rng.choices(string.ascii_letters + string.digits, k=int(length))
            )
        case "byte":
            return str(rng.randrange(256))
        case "tld":
            return rng.choice(ROLE_WORDS["domain"].split())
        case "Street":
            return rng.choice(ROLE_WORDS["street"].split()).title()
    word = rng.choice(
        [word for word in words if word.isascii() and word.isalpha() and word[1:]]
    )
    return word.title() if name == "Word" else word.lower()
