"""Insert synthetic PII into real lines to train a tagger on formats that no pattern covers.

All values are randomly generated, not taken from real people.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

from slipwatch.llm.span_tagger import Example
from slipwatch.llm.spans import Span

# Templates by entity kind. "#" is a digit; names in braces are ``_fill_template`` placeholders.
_ENTITY_TEMPLATES = {
    "email": (
        "{word}@{word}.{domain}",
        "{word}.{word}@{word}.{domain}",
        "{word}_{word}##@{word}-{word}.{domain}",
        "{word}.##@{word}#.{word}.{domain}",
        "{Word}.{Word}@{word}.{domain}",
        "{word} [at] {word} [dot] {domain}",
        "{word}.{word} [at] {word} [dot] {domain}",
        "{word}(at){word}.{domain}",
    ),
    "ip": ("{octet}.{octet}.{octet}.{octet}",),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0# ## ## ## ##",
    ),
    "ssn": ("###-##-####",),
    "iban": ("{country}## #### #### #### #### ##", "{country}####################"),
    "name": (
        "{Word} {Word}",
        "{Word} {Word}",
        "{Word} {initial}. {Word}",
        "{Word} {Word}-{Word}",
    ),
    "address": ("{number} {Word} {street}", "{number} {Word} {Word} {street}"),
}

# Hard negatives: values that resemble the entity templates but are not PII.
_NEGATIVE_TEMPLATES = (
    "{number}",
    "{number} {number}",
    "{number} {number} {number}",
    "{number} {Word} {Word}",
    "{Word} {Word}",
    "{Word} {Word} {Word}",
    "{word}. {Word} {Word}",
    "{Word}. {Word} {Word}",
    "{word}: {Word} {Word}",
    "is {Word} {Word}",
    "{Word} {Word} #.#",
    "########",
    "##########",
    "#############",
    "#.#.##",
    "{octet}.9##.{octet}.{octet}",
    "{octet}.{octet}.{octet}.3##",
    "20##-0#-1#",
    "##.##.20##",
    "##/##/20##",
    "19##-20##",
    "###-###",
    "##:##:##",
    "$#,###.##",
    "+{number}",
    "({number})",
    "{hex}",
    "{word}.{word}",
    "{word}.{domain}",
    "www.{word}.{domain}/{word}",
    "{word}.{word} {word} {word}.{domain}",
    "{word}-{word} {word}_{word}#",
    "@{word}",
)

_PLACEHOLDER_VALUES = {
    "domain": ("com", "org", "net", "de", "fr", "es", "edu", "co.uk"),
    "country": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "NL"),
    "street": (
        "Avenue",
        "Ave",
        "Boulevard",
        "Drive",
        "Lane",
        "Road",
        "Rd",
        "Street",
        "St",
    ),
    "initial": string.ascii_uppercase,
}

# Without one of these prefixes, a name is indistinguishable from other capitalised words.
_NAME_PREFIXES = (
    "Mr. ",
    "Mrs. ",
    "Ms. ",
    "Dr. ",
    "Prof. ",
    "Mr ",
    "Dear ",
    "my name is ",
    "Name: ",
)

# Punctuation placed immediately before and after a value.
_SURROUNDING_PUNCTUATION = (
    [("", "")] * 5 + [("", mark) for mark in ".,;!"] + [("(", ")"), ('"', '"')]
)


def generate_synthetic_examples(
    lines: Sequence[str], count: int, seed: int = 0
) -> Iterator[Example]:
    """Yield examples by inserting an entity or hard negative between words of PII-free lines."""
    rng = random.Random(seed)
    for i in range(count):
        line = (
            lines[i % len(lines)]
            if lines
            else _fill_template("{Word} {word} {word} {word}.", rng)
        )
        words = line.split(" ")
        insert_at, (opening, closing) = rng.randint(0, len(words)), rng.choice(
            _SURROUNDING_PUNCTUATION
        )
        kind = rng.choice(list(_ENTITY_TEMPLATES)) if rng.random() < 0.6 else None
        name_prefix = rng.choice(_NAME_PREFIXES) if kind == "name" else ""
        prefix = " ".join([*words[:insert_at], opening + name_prefix])
        value = _fill_template(
            rng.choice(_ENTITY_TEMPLATES.get(kind, _NEGATIVE_TEMPLATES)), rng
        )
        if not kind and rng.random() < 0.2:
            value = " ".join([value] * rng.randint(2, 4))
        text = prefix + value + " ".join([closing, *words[insert_at:]])
        yield text, [Span(kind, len(prefix), len(prefix) + len(value))] if kind else []


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_value(placeholder: re.Match) -> str:
        word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        match placeholder[1]:
            case None:
                return rng.choice(string.digits)
            case "word":
                return word
            case "Word":
                return word.capitalize()
            case "octet":
                return str(rng.randrange(rng.choice((10, 100, 256, 256))))
            case "number":
                return str(rng.randrange(1, 10 ** rng.randint(1, 4)))
            case "hex":
                return rng.randbytes(rng.randint(4, 20)).hex()
        return rng.choice(_PLACEHOLDER_VALUES[placeholder[1]])

    return re.sub(r"#|\{(\w+)\}", generate_value, template)
