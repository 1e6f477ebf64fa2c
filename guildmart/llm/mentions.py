"""Synthetic training examples for the PII tagger, for corpora without annotated spans.

Fake names, keys and phone numbers are inserted into corpus text, once with a context cue and optionally again
without one. Similar values with no PII cue are inserted as hard negatives, so the tagger learns to ignore them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from itertools import cycle, islice
from random import Random

from guildmart.llm.skip_chain import Span

# Context templates that introduce each entity type.
PII_TEMPLATES = {
    "name": (
        "my name is {}|Name: {}|Author: {}|Mr. {}|Mrs. {}|Ms. {}|Dr. {}|Dear {},|signed by {}|contact {} at|"
        "Regards, {}|Herr {}|Frau {}|mein Name ist {}|Monsieur {}|Madame {}|je m'appelle {}|señor {}|señora {}|"
        "me llamo {}"
    ).split("|"),
    "secret": (
        'token = "{}"|api_key = "{}"|secret = "{}"|password = "{}"|"token": "{}"|token={}|key={}|token: {}|key: {}|'
        "password={}|password: {}|Bearer {}"
    ).split("|"),
    "local_phone": (
        "call {}|call me at {}|phone: {}|Tel. {}|Tel: {}|mobile {}|fax {}|Telefon {}|teléfono {}"
    ).split("|"),
}
# Contexts in which values of the same format are not PII.
NEGATIVE_TEMPLATES = {
    "name": "{}|{}|{}|in {}|the {} License|Chapter: {}|the sky is {}|made by {}".split(
        "|"
    ),
    "secret": 'commit {}|checksum: {}|id = "{}"|sha1={}|{}'.split("|"),
    "local_phone": "order {}|ISBN {}|invoice: {}|{}|{}".split("|"),
}
# Formats for phone numbers and other numbers; # is a digit placeholder.
_PHONE_FORMATS = (
    "###-###-####",
    "### ### ####",
    "###.###.####",
    "###-####",
    "0## #######",
    "0# ## ## ## ##",
)
_NUMBER_FORMATS = (
    "#",
    "##",
    "####",
    "#.#",
    "####-##-##",
    "###.##.#.###",
    "##.###.###.##",
    "################",
    "#,###",
)

_DEFAULT_BACKGROUND_TEXT = "The workshop opens in the morning. It sells bowls and scarves, and the makers are there to talk."
_WORDS_PER_EXAMPLE = 120


def generate_synthetic_examples(
    backgrounds: Sequence[str], count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` reproducible (text, spans) examples, each from an excerpt of a background text."""
    rng = Random(seed)
    # Strip digits so that real keys or numbers in the background text are not mislabeled as non-PII.
    word_lists = [
        re.sub("[0-9]", "", text).split(" ")
        for text in (*backgrounds, _DEFAULT_BACKGROUND_TEXT)
        if text
    ]
    return [_generate_example(words, rng) for words in islice(cycle(word_lists), count)]


def _generate_example(words: list[str], rng: Random) -> tuple[str, list[Span]]:
    start = rng.randrange(max(len(words) - _WORDS_PER_EXAMPLE, 1))
    parts = [(word, "", None, "") for word in words[start : start + _WORDS_PER_EXAMPLE]]

    def insert_mention(template: str, value: str, kind: str | None) -> None:
        prefix, suffix = template.split("{}")
        if rng.random() < 0.1:
            prefix, value = prefix.upper(), value.upper()
        parts.insert(rng.randint(0, len(parts)), (prefix, value, kind, suffix))

    insert_mention("{}", _fill_random_digits(rng.choice(_NUMBER_FORMATS), rng), None)
    if rng.random() < 0.3:
        # Hard negative: long runs of capitalized words (headings, all caps, repeated words) are not names.
        heading = " ".join(
            rng.choices(
                rng.choices(words, k=rng.choice([1, 3, 20])), k=rng.randint(4, 12)
            )
        )
        insert_mention(
            "{}", rng.choice([heading.title(), heading.title(), heading.upper()]), None
        )
    for templates in (
        PII_TEMPLATES,
        PII_TEMPLATES,
        NEGATIVE_TEMPLATES,
        NEGATIVE_TEMPLATES,
        NEGATIVE_TEMPLATES,
    ):
        value_type = rng.choice(["name", "name", "secret", "local_phone"])
        value, kind = _generate_fake_value(value_type, rng), (
            value_type if templates is PII_TEMPLATES else None
        )
        insert_mention(rng.choice(templates[value_type]), value, kind)
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            insert_mention(
                "{}",
                (
                    rng.choice([value, value.split()[-1]])
                    if value_type == "name"
                    else value
                ),
                kind,
            )

    text, spans = "", []
    for prefix, value, kind, suffix in parts:
        if kind:
            spans.append(
                Span(
                    kind, len(text) + len(prefix), len(text) + len(prefix) + len(value)
                )
            )
        text += f"{prefix}{value}{suffix} "
    return text, spans


def _generate_fake_value(value_type: str, rng: Random) -> str:
    if value_type == "local_phone":
        return _fill_random_digits(rng.choice(_PHONE_FORMATS), rng)
    if value_type == "secret":
        alphabet = string.digits + rng.choice(["abcdef", string.ascii_letters])
        return "".join(rng.choices(alphabet, k=rng.choice([12, 20, 32, 40]))) + "7"
    names = (
        "".join(rng.choices(string.ascii_lowercase, k=6))
        for _ in range(rng.randint(1, 2))
    )
    return " ".join(names).title()


def _fill_random_digits(number_format: str, rng: Random) -> str:
    return re.sub("#", lambda _: rng.choice(string.digits), number_format)
