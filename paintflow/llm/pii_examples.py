"""Synthetic labelled sentences for training the PII tagger when no labelled dataset is available.

All words, names, numbers and credentials are randomly generated; none is real.
"""

from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from paintflow.llm.pii_patterns import Span
from paintflow.llm.word_shapes import CUE_WORDS

# Each placeholder in a template expands to one random character from its alphabet. In addition,
# "~" expands to a random lowercase word and "^" to a random capitalized word.
_PLACEHOLDER_ALPHABETS = {
    "9": digits,
    "A": ascii_uppercase,
    "X": ascii_uppercase + digits,
    "H": "0123456789abcdef",
    "?": ascii_letters + digits,
}
# (PII kind, value templates, contexts in which the value is PII). "_" marks the value's position.
_PII_TEMPLATES = (
    (
        "email",
        "~@~.~|~.~@~.~|~.99@~9.~.~|~99@~-~.~|^.^@~.~.~",
        "_|_|_|email: _|contact _|<_>",
    ),
    ("email", "~ [at] ~ [dot] ~|~(at)~.~|~.~ (at) ~ (dot) ~", "_|mail _"),
    (
        "ip",
        "199.99.9.199|99.199.199.99|19.9.9.9|199.199.99.9",
        "_|_|_|from _|host _|ip: _",
    ),
    ("ip", "HHHH:HHH:HHHH:H:HHHH:HHHH:HH:HHHH|HHHH:HHH::HHHH:HHHH", "_|server _"),
    (
        "card",
        "4999999999999999|5999 9999 9999 9999|4999-9999-9999-9999",
        "_|_|card _|visa: _",
    ),
    ("card", "3999 999999 99999|399999999999999", "_|credit card _"),
    (
        "phone",
        "+9 (999) 999-9999|+99 99 9999 9999|+99999999999|+99 999 9999999",
        "_|_|_|call _",
    ),
    (
        "phone",
        "(999) 999-9999|999-999-9999|999.999.9999|09 99 99 99 99",
        "_|_|phone _|fax: _",
    ),
    (
        "phone",
        "099 9999999|0999/999999|9999999999|999 999 9999",
        "tel. _|phone: _|mobile _|call _",
    ),
    ("national_id", "999-99-9999", "_|SSN _|social security number _"),
    ("national_id", "999999999|A99999999", "SSN: _|passport no. _|passport _"),
    (
        "bank_account",
        "AA99 9999 9999 9999 9999 99|AA99 AAAA 9999 9999 9999 99",
        "_|IBAN _",
    ),
    (
        "bank_account",
        "AA99999999999999999999|9999999999",
        "IBAN: _|bank account _|account no. _",
    ),
    (
        "secret",
        "H" * 40 + "|" + "H" * 18 + "|" + "?" * 32,
        'token = "_"|api_key=_|Bearer _',
    ),
    (
        "secret",
        "H" * 18 + "|????????9|^9999|" + "?" * 14,
        "password=_|password: _|secret = '_'",
    ),
    ("secret", "AAAA" + "X" * 15 + "9", "_|_|access key _"),
    ("name", "^|^ ^", "Mr. _|Mrs. _|Ms. _|Dr. _|Prof. _|Herr _|Frau _|Mme _|Sra. _"),
    ("name", "^ ^", "Dear _,|Name: _|my name is _|Regards, _"),
)
# Negative examples: numbers and codes that are not PII.
_NON_PII_TEMPLATES = (
    "9|99|999|9999|99999|999999|9.9|9.99|99.9%|9,999|9,999,999|$99.99|99 999|9999-99-99|99/99/9999|"
    "99.99.9999|99:99|99:99:99|9999-9999|99-99|999-999|(9999)|[99]|+9|+99.9|-9|9 + 9 = 99|v9.9.9|"
    "9.99.9|version 9.9.|^, Version 9.9.|AA AA-AA 9.9.|section 9.9.9|page 999|order 99999999|"
    'isbn 999-9-99-999999-9|build 9999999999|AA-999|A9|~9|9~|~=9|~ = "~"|~.~|~.~.~|@~|~-~|~_~|'
    "https://~.~/~/999|^ ^|^ ^ ^|^: ^|AAA|AAAAAAA|AAAAAAAAAAAAAAAAAAAA|~~~|~~~~|^~~|"
    "commit " + "H" * 40
).split("|")
_PUNCTUATION = (".", ".", ".", ",", ",", ",", ":", ";", "?", "!")
_NOISE_TOKENS = (" |", "!!", "###", "***", "$$$", "%%%", "&&&", " -")


def generate_example_sentences(
    count: int = 2_000, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate sentences of random words and non-PII numbers, most with one labelled PII span."""
    rng = Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    sep = rng.choice(_NOISE_TOKENS) + " " if rng.random() < 0.2 else " "
    before = _generate_filler(rng, sep)
    after = _generate_filler(rng, sep)
    if rng.random() < 0.3:
        return (
            before + _fill_template(rng, rng.choice(_NON_PII_TEMPLATES)) + sep + after,
            [],
        )
    kind, templates, contexts = rng.choice(_PII_TEMPLATES)
    value = _fill_template(rng, rng.choice(templates.split("|")))
    prefix, _, suffix = rng.choice(contexts.split("|")).rpartition("_")
    suffix = suffix or rng.choice(("", "", "", ".", ","))
    start = len(before + prefix)
    return before + prefix + value + suffix + sep + after, [
        Span(kind, start, start + len(value))
    ]


def _generate_filler(rng: Random, sep: str) -> str:
    words, is_uppercase = [], rng.random() < 0.1
    for _ in range(rng.randrange(7)):
        random_value = rng.random()
        if random_value < 0.1:
            word = _fill_template(rng, rng.choice(_NON_PII_TEMPLATES))
        else:
            word = rng.choice(CUE_WORDS) if random_value < 0.2 else _generate_word(rng)
            if random_value > 0.9 or (words and words[-1].endswith(".")):
                word = word.capitalize()
        words.append(word + (rng.choice(_PUNCTUATION) if rng.random() < 0.2 else ""))
    if rng.random() < 0.1:
        words += words[-1:] * rng.randrange(2, 12)
    text = "".join(word + sep for word in words)
    return text.upper() if is_uppercase else text


def _fill_template(rng: Random, template: str) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "~^":
            return (
                _generate_word(rng).capitalize() if char == "^" else _generate_word(rng)
            )
        return rng.choice(_PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))


def _generate_word(rng: Random) -> str:
    return "".join(rng.choices(ascii_lowercase, k=round(rng.triangular(0.6, 14, 3))))
