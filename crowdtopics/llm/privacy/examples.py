"""Synthetic training data for an unlabelled corpus, generated by inserting fake PII between its words.

Non-PII numbers are inserted without a label, as negative examples for the tagger.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from crowdtopics.llm.arrays import rows_to_batches
from crowdtopics.llm.corpus import bounded_sample, select_id_and_text
from crowdtopics.llm.privacy.patterns import KINDS, Span, passes_luhn

SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_EXAMPLE_SCHEMA = pa.schema({"text": pa.string(), "spans": SPANS_TYPE})
EXAMPLE_CHARS = 96

# Template placeholders: # is any digit, % a nonzero digit, ~ an integer up to 255 and * a word.
_VALUE_TEMPLATES = {
    "email": (
        "*@*.com",
        "*.*@*.org",
        "*.##@*#.*.com",
        "*_*#@*.co.uk",
        "*+*@*-*.de",
        "* [at] * [dot] com",
        "*.*(at)*(dot)org",
        "*[at]*.net",
        "*.* @ *.fr",
    ),
    "ip": ("~.~.~.~", "10.#.~.%#", "192.168.#.~"),
    "card": (
        "%###############",
        "%### #### #### ####",
        "%###-####-####-####",
        "%###.####.####.####",
        "3### ###### #####",
    ),
    "phone": (
        "+1 (%##) ###-####",
        "+%# %# #### ####",
        "+%#%#########",
        "+%#-%##-###-###",
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%##/#######",
    ),
    None: (
        "#",
        "%#",
        "%##",
        "19##",
        "20##",
        "(20##)",
        "%####",
        "%######",
        "%,###",
        "%#,###,###",
        "$%#.##",
        "%.#",
        "%.####",
        "v%.#.%#",
        "%.#.#",
        "20##-0%-1#",
        "1#.0%.20##",
        "1#/0%/19##",
        "1#:3#",
        "0%:4#:2#",
        "19##-20##",
        "20##-1#-2# 1#:0#",
        "%#-%##",
        "[%#]",
        "%# %# %#",
        "%#th",
        "*#",
        "*-%#",
        "* = %#",
        "@*",
        "*.*",
        "*_*_*",
        "https://*.com/*/%###",
        "www.*.org",
        "*/*/*#.txt",
        "*-*-*-*-20##",
    ),
}
_KEY_PREFIXES = ("", "", "", "key_", "sk-")
_KEY_ALPHABETS = (
    "0123456789abcdef",
    "0123456789ABCDEF",
    string.ascii_letters + string.digits,
)
_CONTEXT_TEMPLATES = ("{}",) * 8 + (
    "{}.",
    "{},",
    "({})",
    "<{}>",
    '"{}"',
    "{}!!",
    "{}***",
    "{}&&",
    "| {} |",
    "id: {}",
    "{};",
)
_KEY_CONTEXT_TEMPLATES = (
    'token = "{}"',
    'KEY = "{}"',
    "password: {}",
    "secret='{}'",
    "Bearer {}",
    "{}",
)


def generate_synthetic_examples(
    documents: DataFrame, max_documents: int = 1000, n_per_doc: int = 16
) -> DataFrame:
    """Generate ``(text, spans)`` rows using words from at most ``max_documents`` documents."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                rng, words = Random(str(doc_id)), extract_non_pii_words(text.as_py())
                yield from rows_to_batches(
                    (generate_example(words, rng) for _ in range(n_per_doc)),
                    _EXAMPLE_SCHEMA,
                )

    sample = bounded_sample(select_id_and_text(documents), "doc_id", max_documents)
    return sample.mapInArrow(generate_batches, from_arrow_schema(_EXAMPLE_SCHEMA))


def extract_non_pii_words(text: str) -> list[str]:
    """Return the text's words, excluding possible real PII, which would otherwise appear unlabelled in examples."""
    return [
        word
        for word in text.split()
        if len(word) < 30 and not re.search(r"[0-9@]", word)
    ] or ["text"]


def generate_example(words: Sequence[str], rng: Random) -> tuple[str, list[Span]]:
    """Generate a text of up to ``EXAMPLE_CHARS`` characters and its spans.

    The text consists of consecutive words interleaved with fake PII and non-PII values.
    """
    text = ""
    spans = []
    index = rng.randrange(len(words))
    word_probability = rng.choice((0.5, 0.7, 0.85))
    while True:
        kind, template, value = None, "{}", words[(index := index + 1) % len(words)]
        if rng.random() > word_probability:
            kind = rng.choice((*KINDS, "phone", None, None, None, None, None))
            template = rng.choice(
                _KEY_CONTEXT_TEMPLATES if kind == "secret" else _CONTEXT_TEMPLATES
            )
            value = _generate_value(kind, words, rng)
        if len(text) + len(template.format(value)) >= EXAMPLE_CHARS:
            return text.rstrip(), spans
        if kind:
            start = len(text) + template.index("{")
            spans.append(Span(kind, start, start + len(value)))
        text += template.format(value) + rng.choice("        \n")


def _generate_value(kind: str | None, words: Sequence[str], rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "*":
            return re.sub("[^a-z]", "", rng.choice(words).lower())[:10] or "name"
        return str(rng.randint(match[0] == "%", 255 if match[0] == "~" else 9))

    if kind == "secret":
        key = rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.choice((24, 32, 40, 48)))
        return rng.choice(_KEY_PREFIXES) + "".join(key)
    if kind == "ip" and rng.random() < 0.4:
        network = rng.getrandbits(48)
        host = rng.getrandbits(rng.choice((16, 48, 80)))
        return str(ipaddress.IPv6Address(network << 80 | host))
    value = re.sub(r"[#%~*]", fill_placeholder, rng.choice(_VALUE_TEMPLATES[kind]))
    if kind == "card":
        return next(
            value[:-1] + digit
            for digit in string.digits
            if passes_luhn(re.sub(r"\D", "", value[:-1]) + digit)
        )
    return value
