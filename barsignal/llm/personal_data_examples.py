"""Generate synthetic labelled PII examples for training ``personal_data`` without manual annotations.

Synthetic values in common formats are inserted into corpus excerpts, so the tagger also learns the corpus's
ordinary text. Hard negatives that resemble PII, such as dates and version numbers, are inserted without a label.
"""

import re
import string
from random import Random

from pyspark.sql import DataFrame

from barsignal.llm.batches import text_to_bytes
from barsignal.llm.samples import bounded_sample
from barsignal.llm.words import decoded
from barsignal.small_tables import create_small_df

#: Templates by PII kind, with ``None`` for hard negatives. ``#`` is a digit, ``~`` a word, ``^`` a capitalised word
#: and ``%`` a hexadecimal string. Text before a ``|`` is a prefix that is excluded from the labelled span.
FORMATS = {
    "email": (
        "~@~.com",
        "~.~@~.org",
        "~.##@~#.~.com",
        "~_~##@~.net",
        "^.^@~.~",
        "~ at ~ dot com",
        "~.~ at ~ dot org",
        "~ [at] ~ [dot] com",
        "~(at)~.net",
        "~ (at) ~ (dot) org",
        "~ @ ~.com",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ### ### ####",
        "+## # ## ## ## ##",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "#-###-###-####",
        "phone: |### ### ####",
        "Tel. |#### ######",
        "call |##########",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "card |#### ###### #####",
    ),
    "ip": (
        "##.###.###.##",
        "###.###.#.#",
        "###.##.##.###",
        "#.##.###.###",
        "###.###.###.###",
        "##.#.##.##",
    ),
    "ssn": ("###-##-####", "SSN: |###-##-####", "ssn |### ## ####"),
    "name": (
        "Mr. |^",
        "Mrs. |^ ^",
        "Dr. |^ ^",
        "Ms |^ ^",
        "Prof. |^",
        "Herr |^",
        "Madame |^ ^",
        "Sra. |^ ^",
    ),
    "address": (
        "### ^ Street",
        "## ^ Avenue",
        "#### ^ ^ Road",
        "# ^ Lane",
        "## rue ^",
        "Calle ^ ##",
    ),
    None: (
        "####",
        "##",
        "#",
        "###",
        "#####",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##:##",
        "Version #.#.",
        "$#,###.##",
        "#,###,###",
        "(####)",
        "####-####",
        "###-###",
        "ISBN ###-#-##-######-#",
        "~=%",
        '~ = "%"',
        "%",
        "^ ^",
        "^ ^ ^",
        "^ ^, ~ #.",
        "^-^ #.#.",
        "## ^",
        "at ~",
        "~.com",
        "https://~.~.org/~",
        "@~",
        "the street",
        "#.##.#",
        "at at",
        "~ at ~",
        "dot ~",
    ),
}

_CONTEXT_WORDS = 16


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = 6000,
    max_docs: int = 1000,
    max_bytes: int = 4 << 20,
    text_col: str = "text",
) -> DataFrame:
    """Return a DataFrame of ``text`` and ``spans`` that is deterministic for a given corpus.

    Contexts are sampled from at most ``max_docs`` documents and ``max_bytes`` of text. Words containing a digit or
    an ``@`` are dropped, since they may be unlabelled PII. An empty corpus yields values without context.
    """
    sample = bounded_sample(
        docs.select(text_to_bytes(text_col).alias("text")), max_docs, max_bytes
    )["text"].to_pylist()
    contexts = [
        re.findall(r"(?<!\S)[^\s\d@]{1,40}(?!\S)", decoded(text)) for text in sample
    ] or [[]]
    rng = Random(0)
    rows = [_generate_example(rng, rng.choice(contexts)) for _ in range(n_examples)]
    return create_small_df(
        docs.sparkSession,
        rows,
        "text string, spans array<struct<start int, end int, kind string>>",
    )


def _generate_example(
    rng: Random, context: list[str]
) -> tuple[str, list[tuple[int, int, str]]]:
    start = rng.randrange(len(context) + 1)
    parts = [("", word, None) for word in context[start : start + _CONTEXT_WORDS]]
    insert_pos = rng.randint(0, len(parts))
    for _ in range(rng.choice((0, 1, 1, 2))):
        kind = rng.choice([*FORMATS, None, None])
        prefix, _, value = rng.choice(FORMATS[kind]).rpartition("|")
        parts.insert(
            insert_pos,
            (
                prefix,
                re.sub("[#~^%]", lambda match: _fill_placeholder(rng, match[0]), value),
                kind,
            ),
        )
        insert_pos += rng.choice((1, 2, 5))
    text, spans = "", []
    for prefix, value, kind in parts:
        text += prefix + value
        if kind:
            spans.append((len(text) - len(value), len(text), kind))
            text += rng.choice(
                (
                    "",
                    "",
                    "",
                    "",
                    ".",
                    ",",
                    ")",
                    "!!",
                    rng.choice(string.punctuation) * 3,
                )
            )
        text += " "
    return text, spans


def _fill_placeholder(rng: Random, placeholder: str) -> str:
    if placeholder == "#":
        return rng.choice(string.digits)
    if placeholder == "%":
        return rng.randbytes(rng.choice((4, 9, 20))).hex()
    word = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
    return word.capitalize() if placeholder == "^" else word
