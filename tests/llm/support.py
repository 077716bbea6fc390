"""Helpers for small test corpora. All texts, names, numbers and credentials in them are synthetic."""

from random import Random

from barsignal.small_tables import create_small_df

SYLLABLES = {
    "en": ["th", "er", "on", "an", "ing", "st", "ly", "wh", "ea"],
    "de": ["sch", "ei", "ung", "keit", "ü", "pf", "ch", "ge", "tz"],
    "ru": ["ов", "ни", "ста", "ль", "пр", "ый", "же", "ко", "щи"],
}


def generate_text(rng: Random, n_words: int, language: str = "en") -> str:
    """Generate random pseudo-words from the syllables of the given language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def create_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from (id, text) pairs or plain texts, which get their index as the id."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return create_small_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )


def collect_by_doc_id(df, *columns):
    """Collect the columns in ``doc_id`` order, as values for a single column or tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [column.to_pylist() for column in table.columns[1:]]
    return values[0] if len(columns) == 1 else list(zip(*values))


def extract_span_texts(text, spans):
    """Return a (kind, substring) pair for each span."""
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]
