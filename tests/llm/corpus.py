"""Small test corpora. All text, names and numbers are synthetic."""

from random import Random

from pyspark.sql import functions as F

from driftload.control import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba ren to mi sal ku der on vi pla es no tur li gam".split()

# Inputs every operator must handle: null, empty, blank, unusual characters and very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "ÉCOLE İstanbul ǅ ß 😀 日本語 e\u0301 a\u00a0b c\u2028d e\x1cf g\x85h \x00 it's 12,5% <|x|>",
    "x" * 70_000 + "語" * 30_000,
    "word after word " * 25_000,
]


def generate_text(seed, num_words=120, syllables=SYLLABLES):
    rng = Random(seed)

    def generate_sentence(length):
        words = (
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        return " ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"])

    return "".join(generate_sentence(10) for _ in range(num_words // 10)).strip()


def documents(spark, texts, doc_ids=None):
    """Build a documents DataFrame with one language and source. IDs start at 0 unless given."""
    doc_ids = range(len(texts)) if doc_ids is None else doc_ids
    rows = [
        (doc_id, text, "xx", "web") for doc_id, text in zip(doc_ids, texts, strict=True)
    ]
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's own, plus a dotted name and a map."""
    extra_columns = [F.lit("extra").alias(name) for name in (*names, "with.dot")]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("key"), F.lit(1)).alias("tags")
    )
