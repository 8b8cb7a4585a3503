"""Small test corpora. All text is synthetic."""

import random

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "identity row ROW_ node size score kept keep_id start length offset rest kind value "
    "sources drawn_for tokenizer n_tokens tie a.b"
).split()
_SYLLABLES = "ba ko ri tu men sal zö ñe lo wi an es".split()


def random_words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_prose(count, seed):
    return " ".join(
        word + "." * (i % 9 == 8) for i, word in enumerate(random_words(count, seed))
    )


def edge_case_rows():
    """Return rows covering nulls in each column, blank and long texts, and duplicate texts, rows and IDs."""
    short_text = random_prose(120, 1)
    long_text = random_prose(60_000, 2)
    return [
        (7, short_text, "en", "web"),
        (3, short_text.replace(" ", " \t\n"), "en", "books"),
        (3, random_prose(30, 3), "de", "books"),
        (None, short_text, "en", "web"),
        (None, random_prose(20, 4), None, None),
        (-5, None, None, "web"),
        (11, "", "en", None),
        (12, " \r\n", "en", "Web"),
        (2**62, long_text, "en", "web"),
        (14, long_text + " more", "en", "web"),
        *[(20, "One line, twice: <|endoftext|> İΣ 😀 J̌ ends\x00here", "fr", "books")]
        * 2,
    ]


def documents(spark, rows):
    """Create a documents DataFrame with an extra column for each conflicting name."""
    extra_columns = (f"map('x', 1) AS `{name}`" for name in CONFLICTING_COLUMNS)
    return frame(spark, DOCUMENTS_SCHEMA, *rows).selectExpr("*", *extra_columns)


def texts(spark, values):
    return documents(
        spark, [(doc_id, text, "en", "web") for doc_id, text in enumerate(values)]
    )


def null_last(value):
    return (value is None, value)
