"""Generators for small synthetic test corpora."""

import random
from itertools import cycle

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "an ber chi do el fu ga hö in jo ka lé mi no or pa qui ra su ti".split()
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_id text_hash key words lines tokens cell weight bucket runs cuts node group root"
    " digest stratum n_words n_removed kept score probability selected metadata quality part ids"
).split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    """Generate `count` words of text, split into sentences and paragraphs."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=count)
    return "".join(
        word + sep for word, sep in zip(words(rng, count), separators)
    ).strip()


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text: all caps, symbol spam or a keyword list."""
    tokens = words(rng, count)
    return rng.choice(
        ["!! ".join(tokens).upper(), "### ".join(tokens), " | ".join(tokens)]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` edits, each replacing a random word with up to two random words."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(tokens))
        tokens[index : index + 1] = words(rng, rng.randint(len(tokens) == 1, 2))
    return " ".join(tokens)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) pairs that cover edge cases.

    Includes null, empty and very long texts, special characters, and null, extreme and
    duplicate IDs.
    """
    rng = random.Random("odd rows")
    duplicate_text = prose(rng, 70)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "One"),
        (9005, "one "),
        (9006, prose(rng, 30_000)),
        (9007, "x" * 20_000),
        (9008, "Ä b  c\x00d \x1f 𝔘ñ <|endoftext|>  <|endoftext|>\n\n 's  é "),
        (9009, "ha " * 700),
        (9010, duplicate_text),
        (9010, duplicate_text),
        (9011, prose(rng, 60)),
        (9011, prose(rng, 80)),
        (None, prose(rng, 90)),
        (None, prose(rng, 55)),
        (None, None),
        (-(2**63), prose(rng, 65)),
        (2**63 - 1, prose(rng, 75)),
    ]


def documents(spark, rows, partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs.

    Adds metadata columns containing nulls, plus extra columns to expose name collisions.
    """
    langs = cycle(["en", "de", None])
    sources = cycle([None, "web"])
    records = [
        (doc_id, text, lang, source, len(text) if text else None)
        for (doc_id, text), lang, source in zip(rows, langs, sources)
    ]
    df = spark.createDataFrame(records, DOCUMENT_SCHEMA).repartition(partitions)
    return df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS),
        "map(1, 2) AS `a.b`",
    )
