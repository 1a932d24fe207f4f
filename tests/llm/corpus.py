"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random
import re
import string

from tests.helpers import create_dataframe

VOCABULARY = [
    a + b
    for a in ("ta", "Lo", "é", "kür", "ни", "mo", "sen")
    for b in "abcdefghijklmno"
]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"block row rows part digest doc salt span terms".split(),
    *"score outcome categories statistics copies a.b".split(),
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing only A-Z if ``lower`` is set."""
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER if lower else {})
    )


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate random sentences with ``num_words`` words in total."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=num_words)
    return "".join(
        map(str.__add__, rng.choices(VOCABULARY, k=num_words), separators)
    ).strip()


def apply_random_edits(
    rng: random.Random, words: list, num_edits: int, fresh=lambda n: f"new{n}"
) -> list:
    """Apply ``num_edits`` random insertions, deletions or substitutions to a copy of ``words``."""
    words = list(words)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + num_deleted] = [fresh(rng.getrandbits(63))] * num_inserted
    return words


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and long texts, special characters, and duplicates."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 60)
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-3, "ONE"),
        (None, None),
        (None, generate_text(rng, 50)),
        (2**62, duplicate_text),
        (2**62, duplicate_text),
        (2**62, generate_text(rng, 45)),
        (-2, "no break space \x00 nul \x1c 😀 é İß " * 9),
        (-8, "x" * 70_000),
        (-9, "echo " * 300),
        (-10, generate_text(rng, 30_000)),
    ]


def documents(spark, rows):
    """Create a three-partition DataFrame of (id, text) rows plus columns with conflicting names."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *(f"`{name}` int" for name in CONFLICTING_COLUMN_NAMES),
        ]
    )
    padded_rows = [
        (*row, *[i or None] * len(CONFLICTING_COLUMN_NAMES))
        for i, row in enumerate(rows)
    ]
    return create_dataframe(spark, padded_rows, schema).coalesce(3)
