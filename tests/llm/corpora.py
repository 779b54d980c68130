"""Small synthetic corpora for tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu é ñu öl".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "It's we'll they're 'S ''s I'd've",
    "naïve café 日本語のテキスト 🙂🙂 \u00a0\u2003x \x1c\x85",
    "a" * 3000,
    "\x00\x00 zero bytes \x00",
    "12 345.6 Ⅷ ½ <|endoftext|>  \n\n  end ",
]


def generate_prose(seed, n_words):
    """Generate synthetic sentences. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + ("." if rng.random() < 0.08 else "") for word in words)


def replace_random_words(text, seed, n_edits):
    """Replace `n_edits` randomly chosen words in the text with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def with_clashing_columns(docs_df, *output_columns):
    """Add columns that collide with operator output and temporary columns, plus a map column that needs quoting."""
    names = [
        *output_columns,
        "results",
        "row",
        "id",
        "doc",
        "draw",
        "to",
        "position",
        "features",
        "label",
        "text_hash",
    ]
    return docs_df.selectExpr(
        "*", *(f"'mine' AS {name}" for name in names), "map(1, array(2)) AS `a.b c`"
    )


def clashing_columns_preserved(rows):
    """Spot-check that the non-output columns added by `with_clashing_columns` are unchanged."""
    return all(
        row.results == row.row == row.id == row.features == "mine"
        and row["a.b c"] == {1: [2]}
        for row in rows
    )
