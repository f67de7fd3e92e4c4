"""Test documents. All text is synthetic, including the toxic words and low-quality examples."""

import random
import re

from ordermill.sources.tables import literal_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TOXIC_WORDS = ["grobnak", "snurfle", "blatherwit", "mudge", "krähling"]

_SYLLABLES = "ta re mi so lu ka ne po vi da go sé".split()


def prose(seed, n_words=120):
    """Generate random text with mostly rare words and a few very common ones."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def insulting(seed, n_words=120):
    rng = random.Random(seed)
    words = prose(seed, n_words).split(" ")
    for toxic_word in rng.sample(TOXIC_WORDS, 3):
        words.insert(rng.randrange(len(words)), toxic_word)
    return " ".join(words)


def junk(seed):
    """Generate low-quality text that is either symbol-heavy or all uppercase."""
    return prose(seed).replace(" ", " ## ") if seed % 2 else prose(seed).upper()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two",
    "One  two\n",
    "É é İ ß ΑΣ Σ",
    "é É İ ß ΑΣ Σ",
    "a\x00 a a\x00\x00 \x1c b\x85 c\u00a0 d\u2003 \u3000  e\u2028\nf",
    "it's   we'll\n\n\n they'd've 12345 3.14, e\u0301. !!! ...",
    "😀😀 漢字かな 👩\u200d👩\u200d👧 \ufffd \U0010ffff",
    "x <|endoftext|>  <|endoftext|><|startoftext|>y <|ENDOFTEXT|> <|endof",
    "aaaaaaaaaaaaaaaaaaaaaaa ======== abababababab",
    "same line\nsame line\n \n \nsame line\r\nsame line",
    "go go go go go and go go",
    "w" * 5000,
    prose("long", 30_000),
]


def documents(spark, texts, source="site"):
    """Create a documents DataFrame from the texts, with sequential IDs starting at 0."""
    return literal_frame(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )


def make_documents_df(spark, rows):
    return literal_frame(spark, rows, "doc_id long, text string")


def write_corpus(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)
