"""Small synthetic corpora and pure-Python reference implementations of several operators."""

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from hazecast.operators.frames import records_to_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th he in er an re on at nd ing".split(),
    "de": "sch ung keit ein ver ge ach pf tz ü".split(),
    "fr": "eau oi é è ç ou que ment aux ier".split(),
}

# Synthetic edge cases: null, empty and blank text, unusual whitespace and characters, and literal special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "  Ünïcödé é ΣΑΣ İ 語 🦜 x\vy\fz\x00\x1f ",
    "it's <|endoftext|> 12.5%\r\n\r\n*** <s>",
]


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark: SparkSession, docs: Iterable[str | dict | None]) -> DataFrame:
    """Build a documents DataFrame from texts or partial records; ``doc_id`` defaults to the zero-based index."""
    records = (doc if isinstance(doc, dict) else {"text": doc} for doc in docs)
    return records_to_df(
        spark,
        [{"doc_id": doc_id} | record for doc_id, record in enumerate(records)],
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with intermediate or output columns, or require quoting."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in ("_input0", "_salt", "a.b", *names))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def encode_text(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}
