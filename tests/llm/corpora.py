"""Small test corpora and reference implementations for verifying the operators.

All texts are synthetic, including the deliberately malformed ones.
"""

import os
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.sources.inputs import inline_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\x0b\x0c\r ",
    "one",
    "  padded  words \n\n\nand lines\n",
    "no\u00a0break\u2003space \u2028 and \x85 \x1c \u1680 separators \u3000x",
    "ÀÉÎ İstanbul ΟΔΟΣ straße ǅ e\u0301 \u0301 ﬁ",
    "emoji 🚗🇪🇸 \U0010ffff nul\x00byte \ufeff\ufffd",
    "漢字かなカナ 한글 عربى हिन्दी ไทย",
    "it's they'll I'VE 'twas 12345 ½ x.y,z!? a***b (c).",
    "a \n<|endoftext|> b<|endoftext|><|startoftext|>c <|ENDOFTEXT|> <|endof",
    "a" * 301,
    "back\\slash <\\|im_end|> <\\\\| <| |>",
]


def random_text(num_words: int, seed: int = 0, vocabulary: int = 5000) -> str:
    """Generate alphabetic words, sampled uniformly to avoid accidentally repeated phrases."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "etaoinshrd")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return inline_table(spark, list(enumerate(texts)), "doc_id long, text string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect the rows in ascending key order, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))


def read_sample_rows(folder: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table as a list of dicts."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``n`` consecutive words."""
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def remove_repeated_ngrams(texts: Sequence[str | None], n: int) -> list[list[str]]:
    """Return each text's words, excluding those in any n-gram that repeats in the corpus."""
    word_lists = [split_words(text) for text in texts]
    counts = Counter(ngram for words in word_lists for ngram in word_ngrams(words, n))
    filtered_texts = []
    for words in word_lists:
        starts = [
            i for i, ngram in enumerate(word_ngrams(words, n)) if counts[ngram] > 1
        ]
        removed_indices = {start + offset for start in starts for offset in range(n)}
        filtered_texts.append(
            [word for i, word in enumerate(words) if i not in removed_indices]
        )
    return filtered_texts


def digest(text: str) -> str:
    """Return the SHA-256 hex digest of the text."""
    return sha256(text.encode()).hexdigest()


def vocabulary_path(name: str) -> Path:
    """Return the path to a public tokenizer file in ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_tokenizer(name: str) -> Tokenizer:
    """Load a reference tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(str(vocabulary_path(name)))
