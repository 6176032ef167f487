import hashlib
import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return f"file://{tmp_path}"


#: Made-up texts for edge cases: null, empty, blank, no letters, repeats, several scripts.
ODD_TEXTS = [
    None, "", "   ", " \t\n ", "123 456", "a", "The end.", "The end.", "naïve café – déjà vu",
    "漢字かな交じり文", "emoji 😀😀", "x" * 5000, "word " * 3000, "tabs\tand\r\nlines \n  and   gaps ",
    "nul\x00byte and \x1c separators",
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd texts with sources and languages that are sometimes null."""
    rows = [
        (i, text, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", i)
        for i, text in enumerate(ODD_TEXTS)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture(scope="session")
def sha():
    return lambda data: hashlib.sha256(data).hexdigest()
