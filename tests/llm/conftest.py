"""Documents with the odd rows that every operator must take."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

LONG = " ".join(f"w{i % 997}x{i % 13}" for i in range(6000))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up texts: null, empty, blank, one word, repeated rows, very long, and a clashing column."""
    draw = random.Random(3)
    vocabulary = [f"{a}{b}" for a in ("ta", "Mo", "éch", "ri", "ño") for b in ("len", "ra", "", "stu", "ß.")]
    texts = [None, "", " \t\n", "one", "one", "a  b\n\nc ", "<|endoftext|> x", "日本 語 text 😀", LONG, LONG]
    texts += [" ".join(draw.choices(vocabulary, k=draw.randint(1, 160))) for _ in range(40)]
    rows = [(i, text, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "clash") for i, text in enumerate(texts)]
    rows.append(rows[-1])
    columns = "doc_id long, text string, lang string, source string, n_chars long, component string"
    return spark.createDataFrame(rows, columns)


@pytest.fixture(scope="session")
def vocabularies() -> Path:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return Path(os.environ["TOKENIZER_DIR"])
