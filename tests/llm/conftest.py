import os

import pytest


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="session")
def odd_texts():
    """Texts made up to be awkward: nulls, blanks, repeats, long runs, several scripts."""
    return [
        None, "", " ", "\n", "a", "a", "The cat sat on the mat.", "The cat sat on the mat.", "x" * 3000, " " * 500 + "end", "don't we'll\n\n  they're  ",
        "日本語のテキスト、句読点。ここ", "naïve café — déjà vu 123 4567", "#$%&|<>*" * 40, "tab\tand\x0bfeed\x0c\r\nline", "word " * 900, "😀😀 é   x", "<s></s>",
    ]


@pytest.fixture(scope="session")
def documents(spark, odd_texts):
    """The odd texts as documents, with extra columns whose names the operations use themselves."""
    rows = [(i, t, ["b", None, "a"][i % 3], i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, hash long").repartition(3)
