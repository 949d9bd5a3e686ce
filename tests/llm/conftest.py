import pytest

from tests.conftest import data_root, spark

__all__ = ["data_root", "spark"]

#: Invented rows with NULLs in every column, repeated rows and keys, empty and
#: blank texts, one very long text, and columns named like the operators' own.
LONG = " ".join(f"w{i}" for i in range(60_000))
SHARED = " ".join(f"shared{i}" for i in range(50))
TEXTS = [
    (1, "A plain text. With two sentences!"), (2, "a PLAIN text. with two sentences!"), (2, "a PLAIN text. with two sentences!"),
    (3, None), (4, ""), (5, " \t\n "), (None, "no id here, but many words to tell apart from others"), (None, None),
    (6, LONG), (7, f"start one {SHARED} end one"), (8, f"other begin {SHARED} other end"), (9, "x" * 5000),
    (10, "İstanbul ΣΑΣ  café — 日本語 🙂 á\r\n\x1cend"), (11, "line here\nline here\nother\n" + "a b c d e " * 9),
]
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, row string, doc string,"
          " fingerprint string, suspect int, m double, starts int")


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if k % 3 else None, "s" if k % 4 else None, len(t or ""), "r", None, "f", k, 0.5, k)
            for k, (i, t) in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
