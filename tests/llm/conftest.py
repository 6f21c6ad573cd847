import pytest

# Rows made up for the tests: odd ids, nulls, empty and repeated texts, and columns whose
# names clash with those the operators return.
ODD_SCHEMA = ("doc_id bigint, text string, lang string, source string, n_chars bigint, "
              "score double, _text_sha256 string, size int, "
              "_mix_times int, _mix_id int, _mix_source string, _label int, _label_id int")
LONG = " ".join(f"word{i * 7919 % 1009}" for i in range(30_000))
ODD_ROWS = [
    (1, "Some plain text about nothing in particular.", "en", "a"),
    (2, "some plain TEXT about nothing in particular.", "en", "a"),
    (3, None, None, None), (4, "", "en", "b"), (5, "  \t\n ", "en", "b"),
    (6, LONG, "en", "a"), (7, LONG.upper(), "en", None), (8, "x" * 50_000, "en", "c"),
    (9, "É é ß 漢字 \U0001F600 \x1c \x85 ​ end", None, "c"), (9, "the same id again", "en", "c"),
    (10, "a repeated row", "en", "b"), (10, "a repeated row", "en", "b"),
    (None, "a row without an id", "en", "a"),
]


@pytest.fixture(scope="session")
def odd(spark):
    return spark.createDataFrame([(*r, 0, 0.5, "x", 1, 3, 4, "y", 5, 6) for r in ODD_ROWS], ODD_SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_rows(odd):
    return odd.limit(0)
