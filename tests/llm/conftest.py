import pytest

WORDS = "the river ran past an old mill where two men sold bread and salt to people from far away towns".split()


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up texts: near copies, repeated and empty rows, nulls, odd white space, and a column that clashes with others' names."""
    story = " ".join(WORDS * 6)
    rows = [
        (1, story, "en"), (2, story, "en"), (3, story + " today", "en"), (3, story + " today", "en"),
        (4, "", "en"), (5, None, None), (6, " \t\n ", "en"), (7, "Äpfel  und\tBirnen ▁ 漢字 <s> </s>", "de"), (8, "12 34", None),
        (None, "a text that has no number", "en"), (9, "x" * 5000, None), (10, "Der Hund und die Katze schlafen unter dem Tisch " * 8, "de"),
        (11, " ".join(w[::-1] for w in WORDS * 5), "en"),
    ]
    return spark.createDataFrame([(*row, "mine") for row in rows], "doc_id long, text string, lang string, component string")
