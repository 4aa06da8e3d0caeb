"""The whole corpus pipeline on small made-up documents, odd rows and columns included."""

import random

import pytest

import corpus_pipeline
from basketry.llm import near_texts, surrogates

RUDE = "grumblewit fopdoodle muckspout".split()


def prose(rnd, n):
    return " ".join("".join(rnd.choice("abcdefghij") for _ in range(rnd.randint(2, 7))) for _ in range(n))


def test_unrelated_texts_stay_where_a_near_copy_has_their_id(spark):
    rnd = random.Random(1)
    first, other = prose(rnd, 120), prose(rnd, 120)
    rows = [(3, first, 1.0), (5, first + " end", 2.0), (5, other, 3.0), (None, "short", 4.0), (None, None, 5.0), (6, "", 6.0)]
    kept = near_texts.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, score double")).collect()
    assert {r.score for r in kept} in ({1.0, 3.0, 4.0, 5.0, 6.0}, {2.0, 3.0, 4.0, 5.0, 6.0})


def test_pipeline_keeps_clean_documents(spark, scratch):
    rnd = random.Random(4)
    rows = []
    for i in range(400):
        # Made-up insults mark the toxic half.
        text = prose(rnd, 60).split()
        for at in range(0, 60, 9) if i % 2 else []:
            text[at] = rnd.choice(RUDE)
        rows.append((i, " ".join(text), "en", -1.0))
    clean = [r[1] for r in rows if not r[0] % 2]
    rows += [(1000, clean[0], "en", 1.0), (1001, clean[1] + " end", "en", 1.0), (1002, "password = Abcd1234Efgh5678 " + prose(rnd, 60), None, 1.0), (1003, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not {i for i in found if i < 400 and i % 2}
    assert {1002, 1003} <= found
    # Of each pair of copies one stays.
    assert len(found & {0, 1000}) == 1 and len(found & {2, 1001}) == 1
    assert set(range(4, 400, 2)) <= found


@pytest.mark.parametrize("kind,values", [
    ("name", ["Ng", "Li", "Schmidt", "Anna", "Wu", "Oe", "Xi"]),
    ("phone", ["+49 30 1234567", "01 23 45 67 89", "11"]), ("ip", ["10.0.0.1"]), ("email", ["a@b.de"]), ("card", ["4111 1111 1111 1111"]),
])
def test_no_surrogate_equals_its_value(kind, values):
    for n in range(200):
        for value in values:
            assert surrogates.surrogate(kind, value, str(n).encode()).casefold() != value.casefold()


def test_spellings_of_one_value_share_a_surrogate():
    def digits(value):
        return "".join(filter(str.isdigit, surrogates.surrogate("phone", value, b"k")))

    assert digits("+49 30 1234567") == digits("+49301234567") == digits("+49 (30) 123-45-67")
    assert surrogates.surrogate("name", "SCHMIDT", b"k") == surrogates.surrogate("name", "Schmidt", b"k").upper()


def test_months_are_not_people():
    text = "Dr May came in May 2021. May said no; on 3 May she left."
    assert [start for start, _, kind in surrogates.find(text) if kind == "name"] == [3, 25]
