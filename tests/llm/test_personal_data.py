"""Numbers repeated in another form. All numbers are made up for the tests."""

from clickstar.llm.personal_data import find_personal_data, mask_personal_data


def test_a_known_number_is_masked_in_every_form(spark):
    """However many numbers of that form the corpus holds that no known mention speaks for."""
    first = "Call +1 (555) 123-4567 today. " + "Or try 555-123-4567 again. " * 10 + "Not 555-987-6543, and 12 of 30."
    rows = [(0, first)] + [(i, f"part 555-{i % 900 + 100}-{1000 + i} of 30") for i in range(1, 3000)]
    docs = spark.createDataFrame(rows, "id long, text string")
    found = {r.id: r.text for r in mask_personal_data(docs).collect()}
    assert found[0] == "Call [PHONE] today. " + "Or try [PHONE] again. " * 10 + "Not 555-987-6543, and 12 of 30."
    assert all(found[i] == text for i, text in rows[1:])


def test_long_texts_and_long_numbers(spark):
    """Numbers with very many zeros, long runs of digits, and very many addresses in one text."""
    many = " ".join(f"user{i}@example.org" for i in range(20_000))
    rows = [(1, "0" * 5000 + ".1.1.1"), (2, "1" * 200_000), (3, many), (4, None), (4, "")]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, len(r.known)) for r in found) == [(1, 1), (2, 0), (3, 20_000), (4, 0), (4, 0)]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
