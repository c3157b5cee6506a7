"""Benchmark items in documents. The items and texts are made up for the tests."""

from clickstar.llm.decontamination import benchmark_leaks


def leaks(spark, items: list[str], texts: list[str]) -> list[tuple[int, int]]:
    tables = [spark.createDataFrame(list(enumerate(t)), f"{name} long, text string") for name, t in (("item_id", items), ("doc_id", texts))]
    return sorted((r.doc_id, r.item_id) for r in benchmark_leaks(tables[1], tables[0]).collect())


def test_benchmark_items_full_of_numbers_are_found(spark):
    series = "Continue 3 6 9 12 and 15 18 21 then 24 27 30"
    items = ["Compute 12 + 7 * 3 - 5 =", series]
    texts = ["Try this: Compute 12 + 7 * 3 - 5 = 28", "Compute 12 + 7 * 4 - 5 =", series.replace("3", "4"), "So " + series]
    assert leaks(spark, items, texts) == [(0, 0), (2, 1), (3, 1)]


def test_benchmark_items_are_found_with_other_names_at_sentence_starts(spark):
    item = "Maria buys 12 apples at the market. Maria gives 5 of them to her brother and keeps the rest for tomorrow."
    other = "The old bridge was built by hand from grey stone over many years. The river under it is deep and cold in winter and warm in summer."
    texts = [item.replace("Maria", "Lena"), item.replace("Maria", "Lena", 1).replace("Maria", "Anna"), other.replace("The old", "This old")]
    assert leaks(spark, [item, other], texts) == [(0, 0), (2, 1)]
