"""The questions here are made up for the tests."""

from redeemkit.llm import decontaminate

ITEMS = [
    (1, "Yesterday Tom had 12 apples and gave 5 apples to Ann. Then Tom walked 3 km home with Ann. How many apples does Tom have left now?"),
    (2, "Which river flows through the old capital of that small northern country in spring?"),
    (3, "too short"), (4, None), (2, "Which river flows through the old capital of that small northern country in spring?"),
]
FILLER = "some words before the passage that nobody ever asked about. "


def found(table, rows, items=ITEMS):
    docs = table(rows, "doc_id long, text string, item_id string")
    return {(r.doc_id, r.item_id) for r in decontaminate.find_benchmark_items(docs, table(items, "item_id long, text string")).collect()}


def test_finds_questions_with_other_values(table):
    other = ITEMS[0][1].replace("Tom", "Bob").replace("Ann", "Eve").replace("12", "40").replace("5", "8").replace("3 km", "7 miles")
    mixed = other.replace("Then Bob", "Then Max", 1)
    rows = [
        (10, FILLER + ITEMS[0][1] + " " + FILLER, ""), (11, FILLER + other, ""), (12, FILLER + mixed, None),
        (13, ITEMS[1][1].upper().replace("?", " !!"), ""), (14, FILLER * 500, ""), (15, None, ""), (16, "", ""), (None, ITEMS[1][1], ""),
        (17, "Which river flows through the old town?", ""), (18, ITEMS[1][1], ""), (18, ITEMS[1][1], ""),
    ]
    assert found(table, rows) == {(10, 1), (11, 1), (13, 2), (18, 2)}


def test_finds_copies_in_any_case(table):
    rows = [(10 * i + k, change(text), "") for i, text in ITEMS[:2] for k, change in enumerate((str.upper, str.title, str.lower))]
    assert found(table, rows) == {(10 * i + k, i) for i in (1, 2) for k in range(3)}


def test_one_changed_name_does_not_hide_a_copy(table):
    item = "At noon the young baker Tom opened his shop near the old bridge and sold bread. Later his friend Tom closed it and went home to sleep."
    assert found(table, [(1, item.replace("friend Tom", "friend Max"), "")], [(1, item)]) == {(1, 1)}


def test_equal_numbers_may_change_apart(table):
    item = "A farmer sells 12 apples at 12 cents each and then walks home. How much money does the farmer get for them?"
    changed = "A farmer sells 40 apples at 15 cents each and then walks home. How much money does the farmer get for them?"
    short = "The shop sells 12 apples at 12 cents each today"
    rows = [(1, changed, ""), (2, short.replace("12", "40", 1).replace("12", "15"), "")]
    assert found(table, rows, [(1, item), (2, short)]) == {(1, 1), (2, 2)}


def test_finds_items_without_usable_templates(table):
    items = [(1, "What is 7 + 5?"), (2, "Sort 14, 3, 27, 9, 81, 6 and 50."), (3, "Ask Tom, Ann, Bob, Eve, Max."), (4, "Why?"), (5, " ?"), (6, "")]
    rows = [(10 * i, FILLER + text + " " + FILLER, "") for i, text in items]
    rows += [(70, "What is 7 + 6? Sort 15, 4, 28, 8, 82, 7 and 51. Ask Jim, Amy, Rob, Eva, Mia.", ""), (80, "", ""), (90, None, "")]
    assert found(table, rows, items) == {(10, 1), (20, 2), (30, 3), (40, 4)}


def test_empty_tables(table):
    assert found(table, []) == set()
    docs = table([(1, ITEMS[1][1])], "doc_id long, text string")
    assert decontaminate.find_benchmark_items(docs, table([], "item_id long, text string")).count() == 0
