"""Suggested fault categories. All ticket texts here are made up for the test."""

import random
from emberlake.plans import suggestions
from emberlake.session import materialize, new_work_dir

ROWS = "ticket_id long, test_split string, category string, words array<string>"
MARKS = {"Power": "psu", "Disk": "platter", "Memory": "dimm"}


def test_a_marking_word_decides_the_category(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        category = draw.choices(list(MARKS), [8, 1, 1])[0]
        rows.append((i, "test" if i % 10 == 0 else "train", category, draw.sample([f"w{j}" for j in range(50)], 8) + [MARKS[category]]))
    rows += [(1000 + i, "train", None, [word]) for i, word in enumerate(MARKS.values())] + [(1003, "test", None, [])]
    folder = new_work_dir(spark, "categories")
    found = {r.ticket_id: r for r in suggestions.suggest_categories(spark.createDataFrame(rows, ROWS), folder).collect()}
    assert set(found) == {1000, 1001, 1002, 1003}
    assert [found[1000 + i].suggested for i in range(3)] == list(MARKS)
    assert all(1 / 3 <= r.probability <= 1 for r in found.values())
    assert dict(spark.read.parquet(f"{folder}/report").collect()) == {"accuracy": 1.0, "macro_f1": 1.0}


def test_scores_only_the_rows_that_are_used(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(suggestions, "materialize", lambda df, name: kept.setdefault(name, materialize(df, name)))
    rows = [(1, "train", "Power", ["psu"]), (2, "train", "Disk", ["platter"]), (3, "train", None, ["psu"]),
            (4, "test", "Disk", ["platter"]), (5, "validation", "Disk", ["psu"]), (6, "validation", None, [])]
    found = suggestions.suggest_categories(spark.createDataFrame(rows, ROWS), new_work_dir(spark, "categories"))
    assert {r.ticket_id for r in found.collect()} == {3, 6}
    assert {r.ticket_id for r in kept["suggested_categories"].collect()} == {3, 4, 6}


def test_words_ignore_case_order_and_repeats(spark):
    tickets = spark.createDataFrame([(1, '["Replace PSU"]', "c1", None), (2, None, None, None)],
                                    "ticket_id long, repair_actions string, cluster string, sku_id string")
    revisions = [(1, "Fan\tnoisy AB12"), (1, "fan replaced"), (3, "other")]
    schema = "ticket_id long, resolution_details string"
    for order in (revisions, revisions[::-1] + revisions):
        found = {r.ticket_id: r.words for r in suggestions.ticket_words(tickets, spark.createDataFrame(order, schema)).collect()}
        assert sorted(found[1]) == ["cluster c1", "fan", "noisy", "psu", "replace", "replaced"] and found[2] == []


def test_few_categories_and_report(spark):
    rows = spark.createDataFrame([(1, "train", "Power", ["a"]), (2, "train", None, ["b"])], ROWS)
    only = suggestions.suggest_categories(rows, new_work_dir(spark, "categories")).first()
    assert (only.suggested, only.probability) == ("Power", 1.0)
    none = suggestions.suggest_categories(rows.where("category IS NULL"), new_work_dir(spark, "categories")).first()
    assert (none.suggested, none.probability) == (None, None)
    tested = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "category string, suggested string")
    report = dict(suggestions.category_report(tested).collect())
    assert report["accuracy"] == 0.5 and abs(report["macro_f1"] - (2 / 3 + 1 / 2 + 0) / 3) < 1e-12


def test_suggests_for_every_ticket_without_a_category(spark, odd_root):
    found = suggestions.ticket_category_suggest(spark, odd_root)
    tickets = spark.read.parquet(f"{odd_root}/repair_tickets.parquet").distinct()
    catalog = spark.read.parquet(f"{odd_root}/fault_catalog.parquet").where("category <> 'Unknown'")
    assert found.count() == tickets.join(catalog, "fault_code", "left_anti").count() > 0
    assert found.where("category IS NULL OR category = 'Unknown' OR probability IS NULL").isEmpty()
