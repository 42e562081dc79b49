"""Benchmark items are found verbatim and re-parameterised; texts that only share phrases are not."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from omspark.llm.decontamination import _BenchmarkRuns, _item_runs, _Templates, benchmark_matches

ITEMS = [
    (1, "A farmer called Anna sells 12 eggs for 3 dollars each morning. How much does Anna earn in 7 days?"),
    (2, "La première étoile de la soirée brille au-dessus de la vallée tranquille et froide."),
    (3, "too short"),
    (4, None),
    (None, "An item without an id that some document holds as it stands here."),
    (5, "1 2 3 4 5 6 7 8 9"),
]
FILL = " Some other words stand around the passage in question. "
DOCS = {
    10: FILL + ITEMS[0][1] + FILL,
    11: FILL + "A farmer called Berta sells 15 eggs for 4 euros each morning. How much does Berta earn in 9 weeks?" + FILL,
    12: "A farmer called Berta sells 15 eggs for 4 dollars each morning. How much does Carla earn in 9 days?",
    13: FILL + "How much does Anna earn in a year?" + FILL,
    14: FILL * 900 + "LA PREMIÈRE ÉTOILE de la soirée brille  au-dessus\nde la vallée tranquille et froide" + FILL * 900,
    15: None,
    16: "",
    17: "1 2 3 4 5 6 7 8 9 too short",
    18: ITEMS[4][1],
}


def found(spark, docs, items):
    docs = spark.createDataFrame([(i, t, "s") for i, t in docs], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(i, t, 5) for i, t in items], "item_id long, text string, run int")
    return sorted((r["doc_id"], r["item_id"], r["altered"]) for r in benchmark_matches(docs, items).collect())


def test_items_and_their_variants(spark):
    docs = [*DOCS.items(), (None, ITEMS[0][1]), (10, DOCS[10])]
    assert found(spark, docs, ITEMS + ITEMS[:1]) == [(10, 1, False), (11, 1, True), (14, 2, False)]


def test_copies_in_another_letter_case(spark):
    items = [
        (1, ITEMS[0][1]),
        (2, "L'été dernier, Ñico et Émilie ont vu des éléphants à Évora. Après, Ángel a écrit sa méthode à Zoé."),
        (3, "Вчера Анна купила семь яблок, а Борис отдал Анне ещё три. Сколько яблок теперь у неё дома?"),
    ]
    docs = [(10 * i + k, FILL + case(t) + FILL) for i, t in items for k, case in enumerate((str.upper, str.lower, str.title))]
    assert found(spark, docs, items) == [(10 * i + k, i, False) for i, _ in items for k in range(3)]


def test_names_that_open_sentences(spark):
    tom = "Tom has 5 apples. Ann has 7 apples. Tom gives 2 apples to Ann. How many apples does Ann have now?"
    sam = "Sam ate 3 figs. Tim ate 4 figs. Who ate more figs?"
    docs = [
        (10, FILL + tom.replace("Tom", "Ben").replace("Ann", "Eva") + FILL),
        (11, tom),
        (12, "Ben has 5 apples. Eva has 7 apples. Kim gives 2 apples to Joe. How many apples does Liz have now?"),
        (20, FILL + sam.replace("Sam", "Lea").replace("Tim", "Max").replace("4", "6") + FILL),
    ]
    assert found(spark, docs, [(1, tom), (2, sam)]) == [(10, 1, True), (11, 1, False), (20, 2, True)]


def test_short_items_and_scripts_without_spaces(spark):
    items = [
        (1, "What is 12 + 30?"),
        (2, "1 2 3 4 5 6 7 8"),
        (3, "小明有五个苹果，小红有七个苹果。他们一共有多少个苹果？"),
        (4, "แม่ซื้อส้มสิบผลและให้ลูกสามผล แม่เหลือส้มกี่ผล"),
        (5, "Who wrote Faust?"),
        (6, "who wrote  Faust?"),
    ]
    docs = [
        (10, FILL + "what is  12+30?" + FILL),
        (11, FILL + "What is 12 * 30? What is 112 + 30? So what is 12 + 30? 12 3 4 5 6 7 8" + FILL),
        (20, FILL + "\n1 2 3 4 5 6 7 8\n" + FILL),
        (21, "12 3 4 5 6 7 8\n0 1 2 3 4 5 6 7 8"),
        (30, "今天天气很好。" + items[2][1] + "我们去公园。"),
        (31, "小明今天去公园，他们一共有多少个人？"),
        (40, "วันนี้อากาศดี" + items[3][1]),
        (50, '{"question": "Who wrote Faust?", "answer": "Goethe"}'),
        (51, "WHO WROTE FAUST?"),
    ]
    expected = [(10, 1, False), (20, 2, False), (30, 3, False), (40, 4, False), *((d, i, False) for d in (50, 51) for i in (5, 6))]
    assert found(spark, docs, items) == expected


def test_phrases_that_many_documents_share_are_left_out_early(spark):
    sizes = "id long, run long, place long, slots array<string>"
    items = spark.createDataFrame([(1, ITEMS[0][1] + "\n")], "id long, text string").mapInArrow(_item_runs, sizes)
    size = items.groupBy(F.col("id").alias("item")).agg(F.lit(20).alias("words"), F.lit(20).alias("span"))
    known = _BenchmarkRuns(items, size, 0.8)
    texts = [FILL + "How much does Anna earn in a year?" + FILL, FILL + ITEMS[0][1] + FILL, FILL * 9]
    kept = [len(known.near_enough(_Templates(pa.record_batch({"text": [t]})))) for t in texts]
    assert kept[0] == kept[2] == 0 and kept[1] == items.count()


def test_empty_tables(spark):
    assert found(spark, [], ITEMS) == []
    assert found(spark, DOCS.items(), []) == []
