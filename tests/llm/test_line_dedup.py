import pytest
from pyspark.sql import functions as F

from hearthcast.llm import jobs, statements
from hearthcast.llm.line_dedup import drop_repeated_lines
from tests.llm.helpers import by_id, documents, statement_rows

MENU = "Home | Products | About us | Contact"


def test_line_in_three_documents_stays_in_the_last_one(spark):
    docs = documents(spark, [f"a\n{MENU}\nb", f"\t{MENU.upper()} \r\nc", f"{MENU}\n{MENU}", "short\nshort", "short", "short"])
    got = by_id(drop_repeated_lines(docs))
    assert [got[i]["text"] for i in range(6)] == ["a\nb", "c", f"{MENU}\n{MENU}", "short\nshort", "short", "short"]
    assert got[0]["line_report"] == {"n_lines": 3, "n_dropped": 1}
    assert got[2]["line_report"] == {"n_lines": 2, "n_dropped": 0}


def test_two_documents_are_too_few_however_often_they_repeat_a_line(spark):
    got = by_id(drop_repeated_lines(documents(spark, ["\n".join([MENU] * 5), MENU])))
    assert got[0]["line_report"]["n_dropped"] == 0 and got[1]["text"] == MENU


def test_rows_with_the_same_id_lose_only_their_own_lines(spark):
    texts = [f"{MENU}\nfirst", "clean\nsecond", f"third\n{MENU}", f"third\n{MENU}", MENU, MENU]
    docs = documents(spark, texts).withColumn("doc_id", F.expr("CASE WHEN doc_id < 4 THEN 0 ELSE doc_id END"))
    rows = drop_repeated_lines(docs).where("doc_id = 0").select("text", "line_report.*").collect()
    assert sorted(map(tuple, rows)) == [("clean\nsecond", 2, 0), ("first", 2, 1), ("third", 2, 1), ("third", 2, 1)]


def test_nulls_empty_texts_and_other_columns(spark):
    docs = documents(spark, [None, "", MENU, MENU, MENU]).withColumns(
        {"h1": F.lit("x"), "pos": F.lit(None).cast("int"), "lines": F.col("doc_id"), "dropped": F.lit(1)}
    )
    docs = docs.union(docs.where("doc_id = 2").withColumn("doc_id", F.lit(None).cast("long")))
    rows = drop_repeated_lines(docs).drop("line_report")
    assert rows.columns == docs.columns
    got = by_id(rows)
    assert [got[i]["text"] for i in (0, 1, 2, 3, 4, None)] == ["", "", "", "", MENU, MENU]
    assert got[3]["lines"] == 3 and got[3]["h1"] == "x"


def test_empty_table(spark):
    assert drop_repeated_lines(documents(spark, ["x"]).where("false")).count() == 0


def test_very_long_text(spark):
    text = "\n".join(f"line {i} of a very long document" for i in range(60_000))
    got = by_id(drop_repeated_lines(documents(spark, [text, text, text + "\nlast"])))
    assert got[0]["text"] == "" and got[0]["line_report"]["n_dropped"] == 60_000
    assert got[2]["text"] == text + "\nlast"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_statement(spark, folder, request):
    data = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in jobs.repeated_lines(spark, data).collect()), key=str)
    assert got == statement_rows(data, statements.REPEATED_LINES)
