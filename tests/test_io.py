import os
from loglens.sinks.files import read_xml_as_text, write_xml
from loglens.sources.catalog import catalog_tables, save_as_table


def test_catalog_listing(spark, scratch):
    df = spark.createDataFrame([(1, "a")], "id BIGINT, v STRING")
    save_as_table(df, "loglens_test_db", "reports", database_location=os.path.join(scratch, "db"))
    df.createOrReplaceTempView("not_listed")
    names = [r.tableName for r in catalog_tables(spark, "loglens_test_db").collect()]
    assert names == ["reports"]


def test_xml_round_trip(spark, scratch):
    # Made-up values with markup, emoji, newlines and blanks.
    rows = [(1, "<a&b>", " spaced ", "line1\nline2"), (2, None, "", "é次🎥")]
    df = spark.createDataFrame(rows, "id BIGINT, a STRING, b STRING, c STRING")
    folder = os.path.join(scratch, "xml")
    write_xml(df, folder, "term", "terms")
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.startswith("part"))
    assert "&lt;a&amp;b" in text and "<a&b>" not in text
    back = {r.id: (r.a, r.b, r.c) for r in read_xml_as_text(spark, folder, "term", ["id", "a", "b", "c"]).collect()}
    assert back == {"1": ("<a&b>", " spaced ", "line1\nline2"), "2": (None, "", "é次🎥")}
