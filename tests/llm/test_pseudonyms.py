"""All personal data below is made up for the test."""

import re

from matchmart.llm.pseudonyms import luhn_sum, pseudonym, pseudonymised
from pyspark.sql import functions as F

PRIVATE = ["jo.doe.42@mail8.example.com", "+1 (988) 555-2485", "4111 1111 1111 1111", "42.144.35.254", "2024-02-29",
           "123-45-6789", "1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae"]


def test_values_are_replaced_in_their_format(spark):
    texts = [f"see {v}, or {v} then" for v in PRIVATE] + ["password=b7db7aa4a5 ok", None, "", "plain text 12, 2024: a=b",
                                                          "4111 1111 1111 1112", "2024-02-31", "x " * 200_000]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    rows = {r.doc_id: r for r in pseudonymised(docs, "key").collect()}
    for i, value in enumerate(PRIVATE):
        shape = re.escape("see ") + "(.+)" + re.escape(", or ") + "(.+)" + re.escape(" then")
        first, second = re.fullmatch(shape, rows[i].text).groups()
        assert first == second != value
        assert rows[i].replaced_values == 2
        if "." not in value:
            assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", first)) == re.sub("[0-9]", "9", re.sub("[a-z]", "a", value))
    assert re.fullmatch("password=[a-z0-9]{10} ok", rows[7].text) and "b7db7aa4a5" not in rows[7].text
    assert [rows[i].text for i in range(8, len(texts))] == texts[8:]
    assert {r.text for r in pseudonymised(docs, "other").where("doc_id = 0").collect()} != {rows[0].text}
    assert pseudonymised(docs.limit(0), "key").count() == 0


def test_permutations_keep_values_apart_and_valid(spark):
    days = spark.range(2000).select(F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("v"))
    hosts = spark.range(3000).select(F.concat(F.lit("10.0."), F.floor(F.col("id") / 256), F.lit("."), F.col("id") % 256).alias("v"))
    for values in (days, hosts):
        assert values.select(pseudonym(F.col("v"), "k").alias("p")).distinct().count() == values.count()
    card = spark.createDataFrame([("4111111111111111",), ("5500005555555559",)], "v string")
    assert card.where(luhn_sum(pseudonym(F.col("v"), "k")) % 10 == 0).count() == 2


def test_values_beside_numbers_and_in_other_countries_formats(spark):
    card, dates = "4111 1111 1111 1111", ["12/03/1987", "12.03.1987", "03/25/1987", "3.4.1987", "31-12-1999"]
    phones = ["+44 20 7946 0958", "+49 30 12345678", "06 12 34 56 78", "+33 6 12 34 56 78", "030 12345678", "612 34 56 78",
              "+49 (0)30 1234567", "020 7946 0958", "0044 20 7946 0958", "+48 22 123 45 67"]
    texts = [(card, " 12/27"), ("4111111111111111", " 123"), (card, " 123"), ("3782 822463 10005", " 12"), *((v, " x") for v in dates + phones)]
    texts = [("pay 12 ", *t) for t in texts[:4]] + [("on 2024 ", card, " x")] + [("on ", *t) for t in texts[4:]]
    docs = spark.createDataFrame([(i, "".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for r in pseudonymised(docs, "key").collect():
        before, value, after = texts[r.doc_id]
        assert r.text.startswith(before) and r.text.endswith(after), (texts[r.doc_id], r.text)
        new = r.text[len(before):len(r.text) - len(after)]
        assert new != value, value
        assert re.sub("[0-9]+" if value == "3.4.1987" else "[0-9]", "9", new) == re.sub(
            "[0-9]+" if value == "3.4.1987" else "[0-9]", "9", value)
    kept = ["31/02/1987", "1/2", "version 1.22.333", "1 912 345 678", "3 of 10, 4 of 12", "in 2010 2011 2012"]
    plain = spark.createDataFrame([(i, t) for i, t in enumerate(kept)], "doc_id long, text string")
    assert [r.text for r in pseudonymised(plain, "key").orderBy("doc_id").collect()] == kept


def test_local_dates_stay_apart(spark):
    day = F.date_add(F.lit("1999-01-01").cast("date"), F.col("id").cast("int"))
    days = spark.range(1000).select(F.explode(F.array(F.date_format(day, "dd/MM/yyyy"), F.date_format(day, "MM/dd/yyyy"))).alias("v")).distinct()
    assert days.select(pseudonym(F.col("v"), "k").alias("p")).distinct().count() == days.count()
