"""Operators on small made-up rows: skew-safe ranking, upsert, rounding, parsing."""

from __future__ import annotations

import csv
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from registrar.functions.fields import quoted_fields
from registrar.functions.rounding import round_half_even
from registrar.operators.keyed import upsert
from registrar.operators.ranking import rank_within_groups


def test_rank_within_a_hot_group_matches_window_rank(spark):
    rng = random.Random(3)
    # One class holds most rows, with many ties; the others are small.
    rows = [("HOT", f"s{i}", float(rng.randint(0, 40)) / 10) for i in range(3000)]
    rows += [(f"c{j}", f"t{j}_{i}", float(rng.randint(0, 40)) / 10) for j in range(20) for i in range(5)]
    df = spark.createDataFrame(rows, "idclass string, idstudent string, gpa double")
    got = rank_within_groups(df, "idclass", "gpa", "class_rank", "class_size", partitions=8)
    w = Window.partitionBy("idclass")
    expected = df.select(
        "idclass", "idstudent", "gpa",
        F.rank().over(w.orderBy(F.col("gpa").desc())).alias("class_rank"),
        F.count(F.lit(1)).over(w).alias("class_size"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


keys = st.sampled_from(["a", "b", "c", "d"])


@settings(max_examples=8, deadline=None)
@given(
    stored=st.dictionaries(keys, st.integers(0, 9), max_size=4),
    incoming=st.lists(st.tuples(keys, st.integers(0, 9), st.integers(0, 5)), max_size=8),
)
def test_upsert_keeps_unique_keys_and_newest_rows(spark, stored, incoming):
    old = spark.createDataFrame(list(stored.items()) or [("z", 0)], "k string, v int")
    if not stored:
        old = old.filter("false")
    # Distinct order values per key, so "newest" is well defined.
    seen = {}
    rows = []
    for k, v, o in incoming:
        if (k, o) not in seen:
            seen[(k, o)] = v
            rows.append((k, v, o))
    new = spark.createDataFrame(rows or [("z", 0, 0)], "k string, v int, o int")
    if not rows:
        new = new.filter("false")
    merged = upsert(old, new, ["k"], ["o"])
    result = dict(merged.collect())
    expected = dict(stored)
    for k in {r[0] for r in rows}:
        expected[k] = max((r for r in rows if r[0] == k), key=lambda r: r[2])[1]
    assert result == expected
    again = upsert(merged, new, ["k"], ["o"])
    assert dict(again.collect()) == expected


def test_rounding_matches_python(spark):
    values = [2.675, 1.005, 0.125, 0.375, -2.675, 6.45, 1e-9, 123.455] + [
        random.Random(1).uniform(-50, 50) for _ in range(2000)
    ]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for row in df.select("x", round_half_even(F.col("x"), 2).alias("r")).collect():
        assert row.r == round(row.x, 2), row.x


def test_field_splitting_matches_the_csv_module(spark):
    # Made-up lines: quoted commas, doubled quotes, empty and unbalanced fields.
    lines = ['a,"b,c",,"d ""x""",e', "", ",", "a,", '"",x', 'a,"open, never closed',
             '"2400000945","LU2240",4,"3.8"', "7,5"]
    df = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [list(r.f) for r in df.select(quoted_fields(F.col("line")).alias("f")).collect()]
    for line, fields in zip(lines, got):
        expected = next(csv.reader([line])) if line else [""]
        assert fields == [f if f != "" else None for f in expected], line


def test_collapse_repeats_on_a_hot_key_matches_a_window(spark):
    from registrar.operators.ranking import collapse_repeats

    rng = random.Random(9)
    # One key with a long history of repeated values, plus a few short keys.
    rows = [("HOT", i, float(i), rng.choice([1, 1, 2, None])) for i in range(2000)]
    rows += [(f"k{j}", i, float(i), rng.choice([1, 2])) for j in range(30) for i in range(4)]
    df = spark.createDataFrame(rows, "k string, o int, t double, v int")
    got = collapse_repeats(df, ["k"], ["o"], ["v"], "t", partitions=8)

    w = Window.partitionBy("k").orderBy("o")
    prev = F.lag("v").over(w)
    first = F.row_number().over(w) == 1
    kept = df.withColumn("_keep", first | ~F.col("v").eqNullSafe(prev)).filter("_keep").drop("_keep")
    expected = kept.select(
        "k", "o", "t", "v",
        F.row_number().over(w).cast("int").alias("version"),
        F.lead("t").over(w).alias("valid_to"),
        F.lead("t").over(w).isNull().alias("is_current"),
    )
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_csv_sources_round_trip(spark, tmp_path):
    from registrar.sources.csv_files import read_csv, read_delimited_text, read_wide_csv

    # A made-up grade file with a bad number, a short row and a row without a key.
    path = tmp_path / "grades.csv"
    path.write_text("IDStudent,IDSubject,Term,Grade\nS1,M1,1,8.5\nS2,M1,x,7\nS3,M1\n,M1,1,5\nS1,M1,2,9\n")
    got = sorted(map(tuple, read_csv(spark, str(path), "grades").collect()), key=str)
    assert got == sorted([("S1", "M1", 1, 8.5), ("S2", "M1", None, 7.0), ("S3", "M1", None, None),
                          ("S1", "M1", 2, 9.0)], key=str)
    assert read_csv(spark, str(path), "grades", reject_null_keys=False).count() == 5
    quoted = tmp_path / "q.csv"
    quoted.write_text('IDStudent,IDSubject,Term,Grade\n"S1","M1",1,"8.5"\n')
    assert read_delimited_text(spark, str(quoted), "grades").first()["idstudent"] == '"S1"'
    wide = tmp_path / "wide.csv"
    wide.write_text("idclass,nameclass,iddepartment,namedepartment\nC1,A1,D1,Computing\n")
    assert tuple(read_wide_csv(spark, str(wide), "classes").first()) == ("C1", "A1", "D1", "Computing")
