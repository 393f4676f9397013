"""Round trips through the file readers and sinks (inputs are made up for the test)."""

import datetime as dt
import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from tidepool.functions import catalog as cf
from tidepool.sources import files, sinks


def _read_parts(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_tsv_sink_blanks_breaks_and_keeps_order(spark, tmp_out):
    df = spark.createDataFrame([(3, "a\tb"), (1, None), (2, "x\ny\rz")], "n int, item string")
    path = os.path.join(tmp_out, "r")
    sinks.write_tsv(df, path, ["n", "item"], order=[F.col("n").desc()], one_file=True)
    assert _read_parts(path) == ["3\ta b", "2\tx y z", "1\t"]
    with pytest.raises(Exception):
        sinks.write_tsv(df, path, ["n", "item"])


def test_csv_sink_quotes_only_where_needed(spark, tmp_out):
    df = spark.createDataFrame([("A,B",), ('say "hi"',), ("",), (None,), ("PLAIN",)], "brand string")
    path = os.path.join(tmp_out, "b")
    sinks.write_csv(df, path, order=[F.col("brand").asc_nulls_first()], one_file=True)
    assert _read_parts(path) == ["", '""', '"A,B"', "PLAIN", '"say ""hi"""']


def test_delimited_reader_and_line_parser_agree(spark, tmp_out):
    path = os.path.join(tmp_out, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('Id|Hersteller|Preis\n1|"Acme| Corp"|1,5\n2||3\n3|Bolt\n')
    df = files.read_delimited(spark, path, "|")
    assert [r.Hersteller for r in df.orderBy("Id").collect()] == ["Acme| Corp", None, "Bolt"]
    lines = spark.createDataFrame([("1|\"Acme| Corp\"|1,5",), ("2||3",), ("3|Bolt",)], "line string")
    parsed = lines.select(cf.csv_values("line", F.lit("|")).alias("v")).collect()
    assert [r.v[1] if len(r.v) > 1 else None for r in parsed] == ["Acme| Corp", None, "Bolt"]


@pytest.mark.parametrize("other", ["Hersteller;Id", "ID;Hersteller", "Id;Hersteller "])
def test_delimited_glob_fails_on_header_mismatch(spark, tmp_out, other):
    """Also where headers differ in case or in a blank only."""
    os.makedirs(os.path.join(tmp_out, "g"))
    for name, header in [("a.csv", "Id;Hersteller"), ("b.csv", other)]:
        with open(os.path.join(tmp_out, "g", name), "w") as fh:
            fh.write(f"{header}\n1;X\n")
    with pytest.raises(ValueError, match="header"):
        files.read_delimited(spark, os.path.join(tmp_out, "g", "*.csv"), ";").collect()


def test_only_header_and_empty_lines_are_skipped(spark, tmp_out):
    """Files of several splits; a line of blanks and a repeated header are data."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    os.makedirs(os.path.join(tmp_out, "h"))
    for name in "abc":
        with open(os.path.join(tmp_out, "h", f"{name}.csv"), "w") as fh:
            fh.write("Id;Hersteller\n" + "   \n\nId;Hersteller\n" * 2 + "".join(f"{k};{name}\n" for k in range(300)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows = files.read_delimited(spark, os.path.join(tmp_out, "h"), ";").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(rows) == 3 * 304
    assert sorted({r.Hersteller or "" for r in rows}) == ["", "Hersteller", "a", "b", "c"]
    assert sum(r.Id == "   " for r in rows) == sum(r.Id == "Id" for r in rows) == 6


def test_daily_text_reader(spark, tmp_out):
    day = dt.date(2024, 3, 5)
    path = files.daily_file_path(tmp_out, day)
    os.makedirs(os.path.dirname(path))
    with gzip.open(path, "wt", encoding="utf-8") as fh:
        fh.write("<item><title>a</title></item>\n<item><title>a</title></item>\nnot xml\n")
    lines = files.read_daily_text(spark, tmp_out, day)
    rows = lines.collect()
    assert len(rows) == 3 and all(r.file_date == day for r in rows)


def test_json_lines_reader_uses_declared_schema(spark, tmp_out):
    from tidepool.plans.posts import POSTS_SCHEMA
    path = os.path.join(tmp_out, "posts.json")
    with open(path, "w") as fh:
        fh.write('{"id": 1, "createdAt": 1709251200000, "text": "hi #Snow", "hashtagEntities": [{"start": 3, "end": 8, "text": "Snow"}]}\n')
    df = files.read_json_lines(spark, path, POSTS_SCHEMA)
    assert df.schema == POSTS_SCHEMA
    assert df.first().hashtagEntities[0].text == "Snow"
