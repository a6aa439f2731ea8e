import csv
from collections import Counter
from pathlib import Path

from tierwise.sources import delimited


def test_files_give_back_the_rows(spark, scratch_dir):
    texts = [None, "", " ", " a\t", "a,b", 'say "x"', '"', "a\nb", "a\rb", "a\r\nb", "\r", "\n", "\\", 'a\\"b', "#x", "null", "é😀", "''", ",", "a", "a"]
    rows = [(x, y, n) for n, x in enumerate(texts) for y in (None, "", "z", "\r\n")] + [(None, None, None)] * 2
    df = spark.createDataFrame(rows, "x string, y string, n int")
    delimited.write_csv(df, f"{scratch_dir}/t")
    assert Counter(tuple(r) for r in delimited.read_csv(spark, f"{scratch_dir}/t", df.schema).collect()) == Counter(rows)
    plain = []
    for file in Path(scratch_dir, "t").glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as text:
            header, *lines = csv.reader(text)
            assert header == ["x", "y", "n"]
            plain += lines
    assert Counter(map(tuple, plain)) == Counter(tuple("" if v is None else str(v) for v in r) for r in rows)
