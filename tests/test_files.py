"""File readers: Latin-1 CSV exports and the JSON taxonomy, on files written by the tests."""

from __future__ import annotations

import csv
import os
import random

import pytest

from darkscope.sources.files import POST_HEADER, file_lines, read_post_csv, taxonomy_from_json


def test_csv_export_rules(spark, scratch):
    # Made-up export: a good row, a short row, an over-long row, a quoted line break,
    # a Latin-1 byte and missing-value tokens.
    lines = [
        "Forum Name,Thread Title,Username,User Type,Post Content,datetime",
        'f1,"Caf\xe9, ok",u1,Member,"line one\nline two",2020-01-02 03:04:05',
        "f2,t2,u2",
        "f3,t3,u3,Member,body,2020-01-01,extra",
        "f3,t3,u3,Member,body,2020-01-01,",
        "f3,t3,u3,Member,body,2020-01-01,,extra",
        'f4,"say ""hi""",N/A,NULL,,2021-05-05',
    ]
    path = os.path.join(scratch, "posts.csv")
    with open(path, "wb") as fh:
        fh.write("\r\n".join(lines).encode("latin-1") + b"\r\n")
    rows = sorted(read_post_csv(spark, path).collect(), key=lambda r: r.forum_name)
    assert [r.forum_name for r in rows] == ["f1", "f2", "f4"]
    assert rows[0].thread_title == "Café, ok" and rows[0].post_content.startswith("line one\n")
    assert rows[1].user_type is None and rows[1].datetime is None
    assert rows[2].thread_title == 'say "hi"' and rows[2].username is None and rows[2].post_content is None


def test_one_file_is_read_in_ranges(spark, scratch):
    # made-up fields with quotes, commas, line breaks and letters that take one byte in Latin-1
    draw = random.Random(8)
    pieces = ["a", "é", ",", '"', "\n", "\n\n", "word ", " x", "1"]
    rows = [["f" + str(i)] + ["".join(draw.choices(pieces, k=draw.randint(1, 9))) for _ in range(draw.choice([5, 5, 5, 3, 6]))]
            for i in range(400)]
    path = os.path.join(scratch, "posts.csv")
    with open(path, "w", encoding="latin-1", newline="") as fh:
        csv.writer(fh, lineterminator="\n").writerows([list(POST_HEADER), *rows])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert file_lines(spark, path).select("block").distinct().count() > 10
        found = read_post_csv(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(tuple(r + [None] * (6 - len(r))) for r in rows if len(r) <= 6)


def test_files_with_different_headers_are_refused(spark, scratch):
    for name, header in (("a.csv", ",".join(POST_HEADER)), ("b.csv", ",".join([*POST_HEADER, "more"]))):
        with open(os.path.join(scratch, name), "w") as fh:
            fh.write(header + "\nf,t,u,v,w,d\n")
    with pytest.raises(Exception, match="another header"):
        read_post_csv(spark, scratch).collect()


def test_taxonomy_json_keeps_order(spark, scratch):
    path = os.path.join(scratch, "taxonomy.json")
    with open(path, "w") as fh:
        fh.write('{"rat": ["RAT", "remote access"], "botnet": ["botnet", "c2"], "crypto": ["wallet"]}')
    tax = taxonomy_from_json(spark, path)
    assert tax.categories == (("rat", 1, ("rat", "remote access")), ("botnet", 2, ("botnet", "c2")),
                              ("crypto", 3, ("wallet",)))
