"""Licences of small trees of files made up for the test."""

from __future__ import annotations

from furorscope.llm.licenses import NOTICES, scan_licenses

# Files made up for the test.
FILES = [
    ("LICENSE", "Released under the MIT License."),
    ("a.txt", "nothing"),
    ("lib/b.txt", None),
    ("lib/x/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
    ("lib/x/c.txt", ""),
    ("lib/x/deep/er/d.txt", "nothing about licences that we know, but a licence"),
    ("lib/x/e.txt", "first line\n  This work is licensed under the GNU General Public License, version 3.\nmore"),
    ("lib/y/COPYING", "no words of interest"),
    ("lib/y/f.txt", "nothing"),
    ("lib/y/f.txt", "nothing"),
    (None, "Licensed under CC BY-NC 4.0."),
    (None, "nothing"),
]


def test_own_notices_and_inheritance(spark):
    files = spark.createDataFrame([(*f, 1, "x") for f in FILES], "path string, text string, id int, license string")
    got = sorted(((r.path or "", r.license, r.license_path) for r in scan_licenses(files).collect()), key=str)
    x, root = "lib/x/LICENSE.txt", "LICENSE"
    want = [
        ("LICENSE", "MIT", root), ("a.txt", "MIT", root), ("lib/b.txt", "MIT", root), (x, "Apache-2.0", x),
        ("lib/x/c.txt", "Apache-2.0", x), ("lib/x/deep/er/d.txt", "Apache-2.0", x), ("lib/x/e.txt", "GPL-3.0", "lib/x/e.txt"),
        ("lib/y/COPYING", "MIT", root), ("lib/y/f.txt", "MIT", root), ("lib/y/f.txt", "MIT", root),
        ("", "CC-BY-NC-4.0", None), ("", None, None),
    ]
    assert got == sorted(want, key=str)


def test_every_notice_is_known_as_itself(spark):
    files = spark.createDataFrame([(f"{i}/f", text) for i, (_, text) in enumerate(NOTICES)], "path string, text string")
    got = {r.path: r for r in scan_licenses(files).collect()}
    for i, (name, _) in enumerate(NOTICES):
        assert got[f"{i}/f"].license == name and got[f"{i}/f"].score > 0.99


def test_empty_table_and_plan_without_python(spark):
    files = spark.createDataFrame([], "path string, text string")
    assert scan_licenses(files).collect() == []
    plan = scan_licenses(files)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
