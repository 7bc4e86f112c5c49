"""Text files of every kind of line ending, made up for this test."""

from __future__ import annotations

import os

from cellar.sources.text_files import land_text_files


def test_lines_of_nested_files_end_at_any_line_break(spark, scratch):
    files = {
        "plain.txt": "one\ntwo\n\n\xa0three\x0b \nno break at the end",
        "a b+c%20/deep/ünix.txt": "first\r\nsecond\rthird\x0c\r\n\r",
        "a b+c%20/empty.txt": "",
    }
    for name, text in files.items():
        path = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    expected = [("plain.txt", v) for v in ("one", "two", "", "\xa0three\x0b ", "no break at the end")]
    expected += [("a b+c%20/deep/ünix.txt", v) for v in ("first", "second", "third\x0c", "")]
    for folder in (scratch, f"{scratch}/", f"file://{scratch}", f"file:{scratch}"):
        landed = land_text_files(spark, folder).collect()
        assert sorted((r.file_name, r.value) for r in landed) == sorted(expected)
        assert len({r.line_id for r in landed}) == len(expected)
