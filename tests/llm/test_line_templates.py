"""Lines that recur across documents. All texts here are made up for the tests."""

import pytest

from tenantscope.llm.line_templates import drop_recurring_lines


def kept(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in drop_recurring_lines(docs).orderBy("doc_id").collect()]


def letters(i):
    return chr(97 + i // 26 % 26) + chr(97 + i % 26)


@pytest.mark.parametrize("n", [500, 5_000, 20_000])
def test_a_template_is_found_at_any_size(spark, n):
    line = "this page was written by {} for the readers of {} magazine"
    texts = [line.format(letters(i % 100), letters(i // 100 * 7 % 100 + i % 7)) + f"\nown{i}" for i in range(n)]
    assert kept(spark, texts) == [f"own{i}" for i in range(n)]


def test_a_rare_template_is_found_beside_a_frequent_one(spark):
    frequent = [f"this page was made with a tool of {letters(i % 100)}\nown{i}" for i in range(3_000)]
    rare = [f"this page was seen by people who like x{letters(i)}\nown{i}" for i in range(20)]
    assert all(t.startswith("own") for t in kept(spark, frequent + rare))


def test_a_line_with_many_digits_that_recurs_as_it_is_goes(spark):
    texts = [f"Page 3 of 10\nCopyright 2020\n{i} of {i + 1}" for i in range(12)]
    assert kept(spark, texts) == [f"{i} of {i + 1}" for i in range(12)]


def test_near_copies_keep_their_text_and_lose_boilerplate(spark):
    lines = [f"the {a} keeper of {b} wrote about the {c} in the harbour" for a, b, c in zip("qwertyuiop", "asdfghjklz", "mnbvcxzlkj")]
    notice = "read the terms of this site before you copy any of it"
    near = ["\n".join([*lines[:i % 10], lines[i % 10] + f" and x{letters(i)}", *lines[i % 10 + 1:], notice]) for i in range(40)]
    short = [f"a short tale about the old mill and its owner x{letters(i)}" for i in range(20)]
    other = [f"{letters(i)} {letters(3 * i)} {letters(7 * i)} saw {letters(5 * i)} at noon while {letters(i)} slept\n{notice}" for i in range(30)]
    got = kept(spark, near + short + other)
    assert got == [t.removesuffix("\n" + notice) for t in near + short + other]


def test_many_dropped_lines_take_time_in_proportion(spark):
    page = "\n".join(f"part {letters(i)} {letters(i // 676)} of the list that all pages hold" for i in range(15_000))
    assert kept(spark, [f"{page}\n{(letters(i) + ' own words ') * 40_000}" for i in range(12)]) == [(letters(i) + " own words ") * 40_000 for i in range(12)]
