"""Personal data in texts. All addresses and numbers here are made up for the tests."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prospecta.llm import personal_data as pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits):
    twice = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(digits[::-1])]
    return sum(n // 10 + n % 10 for n in twice) % 10 == 0


def _plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [(*m.span(), "email") for m in EMAIL.finditer(text)]
    out += [(*m.span(), "ip") for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [(*m.span(), "card") for m in CARD.finditer(text) if 12 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    out += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]
    return out


@settings(max_examples=1500, deadline=None)
@given(st.one_of(
    st.text("a1.@-+ é(5%", max_size=40),
    st.text("0123.4 -+", max_size=40),
    st.lists(st.sampled_from(["a@b.c", "@", ".", "-", "x_y", "192.168.0.1", "300.1.1.1", "4111 1111 1111 1111", "+49 (30) 123456", " ", "1", "ü"]), max_size=9).map("".join),
))
def test_plain_finds_equal_the_patterns(text):
    assert sorted(pii.find_plain(text)) == sorted(_plain(text))


def test_address_part_with_thousands_of_zeros():
    zeros = "0" * 5000
    assert pii.find_plain(f"{zeros}.0.0.1") == [(0, 5006, "ip")]


@pytest.mark.parametrize("kind, hidden", [
    ("email", "jane.doe [at] example [dot] com"),
    ("email", "jane(at)example.com"),
    ("email", "jane dot doe at example dot com"),
    ("email", "jane42 at example.com"),
    ("email", "jane{at}mail{dot}example{dot}org"),
    ("email", "jane @ example.com"),
    ("email", "jаne@exаmple.com"),
    ("email", "jane＠example．com"),
    ("ip", "192 dot 168 dot 10 dot 7"),
    ("ip", "192[.]168[.]10[.]7"),
    ("ip", "one nine two dot one six eight dot one dot seven"),
    ("ip", "١٩٢.168.1.7"),
    ("card", "four one one one one one one one one one one one one one one one"),
    ("card", "４111 1111 1111 1111"),
    ("phone", "plus four nine three zero one two three four five six"),
    ("phone", "+49 three zero one two three four five six"),
    ("phone", "+44 20 7946 zero 958"),
    ("phone", "+44 (20) 7946 oh 95 eight"),
    ("card", "4111 1111 1111 111 one"),
    ("email", "jane." * 100 + "doe [at] example [dot] com"),
])
def test_disguised_finds_map_back_to_the_source(kind, hidden):
    for before, after in (("", ""), ("Schöne Grüße: ", " or so."), ("x " * 500, "\nend")):
        text = before + hidden + after
        assert (len(before), len(before) + len(hidden), kind) in pii.find_disguised(text), text[-90:]


@pytest.mark.parametrize("text", [
    "We met at noon. The dot on the map was one or two miles off.",
    "Look at example.com for one, two or three ideas", "", "at dot at dot", "one two", "Привет, как дела? Всё хорошо.",
    "version 1.2.3 and 10 of 20 items, 3 to 4 at 5 pm", "a at b", "Zwei Grüße aus Köln, 12.10.2020",
])
def test_ordinary_text_has_no_finds(text):
    assert pii.find_plain(text) + pii.find_disguised(text) == []


@pytest.mark.parametrize("text", ["+49 30 1234567 one day", "one 4111 1111 1111 1111", "4111 1111 1111 1111, two of", "192.168.1.1, one of two"])
def test_number_words_beside_a_whole_number_stay(text):
    assert set(pii.find_disguised(text)) <= set(pii.find_plain(text)) != set()


def test_masking():
    assert pii.mask("mail jane@example.com or call +49 (30) 1234567!") == "mail <email> or call <phone>!"
    assert pii.mask("jane [at] example [dot] com") == "<email>"


def test_rows_with_odd_texts(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "a@b.cd " * 3000, "c"), (3, "a@b.cd " * 3000, "c"), (None, "hi \U0001f600 a@b.cd", "d")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, found string")
    out = pii.without_personal_data(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.collect()] == [None, "", "<email> " * 3000, "<email> " * 3000, "hi \U0001f600 <email>"]
    assert pii.without_personal_data(docs.limit(0)).count() == 0


def test_query_over_tables(spark, tiny):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()}
    rows = pii.personal_data_places(spark, tiny).collect()
    assert len(rows) == len(texts)
    for r in rows:
        plain = sorted(_plain(texts[r.doc_id]), key=lambda s: (s[0], pii.KINDS.index(s[2])))
        names = ",".join(f"{kind}:{start}:{end}" for start, end, kind in plain)
        assert r.base_sha256 == hashlib.sha256(names.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for *_, k in plain) for kind in pii.KINDS]
