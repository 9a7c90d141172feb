"""Spans of personal data against a plain search with the stated patterns. All data here is made up."""

from __future__ import annotations

import re

from eavshift.llm.personal_data import find_personal_data, mask_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _valid(kind, hit):
    digits = re.sub("[^0-9]", "", hit)
    return {
        "email": True,
        "ip": all(int(x) <= 255 for x in hit.split(".")) if kind == "ip" else None,
        "card": 16 <= len(digits) <= 19 and _luhn(digits),
        "phone": 8 <= len(digits) <= 15,
    }[kind]


TEXTS = [
    None, "", "nothing here", "é write to a.b+c@d-e.org.uk_x@y.z now", "a@b a@b.c.@d.e", "1.2.3.4.5.6.7.8 and 256.1.1.1",
    "0001.02.3.255 é 1.2.3", "😀 card 4111 1111-1111 1111, not 4111 1111 1111 1112", "5500005555555559 4111111111111111",
    "call +1 (415) 555-0132. or +44.20 7946 0958 x +12", "+1 415 555 0132 4111 1111 1111 1111", "1 2 3 4 " * 4000,
    "9" * 50000, "x" * 50000 + "@", "a@b.c " * 50, "+" * 1000 + "1" * 20, "tel +1-2-3-4-5-6-7-8\n+1",
    "pay to GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765433",
]


def test_basic_spans_equal_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, "y") for i, t in enumerate(TEXTS)], "doc_id int, text string, spans string")
    got = {r["doc_id"]: r["spans"] for r in find_personal_data(df).collect()}
    for i, text in enumerate(TEXTS):
        for kind, pattern in PLAIN.items():
            want = [m.span() for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]
            assert [(s["start"], s["end"]) for s in got[i] if s["kind"] == kind] == want, (i, kind)
    assert [(s["start"], s["end"]) for s in got[17] if s["kind"] == "iban"] == [(7, 34)]


def test_nearby_words_change_the_score(spark):
    df = spark.createDataFrame([("server 10.1.2.3",), ("version 10.1.2.3",), ("x 10.1.2.3",)], "text string")
    high, low, plain = [r["spans"][0]["score"] for r in find_personal_data(df).collect()]
    assert high > plain > low


def test_masking_covers_overlaps_and_keeps_the_rest(spark):
    rows = [("é mail a@b.c, call +41 (11) 1111 1111 1111 11, ip 1.2.3.4!", 1), (None, 2), ("clean", 3)]
    df = spark.createDataFrame(rows, "text string, n int")
    got = [r["text"] for r in mask_personal_data(df).orderBy("n").collect()]
    assert got == ["é mail <email>, call +41 (11) 1111 1111 1111 11, ip <ip>!", None, "clean"]
    # a card number within a phone number: covered once, from the start of the phone number
    df = spark.createDataFrame([("x +4 (4000000000006) 1 y 4111 1111 1111 1111 z",)], "text string")
    assert mask_personal_data(df).first()["text"] == "x <phone> y <card> z"


def test_account_numbers_end_where_their_country_says(spark):
    number = "GB82WEST12345698765432"
    texts = [f"{number} Please pay", f"to {number} BIC DEUTDEFF", f"{number} 5 items", f"{number}.", "NO93 8601 1117 947 OK", f"{number}X", f"x{number}",
             "GB82WEST1234569876543", "ZZ82WEST12345698765432"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [[r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == "iban"] for r in find_personal_data(df).orderBy("i").collect()]
    assert got == [[number]] * 4 + [["NO93 8601 1117 947"]] + [[]] * 4


def test_nearby_words_decide_what_is_masked(spark):
    texts = ["version 10.1.2.3 release", "server 10.1.2.3", "at 10.1.2.3", "score +12345678 to 0", "call +12345678", "order 4111111111111111"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["text"] for r in mask_personal_data(df).orderBy("i").collect()]
    assert got == [texts[0], "server <ip>", "at <ip>", texts[3], "call <phone>", "order <card>"]


def test_columns_of_any_name_are_kept_and_empty_tables_work(spark):
    names = ["text", "_spans", "_hits_email", "_pieces_ip", "___", "spans"]
    df = spark.createDataFrame([("mail a@b.c", *names[1:])], ", ".join(f"{n} string" for n in names))
    assert tuple(mask_personal_data(df).first()) == ("mail <email>", *names[1:])
    assert tuple(find_personal_data(df).first())[:5] == ("mail a@b.c", *names[1:5])
    assert mask_personal_data(df.limit(0)).collect() == find_personal_data(df.limit(0)).collect() == []
