"""URL verdicts and surrogates for personal data.  All addresses, numbers, tokens and names are made up."""

import random
import re

from dealerflow.llm.pii import replace_personal_data
from dealerflow.llm.url_filter import PAGE_RULES, judge_urls


def test_rules_and_parts(spark):
    cases = {
        "http://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
        "https://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "x://borg/": ("borg", "/", None, None), "x://org": ("org", "", None, None), "x://org?a/b": ("org", "", None, None),
        "x://m.com/fr/://b": ("m.com", "/fr/://b", "com/fr/", "allow"), "no scheme": ("", "", None, None), None: ("", "", None, "allow"), "": ("", "", None, None),
    }
    pages = spark.createDataFrame([(i, u, "x", 1) for i, u in enumerate(cases)] + [(0, "x://org/", "x", 1), (None, None, "", 0)], "page_id long, url string, host string, score int")
    got = judge_urls(pages, PAGE_RULES).collect()
    assert len(got) == len(cases) + 2
    for i, expected in enumerate(cases.values()):
        rows = [(r.host, r.path, r.rule, r.verdict) for r in got if r.page_id == i]
        assert any(r[:3] == expected[:3] and r[3] == (expected[3] or r[3]) for r in rows), (i, rows)
    assert judge_urls(pages.limit(0), PAGE_RULES).count() == 0


def test_models_tell_unseen_urls_apart(spark):
    rng = random.Random(4)
    word = lambda bad: "".join(rng.choice(["cheap", "pill", "win"] if bad else ["read", "book", "news"]) for _ in range(3))
    rows = [(i, f"http://{word(i % 2)}.{'de' if i % 2 else 'fr'}/" if i < 200 else f"http://{word(i % 2)}.com/") for i in range(300)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), {"fr/": "allow", "de/": "block"}).collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in got if r.page_id >= 200) >= 95


def test_surrogates_keep_format_coreference_and_distinctness(spark):
    phones = [f"+1 (555) 010-{i:04d}" for i in range(40)]
    texts = [
        "mail jo.34@mail7.example.com or JO.34@MAIL7.EXAMPLE.COM now", "again jo.34@mail7.example.com.", "card 7086638319846192, ip 141.73.119.60.",
        'token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "Mrs. Ada Lovelace met Mr. Bo Diddley and Г-жа Анна Каренина.", "plain 12 text 3.5", "", None, " ".join(phones), "a@b.co c@b.co d@b.co e@b.co",
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "y"), (None, texts[2], "z")], "doc_id long, text string, found string")
    rows = replace_personal_data(docs, "secret").collect()
    assert len(rows) == len(texts) + 2
    out = {r.doc_id: r for r in rows}
    new = out[0].text.split()
    assert new[0] == "mail" and re.fullmatch(r"[a-z]{2}\.\d\d@\S+\.example\.org", new[1]) and "jo.34" not in out[0].text.lower()
    assert out[1].text == f"again {new[1]}."
    assert re.fullmatch(r"card \d{16}, ip \d+\.\d+\.\d+\.\d+\.", out[2].text) and "7086638319846192" not in out[2].text
    assert re.fullmatch(r'token = "[0-9a-f]{40}"', out[3].text) and out[3].text != texts[3]
    assert re.fullmatch(r"Mrs\. [A-Z][a-z]+ [A-Z][a-z]+ met Mr\. [A-Z][a-z]+ [A-Z][a-z]+ and Г-жа [А-Я][а-я]+ [А-Я][а-я]+\.", out[4].text)
    assert [out[i].text for i in (5, 6, 7)] == texts[5:8]
    numbers = re.findall(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[8].text)
    assert len(set(numbers)) == 40 and not set(numbers) & set(phones)
    assert len(set(out[9].text.split())) == 4
    assert replace_personal_data(docs.limit(0), "secret").count() == 0


def test_surrogates_match_gender_script_and_check_digits(spark):
    from dealerflow.llm.pii import NAMES

    long = "Mr " + "A" + "b" * 100_000 + " and x" + ".y" * 50_000 + " 1"
    texts = ["Mrs Kim Lee came.", "Mr Kim Lee left, and Kim Lee slept.", "Mr Νίκος Παππάς", "pay DE89 3704 0044 0532 0130 00 now", "card 4111-1111-1111-1111", "at 1700000000000 ms", long]
    out = {r.doc_id: r.text for r in replace_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "secret").collect()}
    woman, man = (re.fullmatch(rf"{title} (\w+) (\w+) {end}", out[i]) for i, title, end in ((0, "Mrs", "came."), (1, "Mr", r"left, and \1 \2 slept\.")))
    assert woman[2] == man[2] != "Lee"
    assert any(woman[1].startswith(n) for n in NAMES["female", "Latin"]) and any(man[1].startswith(n) for n in NAMES["male", "Latin"])
    assert re.fullmatch(r"Mr [Ͱ-Ͽ]+ [Ͱ-Ͽ]+", out[2]) and out[2] != texts[2]
    account = re.fullmatch(r"pay (DE\d\d(?: \d{4}){4} \d\d) now", out[3])[1].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and out[3] != texts[3]
    digits = [int(c) for c in out[4] if c.isdigit()][::-1]
    assert len(digits) == 16 and sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0
    assert out[5] == texts[5]
    assert out[6].startswith("Mr ") and "Abbb" not in out[6] and out[6].endswith(".y 1")


def test_surrogate_names_never_run_out(spark, monkeypatch):
    monkeypatch.setattr("dealerflow.llm.pii.SYLLABLES", {"Latin": ["ba", "den"], "Cyrillic": ["ба", "ве"], "Greek": ["βα", "γα"]})
    names = [f"{a}{b}son" for a in "BCDFGHKL" for b in "aeiouy"]
    docs = spark.createDataFrame([(i, f"Mr {n}") for i, n in enumerate(names)], "doc_id long, text string")
    assert len({r.text for r in replace_personal_data(docs, "secret").collect()} - {f"Mr {n}" for n in names}) == len(names)


def test_all_mentions_of_a_person_get_the_same_surrogate(spark):
    texts = ["Dr Alice Brown left. Alice Brown said: Brown's car, Browning.", "Mr John Smith, Mr Smith and Mr Smith’s dog; Mr O'Neil-Smithson's cat", "Brown bread, no person"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r for r in replace_personal_data(docs, "secret").collect()}
    alice = re.fullmatch(r"Dr (\w+) (\w+) left\. \1 \2 said: \2's car, Browning\.", out[0].text)
    assert alice and not {"Alice", "Brown"} & set(alice.groups()) and out[0].n_replaced == 3
    john = re.fullmatch(r"Mr (\w+) (\w+), Mr \2 and Mr \2’s dog; Mr (\w+)'s cat", out[1].text)
    assert john and not {"John", "Smith"} & set(john.groups())
    assert out[2].text == texts[2]
