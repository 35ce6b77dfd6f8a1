import re

from adsift.llm import queries, surrogates

# All persons, addresses, numbers and secrets below are made up for the test.
TEXTS = [
    "Write to anna.smith@mail.example.com or call +1 (503) 555-8963 now.",
    "Again anna.smith@mail.example.com, from 62.108.191.174, card 4539 5787 6362 1486.",
    "Mr. John Smith met Mrs. Anna Smith. Mr. Smith left; Dr. Who stayed.",
    'token = "8f40a6af40009d6a464f8895924c39cf8cf69077" and password=58c1801e2a82a2b65e end',
    "Господин Иванов писал на иван@почта.рф", "DE89 3704 0044 0532 0130 00 and 123-45-6789",
    "version 1.2.3 of 2024, 12 items, a @ b", None, "", "x" * 100000 + " a@b.example", "a@b.example"]


def replaced(spark, key="k", texts=TEXTS):
    data = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, new int, own string")
    rows = surrogates.replace_personal_data(data, key)
    assert rows.columns == ["doc_id", "text", "new", "own", "n_replaced"]
    return {r.doc_id: r for r in rows.collect()}


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_surrogates_keep_form_and_identity(spark):
    got = replaced(spark)
    text = {i: r.text for i, r in got.items()}
    mail = re.search(r"Write to ([a-z]{4}\.[a-z]{5}@[a-z]{4}\.[a-z]{7}\.com) or call \+1 \(\d{3}\) \d{3}-\d{4} now\.", text[0])
    assert mail and mail[1] in text[1] and "anna" not in text[0]
    card = re.search(r"card (4\d{3} \d{4} \d{4} \d{4})\.", text[1])[1]
    assert luhn(card) and "5787" not in card
    assert re.search(r"from (\d{1,3}\.){3}\d{1,3},", text[1]) and "62.108" not in text[1]
    names = re.fullmatch(r"Mr\. (\w+rik) (\w+) met Mrs\. (\w+na) (\w+)\. Mr\. (\w+) left; Dr\. (\w+) stayed\.", text[2])
    assert names[2] == names[4] == names[5] != names[6] and "Smith" not in text[2]
    assert re.fullmatch(r'token = "[a-z0-9]{40}" and password=[a-z0-9]{18} end', text[3]) and "58c1801e" not in text[3]
    assert re.fullmatch(r"Господин [А-Я][а-я]+ писал на [а-я]{4}@[а-я]{5}\.рф", text[4]) and "Иванов" not in text[4]
    assert re.fullmatch(r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d and \d{3}-\d\d-\d{4}", text[5]) and "6789" not in text[5]
    assert [text[i] for i in (6, 7, 8)] == TEXTS[6:9]
    assert text[9] == "x" * 100000 + " " + text[10] and text[10] != "a@b.example"
    assert [got[i].n_replaced for i in range(11)] == [2, 3, 4, 2, 2, 2, 0, 0, 0, 1, 1]
    assert {i: r.text for i, r in replaced(spark).items()} == text
    assert replaced(spark, "other")[0].text != text[0]


def test_crowded_forms_stay_distinct(spark):
    # 2,000 of the 6,760 addresses of this form: many draws collide, with each other and with originals.
    texts = [f"{a}{b}{c}@x.example" for a in "abcdefghijklmnopqrst" for b in "abcdefghij" for c in range(10)]
    got = [r.text for r in replaced(spark, texts=texts).values()]
    assert len(set(got)) == len(texts) and not set(got) & set(texts)


def test_blank_fields_stay_and_full_forms_grow(spark):
    # Made-up form fields, and all ten addresses that one digit before `@-.example` allows.
    blank = ["Password: ________", "token = ------", "__@--.--"]
    full = [f"{i}@-.example" for i in range(10)]
    got = [r.text for _, r in sorted(replaced(spark, texts=blank + full).items())]
    assert got[:3] == blank
    assert len(set(got)) == len(got) and not set(got[3:]) & set(full)
    assert all(re.fullmatch(r"[a-z]*\d@-\.example", text) for text in got[3:])


def test_whole_names_and_their_repeats(spark):
    texts = ["Mr. John Paul Smith and Mrs. Smith-Jones met Mr. O'Neill. Smith's friend John left with Jones and O'Neill.",
             "Dr. John Paul Smith, Prof. Dr. Weber, Herr J. von Weber", "Smith and John, without a title"]
    got = replaced(spark, texts=texts)
    names = re.fullmatch(r"Mr\. (\w+rik) (\w+rik) (\w+berg) and Mrs\. (\w+)-(\w+berg) met Mr\. O'(\w+berg)\. "
                         r"(\w+)'s friend (\w+) left with (\w+) and O'(\w+)\.", got[0].text).groups()
    john, paul, smith, _, jones, neill = names[:6]
    assert names[3:] == (smith, jones, neill, smith, john, jones, neill)
    assert len({john, paul, smith, jones, neill, "John", "Paul", "Smith", "Jones", "Neill"}) == 10
    other = re.fullmatch(rf"Dr\. {john} {paul} {smith}, Prof\. Dr\. (\w+berg), Herr ([A-Z])\. von (\w+)", got[1].text)
    assert other[1] == other[3] and other[2] != "J"
    assert got[2].text == texts[2]
    assert [got[i].n_replaced for i in range(3)] == [7, 3, 0]


def test_national_phone_numbers(spark):
    # Made-up numbers in French, German, American and Spanish spelling, then what is no phone number.
    phones = ["06 12 34 56 78", "06.12.34.56.78", "030 1234567", "0171/1234567", "503 555 8963", "612 345 678",
              "91 234 56 78", "+33 6 12 34 56 78", "+49 (0)30 1234567"]
    others = ["01.02.2024 15:30", "2024-01-02 10 20", "1 234 567", "0.1234567"]
    got = [r.text for _, r in sorted(replaced(spark, texts=[f"Tel. {p}, ok" for p in phones] + others).items())]
    for phone, text in zip(phones, got):
        assert phone not in text and re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Tel. {phone}, ok")
    assert got[len(phones):] == others


def test_script_and_case_are_kept(spark):
    # Made-up people.
    texts = ["юрий.щербаков@почта.рф", "Mr. Παπαδόπουλος und Госпожа Щербакова", "ÉLODIE.Älg@b.example"]
    got = [r.text for _, r in sorted(replaced(spark, texts=texts).items())]
    assert re.fullmatch(r"[а-яё]{4}\.[а-яё]{8}@[а-яё]{5}\.рф", got[0]) and "щербаков" not in got[0]
    assert re.fullmatch(r"Mr\. [Α-Ω][α-ω]+ und Госпожа [А-Я][а-я]+", got[1]) and "Παπα" not in got[1] and "Щерб" not in got[1]
    assert re.fullmatch(r"[A-Z]{6}\.[A-Z][a-z]{2}@[a-z]\.example", got[2])


def test_no_rows_and_no_python(spark, sf):
    data = spark.createDataFrame([], "doc_id bigint, text string")
    assert surrogates.replace_personal_data(data, "k").collect() == []
    rows = queries.documents_with_surrogates(spark, sf)
    plan = rows._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    found = r"[a-z.]+\d*@mail\d\.example\.com|\+1 \(\d{3}\) 555-\d{4}|\b[0-9a-f]{40}\b|\b\d{16}\b"
    originals = {m for t in before.values() for m in re.findall(found, t)}
    assert originals
    for r in rows.collect():
        assert not originals & set(re.findall(found, r.text))


def test_a_first_look_finds_every_text_with_personal_data(spark):
    # All persons, addresses, numbers and secrets here are made up for the test.
    pieces = ["anna@mail.example", "𝐚@b.example", "pwd: 'abc123'", "API-KEY\n=\nabc123", "v10.20.30.40", "GB82 WEST 1234 5698 7654 32",
              "4539 5787 6362 1486", "123-45-6789", "+49 30 123456", "(030) 1234567", "Señora Ruiz", "Госпожа Иванова"]
    # Null, empty and repeated texts, and some that only look like personal data.
    others = [None, "", "", "a @ b", "😀@x", "token = ------", "mypwd abc123", "Dr. who", "1.2.3 of 2024", "xMr. Smith"]
    texts = [piece if alone else f"See {piece}, twice: {piece}." for piece in pieces for alone in (True, False)]
    data = spark.createDataFrame([(i, t) for i, t in enumerate(texts + others)], "doc_id int, text string")
    looked = {r.doc_id: r.hint for r in data.select("doc_id", data.text.rlike(surrogates._HINT).alias("hint")).collect()}
    assert all(looked[i] for i in range(len(texts)))
    got = replaced(spark, texts=texts + others)
    assert [got[i].n_replaced for i in range(len(texts))] == [1, 2] * len(pieces)
    assert [(got[len(texts) + i].text, got[len(texts) + i].n_replaced) for i in range(len(others))] == [(t, 0) for t in others]
