import re

from panelcast.llm import private


def test_surrogates_keep_kind_and_identity(spark):
    # Personal data made up for the test.
    mail, phone, card, token = "jane.roe7@mail3.sample.org", "+1 (743) 555-3824", "4465758382889437", "1eb9c654e721b4f812088970e66a6345cee33dd6"
    texts = [f"Write to {mail}, or {mail}! Call {phone}.", f"{phone} is not +1 (743) 555-3825; host 10.20.30.40 v1.2.3", f'token = "{token}" {card}',
             "Mrs. Anna Smith met Mr. Jones and Г-жа Анна Петрова", "Nothing here: 12, 3.14, 2024-01-02 and a@b", None, "", f"{mail}", f"{mail}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: (r.text, r.n_replaced) for r in private.replace_private(docs, "k").collect()}
    assert [rows[i][1] for i in range(9)] == [3, 3, 2, 3, 0, 0, 0, 1, 1]
    assert [rows[i][0] for i in (4, 5, 6)] == texts[4:7]
    first = re.fullmatch(r"Write to ([a-z]{4}\.[a-z]{3}\d@\S+\.example), or (\S+)! Call (\+1 \(\d{3}\) \d{3}-\d{4})\.", rows[0][0])
    assert first[1] == first[2] == rows[7][0] == rows[8][0] != mail and first[3] != phone
    assert rows[1][0].startswith(first[3] + " is not +1 (") and rows[1][0].count(first[3]) == 1 and rows[1][0].endswith(" v1.2.3")
    secret, number = re.fullmatch(r'token = "([0-9a-f]{40})" (4\d{15})', rows[2][0]).groups()
    digits = [int(d) for d in reversed(number)]
    assert secret != token and (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    woman, russian = re.fullmatch(r"Mrs\. (\w+) [A-Z][a-z]+ met Mr\. [A-Z][a-z]+ and Г-жа (\w+) [А-Я][а-я]+", rows[3][0]).groups()
    assert woman in private.GIVEN_NAMES["latin", "f"].split() and russian in private.GIVEN_NAMES["cyrillic", "f"].split()


def test_no_two_entities_share_a_surrogate(spark):
    values = spark.range(3000).selectExpr("concat('10.0.', id div 250, '.', id % 250) AS value").union(spark.range(60).selectExpr("concat('a', id % 10, '@b', id div 10, '.org')"))
    rows = private.surrogates(values, "k").collect()
    assert len({r.value for r in rows}) == len({r.surrogate for r in rows}) == len(rows) == 3060
    assert not {r.value for r in rows} & {r.surrogate for r in rows}


def test_addresses_in_any_script_are_replaced(spark):
    # Addresses made up for the test.
    parts = [("李小龙", "例子"), ("さくら", "テスト"), ("김철수", "보기"), ("محمد", "مثال"), ("דוד", "דוגמה"), ("राम", "उदाहरण"), ("สมชาย", "ตัวอย่าง"), ("ŁØ", "ßþ")]
    values = [f"{name}@{domain}.{top}" for name, domain in parts for top in ("cn", "com")] + [f"_@-.{top}" for top in ("cn", "com", "org")]
    docs = spark.createDataFrame([(i, f"to {v} now") for i, v in enumerate(values)], "doc_id long, text string")
    rows = {r.doc_id: r.text for r in private.replace_private(docs, "k").collect()}
    assert len(set(rows.values())) == len(values) and all(re.fullmatch(r"to \S+@\S+\.example now", t) for t in rows.values())
    for i, (name, domain) in enumerate(parts):
        assert not any(name in rows[k] or domain in rows[k] for k in (2 * i, 2 * i + 1))


def test_whole_names_go_and_family_names_agree(spark):
    # Names made up for the test.
    names = ["Mr. McDonald", "Mrs. Anna Smith-Jones", "Dr. Martin Luther King", "Mr. O'Brien", "Mr. J. Smith", "Mr. John Smith", "Mr. Smith", "Dr. J.R. Smith",
             "Ms. Anna de Vries", "Ms. de Vries", "Mr. T.", *[f"Mr. {chr(65 + i)}eter Smith" for i in range(26)]]
    docs = spark.createDataFrame([(i, f"then {n}'s dog saw it") for i, n in enumerate(names)], "doc_id long, text string")
    more = docs.sparkSession.createDataFrame([(100, "Mr. and Mrs. said"), (101, "Mr. T. said"), (102, "Mr. Smith Mrs. Jones I saw")], docs.schema)
    rows = {r.doc_id: r.text for r in private.replace_private(docs.union(more), "k").collect()}
    assert rows.pop(100) == "Mr. and Mrs. said" and re.fullmatch(r"Mr\. [A-Z][a-z]+ said", rows.pop(101))
    assert re.fullmatch(r"Mr\. (?!Smith)\w+ Mrs\. (?!Jones)\w+ I saw", rows.pop(102))
    found = [re.fullmatch(r"then (\w+\.) ((?:[A-Z][a-z]+ )*)([A-Z][a-z]+)'s dog saw it", rows[i]) for i in range(len(names))]
    assert all(found) and len(set(rows.values())) == len(names)
    assert [bool(m[2]) for m in found[:11]] == [False, True, True, False, True, True, False, True, True, False, False]
    assert len({m[3] for n, m in zip(names, found) if n.endswith("Smith")}) == 1 and found[8][3] == found[9][3]
    assert len({m[3] for m in found}) == 7


def test_odd_rows(odd_documents):
    assert private.replace_private(odd_documents, "k").count() == odd_documents.count()
    assert private.replace_private(odd_documents.limit(0), "k").count() == 0
