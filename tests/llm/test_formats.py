"""Secret scan and preference formatting."""

from __future__ import annotations

import hashlib
import random

from dayclock.llm import preferences, secrets


def test_secrets_are_told_from_checksums(spark):
    """All keys and texts are invented for the test."""
    rng = random.Random(6)
    words = lambda n: " ".join(rng.choice(["there", "within", "nation", "thing", "over", "international"]) for _ in range(n))
    def row(i):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        line, secret = rng.choice([(f'token = "{key}"', key), (f"password: {key}", key), (f"commit {key}", None),
                                   (f"see internationalisation{i % 7}", None), (f"card {rng.randrange(10**15, 10**16)}", None)])
        return i, "src/app/main.py", f"{words(8)} {line} {words(5)}", secret
    rows = [row(i) for i in range(600)]
    schema = "doc_id long, path string, text string, secret string"
    model = secrets.train(spark.createDataFrame(rows[:400], schema), trees=15)
    new = [*rows[400:], (900, None, None, None), (901, None, "", None), (902, None, "a" * 100_000, None)]
    found = {(r["doc_id"], r["secret"]) for r in secrets.scan(spark.createDataFrame(new, schema), model).collect()}
    true = {(r[0], r[3]) for r in new if r[3]}
    assert len(found & true) >= 0.97 * len(true) and len(found - true) <= 0.03 * len(true)


def test_candidates_know_their_neighbours(spark):
    docs = spark.createDataFrame([(1, None, "key=ABCDEFGHIJKLMNOPQ; then 0123456789abcdef")], "doc_id int, path string, text string")
    rows = secrets.candidates(docs).orderBy("nth").collect()
    assert [(r["candidate"], r["before"], r["after"]) for r in rows] == [
        ("ABCDEFGHIJKLMNOPQ", "key=", "; then "), ("0123456789abcdef", "; then ", "")]


def test_assigned_values_are_candidates(spark):
    """All passwords and keys are invented for the test."""
    expected = {
        'password = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "pwd: s3cr3t!Pass#2024word, then": ["s3cr3t!Pass#2024word"],
        "API_KEY=24be64439e3e49cf46b0": ["24be64439e3e49cf46b0"],
        "VERY_LONG_SERVICE_PASSWORD=x!1": ["x!1"],
        '{"secret": "a b\'c"}': ["a b'c"],
        "?token=abc1&user=bob": ["abc1"],
        "checksum_of_the_file=24be64439e3e49cf46b0": ["24be64439e3e49cf46b0"],
        'x "QUJDREVGR0hJSktMTU5PUA==" y': ["QUJDREVGR0hJSktMTU5PUA=="],
        "24be64439e3e49cf46b0: expired": ["24be64439e3e49cf46b0"],
        "the author: someone, a = b": [],
        'password_for_the_production_database = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        'password      = "Tr0ub4dor&3"': ["Tr0ub4dor&3"],
        "a_name_that_goes_on_and_on_up_to_its_token" + 60 * " " + ":=" + 60 * " " + "x!2": ["x!2"],
        "password: " + "ab!" * 50_000: ["ab!" * 50_000],
    }
    docs = spark.createDataFrame([(i, None, t) for i, t in enumerate(expected)], "doc_id int, path string, text string")
    found = {i: [] for i in range(len(expected))}
    for r in secrets.candidates(docs).orderBy("doc_id", "nth").collect():
        found[r["doc_id"]].append(r["candidate"])
    assert list(found.values()) == list(expected.values())


def test_nothing_to_learn_from(spark):
    schema = "doc_id long, path string, text string, secret string"
    for rows in ([], [(1, None, None, None)], [(1, "src0", "no candidates", None)]):
        docs = spark.createDataFrame(rows, schema)
        found = secrets.scan(docs, secrets.train(docs))
        assert found.columns == ["doc_id", "nth", "secret", "score"] and found.count() == 0


def test_a_path_without_folder_counts_whole(spark):
    docs = spark.createDataFrame([(i, p, "0123456789abcdef") for i, p in enumerate(["Src/app/main.py", "src0", "", None])],
                                 "doc_id int, path string, text string")
    rows = secrets.features(secrets.candidates(docs), "0" * 26**3).orderBy("doc_id").collect()
    assert [r["folder"] for r in rows] == ["src/app/", "src0", "", ""]


def test_the_dictionary_covers_words(spark):
    """The key is invented for the test; it stands in the text, but is no word."""
    texts = spark.createDataFrame([("the user has a name", ), ('token = "Qwertz!uiop"', ), (None, ), ("", )], "text string")
    words = secrets.dictionary(texts)
    assert sorted(words) == ["has", "name", "the", "user"]
    expected = {"userName_0123456789": 8, "USER-NAME-0123456": 8, "Qwertzuiopasdfghjk": 0, "the0123456789abcdef": 3}
    rows = spark.createDataFrame([(c, ) for c in expected], "candidate string").select("candidate", secrets.covered_letters(words).alias("n"))
    assert {r["candidate"]: r["n"] for r in rows.collect()} == expected
    assert rows.select(secrets.covered_letters([]).alias("n")).distinct().collect() == [(0, )]


def test_common_turns_become_the_prompt(spark):
    """The chats are invented for the test."""
    a, b = [("user", "hi"), ("assistant", "hello"), ("user", "2+2?")], [("assistant", "4"), ("user", "thanks")]
    rows = [(1, c, i, *t) for c, tail in ((True, b), (False, [("assistant", "5 <|end|>")])) for i, t in enumerate(a + tail)]
    rows += rows[:2]  # repeated rows
    rows += [(2, True, 0, "user", None), (2, False, 0, "user", None), (3, True, 0, "user", "x"), (4, None, 0, "user", "x"),
             (5, True, 0, "user", "a"), (5, False, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "pair_id int, chosen boolean, turn int, role string, text string")
    found = {r["pair_id"]: r for r in preferences.format_preferences(turns).collect()}
    assert sorted(found) == [1, 2, 3, 5]
    text = lambda parts: "".join(p["text"] for p in parts)
    first = found[1]
    assert first["n_common"] == 3
    assert first["prompt"] == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n2+2?<|end|>\n"
    assert text(first["chosen"]) == "<|assistant|>\n4<|end|>\n<|user|>\nthanks<|end|>\n"
    assert [p["text"] for p in first["chosen"] if p["train"]] == ["4<|end|>\n"]
    assert [p["text"] for p in first["rejected"] if p["train"]] == ["5 < |end|><|end|>\n"]
    assert found[2]["n_common"] == 1 and found[2]["chosen"] == found[2]["rejected"] == []
    assert found[3]["prompt"] == "" and text(found[3]["chosen"]) == "<|user|>\nx<|end|>\n" and found[3]["rejected"] == []
    assert found[5]["n_common"] == 0
    assert preferences.format_preferences(turns.limit(0)).count() == 0
