import random
import string

from pyspark.sql import functions as F

from shopstream.llm import secretspans

# All credentials in this file are made up for these tests.


def kinds(text):
    return [(k, text[a:b]) for k, a, b in secretspans.spans(text)]


def test_known_forms():
    assert kinds('é Password = "abc123" x') == [("assign", 'Password = "abc123')]
    assert kinds("token=ab.12 api-key=abcdef APIKEY:abcdef") == [("assign", "APIKEY:abcdef")]
    assert kinds("password=token:abcdef1") == []          # the first match is too short, and takes the second's word
    assert kinds("AKIA" + "B" * 15 + " AKIA" + "C" * 16) == [("access", "AKIA" + "C" * 16)]
    run = "0123456789abcdef" * 2
    assert kinds("g" + run[:24] + "G " + run[:23]) == [("hex", run[:24])]
    assert kinds("secret=" + run) == [("assign", "secret=" + run), ("hex", run)]


def test_random_keys_are_novel_and_names_are_not():
    rng = random.Random(11)
    key = lambda n: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))
    found = sum(kinds(f"the private credential is {k} for now") == [("novel", k)] for k in (key(40) for _ in range(100)))
    assert found >= 98
    for plain in ("authorization_configuration_settings", "/usr/local/bin/application", "ababzababzababzababzababz"):
        assert kinds(f"the private key is in {plain} here") == []
    seen = key(32)
    assert kinds(f"{seen} is a name; key {seen}") == []    # repeated nearby, so it adds nothing new
    assert kinds(f"nothing telling stands before {seen} here") == []


def test_all_lines_of_a_private_key_are_found():
    rng = random.Random(5)
    base64 = string.ascii_letters + string.digits + "+/"
    for last in (2, 10, 40, 64):
        lines = ["".join(rng.choices(base64, k=64)) for _ in range(24)] + ["".join(rng.choices(base64, k=last)) + "=="]
        for head in ("", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-256-CBC,00112233445566778899AABBCCDDEEFF\n\n"):
            text = f"see\n-----BEGIN RSA PRIVATE KEY-----\n{head}" + "\n".join(lines) + "\n-----END RSA PRIVATE KEY-----\nThanks\n"
            assert [s for _, s in kinds(text)][-25:] == lines
            assert "Thanks" not in [s for _, s in kinds(text)]
    escaped = '{"private_key": "-----BEGIN PRIVATE KEY-----\\n' + "\\n".join(lines) + '\\n-----END PRIVATE KEY-----\\n"}'
    assert [s.removeprefix("n") for _, s in kinds(escaped)] == lines


def test_random_keys_of_small_alphabets_are_novel():
    rng = random.Random(6)
    for alphabet in ("0123456789ABCDEF", "0123456789", string.ascii_uppercase + "234567", string.ascii_lowercase):
        for size in (40, 96, 128, 500):
            keys = ["".join(rng.choices(alphabet, k=size)) for _ in range(40)]
            found = sum(kinds(f"the private credential is {k} for now") in ([("novel", k)], [("hex", k)]) for k in keys)
            assert found >= 39, (alphabet, size, found)
    assert kinds("the private key is " + "0123456789ABCDEF" * 8 + " here") == []


def test_columns_and_odd_rows(spark):
    text = "😀 password=hunter22 and " + "AKIA" + "Z" * 16
    docs = spark.createDataFrame([(1, text, 1), (2, None, 1), (3, "", 1), (None, "plain " * 20_000, None)], "doc_id int, text string, secrets int")
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in secretspans.scan(docs).collect()}
    assert rows == {1: [("assign", 2, 19), ("access", 24, 44)], 2: [], 3: [], None: []}
    clean = {r[0]: r[1] for r in docs.select("doc_id", secretspans.without_secrets(F.col("text"))).collect()}
    assert clean == {1: "😀 [secret] and [secret]", 2: None, 3: "", None: "plain " * 20_000}
    assert secretspans.scan(docs.limit(0)).collect() == []
