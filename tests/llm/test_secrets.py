"""Secret scans on made-up credentials and harmless look-alikes."""

import random

from eventlens.llm.secrets import find_candidates, redact_secrets, scan_secrets


def made_up_documents():
    """None of these credentials is real: all come from a seeded generator."""
    rng = random.Random(11)
    pick = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    rows, truth = [], {}
    for i in range(240):
        hexes, digits = pick("0123456789abcdef", 38) + "a1", pick("123456789", 16)
        value, before, secret = [
            (hexes, 'set token = "', True), (hexes[:20], "password=", True), ("AKIA" + pick("ABCDEFGHJKLMNP23456789", 15) + "7", "use ", True),
            (digits, "call about ", False), (hexes, "see commit ", False), ("a/long1/path/to/some-file", "open ", False),
        ][i % 6]
        rows.append((i, f"Some words here, {before}{value}{chr(34) if before.endswith(chr(34)) else ''} and é more words.", "x"))
        truth[i] = (value, secret)
    return rows, truth


def test_finds_and_redacts(spark):
    rows, truth = made_up_documents()
    table = spark.createDataFrame(rows, "doc_id long, text string, candidate string").repartition(3)
    labelled = find_candidates(table.where("doc_id < 120"))
    known = spark.createDataFrame([(i, float(s)) for i, (_, s) in truth.items()], "id long, label double")
    found = scan_secrets(table, labelled.join(known, "id")).collect()
    assert {r.doc_id: r.candidate for r in found} == {i: v for i, (v, _) in truth.items()}
    held_out = [r.secret == truth[r.doc_id][1] for r in found if r.doc_id >= 120]
    assert sum(held_out) >= 0.95 * len(held_out)
    clean = {r.doc_id: r for r in redact_secrets(table).collect()}
    for i, text, other in rows:
        value, secret = truth[i]
        assert clean[i].text == (text.replace(value, "[secret]") if secret else text) and clean[i].candidate == other


def test_odd_rows(spark):
    """Null and empty texts, null and repeated ids, several candidates in a text, an empty table."""
    rows = [(1, None), (1, ""), (None, "password=abcdef0123456789x"), (2, "token: aaaa1111bbbb2222cccc, 1234567890123456! token: aaaa1111bbbb2222cccc"), (2, "password=zzzz9999yyyy8888")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.text for r in redact_secrets(table).collect()), key=str)
    assert got == sorted([None, "", "password=[secret]", "password=[secret]", "token: [secret], 1234567890123456! token: [secret]"], key=str)
    assert scan_secrets(table.limit(0)).count() == 0


def test_short_and_odd_passwords(spark):
    """Made-up passwords: short, of letters only, with other signs, quoted, and in URLs."""
    texts = {
        "password=Hunter2024 and more": "password=[secret] and more",
        "password: P@ss!2024word.": "password: [secret].",
        "db1_prod_main_password=Hunter2024;user=me": "db1_prod_main_password=[secret];user=me",
        '{"api_key": "QwertyUiopAsdfghJkl", "n": 1}': '{"api_key": "[secret]", "n": 1}',
        "use postgres://app:S3cretPw@db/x or redis://:p@ss@host": "use postgres://app:[secret]@db/x or redis://:[secret]@host",
        "login?token=abcdef&user=me": "login?token=[secret]&user=me",
        "pwd = '" + "a" * 50_000 + "'": "pwd = '[secret]'",
        "password=" + "a.b," * 20_000 + "c": "password=[secret]",
        "password:  " + "a." * 300_000 + "c": "password:  [secret]",
        "password = None, token: ${TOKEN}": "password = None, token: ${TOKEN}",
        "see http://host:8080/a and a@b": "see http://host:8080/a and a@b",
    }
    rows, _ = made_up_documents()
    table = spark.createDataFrame([(i, text) for i, text, _ in rows] + [(1000 + i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    clean = {r.doc_id: r.text for r in redact_secrets(table).where("doc_id >= 1000").collect()}
    assert [clean[1000 + i] for i in range(len(texts))] == list(texts.values())


def test_certain_form_outweighs_forest(spark):
    """The forest learns here that everything is harmless but one odd finding; the keys are made up."""
    table = spark.createDataFrame([(i, f"use AKIA{i:016d} now") for i in range(40)], "doc_id long, text string")
    findings = find_candidates(table).selectExpr("*", "double(id = 0) as label")
    assert scan_secrets(table, findings).where("secret").count() == 40
