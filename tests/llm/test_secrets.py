"""Secret search on made-up credentials; none of them is real."""

import random

from uptake.llm import automata, secrets

rng = random.Random(7)


def hex_text(n):
    return "".join(rng.choice("0123456789abcdef") for _ in range(n))


def key_text():
    return "AKIA" + "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(16))


def test_rules():
    text = f"é Token : '{'a' * 6}' password=short1 API_KEY=\"x.y\" ſecret=abcdefgh {hex_text(24)} AKIA{'0' * 15} {key_text()}"
    got = [(secrets.KINDS[k], text[s:e]) for s, k, e in secrets.rule_spans(text)]
    assert [k for k, _ in got] == ["assign", "assign", "hex", "access"]
    assert got[0][1] == "Token : '" + "a" * 6
    # A match that is too short still uses up its text.
    assert secrets.rule_spans("password=token:abcdefgh") == []


def test_automaton_learns_a_format():
    a = automata.learn(["ab" * n for n in range(1, 40)] * 10)
    assert a.log_likelihood("ababab") > a.log_likelihood("aabbab") > a.log_likelihood("zzzzzz")


def test_formats_find_what_no_rule_names(spark):
    rows = [(i, f"some words token = \"{hex_text(40)}\" and {rng.randint(10**15, 10**16 - 1)} more") for i in range(300)]
    rows += [(i, f"key {key_text()} then averyveryverylongordinaryword") for i in range(300, 600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    formats = secrets.learn_formats(docs)
    assert formats.is_credential(hex_text(20) + "0a1b")
    assert not formats.is_credential("1234567890123456")
    assert not formats.is_credential("averyverylongordinaryword")
    odd = [(1, None, 1), (2, "", 2), (3, f"id {hex_text(22)} and 4661596371091201", 3), (3, f"x{hex_text(30)}", 4),
           (None, "word " * 50_000, 5)]
    found = secrets.find_secrets(spark.createDataFrame(odd, "doc_id long, text string, spans int"), formats).collect()
    assert sorted((repr(r.doc_id), len(r.base), [s.kind for s in r.spans]) for r in found) == [
        ("1", 0, []), ("2", 0, []), ("3", 0, ["format"]), ("3", 1, ["hex"]), ("None", 0, [])]
    clean = {r.text for r in secrets.redact(spark.createDataFrame(odd[:4], "doc_id long, text string, n int"), formats).collect()}
    assert clean == {None, "", "id [secret] and 4661596371091201", "x[secret]"}


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    formats = secrets.learn_formats(none)
    assert secrets.find_secrets(none, formats).count() == 0
    assert not formats.is_credential("anything")
