"""Secret search on texts made up for the tests; none of the credentials is real."""

import re

from strata.llm import secrets

# Invented configuration lines with random strings in place of credentials.
CODE = """client_credential_provider = load_credential_provider_from_environment()
auth header: Bearer Zk3vQ9xLmT72pWcRf8Yh1Bn5KdJs
private_key_path = /etc/service/client_credential_provider/keys"""


def expected_base(text):
    """The fixed patterns, searched plainly one after another."""
    found = [(m.start(), "assign", m.end()) for m in re.finditer(
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        if len(m[2]) >= 6]
    found += [(m.start(), "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[0], secrets.KINDS.index(s[1])))


def test_secrets_by_pattern_and_by_novelty(spark):
    texts = [CODE, None, "", "token: a token=abcdef", "é AKIA" + "B7" * 8, "AKIAAKIA short", "x" * 30 + "a1" * 12 + "g",
             "API_KEY='k-1234567'", "secret=" + "ab12" * 9, "token " + "lowercasewordsonly" * 2, "ſecret=abcdefgh", CODE]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, base string")
    rows = {row["doc_id"]: row for row in secrets.find(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert [(s["start"], s["kind"], s["end"]) for s in rows[i]["base"]] == expected_base(text or ""), text
        novel = [text[s["start"]:s["end"]] for s in rows[i]["spans"] if s["kind"] == "novel"]
        assert novel == (["Zk3vQ9xLmT72pWcRf8Yh1Bn5KdJs"] if text == CODE else []), text


def test_empty_table_has_no_secrets(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert secrets.summary(secrets.find(docs)).collect() == []
