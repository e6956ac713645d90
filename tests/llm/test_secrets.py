"""Secret scans.  All credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from cellarsync.llm.secrets import find_secrets, redact, redact_secrets, scan_secrets
from odd_rows import no_docs, odd_docs

KEY = "AKIA" + "Q7" * 8
RANDOM = "zX9kQ2mWv7Lp"


def test_patterns():
    text = f'é Password = "{RANDOM}" token: abc {KEY} {"0a" * 12} secret: token: {RANDOM}'
    spans = find_secrets(text)
    assert [(kind, text[a:b]) for kind, a, b in spans if kind != "literal"] == [
        ("assign", f'Password = "{RANDOM}'), ("access", KEY), ("hex", "0a" * 12)]
    assert find_secrets(None) == find_secrets("") == []


def test_constants_reach_sensitive_names():
    text = f'SALT_VALUE = "{RANDOM}"\nname = "{RANDOM[::-1]}"\nclient_credentials = name\ncolour = "{RANDOM.lower()}"\npwd = "changeme"\n'
    found = [text[a:b] for kind, a, b in find_secrets(text) if kind == "literal"]
    assert found == [RANDOM[::-1]]


@pytest.mark.parametrize("line", [
    'password: str = "{}"', 'const apiKey: string = "{}"', "pwd: Optional[str]='{}'", 'credentials: str | None = "{}"',
    'const DB_PWD: &\'static str = "{}";', 'var dbPwd string = "{}"', 'os.environ["DB_PWD"] = "{}"', "note: db_pwd = {}",
    'KEY: str = "{}"\nclient_credentials: str = KEY'])
def test_typed_and_subscripted_names(line):
    text = line.format(RANDOM)
    assert RANDOM in [text[a:b] for kind, a, b in find_secrets(text) if kind == "literal"]
    assert RANDOM not in redact(text)


@pytest.mark.parametrize("line, secret", [
    ("DB_PASS=hunter2x", "hunter2x"), ("export SMTP_PASS='m4il-gate'", "m4il-gate"), (f"client_key: {RANDOM}", RANDOM),
    (f'ssh_key = "{RANDOM}"', RANDOM), (f'"auth": "{RANDOM}"', RANDOM),
    ('passphrase = "seven green rivers walk"', "seven green rivers walk"),
    ('password: "seven green rivers walk"', "seven green rivers walk")])
def test_common_names_of_secrets(line, secret):
    assert secret in [line[a:b] for kind, a, b in find_secrets(line) if kind == "literal"]
    assert not any(word in redact(line) for word in secret.split())


def test_plain_values_of_keys_stay():
    text = 'sort_key = "order_2024_item"\nprimary_key: customer_id\nkey: "customerOrderName"\nauth = "required"\n'
    assert redact(text) == text


def test_redaction_leaves_the_rest():
    assert redact(f"a {KEY} b") == "a [access] b"
    assert redact("nothing here: 12") == "nothing here: 12"


def plain_spans(text):
    """The three patterns by trying every start in turn."""
    found = []
    for kind, pattern, group, least in (
            ("assign", r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""", 1, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24)):
        pattern, at = re.compile(pattern, re.ASCII | (re.IGNORECASE if kind == "assign" else 0)), 0
        while at < len(text):
            match = pattern.match(text, at)
            if match and len(match[group]) >= least:
                found.append((match.start(), kind, match.end()))
            at = match.end() if match else at + 1
    return sorted(found, key=lambda s: (s[0], ["assign", "access", "hex"].index(s[1])))


def test_spans_and_digests_match_a_plain_scan(spark):
    draw = random.Random(4)
    parts = ["password", "Token", "api_key", "apikey", '"', "'", " ", "=", ":", "\n", "é", "AKIA", "Q7" * 8, "0a" * 12, "f", "abc", RANDOM]
    texts = ["".join(draw.choices(parts, k=60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in scan_secrets(docs).collect():
        spans = plain_spans(texts[row.doc_id])
        digest = ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        assert row.base_sha256 == hashlib.sha256(digest.encode()).hexdigest(), texts[row.doc_id]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in ("assign", "access", "hex"))


def test_long_text_full_of_secrets():
    lines = [f'db_pwd = "{RANDOM}{i}"\npassword = "{RANDOM}{i}"\n' for i in range(80_000)]  # about 4 MB
    started = time.monotonic()
    assert len(find_secrets("".join(lines))) == 160_000
    assert time.monotonic() - started < 60  # with the square of the number of secrets it would be hours


def test_odd_rows(odd_docs, no_docs):
    assert scan_secrets(odd_docs).where("spans = ''").count() == odd_docs.count()
    assert sorted(map(repr, redact_secrets(odd_docs).collect())) == sorted(map(repr, odd_docs.collect()))
    assert scan_secrets(no_docs).count() == redact_secrets(no_docs).count() == 0
