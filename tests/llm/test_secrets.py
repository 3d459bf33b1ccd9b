import hashlib
import random
import re

from shopsignal.llm import queries, secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_table
from tests.support import assert_same_rows

# All credentials in this file are fake and used only for testing.
FAKE_ACCESS_KEY = "AKIA" + "MADEUP23MADEUP45"
HIGH_ENTROPY_STRING = "q7Zt/Lm2Xv9Rb+Kc4Wd8Yf1Hj6Np3Sg5Ue0Ao7Ti"
HEX = "0123456789abcdef" * 2

CASES = [
    (f'é😀 Token = "{HEX}"', [("assign", f'Token = "{HEX}'), ("hex", HEX)]),
    ("password: short, API_KEY='long.enough'", [("assign", "API_KEY='long.enough")]),
    ("toKen=kelvinsign AKIATOOSHORT", []),
    (f"build {HIGH_ENTROPY_STRING} passed", []),
    (
        f"{FAKE_ACCESS_KEY}\n{HIGH_ENTROPY_STRING}",
        [("access", FAKE_ACCESS_KEY), ("random_string", HIGH_ENTROPY_STRING)],
    ),
    (f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_STRING}", [("access", FAKE_ACCESS_KEY)]),
    (
        f"{HIGH_ENTROPY_STRING}{' ' * 300}{FAKE_ACCESS_KEY}",
        [("random_string", HIGH_ENTROPY_STRING), ("access", FAKE_ACCESS_KEY)],
    ),
    (
        f"{HIGH_ENTROPY_STRING}{' ' * 301}{FAKE_ACCESS_KEY}",
        [("access", FAKE_ACCESS_KEY)],
    ),
    ("pwd=x1!y", []),
    ("user=kim host=db.example", []),
    (
        "Server=db.example;Uid=kim;Pwd=x1!y;",
        [("account", "kim"), ("named_secret", "x1!y")],
    ),
    (
        "postgres://kim:pw1@db.example/shop",
        [("url_account", "kim"), ("url_password", "pw1")],
    ),
]


def reference_spans(text: str) -> list[tuple[int, int, str]]:
    key_pattern = "(?ai:password|passwd|secret|token|api_?key)"
    assignment = key_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    return sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    )


def test_base_secret_types_match_reference_on_sample(spark, shop_dir):
    expected = []
    for doc in read_sample_table(shop_dir).to_pylist():
        spans = reference_spans(doc["text"])
        digest = hashlib.sha256(
            ",".join(span[2] for span in spans).encode()
        ).hexdigest()
        counts = [sum(span[1] == kind for span in spans) for kind in range(3)]
        expected.append((doc["doc_id"], *counts, digest))
    assert any(row[1] for row in expected)
    assert_same_rows(queries.document_secrets(spark, shop_dir).drop("spans"), expected)


def test_assignment_span_includes_key_but_only_value_is_masked(spark, tmp_path):
    cases = [
        ("é😀 passwd : 'abcdef'", "assign:3:19", "é😀 passwd : '[SECRET]'"),
        (f"token={FAKE_ACCESS_KEY}", "assign:0:26,access:6:26", "token=[SECRET]"),
        (f"{HEX}apikey=abcdef", "hex:0:33,assign:32:45", "[SECRET]pikey=[SECRET]"),
        ("password=abcde", "", "password=abcde"),
    ]
    docs = documents(spark, enumerate(case[0] for case in cases))
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    report = queries.document_secrets(spark, str(tmp_path))
    masked = secrets.mask_secrets(docs)

    assert_same_rows(
        report.select("doc_id", "spans", "base_sha256"),
        [
            (n, c[1], hashlib.sha256(c[1].encode()).hexdigest())
            for n, c in enumerate(cases)
        ],
    )
    assert_same_rows(
        masked.select("doc_id", "text"), enumerate(case[2] for case in cases)
    )


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = CASES + [(text, []) for text in EDGE_CASE_TEXTS]
    cases.append(
        (f"{EDGE_CASE_TEXTS[-1]} {FAKE_ACCESS_KEY}", [("access", FAKE_ACCESS_KEY)])
    )
    spans = dict(
        secrets.find_secrets(documents(spark, enumerate(c[0] for c in cases))).collect()
    )
    for doc_id, (text, expected) in enumerate(cases):
        assert [
            (span.kind, text[span.start : span.end]) for span in spans[doc_id]
        ] == expected


def test_interval_join_matches_brute_force(spark):
    choices = random.Random(1).choices
    max_distance = 25
    fragments = [
        "user=kim",
        "pwd=x1y2",
        HIGH_ENTROPY_STRING,
        "host=db.example",
        "\n\n",
        "word",
        "some longer filler",
    ]
    text = " ".join(choices(fragments, [1, 2, 1, 1, 1, 6, 4], k=1500))
    matches = [
        (secrets.PATTERNS[kind].role, *rest)
        for kind, *rest in secrets.find_matches(text)
    ]
    expected = {
        (start, end)
        for role, scope, start, end in matches
        for other_role, other_scope, other_start, other_end in matches
        if other_role in secrets.COMPLEMENTARY_ROLES.get(role, ())
        and scope == other_scope
        and max(other_start - end, start - other_end) <= max_distance
    }
    spans = (
        secrets.find_secrets(documents(spark, [(1, text)]), max_distance).first().spans
    )
    assert 50 < len(expected) < len(matches)
    assert [(span.start, span.end) for span in spans] == sorted(expected)


def test_masking_keeps_every_row(spark):
    cases = [
        (1, f"token={HEX} end", "token=[SECRET] end"),
        (1, f"token={HEX} end", "token=[SECRET] end"),
        (1, f"id {HIGH_ENTROPY_STRING}", f"id {HIGH_ENTROPY_STRING}"),
        (None, f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_STRING}", "[SECRET] [SECRET]"),
        (2, None, None),
        (3, "", ""),
    ]
    docs = documents(spark, [case[:2] for case in cases])
    masked = secrets.mask_secrets(docs)
    assert masked.columns == docs.columns
    assert_same_rows(masked.select("doc_id", "text"), [case[::2] for case in cases])


def test_empty_input_returns_no_rows(spark):
    assert secrets.find_secrets(documents(spark, [])).collect() == []
