import hashlib
import random
import re
from collections import Counter

import pytest

from starmart.llm import queries, secret_scan
from starmart.llm.secret_scan import RULES, Rule, redact_secrets, with_secrets
from starmart.llm.trigram_index import matching_texts, trigram_index
from starmart.llm.trigram_queries import ANY_TEXT, AllOf, AnyOf, trigram_query
from starmart.sources.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

# All credentials in this file are synthetic test data.
ACCESS_KEY = "AKIA" + "X" * 16
HEX_KEY = "0123456789abcdef" * 2
SAMPLE_SECRETS = {
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 12,
    "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
    "url_login": "://nobody:made-up@",
}
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def run_reference_scan(doc_id, text):
    spans = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    serialized_spans = ",".join(span for *_, span in sorted(spans))
    match_counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        doc_id,
        match_counts[0],
        match_counts[1],
        match_counts[2],
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def matches_query(text, query):
    if isinstance(query, bytes):
        return query in text.encode().lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


def test_query_matches_full_scan(spark, small_dir, tmp_path):
    rows = [
        *read_table_rows(small_dir, "documents", "doc_id", "text"),
        *(
            (None, f"😀é ApiKey' : \"{HEX_KEY}"),
            (-1, None),
            (-2, ""),
            (-3, ACCESS_KEY),
            (-3, ACCESS_KEY),
        ),
        (
            -4,
            f"token=token = abcdefg passwd:12345 PASSWD:123456 \N{LATIN SMALL LETTER LONG S}ecret=abcdefg",
        ),
        (
            -5,
            f"{ACCESS_KEY[:-1]} {HEX_KEY[:23]} {HEX_KEY[:24]} {generate_text(1, 400_000)} api_key={ACCESS_KEY}",
        ),
    ]
    with_conflicting_columns(
        create_df(spark, rows), "secrets", "queries"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert to_multiset(queries.secret_scan(spark, tmp_path)) == Counter(
        run_reference_scan(*row) for row in rows
    )


def test_trigram_queries_match_hand_computed_results():
    assert trigram_query("AKIA[A-Z0-9]{16,}") == AllOf((b"aki", b"kia"))
    assert trigram_query("ab[cd].*xyz") == AllOf((AnyOf((b"abc", b"abd")), b"xyz"))
    assert (
        trigram_query("abc|x")
        == trigram_query("(abc)*")
        == trigram_query("(?!abc)")
        == ANY_TEXT
    )
    assert [rule.kind for rule in RULES if trigram_query(rule.pattern) == ANY_TEXT] == [
        "hex"
    ]


def test_trigram_query_has_no_false_negatives():
    rng, num_selective_queries = random.Random(1), 0

    def generate_pattern(depth):
        if depth == 0:
            return rng.choice(
                [
                    "a",
                    "b",
                    "A",
                    "é",
                    "ab",
                    "aba",
                    "[ab]",
                    "[a-b]",
                    "[^a]",
                    ".",
                    r"\b",
                    "(?=a)",
                ]
            )
        templates = ["{}{}"] * 5 + [
            "({}|{})",
            "({})?{}",
            "({})+{}",
            "{}({})*",
            "({}){{2}}{}",
            "(?i:{}){{2,4}}{}",
        ]
        return rng.choice(templates).format(
            generate_pattern(depth - 1), generate_pattern(depth - 1)
        )

    texts = ["".join(rng.choices("aaabbAé ", k=rng.randint(0, 12))) for _ in range(150)]
    for pattern in (generate_pattern(rng.randint(1, 3)) for _ in range(600)):
        query, regex = trigram_query(pattern), re.compile(pattern, re.ASCII)
        num_selective_queries += query != ANY_TEXT
        assert all(
            matches_query(text, query) for text in texts if regex.search(text)
        ), pattern
    assert num_selective_queries > 200


def test_materialized_index_supports_new_rules(spark):
    docs = create_df(
        spark, enumerate(["PIN code 1234", "pin", " code", "code of a pin co"])
    )
    index = materialize(trigram_index(docs))
    rule = Rule("pin", r"(?i)pin code \d+")
    assert matching_texts(index, [trigram_query(rule.pattern)]).count() == 2
    rows = with_secrets(docs, [rule], index=index).orderBy("doc_id").collect()
    assert [row.secrets for row in rows] == [[("pin", 0, 13)], [], [], []]


def test_detects_known_secret_formats(spark):
    docs = create_df(
        spark, enumerate(f"see {secret} here" for secret in SAMPLE_SECRETS.values())
    )
    detected_secrets = [
        row.secrets for row in with_secrets(docs).orderBy("doc_id").collect()
    ]
    assert detected_secrets == [
        [(kind, 4, 4 + len(secret))] for kind, secret in SAMPLE_SECRETS.items()
    ]


@pytest.mark.parametrize("most_broadcast", [0, 1000])
def test_redaction_merges_overlapping_spans_and_preserves_other_text(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(secret_scan, "MAX_BROADCAST_CANDIDATES", most_broadcast)
    texts = [f"token={HEX_KEY} and {ACCESS_KEY}", "clean", None, ""]
    docs = with_conflicting_columns(create_df(spark, enumerate(texts)), "secrets")
    redacted_df = redact_secrets(docs, mask="#")
    assert redacted_df.columns == docs.columns
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        "# and #",
        *texts[1:],
    ]


def test_detects_secrets_when_no_rule_has_trigrams(spark):
    assert with_secrets(
        create_df(spark, [(1, "a 42")]), [Rule("number", r"\d+")]
    ).first().secrets == [("number", 2, 4)]


def test_empty_input(spark):
    assert with_secrets(create_df(spark, [])).collect() == []
