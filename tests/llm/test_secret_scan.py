"""Tests for secret detection and redaction. All credentials in this file are fake."""

import math
import random
import re
import string
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blocktime.llm import queries
from blocktime.llm.credential_formats import FORMATS, generate_example_credentials
from blocktime.llm.credential_grammar import Automaton
from blocktime.llm.secret_scan import (
    LEARNED,
    SecretModel,
    find_secrets,
    fit_secret_model,
    redact_secrets,
)
from blocktime.llm.tasks import create_small_dataframe
from tests.builders import collect_records, values
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Rule name -> (regex, capture group to measure, minimum length of that group).
RULES = {
    "assign": (
        r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
EDGE_CASE_FRAGMENTS = [
    "token=",
    "ApiKey",
    "ſecret:",
    "PASSWD' : '",
    "AKIA",
    "0123456",
    "abcdef12",
    "Z",
    ".",
    "=",
    " ",
    "é👩",
]


def find_rule_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_secrets(
    prefix: str, alphabet: str, length: int, count: int, seed: int
) -> list[str]:
    rng = random.Random(seed)
    return [prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def generate_service_keys(count: int, seed: int) -> list[str]:
    return generate_secrets(
        "zq_test_", string.ascii_letters + string.digits, 24, count, seed
    )


def generate_door_codes(count: int, seed: int) -> list[str]:
    return generate_secrets("DOOR-", string.digits + "XYZ", 14, count, seed)


NON_SECRET_STRINGS = [
    "internationalization",
    "src/main/resources/app.conf",
    "2015-05-01_report_final.txt",
    "AbstractFactory2",
]


@pytest.fixture(scope="module")
def model(spark) -> SecretModel:
    texts = [
        f"{generate_text(200, i)} api_key: {key} {NON_SECRET_STRINGS[i % 4]}"
        for i, key in enumerate(generate_service_keys(300, seed=1))
    ]
    labelled_rows = [("door", code) for code in generate_door_codes(200, seed=2)] + [
        ("door", None),
        ("door", "é"),
        (None, "x"),
    ]
    credentials_df = create_small_dataframe(
        spark, labelled_rows, "kind string, value string"
    )
    return fit_secret_model(documents(spark, enumerate(texts)), credentials_df)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join))
def test_rules_match_reference_regexes(text):
    assert [
        span[:3] for span in SecretModel({}, {}).spans(text, 0)
    ] == find_rule_matches(text)


def test_corpus_scan_reports_all_rule_matches(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    texts = dict(values(queries.read_documents(spark, data_dir), "doc_id", "text"))
    rows = collect_records(queries.document_secrets(spark, data_dir))
    assert len(rows) == len(texts) and sum(row["n_assign"] for row in rows) > 100
    for row in rows:
        spans = find_rule_matches(texts[row["doc_id"]])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert Counter({kind: row[f"n_{kind}"] for kind in RULES}) == Counter(
            span[0] for span in spans
        )
        assert (
            row["base_sha256"]
            == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert (
            re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"])
            == serialized_spans
        )
        assert not row["spans"] or re.search(r"\d", texts[row["doc_id"]])


def test_state_merging_preserves_prefix_and_generalizes_random_suffix():
    automaton = Automaton.learn(generate_service_keys(500, seed=3))
    assert len("zq_test_") < len(automaton.states) < 20
    assert all(
        sum(math.exp(transition[0]) for transition in state.values())
        == pytest.approx(1)
        for state in automaton.states
    )
    for key in generate_service_keys(50, seed=4):
        assert (
            automaton.log_likelihood(key)
            > automaton.log_likelihood("xy" + key[2:]) + 10
            > -math.inf
        )
        assert (
            automaton.log_likelihood(key.upper())
            == automaton.log_likelihood(key[:-1])
            == -math.inf
        )


def test_detects_unseen_credentials_without_keyword_context(model):
    for expected_format, unseen_secrets in (
        ("assign", generate_service_keys(200, seed=5)),
        ("door", generate_door_codes(200, seed=6)),
    ):
        for value in unseen_secrets:
            ((kind, start, end, _, predicted_format, _),) = model.spans(
                f"use {value}. Thanks", 12
            )
            assert (kind, start, end, predicted_format) == (
                LEARNED,
                4,
                4 + len(value),
                expected_format,
            )


def test_detects_bare_keys_when_their_format_is_frequent(spark):
    keys = generate_secrets(
        "ASIA", string.ascii_uppercase + string.digits, 16, 1000, seed=12
    )
    fitted_model = fit_secret_model(
        documents(spark, enumerate(keys + NON_SECRET_STRINGS))
    )
    assert [fitted_model.redacted(key, 12) for key in keys].count("[SECRET]") == len(
        keys
    )


def test_detects_bare_key_regardless_of_document_frequency(spark):
    (key,) = generate_secrets(
        "ghp_", string.ascii_letters + string.digits, 36, 1, seed=8
    )
    rows = [
        (i, f"use {key} {generate_text(5, i)} {NON_SECRET_STRINGS[i % 4]}")
        for i in range(3000)
    ]
    fitted_model = fit_secret_model(documents(spark, rows))
    assert sum(
        fitted_model.redacted(text, 12) == text.replace(key, "[SECRET]")
        for _, text in rows
    ) == len(rows)
    baseline_model = fit_secret_model(documents(spark, enumerate(NON_SECRET_STRINGS)))
    assert fitted_model.score(key) == (
        "github_token",
        pytest.approx(baseline_model.score(key)[1], abs=2),
    )


def test_redacts_keys_in_urls_and_paths(spark):
    alphabet = string.ascii_letters + string.digits
    keys = generate_secrets("ghp_", alphabet, 36, 1, seed=9) + generate_secrets(
        "sk_live_", alphabet, 24, 1, seed=10
    )
    templates = [
        "https://{}@example.org/repo.git",
        "/v1/keys/{}",
        "backup-{}.json",
        "old_{}_copy",
        "a+{}==",
    ]
    templates += [f"/v1/{i}/{{}}/usage" for i in range(1000)]
    redactions = {
        template.format(key): template.format("[SECRET]")
        for template in templates
        for key in keys
    }
    redactions["/".join(keys)] = "[SECRET]/[SECRET]"
    fitted_model = fit_secret_model(documents(spark, enumerate(redactions)))
    assert sum(
        fitted_model.redacted(text, 12) == expected
        for text, expected in redactions.items()
    ) == len(redactions)


def test_detects_key_at_end_of_long_path(model):
    (key,), path = generate_service_keys(1, seed=11), "zq_test_a/" * 10_000
    assert model.redacted(path + key, 12) == path + "[SECRET]"


def test_detects_jwts_of_any_length(no_docs):
    fitted_model = fit_secret_model(no_docs)
    base64url_alphabet = string.ascii_letters + string.digits + "_-"
    for lengths in ((17, 7, 43), (33, 20, 43), (33, 71, 43), (80, 600, 342)):
        segments = (
            generate_secrets(prefix, base64url_alphabet, length, 200, length)
            for prefix, length in zip(("eyJ", "eyJ", ""), lengths)
        )
        assert [
            fitted_model.redacted(".".join(token), 12) for token in zip(*segments)
        ].count("[SECRET]") == 200


def test_ignores_long_non_secret_tokens(model):
    unseen_text = "https://example.org/a/long/path zq_test ----------------- 1.2.3-release-candidate CONSTANT_WITH_A_NAME"
    assert (
        model.spans(
            " ".join(
                [
                    *NON_SECRET_STRINGS,
                    unseen_text,
                    generate_text(5000, 9).replace(" th", "th"),
                ]
            ),
            12,
        )
        == []
    )


def test_redaction_replaces_only_secret_values(spark, model):
    (key,), digest = generate_service_keys(1, seed=7), "0123456789abcdef" * 2
    redactions = {
        f'é token = "{digest}" and {key}.': 'é token = "[SECRET]" and [SECRET].',
        f"{LONG_TEXT} AKIA{'7' * 16}": f"{LONG_TEXT} [SECRET]",
    }
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS + list(enumerate(redactions, 20)))
    )
    redacted_df = redact_secrets(docs, model)
    assert Counter(values(redacted_df, "doc_id", "text")) == Counter(
        EDGE_CASE_ROWS + list(enumerate(redactions.values(), 20))
    )
    assert redacted_df.columns == docs.columns and not any(
        values(find_secrets(redacted_df, model), "secrets")
    )


def test_edge_case_and_empty_inputs_yield_no_secrets_and_keep_built_in_formats(
    odd_docs, no_docs
):
    default_model = fit_secret_model(odd_docs)
    assert default_model.formats == fit_secret_model(no_docs).formats and set(
        default_model.formats
    ) == set(FORMATS)
    assert values(find_secrets(odd_docs, default_model), "secrets") == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert (
        find_secrets(no_docs, default_model).isEmpty()
        and default_model.spans(" ".join(NON_SECRET_STRINGS), 12) == []
    )
    unseen_secrets = generate_example_credentials(50, seed=1)
    assert sum(
        kind in (span[4] for span in default_model.spans(value, 12))
        for kind, value in unseen_secrets
    ) >= 0.98 * len(unseen_secrets)
