"""Tests that the secret scanner matches a brute-force window scan. All credentials are fake."""

import base64
import hashlib
import math
import random
import re
import string
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm import entropy, jobs, secret_scan
from halfstar.llm.secret_scan import (
    ALLOWED,
    CLASSES,
    Scanner,
    find_secrets,
    redact_secrets,
)
from tests.llm import corpora
from tests.support import assert_same_rows

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KEY = "q8ZrT2xW9mKp4LvB7nYc3HsD6fJg"


def shannon_entropy(window) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def expected_spans(text: str) -> list[tuple]:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.ASCII | re.IGNORECASE), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def all_spans(text: str | None) -> list[tuple]:
    text, mask = text or "", ["."] * len(text or "")
    for candidate in re.finditer("[A-Za-z0-9+/_-]{20,}", text):
        if any(
            re.compile(p).fullmatch(text, *candidate.span()) for p in ALLOWED.values()
        ):
            continue
        for alphabet, width, min_bits in CLASSES:
            for start in range(candidate.start(), candidate.end() - width + 1):
                window = text[start : start + width]
                if (
                    set(window) <= set(alphabet)
                    and shannon_entropy(window) >= min_bits - 1e-9
                ):
                    mask[start : start + width] = "x" * width
    entropy_spans = [
        ("entropy", *match.span()) for match in re.finditer("x+", "".join(mask))
    ]
    return sorted(expected_spans(text) + entropy_spans, key=lambda span: span[1])


@settings(deadline=None)
@given(
    symbols=st.lists(st.sampled_from([0, 1, 2, 7, 255]), max_size=60),
    width=st.integers(1, 12),
)
def test_sliding_window_entropy_matches_brute_force(symbols, width):
    expected = [
        shannon_entropy(symbols[i : i + width]) for i in range(len(symbols) - width + 1)
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(entropy, "_WINDOWS_AT_ONCE", 17)
        actual = entropy.window_entropies(np.array(symbols, np.uint8), width)
    assert actual.tolist() == pytest.approx(expected, abs=1e-9)


TEXT_FRAGMENTS = st.one_of(
    st.sampled_from(
        ["Token", "toKen", "api_key", "AKIA", ";base64,", KEY, *"=: '\"\né😀"]
    ),
    st.text("0123456789abcdef", min_size=10, max_size=30),
    st.text(string.ascii_uppercase + string.digits, min_size=10, max_size=20),
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.none() | st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=4)
)
def test_spans_match_reference_scan(texts):
    assert Scanner().scan(pa.array(texts, pa.string())) == list(map(all_spans, texts))


@settings(deadline=None, max_examples=50)
@given(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), st.integers(5, 40))
def test_spans_are_independent_of_chunk_boundaries(text, chunk_bytes):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(secret_scan, "_PIECE_BYTES", chunk_bytes)
        assert Scanner().scan(pa.array([text])) == [all_spans(text)]


def test_peak_memory_is_bounded_for_large_candidate():
    blob = base64.b64encode(random.Random(0).randbytes(6 << 20)).decode()
    tracemalloc.start()
    try:
        (spans,) = Scanner().scan(pa.array([blob]))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(end - start for _, start, end in spans) > 0.99 * len(blob)
    assert peak < 12 * len(blob)


def test_detects_random_keys_of_unknown_format():
    rng = random.Random(0)
    encoders = [base64.b16encode, base64.b32encode, base64.urlsafe_b64encode]
    keys = [
        encode(rng.randbytes(30)).decode() for encode in encoders for _ in range(300)
    ]
    findings = Scanner().scan(pa.array([f"é {key}." for key in keys]))
    covered = [sum(end - start for _, start, end in spans) for spans in findings]
    assert np.mean([n >= len(key) for n, key in zip(covered, keys)]) >= 0.9
    assert np.mean(np.array(covered) > 0) >= 0.99


def test_allowlist_suppresses_false_positives_but_not_known_formats():
    benign_texts = [
        "QuickBrownFoxJumpsOverTheLazyDog",
        "docs/v2/QuickSphinxOfBlack_XMLJudge-2024",
        f"data:image/png;base64,{KEY}",
        f"sha256-{KEY}",
        f"{KEY}EXAMPLE",
        "31415926535897932384626433832795028841971",
    ]
    assert all(Scanner(allowed=()).scan(pa.array(benign_texts)))
    assert Scanner().scan(pa.array(benign_texts)) == [[]] * 5 + [[("hex", 0, 41)]]


def test_finds_secrets_in_edge_case_rows(spark):
    rows = corpora.edge_case_rows()
    rows += [
        (i, f"{rows[43][1]} 😀 secret = '{KEY}'", "en", "s0") for i in (7, 7, None)
    ]
    findings = find_secrets(
        corpora.with_conflicting_columns(corpora.frame(spark, rows))
    ).collect()
    spans = [(doc_id, list(map(tuple, spans))) for doc_id, spans in findings]
    assert_same_rows(spans, [(row[0], all_spans(row[1])) for row in rows])


def test_redaction_replaces_only_detected_spans(spark):
    cases = {
        None: None,
        "": "",
        f"{KEY} é token={KEY}.x y": "[SECRET] é token=[SECRET] y",
    }
    redacted = redact_secrets(
        corpora.with_conflicting_columns(corpora.from_texts(spark, list(cases)))
    )
    expected = [
        (i, text, "en", "s0", *corpora.CONFLICTING_COLUMNS)
        for i, text in enumerate(cases.values())
    ]
    assert_same_rows(redacted, expected)


def test_job_returns_findings_and_writes_redacted_corpus(spark, tmp_path):
    documents = corpora.from_texts(spark, ["Nothing here.", f"token={KEY}"])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    findings = jobs.secret_findings(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(findings.select("doc_id", "n_assign"), [(0, 0), (1, 1)])
    written = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "text")
    assert_same_rows(written, [(0, "Nothing here."), (1, "token=[SECRET]")])


def test_job_includes_key_name_in_assignment_spans(spark, tmp_path):
    cases = {
        "é Token = 'hunter22' secret=short": (1, 0, 0, "assign:2:19"),
        f"passwd:AKIA{'A' * 16}": (1, 1, 0, "assign:0:27,access:7:27"),
        f"{'a' * 24}pi_key={'0' * 24}": (1, 0, 2, "hex:0:24,assign:23:55,hex:31:55"),
    }
    corpora.from_texts(spark, list(cases)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = [
        (i, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for i, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(jobs.secret_findings(spark, str(tmp_path)), expected)


def test_empty_table(spark):
    assert find_secrets(corpora.frame(spark, [])).collect() == []
